"""Byte-level BPE encoding and decoding with DuckDB inside each task.

A text is cut into pieces by the vocabulary's split pattern. A piece that is a
token itself keeps that id. For the others, a recursive query starts with one row
per byte and joins neighbours with the merge table; in every round each piece
contracts its leftmost pair of minimum rank, until no pair of it can merge.
Decoding joins ids with the vocabulary and concatenates in order of position.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tarnflow.llm.batches import map_batches, slices, texts_of

#: How the vocabularies read here split a text into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in Unicode. No match of the pattern goes on from other characters
#: into white space, so runs cut there can be encoded, and remembered, alone.
_SPACE = " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUN = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: Runs and pieces whose ids a worker remembers before it starts afresh. Most
#: pieces are rare, and merging one costs far more than keeping it.
REMEMBERED_RUNS, REMEMBERED_PIECES = 300_000, 1_000_000
#: Tokens decoded by one query.
DECODE_TOKENS = 1_000_000
#: Rounds of one recursive query. Its rows add up over the rounds, so very long
#: pieces take several queries, each going on from the last one's end.
ROUNDS = 64

# A key holds the piece's number in its high half and the position in its low half.
MERGE_SQL = f"""
WITH RECURSIVE bpe(round, key, token) AS (
  SELECT 0, key, token FROM pieces
  UNION ALL
  (WITH paired AS MATERIALIZED (
     SELECT round, key, token, lag(key) OVER w AS before, lead(key) OVER w AS after, lead(token) OVER w AS next_token
     FROM bpe WINDOW w AS (ORDER BY key)),
   best AS (
     SELECT key >> 32 AS piece, min((merged::BIGINT << 32) | (key & 4294967295)) AS choice
     FROM paired JOIN merges ON left_token = token AND right_token = next_token
     WHERE after >> 32 = key >> 32 GROUP BY 1)
   SELECT round + 1, key, (CASE WHEN key & 4294967295 = choice & 4294967295 THEN choice >> 32 ELSE token END)::INT
   FROM paired JOIN best ON key >> 32 = piece
   WHERE round < {ROUNDS} AND (before IS NULL OR before <> ((piece << 32) | (choice & 4294967295)))))
SELECT round, key, token FROM bpe"""

DECODE_SQL = """
SELECT row, string_agg(bytes, '') AS text
FROM (SELECT row, position, bytes FROM ids JOIN vocabulary USING (token) ORDER BY position)
GROUP BY row ORDER BY row"""


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Tokens and ranks of a .tiktoken file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class ByteBpe:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern, self.runs = ranks, regex.compile(pattern), {}
        self.pieces: dict[str, bytes] = {}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        splits = [
            (ranks[t[:k]], ranks[t[k:]], rank)
            for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks
        ]
        merges = np.array(splits, np.int32).reshape(-1, 3)
        self._table("merges", left_token=merges[:, 0], right_token=merges[:, 1], merged=merges[:, 2])
        # One character per byte, so that DuckDB can aggregate bytes as text.
        self._table("vocabulary", token=np.fromiter(ranks.values(), np.int32), bytes=[t.decode("latin-1") for t in ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, packed as little-endian unsigned 32-bit integers."""
        size = np.array([len(p) for p in pieces], np.int64)
        piece = np.repeat(np.arange(len(pieces), dtype=np.int64), size)
        position = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        key, token = (piece << 32) | position, self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        done: list[bytes] = [b""] * len(pieces)
        while len(key):
            self._table("pieces", key=key, token=token)
            rows = self.db.execute(MERGE_SQL).fetchnumpy()
            rounds, keys, tokens = (np.asarray(rows[c]) for c in ("round", "key", "token"))
            last = np.zeros(len(pieces), np.int32)
            np.maximum.at(last, keys >> 32, rounds)
            final = rounds == last[keys >> 32]
            key, token = keys[final], tokens[final]
            order = np.argsort(key)
            key, token = key[order], token[order]
            owner = key >> 32
            ended = last[owner] < ROUNDS
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            for b, e in zip(begins, [*begins[1:], len(owner)], strict=True):
                if ended[b]:
                    done[owner[b]] = token[b:e].astype("<u4").tobytes()
            key, token = key[~ended], token[~ended]
        return done

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, packed like those of ``merge``."""
        runs = [_RUN.findall(t) for t in texts]
        if len(self.runs) > REMEMBERED_RUNS:
            self.runs = {}
        new = {r: self.pattern.findall(r) for r in set().union(*runs) if r not in self.runs}
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces = {}
        unknown = []
        for piece in set().union(*new.values()).difference(self.pieces):
            rank = self.ranks.get(piece.encode())
            if rank is None:
                unknown.append(piece)
            else:
                self.pieces[piece] = rank.to_bytes(4, "little")
        self.pieces.update(zip(unknown, self.merge([p.encode() for p in unknown]), strict=True))
        self.runs.update((run, b"".join(map(self.pieces.__getitem__, pieces))) for run, pieces in new.items())
        return [b"".join(map(self.runs.__getitem__, r)) for r in runs]

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        out: list[bytes] = []
        start = 0
        while start < len(packed):
            stop, held = start, 0
            while stop < len(packed) and (stop == start or held + len(packed[stop]) <= 4 * DECODE_TOKENS):
                held += len(packed[stop])
                stop += 1
            size = [len(p) // 4 for p in packed[start:stop]]
            self.db.register("ids", pa.table({
                "row": np.repeat(np.arange(stop - start, dtype=np.int32), size), "position": np.arange(sum(size)),
                "token": np.frombuffer(b"".join(packed[start:stop]), "<u4").astype(np.int32),
            }))
            found = dict(self.db.execute(DECODE_SQL).fetchall())
            self.db.unregister("ids")
            out += [found.get(k, "").encode("latin-1") for k in range(stop - start)]
            start = stop
        return out


@lru_cache(maxsize=2)
def _codec(data: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(read_ranks(data), pattern)


def encode_and_decode(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``documents`` without ``text``, with ``ids`` (packed little-endian unsigned
    32-bit integers) and ``decoded`` (the bytes decoded from those ids) added,
    replacing columns of those names.

    Each task encodes its own rows; nothing is shuffled. A null text is encoded as
    the empty one. Special tokens do not exist here: their strings are plain text.
    """
    with open(ranks_path, "rb") as file:
        data = documents.sparkSession.sparkContext.broadcast(file.read())
    documents = documents.drop("ids", "decoded")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.drop("text").schema.fields]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(data.value, pattern)
        for batch in slices(batches):
            ids = codec.encode(texts_of(batch))
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(ids, pa.binary()), pa.array(codec.decode(ids), pa.binary())],
                names=[*rest.schema.names, "ids", "decoded"],
            )

    return map_batches(documents, task, ", ".join([*fields, "ids binary", "decoded binary"]))
