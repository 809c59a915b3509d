"""Token-id files: compressed per document, readable one document at a time.

Layout of a file (integers are little-endian unsigned):

    magic      8 bytes, b"TOKIDS01"
    dictionary SHA-256 of the shared zstandard dictionary, 32 bytes
    frames     one zstandard frame per document, over its ids as 32-bit integers
    index      three 64-bit integers per document: its id, the position where its
               frame ends, and the number of ids up to its end in this file
    documents  their number, 64 bits, at the very end

The dictionary is trained on serialized ids of a bounded sample, and is kept once
beside the files. It lets short documents compress well although each frame stands
alone. Files follow each other in ascending order of document id.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarnflow.llm.batches import map_batches, slices, texts_of
from tarnflow.session import materialize

MAGIC = b"TOKIDS01"
HEADER = len(MAGIC) + 32
#: Stands for a null document id in an index.
NO_ID = -(1 << 63)
#: Chunks that a worker remembers before it starts afresh.
REMEMBERED = 700_000


class ChunkEncoder:
    """Ids of texts under a ``tokenizers`` model that drops white space. No token
    and no normalization reaches across a space or a line feed, so each chunk
    between them is encoded once and remembered."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.known = Tokenizer.from_str(definition), {}

    def encode(self, texts: list[str], end: int) -> list[bytes]:
        chunks = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = [c for c in set().union(*chunks) if c not in self.known]
        for chunk, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[chunk] = np.array(found.ids, "<u4").tobytes()
        last = end.to_bytes(4, "little")
        return [b"".join(map(self.known.__getitem__, c)) + last for c in chunks]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(definition)


def train_dictionary(samples: list[bytes], size: int = 65_536) -> bytes:
    """A zstandard dictionary for serialized ids. Where there is too little to
    train on, the samples themselves serve as the shared content."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:] or bytes(8)


def encode_documents(documents: DataFrame, tokenizer_path: str, end_token: int, dictionary: Broadcast | None = None) -> DataFrame:
    """``doc_id``, ``tokens`` (their number) and ``ids``: each whole text's ids and ``end_token``, packed as
    little-endian unsigned 32-bit integers, and compressed if there is a ``dictionary``. Null texts
    have the end token only."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pack = _encoder(definition.value), _compressor(dictionary.value).compress if dictionary else bytes
        for batch in slices(batches):
            ids = encoder.encode(texts_of(batch), end_token)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(map(pack, ids), pa.binary())],
                names=["doc_id", "tokens", "ids"])

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), task, "doc_id long, tokens long, ids binary")


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_path: str, end_token: int, sample_rows: int = 2_000
) -> DataFrame:
    """Encode all documents and write them under ``folder``, a URI that every
    executor reaches. Returns the files in order: ``part``, ``path``, ``documents``
    and ``tokens``.

    Each task writes one file under a name of its own attempt. Only files that the
    returned list names belong to the result, so a task that runs twice, or whose
    executor is lost, does no harm. Null ids come first; rows that share an id are
    all kept, in an order that their ids decide.
    """
    spark = documents.sparkSession
    sample = documents.select("doc_id").where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    chosen = [r.doc_id for r in sample.collect()]
    samples = encode_documents(documents.where(F.col("doc_id").isin(chosen)), tokenizer_path, end_token)
    dictionary = train_dictionary([r.ids for r in samples.select(F.substring("ids", 1, 16_384).alias("ids")).orderBy("ids").collect()])
    digest = hashlib.sha256(dictionary).digest()
    shared = spark.sparkContext.broadcast(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/ids-{uuid.uuid4().hex}.bin"
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(place.rpartition("/")[0], recursive=True)
        part, index, at, total = None, [], HEADER, 0
        with system.open_output_stream(place) as out:
            out.write(MAGIC + digest)
            for batch in batches:
                part = batch.column("part")[0].as_py() if part is None else part
                for doc_id, tokens, frame in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tokens", "frame")), strict=True):
                    out.write(frame)
                    at, total = at + len(frame), total + tokens
                    index.append((NO_ID if doc_id is None else doc_id, at, total))
            out.write(np.array(index, "<i8").tobytes() + len(index).to_bytes(8, "little"))
        if index:
            yield pa.RecordBatch.from_pydict(
                {"part": [part], "path": [path], "documents": [len(index)], "tokens": [total], "dictionary": [digest.hex()]})

    # Written first, because range partitioning reads its input twice.
    frames = materialize(encode_documents(documents, tokenizer_path, end_token, shared).withColumnRenamed("ids", "frame"), "token-frames")
    frames = frames.withColumn("digest", F.xxhash64("frame"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = frames.repartitionByRange(parts, "doc_id", "digest").sortWithinPartitions("doc_id", "digest", "frame")
    files = map_batches(
        ordered.select(F.spark_partition_id().cast("long").alias("part"), "doc_id", "tokens", "frame"), write,
        "part long, path string, documents long, tokens long, dictionary string")
    system, place = fs.FileSystem.from_uri(f"{folder}/{digest.hex()}.dictionary")
    system.create_dir(place.rpartition("/")[0], recursive=True)
    with system.open_output_stream(place) as out:
        out.write(dictionary)
    return materialize(files, "token-files")


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=True)


class TokenFile:
    """One file, opened for reading single documents by their place in it."""

    def __init__(self, path: str):
        system, place = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(place)
        size = self.file.size()
        self.documents = int.from_bytes(self.file.read_at(8, size - 8), "little")
        if self.file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{path} is not a token-id file")
        digest = self.file.read_at(32, len(MAGIC))
        index = self.file.read_at(24 * self.documents, size - 8 - 24 * self.documents)
        self.ids, self.ends, self.tokens = np.frombuffer(index, "<i8").reshape(-1, 3).T
        with system.open_input_stream(f"{place.rpartition('/')[0]}/{digest.hex()}.dictionary") as found:
            dictionary = found.read()
        if hashlib.sha256(dictionary).digest() != digest:
            raise ValueError(f"{path} was written with another dictionary")
        self.decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))

    def start(self, k: int) -> int:
        """The number of ids in the file before document ``k``."""
        return int(self.tokens[k - 1]) if k else 0

    def read(self, k: int) -> bytes:
        """The packed ids of document ``k``."""
        begin = int(self.ends[k - 1]) if k else HEADER
        return self.decompressor.decompress(self.file.read_at(int(self.ends[k]) - begin, begin))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the files that ``write_token_files`` listed: ``doc_id``,
    ``start`` (ids of all documents before it) and its packed ``ids``."""
    # One row per file: a running sum over a list that is as short as the file list.
    rows = files.select("part", "path", "tokens").orderBy("part").collect()
    before = np.cumsum([0, *(r.tokens for r in rows)]).tolist()
    listed = files.sparkSession.createDataFrame(
        [(r.path, b) for r, b in zip(rows, before, strict=False)], "path string, start long")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                for begin in range(0, file.documents, 128):
                    k = range(begin, min(begin + 128, file.documents))
                    yield pa.RecordBatch.from_arrays([
                        pa.array([None if file.ids[i] == NO_ID else file.ids[i] for i in k], pa.int64()),
                        pa.array([row["start"] + file.start(i) for i in k], pa.int64()),
                        pa.array([file.read(i) for i in k], pa.binary()),
                    ], names=["doc_id", "start", "ids"])

    return map_batches(listed.repartition(max(1, len(rows))), task, "doc_id long, start long, ids binary")
