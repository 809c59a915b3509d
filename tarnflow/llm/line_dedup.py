"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared by their words: runs of letters and digits, in lower case. In
scripts without spaces between words, every character counts as one. Lines too short for
that repeat only if their texts are equal but for case, spaces and sentence marks.

An edit of one word changes at most two pairs of neighbouring words. So if two lines are
similar enough, and each is indexed by a few more of its pairs than the allowed edits
can change, taken in one order for all lines, they meet under a pair that both have.
The longest pairs come first, as they are rare. The index is packed and shuffled once, and
only lines that could be similar to one they meet leave it. These are verified by edit
similarity. Of every connected group, the occurrence in the smallest document id stays,
and in it the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.llm.batches import map_batches, slices
from tarnflow.llm.line_index import ENTRY, line_entries, near_entries, parity_bits, read_lines
from tarnflow.llm.words import bytes_of
from tarnflow.operators.components import connected_components
from tarnflow.session import materialize

#: Text bytes whose lines are looked up together, in one task's memory.
BYTES_PER_BUCKET = 16_000_000
#: Keys that a task gathers before it sends them on.
KEYS_AT_ONCE = 1_000_000
#: Columns of parity bits that tell most pairs of long lines apart before their words are compared.
PARITIES = [f"p{k}" for k in range(4)]


def _closed(text: Column) -> Column:
    """In lower case, with a line feed after every line."""
    return F.concat(F.lower(text), F.lit("\n"))


def _numbered_lines(texts: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``line_no`` and ``node``, a hash of what the line is compared by, for all but blank lines."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, rows = bytes_of(batch["text"])
            at = np.searchsorted(np.flatnonzero(data == 10), rows).astype(np.int32)
            nodes = pa.ListArray.from_arrays(pa.array(at), pa.array(read_lines(batch["text"], min_words).node))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], nodes], ["doc_id", "nodes"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    nodes = map_batches(texts.select("doc_id", _closed(F.col("text")).alias("text")), read, f"doc_id {id_type}, nodes array<long>")
    return nodes.select("doc_id", F.posexplode("nodes").alias("line_no", "node")).where("node <> 0")


def _near_lines(texts: DataFrame, min_words: int, least_percent: int) -> DataFrame:
    """``key``, ``node``, ``size`` and ``pivot``, the smallest node under the
    key, for lines that could be similar to another one under the same key."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(min(max(n_bytes // BYTES_PER_BUCKET, 64), 0xFFFF))

    def packed(parts: list) -> pa.RecordBatch:
        bucket, entries = (np.concatenate(p) for p in zip(*parts, strict=True))
        order = np.argsort(bucket, kind="stable")
        bucket, entries = bucket[order], entries[order]
        starts = np.flatnonzero(np.diff(bucket.astype(np.int32), prepend=-1))
        blocks = [e.tobytes() for e in np.split(entries, starts[1:])] if len(starts) else []
        return pa.RecordBatch.from_arrays([pa.array(bucket[starts].astype(np.int32)), pa.array(blocks, pa.binary())], ["bucket", "entries"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in slices(batches):
            parts.append(line_entries(read_lines(batch["text"], min_words), least_percent, buckets))
            if sum(len(b) for b, _ in parts) >= KEYS_AT_ONCE:
                yield packed(parts)
                parts = []
        if parts:
            yield packed(parts)

    def meet(group: pa.Table) -> pa.Table:
        entries, pivot = near_entries(np.frombuffer(b"".join(group["entries"].to_pylist()), ENTRY), least_percent)
        key = entries["tag"].astype(np.int64) | np.int64(group["bucket"][0].as_py() << 32)
        return pa.table({"key": key, "node": entries["node"].copy(), "size": entries["size"].astype(np.int32), "pivot": pivot.copy()})

    blocks = map_batches(texts.select(_closed(F.col("text")).alias("text")), index, "bucket int, entries binary")
    return blocks.groupBy("bucket").applyInArrow(meet, "key long, node long, size int, pivot long")


def _word_codes(texts: DataFrame, min_words: int) -> DataFrame:
    """``node``, ``code`` and PARITIES for the lines of ``text`` whose node is in ``wanted``. The
    code has one of a million characters for every word, so that edits count in words."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = read_lines(batch["text"], min_words)
            nodes, at = np.unique(lines.node, return_index=True)
            at = at[np.isin(nodes, batch["wanted"].flatten().to_numpy())]
            text = ((lines.words & np.uint64(0xFFFFF)) + np.uint64(0x10000)).astype("<u4").tobytes()
            codes = [text[4 * a : 4 * b].decode("utf-32-le") for a, b in zip(lines.first[at], lines.first[at + 1], strict=True)]
            parities = [pa.array(p[at].view(np.int64)) for p in parity_bits(lines, len(PARITIES))]
            yield pa.RecordBatch.from_arrays([pa.array(lines.node[at]), pa.array(codes, pa.string()), *parities], ["node", "code", *PARITIES])

    return map_batches(texts, encode, ", ".join(["node long", "code string", *[f"{p} long" for p in PARITIES]]))


def could_be_similar(a: str, b: str, least_percent: int) -> Column:
    """Whether lengths and parity bits of the rows ``a`` and ``b`` allow the similarity."""
    differing = sum((F.bit_count(F.col(f"{a}.{p}").bitwiseXOR(F.col(f"{b}.{p}"))) for p in PARITIES), F.lit(0))
    longest, shortest = F.greatest(f"{a}.size", f"{b}.size"), F.least(f"{a}.size", f"{b}.size")
    return (100 * shortest >= least_percent * longest) & (100 * differing <= 2 * (100 - least_percent) * longest)


def _similar(pairs: DataFrame, codes: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (a, b) of lines with enough edit similarity."""
    marks = codes.select("node", F.length("code").alias("size"), *PARITIES)
    pairs = pairs.join(marks.alias("x"), F.col("a") == F.col("x.node")).join(marks.alias("y"), F.col("b") == F.col("y.node"))
    pairs = pairs.where(could_be_similar("x", "y", least_percent)).select("a", "b")
    for side in ("a", "b"):
        pairs = pairs.join(codes.select(F.col("node").alias(side), F.col("code").alias(f"{side}_code")), side)
    edits = f"cast(floor({100 - least_percent} * greatest(length(a_code), length(b_code)) / 100) as int)"
    # Beyond the number of edits given, the distance is -1.
    return pairs.where(F.expr(f"levenshtein(a_code, b_code, {edits}) >= 0")).select("a", "b")


def _remaining_pairs(meetings: DataFrame, roots: DataFrame, codes: DataFrame, least_percent: int) -> DataFrame:
    """Pairs that share a key, lie in different groups so far, and could be similar."""
    placed = meetings.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    same = Window.partitionBy("key")
    placed = placed.withColumns({"low": F.min("root").over(same), "high": F.max("root").over(same)})
    placed = materialize(placed.where("low <> high").select("key", "node", "root", "size"), "unsettled-lines")
    placed = placed.join(codes.select("node", *PARITIES), "node")
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
    pairs = placed.alias("a").join(placed.alias("b"), met & could_be_similar("a", "b", least_percent))
    return pairs.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def repeated_lines(documents: DataFrame, min_words: int = 5, least_percent: int = 80) -> DataFrame:
    """``doc_id`` and ``gone``, the numbers (from 0) of its lines to remove."""
    if not 50 < least_percent <= 100:
        raise ValueError("least_percent must be above 50: less similar lines need not share two neighbouring words")
    texts = documents.where("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "text")
    lines = materialize(_numbered_lines(texts, min_words), "lines")
    at = F.struct("doc_id", "line_no")
    distinct = materialize(lines.groupBy("node").agg(F.min(at).alias("first"), F.count("*").alias("times")), "distinct-lines")
    meetings = materialize(_near_lines(texts, min_words, least_percent), "near-lines")

    # Words are fetched for these lines, from one place that has each.
    wanted = distinct.join(meetings.select("node").distinct(), "node").groupBy("first.doc_id").agg(F.collect_list("node").alias("wanted"))
    chosen = texts.join(wanted, "doc_id").select(_closed(F.col("text")).alias("text"), "wanted")
    codes = materialize(_word_codes(chosen, min_words).dropDuplicates(["node"]), "line-codes")

    # First each line with the smallest one under its key, then what is still apart.
    star = meetings.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    links = materialize(_similar(star, codes, least_percent), "line-links")
    roots = materialize(connected_components(links), "line-roots")
    more = _similar(_remaining_pairs(meetings, roots, codes, least_percent), codes, least_percent)
    roots = materialize(connected_components(links.union(more)), "line-roots")

    # Lines that occur once and are like no other stay.
    grouped = distinct.join(roots, "node", "left").where("times > 1 OR root IS NOT NULL").select(
        "node", "first", F.coalesce("root", "node").alias("root"))
    kept = grouped.groupBy("root").agg(F.min("first").alias("kept"))
    grouped = grouped.join(kept, "root").select("node", "kept")
    return lines.join(grouped, "node").where(at != F.col("kept")).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone"))


def drop_repeated_lines(documents: DataFrame, min_words: int = 5, least_percent: int = 80) -> DataFrame:
    """``documents`` with repeated lines taken out of ``text``, and with ``n_lines``
    (before) and ``n_removed`` added, replacing columns of those names.

    Lines with fewer than ``min_words`` words, or twice as many characters of a script
    without spaces, are compared for equality only. Blank lines always stay. Texts of which nothing is
    left are empty. Null texts stay null, with 0 lines, and rows with a null id keep
    their text. Rows that share an id are treated as one document. Texts of any length
    are compared whole, and an empty table gives an empty result.
    """
    gone, text = F.col("g.gone"), F.col("d.text")
    lines = F.split(text, "\n")
    rest = F.filter(lines, lambda line, k: ~F.array_contains(gone, k))
    joined = documents.alias("d").join(
        repeated_lines(documents, min_words, least_percent).alias("g"), F.col("d.doc_id") == F.col("g.doc_id"), "left")
    counts = {
        "n_lines": F.when(text.isNull(), 0).otherwise(F.size(lines)).cast("long"),
        "n_removed": F.when(text.isNull() | gone.isNull(), 0).otherwise(F.size(gone)).cast("long"),
    }
    left = F.when(gone.isNull(), text).otherwise(F.array_join(rest, "\n"))
    columns = [left.alias("text") if c == "text" else F.col(f"d.`{c}`") for c in documents.columns if c not in counts]
    return joined.select(*columns, *[v.alias(k) for k, v in counts.items()])
