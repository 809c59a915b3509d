"""Mixing sources to target weights in blocks of fixed length.

The words of each source are packed end to end and cut into blocks. The mix has as
many block slots as its targets need, spread over output shards. Each shard draws
from a multinomial distribution how many of its slots every source gets. A source's
slots are numbered over all shards; slot ``n`` takes the block at place ``n`` of a
pseudorandom permutation of the source's blocks, a new one for each pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.llm.batches import map_batches, slices
from tarnflow.llm.words import split_words
from tarnflow.session import materialize

WEIGHTS = (5, 2, 1)
#: No source is taken more often than this.
MOST_PASSES = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
#: Documents are packed in groups of about this many, side by side.
GROUP_ROWS = 20_000


@dataclass
class Source:
    name: str | None
    size: int
    target: float
    blocks: int
    slots: int


def targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> list[float]:
    """Shares of the total size by repeating weights. A source gets at most
    ``most`` times its size; what it cannot use goes to the others by weight."""
    weight = np.array([weights[k % len(weights)] for k in range(len(sizes))], float)
    size, target, left = np.array(sizes, float), np.zeros(len(sizes)), float(sum(sizes))
    free = size > 0
    while free.any():
        share = left * weight / weight[free].sum()
        full = free & (share > most * size)
        if not full.any():
            target[free] = share[free]
            break
        target[full] = most * size[full]
        left -= target[full].sum()
        free &= ~full
    return target.tolist()


def plan_sources(sizes: list[tuple[str | None, int]], block_words: int = BLOCK_WORDS) -> list[Source]:
    """Targets and slot counts, for sources in code-point order with null last."""
    # Code-point order and UTF-8 byte order are the same.
    sizes = sorted(sizes, key=lambda s: (s[0] is None, (s[0] or "").encode()))
    plan = []
    for (name, size), target in zip(sizes, targets([n for _, n in sizes]), strict=True):
        blocks = -(-size // block_words)
        # The last block may be short, so a slot brings size / blocks words on average.
        slots = min(round(target * blocks / size), MOST_PASSES * blocks) if size else 0
        plan.append(Source(name, size, target, blocks, slots))
    return plan


def permute(n: np.ndarray, size: int, key: int) -> np.ndarray:
    """Places of a pseudorandom permutation of 0 .. size-1 (a Feistel network over
    the next power of four, walked until the value falls in range)."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)

    def shuffle(v: np.ndarray) -> np.ndarray:
        left, right = v >> np.uint64(half), v & mask
        for turn in range(4):
            mixed = (right + np.uint64(key * 8 + turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)) & mask
        return (left << np.uint64(half)) | right

    out = shuffle(n.astype(np.uint64))
    while (outside := out >= size).any():
        out[outside] = shuffle(out[outside])
    return out.astype(np.int64)


def draw_shards(first: int, last: int, shares: np.ndarray, total: int, seed: int) -> np.ndarray:
    """How many slots of each shard go to every source; each shard has its own seed."""
    rows = [
        np.random.default_rng([seed, shard]).multinomial(min(SHARD_SLOTS, total - shard * SHARD_SLOTS), shares)
        for shard in range(first, last)
    ]
    return np.array(rows, np.int64).reshape(-1, len(shares))


SLOT = "shard long, source_no int, pass int, block long"


def slots_table(spark, plan: list[Source], seed: int) -> DataFrame:
    """One row per slot of the mix: ``shard``, ``source_no``, ``pass`` and ``block``.

    The draws of all shards add up to slightly more or less than a source's slots.
    Surplus slots are handed to the sources that came short, so that every source
    gets its exact number and no block is used more than MOST_PASSES times.
    """
    wanted = np.array([s.slots for s in plan], np.int64)
    total = int(wanted.sum())
    if not total:
        return spark.createDataFrame([], SLOT)
    shares, blocks = wanted / max(total, 1), [s.blocks for s in plan]
    shards = -(-total // SHARD_SLOTS)
    # Shards are drawn in stretches; a stretch's sums give the next one its start.
    stretch = 256
    stretches = spark.range(0, max(1, -(-shards // stretch)), 1, max(1, min(-(-shards // stretch), 4 * spark.sparkContext.defaultParallelism)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column("id").to_pylist():
                drawn = draw_shards(k * stretch, min((k + 1) * stretch, shards), shares, total, seed).sum(axis=0)
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([drawn.tolist()], pa.list_(pa.int64()))], names=["id", "drawn"])

    # One short row for about a million slots.
    sums = sorted(map_batches(stretches, add_up, "id long, drawn array<long>").collect())
    counts = np.array([r.drawn for r in sums], np.int64).reshape(len(sums), len(plan))
    starts = spark.sparkContext.broadcast(np.vstack([np.zeros((1, len(plan)), np.int64), np.cumsum(counts, axis=0)]))
    surplus, missing = np.maximum(counts.sum(axis=0) - wanted, 0), np.maximum(wanted - counts.sum(axis=0), 0)
    surplus_start, missing_end = np.cumsum(surplus) - surplus, np.cumsum(missing)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in batch.column("id").to_pylist():
                before = starts.value[k].copy()
                for shard in range(k * stretch, min((k + 1) * stretch, shards)):
                    drawn = draw_shards(shard, shard + 1, shares, total, seed)[0]
                    source = np.repeat(np.arange(len(plan)), drawn)
                    n = np.arange(len(source)) - np.repeat(np.cumsum(drawn) - drawn, drawn) + before[source]
                    before += drawn
                    over = n >= wanted[source]
                    spare = surplus_start[source[over]] + n[over] - wanted[source[over]]
                    source[over] = np.searchsorted(missing_end, spare, side="right")
                    n[over] = wanted[source[over]] - (missing_end[source[over]] - spare)
                    passes, block = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
                    for s in np.unique(source):
                        for p in range(MOST_PASSES):
                            mine = (source == s) & (n // blocks[s] == p)
                            if mine.any():
                                passes[mine], block[mine] = p, permute(n[mine] - p * blocks[s], blocks[s], seed * 1000 + int(s) * MOST_PASSES + p)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(n), shard)), pa.array(source.astype(np.int32)), pa.array(passes.astype(np.int32)), pa.array(block)],
                        names=["shard", "source_no", "pass", "block"])

    return map_batches(stretches, deal, SLOT)


def count_words(documents: DataFrame) -> DataFrame:
    """``documents`` with its text replaced by ``size``, the number of words."""
    rest = documents.drop("size", "text")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(split_words(batch.column("text")).counts)], names=[*kept.schema.names, "size"])

    return map_batches(documents.drop("size"), task, ", ".join([*fields, "size long"]))


@dataclass
class Mix:
    """``placed``: doc_id, digest (of the text), size, source_no, and ``start``, the
    words of the source before the document. ``slots``: see slots_table."""

    plan: list[Source]
    placed: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """One row per document, block it reaches into and pass that takes the
        block: ``from_word`` to ``to_word`` (exclusive) of the document are in the mix."""
        block, end = F.lit(self.block_words), F.col("start") + F.col("size")
        pieces = self.placed.where("size > 0").select(
            "doc_id", "digest", "source_no", "start", "size",
            F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))).alias("block"))
        return pieces.join(self.slots, ["source_no", "block"]).select(
            "doc_id", "digest", "source_no", "start", "size", "pass", "shard",
            F.greatest(F.col("block") * block - F.col("start"), F.lit(0)).alias("from_word"),
            F.least((F.col("block") + 1) * block - F.col("start"), F.col("size")).alias("to_word"))


def _by_source(plan: list[Source], value) -> Column:
    """A value of the plan, by the row's source number."""
    return F.element_at(F.array(*[F.lit(value(s)) for s in plan]), F.col("source_no") + 1)


def mix_sources(documents: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 11) -> Mix:
    """Plan the mix of all ``documents`` (doc_id, source, text).

    Sources in code-point order, null last, weigh 5, 2, 1 and so on repeating. The
    mix has as many words as the input. Documents without words take no part. Rows
    that share an id are documents of their own. The same input gives the same mix.
    """
    spark = documents.sparkSession
    sized = documents.select("doc_id", "source", F.xxhash64("text").alias("digest"), "text")
    sized = materialize(count_words(sized), "document-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    plan = plan_sources([(r.source, r["size"]) for r in totals], block_words)
    names = spark.createDataFrame([(s.name, k) for k, s in enumerate(plan)], "source string, source_no int")
    groups = 1 + sum(r.n for r in totals) // GROUP_ROWS
    placed = (
        # One row per source.
        sized.alias("d").join(F.broadcast(names.alias("n")), F.col("d.source").eqNullSafe(F.col("n.source")))
        .select("doc_id", "digest", "size", "source_no", F.pmod(F.xxhash64("doc_id", "size"), F.lit(groups)).alias("group"))
    )
    sums = placed.groupBy("source_no", "group").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source_no").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source_no", "group", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("group_start"))
    within = Window.partitionBy("source_no", "group").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("size").over(within), F.lit(0))).join(sums, ["source_no", "group"])
    placed = placed.select("doc_id", "digest", "size", "source_no", (F.col("group_start") + F.col("offset")).alias("start"))
    # Both grow with the corpus. Written, Spark knows their sizes and does not broadcast them blindly.
    slots = materialize(slots_table(spark, plan, seed), "slots")
    return Mix(plan, materialize(placed, "placed-documents"), slots, block_words)


def taken_words(mix: Mix) -> DataFrame:
    """Per document: its source's size and target, and the words that the mix
    takes of it, repeats counted."""
    spans = mix.spans().groupBy("source_no", "start", "size").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    # A document with words has its start to itself within its source.
    return mix.placed.join(spans, ["source_no", "start", "size"], "left").select(
        "doc_id", "size", _by_source(mix.plan, lambda s: s.size).cast("long").alias("source_size"),
        _by_source(mix.plan, lambda s: s.target).cast("double").alias("target"), F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """The texts of the mix: a row of ``documents`` for each pass that takes words
    of it, with the taken stretches as ``text`` (a line feed joins separate ones)
    and ``n_chars`` to match. Identical rows each bring what the mix takes of any."""
    taken = mix.spans().groupBy("doc_id", "digest", "pass").agg(F.array_sort(F.collect_set(F.struct("from_word", "to_word"))).alias("spans"))
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.xxhash64("d.text") == F.col("t.digest"))
    names = documents.columns
    spans_name = "_" * (1 + max(map(len, names)))  # longer than any, so no column has it
    joined = documents.alias("d").join(taken.alias("t"), same).select("d.*", F.col("t.spans").alias(spans_name))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, texts = split_words(batch.column("text")), []
            for row, spans in enumerate(batch.column(spans_name).to_pylist()):
                parts, end = [], None
                for span in spans:
                    if end is not None and span["from_word"] <= end:
                        parts[-1][1] = end = max(end, span["to_word"])
                    else:
                        parts.append([span["from_word"], end := span["to_word"]])
                first = words.first[row]
                texts.append("\n".join(words.data[words.starts[first + b] : words.ends[first + e - 1]].tobytes().decode() for b, e in parts))
            new = {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else batch.column(n) for n in names], names=names)

    return map_batches(joined, task, ", ".join(fields))
