"""Similarity join of documents on the Jaccard index of their word n-grams.

Two sets can only be similar if their rarest tokens overlap, so each set is indexed
by a prefix of its tokens in order of rarity. A token is a hashed n-gram. Rare ones
are indexed alone. Frequent ones, as in passages that many documents share, are
indexed in pairs: the prefix is extended until similar sets must have such a pair
in common. What meets under a signature is then verified exactly.

Equal sets are one node from the start. Nodes that meet are first compared with one
central node of their signature only. What that does not connect is compared pair by
pair, after ruling out nodes with too many n-grams of their own to have a partner.
So a large group of near copies costs a star, and still no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.llm.batches import map_batches, slices
from tarnflow.operators.components import connected_components
from tarnflow.llm.words import mix, shingle_hashes, split_words
from tarnflow.session import materialize

#: Counters for token frequencies, kept in pieces for adding up. The order of tokens
#: may be any, so shared counters cost time at most. Use more for a larger corpus.
COUNTER_BITS, COUNTER_PIECES = 22, 16
#: A token counts as frequent from this many times the mean of all counters, plus
#: this number.
FREQUENT_TIMES, FREQUENT_PLUS = 2, 64
#: Tables of counters that one task adds up.
ADDED_AT_ONCE = 128
#: Bits of the filter that picks the sets needed for verification.
FILTER_BITS = 23
#: Longs that hold a set's parity bits: bit k says whether an odd number of its
#: tokens falls there. Sets differ in at least as many tokens as parity bits.
PARITY_LONGS = 16


def token_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """For each row with a word: its index, its distinct n-grams and their digest."""
    words = split_words(batch.column("text"))
    tokens, begin = shingle_hashes(words.hashes(lower=True), words.first, width)
    for row in np.flatnonzero(np.diff(begin)):
        own = np.unique(tokens[begin[row] : begin[row + 1]])
        yield row, own, int(mix(np.array([mix(own).sum() + np.uint64(len(own))]))[0].astype(np.int64))


def slot_of(tokens: np.ndarray) -> np.ndarray:
    return (tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def describe_sets(documents: DataFrame, width: int) -> DataFrame:
    """One row per document (doc_id, n_shingles, node), and from each task the
    pieces of its counter table (piece, task, counters)."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        counters, seen = np.zeros(1 << COUNTER_BITS, np.uint32), set()
        names = ["doc_id", "n_shingles", "node", "piece", "task", "counters"]
        for batch in slices(batches):
            sizes, nodes, slots = np.zeros(batch.num_rows, np.int64), [None] * batch.num_rows, []
            for row, own, node in token_sets(batch, width):
                sizes[row], nodes[row] = len(own), node
                if node not in seen:
                    seen.add(node)
                    slots.append(slot_of(own))
            if slots:
                counters += np.bincount(np.concatenate(slots), minlength=len(counters)).astype(np.uint32)
            empty = pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(nodes, pa.int64()), empty, empty, pa.nulls(batch.num_rows, pa.binary())], names=names)
        if seen:
            empty, number = pa.nulls(COUNTER_PIECES, pa.int64()), TaskContext.get().partitionId()
            # One byte per counter is enough from one task; the sums are wider.
            pieces = [p.tobytes() for p in np.split(np.minimum(counters, 255).astype(np.uint8), COUNTER_PIECES)]
            yield pa.RecordBatch.from_arrays(
                [empty, empty, empty, pa.array(range(COUNTER_PIECES), pa.int64()), pa.array([number] * COUNTER_PIECES, pa.int64()), pa.array(pieces, pa.binary())],
                names=names)

    schema = "doc_id long, n_shingles long, node long, piece long, task long, counters binary"
    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), task, schema)


def total_counters(tables: DataFrame) -> np.ndarray:
    """The sum of all tasks' counters, added up in groups of bounded size."""

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros((1 << COUNTER_BITS) // COUNTER_PIECES, np.uint32)
        for counters in group.column("counters"):
            packed = counters.as_buffer()
            total += np.frombuffer(packed, np.uint8 if packed.size == len(total) else np.uint32)
        first = group.slice(0, 1)
        return pa.table({"piece": first["piece"], "task": first["task"], "counters": pa.array([total.tobytes()], pa.binary())})

    tables = tables.select("piece", F.floor(F.col("task") / ADDED_AT_ONCE).alias("task"), "counters")
    while True:
        tables = materialize(tables.groupBy("piece", "task").applyInArrow(add, "piece long, task long, counters binary"), "counters")
        if tables.count() <= COUNTER_PIECES:
            break
        order = F.row_number().over(Window.partitionBy("piece").orderBy("task")) - 1
        tables = tables.select("piece", F.floor(order / ADDED_AT_ONCE).alias("task"), "counters")
    pieces = sorted((r.piece, r.counters) for r in tables.collect())
    return np.frombuffer(b"".join(c for _, c in pieces), np.uint32) if pieces else np.zeros(1 << COUNTER_BITS, np.uint32)


def signatures(own: np.ndarray, counts: np.ndarray, frequent_from: float, percent: int) -> np.ndarray:
    """What a set is indexed by. Any two sets, whose Jaccard index is ``percent``
    percent or more and that are not equal, share a signature.

    A similar set lacks at most ``lacks`` of these tokens. Take a prefix in a global
    order, frequent tokens last, and put frequent tokens in parts by their hash. If
    the sets shared no rare token there, and no two tokens of one part, then the
    lacking ones would be all rare tokens and all but one of every part. So the
    prefix goes on until those are more than ``lacks``.
    """
    n = len(own)
    lacks = n - -(-percent * n // 100)
    order = np.lexsort((own, counts))
    is_frequent = counts[order] >= frequent_from
    rare = own[order[~is_frequent]][: lacks + 1]
    if len(rare) > lacks or n < 2:
        return mix(rare)
    found = [mix(rare)]
    common = own[order[is_frequent]]
    # Parts depend on the size, so that they stay small. Similar sets lie in the
    # same band of sizes or in neighbouring ones; each set signs for two bands.
    step = -np.log(percent / 100 - 0.01)
    for band in (int(np.log(n) / step), int(np.log(n) / step) + 1):
        parts = max(1, round(np.exp(band * step) * (100 - percent) / 200))
        part = (mix(common) % np.uint64(parts)).astype(np.int64)
        first_of_part = np.zeros(len(part), bool)
        first_of_part[np.unique(part, return_index=True)[1]] = True
        enough = np.flatnonzero(len(rare) + np.cumsum(~first_of_part) > lacks)
        length = int(enough[0]) + 1 if len(enough) else len(part)
        by_part = np.argsort(part[:length], kind="stable")
        token, part = common[by_part], part[by_part]
        for apart in range(1, length):
            same = part[apart:] == part[:-apart]
            if not same.any():
                break
            one, other = token[:-apart][same], token[apart:][same]
            found.append(mix(np.minimum(one, other) * np.uint64(3) + mix(np.maximum(one, other)) + np.uint64(band)))
    return np.concatenate(found)


def index_sets(documents: DataFrame, counters: np.ndarray, width: int, percent: int) -> DataFrame:
    """Rows (signature, node, size, n_rare) of all distinct sets."""
    shared = documents.sparkSession.sparkContext.broadcast(counters)
    frequent_from = FREQUENT_TIMES * float(counters.mean()) + FREQUENT_PLUS

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            found, rows = [], []
            for _, own, node in token_sets(batch, width):
                if node not in seen:
                    seen.add(node)
                    counts = shared.value[slot_of(own)]
                    found.append(signatures(own, counts, frequent_from, percent))
                    rows.append((node, len(own), int((counts < frequent_from).sum())))
            if rows:
                times = [len(f) for f in found]
                node, size, n_rare = (np.repeat(np.array(c, np.int64), times) for c in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(node), pa.array(size.astype(np.int32)), pa.array(n_rare.astype(np.int32))],
                    names=["signature", "node", "size", "n_rare"])

    return map_batches(documents.select("text"), task, "signature long, node long, size int, n_rare int")


def parity(tokens: np.ndarray) -> np.ndarray:
    odd = np.bincount((tokens % np.uint64(64 * PARITY_LONGS)).astype(np.int64), minlength=64 * PARITY_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sets_of(documents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node``, ``tokens`` and ``parity`` of the distinct sets in ``nodes``, and of few others:
    a broadcast bit table of fixed size tells the tasks which ones to hand on."""
    bit = F.col("node").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) + 1
    pieces = nodes.select(F.bitmap_bucket_number(bit).alias("bucket"), F.bitmap_bit_position(bit).alias("position"))
    filled = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for r in pieces.groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits")).collect():
        filled[(r.bucket - 1) * len(r.bits) : r.bucket * len(r.bits)] = np.frombuffer(r.bits, np.uint8)
    wanted = documents.sparkSession.sparkContext.broadcast(filled)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in slices(batches):
            nodes, sets = [], []
            for _, own, node in token_sets(batch, width):
                place = node & ((1 << FILTER_BITS) - 1)
                if node not in seen and wanted.value[place >> 3] >> (place & 7) & 1:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(own.view(np.int64))
            if nodes:
                bits = [parity(own.view(np.uint64)) for own in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                    names=["node", "tokens", "parity"])

    return map_batches(documents.select("text"), task, "node long, tokens array<long>, parity array<long>").dropDuplicates(["node"])


def is_similar(overlap: Column, one: Column, other: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (one + other - overlap)


def verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar."""
    a = sets.select(F.col("node").alias("a"), F.col("tokens").alias("a_tokens"))
    b = sets.select(F.col("node").alias("b"), F.col("tokens").alias("b_tokens"))
    overlap = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return pairs.join(a, "a").join(b, "b").where(is_similar(overlap, F.size("a_tokens"), F.size("b_tokens"), percent)).select("a", "b")


def _remaining_pairs(meetings: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a signature, lie in different components so far, and could
    be similar by their sizes, the tokens that only they have, and their parity bits."""
    placed = meetings.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    placed = materialize(placed.join(split.select("signature"), "signature").select("signature", "node", "root", "size"), "unsettled")
    tokens = sets.join(placed.select("node").distinct(), "node").select("node", F.explode("tokens").alias("token"))
    alone = tokens.groupBy("token").agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other")
    alone = alone.groupBy("node").agg(F.count("*").cast("int").alias("n_own"))
    shareable = F.col("size") - F.coalesce("n_own", F.lit(0))
    placed = placed.join(alone, "node", "left").withColumn("shareable", shareable).drop("n_own")
    # The best partner would hold all that can be shared, and have the size of the
    # smallest set under the signature if that is more.
    smallest = placed.groupBy("signature").agg(F.min("size").alias("smallest"))
    placed = placed.join(smallest, "signature").where(
        is_similar(F.col("shareable"), F.col("size"), F.greatest("smallest", "shareable"), percent)).drop("smallest")
    bits = sets.select("node", *[F.col("parity")[k].alias(f"bits{k}") for k in range(PARITY_LONGS)])
    placed = materialize(placed.join(bits, "node"), "open")
    a, b = placed.alias("a"), placed.alias("b")
    possible = is_similar(F.least("a.shareable", "b.shareable"), F.col("a.size"), F.col("b.size"), percent)
    differing = sum((F.bit_count(F.col(f"a.bits{k}").bitwiseXOR(F.col(f"b.bits{k}"))) for k in range(PARITY_LONGS)), F.lit(0))
    possible &= (100 + percent) * differing <= (100 - percent) * (F.col("a.size") + F.col("b.size"))
    met = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
    return a.join(b, met & possible).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def join_similar(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``: the smallest
    doc_id that links of at least ``percent`` percent Jaccard similarity reach.

    Words are lower-cased in A-Z only. A text with fewer than ``width`` words is one
    n-gram. Texts that are null or have no word have 0 n-grams and link with nothing.
    Rows with a null id are compared like others but never name a component, unless
    no row of it has an id. N-grams and sets are compared by 64-bit hashes.
    """
    documents = documents.select("doc_id", "text")
    described = materialize(describe_sets(documents, width), "token-sets")
    counters = total_counters(described.where("piece IS NOT NULL").select("piece", "task", "counters"))
    nodes = described.where("piece IS NULL").select("doc_id", "n_shingles", "node")

    # Among the sets under a signature, ordered by size, one whose neighbours are
    # both too small or too large for it has no partner there.
    by_size = Window.partitionBy("signature").orderBy("size", "node")
    same = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    index = index_sets(documents, counters, width, percent).withColumns({
        "low": F.min("node").over(same), "high": F.max("node").over(same), "central": F.min(F.struct("n_rare", "size", "node")).over(same),
        "smaller": F.lag("size", 1, 0).over(by_size), "larger": F.lead("size", 1, 2**31 - 1).over(by_size)})
    close = (100 * F.col("smaller") >= percent * F.col("size")) | (100 * F.col("size") >= percent * F.col("larger").cast("long"))
    meetings = materialize(index.where(close & (F.col("low") != F.col("high"))).select(
        "signature", "node", "size", F.col("central.node").alias("pivot"), F.col("central.size").alias("pivot_size")).distinct(), "meetings")
    sets = materialize(sets_of(documents, meetings.select("node"), width), "compared-sets")

    star = meetings.where("node <> pivot").where(
        is_similar(F.least("size", "pivot_size"), F.col("size"), F.col("pivot_size"), percent))
    links = materialize(verify(star.select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct(), sets, percent), "similar")
    roots = materialize(connected_components(links), "roots")
    more = verify(_remaining_pairs(meetings.select("signature", "node", "size"), roots, sets, percent), sets, percent)
    roots = materialize(connected_components(links.union(more)), "roots")

    rooted = materialize(nodes.join(roots, "node", "left").select("doc_id", "n_shingles", F.coalesce("root", "node").alias("root")), "rooted")
    names = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(names, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
