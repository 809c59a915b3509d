"""Near duplicates among embeddings, found with product quantisation.

Unit vectors are put into the inverted list of their nearest coarse centroid. What
remains after subtracting the centroid is stored as one short code per subspace. A
query probes the lists that can hold a neighbour, measures its distance to the
vectors that the codes there stand for, and compares exactly what is left.

Of two neighbours in different lists, at least one lies within half the search radius
of the border between them, so a query only probes lists that near, and a pair counts
for both of its vectors whichever of them finds it. A vector is skipped only if the
distance to its codes exceeds the radius by more than the error of these codes.

Vectors are dealt into blocks of bounded size, and each pair of blocks is searched by
one task. So a vector is sent once per block, however many lists it probes; its list
and codes are found again where it arrives, which costs less than sending them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tarnflow.operators.components import connected_components
from tarnflow.session import materialize

#: Queries and stored vectors that are compared at once.
TILE = 1024
#: Bytes of the unit vectors in one block. A task holds two blocks.
BLOCK_BYTES = 1 << 25
#: Blocks for tables that would fit into fewer, so that many tasks share the work.
LEAST_BLOCKS = 6


@dataclass
class Quantizer:
    centroids: np.ndarray
    codebooks: np.ndarray  # subspace, code, dimension

    def decoded(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the codes of each subspace stand for, and the length of what they leave out."""
        parts = residuals.reshape(len(residuals), len(self.codebooks), -1)
        codes = np.stack([nearest(parts[:, m], book) for m, book in enumerate(self.codebooks)], axis=1)
        kept = np.stack([book[codes[:, m]] for m, book in enumerate(self.codebooks)], axis=1)
        return kept.reshape(len(residuals), -1), np.sqrt(((parts - kept) ** 2).sum(axis=(1, 2)))


def square_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.maximum((x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T, 0)


def nearest(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return square_distances(x, centers).argmin(axis=1)


def k_means(x: np.ndarray, k: int, seed: int, turns: int = 8) -> np.ndarray:
    centers = x[np.random.default_rng(seed).permutation(len(x))[:k]].copy()
    for _ in range(turns):
        own = nearest(x, centers)
        size = np.bincount(own, minlength=len(centers))
        for d in range(x.shape[1]):
            total = np.bincount(own, x[:, d], len(centers))
            centers[:, d] = np.where(size > 0, total / np.maximum(size, 1), centers[:, d])
    return centers


def train_quantizer(sample: np.ndarray, lists: int, codes: int = 64) -> Quantizer:
    """Centroids and codebooks from a sample of unit vectors."""
    centroids = k_means(sample, lists, 1)
    residuals = sample - centroids[nearest(sample, centroids)]
    width = next(w for w in (8, 4, 2, 1) if sample.shape[1] % w == 0)
    parts = residuals.reshape(len(sample), -1, width)
    books = [k_means(parts[:, m], codes, m + 2) for m in range(parts.shape[1])]
    return Quantizer(centroids, np.stack(books))


def probes(x: np.ndarray, centroids: np.ndarray, own: np.ndarray, reach: float) -> np.ndarray:
    """Which lists each row searches: its own, and those whose border with it is no
    farther away than ``reach``."""
    distance = square_distances(x, centroids)
    apart = np.sqrt(square_distances(centroids, centroids))[own]
    return distance - distance[np.arange(len(x)), own][:, None] <= 2 * reach * apart + 1e-9


def spanning_links(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same ids as the pairs (one, other)."""
    ids, place = np.unique(np.concatenate([one, other]), return_inverse=True)
    a, b = place[: len(one)], place[len(one) :]
    root = np.arange(len(ids))
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return ids[root != np.arange(len(ids))], ids[root[root != np.arange(len(ids))]]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def block_pairs(vectors: DataFrame, blocks: int) -> DataFrame:
    """``vectors`` with their ``block``, once for every pair of blocks (``low``, ``high``) that has it."""
    dealt = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


def _tiles(rows: np.ndarray) -> list[np.ndarray]:
    return [rows[k : k + TILE] for k in range(0, len(rows), TILE)]


@dataclass
class Index:
    """Unit vectors with the list of each, what its codes stand for, the least product
    with that which a neighbour can have, and the lists that it searches."""

    units: np.ndarray
    own: np.ndarray
    coded: np.ndarray
    least: np.ndarray
    probed: np.ndarray  # vector, list

    @classmethod
    def of(cls, quantizer: Quantizer, vectors: np.ndarray, radius: float) -> Index:
        parts = []
        for rows in _tiles(np.arange(len(vectors))):
            x = vectors[rows].astype(np.float64)
            x /= np.linalg.norm(x, axis=1)[:, None]
            own = nearest(x, quantizer.centroids)
            kept, error = quantizer.decoded(x - quantizer.centroids[own])
            coded = quantizer.centroids[own] + kept
            # A unit vector at the distance d has the product (1 + |coded|^2 - d^2) / 2.
            least = (1 + (coded**2).sum(axis=1) - (radius + error) ** 2) / 2 - 1e-5
            parts.append((x, own, coded.astype(np.float32), least.astype(np.float32), probes(x, quantizer.centroids, own, radius / 2)))
        return cls(*(np.concatenate(p) for p in zip(*parts, strict=True)))

    def near(self, x: np.ndarray, y: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Places in the rows ``x`` and ``y`` of vectors with at least that cosine."""
        a, b = np.nonzero(self.units[x].astype(np.float32) @ self.coded[y].T >= self.least[y])
        if 8 * len(a) > len(x) * len(y):
            cosine = (self.units[x] @ self.units[y].T)[a, b]
        else:
            cosine = np.einsum("ij,ij->i", self.units[x[a]], self.units[y[b]])
        return a[cosine >= least_cosine], b[cosine >= least_cosine]


def linked(index: Index, ids: np.ndarray, copies: np.ndarray, searches: list[tuple[np.ndarray, np.ndarray]], least_cosine: float) -> pa.Table:
    """What ``searches``, pairs of querying and stored rows, find. Of two vectors that
    search each other's lists, the one with the smaller id counts the pair."""
    links, tree = np.zeros(len(ids), np.int64), (np.zeros(0, np.int64), np.zeros(0, np.int64))
    for queries, stored in searches:
        for at in np.unique(index.own[stored]):
            asking = _tiles(queries[index.probed[queries, at]])
            for y in _tiles(stored[index.own[stored] == at]):
                found = [tree]
                for x in asking:
                    a, b = index.near(x, y, least_cosine)
                    counts = (ids[x[a]] < ids[y[b]]) | ~index.probed[y[b], index.own[x[a]]]
                    counts &= ids[x[a]] != ids[y[b]]
                    a, b = a[counts], b[counts]
                    if len(a):
                        links[x] += np.bincount(a, copies[y][b], len(x)).astype(np.int64)
                        links[y] += np.bincount(b, copies[x][a], len(y)).astype(np.int64)
                        found.append(spanning_links(ids[x][a], ids[y][b]))
                if len(found) > 1:
                    tree = spanning_links(*(np.concatenate(side) for side in zip(*found, strict=True)))
    counted = ids[links > 0]
    return pa.table({
        "a": np.concatenate([counted, tree[0]]), "b": np.concatenate([counted, tree[1]]),
        "links": np.concatenate([links[links > 0], np.zeros(len(tree[0]), np.int64)])})


def _near_pairs(distinct: DataFrame, count: int, length: int, least_cosine: float, max_sample: int) -> DataFrame:
    """Links among the ``count`` vectors of ``distinct``, all of one length. Rows with
    ``a = b`` carry counts of linked vectors; the others connect what is linked."""
    radius = float(np.sqrt(2 - 2 * least_cosine)) + 1e-6
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(max_sample).select("embedding").collect()
    units = np.array([r.embedding for r in sample])
    units /= np.linalg.norm(units, axis=1)[:, None]
    model = distinct.sparkSession.sparkContext.broadcast(train_quantizer(units, lists=max(1, int(np.sqrt(count) / 2))))
    blocks = max(-(-count * length * 8 // BLOCK_BYTES), min(LEAST_BLOCKS, -(-count // TILE)))

    def compare(group: pa.Table) -> pa.Table:
        index = Index.of(model.value, _matrix(group.column("embedding")), radius)
        block, low, high = group.column("block").to_numpy(), group.column("low")[0].as_py(), group.column("high")[0].as_py()
        one, other = np.flatnonzero(block == low), np.flatnonzero(block == high)
        searches = [(one, other)] if low == high else [(one, other), (other, one)]
        return linked(index, group.column("id").to_numpy(), group.column("copies").to_numpy(), searches, least_cosine)

    sent = block_pairs(distinct.select("id", "copies", "embedding"), blocks)
    return materialize(sent.groupBy("low", "high").applyInArrow(compare, "a long, b long, links long"), "near-vectors")


def find_near_vectors(vectors: DataFrame, least_cosine: float = 0.95, max_sample: int = 20_000) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): ``n_links``, the other vectors
    with a cosine of at least ``least_cosine``; ``component_id``, the smallest vec_id
    that links reach; and ``kept``, true for that one.

    Vectors that are null, empty, zero, or hold a null or non-finite component link
    with nothing. Vectors of different lengths, as of several embedding models, are
    indexed apart, one length after the other. Equal vectors are compared as one and
    counted as many. A quantizer is trained on at most ``max_sample`` vectors; all
    vectors are indexed and all are queries. An empty table gives an empty result.
    """
    # Single precision is kept while vectors travel; they are compared in double precision.
    kind = vectors.schema["embedding"].dataType
    single = isinstance(kind, ArrayType) and isinstance(kind.elementType, FloatType)
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<float>" if single else "array<double>").alias("embedding"))
    odd = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce(F.size("embedding") > 0, F.lit(False)) & ~F.coalesce(odd, F.lit(True)) & F.exists("embedding", lambda v: v != 0)
    distinct = materialize(
        vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    found = distinct.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(0).cast("long").alias("links")).limit(0)
    for length in distinct.groupBy(F.size("embedding").alias("n")).count().orderBy("n").collect():
        found = found.union(_near_pairs(distinct.where(F.size("embedding") == length.n), length["count"], length.n, least_cosine, max_sample))

    counts = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("a <> b").select("a", "b")).withColumnRenamed("node", "id")
    known = distinct.join(counts, "id", "left").join(roots, "id", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("root"))
    component = F.coalesce("root", "vec_id")
    return vectors.join(known, "embedding", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
