"""Quality rules: fixed limits on text statistics, then gradient-boosted trees.

The trees are fitted here with numpy on a bounded labelled sample. Chosen
features are monotonic: more symbols or more repetition never raises a score.
The fitted trees are flattened into node arrays, so a batch of documents walks
down all trees together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarnflow.llm.batches import map_batches, slices
from tarnflow.llm.features import labelled_sample
from tarnflow.llm.text_stats import COUNTS, SHARES, count_stats, shares

#: Features whose increase must not raise the score.
FALLING = ("symbols", "dup_lines", "repeat_words")
BASE_COUNTS = COUNTS[:5]


@dataclass
class Trees:
    """Nodes of all trees. A leaf is its own child, so walking ``depth`` steps
    ends at the leaf wherever it lies."""

    feature: np.ndarray
    limit: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        at = np.tile(self.roots, (len(x), 1))
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            at = np.where(x[rows, self.feature[at]] <= self.limit[at], self.below[at], self.above[at])
        return 1 / (1 + np.exp(-np.clip(self.start + self.value[at].sum(axis=1), -30, 30)))


def _leaf_value(gradient: float, weight: float, low: float, high: float) -> float:
    return float(np.clip(gradient / (weight + 1.0), low, high))


def fit_trees(
    x: np.ndarray, y: np.ndarray, names: list[str] = SHARES, falling: tuple[str, ...] = FALLING,
    n_trees: int = 60, depth: int = 3, rate: float = 0.2, n_bins: int = 32, least_weight: float = 2.0,
) -> Trees:
    """Boosted trees for the logistic loss. A split on a falling feature is only
    taken if its upper side gets the lower value, and the middle of both values
    then bounds everything below either side."""
    nodes: list[list[float]] = []  # feature, limit, below, above, value
    roots: list[int] = []
    base = float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    start = np.log(base / (1 - base))
    if len(y) and 0 < y.mean() < 1:
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, n_bins + 1)[1:-1])) for c in x.T]
        bins = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], axis=1)
        total = np.full(len(y), start)

        def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, left: int, low: float, high: float) -> int:
            me = len(nodes)
            G, H = g[rows].sum(), h[rows].sum()
            nodes.append([0, 0.0, me, me, rate * _leaf_value(G, H, low, high)])
            best = (1e-6, None)
            for f in range(x.shape[1]) if left else ():
                gs = np.cumsum(np.bincount(bins[rows, f], g[rows], len(edges[f]) + 1))[:-1]
                hs = np.cumsum(np.bincount(bins[rows, f], h[rows], len(edges[f]) + 1))[:-1]
                lower, upper = np.clip(gs / (hs + 1), low, high), np.clip((G - gs) / (H - hs + 1), low, high)
                gain = gs**2 / (hs + 1) + (G - gs) ** 2 / (H - hs + 1) - G**2 / (H + 1)
                gain[(hs < least_weight) | (H - hs < least_weight)] = 0
                if names[f] in falling:
                    gain[upper > lower] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, (lower[k] + upper[k]) / 2))
            if best[1]:
                f, k, middle = best[1]
                is_below = bins[rows, f] <= k
                bounds = [(low, high)] * 2 if names[f] not in falling else [(middle, high), (low, middle)]
                below = grow(rows[is_below], g, h, left - 1, *bounds[0])
                above = grow(rows[~is_below], g, h, left - 1, *bounds[1])
                nodes[me][:4] = [f, edges[f][k], below, above]
            return me

        for _ in range(n_trees):
            p = 1 / (1 + np.exp(-total))
            first = len(nodes)
            roots.append(grow(np.arange(len(y)), y - p, p * (1 - p), depth, -4.0, 4.0))
            tree = _flatten(nodes[first:], first, depth)
            total += tree.value[_walk(tree, x)]
    return _flatten(nodes, 0, depth, roots, start)


def _flatten(nodes: list, first: int, depth: int, roots: list[int] | None = None, start: float = 0.0) -> Trees:
    table = np.array(nodes, float).reshape(-1, 5)
    whole = lambda c, shift=0: table[:, c].astype(np.int64) - shift
    return Trees(whole(0), table[:, 1], whole(2, first), whole(3, first), table[:, 4],
                 np.array([0] if roots is None else roots, np.int64), depth, start)


def _walk(tree: Trees, x: np.ndarray) -> np.ndarray:
    at = np.zeros(len(x), np.int64)
    for _ in range(tree.depth):
        at = np.where(x[np.arange(len(x)), tree.feature[at]] <= tree.limit[at], tree.below[at], tree.above[at])
    return at


def judge_quality(
    documents: DataFrame, labels: DataFrame, max_rows: int = 8_000, least_probability: float = 0.3,
    min_words: int = 50, max_repeat_percent: int = 50,
) -> DataFrame:
    """``documents`` without their text, with the BASE_COUNTS, ``base_failed``,
    ``probability`` and ``kept`` added (replacing columns of those names).

    A text fails the base rules with fewer than ``min_words`` words, or with more
    than ``max_repeat_percent`` percent of its words in repeated three-word
    windows. The others are kept if the trees, fitted on at most ``max_rows``
    labelled documents (``labels``: doc_id, label), give them at least
    ``least_probability`` of being good. Null texts count as empty. Without both
    labels in the sample, the trees say the share of good ones for every text.
    """
    model = documents.sparkSession.sparkContext.broadcast(
        fit_trees(*labelled_sample(documents, labels, lambda c: shares(count_stats(c)), max_rows)))
    added = {**dict.fromkeys(BASE_COUNTS, "long"), "base_failed": "boolean", "probability": "double", "kept": "boolean"}
    documents = documents.drop(*added)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.drop("text").schema.fields]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            counts = count_stats(batch.column("text"))
            words, repeated = counts[:, 0], counts[:, 4]
            failed = (words < min_words) | (100 * repeated > max_repeat_percent * words)
            p = model.value.probability(shares(counts))
            rest = batch.drop_columns(["text"])
            new = [*counts[:, : len(BASE_COUNTS)].T, failed, p, ~failed & (p >= least_probability)]
            yield pa.RecordBatch.from_arrays([*rest.columns, *map(pa.array, new)], names=[*rest.schema.names, *added])

    return map_batches(documents, task, ", ".join([*fields, *(f"{k} {v}" for k, v in added.items())]))
