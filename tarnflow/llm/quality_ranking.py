"""A quality score for texts, learned by ranking pairs (the Bradley-Terry model).

A document has the score ``w . features``. For a pair in which one document is
preferred, the model says it wins with probability ``sigmoid(score difference)``.
Fitting ``w`` is logistic regression on feature differences without an
intercept. The level that separates good from poor is set afterwards, at the
score quantile that matches the share of poor documents among the labelled ones.

All labelled documents count. They lie in blocks, and each step of the fit is a sum
over the blocks, of which only the result is gathered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarnflow.llm.batches import map_batches, slices
from tarnflow.llm.features import LabelledBlocks, text_shares

#: Scores at or above this count as good.
GOOD = 0.3
#: Pairs that the model is fitted on, for each labelled document.
PAIRS_PER_ROW = 5


@dataclass
class Ranking:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    level: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the training quantile lies at GOOD."""
        if not len(self.weights):
            return np.full(len(features), 0.5)
        raw = standardize(features, self.center, self.scale) @ self.weights - self.level
        return 1 / (1 + np.exp(-np.clip(raw + np.log(GOOD / (1 - GOOD)), -30, 30)))


def standardize(features: np.ndarray, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    # Clipped, so that one extreme share cannot outweigh all others.
    return np.clip((features - center) / scale, -5, 5)


def fit_ranking(features: np.ndarray, labels: np.ndarray) -> Ranking:
    """Fit on rows in memory, as one block."""
    return fit_blocks(lambda part: part(features, labels))


def fit_blocks(total: Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray], penalty: float = 1e-3) -> Ranking:
    """Fit on random (label 1, label 0) pairs within each block; ``total`` sums a
    function of features and labels over all blocks. With one label only there is
    nothing to rank, and every text scores 0.5."""
    sums = total(lambda x, y: np.concatenate([[len(y), (y == 1).sum()], x.sum(axis=0), (x**2).sum(axis=0)]))
    count, good = sums[:2] if len(sums) else (0, 0)
    if not 0 < good < count:
        return Ranking(np.zeros(0), np.ones(0), np.zeros(0), 0.0)
    center, squares = np.split(sums[2:] / count, 2)
    scale = np.maximum(np.sqrt(np.maximum(squares - center**2, 0)), 1e-4)
    width, weights = len(center), np.zeros(len(center))

    def slope(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The number of pairs, their gradient and their curvature."""
        good, poor, pairs = np.flatnonzero(y == 1), np.flatnonzero(y == 0), PAIRS_PER_ROW * len(y)
        if not len(good) or not len(poor):
            return np.zeros(1 + width + width**2)
        x, draw = standardize(x, center, scale), np.random.default_rng(7)
        # Every row is in some pair.
        difference = x[good[draw.permutation(pairs) % len(good)]] - x[poor[draw.permutation(pairs) % len(poor)]]
        wins = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        curvature = (difference * (wins * (1 - wins))[:, None]).T @ difference
        return np.concatenate([[pairs], difference.T @ (1 - wins), curvature.ravel()])

    for _ in range(12):  # Newton steps
        sums = total(slope)
        pairs = max(sums[0], 1)
        gradient, curvature = sums[1 : width + 1] / pairs - penalty * weights, sums[width + 1 :].reshape(width, width) / pairs
        step = np.linalg.solve(curvature + penalty * np.eye(width), gradient)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break

    # Halfway between the scores on either side of the quantile: fewer scores than
    # there are poor documents lie up to ``low``, and more up to ``high``.
    high = 5 * np.abs(weights).sum() + 1
    low = -high
    for _ in range(3):
        edges = np.linspace(low, high, 10_001)
        upto = total(lambda x, y: np.searchsorted(np.sort(standardize(x, center, scale) @ weights), edges, side="right"))
        low, high = edges[np.flatnonzero(upto < count - good)[-1]], edges[np.flatnonzero(upto > count - good)[0]]
    return Ranking(center, scale, weights, float(low + high) / 2)


def rank_quality(documents: DataFrame, training: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``score`` (0 to 1) and ``predicted`` (1 if good) added.

    ``labels`` has ``doc_id`` and ``label``; the model is fitted on all labelled
    rows of ``training``. Only the text enters a score. Null
    texts score as empty ones; repeated rows stay; columns named ``score`` or
    ``predicted`` are replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit_blocks(LabelledBlocks(training, labels, text_shares).total))
    documents = documents.drop("score", "predicted")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.drop("text").schema.fields]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = model.value.score(text_shares(batch.column("text")))
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(score), pa.array((score >= GOOD).astype(np.int32))],
                names=[*rest.schema.names, "score", "predicted"],
            )

    return map_batches(documents, task, ", ".join([*fields, "score double", "predicted int"]))
