"""Feature rows of labelled documents, for fitting small models."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.batches import map_batches, slices
from tarnflow.llm.text_stats import count_stats, shares
from tarnflow.llm.words import bytes_of
from tarnflow.session import materialize

#: Labelled documents in one block, about.
ROWS_PER_BLOCK = 4096


def text_shares(column: pa.Array) -> np.ndarray:
    """Length-free statistics of each text, and the share of each ASCII byte."""
    data, rows = bytes_of(column)
    row = np.repeat(np.arange(len(column)), np.diff(rows))
    ascii_only = data < 128
    counts = np.bincount(row[ascii_only] * 128 + data[ascii_only], minlength=len(column) * 128).reshape(-1, 128)
    return np.hstack([shares(count_stats(column)), counts / np.maximum(np.diff(rows), 1)[:, None]])


def known_labels(labels: DataFrame) -> DataFrame:
    return labels.where("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, features: Callable[[pa.Array], np.ndarray], max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most ``max_rows`` labelled documents, chosen
    by a hash of the id, in the order of that hash. ``labels`` has ``doc_id`` and
    ``label``; rows with a null in either, or any other label, are not used."""
    chosen = known_labels(labels).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    # The ids are bounded by max_rows, so this side is small at every scale.
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = features(batch.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(list(values), pa.list_(pa.float32()))],
                names=["doc_id", "label", "features"],
            )

    found = sorted(map_batches(rows, task, "doc_id long, label int, features array<float>").collect())
    if not found:
        return np.zeros((0, 0)), np.zeros(0, int)
    return np.array([r.features for r in found], float), np.array([r.label for r in found])


class LabelledBlocks:
    """Features and 0/1 labels of all labelled documents, in blocks that stay in Spark.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either, or any other
    label, are not used. Which block a document is in depends on its content only.
    """

    def __init__(self, documents: DataFrame, labels: DataFrame, features: Callable[[pa.Array], np.ndarray]):
        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                values = features(batch.column("text")).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([v.tobytes() for v in values], pa.binary())], names=["doc_id", "features"])

        def pack(group: pa.Table) -> pa.Table:
            group = group.sort_by([("doc_id", "ascending"), ("features", "ascending")])
            rows = b"".join(group.column("features").to_pylist())
            return pa.table({"features": pa.array([rows], pa.large_binary()).cast(pa.binary()), "labels": pa.array([group.column("label").to_pylist()], pa.list_(pa.int32()))})

        known = known_labels(labels)
        blocks = max(1, -(-known.count() // ROWS_PER_BLOCK))
        # The join moves features, which are shorter than texts.
        rows = map_batches(documents.select(F.col("doc_id").cast("long"), "text"), describe, "doc_id long, features binary").join(known, "doc_id")
        packed = rows.groupBy(F.pmod(F.xxhash64("doc_id", "features"), F.lit(blocks)).alias("block")).applyInArrow(
            pack, "features binary, labels array<int>")
        self.blocks = materialize(packed, "labelled-blocks")

    def total(self, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``part(features, labels)``, a vector, over all blocks."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = None
            for batch in batches:
                for rows, labels in zip(batch.column("features"), batch.column("labels"), strict=True):
                    labels = labels.values.to_numpy()
                    value = part(np.frombuffer(rows.as_buffer(), np.float32).reshape(len(labels), -1).astype(float), labels)
                    held = value if held is None else held + value
            if held is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(held))), pa.array(held.astype(float))], names=["place", "value"])

        sums = map_batches(self.blocks, add, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
        return np.array([value for _, value in sorted(sums.collect())])
