"""Publishing rows as messages on a topic."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.sources.topic import Topic


def encode_json(columns: Sequence[str]) -> Column:
    """UTF-8 JSON object of the given columns; nulls are written as JSON null
    (never NaN), text unchanged."""
    return F.encode(F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}), "UTF-8")


def write_topic(df: DataFrame, topic: Topic, extra: Sequence[str] = (), batch: str | None = None) -> None:
    """Write rows with ``key`` and ``value`` (binary; key may be null) to the
    topic, all of them, and flush. For a Kafka topic this is Spark's Kafka
    writer (which flushes its producer when the write finishes); for a folder
    topic the rows are appended as Parquet with the envelope columns plus the
    ``extra`` columns (e.g. the source position).

    Rows of a named ``batch`` replace what an earlier attempt at that batch
    wrote to a folder topic. Kafka keeps both attempts."""
    out = df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), *extra)
    if topic.is_kafka:
        writer = out.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers)
        for k, v in topic.kafka_options.items():
            writer = writer.option(k, v)
        writer.option("topic", topic.name).save()
        return
    out = out.withColumn("topic", F.lit(topic.name))
    if batch is None:
        out.write.mode("append").parquet(topic.path)
    else:
        out.write.mode("overwrite").parquet(os.path.join(topic.path, f"batch={batch}"))


def publish_bounded(
    df: DataFrame, topic: Topic, max_rows: int | None = None, order_by: Sequence[str] = (), extra: Sequence[str] = ()
) -> None:
    """Publish rows with ``key`` and ``value``; with ``max_rows`` only the first
    rows in ``order_by`` order (Spark keeps a per-task top-n, not a full sort).
    For a wall-clock budget over arriving files see
    :func:`tarnflow.streaming.landing.publish_for`."""
    if max_rows is not None:
        if not order_by:
            raise ValueError("a row budget needs an order")
        df = df.orderBy(*order_by).limit(max_rows)
    write_topic(df, topic, extra=extra)
