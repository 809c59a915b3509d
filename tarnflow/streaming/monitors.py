"""Streaming monitors over the topic."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# How late a message may arrive, relative to the latest timestamp seen, and
# still count in its hour.
LATENESS = "6 hours"


def hourly_counts(stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Messages and payload bytes per UTC hour of message time, with a
    watermark so that state for hours older than ``lateness`` is dropped."""
    return (
        stream.withWatermark("timestamp", lateness)
        .groupBy(F.window("timestamp", "1 hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("bigint").alias("payload_bytes"),
        )
        .select(F.col("window.start").alias("window_start"), "messages", "payload_bytes")
    )


def run_hourly_counts(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each hour's counts to ``path/final`` once the watermark has passed
    the hour (append mode; the file sink's commit log makes a restart neither
    lose nor repeat an hour). State for final hours is dropped."""
    writer = (
        hourly_counts(stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(os.path.join(path, "final"))


def query_watermark_micros(query: StreamingQuery) -> int | None:
    """The event-time watermark a finished or running query last reported."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark:
        return None
    ts = dt.datetime.strptime(mark, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1_000_000)


def drain_hourly_counts(messages: DataFrame, path: str, watermark_micros: int | None, run_id: str) -> None:
    """Close a bounded run: count the hours the watermark has not passed yet
    (the source has nothing more to deliver) from ``messages`` and keep them as
    this run's tail, ``path/tail/run=<run_id>``. Hours that a later run of the
    stream finalises take precedence over the tail when reading."""
    hour = 3_600_000_000
    tail = messages
    if watermark_micros is not None:
        start = (watermark_micros // hour) * hour
        tail = messages.where(F.unix_micros("timestamp") >= F.lit(start))
    counts = tail.groupBy(F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).cast("bigint").alias("payload_bytes"),
    )
    counts.select(F.col("window.start").alias("window_start"), "messages", "payload_bytes").write.mode(
        "errorifexists"
    ).parquet(os.path.join(path, "tail", f"run={run_id}"))


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """Counts per hour: final hours, then the latest run's tail for the rest."""
    schema = "window_start timestamp, messages bigint, payload_bytes bigint"
    try:
        final = spark.read.schema(schema).parquet(os.path.join(path, "final"))
    except AnalysisException:
        final = spark.createDataFrame([], schema)
    try:
        tails = spark.read.parquet(os.path.join(path, "tail"))
        latest = tails.agg(F.max("run").alias("run"))
        tail = tails.join(latest, "run", "left_semi").select("window_start", "messages", "payload_bytes")
        tail = tail.join(final.select("window_start"), "window_start", "left_anti")
    except AnalysisException:
        return final
    return final.unionByName(tail)


def record_deliveries(path: str):
    """A batch sink that logs which messages each micro-batch delivered."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select("topic", "partition", "offset", F.lit(batch_id).cast("bigint").alias("batch_id")).write.mode(
            "overwrite"
        ).parquet(os.path.join(path, f"batch-{batch_id:010d}"))

    return sink
