"""Streaming and keyed-load jobs over the footpath tables.

Each job works in a fresh folder under the session's checkpoint root (see
:func:`tarnflow.session.new_work_dir`): its target table, progress, staged
batches and logs live there, and the job returns the table or log it produced.
"""

from __future__ import annotations

import os

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions import records as R
from tarnflow.plans.tables import messages_topic, read_table
from tarnflow.schema import CLEAN_RECORDS_TOPIC, MESSAGE_ID, RECORD_FIELDS, RECORD_SCHEMA
from tarnflow.session import new_work_dir
from tarnflow.sinks import files
from tarnflow.sinks.console import print_batch
from tarnflow.sinks.keyed_table import KeyedTable
from tarnflow.sinks.logs import failed_batch_log, reject_log
from tarnflow.sinks.topic_writer import encode_json, write_topic
from tarnflow.sources.topic import EARLIEST, Topic, read_topic
from tarnflow.streaming.batches import recorded_batches, run_batches, stream_recorded_batches
from tarnflow.streaming.ingest import KeyedLoader, ingest_topic
from tarnflow.streaming.monitors import (
    drain_hourly_counts,
    query_watermark_micros,
    read_hourly_counts,
    record_deliveries,
    run_hourly_counts,
)


def _target(spark: SparkSession, tables_dir: str, work: str) -> KeyedTable:
    """The keyed walkway table, created and holding walkway_loaded's rows, as
    the target stands before a load."""
    table = KeyedTable(spark, os.path.join(work, "walkway"))
    if table.ensure():
        table.seed(read_table(spark, tables_dir, "walkway_loaded"))
    return table


def read_topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message exactly once, read as a stream from the earliest offsets
    and copied by the exactly-once file sink."""
    work = new_work_dir(spark, "read_topic")
    stream = read_topic(spark, messages_topic(tables_dir), streaming=True, starting_offsets="earliest")
    out = os.path.join(work, "messages")
    q = stream.writeStream.format("parquet").option("checkpointLocation", os.path.join(work, "progress")).trigger(
        availableNow=True
    ).start(out)
    q.awaitTermination()
    return spark.read.parquet(out)


def provision_walkway_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ensure the keyed table exists (created only when absent) over the
    existing walkway rows; a second ensure leaves it unchanged."""
    work = new_work_dir(spark, "provision")
    table = _target(spark, tables_dir, work)
    table.ensure()
    return table.read()


def _ingest(spark, tables_dir, work, checkpoint="progress"):
    table = _target(spark, tables_dir, work)
    rejects = reject_log(spark, os.path.join(work, "rejects"))
    ingest_topic(spark, messages_topic(tables_dir), table, os.path.join(work, checkpoint), rejects=rejects)
    return table, rejects


def ingest_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The walkway table after streaming the whole topic into it."""
    table, _ = _ingest(spark, tables_dir, new_work_dir(spark, "ingest"))
    return table.read()


def ingest_reject_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message the keyed ingest did not load, with its reason."""
    _, rejects = _ingest(spark, tables_dir, new_work_dir(spark, "ingest"))
    return rejects.read().select(*MESSAGE_ID, "osm_id", "reason")


def replay_topic_from_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, then read the whole topic again under a new progress folder;
    the old progress is kept and the target does not change."""
    work = new_work_dir(spark, "replay")
    table, rejects = _ingest(spark, tables_dir, work, "progress")
    ingest_topic(spark, messages_topic(tables_dir), table, os.path.join(work, "progress-replay"), rejects=rejects)
    return table.read()


def upsert_latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the topic into the table so each id holds its latest record."""
    work = new_work_dir(spark, "upsert")
    table = _target(spark, tables_dir, work)
    loader = KeyedLoader(table, os.path.join(work, "batches"), keep="last")
    stream = read_topic(spark, messages_topic(tables_dir), streaming=True)
    run_batches(stream, loader.load, os.path.join(work, "progress"))
    return table.read()


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the accepted records of the first recorded micro-batch."""
    work = new_work_dir(spark, "append")
    table = _target(spark, tables_dir, work)
    loader = KeyedLoader(table, os.path.join(work, "batches"), revise=False)
    commits = read_table(spark, tables_dir, "stream_commits").where(F.col("batch_id") == 0)
    recorded_batches(spark, messages_topic(tables_dir), commits, loader.load)
    return table.read()


def idempotent_batch_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every recorded batch, then run them all again under the same ids."""
    work = new_work_dir(spark, "rewrite")
    table = _target(spark, tables_dir, work)
    loader = KeyedLoader(table, os.path.join(work, "batches"), revise=False)
    commits = read_table(spark, tables_dir, "stream_commits")
    for _ in range(2):
        recorded_batches(spark, messages_topic(tables_dir), commits, loader.load, together=loader.load_together)
    return table.read()


class InjectedWriteError(RuntimeError):
    """A write failure raised on purpose by the error-policy jobs."""


def _failing(loader: KeyedLoader, fail_batches):
    """The loader's sinks for one batch and for several, failing where asked."""
    def one(batch, batch_id):
        if batch_id in fail_batches:
            raise InjectedWriteError(f"write of batch {batch_id} failed")
        loader.load(batch, batch_id)

    def several(batches, ids):
        if not fail_batches.isdisjoint(ids):
            raise InjectedWriteError(f"write of batches {ids[0]} to {ids[-1]} failed")
        loader.load_together(batches, ids)

    return one, several


def _sink_error_run(spark, tables_dir, on_error, fail_batches):
    work = new_work_dir(spark, f"sink-{on_error}")
    table = _target(spark, tables_dir, work)
    loader = KeyedLoader(table, os.path.join(work, "batches"), revise=False)
    failed = failed_batch_log(spark, os.path.join(work, "failed_batches"))
    commits = read_table(spark, tables_dir, "stream_commits")
    one, several = _failing(loader, set(fail_batches))
    try:
        stream_recorded_batches(
            spark, messages_topic(tables_dir), commits, one, work, together=several, on_error=on_error, failed=failed)
    except StreamingQueryException as err:
        if on_error != "fail" or InjectedWriteError.__name__ not in str(err):
            raise
    return table, failed


def sink_error_fail(spark: SparkSession, tables_dir: str, fail_batches=(1,)) -> DataFrame:
    """The target after a run that stops at the first failing batch write."""
    table, _ = _sink_error_run(spark, tables_dir, "fail", fail_batches)
    return table.read()


def sink_error_skip(spark: SparkSession, tables_dir: str, fail_batches=(1,)) -> DataFrame:
    """The target after a run that logs failing batch writes and goes on."""
    table, _ = _sink_error_run(spark, tables_dir, "skip", fail_batches)
    return table.read()


def sink_error_quarantine(spark: SparkSession, tables_dir: str, fail_batches=(1,)) -> DataFrame:
    """The failed-batch log of a run that diverts failing batches and goes on."""
    _, failed = _sink_error_run(spark, tables_dir, "quarantine", fail_batches)
    return failed.read().select(*MESSAGE_ID, "batch_id", "error")


def run_micro_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which micro-batch delivered each message of the topic stream."""
    work = new_work_dir(spark, "batches")
    stream = read_topic(spark, messages_topic(tables_dir), streaming=True)
    out = os.path.join(work, "delivered")
    run_batches(stream, record_deliveries(out), os.path.join(work, "progress"))
    return spark.read.parquet(os.path.join(out, "batch-*")).select(*MESSAGE_ID, F.col("batch_id").cast("bigint"))


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str, tolerate_loss: bool = False) -> DataFrame:
    """Restart from the stopped run's progress log: per partition from the end
    of its last committed batch (or the earliest offset), flagging messages
    that an uncommitted batch had already planned. Refuses to resume when
    messages after the recorded progress are already gone from the topic,
    unless ``tolerate_loss``."""
    from tarnflow.operators.topic_stats import assert_no_data_loss, committed_progress, data_loss_check

    work = new_work_dir(spark, "resume")
    commits = read_table(spark, tables_dir, "stream_commits")
    topic = messages_topic(tables_dir)
    messages = read_topic(spark, topic, streaming=False)
    assert_no_data_loss(data_loss_check(messages, commits), tolerate_loss)
    # One row per topic partition: the offsets the restarted stream begins at.
    # Partitions added since the stop are read from their start.
    resume = {r.partition: EARLIEST for r in messages.select("partition").distinct().collect()}
    resume |= {r.partition: r.resume_offset for r in committed_progress(commits).where(
        F.col("topic") == topic.name).collect()}
    stream = read_topic(spark, topic, streaming=True, starting_offsets=resume)
    out = os.path.join(work, "delivered")
    run_batches(stream, record_deliveries(out), os.path.join(work, "progress"))
    delivered = spark.read.parquet(os.path.join(out, "batch-*"))
    pending = commits.where(F.col("committed_at").isNull()).select(
        F.col("topic").alias("_t"), F.col("partition").alias("_p"), "start_offset", "end_offset"
    )
    flagged = delivered.join(
        pending,
        (delivered["topic"] == pending["_t"])
        & (delivered["partition"] == pending["_p"])
        & (delivered["offset"] >= pending["start_offset"])
        & (delivered["offset"] < pending["end_offset"]),
        "left",
    )
    return flagged.groupBy(*MESSAGE_ID).agg(F.max(F.col("_t").isNotNull()).alias("redelivered"))


def console_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print every decoded micro-batch in full; returns the rows printed."""
    work = new_work_dir(spark, "console")
    stream = R.decode_messages(read_topic(spark, messages_topic(tables_dir), streaming=True), keep=())
    shown = os.path.join(work, "shown")

    def sink(batch, batch_id):
        path = os.path.join(shown, f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(path)
        print_batch(spark.read.parquet(path), batch_id, truncate=False)

    run_batches(stream, sink, os.path.join(work, "progress"))
    return spark.read.parquet(shown).select(*RECORD_FIELDS)


def write_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish decodable, keyed records to the clean topic, keyed by id."""
    work = new_work_dir(spark, "clean-topic")
    decoded = R.decode_messages(read_topic(spark, messages_topic(tables_dir), streaming=False), normalize=True)
    keyed = decoded.where(F.col("osm_id").isNotNull()).select(
        F.encode(F.col("osm_id").cast("string"), "UTF-8").alias("key"),
        encode_json(RECORD_FIELDS).alias("value"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    clean = Topic(name=CLEAN_RECORDS_TOPIC, path=os.path.join(work, "topic"))
    write_topic(keyed, clean, extra=("source_partition", "source_offset"))
    written = spark.read.parquet(clean.path)
    return written.select(
        "source_partition", "source_offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def append_csv_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append decoded records batch by batch (the recorded batches, then the
    rest) to a headerless CSV folder; returns the folder read back."""
    work = new_work_dir(spark, "csv")
    path = os.path.join(work, "records_csv")
    commits = read_table(spark, tables_dir, "stream_commits")

    def sink(batch, _):
        files.append_csv(R.decode_messages(batch, keep=()), path)

    recorded_batches(spark, messages_topic(tables_dir), commits, sink, together=sink, include_rest=True)
    return files.read_csv(spark, path, RECORD_SCHEMA)


def archive_topic_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the raw topic into a date-partitioned folder; read it back."""
    work = new_work_dir(spark, "archive")
    path = os.path.join(work, "archive")
    stream = read_topic(spark, messages_topic(tables_dir), streaming=True)
    files.archive_topic(stream, path, os.path.join(work, "progress")).awaitTermination()
    return spark.read.parquet(path).select("topic", "partition", "offset", "key", "value", "timestamp", "date")


def messages_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming hourly message and byte counts, each hour emitted once final;
    the bounded run is drained at the end. Returns the count per hour."""
    work = new_work_dir(spark, "hourly")
    path = os.path.join(work, "hourly")
    topic = messages_topic(tables_dir)
    query = run_hourly_counts(read_topic(spark, topic, streaming=True), path, os.path.join(work, "progress"))
    query.awaitTermination()
    drain_hourly_counts(read_topic(spark, topic, streaming=False), path, query_watermark_micros(query), "0")
    return read_hourly_counts(spark, path)


def dedupe_stream_within_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic stream without payloads repeated within an hour; the kept messages."""
    from tarnflow.streaming.dedupe import dedupe_stream

    work = new_work_dir(spark, "dedupe")
    stream = read_topic(spark, messages_topic(tables_dir), streaming=True)
    rf = dedupe_stream(stream, os.path.join(work, "state"), os.path.join(work, "progress"))
    return rf.kept.read().select(*MESSAGE_ID)
