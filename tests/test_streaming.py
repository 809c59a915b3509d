"""Stream runs, restarts, replays and failure policies on a small topic."""

import datetime as dt
import json
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tarnflow.schema import ENVELOPE_SCHEMA
from tarnflow.sources.topic import Topic, read_topic
from tarnflow.streaming.batches import run_batches, stream_recorded_batches
from tarnflow.streaming.monitors import record_deliveries

T0 = dt.datetime(2026, 5, 4, 0, 0, 0)


def _msg(partition, offset, payload, minutes):
    value = None if payload is None else bytearray(json.dumps(payload).encode() if not isinstance(payload, bytes) else payload)
    return (None, value, "footpath_records", partition, offset, T0 + dt.timedelta(minutes=minutes), 0)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


@pytest.fixture
def topic(spark, scratch):
    """Three files of made-up messages; id 7 arrives late in file 2 with an
    earlier timestamp than its copy in file 1."""
    folder = os.path.join(scratch, "topic")
    _write(spark, folder, "f1", [_msg(0, 0, {"osm_id": 7, "surface": "mud"}, 50), _msg(0, 1, {"osm_id": 8}, 51)])
    # Made up: a truncated payload and a null one.
    _write(spark, folder, "f2", [_msg(1, 0, {"osm_id": 7, "surface": "sand"}, 10), _msg(1, 1, b"{broken", 60)])
    _write(spark, folder, "f3", [_msg(0, 2, {"osm_id": 9.0, "layer": -1.0}, 70), _msg(0, 3, None, 71)])
    return Topic(path=folder + "/*")


def _stream(spark, topic):
    return read_topic(spark, topic, streaming=True, max_files_per_trigger=1)


def _delivered(spark, path):
    try:
        return spark.read.parquet(os.path.join(path, "batch-*")).collect()
    except Exception:
        return []


def test_batches_restart_and_new_files(spark, scratch, topic):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    run_batches(_stream(spark, topic), record_deliveries(out), ck)
    rows = _delivered(spark, out)
    assert sorted({r.batch_id for r in rows}) == [0, 1, 2]
    assert len(rows) == 6
    run_batches(_stream(spark, topic), record_deliveries(out), ck)
    assert len(_delivered(spark, out)) == 6  # a restart on the same progress delivers nothing
    _write(spark, topic.path.rstrip("*").rstrip("/"), "f4", [_msg(2, 0, {"osm_id": 10}, 80)])
    run_batches(_stream(spark, topic), record_deliveries(out), ck)
    rows = _delivered(spark, out)
    assert len(rows) == 7 and max(r.batch_id for r in rows) == 3


class Boom(RuntimeError):
    """A write failure made up for the test."""


def _failing_once(loader, fail_ids):
    def sink(df, batch_id):
        if batch_id in fail_ids:
            raise Boom(f"write of batch {batch_id} failed")
        loader.load(df, batch_id)

    return sink


def test_recorded_batches_restart_at_the_failed_one(spark, scratch, topic):
    ranges = [(0, 0, 0, 2), (1, 0, 2, 3), (1, 1, 0, 1)]
    commits = spark.createDataFrame(ranges, "batch_id bigint, partition int, start_offset bigint, end_offset bigint")
    seen = []

    def sink(batch, batch_id):
        seen.append((batch_id, sorted((r.partition, r.offset) for r in batch.collect())))
        if len(seen) == 2:
            raise RuntimeError("write failed")

    with pytest.raises(StreamingQueryException):
        stream_recorded_batches(spark, topic, commits, sink, scratch)
    stream_recorded_batches(spark, topic, commits, sink, scratch)
    second = (1, [(0, 2), (1, 0)])
    assert seen == [(0, [(0, 0), (0, 1)]), second, second, (2, [(0, 3), (1, 1)])]


def test_stream_dedupe_matches_batch_across_batches(spark, data_dir, scratch):
    """The topic arrives day by day (by each partition's running maximum
    timestamp, so late messages come with the day they were sent in); the
    streamed result equals the one-pass result."""
    from pyspark.sql import Window

    from tarnflow.operators.dedupe import drop_repeats_within
    from tarnflow.streaming.dedupe import dedupe_stream

    msgs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "footpath_messages.parquet"))
    w = Window.partitionBy("topic", "partition").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    arrived = msgs.withColumn("_day", F.floor(F.unix_micros(F.max("timestamp").over(w)) / F.lit(86_400_000_000)))
    folder = os.path.join(scratch, "topic")
    for i, r in enumerate(arrived.select("_day").distinct().orderBy("_day").collect()):
        arrived.where(F.col("_day") == r._day).drop("_day").coalesce(1).write.parquet(os.path.join(folder, f"d{i:03d}"))
    topic = Topic(path=folder + "/*")
    stream = read_topic(spark, topic, streaming=True, max_files_per_trigger=5)
    rf = dedupe_stream(stream, os.path.join(scratch, "state"), os.path.join(scratch, "ck"))
    got = {tuple(r) for r in rf.kept.read().select("topic", "partition", "offset").collect()}
    want = {tuple(r) for r in drop_repeats_within(msgs, 3_600_000_000).select("topic", "partition", "offset").collect()}
    assert got == want


def test_stream_dedupe_loses_nothing_when_a_batch_is_retried(spark, scratch, monkeypatch):
    from tarnflow.streaming.dedupe import RepeatFilter

    def batch(*rows):
        return spark.createDataFrame(rows, "offset long, hour int, value string").selectExpr(
            "'t' AS topic", "0 AS partition", "offset", "timestamp_seconds(hour * 3600) AS timestamp", "encode(value, 'UTF-8') AS value")

    repeats = RepeatFilter(spark, scratch)
    repeats.load(batch((0, 100, "a"), (1, 102, "b"), (2, 102, "b")), 0)
    with monkeypatch.context() as broken:
        broken.setattr(RepeatFilter, "_decide", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            repeats.load(batch((3, 120, "c")), 1)
    repeats.load(batch((3, 120, "c")), 1)
    repeats.drain()
    assert sorted(r.offset for r in repeats.kept.read().collect()) == [0, 1, 3]


def test_archive_and_hourly_counts_survive_restart(spark, scratch, topic):
    from tarnflow.sinks.files import archive_topic
    from tarnflow.streaming.monitors import (
        drain_hourly_counts,
        query_watermark_micros,
        read_hourly_counts,
        run_hourly_counts,
    )

    arch, hourly = os.path.join(scratch, "archive"), os.path.join(scratch, "hourly")
    for run in range(2):  # the second run restarts on the same progress
        archive_topic(_stream(spark, topic), arch, os.path.join(scratch, "ck-archive")).awaitTermination()
        q = run_hourly_counts(_stream(spark, topic), hourly, os.path.join(scratch, "ck-hourly"))
        q.awaitTermination()
        drain_hourly_counts(read_topic(spark, topic, streaming=False), hourly, query_watermark_micros(q), str(run))
    archived = spark.read.parquet(arch).collect()
    assert len(archived) == 6 and {str(r.date) for r in archived} == {"2026-05-04"}
    counts = {r.window_start.hour: (r.messages, r.payload_bytes) for r in read_hourly_counts(spark, hourly).collect()}
    assert {h: n for h, (n, _) in counts.items()} == {0: 3, 1: 3}
