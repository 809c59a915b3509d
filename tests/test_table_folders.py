"""Streaming jobs over tables that are folders of several files. All rows are made up."""

import datetime as dt
import os

import pytest

from tarnflow.plans import load_jobs
from tarnflow.schema import ENVELOPE_SCHEMA

T0 = dt.datetime(2026, 5, 4)


@pytest.fixture
def folder(spark, scratch):
    """Six messages in two partitions, in a folder of three files."""
    rows = [(None, bytearray(b'{"osm_id": %d}' % n), "footpath_records", n % 2, n // 2, T0 + dt.timedelta(minutes=n), 0) for n in range(6)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartition(3, "offset").write.parquet(os.path.join(scratch, "footpath_messages.parquet"))
    return scratch


def _positions(rows):
    return sorted((r.partition, r.offset) for r in rows.collect())


ALL = [(p, o) for p in range(2) for o in range(3)]


def test_archive(spark, folder):
    assert _positions(load_jobs.archive_topic_to_files(spark, folder)) == ALL


def test_console_preview(spark, folder):
    assert sorted(r.osm_id for r in load_jobs.console_preview(spark, folder).collect()) == list(range(6))


def test_read_topic(spark, folder):
    assert _positions(load_jobs.read_topic_stream(spark, folder)) == ALL


def test_resume_after_stop(spark, folder):
    commits = [(0, "footpath_records", 0, 0, 2, T0, T0), (1, "footpath_records", 0, 2, 3, T0, None)]
    spark.createDataFrame(
        commits, "batch_id long, topic string, partition int, start_offset long, end_offset long, planned_at timestamp, committed_at timestamp"
    ).write.parquet(os.path.join(folder, "stream_commits.parquet"))
    got = {(r.partition, r.offset): r.redelivered for r in load_jobs.resume_ingest_after_stop(spark, folder).collect()}
    assert got == {(0, 2): True, (1, 0): False, (1, 1): False, (1, 2): False}


def test_run_micro_batches(spark, folder):
    rows = load_jobs.run_micro_batches(spark, folder)
    assert _positions(rows) == ALL
    assert {r.batch_id for r in rows.collect()} == {0}
