"""Jobs that deliver the batches of a progress log several at once. All rows are made up."""

import datetime as dt
import os

import pytest

from tarnflow.plans import load_jobs
from tarnflow.schema import ENVELOPE_SCHEMA, TABLE_SCHEMA
from tarnflow.streaming import batches

T0 = dt.datetime(2026, 5, 4)


@pytest.fixture
def folder(spark, scratch):
    """Eight batches of one message. Two batches in turn share an id, and the later one has
    the earlier timestamp, so the result shows in which order they were judged."""
    rows = [
        (None, bytearray(b'{"osm_id": %d, "surface": "s%d"}' % (n // 2, n)), "footpath_records", 0, n, T0 - dt.timedelta(minutes=n), 0)
        for n in range(8)
    ]
    commits = [(n, "footpath_records", 0, n, n + 1, T0, T0) for n in range(8)]
    span = "batch_id long, topic string, partition int, start_offset long, end_offset long, planned_at timestamp, committed_at timestamp"
    for name, table in (
        ("footpath_messages", spark.createDataFrame(rows, ENVELOPE_SCHEMA)),
        ("stream_commits", spark.createDataFrame(commits, span)),
        ("walkway_loaded", spark.createDataFrame([], TABLE_SCHEMA)),
    ):
        table.coalesce(1).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch


@pytest.fixture
def deliveries(monkeypatch):
    """The batch ids of each group that a loader gets."""
    seen, load = [], load_jobs.KeyedLoader.load_together
    monkeypatch.setattr(load_jobs.KeyedLoader, "load_together", lambda self, rows, ids: (seen.append(ids), load(self, rows, ids)))
    return seen


def _surfaces(table):
    return {r.osm_id: r.surface for r in table.collect()}


def test_rewrite(spark, folder, deliveries):
    table = load_jobs.idempotent_batch_rewrite(spark, folder)
    assert _surfaces(table) == {0: "s0", 1: "s2", 2: "s4", 3: "s6"}
    assert deliveries == 2 * [[0, 1], [2, 3], [4, 5], [6, 7]]


def test_quarantine(spark, folder, deliveries):
    rows = load_jobs.sink_error_quarantine(spark, folder, fail_batches=(0,)).collect()
    assert [(r.offset, r.batch_id) for r in rows] == [(0, 0)]
    assert deliveries == [[2, 3], [4, 5], [6, 7]]


def test_skip(spark, folder, deliveries):
    table = load_jobs.sink_error_skip(spark, folder, fail_batches=(0,))
    assert _surfaces(table) == {0: "s1", 1: "s2", 2: "s4", 3: "s6"}
    assert deliveries == [[2, 3], [4, 5], [6, 7]]


def test_batches_after_a_failed_one_go_together(spark, folder, deliveries, monkeypatch):
    monkeypatch.setattr(batches, "STEPS", 1)
    table = load_jobs.sink_error_skip(spark, folder, fail_batches=(1,))
    assert _surfaces(table) == {0: "s0", 1: "s2", 2: "s4", 3: "s6"}
    assert deliveries == [[2, 3, 4, 5, 6, 7]]


def test_fail_keeps_the_batches_before(spark, folder):
    assert _surfaces(load_jobs.sink_error_fail(spark, folder, fail_batches=(3,))) == {0: "s0", 1: "s2"}


def test_append_csv(spark, folder, monkeypatch):
    appends, append = [], load_jobs.files.append_csv
    monkeypatch.setattr(load_jobs.files, "append_csv", lambda rows, path: (appends.append(path), append(rows, path)))
    assert sorted(r.surface for r in load_jobs.append_csv_folder(spark, folder).collect()) == [f"s{n}" for n in range(8)]
    assert len(appends) == 5  # four for the recorded batches, one for the rest
