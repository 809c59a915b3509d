"""The keyed-load and topic jobs against row-by-row versions of their rules."""

import datetime as dt
import itertools
import math
import os

import pytest

from tarnflow.operators import history
from tarnflow.plans import load_jobs, topic_jobs
from tarnflow.schema import ENVELOPE_SCHEMA
from tarnflow.session import materialize
from tests import brute


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def msgs(folder):
    return brute.messages(folder)


@pytest.fixture(scope="module")
def table(folder):
    return brute.load(folder, "walkway_loaded")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def _rows_equal(got: dict, want: dict):
    assert set(got) == set(want)
    for k in want:
        assert all(_same(x, y) for x, y in zip(got[k], want[k])), (k, got[k], want[k])


def _as_table(df):
    return {r["osm_id"]: tuple(r) for r in df.collect()}


def test_check_primary_keys(spark, folder, msgs, table):
    want = brute.check_keys(msgs, {r["osm_id"] for r in table})
    got = {(r.topic, r.partition, r.offset): r.verdict for r in topic_jobs.check_primary_keys(spark, folder).collect()}
    assert got == want
    assert sum(v == "accepted" for v in got.values()) == len({m["norm"]["osm_id"] for m in msgs if m["reason"] is None} - {r["osm_id"] for r in table})


def test_ingest_topic(spark, folder, msgs, table):
    got = _as_table(load_jobs.ingest_topic_job(spark, folder))
    _rows_equal(got, brute.ingest(msgs, table))


def test_replay_changes_nothing(spark, folder, msgs, table):
    got = _as_table(load_jobs.replay_topic_from_start(spark, folder))
    _rows_equal(got, brute.ingest(msgs, table))


def test_reject_log_accounts_for_every_message(spark, folder, msgs, table):
    rejects = load_jobs.ingest_reject_log(spark, folder).collect()
    verdicts = brute.check_keys(msgs, {r["osm_id"] for r in table})
    reasons = {(m["topic"], m["partition"], m["offset"]): m["reason"] for m in msgs}
    want = {}
    for pos, v in verdicts.items():
        if v != "accepted":
            want[pos] = reasons[pos] or v
    got = {(r.topic, r.partition, r.offset): r.reason for r in rejects}
    assert len(rejects) == len(got)
    assert got == want


def test_upsert_latest(spark, folder, msgs, table):
    got = _as_table(load_jobs.upsert_latest_by_key(spark, folder))
    _rows_equal(got, brute.upsert(msgs, table))


def test_reconcile(spark, folder, msgs, table):
    got = {r.osm_id: r.status for r in topic_jobs.reconcile_topic_and_table(spark, folder).collect()}
    assert got == brute.reconcile(msgs, table)


def test_key_version_history(spark, folder, msgs):
    got = {
        (r.osm_id, r.version): [r.first_partition, r.first_offset, brute.micros(r.first_timestamp), r.messages]
        for r in topic_jobs.key_version_history(spark, folder).collect()
    }
    assert got == brute.versions(msgs)


def test_key_version_history_with_small_chunks(spark, folder, msgs):
    """Runs spanning many time chunks give the same versions."""
    from tarnflow.operators import history
    from tarnflow.plans.topic_jobs import _messages

    df = history.key_version_history(_messages(spark, folder), chunk_micros=3_600_000_000)
    got = {
        (r.osm_id, r.version): [r.first_partition, r.first_offset, brute.micros(r.first_timestamp), r.messages]
        for r in df.collect()
    }
    assert got == brute.versions(msgs)


def test_coordinate_validation(spark, folder, msgs):
    got = {(r.topic, r.partition, r.offset): (r.osm_id, r.problem) for r in topic_jobs.coordinate_validation(spark, folder).collect()}
    assert got == brute.coordinate_problems(msgs)


def test_column_profile(spark, folder, msgs):
    got = {r.field: (r.non_null, r.nulls, r.distinct_values) for r in topic_jobs.column_profile(spark, folder).collect()}
    assert got == brute.column_profile(msgs)


def test_top_repeated_keys(spark, folder, msgs):
    got = [(r.rank, r.osm_id, r.messages, r.share) for r in topic_jobs.top_repeated_keys(spark, folder).orderBy("rank").collect()]
    want = brute.top_keys(msgs)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-12 for g, w in zip(got, want))


def test_quarantine(spark, folder, msgs):
    got = {(r.topic, r.partition, r.offset): (r.reason, r.value) for r in topic_jobs.quarantine_bad_messages(spark, folder).collect()}
    want = {(m["topic"], m["partition"], m["offset"]): (m["reason"], m["value"]) for m in msgs if m["reason"]}
    assert got == want


def test_versions_within_and_across_chunks(spark, monkeypatch):
    """Made-up records of one id, one a second in chunks of four seconds. Only positions and
    digests are shuffled: once by chunk, once by id."""
    states = "abab bbbb bcbc ccaa abca".replace(" ", "")
    t0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    zero = {"a": "0.0", "b": "1.5", "c": "null"}
    rows = [
        (None, bytearray(b'{"osm_id": 7, "surface": "%s", "longitude": %s}' % (s.encode(), (("-" if n % 2 and s == "a" else "") + zero[s]).encode())),
         "footpath_records", 0, n, t0 + dt.timedelta(seconds=n), 0)
        for n, s in enumerate(states)
    ]
    shuffles = []

    def planned(df):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return df

    monkeypatch.setattr(history, "materialize", lambda df, name: materialize(planned(df), name))
    found = planned(history.key_version_history(spark.createDataFrame(rows, ENVELOPE_SCHEMA), chunk_micros=4_000_000))
    want, start = [], 0
    for version, (_, run) in enumerate(itertools.groupby(states), 1):
        n = len(list(run))
        want.append((version, start, n))
        start += n
    assert sorted((r.version, r.first_offset, r.messages) for r in found.collect()) == want
    assert sum(shuffles) == 2
