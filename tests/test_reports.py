"""Reports and batch-replay jobs against row-by-row versions of their rules."""

import json
import math
import os
from collections import Counter, defaultdict

import pytest

from tarnflow.plans import load_jobs, topic_jobs
from tests import brute
from tests.rowwise_decode import FIELDS, parse


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def msgs(folder):
    return brute.messages(folder)


@pytest.fixture(scope="module")
def table(folder):
    return brute.load(folder, "walkway_loaded")


def pos(m):
    return (m["topic"], m["partition"], m["offset"])


def _table(df):
    return {r["osm_id"]: tuple(r) for r in df.collect()}


def _eq_rows(got, want):
    assert set(got) == set(want)
    for k in want:
        for a, b in zip(got[k], want[k]):
            assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b)), (k, got[k], want[k])


def test_key_value_mismatch(spark, folder, msgs):
    want = {}
    for m in msgs:
        if m["key"] is None:
            continue
        try:
            kt = bytes(m["key"]).decode("utf-8")
        except UnicodeDecodeError:
            kt = None
        i = m["norm"]["osm_id"]
        if i is None or kt is None or kt != str(i):
            want[pos(m)] = (kt, i)
    got = {(r.topic, r.partition, r.offset): (r.key_text, r.osm_id) for r in topic_jobs.key_value_mismatch(spark, folder).collect()}
    assert got == want


def _objects(msgs):
    for m in msgs:
        obj, why = parse(m["value"])
        if why is None:
            yield m, obj


def test_unknown_fields(spark, folder, msgs):
    counts, first = Counter(), {}
    for m, obj in _objects(msgs):
        for k in set(obj) - set(FIELDS):
            counts[k] += 1
            first[k] = min(first.get(k, m["ts"]), m["ts"])
    got = {r.field: (r.messages, brute.micros(r.first_seen)) for r in topic_jobs.unknown_fields_report(spark, folder).collect()}
    assert got == {k: (counts[k], first[k]) for k in counts}


def _wrong(field, v):
    if v is None or (isinstance(v, tuple) and v[0] == "C" and v[1] == "NaN"):
        return False
    if field == "osm_id":
        return not (isinstance(v, tuple) and v[0] == "I" and brute.INT_MIN <= int(v[1]) <= brute.INT_MAX)
    if field in ("longitude", "latitude"):
        return not (isinstance(v, tuple) and v[0] in ("I", "F"))
    return not (isinstance(v, str) or (isinstance(v, tuple) and v[0] in ("I", "F")))


def test_field_type_error_counts(spark, folder, msgs):
    want = Counter()
    for _, obj in _objects(msgs):
        for f in FIELDS:
            if f in obj and _wrong(f, obj[f]):
                want[f] += 1
    got = {r.field: r.messages for r in topic_jobs.field_type_error_counts(spark, folder).collect()}
    assert got == {f: want[f] for f in FIELDS}


def test_decode_with_corrupt_flag(spark, folder, msgs):
    got = {(r.topic, r.partition, r.offset): (r.corrupt, r.raw) for r in topic_jobs.decode_with_corrupt_flag(spark, folder).collect()}
    for m in msgs:
        obj, why = parse(m["value"])
        corrupt = why is not None or any(f in obj and _wrong(f, obj[f]) for f in FIELDS)
        raw = None
        if corrupt and why not in ("invalid_utf8", "null_value"):
            raw = bytes(m["value"]).decode("utf-8")
        elif corrupt and why == "null_value" and m["value"] is not None:
            raw = ""
        assert got[pos(m)] == (corrupt, raw), (m["value"], got[pos(m)])


def test_key_overflow(spark, folder, msgs):
    want = {}
    for m, obj in _objects(msgs):
        v = obj.get("osm_id")
        if isinstance(v, tuple) and v[0] == "I" and not (brute.INT_MIN <= int(v[1]) <= brute.INT_MAX):
            want[pos(m)] = int(v[1])
    got = {(r.topic, r.partition, r.offset): r.osm_id for r in topic_jobs.key_overflow_messages(spark, folder).collect()}
    assert got == want


def test_invalid_utf8(spark, folder, msgs):
    want = {pos(m): len(m["value"]) for m in msgs if m["unreadable"] == "invalid_utf8"}
    got = {(r.topic, r.partition, r.offset): r.length for r in topic_jobs.invalid_utf8_messages(spark, folder).collect()}
    assert got == want


def test_reject_reason_summary(spark, folder, msgs, table):
    verdicts = brute.check_keys(msgs, {r["osm_id"] for r in table})
    want = Counter(m["reason"] or verdicts[pos(m)] for m in msgs)
    got = {r.outcome: r.messages for r in topic_jobs.reject_reason_summary(spark, folder).collect()}
    assert len(got) == 7 and sum(got.values()) == len(msgs)
    assert {k: v for k, v in got.items() if v} == dict(want)


def test_batch_audit(spark, folder, msgs):
    commits = brute.load(folder, "stream_commits")
    committed = defaultdict(lambda: True)
    for c in commits:
        committed[c["batch_id"]] &= c["committed_at"] is not None
    want = {}
    for b, ms in brute.batches(folder, msgs):
        unread = sum(m["unreadable"] is not None for m in ms)
        nk = sum(m["reason"] == "null_key" for m in ms)
        want[b] = (committed[b], len(ms), unread, nk)
    got = {r.batch_id: (r.committed, r.messages, r.unreadable, r.null_key) for r in topic_jobs.batch_audit(spark, folder).collect()}
    assert got == want


def test_approximations(spark, folder, msgs):
    keyed = [m["norm"]["osm_id"] for m in msgs if m["norm"]["osm_id"] is not None]
    c = Counter(keyed)
    heavy = {k: v / len(keyed) for k, v in c.items() if v / len(keyed) >= 0.01}
    got = {r.osm_id: r.share for r in topic_jobs.approx_key_frequency(spark, folder).collect()}
    assert set(heavy) <= set(got)
    for k, s in got.items():
        true = c[k] / len(keyed)
        assert true >= 0.005 and abs(s - true) <= 0.05 * true
    per_day = defaultdict(set)
    for m in msgs:
        if m["norm"]["osm_id"] is not None:
            per_day[m["timestamp"].date()].add(m["norm"]["osm_id"])
    est = {r.day: r.distinct_ids for r in topic_jobs.approx_distinct_keys_per_day(spark, folder).collect()}
    assert set(est) == set(per_day)
    for d, ids in per_day.items():
        assert abs(est[d] - len(ids)) <= 0.05 * len(ids)


def test_dedupe_within_hour(spark, folder, msgs):
    kept = set()
    seen = defaultdict(list)
    for m in sorted(msgs, key=lambda m: m["order"]):
        v = m["value"]
        if v is None or len(v) == 0:
            kept.add(pos(m))
            continue
        if not any(m["ts"] - t <= 3_600_000_000 for t in seen[bytes(v)]):
            kept.add(pos(m))
        seen[bytes(v)].append(m["ts"])
    got = {(r.topic, r.partition, r.offset) for r in topic_jobs.dedupe_within_hour(spark, folder).collect()}
    assert got == kept


def test_append_table(spark, folder, msgs, table):
    first = [(b, ms) for b, ms in brute.batches(folder, msgs) if b == 0]
    _eq_rows(_table(load_jobs.append_table(spark, folder)), brute.sequential_load(first, table))


def test_idempotent_rewrite(spark, folder, msgs, table):
    want = brute.sequential_load(brute.batches(folder, msgs), table)
    _eq_rows(_table(load_jobs.idempotent_batch_rewrite(spark, folder)), want)


def test_sink_errors(spark, folder, msgs, table):
    bl = brute.batches(folder, msgs, include_rest=True)
    fail = load_jobs.sink_error_fail(spark, folder)
    _eq_rows(_table(fail), brute.sequential_load([b for b in bl if b[0] < 1], table))
    skip = load_jobs.sink_error_skip(spark, folder)
    _eq_rows(_table(skip), brute.sequential_load(bl, table, skip={1}))
    quarantined = load_jobs.sink_error_quarantine(spark, folder).collect()
    failed = {pos(m) for b, ms in bl if b == 1 for m in ms}
    assert {(r.topic, r.partition, r.offset) for r in quarantined} == failed
    assert len(quarantined) == len(failed) and all(r.batch_id == 1 and r.error for r in quarantined)


def test_write_topic(spark, folder, msgs):
    got = {(r.source_partition, r.source_offset): (r.key, json.loads(r.value)) for r in topic_jobs_write(spark, folder)}
    want = {(m["partition"], m["offset"]): m["norm"] for m in msgs if m["norm"]["osm_id"] is not None}
    assert set(got) == set(want)
    for k, rec in want.items():
        key, value = got[k]
        assert key == str(rec["osm_id"]) and set(value) == set(FIELDS)
        for f in FIELDS:
            v = value[f]
            if f in ("longitude", "latitude") and v is not None:
                v = brute.f32(v)
            assert v == rec[f], (k, f, v, rec[f])


def topic_jobs_write(spark, folder):
    return load_jobs.write_topic_job(spark, folder).collect()


def test_csv_round_trip(spark, folder, msgs):
    rows = load_jobs.append_csv_folder(spark, folder).collect()

    def key(t):
        return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in t)

    got = Counter(key(tuple(r)) for r in rows)
    want = Counter(key(tuple(m["strict"][f] for f in FIELDS)) for m in msgs)
    assert got == want


def test_category_variants(spark, folder, msgs, table):
    fields = ("osm_type", "surface", "highway", "tunnel", "bridge", "geom_type")
    topic, rows = Counter(), Counter()
    for m in msgs:
        for f in fields:
            if m["norm"][f] is not None:
                topic[(f, m["norm"][f])] += 1
    for r in table:
        for f in fields:
            if r[f] is not None:
                rows[(f, r[f])] += 1
    spellings = defaultdict(set)
    for f, v in set(topic) | set(rows):
        spellings[(f, v.strip(" ").lower())].add(v)
    want = {
        (f, c, v): (topic[(f, v)], rows[(f, v)])
        for (f, c), vs in spellings.items() if len(vs) >= 2 for v in vs
    }
    got = {(r.field, r.canonical, r.variant): (r.topic_messages, r.table_rows) for r in topic_jobs.category_variants(spark, folder).collect()}
    assert got == want
