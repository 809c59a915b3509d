"""Row-by-row Python versions of the footpath jobs, written straight from
their rules over plain lists, for comparison with the Spark jobs."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.rowwise_decode import FIELDS, decode, parse

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
NON_KEY = FIELDS[1:]


def micros(ts) -> int:
    return int(ts.timestamp() * 1_000_000) if ts.tzinfo else int(
        (ts - ts.__class__(1970, 1, 1)).total_seconds() * 1_000_000
    )


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def messages(data_dir: str) -> list[dict]:
    out = []
    for m in load(data_dir, "footpath_messages"):
        m = dict(m)
        m["ts"] = micros(m["timestamp"])
        m["order"] = (m["ts"], m["partition"], m["offset"], m["topic"])
        m["norm"] = decode(m["value"], True)
        m["strict"] = decode(m["value"], False)
        m["unreadable"] = parse(m["value"])[1]
        m["reason"] = m["unreadable"] or (None if m["norm"]["osm_id"] is not None else "null_key")
        out.append(m)
    return out


def check_keys(msgs, loaded: set[int]):
    """(topic, partition, offset) -> verdict."""
    first = {}
    for m in msgs:
        k = m["norm"]["osm_id"] if m["reason"] is None else None
        if k is not None and (k not in first or m["order"] < first[k]):
            first[k] = m["order"]
    out = {}
    for m in msgs:
        pos = (m["topic"], m["partition"], m["offset"])
        k = m["norm"]["osm_id"] if m["reason"] is None else None
        if k is None:
            out[pos] = "null_key"
        elif k in loaded:
            out[pos] = "already_loaded"
        elif first[k] == m["order"]:
            out[pos] = "accepted"
        else:
            out[pos] = "duplicate_in_batch"
    return out


def table_row(rec: dict) -> tuple:
    return tuple(rec[f] for f in FIELDS)


def ingest(msgs, table: list[dict]) -> dict[int, tuple]:
    """osm_id -> row after loading every message under the key rules."""
    out = {r["osm_id"]: tuple(r[f] for f in FIELDS) for r in table}
    verdicts = check_keys(msgs, set(out))
    for m in msgs:
        if verdicts[(m["topic"], m["partition"], m["offset"])] == "accepted":
            out[m["norm"]["osm_id"]] = table_row(m["norm"])
    return out


def upsert(msgs, table: list[dict]) -> dict[int, tuple]:
    out = {r["osm_id"]: tuple(r[f] for f in FIELDS) for r in table}
    latest = {}
    for m in msgs:
        k = m["norm"]["osm_id"]
        if k is not None and (k not in latest or m["order"] > latest[k]["order"]):
            latest[k] = m
    for k, m in latest.items():
        out[k] = table_row(m["norm"])
    return out


def f32(x):
    from tests.rowwise_decode import f32 as _f

    return None if x is None else _f(x)


def versions(msgs):
    by_id = defaultdict(list)
    for m in msgs:
        if m["norm"]["osm_id"] is not None:
            by_id[m["norm"]["osm_id"]].append(m)
    out = {}
    for k, ms in by_id.items():
        ms.sort(key=lambda m: m["order"])
        v, prev = 0, object()
        for m in ms:
            rec = tuple(m["norm"][f] for f in NON_KEY)
            if rec != prev:
                v += 1
                out[(k, v)] = [m["partition"], m["offset"], m["ts"], 0]
            out[(k, v)][3] += 1
            prev = rec
    return out


def reconcile(msgs, table):
    latest = {}
    for m in msgs:
        k = m["norm"]["osm_id"]
        if k is not None and (k not in latest or m["order"] > latest[k]["order"]):
            latest[k] = m
    rows = {r["osm_id"]: r for r in table}
    out = {}
    for k in set(latest) | set(rows):
        if k not in rows:
            out[k] = "only_topic"
        elif k not in latest:
            out[k] = "only_table"
        else:
            r = rows[k]
            t = tuple(f32(r[f]) if f in ("longitude", "latitude") else r[f] for f in NON_KEY)
            mm = tuple(latest[k]["norm"][f] for f in NON_KEY)
            out[k] = "same" if t == mm else "differs"
    return out


def coordinate_problems(msgs):
    out = {}
    for m in msgs:
        r = m["norm"]
        if r["osm_id"] is None:
            continue
        lon, lat = r["longitude"], r["latitude"]
        p = None
        if lon is None or lat is None:
            p = "missing"
        elif lon == 0 and lat == 0:
            p = "zero"
        elif not (-180 <= lon <= 180) or not (-90 <= lat <= 90):
            p = "out_of_range"
        if p:
            out[(m["topic"], m["partition"], m["offset"])] = (r["osm_id"], p)
    return out


def column_profile(msgs):
    out = {}
    for f in FIELDS:
        vals = [m["strict"][f] for m in msgs]
        nn = [v for v in vals if v is not None]
        if f in ("longitude", "latitude"):
            distinct = {("nan" if math.isnan(v) else (0.0 if v == 0 else v)) for v in nn}
        else:
            distinct = set(nn)
        out[f] = (len(nn), len(vals) - len(nn), len(distinct))
    return out


def top_keys(msgs, n=20):
    c = Counter(m["norm"]["osm_id"] for m in msgs)
    total = len(msgs)
    ranked = sorted(((k, v) for k, v in c.items() if k is not None), key=lambda kv: (-kv[1], kv[0]))[:n]
    return [(i + 1, k, v, v / total) for i, (k, v) in enumerate(ranked)]


def batches(data_dir, msgs, include_rest=False):
    """Recorded batches of the progress log, in batch-id order, as message lists."""
    commits = load(data_dir, "stream_commits")
    ranges = defaultdict(list)
    for c in commits:
        ranges[c["batch_id"]].append(c)
    out, covered = [], set()
    for b in sorted(ranges):
        sel = []
        for m in msgs:
            for c in ranges[b]:
                if c["topic"] == m["topic"] and c["partition"] == m["partition"] and c["start_offset"] <= m["offset"] < c["end_offset"]:
                    sel.append(m)
                    covered.add((m["topic"], m["partition"], m["offset"]))
                    break
        out.append((b, sel))
    if include_rest:
        out.append((max(ranges) + 1, [m for m in msgs if (m["topic"], m["partition"], m["offset"]) not in covered]))
    return out


def sequential_load(batch_list, table, skip=()):
    """Load batches one after another, each judged against the table as it
    then stands; batches in ``skip`` write nothing."""
    out = {r["osm_id"]: tuple(r[f] for f in FIELDS) for r in table}
    for b, ms in batch_list:
        if b in skip:
            continue
        verdicts = check_keys(ms, set(out))
        for m in ms:
            if verdicts[(m["topic"], m["partition"], m["offset"])] == "accepted":
                out[m["norm"]["osm_id"]] = table_row(m["norm"])
    return out
