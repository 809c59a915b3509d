"""Network jobs against row-by-row versions of their rules."""

import collections
import math
import os
import random
import re
import unicodedata

import pytest

from tarnflow.functions.geometry import lines_length, wkt_lines
from tarnflow.functions.sphere import cell, cells_within
from tarnflow.operators.nearest import _within_limit, nearest_step_free_paths
from tarnflow.operators.segments import join_path_segments
from tarnflow.sources.workbooks import MISSING_TEXTS
from tests.rowwise_decode import decode, f32

SPACE = " \t\r\n"
FOLDERS = ["sf0.001", "odd"]


def metres(lon1, lat1, lon2, lat2):
    lon1, lat1, lon2, lat2 = map(math.radians, (lon1, lat1, lon2, lat2))
    turn = lon2 - lon1
    across = math.hypot(math.cos(lat2) * math.sin(turn), math.cos(lat1) * math.sin(lat2) - math.sin(lat1) * math.cos(lat2) * math.cos(turn))
    return 6371008.8 * math.atan2(across, math.sin(lat1) * math.sin(lat2) + math.cos(lat1) * math.cos(lat2) * math.cos(turn))


def usable(lon, lat):
    known = lon is not None and lat is not None and lon == lon and lat == lat
    return known and not lon == lat == 0 and abs(lon) <= 180 and abs(lat) <= 90


def walkways(spark, data_dir, folder):
    return spark.read.parquet(os.path.join(data_dir, folder, "walkway_loaded.parquet"))


def scattered(rng, spread):
    """Places around the 180th meridian, near a pole, in a dense town, all over the earth, and unusable ones."""
    kind = rng.random()
    if kind < 0.25:
        lon = rng.choice([180, -180]) + rng.gauss(0, spread)
        return (lon - 360 * round(lon / 360), 52 + rng.gauss(0, spread))
    if kind < 0.65:
        return 5 + rng.gauss(0, spread), 5 + rng.gauss(0, spread)
    if kind < 0.75:
        return rng.uniform(-180, 180), rng.uniform(-90, 90)
    return rng.choice([(1.0, 1.0), (1.0045, 1.0), (0.0, 0.0), (None, 3.0), (float("nan"), 1.0), (200.0, 3.0), (10.0, 89.9999), (130.0, 89.999), (50.0, 90.0), (9.0, 90.0)])


def plain_nearest(rows):
    rows = [(i, (h or "").strip(SPACE).lower(), lon, lat) for i, h, lon, lat in rows if usable(lon, lat)]
    others, out = [r for r in rows if r[1] not in ("steps", "")], {}
    for i, highway, lon, lat in rows:
        if highway == "steps":
            far = [(metres(lon, lat, *r[2:]), r[0]) for r in others]
            least = min(far, default=(0,))[0]
            out[i] = min(((k, d) for d, k in far if d <= least + 0.001), default=(None, None))
    return out


@pytest.mark.parametrize("source", ["made up", "no candidates", *FOLDERS])
def test_nearest_step_free_path(spark, data_dir, source):
    rng = random.Random(4)
    rows = [(k, rng.choice(["Steps ", "steps", "footway", None, " "]), *scattered(rng, 0.002)) for k in range(500)]
    if source == "no candidates":
        rows = [r for r in rows if (r[1] or "").strip().lower() != "footway"]
    if source in FOLDERS:
        rows = [tuple(r) for r in walkways(spark, data_dir, source).select("osm_id", "highway", "longitude", "latitude").collect()]
    table = spark.createDataFrame(rows, "osm_id long, highway string, longitude double, latitude double")
    got = {r.osm_id: (r.nearest_id, r.metres) for r in nearest_step_free_paths(table).collect()}
    want = plain_nearest(rows)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert all(v[1] is None or abs(v[1] - want[k][1]) < 1e-4 for k, v in got.items())


def plain_paths(rows, limit=500):
    named, parent = collections.defaultdict(list), {r[0]: r[0] for r in rows}

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for i, lon, lat, location in rows:
        name = (location or "").strip(SPACE)
        if name and name not in MISSING_TEXTS and name.lower() not in ("unknown", "see map") and usable(lon, lat):
            named[unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower())].append((i, lon, lat))
    for group in named.values():
        for k, a in enumerate(group):
            for b in group[:k]:
                if metres(*a[1:], *b[1:]) <= limit:
                    low, high = sorted((root(a[0]), root(b[0])))
                    parent[high] = low
    sizes = collections.Counter(root(r[0]) for r in rows)
    return sorted((r[0], root(r[0]), sizes[root(r[0])]) for r in rows)


@pytest.mark.parametrize("source", ["made up", *FOLDERS])
def test_join_path_segments(spark, data_dir, source):
    rng = random.Random(2)
    names = ["High St", "high st ", "HIGH ST", "High St", "Café", "Café", "unknown", "See Map", "n/a", None, ""]
    rows = [(k, *scattered(rng, 0.03), rng.choice(names)) for k in range(1000)]
    if source in FOLDERS:
        rows = [tuple(r) for r in walkways(spark, data_dir, source).select("osm_id", "longitude", "latitude", "location").collect()]
    table = spark.createDataFrame(rows, "osm_id long, longitude double, latitude double, location string")
    assert sorted(map(tuple, join_path_segments(table).collect())) == plain_paths(rows)


NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
LINE = rf"\(\s*{NUMBER}\s+{NUMBER}\s*(?:,\s*{NUMBER}\s+{NUMBER}\s*)+\)"


def plain_length(text):
    if text is None or not re.fullmatch(rf"\s*(LINESTRING\s*{LINE}|MULTILINESTRING\s*\(\s*{LINE}(\s*,\s*{LINE})*\s*\))\s*", text, re.I | re.A):
        return None
    lines = [[tuple(map(float, p.split())) for p in line.split(",")] for line in re.findall(r"\(([^()]+)\)", text)]
    if any(abs(lon) > 180 or abs(lat) > 90 for line in lines for lon, lat in line):
        return None
    return sum(metres(*a, *b) for line in lines for a, b in zip(line, line[1:]))


def test_only_cubes_within_the_limit_are_compared(spark):
    """Made-up points on a line: what is farther than a known candidate is left out at once."""
    point = "struct<x:double,y:double,z:double>"
    places = spark.createDataFrame([((0.0, 0.0, 1.0), 0.5, 7)], f"at {point}, limit double, cell long")
    inner = spark.createDataFrame([(7, (k / 10, 0.0, 1.0)) for k in range(10)], f"cell long, there {point}")
    assert _within_limit(places, inner, 0.15).count() == 7


def test_few_areas_hold_what_is_near(spark):
    """Made-up points: each looks into a few areas, and these hold its neighbour."""
    draw = random.Random(5)
    points = [[draw.uniform(-1, 1) for _ in range(3)] for _ in range(500)]
    rows = [(tuple(p), tuple(c + draw.uniform(-0.01, 0.01) for c in p)) for p in points]
    table = spark.createDataFrame(rows, "at struct<x:double,y:double,z:double>, beside struct<x:double,y:double,z:double>")
    found = table.select(cells_within("at", 0.06, 0.01).alias("areas"), cell("beside", 0.06).alias("area")).collect()
    assert all(r.area in r.areas for r in found)
    assert sum(len(r.areas) for r in found) < 4 * len(found)


def test_line_lengths(spark, data_dir):
    texts = [
        "LINESTRING(0 0,1 1)", "linestring ( 0 0 , 1 1 , 2 2)", "LINESTRING(0 0)", "LINESTRING EMPTY", " MultiLineString ( ( 0 0,1E0 1 ) , (2 2,3 3) ) ",
        "MULTILINESTRING((0 0,1 1)(2 2,3 3))", "LINESTRING(0 0,1 91)", "LINESTRING(0 0 0,1 1 1)", "LINESTRING(1e1 .5,+2. -3)", "LINESTRING(0 0,1 1",
        "MULTILINESTRING((0 0,1 1),(2 2))", "MULTILINESTRING((0 0,1 1),)", "LINESTRING(0 0,1 1))", "MULTILINESTRING(((0 0,1 1)))", "LINESTRING(0 0,,1 1)",
        "MULTILINESTRING(0 0,1 1)", "POINT(0 0)", "", None, "LINESTRING(180 0,-180 0)",
        "LINESTRING(" + ",".join(f"{k % 90}.5 {k % 50}" for k in range(30_000)) + ")",
        "MULTILINESTRING(" + ",".join(f"({k % 90} {k % 50}, 1 1)" for k in range(30_000)) + ")",
        *(r.location for r in walkways(spark, data_dir, "odd").select("location").collect()),
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    for k, length in rows.select("k", lines_length(wkt_lines(rows["text"]))).collect():
        want = plain_length(texts[k])
        assert length == (want if want is None else pytest.approx(want, rel=1e-9, abs=1e-6)), texts[k]


def category(text):
    text = (text or "").strip(SPACE)
    return re.sub("[A-Z]", lambda m: m[0].lower(), text) or None
