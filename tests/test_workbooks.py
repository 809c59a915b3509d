"""Workbook selection, parsing, naming, typing and encoding on made-up files."""

import datetime as dt
import io
import json
import re
import zipfile

import pytest
from pyspark.sql import functions as F
from tarnflow.sources import workbooks as W
from tarnflow.streaming import landing
from tests.xlsx_maker import make_xlsx

FOLDER = "file:/landing/footpaths/"
HEAD = ["osm_id", "osm_type", "layer", "surface", "highway", "tunnel", "bridge", "longitude", "latitude", "geom_type", None, "location"]

# Made-up survey rows.
BASE = [
    HEAD,
    [101, "way", "-1", "gravel", "footway", None, None, 5.5, 51.25, "LineString", "note", "Quay Côte, \"north\""],
    [102, "relation", None, " Asphalt ", "steps", "yes", None, 5.75, 51.5, "Polygon", None, ""],
]
REORDERED = [
    ["location", "osm_id", None, "geom_type", "latitude", "longitude", "bridge", "tunnel", "highway", "surface", "layer", "osm_type"],
    ["Elm Row", 103, None, "LineString", 51.0, 5.0, "yes", None, "path", "dirt", 1, "way"],
]
SPARSE = [
    HEAD,
    [104, "way", "NA", "None", "null", "n/a", "#N/A", 5.125, 51.125, "LineString", None, "NaN"],
    [None, None, None, None, None, None, None, None, None, None, None, None],
    [105, None, -1.5, None, None, None, None, None, None, None, None, ""],
]
DUP = [["osm_id", "surface", "surface", None, "surface"], [106, "grass", "mud", None, "sand"]]


def _files(spark, entries):
    t = dt.datetime(2026, 5, 4, 12, 0, 0)
    rows = [(FOLDER + name, t, len(c), bytearray(c)) for name, c in entries]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


@pytest.fixture(scope="module")
def files(spark):
    base = make_xlsx(BASE)
    return _files(spark, [
        ("base.xlsx", base),
        ("copy.xlsx", base),
        ("reordered.xlsx", make_xlsx(REORDERED, shared=False)),
        ("sparse.xlsx", make_xlsx(SPARSE)),
        ("dup_header.xlsx", make_xlsx(DUP)),
        ("two_sheets.xlsx", make_xlsx(BASE[:2], first_part="sheet2.xml", other_rows=[["x"], [1]])),
        ("_draft.xlsx", make_xlsx(BASE[:2])),
        ("notes.csv", b"osm_id\n1\n"),
        ("UPPER.XLSX", base),
        ("sub/c.xlsx", base),
        # Made up: a truncated zip and a lock file's bytes.
        (".hidden.xlsx", b"PK\x03\x04broken"),
        ("~$base.xlsx", b"\x0block"),
    ])


def test_selection(files):
    got = {r.path.removeprefix(FOLDER): (r.selected, r.reason) for r in W.list_workbooks(files).collect()}
    assert got["base.xlsx"] == (True, "read")
    assert got["_draft.xlsx"] == (True, "read")
    assert got["notes.csv"] == (False, "extension")
    assert got["UPPER.XLSX"] == (False, "extension")
    assert got["sub/c.xlsx"] == (False, "subfolder")
    assert got[".hidden.xlsx"] == (False, "hidden")
    assert got["~$base.xlsx"] == (False, "lock_file")


def test_headers(files):
    sel = W.selected_files(files)
    got = {(r.path.removeprefix(FOLDER), r.position): (r.header, r.column_name) for r in W.headers(W.raw_cells(sel)).collect()}
    assert got[("base.xlsx", 10)] == (None, "Unnamed: 10")
    assert ("reordered.xlsx", 2) not in got  # blank header over empty cells
    assert got[("dup_header.xlsx", 1)] == ("surface", "surface")
    assert got[("dup_header.xlsx", 2)] == ("surface", "surface.1")
    assert got[("dup_header.xlsx", 4)] == ("surface", "surface.2")
    assert ("dup_header.xlsx", 3) not in got  # blank header, nothing below
    assert ("sparse.xlsx", 10) not in got  # blank header, nothing below


def test_missing_values_and_counts(files):
    sel = W.selected_files(files)
    cells = {(r.path.removeprefix(FOLDER), r.sheet_row, r.position): r.value for r in W.cells(sel).collect()}
    sparse = {k[1:]: v for k, v in cells.items() if k[0] == "sparse.xlsx"}
    assert sparse == {
        (2, 0): "104", (2, 1): "way", (2, 7): "5.125", (2, 8): "51.125", (2, 9): "LineString",
        (4, 0): "105", (4, 2): "-1.5",
    }
    assert cells[("base.xlsx", 3, 3)] == " Asphalt "
    counts = {r.path.removeprefix(FOLDER): (r.data_rows, r.columns) for r in _row_counts(sel)}
    assert counts["sparse.xlsx"] == (2, 11)
    assert counts["base.xlsx"] == (2, 12)
    assert counts["dup_header.xlsx"] == (1, 4)


def _row_counts(sel):
    from pyspark.sql import functions as F

    raw = W.raw_cells(sel)
    data = raw.where((F.col("sheet_row") >= 2) & ~W.is_missing(F.col("kind"), F.col("value")))
    rows = data.groupBy("path").agg(F.countDistinct("sheet_row").alias("data_rows"))
    cols = W.headers(raw).groupBy("path").agg(F.count(F.lit(1)).alias("columns"))
    return rows.join(cols, "path").collect()


def test_column_types(files):
    sel = W.selected_files(files)
    got = {r.column_name: (r.sql_type, r.non_missing) for r in W.column_types(W.cells(sel)).collect()}
    assert got["osm_id"][0] == "BIGINT"
    assert got["longitude"][0] == "DOUBLE"
    assert got["layer"][0] == "STRING"  # text "-1" next to numbers
    assert got["surface.1"] == ("STRING", 1)


def test_encoded_rows(files):
    sel = W.selected_files(files)
    rows = {(r.path.removeprefix(FOLDER), r.sheet_row): json.loads(r.value) for r in landing.encoded_rows(sel).collect()}
    assert len(rows) == 2 + 2 + 1 + 2 + 1 + 1 + 1
    base = rows[("base.xlsx", 2)]
    assert "Unnamed: 10" not in base
    assert base["osm_id"] == 101 and base["layer"] == "-1" and base["tunnel"] is None
    assert base["longitude"] == 5.5 and base["location"] == 'Quay Côte, "north"'
    assert base["surface.1"] is None and "Unnamed: 2" not in base
    assert rows[("reordered.xlsx", 2)]["layer"] == 1
    assert rows[("base.xlsx", 3)]["location"] is None  # an empty cell is missing
    assert set(base) == set(rows[("sparse.xlsx", 4)])


def test_duplicate_rows(spark, files):
    from pyspark.sql import functions as F

    sel = W.selected_files(files)
    rows = landing.encoded_rows(sel)
    g = rows.groupBy("value").agg(F.min(F.struct("path", "sheet_row")).alias("f"), F.count(F.lit(1)).alias("n"))
    got = {(r.f.path.removeprefix(FOLDER), r.f.sheet_row): r.n for r in g.where("n >= 2").collect()}
    assert got == {("_draft.xlsx", 2): 4, ("base.xlsx", 3): 2}


def test_strict_drop_needs_the_column(spark):
    files = _files(spark, [("dup.xlsx", make_xlsx(DUP))])
    with pytest.raises(KeyError):
        landing.encoded_rows(W.selected_files(files))


def test_unreadable_selected_file_fails(spark):
    # Made up: bytes that start like a zip but are not one.
    files = _files(spark, [("bad.xlsx", b"PK\x03\x04 not a zip")])
    with pytest.raises(Exception):
        W.cells(W.selected_files(files)).collect()


def test_colliding_headers_keep_all_cells(spark):
    rows = W.cells(_files(spark, [("a.xlsx", make_xlsx([["a", "a", "a.1"], ["x", "y", "z"]]))])).collect()
    assert {r.column_name: r.value for r in rows} == {"a": "x", "a.2": "y", "a.1": "z"}


def test_every_file_has_a_task_of_its_own(spark):
    files = _files(spark, [(f"w{k}.xlsx", make_xlsx(BASE[:2])) for k in range(9)])
    tasks = W.raw_cells(files).select("path", F.spark_partition_id().alias("task")).distinct().collect()
    assert len({r.path for r in tasks}) == len({r.task for r in tasks}) == len(tasks) == 9
