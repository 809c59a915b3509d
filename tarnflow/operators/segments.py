"""Joining the segments of a named path: rows with one name that lie close together.

Rows of one name are put into cubes of space so small that all rows in one belong
together. What is left is whether two cubes near each other hold rows within reach.
Pairs of cubes are settled by one row of each where possible. Only pairs near the limit
are opened, into smaller cubes and then into rows. So a name that very many rows share
is spread over its cubes, and no step compares all of its rows with each other.
"""

from __future__ import annotations

import unicodedata
from math import sin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarnflow.functions.sphere import EARTH_RADIUS_M, cell, cells_within, chord, coordinate_problem, cube, great_circle, unit_vector
from tarnflow.operators.components import connected_components
from tarnflow.session import materialize
from tarnflow.sources.workbooks import MISSING_TEXTS

#: Texts that stand for a missing name, in any case.
PLACEHOLDERS = ("unknown", "see map")
WHITE_SPACE = " \t\r\n"
#: Side of the areas in which cubes meet, as a multiple of how far apart they may lie.
AREA_REACHES = 6


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    """Lower case, with accents composed (Unicode form NFC)."""
    return names.map(lambda n: n if n is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", n).lower()))


def path_name(location: Column, placeholders: tuple[str, ...] = PLACEHOLDERS) -> Column:
    """The name to compare a row by; null when it has none."""
    text = F.btrim(location, F.lit(WHITE_SPACE))
    none = (text == "") | text.isin(*MISSING_TEXTS) | F.lower(text).isin(*placeholders)
    return _composed(F.when(~none, text))


def _close_cubes(rows: DataFrame, metres: float) -> DataFrame:
    """Pairs ``a`` and ``b`` of cubes of one name, by the smallest id in each, that have rows within reach."""
    reach = 2 * sin(min(metres / (2 * EARTH_RADIUS_M), 1.57))
    side = _cube_side(metres)
    cubes = rows.groupBy("name", "cell").agg(F.min(F.struct("node", "at")).alias("one")).select("name", "cell", "one.node", "one.at")
    # Larger areas bring them together: each cube is known in its own area, and looks for others
    # in all areas within reach. Going through its neighbours one by one would take 62 rows a cube.
    diagonal, parts = side * 3**0.5, rows
    reached = reach + 2 * diagonal + 1e-9
    area = AREA_REACHES * reached
    near = cubes.select("name", F.col("node").alias("a"), F.col("at").alias("here"), F.explode(cells_within("at", area, reached)).alias("area"))
    known = cubes.select("name", F.col("node").alias("b"), F.col("at").alias("there"), cell("at", area).alias("area"))
    pairs = near.join(known, ["name", "area"]).where("a < b")

    links = None
    # A row is within its cube's diagonal of the row that the cube is known by.
    for smaller in (8, 64, None):
        pairs = materialize(
            pairs.withColumn("far", chord("here", "there")).where(F.col("far") <= reach + 2 * diagonal + 1e-12).select("a", "b", "far"), "cube-pairs")
        # Chords this far below the limit leave no doubt.
        found = pairs.where(F.col("far") <= reach - 1e-12).select("a", "b").distinct()
        links = found if links is None else links.union(found)
        open_pairs = pairs.select("a", "b").distinct().join(found, ["a", "b"], "left_anti")
        if smaller:
            parts = rows.groupBy("node", *cube("at", side / smaller)).agg(F.min(F.struct("at")).alias("one")).select("node", "one.at")
            diagonal = side / smaller * 3**0.5
        else:
            parts = rows.select("node", "at", "longitude", "latitude").distinct()
        one, other = ([F.col(c).alias(f"{c}_{k}") for c in parts.columns if c not in ("node", "at")] for k in (1, 2))
        pairs = open_pairs.join(parts.select(F.col("node").alias("a"), F.col("at").alias("here"), *one), "a").join(
            parts.select(F.col("node").alias("b"), F.col("at").alias("there"), *other), "b")
    exact = great_circle(*(F.col(c) for c in ("longitude_1", "latitude_1", "longitude_2", "latitude_2")))
    return links.union(pairs.where(exact <= metres).select("a", "b"))


def _cube_side(metres: float) -> float:
    """Two points in a cube of this side are within reach of each other."""
    return max(metres / EARTH_RADIUS_M * 0.57, 2e-6)


def join_path_segments(table: DataFrame, metres: float = 500.0, placeholders: tuple[str, ...] = PLACEHOLDERS) -> DataFrame:
    """``path_id`` (the smallest id of the path) and ``segments`` (its rows) for every row
    of the walkway table. Two rows belong to one path if they share a name and lie at most ``metres``
    apart, or if other rows join them in this way. Rows without a name or with unusable
    coordinates are paths of their own. ``metres`` must be 25 or more.
    """
    if metres < 25:
        raise ValueError("metres must be 25 or more")
    usable = coordinate_problem(F.col("longitude"), F.col("latitude")).isNull()
    named = table.where(usable).select("osm_id", "longitude", "latitude", path_name(F.col("location"), placeholders).alias("name")).where("name IS NOT NULL")
    named = named.withColumn("at", F.struct(*unit_vector(F.col("longitude"), F.col("latitude")))).withColumn("cell", cell("at", _cube_side(metres)))
    named = materialize(named, "named")
    nodes = named.groupBy("name", "cell").agg(F.min("osm_id").alias("node"))
    rows = materialize(named.join(nodes, ["name", "cell"]), "named")
    paths = connected_components(_close_cubes(rows, metres))
    of_row = rows.select("osm_id", "node").join(paths, "node", "left").select("osm_id", F.coalesce("root", "node").alias("path_id"))
    of_row = table.select("osm_id").join(of_row, "osm_id", "left").select("osm_id", F.coalesce("path_id", "osm_id").alias("path_id"))
    of_row = materialize(of_row, "path-rows")
    return of_row.join(of_row.groupBy("path_id").agg(F.count("*").alias("segments")), "path_id").select("osm_id", "path_id", "segments")
