"""The nearest of many places for every place of another set.

Candidates are put into cubes of space, from 24 metres wide to half the earth. Each
place first looks outward, from the smallest cubes to larger ones, until there is a
candidate in a cube next to its own. Then it looks inward again: of the cubes that could
still hold the nearest candidate, it opens the smaller ones inside, down to the points.
So the work for a place depends on what lies near it and not on the size of the
tables, and every step is an equality join on cubes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.sphere import EARTH_RADIUS_M, cell, chord, coordinate_problem, great_circle, shifts, unit_vector
from tarnflow.session import materialize

#: Sides of the cubes on a sphere of radius 1, each an eighth of the one before.
SIDES = [8.0**-k for k in range(7)]
#: Candidates that are farther than the nearest by no more than this count as tied.
TIE_M = 0.001
#: Room for rounding when chords decide what could be nearest, and for ties.
_SLACK = 2 * TIE_M / EARTH_RADIUS_M


def _points(rows: DataFrame) -> DataFrame:
    """One row for each distinct position, with its smallest id."""
    return rows.groupBy("longitude", "latitude").agg(F.min("id").alias("id")).select(
        "longitude", "latitude", "id", F.struct(*unit_vector(F.col("longitude"), F.col("latitude"))).alias("at"))


def _within_limit(reached: DataFrame, inner: DataFrame, diagonal: float) -> DataFrame:
    """The places with what is inside the cubes they reached, without all that is farther
    than the candidate they know of (``limit``). So little is left to compare by place."""
    return reached.join(inner, "cell").withColumn("far", chord("at", "there")).where(F.col("far") - diagonal <= F.col("limit"))


def nearest(places: DataFrame, candidates: DataFrame) -> DataFrame:
    """``longitude`` and ``latitude`` of every distinct position in ``places``, with
    ``nearest_id`` and ``metres`` of its nearest candidate. Both tables have ``longitude``,
    ``latitude`` (valid degrees) and ``candidates`` also ``id``. Ties go to the smallest id. The
    result is empty when there are no candidates.
    """
    seeking = materialize(_points(places.withColumn("id", F.lit(0))).drop("id"), "places")
    points = materialize(_points(candidates), "candidates")
    # Each cube is known by one of its candidates.
    by_size = [F.struct(F.lit(level).alias("level"), cell("at", side)) for level, side in enumerate(SIDES)]
    known = points.select("at", F.explode(F.array(*by_size)).alias("cube")).groupBy("cube.level", "cube.cell").agg(F.min(F.struct("at")).alias("one"))
    known = materialize(known.select("level", "cell", "one.at"), "cubes")
    cubes = [known.where(F.col("level") == level).drop("level") for level in range(len(SIDES))]

    def around(rows: DataFrame, level: int) -> DataFrame:
        """The places with each occupied cube in or next to their own."""
        near = rows.withColumn("shift", F.explode(shifts(1)))
        near = near.withColumn("cell", cell("at", SIDES[level], F.col("shift"))).drop("shift")
        return near.join(cubes[level].select("cell"), "cell")

    starts: dict[int, DataFrame] = {}
    for level in reversed(range(len(SIDES))):
        found = around(seeking, level).select("longitude", "latitude").distinct()
        found = materialize(seeking.join(found.withColumn("found", F.lit(True)), ["longitude", "latitude"], "left"), "seeking")
        # A candidate in a neighbouring cube is at most two sides away on each axis. The
        # neighbours among the next larger cubes hold all that is as near.
        found = found.withColumn("limit", F.lit(2 * 3**0.5 * SIDES[level] + _SLACK))
        starts[max(level - 1, 0)] = found.where("found").drop("found").unionByName(starts.get(max(level - 1, 0), found.drop("found").limit(0)))
        seeking = found.where("found IS NULL").drop("found", "limit")
        if seeking.isEmpty():
            break

    group = Window.partitionBy("longitude", "latitude")
    opened = None
    for level in range(min(starts), len(SIDES)):
        reached = around(starts[level], level) if level in starts else None
        if opened is not None:
            reached = opened if reached is None else opened.unionByName(reached)
        inner = (cubes[level + 1] if level + 1 < len(SIDES) else points).withColumn("outer", cell("at", SIDES[level]))
        inner = inner.select(F.col("outer").alias("cell"), *[
            F.col(c).alias(new) for c, new in (("cell", "next"), ("at", "there"), ("id", "nearest_id"), ("longitude", "lon"), ("latitude", "lat"))
            if c in inner.columns])
        # Everything in a cube is within its diagonal of the candidate it is known by.
        diagonal = SIDES[level + 1] * 3**0.5 if level + 1 < len(SIDES) else 0.0
        measured = _within_limit(reached, inner, diagonal)
        if level + 1 == len(SIDES):
            break
        closer = measured.withColumn("limit", F.least("limit", F.min("far").over(group) + _SLACK))
        opened = materialize(
            closer.where(F.col("far") - diagonal <= F.col("limit")).select("longitude", "latitude", "at", "limit", F.col("next").alias("cell")), "opened")
    metres = great_circle(F.col("longitude"), F.col("latitude"), F.col("lon"), F.col("lat"))
    measured = measured.withColumn("metres", metres).withColumn("least", F.min("metres").over(group))
    tied = measured.where(F.col("metres") <= F.col("least") + TIE_M)
    return tied.groupBy("longitude", "latitude").agg(F.min(F.struct("nearest_id", "metres")).alias("best")).select(
        "longitude", "latitude", "best.nearest_id", "best.metres")


def nearest_step_free_paths(table: DataFrame) -> DataFrame:
    """For every flight of steps in the walkway table, ``nearest_id`` and ``metres`` of
    the nearest path of another category (both null when there is none). Rows with
    unusable coordinates take no part; categories are compared without case and outer
    white space."""
    usable = table.where(coordinate_problem(F.col("longitude"), F.col("latitude")).isNull())
    rows = usable.select("osm_id", "longitude", "latitude", F.lower(F.btrim("highway", F.lit(" \t\r\n"))).alias("highway"))
    steps = rows.where("highway = 'steps'")
    others = rows.where("highway NOT IN ('steps', '')").withColumnRenamed("osm_id", "id")
    return steps.join(nearest(steps, others), ["longitude", "latitude"], "left").select("osm_id", "nearest_id", "metres")
