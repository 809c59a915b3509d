"""Points on the earth as a sphere: problems of coordinates, distances, and cells
of space that need no care at the poles or the 180th meridian."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8


def coordinate_problem(lon: Column, lat: Column) -> Column:
    """``missing`` (null or NaN), ``zero`` (both) or ``out_of_range``; null for a usable pair."""
    return (
        F.when(lon.isNull() | lat.isNull() | F.isnan(lon) | F.isnan(lat), F.lit("missing"))
        .when((lon == 0) & (lat == 0), F.lit("zero"))
        .when((lon < -180) | (lon > 180) | (lat < -90) | (lat > 90), F.lit("out_of_range"))
    )


def great_circle(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Metres between two points; exact to well under a millimetre at any distance."""
    (sin1, cos1), (sin2, cos2) = ((F.sin(F.radians(lat)), F.cos(F.radians(lat))) for lat in (lat1, lat2))
    turn = F.radians(lon2 - lon1)
    across = F.hypot(cos2 * F.sin(turn), cos1 * sin2 - sin1 * cos2 * F.cos(turn))
    return F.lit(EARTH_RADIUS_M) * F.atan2(across, sin1 * sin2 + cos1 * cos2 * F.cos(turn))


def unit_vector(lon: Column, lat: Column) -> list[Column]:
    """The point in space on a sphere of radius 1: columns x, y and z."""
    level = F.cos(F.radians(lat))
    return [
        (level * F.cos(F.radians(lon))).alias("x"), (level * F.sin(F.radians(lon))).alias("y"), F.sin(F.radians(lat)).alias("z"),
    ]


def chord(a: str, b: str) -> Column:
    """The straight distance through space between two structs of x, y and z."""
    return F.sqrt(sum((F.col(f"{a}.{k}") - F.col(f"{b}.{k}")) ** 2 for k in "xyz"))


def cube(point: str, side: float) -> list[Column]:
    """Which cube of the given side holds a struct of x, y and z: its place on each axis."""
    return [F.floor((F.col(f"{point}.{k}") + 1) / F.lit(side)).alias(f"cube_{k}") for k in "xyz"]


def cell(point: str, side: float, shift: Column | None = None) -> Column:
    """The cube of the given side that holds a point, as one number.
    ``shift`` (an array of three integers) names a neighbouring cube instead. Cubes
    are numbered on 21 bits per axis, so ``side`` must be over a millionth."""
    steps = cube(point, side)
    if shift is not None:
        steps = [step + shift[k] for k, step in enumerate(steps)]
    return _number(*steps).alias("cell")


def _number(*steps: Column) -> Column:
    # Neighbours can lie one or two cubes outside the sphere's own.
    x, y, z = (step.cast("long") + 8 for step in steps)
    return x * (1 << 42) + y * (1 << 21) + z


def cells_within(point: str, side: float, reach: float) -> Column:
    """All cubes of the given side that may hold a point no farther than ``reach``
    away: one, or a few near a border. ``side`` must be over twice ``reach``."""
    ends = [[F.floor((F.col(f"{point}.{k}") + F.lit(1 + r)) / F.lit(side)) for r in (-reach, reach)] for k in "xyz"]
    return F.array_distinct(F.array(*(_number(*steps) for steps in product(*ends))))


def shifts(reach: int) -> Column:
    """All shifts of up to ``reach`` cubes per axis."""
    span = range(-reach, reach + 1)
    return F.array(*(F.array(*map(F.lit, s)) for s in product(span, repeat=3)))
