"""Line geometries from WKT text, with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnflow.functions.sphere import great_circle

_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_POINT = rf"^\s*{_NUMBER}\s+{_NUMBER}\s*$"


def wkt_lines(text: Column) -> Column:
    """The lines of a LINESTRING or MULTILINESTRING as an array of arrays of points
    (``lon`` and ``lat``); null for any other text.

    Every line must have two points or more, and every point a longitude and a latitude within
    their bounds. Case and extra white space don't matter. The text is split, not matched
    as a whole, so its length is no limit.
    """
    one = F.regexp_extract(text, r"(?i)^\s*LINESTRING\s*\(([^()]*+)\)\s*$", 1)
    # The outer brackets are cut off; what separates lines is then ``),(``.
    many = F.regexp_extract(text, r"(?is)^\s*MULTILINESTRING\s*\(\s*\((.*)\)\s*\)\s*$", 1)
    texts = F.when(one != "", F.array(one)).when(many != "", F.split(many, r"\)\s*,\s*\("))
    points = F.transform(texts, lambda line: F.split(line, ","))
    good = F.forall(points, lambda line: (F.size(line) >= 2) & F.forall(line, lambda p: p.rlike(_POINT)))
    number = lambda point, k: F.split(F.btrim(point, F.lit(" \t\r\n\f\x0b")), r"\s+")[k].cast("double")
    lines = F.transform(F.when(good, points), lambda line: F.transform(
        line, lambda p: F.struct(number(p, 0).alias("lon"), number(p, 1).alias("lat"))))
    inside = F.forall(lines, lambda line: F.forall(line, lambda p: p["lon"].between(-180, 180) & p["lat"].between(-90, 90)))
    return F.when(inside, lines)


def lines_length(lines: Column) -> Column:
    """Metres along all lines, between neighbouring points by great circle."""
    legs = F.transform(lines, lambda line: F.zip_with(
        F.slice(line, 1, F.size(line) - 1), F.slice(line, 2, F.size(line) - 1),
        lambda a, b: great_circle(a["lon"], a["lat"], b["lon"], b["lat"])))
    return F.aggregate(F.flatten(legs), F.lit(0.0), lambda total, leg: total + leg)
