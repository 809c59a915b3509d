"""How long the footpath network is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.geometry import lines_length, wkt_lines


def category(name: str) -> Column:
    """A category column for grouping: no outer white space, ASCII letters in lower
    case, empty text as null."""
    text = F.btrim(F.col(name), F.lit(" \t\r\n"))
    return F.when(text != "", F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def network_length(table: DataFrame) -> DataFrame:
    """Per ``highway`` and ``surface`` (null is a group of its own): ``paths``, the rows;
    ``measured``, those whose ``location`` holds a line geometry; ``length_km``, their length."""
    rows = table.select(category("highway").alias("highway"), category("surface").alias("surface"), wkt_lines(F.col("location")).alias("lines"))
    rows = rows.withColumn("metres", lines_length(F.col("lines")))
    return rows.groupBy("highway", "surface").agg(
        F.count("*").alias("paths"), F.count("metres").alias("measured"), (F.coalesce(F.sum("metres"), F.lit(0.0)) / 1000).alias("length_km"))
