"""One clean record per footpath, out of everything known about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.records import decode_messages
from tarnflow.functions.sphere import coordinate_problem
from tarnflow.operators.network import category
from tarnflow.schema import RECORD_FIELDS, TEXT_FIELDS
from tarnflow.sources.workbooks import MISSING_TEXTS

CATEGORIES = ("osm_type", "surface", "highway", "tunnel", "bridge")


def _usable_text(name: str) -> Column:
    text = F.btrim(F.col(name), F.lit(" \t\r\n"))
    return F.when((text != "") & ~text.isin(*MISSING_TEXTS), category(name) if name in CATEGORIES else text)


def consolidate(messages: DataFrame, table: DataFrame) -> DataFrame:
    """Each id of the topic or the table with the latest usable value of every field.

    Messages count from the latest (by timestamp, partition and offset) to the earliest, then the table's
    row. Texts are usable unless they are empty or stand for a missing value; coordinates come as a
    pair without a problem. So an incomplete or faulty message never wipes out a known value. Values are
    combined before the shuffle, so an id with very many messages is no burden.
    """
    place = [F.lit(1).alias("source"), "timestamp", "partition", "offset"]
    decoded = decode_messages(messages, normalize=True, keep=("timestamp", "partition", "offset")).where("osm_id IS NOT NULL")
    sent = decoded.withColumns({"osm_id": F.col("osm_id").cast("long"), "at": F.struct(*place)})
    kept = table.withColumn("at", F.struct(
        F.lit(0).alias("source"), *(F.lit(None).cast(t).alias(n) for n, t in (("timestamp", "timestamp"), ("partition", "int"), ("offset", "long")))))
    lon, lat = F.col("longitude").cast("double"), F.col("latitude").cast("double")
    values = {name: _usable_text(name) for name in TEXT_FIELDS}
    values["position"] = F.when(coordinate_problem(lon, lat).isNull(), F.struct(lon.alias("longitude"), lat.alias("latitude")))
    versions = [df.select("osm_id", "at", *(value.alias(name) for name, value in values.items())) for df in (sent, kept)]
    latest = versions[0].unionByName(versions[1]).groupBy("osm_id").agg(
        *(F.max_by(name, F.when(F.col(name).isNotNull(), F.col("at"))).alias(name) for name in values))
    return latest.select("osm_id", *TEXT_FIELDS, "position.*").select(*RECORD_FIELDS)
