"""Following records from one place to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.records import decode_messages
from tarnflow.schema import COORDINATE_FIELDS, NON_KEY_FIELDS


def _fingerprint() -> Column:
    """A digest of a record's fields beside its id. Nulls are left out of the text, so
    they equal nothing else; adding zero makes -0 and 0 one number."""
    fields = [(F.col(f).cast("float") + F.lit(0.0).cast("float")).alias(f) if f in COORDINATE_FIELDS else F.col(f) for f in NON_KEY_FIELDS]
    return F.sha2(F.to_json(F.struct(*fields)), 256).alias("fingerprint")


def _compared(records: DataFrame, known: DataFrame, name: str) -> DataFrame:
    """``records`` with ``name`` added: ``same``, ``differs`` or ``absent``; null without an id."""
    known = known.where("osm_id IS NOT NULL").select(F.col("osm_id").cast("long").alias("id"), _fingerprint())
    # Distinct keys on the right side, so repeated messages multiply nothing.
    same = known.distinct().withColumn("same", F.lit(True))
    ids = known.select("id").distinct().withColumn("found", F.lit(True))
    status = F.when(F.col("id").isNull(), None).when(F.col("same"), "same").when(F.col("found"), "differs").otherwise("absent")
    return records.join(same, ["id", "fingerprint"], "left").join(ids, "id", "left").withColumn(name, status).drop("same", "found")


def trace_delivery(rows: DataFrame, messages: DataFrame, table: DataFrame) -> DataFrame:
    """For each encoded workbook row (``path``, ``sheet_row``, ``value``), whether the topic and the
    table have its record (``same``), only another version of it (``differs``), or none (``absent``)."""
    sent = rows.withColumn("value", F.encode("value", "UTF-8"))
    records = decode_messages(sent, normalize=True, keep=("path", "sheet_row"))
    records = records.select("path", "sheet_row", "osm_id", F.col("osm_id").cast("long").alias("id"), _fingerprint())
    on_topic = _compared(records, decode_messages(messages, normalize=True, keep=()), "on_topic")
    return _compared(on_topic, table, "in_table").select("path", "sheet_row", "osm_id", "on_topic", "in_table")
