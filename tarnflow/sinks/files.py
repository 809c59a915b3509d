"""File sinks: headerless CSV folders that read back exactly, and a
date-partitioned raw archive of a topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tarnflow.operators.topic_stats import utc_day

# CSV options chosen so that a value survives a write and a read unchanged:
# no trimming, quotes doubled (RFC 4180) rather than backslash-escaped, null
# written as an empty field and the empty string as "", multi-line values
# allowed, NaN spelled NaN. On reading, an empty field maps to a NUL marker
# (the parser's null value) while "" stays the empty string. CSV readers turn
# carriage returns into line feeds, so those, NUL and the backslash are written as
# \r, \0 and \\.
_CSV_WRITE = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
_CSV_READ = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
    "nanValue": "NaN",
}


def _escaped(column: str) -> Column:
    out = F.col(column)
    for raw, written in (("\\", "\\\\"), ("\r", "\\r"), ("\0", "\\0")):
        out = F.replace(out, F.lit(raw), F.lit(written))
    return out.alias(column)


def _unescaped(column: str) -> Column:
    # Between doubled backslashes, a single one always begins an escape.
    plain = lambda part: F.replace(F.replace(part, F.lit("\\r"), F.lit("\r")), F.lit("\\0"), F.lit("\0"))
    return F.array_join(F.transform(F.split(column, r"\\\\"), plain), "\\").alias(column)


def _texts(schema: T.StructType, change: Callable[[str], Column]) -> list[Column]:
    return [change(f.name) if f.dataType == T.StringType() else F.col(f.name) for f in schema.fields]


def append_csv(df: DataFrame, path: str) -> None:
    """Append rows to a headerless CSV folder; earlier files are never touched."""
    df.select(_texts(df.schema, _escaped)).write.mode("append").options(**_CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`append_csv` with its schema."""
    return spark.read.schema(schema).options(**_CSV_READ).csv(path).select(_texts(schema, _unescaped))


def archive_topic(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Copy every message, unchanged, into Parquet files partitioned by the UTC
    date of its timestamp. The file sink's commit log makes a restart on the
    same checkpoint add no duplicate rows."""
    out = stream.withColumn("date", utc_day("timestamp"))
    writer = out.writeStream.format("parquet").partitionBy("date").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)
