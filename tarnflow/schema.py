"""The one place where the footpath record, the keyed table and the message
envelope are declared. Stream decoding, table creation and loading all derive
their types from here, so the copies cannot drift apart."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields of a footpath record, in schema order.
RECORD_FIELDS = (
    "osm_id",
    "osm_type",
    "layer",
    "surface",
    "highway",
    "tunnel",
    "bridge",
    "longitude",
    "latitude",
    "geom_type",
    "location",
)
COORDINATE_FIELDS = ("longitude", "latitude")
TEXT_FIELDS = tuple(f for f in RECORD_FIELDS if f not in ("osm_id",) + COORDINATE_FIELDS)
NON_KEY_FIELDS = RECORD_FIELDS[1:]

# Types of the record as it travels on the topic: a 32-bit id and 32-bit
# coordinates, every field nullable.
RECORD_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.IntegerType()
            if name == "osm_id"
            else T.FloatType()
            if name in COORDINATE_FIELDS
            else T.StringType(),
            True,
        )
        for name in RECORD_FIELDS
    ]
)

# Types of the keyed target table: a 64-bit key that is never null and
# double-precision coordinates.
TABLE_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.LongType()
            if name == "osm_id"
            else T.DoubleType()
            if name in COORDINATE_FIELDS
            else T.StringType(),
            name != "osm_id",
        )
        for name in RECORD_FIELDS
    ]
)
TABLE_KEY = ("osm_id",)

# The envelope of a message as a Kafka source delivers it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)
MESSAGE_ID = ("topic", "partition", "offset")
# Message order used wherever "earlier" or "later" is asked: producer time,
# then topic position.
MESSAGE_ORDER = ("timestamp", "partition", "offset", "topic")

# Topic names used by the footpath pipelines.
RECORDS_TOPIC = "footpath_records"
CLEAN_RECORDS_TOPIC = "footpath_records_clean"


def ddl(schema: T.StructType) -> str:
    """Spark DDL text for a schema, NOT NULL included."""
    parts = []
    for f in schema.fields:
        parts.append(f"`{f.name}` {f.dataType.simpleString().upper()}" + ("" if f.nullable else " NOT NULL"))
    return ", ".join(parts)
