"""Reading the footpath topic.

A topic is described by :class:`Topic`. With ``bootstrap_servers`` it is a Kafka
topic read through Spark's Kafka source; with ``path`` it is a folder (or file)
of Parquet holding messages in the Kafka envelope schema, e.g. a topic archive.
Everything downstream sees the same envelope columns either way.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.schema import ENVELOPE_SCHEMA, RECORDS_TOPIC

#: Stands for a partition's earliest offset among starting offsets.
EARLIEST = -2


@dataclass(frozen=True)
class Topic:
    """Where a topic's messages live."""

    name: str = RECORDS_TOPIC
    path: str | None = None
    file_pattern: str | None = None
    bootstrap_servers: str | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (self.path is None) == (self.bootstrap_servers is None):
            raise ValueError("give exactly one of path or bootstrap_servers")

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def _kafka_reader(reader, topic: Topic):
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", topic.bootstrap_servers)
        .option("subscribe", topic.name)
    )
    for k, v in topic.kafka_options.items():
        reader = reader.option(k, v)
    return reader


def offsets_json(topic: str, offsets: Mapping[int, int]) -> str:
    """Kafka per-partition offsets JSON; -2 means earliest, -1 latest."""
    return json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}})


def read_topic(
    spark: SparkSession,
    topic: Topic,
    *,
    streaming: bool = True,
    starting_offsets: str | Mapping[int, int] = "earliest",
    fail_on_data_loss: bool = True,
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read every message of the topic from its earliest offsets (or from the
    given per-partition offsets), as a stream or as one batch, with the
    envelope columns key, value, topic, partition, offset, timestamp,
    timestampType. Nothing is decoded, filtered or de-duplicated.

    ``fail_on_data_loss`` is a source option: when true the query fails if
    offsets it was due to read have been deleted from the topic.
    """
    if topic.is_kafka:
        reader = spark.readStream if streaming else spark.read
        reader = _kafka_reader(reader, topic).option("failOnDataLoss", str(fail_on_data_loss).lower())
        if isinstance(starting_offsets, str):
            reader = reader.option("startingOffsets", starting_offsets)
        else:
            reader = reader.option("startingOffsets", offsets_json(topic.name, starting_offsets))
        if streaming and max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*ENVELOPE_SCHEMA.fieldNames())

    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(ENVELOPE_SCHEMA)
    if topic.file_pattern:
        reader = reader.option("pathGlobFilter", topic.file_pattern)
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(topic.path)
    df = df.where(F.col("topic") == topic.name)
    if not isinstance(starting_offsets, str) and starting_offsets:
        cond = None
        for p, o in starting_offsets.items():
            c = (F.col("partition") == p) & (F.col("offset") >= o)
            cond = c if cond is None else cond | c
        listed = F.col("partition").isin(list(starting_offsets))
        df = df.where(cond | ~listed)
    return df.select(*ENVELOPE_SCHEMA.fieldNames())


def _inside(msgs: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """``msgs`` joined to the offset ranges that hold them. A progress log has many ranges for
    each partition. So offsets are cut into stretches as long as a mean range, and a
    message only meets the ranges in its own stretch."""
    r = ranges.where("start_offset < end_offset").withColumnsRenamed({"partition": "_rp", "topic": "_rt"})
    length = r.agg(F.ceil(F.avg(F.col("end_offset") - F.col("start_offset")))).first()[0] or 1
    stretch = lambda offset: F.floor(offset / F.lit(length)).cast("long")
    r = r.withColumn("_stretch", F.explode(F.sequence(stretch(F.col("start_offset")), stretch(F.col("end_offset") - 1))))
    cond = (msgs["partition"] == r["_rp"]) & (stretch(msgs["offset"]) == r["_stretch"])
    cond &= (msgs["offset"] >= r["start_offset"]) & (msgs["offset"] < r["end_offset"])
    if "topic" in ranges.columns:
        cond &= msgs["topic"] == r["_rt"]
    return msgs.join(r, cond, how).drop("_rp", "_rt", "_stretch", "start_offset", "end_offset")


def read_topic_outside(spark: SparkSession, topic: Topic, ranges: DataFrame) -> DataFrame:
    """Batch read of the messages that no offset range holds."""
    return _inside(read_topic(spark, topic, streaming=False), ranges, "left_anti")


def read_topic_ranges(spark: SparkSession, topic: Topic, ranges: DataFrame) -> DataFrame:
    """Batch read of the messages inside offset ranges.

    ``ranges`` has columns partition, start_offset (inclusive) and end_offset
    (exclusive), plus any columns to carry along (e.g. batch_id). A message in
    several ranges comes once for each.
    """
    if topic.is_kafka:
        # One row per topic partition: the span of all ranges, bounded by the
        # partition count, so it is fine to bring to the driver for the options.
        rows = (
            ranges.groupBy("partition")
            .agg(F.min("start_offset").alias("lo"), F.max("end_offset").alias("hi"))
            .collect()
        )
        start = offsets_json(topic.name, {r.partition: r.lo for r in rows})
        end = offsets_json(topic.name, {r.partition: r.hi for r in rows})
        msgs = (
            _kafka_reader(spark.read, topic)
            .option("startingOffsets", start)
            .option("endingOffsets", end)
            .load()
            .select(*ENVELOPE_SCHEMA.fieldNames())
        )
    else:
        msgs = read_topic(spark, topic, streaming=False)
    return _inside(msgs, ranges, "inner")
