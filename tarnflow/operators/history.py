"""Per-record history over the topic: version runs and comparison with the table.

Ordering all messages of one id is a sequential scan per id, and one id may
carry a large share of the topic. The scan is therefore done in two levels:
messages are cut into (id, time chunk) groups that one task can sort, and the
first and last run of each chunk carry its boundary states and change count to the
next chunk of the same id. These are at most two rows per id and chunk, bounded by
the time span, not by the message volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions import records as R
from tarnflow.schema import COORDINATE_FIELDS, MESSAGE_ORDER, NON_KEY_FIELDS, RECORD_FIELDS
from tarnflow.session import materialize

# Width of a time chunk of the two-level scan, in microseconds (one minute).
CHUNK_MICROS = 60_000_000


def _record(fields=NON_KEY_FIELDS) -> Column:
    return F.struct(*[F.col(f) for f in fields])


def _state() -> Column:
    """The SHA-256 digest of the ten non-key fields: equal for equal records, whatever their
    size. Zero has one spelling, as -0.0 equals 0.0."""
    fields = [
        (F.when(F.col(f) == 0, F.lit(0.0)).otherwise(F.col(f)) if f in COORDINATE_FIELDS else F.col(f)).alias(f)
        for f in NON_KEY_FIELDS
    ]
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))


def key_version_history(messages: DataFrame, chunk_micros: int = CHUNK_MICROS) -> DataFrame:
    """One row per (osm_id, version): a version is a run of consecutive
    messages (by timestamp, partition, offset) whose ten non-key fields are
    identical; returning to an older state starts a new version.

    Messages are read once: inside each (id, chunk) group a window numbers the
    runs, and one aggregation reduces the messages to runs. Only a chunk's first
    and last run can go on in another chunk, so only they are put in order per id,
    at most two for each chunk. The runs between them are versions of their own and
    take their number from their chunk."""
    d = R.decode_messages(messages, normalize=True, keep=("topic", "partition", "offset", "timestamp"))
    m = d.where(F.col("osm_id").isNotNull()).select(
        "osm_id",
        *MESSAGE_ORDER,
        _state().alias("state"),
        F.floor(F.unix_micros("timestamp") / F.lit(chunk_micros)).alias("_chunk"),
    )
    w1 = Window.partitionBy("osm_id", "_chunk").orderBy(*MESSAGE_ORDER)
    changed = F.coalesce(F.col("state") != F.lag("state").over(w1), F.lit(False)).cast("int")
    level1 = m.withColumn("_chg", changed).withColumn("_ends", F.lead("state").over(w1).isNull()).withColumn(
        "_local", F.sum("_chg").over(w1.rowsBetween(Window.unboundedPreceding, 0))
    )
    # Runs inside a chunk: identical records, numbered 0, 1, ... by _local.
    runs = level1.groupBy("osm_id", "_chunk", "_local").agg(
        F.first("state").alias("state"),
        F.min(F.struct(*MESSAGE_ORDER)).alias("_f"),
        F.count(F.lit(1)).alias("messages"),
        F.max("_ends").alias("_ends"),
    )
    # Runs feed two branches below; writing them once (under the session's
    # shared checkpoint folder) makes the message pass run once.
    runs = materialize(runs, "version-runs")
    outer = (F.col("_local") == 0) | F.col("_ends")
    w2 = Window.partitionBy("osm_id").orderBy("_chunk", "_local")
    # How many versions begin after the outer run before this one, up to this one.
    goes_on = F.col("state").eqNullSafe(F.lag("state").over(w2))
    begun = F.when(F.col("_local") > 0, F.col("_local")).when(goes_on, F.lit(0)).otherwise(F.lit(1))
    versions = (
        runs.where(outer)
        .withColumn("_begun", begun)
        .withColumn("version", F.sum("_begun").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
        # A version that spans chunks is made of several runs. Its first run comes first.
        .groupBy("osm_id", "version")
        .agg(F.min(F.struct("_f", "_chunk", "_local")).alias("_run"), F.sum("messages").alias("messages"))
        .select("osm_id", "version", "_run.*", "messages")
    )
    versions = materialize(versions, "versions")
    # The last run of a chunk begins a version if other runs precede it.
    last = versions.where(F.col("_local") > 1).select(
        "osm_id", "_chunk", (F.col("version") - F.col("_local")).alias("_base")
    )
    inner = runs.where(~outer).join(last, ["osm_id", "_chunk"]).withColumn("version", F.col("_base") + F.col("_local"))
    columns = ("osm_id", "version", "_f", "messages")
    return versions.select(*columns).unionByName(inner.select(*columns)).select(
        "osm_id",
        F.col("version").cast("int").alias("version"),
        F.col("_f.partition").alias("first_partition"),
        F.col("_f.offset").alias("first_offset"),
        F.col("_f.timestamp").alias("first_timestamp"),
        F.col("messages").cast("bigint").alias("messages"),
    )


def latest_records(messages: DataFrame) -> DataFrame:
    """The normalized record of each id's latest message by (timestamp,
    partition, offset), aggregated map-side so a hot id stays cheap."""
    d = R.decode_messages(messages, normalize=True, keep=("topic", "partition", "offset", "timestamp"))
    d = d.withColumn("rec", _record(RECORD_FIELDS))
    picked = (
        d.where(F.col("osm_id").isNotNull())
        .groupBy("osm_id")
        .agg(F.max(F.struct(*[F.col(c) for c in MESSAGE_ORDER], F.col("rec"))).alias("_p"))
    )
    return picked.select(*[F.col("_p.rec")[f].alias(f) for f in RECORD_FIELDS])


def reconcile(messages: DataFrame, table: DataFrame) -> DataFrame:
    """Per id in the topic or the table: only_topic, only_table, same or
    differs (latest message vs. table row over the ten non-key fields; text
    exact, table coordinates rounded to 32-bit float, null equal to null)."""
    t_fields = [
        (F.col(f).cast("float") if f in ("longitude", "latitude") else F.col(f)).alias(f) for f in NON_KEY_FIELDS
    ]
    t = table.select(F.col("osm_id").cast("bigint").alias("osm_id"), F.struct(*t_fields).alias("_t"))
    latest = latest_records(messages)
    topic = latest.select(F.col("osm_id").cast("bigint").alias("osm_id"), _record().alias("_m"))
    j = topic.join(t, "osm_id", "full_outer")
    status = (
        F.when(F.col("_t").isNull(), F.lit("only_topic"))
        .when(F.col("_m").isNull(), F.lit("only_table"))
        .when(F.col("_m").eqNullSafe(F.col("_t")), F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return j.select("osm_id", status.alias("status"))
