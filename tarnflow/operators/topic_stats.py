"""Health checks over a topic's envelope: offsets, timestamps, payload bytes.

None of these decode payloads. Per-partition sequential questions (gaps, late
arrivals) are answered without sorting a whole topic partition in one task:
gaps come from anti-joins on the unique message position, and running maxima
from a two-level scan over fixed offset chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions.payload import is_valid_utf8

# Offsets per chunk in the two-level scan of late_messages. A chunk is the unit
# one task sorts; the per-chunk summary table has one row per chunk.
SCAN_CHUNK = 1 << 20


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Holes in each partition's offset sequence: one row per pair of
    neighbouring present offsets a < b with b - a > 1."""
    pos = messages.select("topic", "partition", "offset").distinct()
    nxt = pos.select("topic", "partition", (F.col("offset") - 1).alias("offset"))
    prv = pos.select("topic", "partition", (F.col("offset") + 1).alias("offset"))
    # A run ends at o when o + 1 is absent, and starts at o when o - 1 is absent.
    run_end = pos.join(nxt, ["topic", "partition", "offset"], "left_anti").withColumn("edge", F.lit(1))
    run_start = pos.join(prv, ["topic", "partition", "offset"], "left_anti").withColumn("edge", F.lit(0))
    # Only run boundaries are ordered per partition: two rows per gap.
    edges = run_end.unionByName(run_start)
    w = Window.partitionBy("topic", "partition").orderBy("offset", "edge")
    paired = edges.withColumn("next_offset", F.lead("offset").over(w)).withColumn(
        "next_edge", F.lead("edge").over(w)
    )
    return paired.where((F.col("edge") == 1) & (F.col("next_edge") == 0)).select(
        "topic",
        "partition",
        F.col("offset").alias("after_offset"),
        "next_offset",
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def late_messages(messages: DataFrame, chunk: int = SCAN_CHUNK) -> DataFrame:
    """Messages whose timestamp is strictly earlier than the largest timestamp
    of a message before them (smaller offset) in the same partition, with the
    lateness in seconds (microsecond precision)."""
    m = messages.select("topic", "partition", "offset", "timestamp").withColumn(
        "_chunk", F.floor(F.col("offset") / F.lit(chunk))
    )
    part = ["topic", "partition"]
    # Level 1: the maximum timestamp of every earlier chunk.
    chunks = m.groupBy(*part, "_chunk").agg(F.max("timestamp").alias("_cmax"))
    wc = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(*part, "_chunk", F.max("_cmax").over(wc).alias("_carry"))
    # Level 2: the running maximum inside the chunk.
    wm = Window.partitionBy(*part, "_chunk").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    local = m.withColumn("_local", F.max("timestamp").over(wm))
    both = local.join(carry, [*part, "_chunk"], "left")
    prior = F.greatest(F.col("_local"), F.col("_carry"))
    micros = F.unix_micros(prior) - F.unix_micros(F.col("timestamp"))
    return both.where(F.col("timestamp") < prior).select(
        "topic", "partition", "offset", "timestamp", (micros / F.lit(1e6)).alias("lateness_seconds")
    )


def committed_progress(commits: DataFrame) -> DataFrame:
    """Per (topic, partition) with a committed batch: ``resume_offset``, the
    end offset of its highest committed batch id."""
    return (
        commits.where(F.col("committed_at").isNotNull())
        .groupBy("topic", "partition")
        .agg(F.max(F.struct("batch_id", "end_offset")).alias("_b"))
        .select("topic", "partition", F.col("_b.end_offset").alias("resume_offset"))
    )


def partition_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per topic partition: latest offset, resume offset of the stopped run and
    the number of messages at or after it (all of them when never committed)."""
    progress = committed_progress(commits)
    m = messages.select("topic", "partition", "offset").join(progress, ["topic", "partition"], "left")
    pending = F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset"))
    return m.groupBy("topic", "partition").agg(
        F.max("offset").alias("latest_offset"),
        F.first("resume_offset", ignorenulls=True).alias("resume_offset"),
        F.count(F.when(pending, 1)).alias("pending"),
    )


def data_loss_check(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per committed partition: the resume offset, the earliest offset still in
    the topic and how many messages between them are gone."""
    progress = committed_progress(commits)
    earliest = messages.groupBy("topic", "partition").agg(F.min("offset").alias("earliest_offset"))
    j = progress.join(earliest, ["topic", "partition"], "left")
    lost = F.when(F.col("earliest_offset").isNotNull(), F.greatest(F.col("earliest_offset") - F.col("resume_offset"), F.lit(0)))
    return j.select("topic", "partition", "resume_offset", "earliest_offset", lost.cast("bigint").alias("lost"))


def assert_no_data_loss(check: DataFrame, tolerate: bool = False) -> None:
    """Raise when messages after the recorded progress are gone, unless loss
    is explicitly tolerated."""
    if tolerate:
        return
    lost = check.where(F.col("lost") > 0).limit(1).collect()
    if lost:
        r = lost[0]
        raise RuntimeError(
            f"messages lost before resume: topic {r.topic} partition {r.partition} "
            f"resumes at {r.resume_offset} but its earliest offset is {r.earliest_offset}"
        )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads sent more than once (identical bytes), with the earliest copy
    by (timestamp, partition, offset), the number of copies and the first and
    last timestamps. Groups are formed on a SHA-256 digest plus byte length, so
    the shuffle carries 40 bytes per message instead of the payload."""
    m = messages.where(F.col("value").isNotNull() & (F.length("value") > 0))
    g = m.groupBy(F.sha2(F.col("value"), 256).alias("_h"), F.length("value").alias("_n")).agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return g.where(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        "copies",
        "first_timestamp",
        "last_timestamp",
    )


def invalid_utf8_messages(messages: DataFrame) -> DataFrame:
    """Messages whose non-empty payload is not valid UTF-8, with its byte length."""
    v = F.col("value")
    return messages.where(v.isNotNull() & (F.length(v) > 0) & ~is_valid_utf8(v)).select(
        "topic", "partition", "offset", F.length(v).cast("int").alias("length")
    )


def utc_day(ts: str = "timestamp"):
    """UTC calendar date of ``ts``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))
