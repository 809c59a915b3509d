"""Dropping producer retries: identical payloads repeated within a time span.

A message is dropped when an earlier message (by timestamp, partition, offset),
kept or dropped, has the same non-empty payload and a timestamp at most the
span before its own. Payloads are grouped by digest and by span-wide time
bucket; each message also visits the next bucket as look-back, so a group holds
at most two spans of one payload and never a whole hot payload's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.schema import MESSAGE_ORDER


def flag_repeats_within(messages: DataFrame, window_micros: int) -> DataFrame:
    """Every message with ``_repeat``: true when an earlier message (by
    timestamp, partition, offset), kept or not, has the same non-empty payload
    and a timestamp at most ``window_micros`` before its own."""
    v = F.col("value")
    keyed = messages.withColumn("_h", F.when(v.isNotNull() & (F.length(v) > 0), F.sha2(v, 256))).withColumn(
        "_b", F.floor(F.unix_micros("timestamp") / F.lit(window_micros))
    )
    hashed = keyed.where(F.col("_h").isNotNull())
    own = hashed.select("_h", "_b", *MESSAGE_ORDER, F.lit(True).alias("_own"))
    lookback = hashed.select(
        "_h", (F.col("_b") + 1).alias("_b"), *[F.col(c) for c in MESSAGE_ORDER], F.lit(False).alias("_own")
    )
    w = Window.partitionBy("_h", "_b").orderBy(*[F.col(c) for c in MESSAGE_ORDER])
    prev_ts = F.lag("timestamp").over(w)
    flagged = own.unionByName(lookback).withColumn(
        "_drop",
        prev_ts.isNotNull() & (F.unix_micros("timestamp") - F.unix_micros(prev_ts) <= F.lit(window_micros)),
    )
    dropped = flagged.where(F.col("_own") & F.col("_drop")).select(
        "topic", "partition", "offset", F.lit(True).alias("_repeat")
    )
    out = keyed.drop("_h", "_b").join(dropped, ["topic", "partition", "offset"], "left")
    return out.withColumn("_repeat", F.coalesce(F.col("_repeat"), F.lit(False)))


def drop_repeats_within(messages: DataFrame, window_micros: int) -> DataFrame:
    """The messages kept, with all their columns."""
    return flag_repeats_within(messages, window_micros).where(~F.col("_repeat")).drop("_repeat")
