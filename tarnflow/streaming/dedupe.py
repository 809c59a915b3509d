"""Dropping producer retries from a stream.

A message is dropped when an earlier message (by timestamp, partition,
offset) has the same non-empty payload and a timestamp at most ``span`` before
its own. Messages may arrive up to ``lateness`` after later ones, so a
message's fate is only final once the watermark (the latest timestamp seen,
minus ``lateness``) has passed it: until then an earlier copy may still arrive.

Each micro-batch adds its messages to a store of recent payload digests
(partitioned by hour, so a decision reads only the hours it needs), advances
the watermark, and decides the messages it has passed. A bounded run ends with
:meth:`RepeatFilter.drain`, which decides the rest once the source has nothing
more to deliver. Kept messages are logged by position, so replays add nothing.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarnflow.operators.dedupe import flag_repeats_within
from tarnflow.sinks.logs import PositionLog, position_span
from tarnflow.streaming.batches import run_batches

HOUR = 3_600_000_000
_SEEN = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("_hour", T.LongType()),
    ]
)
_KEPT = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
_MARKS = "batch_id long, max_micros long"


@dataclass
class RepeatFilter:
    spark: SparkSession
    work_dir: str
    span_micros: int = HOUR
    lateness_micros: int = 6 * HOUR

    @property
    def kept(self) -> PositionLog:
        return PositionLog(self.spark, os.path.join(self.work_dir, "kept"), _KEPT)

    def _seen(self) -> DataFrame:
        try:
            return self.spark.read.schema(_SEEN).parquet(os.path.join(self.work_dir, "seen"))
        except AnalysisException:
            return self.spark.createDataFrame([], _SEEN)

    def _latest(self, before_batch: int | None = None) -> int | None:
        """The latest timestamp seen, by the batches before ``before_batch`` if given."""
        try:
            marks = self.spark.read.schema(_MARKS).parquet(os.path.join(self.work_dir, "marks"))
            if before_batch is not None:
                marks = marks.where(F.col("batch_id") < before_batch)
            return marks.agg(F.max("max_micros")).first()[0]
        except AnalysisException:
            return None

    def _decide(self, lo: int | None, hi: int | None, extra: DataFrame | None = None) -> None:
        """Decide the stored messages with lo < timestamp <= hi (either bound
        may be open), plus ``extra`` messages; log the kept ones."""
        ts = F.unix_micros("timestamp")
        pending = F.lit(True)
        if lo is not None:
            pending = pending & (ts > lo)
        if hi is not None:
            pending = pending & (ts <= hi)
        low = lo
        if extra is not None:
            first = extra.agg(F.min(F.unix_micros("timestamp"))).first()[0]
            if first is not None:
                low = first - 1 if low is None else min(low, first - 1)
        seen = self._seen()
        if low is not None:
            seen = seen.where(F.col("_hour") >= F.lit((low - self.span_micros) // HOUR))
        if hi is not None:
            seen = seen.where(F.col("_hour") <= F.lit(hi // HOUR))
        flagged = flag_repeats_within(seen.drop("_hour"), self.span_micros)
        decide = pending
        if extra is not None:
            extra_pos = extra.select("topic", "partition", "offset", F.lit(True).alias("_extra"))
            flagged = flagged.join(extra_pos, ["topic", "partition", "offset"], "left")
            decide = pending | F.coalesce(F.col("_extra"), F.lit(False))
        kept = flagged.where(decide & ~F.col("_repeat")).select("topic", "partition", "offset", "timestamp")
        self.kept.append_new(kept)

    def load(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch entry point."""
        spark = batch.sparkSession
        # A batch that failed may have left its own mark; what it had to decide is still open.
        before = self._latest(before_batch=batch_id)
        prev_mark = None if before is None else before - self.lateness_micros
        stage = os.path.join(self.work_dir, "staged", f"batch_id={batch_id}")
        batch.select("topic", "partition", "offset", "timestamp", "value").write.mode("overwrite").parquet(stage)
        b = spark.read.parquet(stage)
        empty = F.col("value").isNull() | (F.length("value") == 0)
        # Null and empty payloads are never dropped.
        self.kept.append_new(b.where(empty).select("topic", "partition", "offset", "timestamp"))
        payloads = b.where(~empty)
        within = position_span(b)
        new = payloads.join(self._seen().where(within).select("topic", "partition", "offset"),
                            ["topic", "partition", "offset"], "left_anti")
        new.withColumn("_hour", F.floor(F.unix_micros("timestamp") / F.lit(HOUR))).write.mode("append").partitionBy(
            "_hour"
        ).parquet(os.path.join(self.work_dir, "seen"))
        top = b.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        if top is not None:
            spark.createDataFrame([(batch_id, top)], _MARKS).write.mode("append").parquet(
                os.path.join(self.work_dir, "marks")
            )
        latest = self._latest()
        mark = None if latest is None else latest - self.lateness_micros
        late = None
        if prev_mark is not None:
            late = payloads.where(F.unix_micros("timestamp") <= prev_mark)
        if mark is not None:
            self._decide(prev_mark, mark, late)

    def drain(self) -> None:
        """Decide every message not decided yet; for the end of a bounded run."""
        latest = self._latest()
        if latest is not None:
            self._decide(latest - self.lateness_micros, None)


def dedupe_stream(stream: DataFrame, work_dir: str, checkpoint: str, available_now: bool = True) -> RepeatFilter:
    """Run the repeat filter over a topic stream; with ``available_now`` the
    run consumes what is there and is drained. Kept positions are in
    ``RepeatFilter.kept``."""
    rf = RepeatFilter(stream.sparkSession, work_dir)
    run_batches(stream, rf.load, checkpoint, available_now=available_now)
    if available_now:
        rf.drain()
    return rf
