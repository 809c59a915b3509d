"""Running a per-batch callback over a stream, with a policy for failed writes.

``on_error``:

``fail``
    the error ends the query; the batch is not committed, so a restart on the
    same checkpoint delivers it again (the default).
``skip``
    the error is logged and the batch counts as done; a restart does not
    deliver it again. This is how the original loader behaved.
``quarantine``
    as ``skip``, and the batch's raw messages go to a failed-batch log with
    the batch id and the error text.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnflow.sinks.logs import PositionLog, position_span
from tarnflow.sources.topic import Topic, read_topic_outside, read_topic_ranges

log = logging.getLogger(__name__)

BatchSink = Callable[[DataFrame, int], None]
#: Writes several batches at once, with the same result as one after the other. Gets their
#: messages, with a column ``batch_id``, and their ids in order.
GroupSink = Callable[[DataFrame, list[int]], None]
#: Deliveries of a whole progress log when its batches are written together.
STEPS = 4
ON_ERROR = ("fail", "skip", "quarantine")


def guarded(sink: BatchSink, on_error: str = "fail", failed: PositionLog | None = None) -> BatchSink:
    """Wrap a batch sink with an error policy."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    if on_error == "quarantine" and failed is None:
        raise ValueError("quarantine needs a failed-batch log")

    def run(batch: DataFrame, batch_id: int) -> None:
        try:
            sink(batch, batch_id)
        except Exception as err:
            if on_error == "fail":
                raise
            log.error("batch %s failed and is skipped: %s", batch_id, err)
            if on_error == "quarantine":
                rows = batch.select(
                    "topic", "partition", "offset", "key", "value", "timestamp",
                    F.lit(batch_id).cast("bigint").alias("batch_id"),
                    F.lit(f"{type(err).__name__}: {err}").alias("error"),
                )
                failed.append_new(rows, position_span(batch))

    return run


def run_batches(
    stream: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    *,
    on_error: str = "fail",
    failed: PositionLog | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Hand each micro-batch of ``stream`` to ``sink`` with its batch id,
    recording progress in ``checkpoint`` after each batch. With
    ``available_now`` the query consumes what is there and stops; ``wait``
    blocks until it ends (re-raising a failure)."""
    writer = stream.writeStream.foreachBatch(guarded(sink, on_error, failed)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if wait:
        query.awaitTermination()
    return query


def _batch_ids(ranges: DataFrame) -> list[int]:
    """One id per recorded batch: a short list, not data."""
    return [r.batch_id for r in ranges.select("batch_id").distinct().orderBy("batch_id").collect()]


def _steps(ids: list[int], together: GroupSink | None) -> list[list[int]]:
    """The batches of each delivery, in order: one, or with ``together`` a share of them all."""
    size = -(-len(ids) // STEPS) if together and ids else 1
    return [ids[k : k + size] for k in range(0, len(ids), size)]


def _messages_of(spark: SparkSession, topic: Topic, ranges: DataFrame, ids: list[int]) -> DataFrame:
    """The messages of consecutive batches, with their ``batch_id``."""
    return read_topic_ranges(spark, topic, ranges.where(F.col("batch_id").between(ids[0], ids[-1])))


def stream_recorded_batches(
    spark: SparkSession,
    topic: Topic,
    commits: DataFrame,
    sink: BatchSink,
    work: str,
    *,
    together: GroupSink | None = None,
    on_error: str = "fail",
    failed: PositionLog | None = None,
) -> StreamingQuery:
    """Deliver the micro-batches of a progress log, then one batch of every
    message outside their ranges, as a stream with its own progress in
    ``work``. What streams is the list of batch ids, one a trigger; each
    trigger reads its batch's messages from the topic. So a restart begins at
    the first batch that is not committed.

    A long log holds thousands of small batches. With ``together``, which writes several
    at once, a trigger delivers many. If that fails, halves of them are delivered until the
    failing batch is alone and ``on_error`` applies to it; what follows goes together again. A restart then begins at
    the first batch of its trigger, so ``together`` must accept batches again."""
    ranges = commits.select("batch_id", "partition", "start_offset", "end_offset")
    ids = _batch_ids(ranges)
    rest = ids[-1] + 1 if ids else 0
    for step in [*_steps(ids, together), [rest]]:
        # A file per trigger, oldest first; a restart finds them in place.
        planned = spark.range(step[0], step[0] + 1, 1, 1).select(F.col("id").alias("first"), F.lit(step[-1]).cast("long").alias("last"))
        planned.write.mode("ignore").parquet(os.path.join(work, "planned", f"batch-{step[0]:012d}"))
    handle = guarded(sink, on_error, failed)

    def deliver_all(todo: list[int]) -> None:
        suspects = 0  # How many of the next batches are known to hold a failing one.
        while todo:
            step = todo[: max(suspects // 2, 1) if suspects else len(todo)]
            messages = _messages_of(spark, topic, ranges, step)
            if len(step) == 1:
                handle(messages.drop("batch_id"), step[0])
            else:
                try:
                    together(messages, step)
                except Exception as err:
                    log.warning("batches %s to %s failed and are delivered in halves: %s", step[0], step[-1], err)
                    suspects = len(step)
                    continue
            suspects = max(suspects - len(step), 0)
            todo = todo[len(step) :]

    def deliver(planned: DataFrame, _: int) -> None:
        span = planned.first()
        if span.first == rest:
            handle(read_topic_outside(spark, topic, ranges), rest)
        else:
            deliver_all([i for i in ids if span.first <= i <= span.last])

    stream = spark.readStream.schema("first bigint, last bigint").option("maxFilesPerTrigger", "1")
    return run_batches(stream.parquet(os.path.join(work, "planned", "batch-*")), deliver, os.path.join(work, "progress"))


def recorded_batches(
    spark: SparkSession,
    topic: Topic,
    commits: DataFrame,
    sink: BatchSink,
    *,
    together: GroupSink | None = None,
    include_rest: bool = False,
) -> list[int]:
    """Re-run the micro-batches of a progress log in batch-id order: batch n
    holds, per listed partition, the offsets start_offset <= o < end_offset.
    With ``together``, which writes several batches at once, a long log takes a few
    deliveries instead of thousands.
    With ``include_rest`` one more batch carries every message outside all
    recorded ranges. Returns the batch ids run; an error of ``sink`` stops the
    run there (wrap it with :func:`guarded` to choose a policy)."""
    ranges = commits.select("batch_id", "partition", "start_offset", "end_offset")
    ids = _batch_ids(ranges)
    done = []
    for step in _steps(ids, together):
        batch = _messages_of(spark, topic, ranges, step)
        if len(step) == 1:
            sink(batch.drop("batch_id"), step[0])
        else:
            together(batch, step)
        done += step
    if include_rest:
        batch_id = (ids[-1] + 1) if ids else 0
        sink(read_topic_outside(spark, topic, ranges), batch_id)
        done.append(batch_id)
    return done
