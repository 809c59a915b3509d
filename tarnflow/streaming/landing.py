"""Publishing workbooks from the landing folder as they arrive."""

from __future__ import annotations

import os
import time
import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarnflow.sinks.topic_writer import write_topic
from tarnflow.sources import workbooks as W
from tarnflow.sources.topic import Topic

BLANK_COLUMN = "Unnamed: 10"


def encoded_rows(files: DataFrame, drop=(BLANK_COLUMN,), strict: bool = True) -> DataFrame:
    """Selected workbooks read, aligned by column name, stripped of ``drop``
    and encoded: one row per data row with path, sheet_row and JSON ``value``."""
    return _encoded(files, [], drop, strict)[0]


def _encoded(files: DataFrame, known: list[str], drop, strict: bool) -> tuple[DataFrame, list[str]]:
    """The encoded rows, and their columns before the drop: ``known`` ones and those of the files."""
    cells = W.cells(files)
    names = list(dict.fromkeys([*known, *W.column_names(cells)]))
    return W.combined_rows(cells, W.drop_columns(names, drop, strict=strict), names), names


class PublishedLog:
    """What was published so far, one entry for each batch: the workbooks, and all
    columns seen until then, so that workbooks that arrive apart are encoded alike."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def entries(self, without: str = "") -> DataFrame:
        """All entries but those of one batch: a batch that is delivered again replaces its own."""
        try:
            return self.spark.read.schema("path string, columns array<string>, batch string").parquet(self.path).where(F.col("batch") != without)
        except AnalysisException:  # nothing published yet
            return self.spark.createDataFrame([], "path string, columns array<string>, batch string")

    def publish_new(self, files: DataFrame, topic: Topic, batch: str, staged: str) -> None:
        """Publish the rows of the selected ``files`` that no other batch has published."""
        others = self.entries(batch)
        files.join(others.select("path"), "path", "left_anti").write.mode("overwrite").parquet(staged)
        fresh = self.spark.read.parquet(staged)
        if fresh.isEmpty():
            return
        # The list only grows, so the longest one is the latest.
        known = others.agg(F.max_by("columns", F.size("columns"))).first()[0] or []
        rows, columns = _encoded(fresh, known, (BLANK_COLUMN,), strict=False)
        publish_rows(rows, topic, batch)
        entry = fresh.select("path", F.array(*map(F.lit, columns)).cast("array<string>").alias("columns"))
        entry.write.mode("overwrite").parquet(os.path.join(self.path, f"batch={batch}"))


def as_messages(rows: DataFrame) -> DataFrame:
    """Encoded rows as keyless messages, carrying their path and sheet row."""
    return rows.select(
        F.lit(None).cast("binary").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        "path",
        "sheet_row",
    )


def publish_rows(rows: DataFrame, topic: Topic, batch: str | None = None) -> None:
    """Publish encoded rows as keyless messages; the source path and sheet row
    travel along on a folder topic."""
    write_topic(as_messages(rows), topic, extra=("path", "sheet_row"), batch=batch)


def watch_landing_folder(
    files_stream: DataFrame,
    topic: Topic,
    done_path: str,
    checkpoint: str,
    folder: str = W.LANDING_FOLDER,
    available_now: bool = True,
) -> StreamingQuery:
    """Publish each newly arrived workbook's rows once. ``files_stream`` is a
    streaming binary-file listing. Paths already published (logged in
    ``done_path``) are skipped, so restarts and re-listed files publish
    nothing twice; the stream's own progress lives in ``checkpoint``. A batch
    that is delivered again, after a stop at any point in it, replaces its own
    messages and log entries. (On Kafka its messages are sent again.)"""
    log = PublishedLog(files_stream.sparkSession, done_path)
    # Batch ids begin anew with each checkpoint, so names carry both.
    run = f"run{zlib.crc32(checkpoint.encode()):08x}"

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.publish_new(W.selected_files(batch, folder), topic, f"{run}-{batch_id}", os.path.join(checkpoint, "staged", f"batch_id={batch_id}"))

    writer = files_stream.writeStream.foreachBatch(sink).option("checkpointLocation", os.path.join(checkpoint, "progress"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def publish_for(files: DataFrame, topic: Topic, work: str, seconds: float, at_once: int | None = None, folder: str = W.LANDING_FOLDER) -> bool:
    """Publish the workbooks of a listing, oldest first, until all are published or a
    wall-clock budget runs out. Returns whether all are published.

    The clock is checked between steps of ``at_once`` workbooks (default: as many as the cluster
    has task slots). A step that has begun is finished, so workbooks are published whole,
    and the first step always runs. Calling again with the same ``work`` publishes the rest.
    """
    spark = files.sparkSession
    deadline = time.monotonic() + seconds
    log = PublishedLog(spark, os.path.join(work, "done"))
    chosen = W.selected_files(files, folder)
    # Names only; a landing folder lists thousands of files, not rows.
    waiting = chosen.join(log.entries().select("path"), "path", "left_anti").orderBy("modificationTime", "path").select("path")
    paths = [r.path for r in waiting.collect()]
    at_once = at_once or spark.sparkContext.defaultParallelism
    for start in range(0, len(paths), at_once):
        if start and time.monotonic() >= deadline:
            return False
        step = paths[start : start + at_once]
        # A step is known by its first workbook, so that a repeated one replaces its own messages.
        name = f"step{zlib.crc32(step[0].encode()):08x}"
        log.publish_new(chosen.where(F.col("path").isin(step)), topic, name, os.path.join(work, "staged", name))
    return True
