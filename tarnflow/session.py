"""Session-level settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep stream progress, staged batches and their own tables under it, so
    it must be visible to every executor. Only a local-mode session without the
    setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            # DataFrame.checkpoint() writes under the context's folder.
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="tarnflow-checkpoints-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job, unique under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def spread_partitions(df: DataFrame) -> DataFrame:
    """Messages dealt out by their position. A topic has few partitions of uneven
    length, and JSON decoding costs far more than moving the payload once."""
    return df.repartition("topic", "partition", "offset")


#: Whether Spark removes a query's shuffle files when it ends, not when memory is next cleaned.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder under the shared
    checkpoint root and return it read back: a lineage cut that computes the
    plan a single time (an unpersisted ``checkpoint()`` computes it twice).
    Its shuffle files are removed at once, as only the table is read from then on."""
    path, conf = new_work_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP, None)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(_SHUFFLE_CLEANUP)
        else:
            conf.set(_SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.parquet(path)
