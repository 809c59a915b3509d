"""Locating the input tables of the footpath jobs in a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarnflow.sources.topic import Topic


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def table_pattern(tables_dir: str, name: str) -> str:
    """The table as a path pattern. Streams accept it for one file and for a folder of
    files alike; without a pattern they refuse a single file."""
    return table_path(tables_dir, f"{{{name}}}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def messages_topic(tables_dir: str, name: str = "footpath_records") -> Topic:
    """The topic whose messages are archived as ``footpath_messages`` in the folder."""
    return Topic(name=name, path=table_pattern(tables_dir, "footpath_messages"))
