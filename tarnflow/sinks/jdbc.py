"""A keyed table in a database, through Spark's JDBC source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Column types of a PostgreSQL table for the types that records have.
SQL_TYPES = {
    T.IntegerType(): "INTEGER", T.LongType(): "BIGINT", T.FloatType(): "REAL", T.DoubleType(): "DOUBLE PRECISION",
    T.StringType(): "TEXT", T.BooleanType(): "BOOLEAN", T.TimestampType(): "TIMESTAMP WITH TIME ZONE", T.DateType(): "DATE",
}


def create_statement(table: str, schema: T.StructType, key: str) -> str:
    """SQL that creates the table with its primary key unless it exists."""
    columns = [f'"{f.name}" {SQL_TYPES[f.dataType]}' + ("" if f.nullable and f.name != key else " NOT NULL") for f in schema.fields]
    return f'CREATE TABLE IF NOT EXISTS {table} ({", ".join(columns)}, PRIMARY KEY ("{key}"))'


@dataclass
class DatabaseTable:
    """``properties`` holds driver, user and password. Each Spark partition writes in
    its own transaction, so ``connections`` bounds both."""

    spark: SparkSession
    url: str
    table: str
    schema: T.StructType
    key: str
    properties: Mapping[str, str] = field(default_factory=dict)
    batch_size: int = 10_000
    connections: int = 8

    def _read(self, query: str, **options: str) -> DataFrame:
        reader = self.spark.read.format("jdbc").options(**self.properties, **options)
        return reader.option("url", self.url).option("query", query).load()

    def ensure(self) -> None:
        """Create the table with its primary key when absent; never alter an existing one."""
        # Spark's writer cannot declare a primary key, but a reader's session may run a statement first.
        self._read("SELECT 1 AS one", sessionInitStatement=create_statement(self.table, self.schema, self.key)).collect()

    def keys(self) -> DataFrame:
        return self._read(f'SELECT "{self.key}" FROM {self.table}')

    def append(self, rows: DataFrame) -> None:
        writer = rows.write.mode("append").format("jdbc").options(**self.properties)
        writer = writer.option("url", self.url).option("dbtable", self.table).option("batchsize", self.batch_size)
        writer.option("numPartitions", self.connections).save()
