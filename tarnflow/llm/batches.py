"""Running Python over a text column in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Rows handed to a Python worker at once. Documents can be long, so the
#: session's default of 10,000 rows could fill a worker's memory.
ROWS_PER_BATCH = 256
#: Text bytes worked on at once; a longer single text is taken alone.
BYTES_PER_SLICE = 4_000_000


def map_batches(df: DataFrame, task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with small batches.

    The batch size is a session setting that Spark reads when the plan runs, so
    it stays lowered in this session.
    """
    conf = df.sparkSession.conf
    if int(conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > ROWS_PER_BATCH:
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return df.mapInArrow(task, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most BYTES_PER_SLICE of text."""
    for batch in batches:
        sizes = [0 if n is None else n for n in pc.binary_length(batch.column(column)).to_pylist()]
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > BYTES_PER_SLICE:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, with null as the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]
