"""Column operators on DataFrames: strict drop, union by name, flatten.

The workbook reader aligns columns inside one scan (see
:mod:`tarnflow.sources.workbooks`), which keeps the plan the same size however
many files there are. These operators serve the cases where separate frames
meet, such as a few tables from different sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def drop_columns(df: DataFrame, names: Sequence[str], strict: bool = True) -> DataFrame:
    """Drop ``names``; with ``strict`` a name that is not a column raises, since
    Spark's own ``drop`` ignores unknown names."""
    if strict:
        missing = [n for n in names if n not in df.columns]
        if missing:
            raise KeyError(f"columns not found: {missing}")
    return df.drop(*names)


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Promote the fields of a struct column to top-level columns, in the
    struct's field order, dropping every other column."""
    return df.select(f"`{column}`.*")


_NUMERIC_ORDER = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)


def _common_type(types: list[T.DataType]) -> T.DataType:
    """Numbers widen (integers to BIGINT, anything with a fraction to DOUBLE);
    any other mix of types becomes STRING."""
    distinct = {t.simpleString(): t for t in types if not isinstance(t, T.NullType)}
    if not distinct:
        return T.StringType()
    if len(distinct) == 1:
        return next(iter(distinct.values()))
    if all(isinstance(t, _NUMERIC_ORDER) for t in distinct.values()):
        if any(isinstance(t, (T.FloatType, T.DoubleType)) for t in distinct.values()):
            return T.DoubleType()
        return T.LongType()
    return T.StringType()


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of the frames aligned by column name: duplicates kept, absent
    columns null, conflicting types reconciled (numbers widened, other
    conflicts as STRING). Raises on no frames and on names that differ only by
    case, which Spark would otherwise merge."""
    if not frames:
        raise ValueError("no frames to union")
    order: list[str] = []
    types: dict[str, list[T.DataType]] = {}
    for df in frames:
        for f in df.schema.fields:
            clash = [n for n in order if n.lower() == f.name.lower() and n != f.name]
            if clash:
                raise ValueError(f"columns {clash[0]!r} and {f.name!r} differ only by case")
            if f.name not in types:
                order.append(f.name)
                types[f.name] = []
            types[f.name].append(f.dataType)
    target = {n: _common_type(ts) for n, ts in types.items()}
    aligned = [
        df.select(*[(F.col(f"`{n}`") if n in df.columns else F.lit(None)).cast(target[n]).alias(n) for n in order])
        for df in frames
    ]
    return reduce(lambda a, b: a.unionByName(b), aligned)
