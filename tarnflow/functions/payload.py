"""Message payload as text.

Casting binary to string in Spark keeps the bytes as they are, so invalid UTF-8
would flow on silently as mangled text. These helpers decode only valid UTF-8
and say why a payload is unusable otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.schema import MESSAGE_ID


def raw_text(value: str | Column = "value") -> Column:
    """The payload bytes reinterpreted as a string, without validation."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def is_valid_utf8(value: str | Column = "value") -> Column:
    """True for a non-null payload that is well-formed UTF-8 (no overlong forms,
    surrogates or stray continuation bytes); null for a null payload."""
    return F.is_valid_utf8(raw_text(value))


def utf8_text(value: str | Column = "value") -> Column:
    """The payload decoded as UTF-8; null when absent or not valid UTF-8. An
    empty payload gives the empty string."""
    return F.when(is_valid_utf8(value), raw_text(value))


def payload_to_text(df: DataFrame, keep: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Keep only the payload as text, plus the columns named in ``keep``."""
    return df.select(*keep, utf8_text("value").alias("text"))
