"""Decoding JSON payloads into typed footpath records.

Spark's ``from_json`` is used twice over the same text, both times inside the
JVM with no Python on the hot path:

* once with every record field declared as ``VARIANT``. A variant keeps the JSON
  type of each value (integer, decimal, double including NaN, string, boolean,
  object, null), which lets the rules below tell ``7`` from ``"7"`` and ``1.0``;
* once with every field declared as ``STRING``, only where a text field holds a number,
  which is kept as it was written (``-1.0`` stays ``-1.0``). The parser would respell
  numbers, so they are put in quotes before.

Both parses are permissive and carry a corrupt-record column, so a malformed
message never fails the job. Because no field can mismatch a ``VARIANT`` or a
``STRING`` declaration, the corrupt-record column is set for text that is not JSON.

The parser stops at the end of the first value it reads, so the payload is parsed as
the only element of an array inside a small object, ``{"r":[...],"z":1}``. Text after
the payload, or a second value, then breaks that object or lengthens the array.

Two decodings are offered:

``strict``
    the fixed schema as a typed JSON reader applies it: the id must be a JSON
    integer in the 32-bit range; coordinates any JSON number (NaN kept); text
    fields a JSON string, or a number kept as written; everything else null.
``normalize``
    undoes spreadsheet artefacts: an id written as a whole decimal (``123.0``)
    is accepted, NaN coordinates become null, and whole numbers in text fields
    are written as integers (``-1.0`` becomes ``-1``).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.payload import is_valid_utf8, utf8_text
from tarnflow.schema import COORDINATE_FIELDS, MESSAGE_ID, RECORD_FIELDS

MALFORMED = "_malformed"
TEXT_FIELDS = tuple(f for f in RECORD_FIELDS if f != "osm_id" and f not in COORDINATE_FIELDS)
_OPTS = {"columnNameOfCorruptRecord": MALFORMED, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_FIELDS = "struct<" + ", ".join(f"`{f}`: %s" for f in RECORD_FIELDS) + ">"


def _parse(text: Column, kind: str) -> Column:
    """The wrapped payload, with every record field read as ``kind``."""
    fields = _FIELDS.replace("%s", kind)
    return F.from_json(F.concat(F.lit('{"r":['), text, F.lit('],"z":1}')), f"struct<r: array<{fields}>, z: int, {MALFORMED}: string>", _OPTS)


def _record(parsed: str) -> Column:
    """The struct of record fields, or null where the payload is not exactly one JSON object."""
    p = F.col(parsed)
    record = F.get(p["r"], F.lit(0))
    return F.when(p[MALFORMED].isNull() & (F.size(p["r"]) == 1) & (p["z"] == 1), record)


#: Whatever stands before a number, strings as a whole, and then the number. Each match
#: begins where the last one ended, so digits within strings are never taken.
NUMBER = r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|-(?![0-9]))*+)(-?[0-9][0-9.eE+-]*+)'


def _numbers_quoted(text: Column) -> Column:
    return F.regexp_replace(text, NUMBER, '$1"$2"')


# --- per-field predicates over a variant value -----------------------------
#
# ``k`` is the field's JSON kind, computed once per row (see ``with_parsed``):
# BIGINT, DECIMAL(p,s), DOUBLE (NaN and infinities included), STRING, BOOLEAN,
# OBJECT<...>, ARRAY<...>, VOID for JSON null, null when the field is absent.
# Variant decimals drop trailing zeros, so a whole decimal has scale 0.


def kind_column(field: str) -> str:
    return f"_k_{field}"


def _dbl(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def _is_number(k: Column) -> Column:
    return k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def _is_whole_exact(k: Column) -> Column:
    """An integer or a decimal with zero fraction (not a double)."""
    return (k == "BIGINT") | (k.startswith("DECIMAL") & k.endswith(",0)"))


def _is_nan(k: Column, v: Column) -> Column:
    return (k == "DOUBLE") & F.isnan(_dbl(v))


def _is_infinite(v: Column) -> Column:
    return F.abs(_dbl(v)) == float("inf")


def _whole_double(d: Column) -> Column:
    """``d`` when it is a finite double with zero fraction, else null."""
    return F.when(~F.isnan(d) & (F.abs(d) != float("inf")) & (d == F.floor(d)), d)


def _strict_id(k: Column, v: Column) -> Column:
    return F.when(k == "BIGINT", F.try_variant_get(v, "$", "int"))


def _normalized_id(k: Column, v: Column) -> Column:
    return F.when(_is_whole_exact(k), F.try_variant_get(v, "$", "int")).when(
        k == "DOUBLE", _whole_double(_dbl(v)).try_cast("int")
    )


def _strict_coordinate(k: Column, v: Column) -> Column:
    return F.when(_is_number(k) & ~_is_infinite(v), _dbl(v).cast("float"))


def _normalized_coordinate(k: Column, v: Column) -> Column:
    return F.when(_is_number(k) & ~_is_infinite(v), F.nanvl(_dbl(v), F.lit(None).cast("double")).cast("float"))


def _written(k: Column, text: Column) -> Column:
    """A number as the payload spells it. NaN and the infinities are not numbers."""
    return F.when(_is_number(k) & text.rlike("^-?[0-9]"), text)


def _strict_text(k: Column, v: Column, text: Column) -> Column:
    return F.when(k == "STRING", F.try_variant_get(v, "$", "string")).otherwise(_written(k, text))


def _normalized_text(k: Column, v: Column, text: Column) -> Column:
    whole = F.when(_is_whole_exact(k), v.cast("string")).when(k == "DOUBLE", _whole_double(_dbl(v)).try_cast("decimal(38,0)").cast("string"))
    return F.when(k == "STRING", F.try_variant_get(v, "$", "string")).otherwise(F.coalesce(whole, _written(k, text)))


def accepted_kind(field: str, k: Column, v: Column) -> Column:
    """Whether a present, non-null value has the kind the schema accepts:
    an in-range JSON integer for the id, a number for coordinates, a string or
    number for text fields."""
    if field == "osm_id":
        return (k == "BIGINT") & F.try_variant_get(v, "$", "int").isNotNull()
    if field in COORDINATE_FIELDS:
        return _is_number(k)
    return (k == "STRING") | _is_number(k)


def wrong_kind(field: str, k: Column, v: Column) -> Column:
    """A present value that is not JSON null, not NaN and not of the accepted
    kind: the value is lost in decoding."""
    return k.isNotNull() & (k != "VOID") & ~_is_nan(k, v) & ~accepted_kind(field, k, v)


# --- DataFrame-level decoding -----------------------------------------------


def _observed(df: DataFrame) -> DataFrame:
    """Count parsed and malformed payloads as observed metrics of the query.

    The metrics node also keeps the parse in one place: Spark pushes row
    filters through projections by copying the projected expressions into
    the filter, which for a filter on decoded fields would parse the payload
    again for every field it names. Filters are not pushed through an
    observation, so each payload is parsed once."""
    return df.observe(
        f"payload_decode_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_v").isNull(), F.col("text"))).alias("malformed"),
    )


def with_parsed(df: DataFrame, value: str = "value", as_written: Sequence[str] = ()) -> DataFrame:
    """Add ``text`` (valid UTF-8 payload or null), ``_v`` (variant parse, null where the
    text is not one JSON object), the JSON kind of every field (``_k_<field>``) and
    ``_s``, the string parse, where a number's spelling counts: any number in the fields
    ``as_written``, and in other text fields one with a fraction or an exponent. Kinds get
    their own projection so that each is computed once per row rather than once per use.

    A nested object may repeat a name; the session is set to allow that.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    out = df.withColumn("text", utf8_text(value))
    out = out.select("*", _parse(F.col("text"), "variant").alias("_whole"))
    out = out.select("*", _record("_whole").alias("_v")).drop("_whole")
    out = out.select("*", *[F.schema_of_variant(F.col("_v")[f]).alias(kind_column(f)) for f in RECORD_FIELDS])
    spelled = F.lit(False)
    for f in dict.fromkeys([*TEXT_FIELDS, *as_written]):
        k = F.col(kind_column(f))
        counts = _is_number(k) if f in as_written else _is_number(k) & ~_is_whole_exact(k)
        spelled = spelled | F.coalesce(counts, F.lit(False))
    strings = F.when(spelled, _parse(_numbers_quoted(F.col("text")), "string"))
    out = out.select("*", strings.alias("_strings")).select("*", F.get("_strings.r", F.lit(0)).alias("_s")).drop("_strings")
    return _observed(out)


def record_columns(normalize: bool) -> list[Column]:
    """The eleven typed fields computed from ``_v`` and ``_s``."""
    cols = []
    for f in RECORD_FIELDS:
        v = F.col("_v")[f]
        k = F.col(kind_column(f))
        if f == "osm_id":
            c = _normalized_id(k, v) if normalize else _strict_id(k, v)
        elif f in COORDINATE_FIELDS:
            c = _normalized_coordinate(k, v) if normalize else _strict_coordinate(k, v)
        else:
            c = (_normalized_text if normalize else _strict_text)(k, v, F.col("_s")[f])
        cols.append(c.alias(f))
    return cols


def unreadable_reason(value: str = "value") -> Column:
    """Why a payload cannot be read as one JSON object, else null. Needs
    ``with_parsed`` columns."""
    raw = F.col(value)
    return (
        F.when(raw.isNull() | (F.length(raw) == 0), F.lit("null_value"))
        .when(~is_valid_utf8(raw), F.lit("invalid_utf8"))
        .when(F.col("_v").isNull(), F.lit("malformed_json"))
    )


def decode_messages(
    df: DataFrame,
    normalize: bool = False,
    keep: Sequence[str] = MESSAGE_ID,
    reason: bool = False,
) -> DataFrame:
    """Decode the ``value`` payload of each message into the eleven typed record
    fields. One output row per input row; a message that cannot be read gives an
    all-null record. With ``reason`` an ``unreadable`` column names why a message
    could not be read (null_value, invalid_utf8, malformed_json)."""
    parsed = with_parsed(df, as_written=() if normalize else TEXT_FIELDS)
    extra = [unreadable_reason().alias("unreadable")] if reason else []
    return parsed.select(*keep, *record_columns(normalize), *extra)


def quarantine_reason(value: str = "value") -> Column:
    """First failing rule for a message to become a keyed record: null_value,
    invalid_utf8, malformed_json, null_key; null when it passes. Needs
    ``with_parsed`` columns and a normalized ``osm_id``."""
    return F.coalesce(unreadable_reason(value), F.when(F.col("osm_id").isNull(), F.lit("null_key")))


def type_error_flags() -> list[Column]:
    """One boolean per record field: present with a value of the wrong JSON kind."""
    return [wrong_kind(f, F.col(kind_column(f)), F.col("_v")[f]).alias(f) for f in RECORD_FIELDS]
