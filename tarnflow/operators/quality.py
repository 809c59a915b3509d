"""Data-quality reports over decoded messages: what cannot be loaded and why,
schema drift, type errors, coordinates and per-field profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.functions import records as R
from tarnflow.functions.payload import utf8_text
from tarnflow.functions.sphere import coordinate_problem
from tarnflow.operators.keys import check_keys
from tarnflow.operators.topic_stats import utc_day
from tarnflow.schema import COORDINATE_FIELDS, MESSAGE_ID, RECORD_FIELDS

QUARANTINE_REASONS = ("null_value", "invalid_utf8", "malformed_json", "null_key")
OUTCOMES = QUARANTINE_REASONS + ("already_loaded", "duplicate_in_batch", "accepted")


def with_quarantine_reason(messages: DataFrame, keep=("topic", "partition", "offset", "timestamp", "value")) -> DataFrame:
    """Normalized decode of every message plus ``reason``: the first rule it
    fails on its way to a keyed record, or null."""
    parsed = R.with_parsed(messages)
    carry = list(keep) + ([] if "value" in keep else ["value"])
    decoded = parsed.select(*carry, "_v", *R.record_columns(normalize=True))
    return decoded.select(*keep, *RECORD_FIELDS, R.quarantine_reason().alias("reason"))


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``
    (a broadcast equi-join on a constant; the small side is one row)."""
    k = "_scalar_key"
    return df.withColumn(k, F.lit(0)).join(F.broadcast(one_row.withColumn(k, F.lit(0))), k).drop(k)


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Every message that cannot become a keyed record, with its raw bytes and
    the first failing reason (null_value, invalid_utf8, malformed_json, null_key)."""
    q = with_quarantine_reason(messages)
    return q.where(F.col("reason").isNotNull()).select(*MESSAGE_ID, "reason", "value")


def judge_messages(messages: DataFrame, loaded_keys: DataFrame) -> DataFrame:
    """Every message with its ingest outcome: a quarantine reason, else its key
    verdict against the loaded keys and the earlier messages."""
    q = with_quarantine_reason(messages)
    judged = check_keys(q, loaded_keys)
    return judged.withColumn("outcome", F.coalesce(F.col("reason"), F.col("verdict")))


def reject_reason_summary(messages: DataFrame, loaded_keys: DataFrame) -> DataFrame:
    """Messages per ingest outcome, all seven outcomes listed, zeros included."""
    counts = judge_messages(messages, loaded_keys).groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
    spark = messages.sparkSession
    all_outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return all_outcomes.join(counts, "outcome", "left").select(
        "outcome", F.coalesce(F.col("messages"), F.lit(0)).cast("bigint").alias("messages")
    )


def coordinate_validation(messages: DataFrame) -> DataFrame:
    """Keyed records whose coordinates are missing (NaN included), both zero,
    or outside -180..180 / -90..90."""
    d = R.decode_messages(messages, normalize=True)
    problem = coordinate_problem(F.col("longitude"), F.col("latitude"))
    return (
        d.where(F.col("osm_id").isNotNull())
        .select(*MESSAGE_ID, "osm_id", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def _profile_value(field: str):
    c = F.col(field)
    if field in COORDINATE_FIELDS:
        # One value per 32-bit float: NaN is one value and -0.0 equals 0.0.
        return F.when(F.isnan(c), F.lit("NaN")).when(c == 0, F.lit("0.0")).otherwise(c.cast("string"))
    return c.cast("string")


def column_profile(messages: DataFrame) -> DataFrame:
    """Per record field over all messages (strict decode): non-null, null and
    distinct non-null counts. Fields are unpivoted and counted per distinct
    value with map-side combining, so no field's values meet in one task."""
    d = R.decode_messages(messages, normalize=False, keep=())
    pairs = d.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), _profile_value(f).alias("value")) for f in RECORD_FIELDS])
        ).alias("p")
    ).select("p.field", "p.value")
    per_value = pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("field").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("non_null"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.count("value").cast("bigint").alias("distinct_values"),
    )
    return out


def _readable(messages: DataFrame, as_written: tuple[str, ...] = ()) -> DataFrame:
    """Messages whose payload is valid UTF-8 holding exactly one JSON object,
    with ``text``, the variant parse ``_v`` and the text parse ``_s``, which holds
    every number in the fields ``as_written``."""
    p = R.with_parsed(messages, as_written=as_written)
    return p.where(R.unreadable_reason().isNull())


def field_type_error_counts(messages: DataFrame) -> DataFrame:
    """Per record field, the readable messages where it is present with a value
    of the wrong JSON kind (so decoding loses it)."""
    flags = _readable(messages).select(*R.type_error_flags())
    sums = flags.agg(*[F.count(F.when(F.col(f), 1)).alias(f) for f in RECORD_FIELDS])
    return sums.unpivot([], list(RECORD_FIELDS), "field", "messages").select(
        "field", F.col("messages").cast("bigint")
    )


def unknown_fields_report(messages: DataFrame) -> DataFrame:
    """Top-level payload field names outside the record schema (exact case),
    with the number of messages holding each and the first time it was seen."""
    r = _readable(messages)
    keys = F.array_distinct(F.map_keys(F.from_json(F.col("text"), "map<string,string>")))
    names = r.select("timestamp", F.explode(keys).alias("field"))
    return (
        names.where(~F.col("field").isin(*RECORD_FIELDS))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"))
    )


def key_overflow_messages(messages: DataFrame) -> DataFrame:
    """Readable messages whose id is a JSON integer outside the 32-bit range."""
    r = _readable(messages, as_written=("osm_id",)).withColumn("_id", F.col("_v")["osm_id"])
    kind = F.col(R.kind_column("osm_id"))
    written = F.col("_s")["osm_id"]
    integer_token = (kind == "BIGINT") | (kind.startswith("DECIMAL") & written.rlike(r"^-?[0-9]+$"))
    big = F.coalesce(F.try_variant_get(F.col("_id"), "$", "bigint"), written.try_cast("bigint"))
    out = r.where(integer_token).select(*MESSAGE_ID, big.alias("osm_id"), written.alias("_w"))
    in_range = (F.col("osm_id") >= -(2**31)) & (F.col("osm_id") <= 2**31 - 1)
    return out.where(F.col("osm_id").isNull() | ~in_range).select(*MESSAGE_ID, "osm_id")


def key_value_mismatch(messages: DataFrame) -> DataFrame:
    """Keyed messages whose key text differs from the payload's record id."""
    keyed = messages.where(F.col("key").isNotNull())
    d = R.decode_messages(keyed.withColumn("key_text", utf8_text("key")), normalize=True, keep=(*MESSAGE_ID, "key_text"))
    bad = F.col("osm_id").isNull() | F.col("key_text").isNull() | (F.col("key_text") != F.col("osm_id").cast("string"))
    return d.where(bad).select(*MESSAGE_ID, "key_text", "osm_id")


def top_repeated_keys(messages: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` ids with the most messages (ties by smaller id), with their
    share of all messages including those without an id."""
    d = R.decode_messages(messages, normalize=True, keep=())
    counts = d.groupBy("osm_id").agg(F.count(F.lit(1)).alias("messages"))
    total = counts.agg(F.sum("messages").alias("_total"))
    top = counts.where(F.col("osm_id").isNotNull()).orderBy(F.col("messages").desc(), F.col("osm_id")).limit(n)
    # The window runs over the n rows left after the top-n cut.
    order = Window.orderBy(F.col("messages").desc(), F.col("osm_id"))
    ranked = with_scalar(top, total).select(
        F.row_number().over(order).cast("int").alias("rank"),
        "osm_id",
        "messages",
        (F.col("messages") / F.col("_total")).alias("share"),
    )
    return ranked


def approx_distinct_keys_per_day(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct record ids per UTC day (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    d = R.decode_messages(messages, normalize=True, keep=("timestamp",))
    return d.groupBy(utc_day().alias("day")).agg(
        F.approx_count_distinct("osm_id", rsd).cast("double").alias("distinct_ids")
    )


def key_frequency(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ids whose share of the keyed messages is at least ``min_share``. Counts
    are combined map-side per id, so hot ids cost no more than others, and the
    result is exact (well inside the 5% error allowed for the estimate)."""
    d = R.decode_messages(messages, normalize=True, keep=()).where(F.col("osm_id").isNotNull())
    counts = d.groupBy("osm_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    shares = with_scalar(counts, total).select("osm_id", (F.col("n") / F.col("_total")).alias("share"))
    return shares.where(F.col("share") >= min_share)


CATEGORY_FIELDS = ("osm_type", "surface", "highway", "tunnel", "bridge", "geom_type")


def _category_counts(df: DataFrame, name: str) -> DataFrame:
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("variant")) for f in CATEGORY_FIELDS])).alias("p")
    ).select("p.field", "p.variant")
    return pairs.where(F.col("variant").isNotNull()).groupBy("field", "variant").agg(F.count(F.lit(1)).alias(name))


def category_variants(messages: DataFrame, table: DataFrame) -> DataFrame:
    """Category values that differ only by case or surrounding spaces (e.g.
    'Paving_Stones', ' asphalt'), with how often each spelling occurs in the
    topic (normalized decode) and in the table. Only canonical forms (lower
    case, trimmed) with two or more spellings are listed: the input for a
    cleaning map."""
    topic = _category_counts(R.decode_messages(messages, normalize=True, keep=()), "topic_messages")
    rows = _category_counts(table, "table_rows")
    both = topic.join(rows, ["field", "variant"], "full_outer").withColumn("canonical", F.lower(F.trim("variant")))
    spellings = Window.partitionBy("field", "canonical")
    return (
        both.withColumn("_n", F.count(F.lit(1)).over(spellings))
        .where(F.col("_n") >= 2)
        .select(
            "field",
            "canonical",
            "variant",
            F.coalesce("topic_messages", F.lit(0)).cast("bigint").alias("topic_messages"),
            F.coalesce("table_rows", F.lit(0)).cast("bigint").alias("table_rows"),
        )
    )
