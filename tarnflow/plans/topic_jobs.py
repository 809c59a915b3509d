"""Batch jobs over the archived footpath topic and the progress log.

Each job takes a session and the folder holding the tables, and returns its
result as a DataFrame without running it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.functions import records as R
from tarnflow.functions.payload import payload_to_text
from tarnflow.operators import history, quality, topic_stats
from tarnflow.operators.keys import check_keys
from tarnflow.plans.tables import messages_topic, read_table
from tarnflow.schema import MESSAGE_ID, RECORD_FIELDS
from tarnflow.session import spread_partitions
from tarnflow.sources.topic import read_topic, read_topic_ranges


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_partitions(read_topic(spark, messages_topic(tables_dir), streaming=False))


def _loaded_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "walkway_loaded").select("osm_id")


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payload_to_text(_messages(spark, tables_dir))


def decode_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.decode_messages(_messages(spark, tables_dir), normalize=False)


def flatten_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.decode_messages(_messages(spark, tables_dir), normalize=False, keep=())


def normalize_decoded_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.decode_messages(_messages(spark, tables_dir), normalize=True)


def decode_with_corrupt_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict decode plus ``corrupt`` (unreadable, or a field of the wrong JSON
    kind) and ``raw``, the payload text of corrupt messages."""
    parsed = R.with_parsed(_messages(spark, tables_dir), as_written=R.TEXT_FIELDS)
    flags = R.type_error_flags()
    any_wrong = flags[0]
    for f in flags[1:]:
        any_wrong = any_wrong | f
    corrupt = R.unreadable_reason().isNotNull() | F.coalesce(any_wrong, F.lit(False))
    out = parsed.select(*MESSAGE_ID, "text", *R.record_columns(normalize=False), corrupt.alias("corrupt"))
    return out.select(
        *MESSAGE_ID, *RECORD_FIELDS, "corrupt", F.when(F.col("corrupt"), F.col("text")).alias("raw")
    )


def invalid_utf8_messages(spark, tables_dir):
    return topic_stats.invalid_utf8_messages(_messages(spark, tables_dir))


def key_overflow_messages(spark, tables_dir):
    return quality.key_overflow_messages(_messages(spark, tables_dir))


def unknown_fields_report(spark, tables_dir):
    return quality.unknown_fields_report(_messages(spark, tables_dir))


def field_type_error_counts(spark, tables_dir):
    return quality.field_type_error_counts(_messages(spark, tables_dir))


def quarantine_bad_messages(spark, tables_dir):
    return quality.quarantine_bad_messages(_messages(spark, tables_dir))


def check_primary_keys(spark, tables_dir):
    """Key verdict of every message, judged as one batch against the table."""
    q = quality.with_quarantine_reason(_messages(spark, tables_dir), keep=("topic", "partition", "offset", "timestamp"))
    judged = check_keys(q, _loaded_keys(spark, tables_dir))
    return judged.select(*MESSAGE_ID, "osm_id", "verdict")


def reject_reason_summary(spark, tables_dir):
    return quality.reject_reason_summary(_messages(spark, tables_dir), _loaded_keys(spark, tables_dir))


def coordinate_validation(spark, tables_dir):
    return quality.coordinate_validation(_messages(spark, tables_dir))


def column_profile(spark, tables_dir):
    return quality.column_profile(_messages(spark, tables_dir))


def top_repeated_keys(spark, tables_dir):
    return quality.top_repeated_keys(_messages(spark, tables_dir))


def approx_distinct_keys_per_day(spark, tables_dir):
    return quality.approx_distinct_keys_per_day(_messages(spark, tables_dir))


def approx_key_frequency(spark, tables_dir):
    return quality.key_frequency(_messages(spark, tables_dir), min_share=0.01)


def key_value_mismatch(spark, tables_dir):
    return quality.key_value_mismatch(_messages(spark, tables_dir))


def duplicate_payloads(spark, tables_dir):
    return topic_stats.duplicate_payloads(_messages(spark, tables_dir))


def offset_gaps(spark, tables_dir):
    return topic_stats.offset_gaps(_messages(spark, tables_dir))


def late_messages(spark, tables_dir):
    return topic_stats.late_messages(_messages(spark, tables_dir))


def partition_lag(spark, tables_dir):
    return topic_stats.partition_lag(_messages(spark, tables_dir), read_table(spark, tables_dir, "stream_commits"))


def data_loss_check(spark, tables_dir):
    return topic_stats.data_loss_check(_messages(spark, tables_dir), read_table(spark, tables_dir, "stream_commits"))


def key_version_history(spark, tables_dir):
    return history.key_version_history(_messages(spark, tables_dir))


def reconcile_topic_and_table(spark, tables_dir):
    return history.reconcile(_messages(spark, tables_dir), read_table(spark, tables_dir, "walkway_loaded"))


def batch_audit(spark, tables_dir):
    """Per recorded batch of the stopped run: commit state, message count,
    unreadable messages and readable ones without a usable id."""
    commits = read_table(spark, tables_dir, "stream_commits")
    ranges = commits.select("batch_id", "partition", "start_offset", "end_offset")
    msgs = read_topic_ranges(spark, messages_topic(tables_dir), ranges)
    q = quality.with_quarantine_reason(msgs, keep=("batch_id", "topic", "partition", "offset"))
    counts = q.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason").isin("null_value", "invalid_utf8", "malformed_json"), 1)).alias("unreadable"),
        F.count(F.when(F.col("reason") == "null_key", 1)).alias("null_key"),
    )
    state = commits.groupBy("batch_id").agg(F.bool_and(F.col("committed_at").isNotNull()).alias("committed"))
    j = state.join(counts, "batch_id", "left")
    return j.select(
        "batch_id",
        "committed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("messages", "unreadable", "null_key")],
    )


def dedupe_within_hour(spark, tables_dir):
    from tarnflow.operators.dedupe import drop_repeats_within

    return drop_repeats_within(_messages(spark, tables_dir), window_micros=3_600_000_000).select(*MESSAGE_ID)


def category_variants(spark, tables_dir):
    return quality.category_variants(_messages(spark, tables_dir), read_table(spark, tables_dir, "walkway_loaded"))
