"""tarnflow: footpath-survey ingestion on Spark.

Spreadsheets land in a folder; their rows travel as JSON messages on a topic; a
streaming job decodes them against a fixed typed schema and loads them into a
keyed table. Every step is a DataFrame or Structured Streaming job, so the same
code runs on a laptop and on a cluster.
"""

from tarnflow.schema import (
    ENVELOPE_SCHEMA,
    RECORD_FIELDS,
    RECORD_SCHEMA,
    TABLE_KEY,
    TABLE_SCHEMA,
    TEXT_FIELDS,
)

__all__ = [
    "ENVELOPE_SCHEMA",
    "RECORD_FIELDS",
    "RECORD_SCHEMA",
    "TABLE_KEY",
    "TABLE_SCHEMA",
    "TEXT_FIELDS",
]
