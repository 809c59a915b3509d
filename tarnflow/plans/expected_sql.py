"""Expected results of envelope-level jobs, stated as plain SQL over the input
tables (registered as views under their names). Tests run these on DuckDB and
compare with the Spark jobs. Jobs whose answer depends on JSON decoding,
workbook parsing or stream state have no entry here."""

OFFSET_GAPS = """
SELECT topic, "partition", "offset" AS after_offset, nxt AS next_offset, nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM footpath_messages) t
WHERE nxt - "offset" > 1
"""

LATE_MESSAGES = """
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(m) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM footpath_messages) t
WHERE "timestamp" < m
"""

_PROGRESS = """
progress AS (
  SELECT topic, "partition", arg_max(end_offset, batch_id) AS resume_offset
  FROM stream_commits WHERE committed_at IS NOT NULL GROUP BY topic, "partition")
"""

PARTITION_LAG = f"""
WITH {_PROGRESS}
SELECT m.topic, m."partition", max(m."offset") AS latest_offset, any_value(p.resume_offset) AS resume_offset,
       count(*) FILTER (WHERE p.resume_offset IS NULL OR m."offset" >= p.resume_offset) AS pending
FROM footpath_messages m LEFT JOIN progress p ON m.topic = p.topic AND m."partition" = p."partition"
GROUP BY m.topic, m."partition"
"""

DATA_LOSS_CHECK = f"""
WITH {_PROGRESS},
earliest AS (SELECT topic, "partition", min("offset") AS earliest_offset FROM footpath_messages GROUP BY ALL)
SELECT p.topic, p."partition", p.resume_offset, e.earliest_offset,
       CASE WHEN e.earliest_offset IS NULL THEN NULL ELSE greatest(e.earliest_offset - p.resume_offset, 0) END AS lost
FROM progress p LEFT JOIN earliest e ON p.topic = e.topic AND p."partition" = e."partition"
"""

DUPLICATE_PAYLOADS = """
SELECT arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset,
       count(*) AS copies, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM footpath_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
"""

READ_TOPIC = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM footpath_messages
"""

RESUME_INGEST_AFTER_STOP = f"""
WITH {_PROGRESS}
SELECT m.topic, m."partition", m."offset",
       EXISTS (SELECT 1 FROM stream_commits c WHERE c.committed_at IS NULL AND c.topic = m.topic
               AND c."partition" = m."partition" AND m."offset" >= c.start_offset AND m."offset" < c.end_offset)
         AS redelivered
FROM footpath_messages m LEFT JOIN progress p ON m.topic = p.topic AND m."partition" = p."partition"
WHERE p.resume_offset IS NULL OR m."offset" >= p.resume_offset
"""

MESSAGES_PER_HOUR = """
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, count(*) AS messages,
       sum(coalesce(octet_length(value), 0)) AS payload_bytes
FROM footpath_messages GROUP BY 1
"""

ARCHIVE_TOPIC_TO_FILES = """
SELECT topic, "partition", "offset", key, value, "timestamp", CAST("timestamp" AS DATE) AS date
FROM footpath_messages
"""


LIST_WORKBOOKS = """
SELECT path, reason = 'read' AS selected, reason
FROM (SELECT path,
             CASE WHEN NOT starts_with(path, 'file:/landing/footpaths/')
                       OR contains(substr(path, 25), '/') THEN 'subfolder'
                  WHEN NOT ends_with(name, '.xlsx') THEN 'extension'
                  WHEN starts_with(name, '.') THEN 'hidden'
                  WHEN starts_with(name, '~$') THEN 'lock_file'
                  ELSE 'read' END AS reason
      FROM (SELECT path, regexp_extract(path, '([^/]*)$', 1) AS name FROM workbook_files) f) r
"""

DEDUPE_WITHIN_HOUR = """
SELECT m.topic, m."partition", m."offset" FROM footpath_messages m
WHERE m.value IS NULL OR octet_length(m.value) = 0 OR NOT EXISTS (
  SELECT 1 FROM footpath_messages e
  WHERE e.value = m.value
    AND (e."timestamp" < m."timestamp"
         OR (e."timestamp" = m."timestamp" AND (e."partition" < m."partition"
             OR (e."partition" = m."partition" AND e."offset" < m."offset"))))
    AND epoch_us(m."timestamp") - epoch_us(e."timestamp") <= 3600000000)
"""

QUERIES = {
    "dedupe_stream_within_hour": DEDUPE_WITHIN_HOUR,
    "offset_gaps": OFFSET_GAPS,
    "late_messages": LATE_MESSAGES,
    "partition_lag": PARTITION_LAG,
    "data_loss_check": DATA_LOSS_CHECK,
    "duplicate_payloads": DUPLICATE_PAYLOADS,
    "read_topic": READ_TOPIC,
    "resume_ingest_after_stop": RESUME_INGEST_AFTER_STOP,
    "messages_per_hour": MESSAGES_PER_HOUR,
    "archive_topic_to_files": ARCHIVE_TOPIC_TO_FILES,
}
