"""DuckDB statements of what some queries return, used to test the Spark plans.

Each statement reads the tables as views under their own names.
"""

CONSUMER_METRICS_SQL = """
WITH a AS (SELECT DISTINCT ON (side, batch_id, attempt) * FROM delivery_attempts WHERE side = 'consumer')
SELECT worker_id,
       COALESCE(SUM(CASE WHEN ok THEN event_count END), 0)::BIGINT AS events_processed,
       COUNT(*) FILTER (WHERE ok) AS batches_processed,
       COUNT(*) FILTER (WHERE NOT ok) AS save_failures,
       COUNT(*) FILTER (WHERE dead_lettered) AS dead_letter_sent
FROM a GROUP BY ROLLUP (worker_id)
"""

RETRY_OUTCOMES_SQL = """
WITH a AS (SELECT DISTINCT ON (side, batch_id, attempt) * FROM delivery_attempts),
b AS (
  SELECT side, batch_id, MAX(attempt) AS attempts_used, MAX(event_count) AS event_count,
         BOOL_OR(attempt = 1 AND ok) AS ok_first, BOOL_OR(ok) AS sent
  FROM a GROUP BY side, batch_id)
SELECT side,
       CASE WHEN ok_first THEN 'ok_first' WHEN sent THEN 'ok_after_retry' ELSE 'dead_lettered' END AS outcome,
       attempts_used::INT AS attempts_used, COUNT(*) AS batches, SUM(event_count)::BIGINT AS events
FROM b GROUP BY ALL
"""

OFFSET_GAP_AUDIT_SQL = """
WITH g AS (
  SELECT topic, partition, "offset",
         "offset" - LAG("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") - 1 AS gap
  FROM topic_records)
SELECT topic, partition, COUNT(*) AS records, MIN("offset") AS first_offset, MAX("offset") AS last_offset,
       MAX("offset") - MIN("offset") + 1 - COUNT(*) AS missing, COALESCE(MAX(gap), 0)::BIGINT AS largest_gap
FROM g GROUP BY topic, partition
"""

PRODUCER_METRICS_SQL = """
WITH a AS (SELECT DISTINCT ON (side, batch_id, attempt) * FROM delivery_attempts WHERE side = 'producer'),
b AS (
  SELECT worker_id, batch_id, BOOL_OR(ok) AS sent, MAX(event_count) AS event_count,
         COUNT(*) FILTER (WHERE dead_lettered) AS dead_letters
  FROM a GROUP BY worker_id, batch_id)
SELECT worker_id,
       COALESCE(SUM(CASE WHEN sent THEN event_count END), 0)::BIGINT AS events_sent,
       COUNT(*) FILTER (WHERE sent) AS batches_sent,
       COUNT(*) FILTER (WHERE NOT sent) AS send_failures,
       COALESCE(SUM(dead_letters), 0)::BIGINT AS dead_letter_sent
FROM b GROUP BY ROLLUP (worker_id)
"""

COMMIT_REGRESSIONS_SQL = """
WITH c AS (SELECT DISTINCT group_id, partition, committed_offset, committed_at FROM offset_commits),
l AS (
  SELECT *, LAG(committed_offset) OVER (PARTITION BY group_id, partition ORDER BY committed_at, committed_offset) AS previous_offset
  FROM c)
SELECT group_id, partition, committed_at, previous_offset, committed_offset, previous_offset - committed_offset AS rewind
FROM l WHERE committed_offset < previous_offset
"""

REFERENCE_SQL: dict[str, str] = {
    "consumer_metrics": CONSUMER_METRICS_SQL,
    "retry_outcomes": RETRY_OUTCOMES_SQL,
    "offset_gap_audit": OFFSET_GAP_AUDIT_SQL,
    "producer_metrics": PRODUCER_METRICS_SQL,
    "commit_regressions": COMMIT_REGRESSIONS_SQL,
}
