"""SQL (DuckDB dialect) stating the results of the per-learner sequence queries."""

from retention_analytics.operators.ingest_sql import CURATED_TRACES_CTES

# CTEs ending in ``seq``: one row per curated trace with its sequence features.
SEQUENCE_CTES = f"""
{CURATED_TRACES_CTES},
lagged AS (
  SELECT trace_id, user_id, timestamp, p_recall, learning_language,
         CAST(ROW_NUMBER() OVER w AS INTEGER) AS attempt_idx,
         (timestamp - LAG(timestamp) OVER w) / 3600.0 AS time_diff_hours,
         LAG(p_recall) OVER w AS prev_recall
  FROM curated
  WINDOW w AS (PARTITION BY user_id ORDER BY timestamp, trace_id)
), seq AS (
  SELECT trace_id, user_id, timestamp, p_recall, attempt_idx, time_diff_hours, prev_recall,
         p_recall - prev_recall AS recall_diff,
         (p_recall - prev_recall) / NULLIF(time_diff_hours, 0) AS recall_decay_rate,
         ln(1 + time_diff_hours) AS log_time_gap,
         CASE WHEN time_diff_hours > 0 AND time_diff_hours <= 1 THEN '(0, 1]'
              WHEN time_diff_hours > 1 AND time_diff_hours <= 6 THEN '(1, 6]'
              WHEN time_diff_hours > 6 AND time_diff_hours <= 12 THEN '(6, 12]'
              WHEN time_diff_hours > 12 AND time_diff_hours <= 24 THEN '(12, 24]'
              WHEN time_diff_hours > 24 AND time_diff_hours <= 48 THEN '(24, 48]'
              WHEN time_diff_hours > 48 AND time_diff_hours <= 72 THEN '(48, 72]'
              WHEN time_diff_hours > 72 AND time_diff_hours <= 168 THEN '(72, 168]'
         END AS gap_bucket,
         CASE WHEN p_recall < 0.5 THEN 1 ELSE 0 END AS forgotten,
         learning_language
  FROM lagged
)
"""

BUCKET_ORDER_SQL = """
CASE gap_bucket WHEN '(0, 1]' THEN 1 WHEN '(1, 6]' THEN 2 WHEN '(6, 12]' THEN 3
  WHEN '(12, 24]' THEN 4 WHEN '(24, 48]' THEN 5 WHEN '(48, 72]' THEN 6 WHEN '(72, 168]' THEN 7 END
"""

TRACE_SEQUENCE_FEATURES_SQL = f"""
WITH {SEQUENCE_CTES}
SELECT trace_id, user_id, timestamp, p_recall, attempt_idx, time_diff_hours, prev_recall,
       recall_diff, recall_decay_rate, log_time_gap, gap_bucket, forgotten
FROM seq
"""

LEARNING_CURVE_SQL = f"""
WITH {SEQUENCE_CTES}
SELECT attempt_idx, AVG(p_recall) AS mean_recall, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM seq GROUP BY attempt_idx
"""

RECALL_DECAY_BY_GAP_SQL = f"""
WITH {SEQUENCE_CTES}
SELECT CAST({BUCKET_ORDER_SQL} AS INTEGER) AS bucket_order, gap_bucket,
       AVG(recall_decay_rate) AS mean_decay_rate, CAST(COUNT(recall_decay_rate) AS BIGINT) AS n_rates
FROM seq WHERE gap_bucket IS NOT NULL GROUP BY gap_bucket HAVING COUNT(recall_decay_rate) > 0
"""

DECAY_BY_GAP_PER_LANGUAGE_SQL = f"""
WITH {SEQUENCE_CTES}
SELECT learning_language, CAST({BUCKET_ORDER_SQL} AS INTEGER) AS bucket_order, gap_bucket,
       AVG(recall_decay_rate) AS mean_decay_rate, CAST(COUNT(recall_decay_rate) AS BIGINT) AS n_rates
FROM seq WHERE gap_bucket IS NOT NULL AND learning_language IS NOT NULL
GROUP BY learning_language, gap_bucket HAVING COUNT(recall_decay_rate) > 0
"""

GAP_RECALL_CORRELATION_SQL = f"""
WITH {SEQUENCE_CTES},
both_present AS (SELECT time_diff_hours AS x, p_recall AS y FROM seq
                 WHERE time_diff_hours IS NOT NULL AND p_recall IS NOT NULL)
SELECT CASE WHEN COUNT(*) >= 2 AND VAR_POP(x) > 0 AND VAR_POP(y) > 0 THEN CORR(x, y) END AS corr,
       CAST(COUNT(*) AS BIGINT) AS n
FROM both_present
"""
