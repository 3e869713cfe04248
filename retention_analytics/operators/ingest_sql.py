"""SQL (DuckDB dialect) stating the results of the curated trace table and its checks.

``CURATED_TRACES_SQL`` is a set of CTEs over the raw ``practice_traces`` view
ending in ``curated``; the SQL of other jobs starts with it.
"""

# CTEs: raw rows with NaN as NULL, the first broken rule, and the curated rows.
CURATED_TRACES_CTES = """
raw_clean AS (
  SELECT trace_id,
         CASE WHEN isnan(p_recall) THEN NULL ELSE p_recall END AS p_recall,
         timestamp, delta, user_id,
         NULLIF(lower(trim(learning_language)), '') AS learning_language,
         ui_language, lexeme_id,
         nfc_normalize(trim(lexeme_string)) AS lexeme_string,
         history_seen, history_correct, session_seen, session_correct, logged_at
  FROM practice_traces
), checked AS (
  SELECT *,
         CASE WHEN user_id IS NULL OR lexeme_id IS NULL OR timestamp IS NULL THEN 'missing_key'
              WHEN session_seen < 1 OR session_correct < 0 OR session_correct > session_seen
                THEN 'bad_session_counts'
              WHEN history_seen < 0 OR history_correct < 0 OR history_correct > history_seen
                THEN 'bad_history_counts'
              WHEN p_recall < 0 OR p_recall > 1 THEN 'bad_recall'
         END AS reason
  FROM raw_clean
), curated AS (
  SELECT DISTINCT trace_id, p_recall, timestamp, delta, user_id, learning_language,
         ui_language, lexeme_id, lexeme_string, history_seen, history_correct,
         session_seen, session_correct, logged_at
  FROM checked WHERE reason IS NULL
)
"""

CURATED_TRACES_SQL = f"WITH {CURATED_TRACES_CTES} SELECT * FROM curated"

TRACE_QUARANTINE_SQL = f"""
WITH {CURATED_TRACES_CTES}
SELECT DISTINCT trace_id, reason, user_id, lexeme_id, timestamp, p_recall,
       session_seen, session_correct, history_seen, history_correct
FROM checked WHERE reason IS NOT NULL
"""

VALIDATION_REPORT_SQL = f"""
WITH {CURATED_TRACES_CTES},
distinct_checked AS (SELECT DISTINCT trace_id, COALESCE(reason, 'accepted') AS outcome FROM checked),
counts AS (SELECT outcome, COUNT(*) AS n FROM distinct_checked GROUP BY outcome),
checks(check_name) AS (VALUES ('accepted'), ('missing_key'), ('bad_session_counts'),
                              ('bad_history_counts'), ('bad_recall'))
SELECT 'rows_read' AS "check", CAST(COUNT(*) AS BIGINT) AS n_rows FROM practice_traces
UNION ALL
SELECT 'duplicate_copies',
       CAST((SELECT COUNT(*) FROM practice_traces) - (SELECT COUNT(*) FROM distinct_checked) AS BIGINT)
UNION ALL
SELECT check_name, CAST(COALESCE(n, 0) AS BIGINT)
FROM checks LEFT JOIN counts ON counts.outcome = checks.check_name
"""

# The practice log as a CSV round trip returns it: NaN recall shares become NULL.
TRACE_CSV_ROUND_TRIP_SQL = """
SELECT trace_id, CASE WHEN isnan(p_recall) THEN NULL ELSE p_recall END AS p_recall, timestamp, delta,
       user_id, learning_language, ui_language, lexeme_id, lexeme_string, history_seen,
       history_correct, session_seen, session_correct, logged_at
FROM practice_traces
"""
