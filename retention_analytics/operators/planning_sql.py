"""SQL (DuckDB dialect) stating the results of the review-planning queries."""

from retention_analytics.operators.ingest_sql import CURATED_TRACES_CTES

PRESESSION_MODEL_FRAME_SQL = f"""
WITH {CURATED_TRACES_CTES},
scores AS (SELECT user_id, lexeme_id, scored_at, MAX(p_recall_hat) AS score
           FROM recall_predictions JOIN curated USING (trace_id)
           WHERE p_recall_hat IS NOT NULL AND NOT isnan(p_recall_hat)
           GROUP BY user_id, lexeme_id, scored_at),
sessions AS (SELECT *, make_timestamp(timestamp * 1000000) AS started FROM curated WHERE session_correct IS NOT NULL)
SELECT trace_id, timestamp, score AS prior_score, scored_at AS prior_scored_at,
       history_seen, history_correct, delta, CAST(session_correct > 0 AS INTEGER) AS is_correct
FROM sessions ASOF LEFT JOIN scores
  ON sessions.user_id = scores.user_id AND sessions.lexeme_id = scores.lexeme_id AND started > scored_at
"""
