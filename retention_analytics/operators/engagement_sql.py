"""SQL (DuckDB dialect) stating the results of the learner engagement queries."""

from retention_analytics.operators.ingest_sql import CURATED_TRACES_CTES

USER_MEAN_RECALL_SQL = f"""
WITH {CURATED_TRACES_CTES}
SELECT user_id, AVG(p_recall) AS mean_recall, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM curated GROUP BY user_id
"""

TOP_USERS_SQL = f"""
WITH {CURATED_TRACES_CTES},
m AS (SELECT user_id, AVG(p_recall) AS mean_recall, CAST(COUNT(*) AS BIGINT) AS n_rows
      FROM curated GROUP BY user_id HAVING AVG(p_recall) IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY round(mean_recall, 12) DESC, user_id COLLATE "C") AS INTEGER) AS position,
       user_id, mean_recall, n_rows
FROM m ORDER BY round(mean_recall, 12) DESC, user_id COLLATE "C" LIMIT 10
"""

USER_EVENT_COUNTS_SQL = f"""
WITH {CURATED_TRACES_CTES}
SELECT user_id, CAST(COUNT(timestamp) AS BIGINT) AS num_events FROM curated GROUP BY user_id
"""

DISTINCT_USERS_SQL = f"""
WITH {CURATED_TRACES_CTES}
SELECT DISTINCT user_id FROM curated
"""

USER_COUNTER_MEANS_SQL = f"""
WITH {CURATED_TRACES_CTES}
SELECT user_id, AVG(history_seen) AS history_seen, AVG(history_correct) AS history_correct,
       AVG(session_seen) AS session_seen, AVG(session_correct) AS session_correct
FROM curated GROUP BY user_id
"""

USER_ENGAGEMENT_SQL = f"""
WITH {CURATED_TRACES_CTES},
m AS (SELECT user_id, AVG(history_seen) AS history_seen_mean,
             AVG(history_correct) AS history_correct_mean,
             AVG(session_seen) AS session_seen_mean, AVG(session_correct) AS session_correct_mean,
             CAST(COUNT(timestamp) AS BIGINT) AS num_events
      FROM curated GROUP BY user_id)
SELECT *, history_correct_mean / NULLIF(history_seen_mean, 0) AS avg_accuracy FROM m
"""

USER_PROFILES_SQL = f"""
WITH {CURATED_TRACES_CTES}
SELECT user_id, AVG(p_recall) AS recall_mean, VAR_SAMP(p_recall) AS recall_var,
       AVG(history_seen) AS history_seen_mean, AVG(history_correct) AS history_correct_mean,
       AVG(session_seen) AS session_seen_mean
FROM curated GROUP BY user_id
"""

USER_TIME_RECALL_SQL = f"""
WITH {CURATED_TRACES_CTES}
SELECT user_id, timestamp, AVG(p_recall) AS p_recall, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM curated GROUP BY user_id, timestamp
"""

ROLLING_RECALL_SQL = f"""
WITH {CURATED_TRACES_CTES},
inst AS (SELECT user_id, timestamp, AVG(p_recall) AS p_recall FROM curated GROUP BY user_id, timestamp)
SELECT user_id, timestamp, p_recall,
       AVG(p_recall) OVER (PARTITION BY user_id ORDER BY timestamp
                           ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS rolling_recall
FROM inst
"""
