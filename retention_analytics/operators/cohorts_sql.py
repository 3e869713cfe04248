"""SQL (DuckDB dialect) stating how many learners come back, and when."""

from retention_analytics.operators.ingest_sql import CURATED_TRACES_CTES

LEARNER_RETURN_COHORTS_SQL = f"""
WITH {CURATED_TRACES_CTES},
days AS (SELECT DISTINCT user_id, CAST(make_timestamp(timestamp * 1000000) AS DATE) AS day FROM curated),
starts AS (SELECT user_id, MIN(day) AS cohort_day FROM days GROUP BY user_id),
sizes AS (SELECT cohort_day, COUNT(*) AS cohort_size FROM starts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_since, cohort_size,
       COUNT(*) AS n_active, COUNT(*) / cohort_size AS share_active
FROM days JOIN starts USING (user_id) JOIN sizes USING (cohort_day)
GROUP BY cohort_day, day, cohort_size
"""
