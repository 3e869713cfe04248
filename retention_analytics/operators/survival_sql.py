"""SQL (DuckDB dialect) stating the results of the retention-curve queries."""

from retention_analytics.operators.sequences_sql import SEQUENCE_CTES

# CTEs ending in ``km``: the Kaplan-Meier curve over all retention records,
# with the running variance sum ``g`` of the confidence band.
_KM_CTES = f"""
{SEQUENCE_CTES},
rec AS (SELECT trace_id, time_diff_hours AS duration, forgotten AS event, learning_language, user_id
        FROM seq WHERE time_diff_hours IS NOT NULL),
per_time AS (
  SELECT time, SUM(n) AS n, SUM(d) AS d FROM (
    SELECT duration AS time, COUNT(*) AS n, SUM(event) AS d FROM rec GROUP BY duration
    UNION ALL SELECT 0.0, 0, 0 FROM (SELECT 1) WHERE EXISTS (SELECT 1 FROM rec)
  ) GROUP BY time
),
risk AS (SELECT time, n, d, SUM(n) OVER (ORDER BY time DESC) AS at_risk FROM per_time),
km AS (
  SELECT time, CAST(at_risk AS BIGINT) AS at_risk, CAST(d AS BIGINT) AS events,
         CAST(n - d AS BIGINT) AS censored,
         CASE WHEN SUM(CASE WHEN d >= at_risk THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
              ELSE EXP(SUM(CASE WHEN d < at_risk THEN LN(1 - d / at_risk) ELSE 0 END) OVER w) END
           AS survival,
         SUM(CASE WHEN at_risk > d THEN d / (at_risk * (at_risk - d)) END) OVER w AS g
  FROM risk WINDOW w AS (ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
"""

SURVIVAL_FRAME_SQL = f"""
WITH {SEQUENCE_CTES}
SELECT trace_id, time_diff_hours AS duration, CAST(forgotten AS INTEGER) AS event
FROM seq WHERE time_diff_hours IS NOT NULL
"""

KAPLAN_MEIER_CURVE_SQL = f"""
WITH {_KM_CTES}
SELECT time, at_risk, events, censored, survival FROM km
"""

KM_CONFIDENCE_BAND_SQL = f"""
WITH {_KM_CTES}
SELECT time, survival,
       CASE WHEN survival > 0 AND survival < 1
            THEN POW(survival, EXP(-1.959964 * SQRT(g) / LN(survival))) ELSE survival END AS lower,
       CASE WHEN survival > 0 AND survival < 1
            THEN POW(survival, EXP(1.959964 * SQRT(g) / LN(survival))) ELSE survival END AS upper
FROM km
"""

KM_MEDIAN_SURVIVAL_SQL = f"""
WITH {_KM_CTES}
SELECT (SELECT MIN(time) FROM km WHERE survival <= 0.5 + 1e-12) AS median_hours,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM rec) AS n_rows,
       (SELECT CAST(COALESCE(SUM(event), 0) AS BIGINT) FROM rec) AS n_events
"""

KAPLAN_MEIER_BY_LANGUAGE_SQL = f"""
WITH {SEQUENCE_CTES},
rec AS (SELECT time_diff_hours AS duration, forgotten AS event, learning_language
        FROM seq WHERE time_diff_hours IS NOT NULL AND learning_language IS NOT NULL),
per_time AS (
  SELECT learning_language, time, SUM(n) AS n, SUM(d) AS d FROM (
    SELECT learning_language, duration AS time, COUNT(*) AS n, SUM(event) AS d
    FROM rec GROUP BY learning_language, duration
    UNION ALL SELECT DISTINCT learning_language, 0.0, 0, 0 FROM rec
  ) GROUP BY learning_language, time
),
risk AS (SELECT *, SUM(n) OVER (PARTITION BY learning_language ORDER BY time DESC) AS at_risk
         FROM per_time),
km AS (
  SELECT learning_language, time, CAST(at_risk AS BIGINT) AS at_risk, CAST(d AS BIGINT) AS events,
         CAST(n - d AS BIGINT) AS censored,
         CASE WHEN SUM(CASE WHEN d >= at_risk THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
              ELSE EXP(SUM(CASE WHEN d < at_risk THEN LN(1 - d / at_risk) ELSE 0 END) OVER w) END
           AS survival
  FROM risk
  WINDOW w AS (PARTITION BY learning_language ORDER BY time
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT km.*, med.median_hours FROM km JOIN (
  SELECT learning_language, MIN(time) FILTER (WHERE survival <= 0.5 + 1e-12) AS median_hours
  FROM km GROUP BY learning_language) med USING (learning_language)
"""

RETENTION_SEGMENTS_SQL = f"""
WITH {SEQUENCE_CTES},
rec AS (SELECT time_diff_hours AS duration, forgotten AS event, user_id
        FROM seq WHERE time_diff_hours IS NOT NULL),
per_time AS (
  SELECT user_id, time, SUM(n) AS n, SUM(d) AS d FROM (
    SELECT user_id, duration AS time, COUNT(*) AS n, SUM(event) AS d FROM rec GROUP BY user_id, duration
    UNION ALL SELECT DISTINCT user_id, 0.0, 0, 0 FROM rec
  ) GROUP BY user_id, time
),
risk AS (SELECT *, SUM(n) OVER (PARTITION BY user_id ORDER BY time DESC) AS at_risk FROM per_time),
km AS (
  SELECT user_id, time,
         CASE WHEN SUM(CASE WHEN d >= at_risk THEN 1 ELSE 0 END) OVER w > 0 THEN 0.0
              ELSE EXP(SUM(CASE WHEN d < at_risk THEN LN(1 - d / at_risk) ELSE 0 END) OVER w) END
           AS survival
  FROM risk
  WINDOW w AS (PARTITION BY user_id ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
med AS (SELECT user_id, MIN(time) FILTER (WHERE survival <= 0.5 + 1e-12) AS median_hours
        FROM km GROUP BY user_id),
sizes AS (SELECT user_id, CAST(COUNT(*) AS BIGINT) AS n_rows FROM rec GROUP BY user_id),
cuts AS (SELECT QUANTILE_CONT(median_hours, 1.0 / 3) AS c1, QUANTILE_CONT(median_hours, 2.0 / 3) AS c2
         FROM med WHERE median_hours IS NOT NULL)
SELECT med.user_id, med.median_hours, sizes.n_rows,
       CASE WHEN med.median_hours IS NULL THEN 'slow'
            WHEN med.median_hours <= cuts.c1 THEN 'fast'
            WHEN med.median_hours <= cuts.c2 THEN 'medium' ELSE 'slow' END AS segment
FROM med JOIN sizes USING (user_id), cuts
"""
