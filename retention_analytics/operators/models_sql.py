"""SQL (DuckDB dialect) stating the results of the model-input and external-score queries."""

from retention_analytics.operators.ingest_sql import CURATED_TRACES_CTES

MODEL_FRAME_SQL = f"""
WITH {CURATED_TRACES_CTES}
SELECT trace_id, p_recall, history_seen, history_correct, session_seen, session_correct,
       CASE WHEN session_correct > 0 THEN 1 ELSE 0 END AS is_correct
FROM curated
WHERE p_recall IS NOT NULL AND history_seen IS NOT NULL AND history_correct IS NOT NULL
  AND session_seen IS NOT NULL AND session_correct IS NOT NULL
"""

LEAK_FREE_MODEL_FRAME_SQL = f"""
WITH {CURATED_TRACES_CTES}
SELECT trace_id, p_recall, history_seen, history_correct, session_seen,
       CASE WHEN session_correct > 0 THEN 1 ELSE 0 END AS is_correct
FROM curated
WHERE p_recall IS NOT NULL AND history_seen IS NOT NULL AND history_correct IS NOT NULL
  AND session_seen IS NOT NULL
"""

# CTE ``latest``: the newest non-NULL score per (trace_id, model_version).
LATEST_PREDICTIONS_CTES = """
latest AS (
  SELECT trace_id, model_version, p_recall_hat, scored_at FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY trace_id, model_version
                                 ORDER BY scored_at DESC, p_recall_hat DESC) AS rn
    FROM recall_predictions WHERE p_recall_hat IS NOT NULL) WHERE rn = 1
)
"""

LATEST_RECALL_PREDICTIONS_SQL = f"WITH {LATEST_PREDICTIONS_CTES} SELECT * FROM latest"

MODEL_FRAME_WITH_PREDICTIONS_SQL = f"""
WITH {CURATED_TRACES_CTES}, {LATEST_PREDICTIONS_CTES}
SELECT c.trace_id, c.p_recall, l.p_recall_hat, c.history_seen, c.history_correct, c.session_seen,
       c.session_correct, CASE WHEN c.session_correct > 0 THEN 1 ELSE 0 END AS is_correct
FROM curated c JOIN latest l ON l.trace_id = c.trace_id AND l.model_version = 'recall-2026.2'
WHERE c.p_recall IS NOT NULL AND c.history_seen IS NOT NULL AND c.history_correct IS NOT NULL
  AND c.session_seen IS NOT NULL AND c.session_correct IS NOT NULL
"""

LANGUAGE_DUMMIES_SQL = f"""
WITH {CURATED_TRACES_CTES},
levels AS (SELECT learning_language AS level,
                  ROW_NUMBER() OVER (ORDER BY learning_language) AS k
           FROM (SELECT DISTINCT learning_language FROM curated WHERE learning_language IS NOT NULL))
SELECT c.trace_id, 'lang_' || levels.level AS column_name,
       CAST(CASE WHEN c.learning_language = levels.level THEN 1 ELSE 0 END AS INTEGER) AS value
FROM curated c, levels WHERE levels.k > 1
"""

_SCORED_CTES = f"""
{CURATED_TRACES_CTES}, {LATEST_PREDICTIONS_CTES},
scored AS (
  SELECT l.model_version, CASE WHEN c.session_correct > 0 THEN 1 ELSE 0 END AS label,
         l.p_recall_hat AS score, CASE WHEN l.p_recall_hat > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM curated c JOIN latest l ON l.trace_id = c.trace_id
)
"""

PREDICTION_ACCURACY_SQL = f"""
WITH {_SCORED_CTES}
SELECT model_version, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(COUNT(*) FILTER (WHERE label = prediction) AS BIGINT) AS n_right,
       COUNT(*) FILTER (WHERE label = prediction) / COUNT(*) AS accuracy
FROM scored GROUP BY model_version
"""

PREDICTION_ROC_AUC_SQL = f"""
WITH {_SCORED_CTES},
per_score AS (SELECT model_version, score, COUNT(*) FILTER (WHERE label = 1) AS pos,
                     COUNT(*) FILTER (WHERE label = 0) AS neg
              FROM scored GROUP BY model_version, score),
ranked AS (SELECT *, COALESCE(SUM(neg) OVER (PARTITION BY model_version ORDER BY score
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
           FROM per_score)
SELECT model_version, CAST(SUM(pos) AS BIGINT) AS n_pos, CAST(SUM(neg) AS BIGINT) AS n_neg,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0
            THEN SUM(pos * (below + neg / 2.0)) / (SUM(pos) * SUM(neg)) END AS roc_auc
FROM ranked GROUP BY model_version
"""

PREDICTION_CLASSIFICATION_REPORT_SQL = f"""
WITH {_SCORED_CTES},
c AS (SELECT COUNT(*) AS n,
             COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
             COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
             COUNT(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
             COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
      FROM scored WHERE model_version = 'recall-2026.2'),
r AS (SELECT *,
             COALESCE(tn / NULLIF(tn + fn, 0), 0) AS p0, COALESCE(tn / NULLIF(tn + fp, 0), 0) AS r0,
             COALESCE(tp / NULLIF(tp + fp, 0), 0) AS p1, COALESCE(tp / NULLIF(tp + fn, 0), 0) AS r1,
             COALESCE((tp + tn) / NULLIF(n, 0), 0) AS acc
      FROM c),
f AS (SELECT *, COALESCE(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f0,
                COALESCE(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1 FROM r)
SELECT '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(tn + fp AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(tp + fn AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg',
       COALESCE((p0 * (tn + fp) + p1 * (tp + fn)) / NULLIF(n, 0), 0),
       COALESCE((r0 * (tn + fp) + r1 * (tp + fn)) / NULLIF(n, 0), 0),
       COALESCE((f0 * (tn + fp) + f1 * (tp + fn)) / NULLIF(n, 0), 0), CAST(n AS BIGINT) FROM f
"""
