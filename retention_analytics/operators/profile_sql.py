"""SQL (DuckDB dialect) stating the results of the profile, correlation and distribution queries."""

from retention_analytics.operators.ingest_sql import CURATED_TRACES_CTES

# Columns of the raw practice log in file order, with their Spark type names.
_TRACE_COLUMNS = [
    ("trace_id", "bigint"),
    ("p_recall", "double"),
    ("timestamp", "bigint"),
    ("delta", "bigint"),
    ("user_id", "string"),
    ("learning_language", "string"),
    ("ui_language", "string"),
    ("lexeme_id", "string"),
    ("lexeme_string", "string"),
    ("history_seen", "bigint"),
    ("history_correct", "bigint"),
    ("session_seen", "bigint"),
    ("session_correct", "bigint"),
    ("logged_at", "timestamp_ntz"),
]


def _profile_row(position: int, name: str, dtype: str) -> str:
    if dtype in ("bigint", "double"):
        v = f"CASE WHEN isnan(CAST({name} AS DOUBLE)) THEN NULL ELSE CAST({name} AS DOUBLE) END"
        return f"""
SELECT {position} AS position, '{name}' AS column_name, '{dtype}' AS data_type,
       CAST(COUNT(*) AS BIGINT) AS n_rows, CAST(COUNT(*) - COUNT({v}) AS BIGINT) AS n_missing,
       CAST(COUNT({v}) AS BIGINT) AS n_present, AVG({v}) AS mean, STDDEV_SAMP({v}) AS std,
       MIN({v}) AS min, QUANTILE_CONT({v}, 0.25) AS q25, QUANTILE_CONT({v}, 0.5) AS q50,
       QUANTILE_CONT({v}, 0.75) AS q75, MAX({v}) AS max
FROM practice_traces"""
    return f"""
SELECT {position}, '{name}', '{dtype}', CAST(COUNT(*) AS BIGINT),
       CAST(COUNT(*) - COUNT({name}) AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM practice_traces"""


TABLE_PROFILE_SQL = "\nUNION ALL".join(
    _profile_row(i + 1, name, dtype) for i, (name, dtype) in enumerate(_TRACE_COLUMNS)
)

_PAIR_COLUMNS = ["p_recall", "history_seen", "history_correct", "session_seen", "session_correct"]


def _pair(a: str, b: str) -> str:
    x, y = f"CAST({a} AS DOUBLE)", f"CAST({b} AS DOUBLE)"
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    if a == b:
        r = f"CASE WHEN VAR_POP({x}) FILTER (WHERE {both}) > 0 THEN 1.0 END"
    else:
        r = (
            f"CASE WHEN COUNT(*) FILTER (WHERE {both}) >= 2 "
            f"AND VAR_POP({x}) FILTER (WHERE {both}) > 0 AND VAR_POP({y}) FILTER (WHERE {both}) > 0 "
            f"THEN GREATEST(-1.0, LEAST(1.0, CORR({x}, {y}))) END"
        )
    return (
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, {r} AS corr, "
        f"CAST(COUNT(*) FILTER (WHERE {both}) AS BIGINT) AS n FROM curated"
    )


CORRELATION_MATRIX_SQL = f"WITH {CURATED_TRACES_CTES} " + "\nUNION ALL ".join(
    _pair(a, b) for a in _PAIR_COLUMNS for b in _PAIR_COLUMNS
)

TARGET_CORRELATIONS_SQL = f"""
WITH {CURATED_TRACES_CTES},
m AS ({" UNION ALL ".join(_pair(a, "p_recall") for a in _PAIR_COLUMNS)})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY corr DESC NULLS LAST, column_a) AS INTEGER) AS position,
       column_a AS column_name, corr
FROM m
"""

RECALL_HISTOGRAM_SQL = f"""
WITH {CURATED_TRACES_CTES},
vals AS (SELECT p_recall AS v FROM curated WHERE p_recall IS NOT NULL),
rng AS (SELECT CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo,
               CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi
        FROM vals HAVING COUNT(*) > 0),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 20) AS lo,
                lo + (i + 1) * ((hi - lo) / 20) AS hi
         FROM rng, range(20) t(i))
SELECT bin, bins.lo, bins.hi,
       CAST((SELECT COUNT(*) FROM vals
             WHERE v >= bins.lo AND (v < bins.hi OR bins.bin = 19)) AS BIGINT) AS n
FROM bins
"""

RECALL_DENSITY_CURVE_SQL = f"""
WITH {CURATED_TRACES_CTES},
vals AS (SELECT p_recall AS v FROM curated WHERE p_recall IS NOT NULL),
s AS (SELECT MIN(v) AS lo, MAX(v) AS hi, COUNT(*) AS n, STDDEV_SAMP(v) AS sd FROM vals
      HAVING COUNT(*) >= 2 AND STDDEV_SAMP(v) > 0),
grid AS (SELECT CAST(i AS INTEGER) AS point, lo + i * ((hi - lo) / 199) AS x,
                sd * POW(n, -0.2) AS h, n, lo, hi FROM s, range(200) t(i))
SELECT point, x,
       SUM(EXP(-POW((x - v) / h, 2) / 2)) / (n * h * SQRT(2 * PI())) AS density,
       SUM(EXP(-POW((x - v) / h, 2) / 2)) / (n * h * SQRT(2 * PI())) * n * (hi - lo) / 20 AS scaled
FROM grid, vals GROUP BY point, x, h, n, lo, hi
"""

SCATTER_POINT_COUNTS_SQL = f"""
WITH {CURATED_TRACES_CTES}
SELECT 'session_seen_vs_recall' AS plot, CAST(session_seen AS DOUBLE) AS x, p_recall AS y,
       CAST(COUNT(*) AS BIGINT) AS n
FROM curated WHERE session_seen IS NOT NULL AND p_recall IS NOT NULL GROUP BY session_seen, p_recall
UNION ALL
SELECT 'history_seen_vs_recall', CAST(history_seen AS DOUBLE), p_recall, CAST(COUNT(*) AS BIGINT)
FROM curated WHERE history_seen IS NOT NULL AND p_recall IS NOT NULL GROUP BY history_seen, p_recall
"""
