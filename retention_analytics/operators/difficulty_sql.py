"""SQL (DuckDB dialect) stating the results of the item-difficulty queries."""

from retention_analytics.operators.ingest_sql import CURATED_TRACES_CTES

LEXEME_MEAN_RECALL_SQL = f"""
WITH {CURATED_TRACES_CTES}
SELECT lexeme_id, AVG(p_recall) AS mean_recall FROM curated GROUP BY lexeme_id
"""

LEXEME_DIFFICULTY_SQL = f"""
WITH {CURATED_TRACES_CTES}
SELECT lexeme_id, AVG(p_recall) AS mean_recall, CAST(COUNT(*) AS BIGINT) AS n_rows
FROM curated GROUP BY lexeme_id HAVING COUNT(*) >= 30
"""

HARDEST_LEXEMES_ANY_SUPPORT_SQL = f"""
WITH {CURATED_TRACES_CTES},
stats AS (SELECT lexeme_id, AVG(p_recall) AS mean_recall, CAST(COUNT(*) AS BIGINT) AS n_rows
          FROM curated GROUP BY lexeme_id HAVING AVG(p_recall) IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY round(mean_recall, 12), lexeme_id) AS INTEGER) AS position,
       lexeme_id, mean_recall, n_rows
FROM stats ORDER BY round(mean_recall, 12), lexeme_id LIMIT 10
"""

HARDEST_LEXEMES_REPORT_SQL = f"""
WITH {CURATED_TRACES_CTES},
stats AS (SELECT lexeme_id, AVG(p_recall) AS mean_recall, CAST(COUNT(*) AS BIGINT) AS n_rows
          FROM curated GROUP BY lexeme_id
          HAVING COUNT(*) >= 30 AND AVG(p_recall) IS NOT NULL),
top AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY round(mean_recall, 12), lexeme_id) AS INTEGER) AS position,
               lexeme_id, mean_recall, n_rows
        FROM stats ORDER BY round(mean_recall, 12), lexeme_id LIMIT 20)
SELECT top.position, top.lexeme_id, top.mean_recall, top.n_rows,
       lexicon.lexeme_string, lexicon.lemma, lexicon.pos
FROM top LEFT JOIN lexicon ON lexicon.lexeme_id = top.lexeme_id
"""

LEXEME_DIFFICULTY_SUMMARY_SQL = f"""
WITH {CURATED_TRACES_CTES},
stats AS (SELECT AVG(p_recall) AS mean_recall FROM curated GROUP BY lexeme_id HAVING COUNT(*) >= 30)
SELECT CAST(COUNT(mean_recall) AS BIGINT) AS n, AVG(mean_recall) AS mean,
       STDDEV_SAMP(mean_recall) AS std, MIN(mean_recall) AS min,
       QUANTILE_CONT(mean_recall, 0.25) AS q25, QUANTILE_CONT(mean_recall, 0.5) AS q50,
       QUANTILE_CONT(mean_recall, 0.75) AS q75, MAX(mean_recall) AS max
FROM stats
"""

LEXEME_DIFFICULTY_BY_LANGUAGE_SQL = f"""
WITH {CURATED_TRACES_CTES},
stats AS (SELECT learning_language, lexeme_id, AVG(p_recall) AS mean_recall,
                 CAST(COUNT(*) AS BIGINT) AS n_rows
          FROM curated WHERE learning_language IS NOT NULL
          GROUP BY learning_language, lexeme_id
          HAVING COUNT(*) >= 30 AND AVG(p_recall) IS NOT NULL),
ranked AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY learning_language
                                             ORDER BY round(mean_recall, 12), lexeme_id) AS INTEGER) AS position
           FROM stats)
SELECT learning_language, position, lexeme_id, mean_recall, n_rows FROM ranked WHERE position <= 20
"""

TOKEN_DIFFICULTY_SQL = f"""
WITH {CURATED_TRACES_CTES},
tokens AS (SELECT *, lower(trim(split_part(lexeme_string, '/', 1))) AS token
           FROM curated WHERE lexeme_string IS NOT NULL),
stats AS (SELECT learning_language, token, AVG(p_recall) AS mean_recall,
                 CAST(COUNT(*) AS BIGINT) AS n_rows,
                 CAST(COUNT(DISTINCT lexeme_id) AS BIGINT) AS n_lexemes
          FROM tokens WHERE token <> ''
          GROUP BY learning_language, token HAVING COUNT(*) >= 30)
SELECT learning_language, token, mean_recall, n_rows, n_lexemes,
       CAST(ROW_NUMBER() OVER (PARTITION BY learning_language
                               ORDER BY round(mean_recall, 12) NULLS LAST, token) AS INTEGER) AS rank_in_language
FROM stats
"""

LEXEME_MEAN_HISTOGRAM_SQL = f"""
WITH {CURATED_TRACES_CTES},
vals AS (SELECT AVG(p_recall) AS v FROM curated GROUP BY lexeme_id
         HAVING COUNT(*) >= 30 AND AVG(p_recall) IS NOT NULL),
rng AS (SELECT CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo,
               CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi
        FROM vals HAVING COUNT(*) > 0),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 30) AS lo,
                lo + (i + 1) * ((hi - lo) / 30) AS hi
         FROM rng, range(30) t(i))
SELECT bin, bins.lo, bins.hi,
       CAST((SELECT COUNT(*) FROM vals
             WHERE v >= bins.lo AND (v < bins.hi OR (bins.bin = 29))) AS BIGINT) AS n
FROM bins
"""
