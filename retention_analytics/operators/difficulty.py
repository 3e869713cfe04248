"""Vocabulary-item difficulty: mean recall per item, word form and language.

All of these are one grouped aggregate with map-side partial aggregation, so a
popular item costs no more than its share of partial sums.  Rankings use
``orderBy(...).limit(k)`` (a distributed top-k) or a per-language window over
already aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention_analytics.functions.columns import ranking_value, token_of
from retention_analytics.operators.stats import equal_width_histogram, summary_stats

MIN_PRACTICE = 30


def lexeme_mean_recall(traces: DataFrame) -> DataFrame:
    """Unweighted mean of non-NULL recall per lexeme; NULL if it has none."""
    return traces.groupBy("lexeme_id").agg(F.avg("p_recall").alias("mean_recall"))


def lexeme_stats(traces: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Mean recall and row count (NULL recall rows included) per lexeme and ``keys``."""
    keys = keys or []
    return traces.groupBy(*keys, "lexeme_id").agg(
        F.avg("p_recall").alias("mean_recall"), F.count(F.lit(1)).alias("n_rows")
    )


def lexeme_difficulty(traces: DataFrame, min_rows: int = MIN_PRACTICE) -> DataFrame:
    """Lexemes practised at least ``min_rows`` times, with mean recall and count."""
    return lexeme_stats(traces).where(F.col("n_rows") >= min_rows).select(
        "lexeme_id", "mean_recall", "n_rows"
    )


def _ranked(df: DataFrame, k: int, order: list) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based ``position``.

    The limit runs as a distributed top-k; the numbering window then sees at
    most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def hardest_lexemes(
    traces: DataFrame, k: int = 10, min_rows: int = 1
) -> DataFrame:
    """The ``k`` lexemes with the lowest mean recall among those with ``min_rows`` rows."""
    stats = lexeme_stats(traces).where(
        (F.col("n_rows") >= min_rows) & F.col("mean_recall").isNotNull()
    )
    return _ranked(stats, k, [ranking_value("mean_recall").asc(), F.col("lexeme_id").asc()]).select(
        "position", "lexeme_id", "mean_recall", "n_rows"
    )


def hardest_lexemes_report(
    traces: DataFrame, lexicon: DataFrame, k: int = 20, min_rows: int = MIN_PRACTICE
) -> DataFrame:
    """The hardest well-practised lexemes with their dictionary entry.

    The top-k is taken before the lookup, so the join touches ``k`` rows.
    """
    top = hardest_lexemes(traces, k, min_rows)
    details = lexicon.select("lexeme_id", "lexeme_string", "lemma", "pos")
    return (
        top.join(details, "lexeme_id", "left")
        .select("position", "lexeme_id", "mean_recall", "n_rows", "lexeme_string", "lemma", "pos")
    )


def lexeme_difficulty_summary(difficulty: DataFrame) -> DataFrame:
    """n, mean, sample std, min, quartiles and max of the per-lexeme means."""
    return summary_stats(difficulty, [], "mean_recall")


def lexeme_mean_histogram(difficulty: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the per-lexeme means."""
    return equal_width_histogram(difficulty.where(F.col("mean_recall").isNotNull()), "mean_recall", bins)


def lexeme_difficulty_by_language(
    traces: DataFrame, k: int = 20, min_rows: int = MIN_PRACTICE
) -> DataFrame:
    """Per language, the ``k`` hardest lexemes among those with ``min_rows`` rows."""
    stats = lexeme_stats(traces.where(F.col("learning_language").isNotNull()), ["learning_language"])
    stats = stats.where((F.col("n_rows") >= min_rows) & F.col("mean_recall").isNotNull())
    w = Window.partitionBy("learning_language").orderBy(
        ranking_value("mean_recall").asc(), F.col("lexeme_id").asc()
    )
    return (
        stats.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("learning_language", "position", "lexeme_id", "mean_recall", "n_rows")
    )


def token_difficulty(traces: DataFrame, min_rows: int = MIN_PRACTICE) -> DataFrame:
    """Mean recall per (language, written form), pooling lexemes that share the form."""
    tokens = traces.where(F.col("lexeme_string").isNotNull()).withColumn(
        "token", token_of("lexeme_string")
    )
    tokens = tokens.where(F.col("token") != "")
    stats = tokens.groupBy("learning_language", "token").agg(
        F.avg("p_recall").alias("mean_recall"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("lexeme_id").alias("n_lexemes"),
    )
    stats = stats.where(F.col("n_rows") >= min_rows)
    w = Window.partitionBy("learning_language").orderBy(
        ranking_value("mean_recall").asc_nulls_last(), F.col("token").asc()
    )
    return stats.withColumn("rank_in_language", F.row_number().over(w).cast("int")).select(
        "learning_language", "token", "mean_recall", "n_rows", "n_lexemes", "rank_in_language"
    )


def approx_lexeme_recall_quantiles(traces: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of recall per lexeme from mergeable sketches.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1 / accuracy), so every lexeme is covered in one pass at any scale.
    """
    q = F.percentile_approx("p_recall", [0.25, 0.5, 0.75], accuracy)
    return (
        traces.where(F.col("p_recall").isNotNull())
        .groupBy("lexeme_id")
        .agg(F.count("p_recall").alias("n"), q.alias("_q"))
        .select(
            "lexeme_id",
            "n",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
        )
    )


def approx_learners_per_lexeme(traces: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and HyperLogLog++ estimate of distinct learners per lexeme."""
    return traces.groupBy("lexeme_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).alias("approx_learners"),
    )
