"""Jobs describing distributions: profiles, correlations, histograms and densities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention_analytics.operators import daily
from retention_analytics.operators import profile as ops
from retention_analytics.operators.stats import equal_width_histogram, gaussian_kde
from retention_analytics.plans import context

RECALL_AND_COUNTERS = ["p_recall", "history_seen", "history_correct", "session_seen", "session_correct"]


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the raw practice log as delivered, copies included."""
    return ops.table_profile(context.raw_traces(spark, tables_dir))


def approx_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles of every numeric column of the raw log."""
    return ops.approx_table_profile(context.raw_traces(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlations among recall and the four counters."""
    return ops.correlation_matrix(context.curated_traces(spark, tables_dir), RECALL_AND_COUNTERS)


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of each counter with recall, strongest positive first."""
    return ops.target_correlations(correlation_matrix(spark, tables_dir), "p_recall")


def recall_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of recall in 20 equal bins."""
    return equal_width_histogram(context.curated_traces(spark, tables_dir), "p_recall", 20)


def recall_density_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of recall at 200 points."""
    return gaussian_kde(context.curated_traces(spark, tables_dir), "p_recall", 200, 20)


def scatter_point_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point counts of session size and history size against recall."""
    return ops.scatter_point_counts(
        context.curated_traces(spark, tables_dir),
        {
            "session_seen_vs_recall": ("session_seen", "p_recall"),
            "history_seen_vs_recall": ("history_seen", "p_recall"),
        },
    )


def date_range_profile(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Profile the ``days`` days up to each day of the log from stored daily summaries."""

    def build(path: str) -> None:
        daily.daily_summaries(context.curated_traces(spark, tables_dir)).write.mode("overwrite").parquet(path)

    summaries = spark.read.parquet(context.once(spark, tables_dir, "daily_summaries", build))
    return daily.range_profiles(summaries, daily.trailing_ranges(summaries, days)).drop("first_day")
