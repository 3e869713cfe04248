"""Jobs on learner engagement and recall trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention_analytics.operators import cohorts
from retention_analytics.operators import engagement as ops
from retention_analytics.operators import sequences
from retention_analytics.plans import context
from retention_analytics.plans.tables import write_table


def user_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-learner counter means, row count and accuracy; written as the engagement table."""
    table = ops.user_engagement(context.curated_traces(spark, tables_dir))
    return write_table(spark, tables_dir, "user_engagement", table)


def user_mean_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recall and row count of every learner."""
    return ops.user_mean_recall(context.curated_traces(spark, tables_dir))


def top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 learners with the highest mean recall."""
    return ops.top_users(user_mean_recall(spark, tables_dir))


def user_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a time per learner."""
    return ops.user_event_counts(context.curated_traces(spark, tables_dir))


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct learner keys."""
    return ops.distinct_users(context.curated_traces(spark, tables_dir))


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five behaviour features per learner."""
    return ops.user_profiles(context.curated_traces(spark, tables_dir))


def user_counter_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the four counters per learner."""
    return ops.user_counter_means(context.curated_traces(spark, tables_dir))


def user_time_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recall per learner and instant."""
    return sequences.user_time_recall(context.curated_traces(spark, tables_dir))


def rolling_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing five-instant mean recall per learner."""
    return sequences.rolling_recall(user_time_recall(spark, tables_dir))


def learner_return_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the learners who started on a day that practise again some days later."""
    return cohorts.return_cohorts(context.curated_traces(spark, tables_dir))
