"""Jobs on per-learner sequences: learning and forgetting curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.operators import forgetting
from retention_analytics.operators import sequences as ops
from retention_analytics.plans import context
from retention_analytics.plans.tables import write_table


def trace_sequence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt number, gap, recall change, decay rate and gap bucket of every trace."""
    rows = context.sequence_features(spark, tables_dir).select(*ops.SEQUENCE_COLUMNS)
    return rows.withColumn("attempt_idx", F.col("attempt_idx").cast("int"))


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recall at each learner's 1st, 2nd, ... practice row."""
    return ops.learning_curve(context.sequence_features(spark, tables_dir))


def recall_decay_by_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recall decay rate per gap bucket; written as the decay table."""
    table = ops.recall_decay_by_gap(context.sequence_features(spark, tables_dir))
    return write_table(spark, tables_dir, "recall_decay_by_gap", table)


def decay_by_gap_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forgetting curve per learning language."""
    return ops.recall_decay_by_gap(
        context.sequence_features(spark, tables_dir), by=["learning_language"]
    )


def gap_recall_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of hours since the previous row with recall."""
    return ops.gap_recall_correlation(context.sequence_features(spark, tables_dir))


def user_half_life(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall half-life of every learner under exponential forgetting."""
    return forgetting.user_half_life(context.sequence_features(spark, tables_dir))


def lexeme_forgetting_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary items ranked by how fast they are forgotten."""
    return forgetting.lexeme_forgetting_rate(
        context.sequence_features(spark, tables_dir), context.curated_traces(spark, tables_dir)
    )
