"""Jobs on learner segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention_analytics.operators import cluster as ops
from retention_analytics.operators import engagement, features
from retention_analytics.plans import context

SEED = 42


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    def build(path: str) -> None:
        engagement.user_profiles(context.curated_traces(spark, tables_dir)).write.mode("overwrite").parquet(path)

    return spark.read.parquet(context.once(spark, tables_dir, "user_profiles", build))


def scaled_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete learner profiles, each feature standardized with the population std."""
    return features.scaled_user_profiles(_profiles(spark, tables_dir), engagement.PROFILE_FEATURES)


def learner_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three behaviour segments, best of ten k-means runs; written as the segment table."""

    def build(path: str) -> None:
        scaled = scaled_user_profiles(spark, tables_dir)
        raw = ops.kmeans_segments(scaled, engagement.PROFILE_FEATURES, k=3, runs=10, seed=SEED)
        ops.number_by(raw, _profiles(spark, tables_dir)).write.mode("overwrite").parquet(path)

    return spark.read.parquet(context.once(spark, tables_dir, "learner_segments", build))


def cluster_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean unscaled features of each segment."""
    return ops.cluster_profiles(
        learner_segments(spark, tables_dir), _profiles(spark, tables_dir), engagement.PROFILE_FEATURES
    )


def cluster_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of three features per segment."""
    return ops.cluster_box_stats(learner_segments(spark, tables_dir), _profiles(spark, tables_dir))


def cluster_scatter_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User counts per (segment, recall mean, recall variance) point."""
    return ops.cluster_scatter_points(learner_segments(spark, tables_dir), _profiles(spark, tables_dir))
