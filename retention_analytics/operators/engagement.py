"""Learner engagement: per-learner means, counts, profiles and rankings.

Each is one grouped aggregate; partial aggregation on the map side keeps a
learner with a large share of the rows from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention_analytics.functions.columns import ranking_value

COUNTERS = ["history_seen", "history_correct", "session_seen", "session_correct"]
PROFILE_FEATURES = [
    "recall_mean",
    "recall_var",
    "history_seen_mean",
    "history_correct_mean",
    "session_seen_mean",
]


def user_mean_recall(traces: DataFrame) -> DataFrame:
    """Unweighted mean recall and row count per learner."""
    return traces.groupBy("user_id").agg(
        F.avg("p_recall").alias("mean_recall"), F.count(F.lit(1)).alias("n_rows")
    )


def top_users(user_means: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` learners with the highest mean recall, ties by user_id."""
    order = [ranking_value("mean_recall").desc(), F.col("user_id").asc()]
    top = user_means.where(F.col("mean_recall").isNotNull()).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "user_id",
        "mean_recall",
        "n_rows",
    )


def user_event_counts(traces: DataFrame) -> DataFrame:
    """Rows with a time per learner (rows, not sessions)."""
    return traces.groupBy("user_id").agg(F.count("timestamp").alias("num_events"))


def distinct_users(traces: DataFrame) -> DataFrame:
    """Distinct learner keys, compared exactly."""
    return traces.select("user_id").distinct()


def user_counter_means(traces: DataFrame) -> DataFrame:
    """Mean of each history and session counter per learner."""
    return traces.groupBy("user_id").agg(*[F.avg(c).alias(c) for c in COUNTERS])


def user_engagement(traces: DataFrame) -> DataFrame:
    """Counter means, row count and accuracy (mean correct over mean seen) per learner."""
    agg = traces.groupBy("user_id").agg(
        *[F.avg(c).alias(f"{c}_mean") for c in COUNTERS],
        F.count("timestamp").alias("num_events"),
    )
    return agg.withColumn(
        "avg_accuracy",
        F.try_divide(
            F.col("history_correct_mean"),
            F.when(F.col("history_seen_mean") != 0, F.col("history_seen_mean")),
        ),
    )


def user_profiles(traces: DataFrame) -> DataFrame:
    """Five behaviour features per learner, the input to segmentation."""
    return traces.groupBy("user_id").agg(
        F.avg("p_recall").alias("recall_mean"),
        F.var_samp("p_recall").alias("recall_var"),
        F.avg("history_seen").alias("history_seen_mean"),
        F.avg("history_correct").alias("history_correct_mean"),
        F.avg("session_seen").alias("session_seen_mean"),
    )
