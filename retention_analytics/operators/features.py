"""Model inputs: labelled frames, language indicators and standardized profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention_analytics.functions.columns import is_correct

MODEL_FEATURES = ["p_recall", "history_seen", "history_correct", "session_seen", "session_correct"]
LEAK_FREE_FEATURES = ["p_recall", "history_seen", "history_correct", "session_seen"]
PREDICTION_FEATURES = [
    "p_recall",
    "p_recall_hat",
    "history_seen",
    "history_correct",
    "session_seen",
    "session_correct",
]


def model_frame(traces: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Rows with every feature present, labelled ``is_correct`` (any answer right)."""
    return traces.select(
        "trace_id", *features, is_correct("session_correct").alias("is_correct")
    ).na.drop(subset=features)


def model_frame_with_predictions(frame: DataFrame, latest: DataFrame, model_version: str) -> DataFrame:
    """The model frame with one model version's latest score as the second feature."""
    scores = latest.where(F.col("model_version") == model_version).select("trace_id", "p_recall_hat")
    return (
        frame.join(scores, "trace_id")
        .na.drop(subset=["p_recall_hat"])
        .select("trace_id", *PREDICTION_FEATURES, "is_correct")
    )


def language_levels(traces: DataFrame, column: str = "learning_language") -> list[str]:
    """Sorted distinct non-NULL levels."""
    levels = traces.where(F.col(column).isNotNull()).select(column).distinct().orderBy(column)
    return [r[column] for r in levels.collect()]


def language_dummies(traces: DataFrame, levels: list[str], column: str = "learning_language") -> DataFrame:
    """Long-form indicators, one row per (trace, level) for every level but the first."""
    names = F.lit(levels[1:]) if len(levels) > 1 else F.array().cast("array<string>")
    return traces.select("trace_id", F.col(column).alias("_level"), F.explode(names).alias("_name")).select(
        "trace_id",
        F.concat(F.lit("lang_"), "_name").alias("column_name"),
        F.coalesce(F.col("_level") == F.col("_name"), F.lit(False)).cast("int").alias("value"),
    )


def standardized(df: DataFrame, columns: list[str], ddof: int) -> list[Column]:
    """Each column centred and divided by its std (ddof 0: population, 1: sample).

    One aggregate computes every mean and std; those 2 x len(columns)
    numbers are applied as literals.  A column with std 0 or undefined becomes
    0 for ddof 0 (population) and stays unchanged for ddof 1.
    """
    std = F.stddev_pop if ddof == 0 else F.stddev_samp
    row = df.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[std(c).alias(f"s_{i}") for i, c in enumerate(columns)],
    ).first()
    out = []
    for i, c in enumerate(columns):
        m, s = row[f"m_{i}"], row[f"s_{i}"]
        if s is None or s == 0 or m is None:
            out.append((F.lit(0.0) if ddof == 0 else F.col(c).cast("double")).alias(c))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return out


def scaled_user_profiles(profiles: DataFrame, features: list[str]) -> DataFrame:
    """Complete profiles, each feature z-scored with the population std."""
    complete = profiles.na.drop(subset=features)
    return complete.select("user_id", *standardized(complete, features, ddof=0))
