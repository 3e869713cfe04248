"""Per-learner sequences: attempt numbers, gaps, recall change and forgetting curves.

Rows of a learner are ordered by (timestamp, trace_id) across all items and
languages.  Ordering work goes through :mod:`retention_analytics.operators.ordered`,
which splits a heavy learner over many tasks instead of sending the whole
learner to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention_analytics.functions.columns import forgotten, gap_bucket, gap_bucket_order
from retention_analytics.operators.ordered import sequence_context, trailing_mean
from retention_analytics.operators.stats import pearson

SEQUENCE_COLUMNS = [
    "trace_id",
    "user_id",
    "timestamp",
    "p_recall",
    "attempt_idx",
    "time_diff_hours",
    "prev_recall",
    "recall_diff",
    "recall_decay_rate",
    "log_time_gap",
    "gap_bucket",
    "forgotten",
]

# Columns carried next to the sequence features for the survival models.
CARRIED_COLUMNS = [
    "learning_language",
    "history_seen",
    "history_correct",
    "session_seen",
    "session_correct",
]


def trace_sequence_features(traces: DataFrame, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """One row per trace with its place in the learner's sequence.

    attempt_idx is the 1-based position; time_diff_hours the hours since the
    previous row (NULL on the first, 0 on ties); prev_recall, recall_diff and
    recall_decay_rate (NULL for a zero gap) describe the change in recall;
    log_time_gap is ln(1 + gap); gap_bucket the right-closed gap bucket;
    forgotten is 1 when recall is below one half.  The learning language and
    the four counters are carried along.
    """
    base = traces.select(
        "trace_id", *keys, "timestamp", "p_recall", *[c for c in CARRIED_COLUMNS if c not in keys]
    )
    ctx = sequence_context(
        base,
        list(keys),
        ["timestamp", "trace_id"],
        ["timestamp", "p_recall"],
        position="attempt_idx",
    )
    return described_rows(ctx, keys)


def described_rows(ctx: DataFrame, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Gaps and changes of rows that have attempt_idx, prev_timestamp and prev_p_recall."""
    gap = (F.col("timestamp") - F.col("prev_timestamp")).cast("double") / 3600.0
    diff = F.col("p_recall") - F.col("prev_p_recall")
    return ctx.select(
        "trace_id",
        *keys,
        "timestamp",
        "p_recall",
        "attempt_idx",
        gap.alias("time_diff_hours"),
        F.col("prev_p_recall").alias("prev_recall"),
        diff.alias("recall_diff"),
        F.try_divide(diff, F.when(gap != 0, gap)).alias("recall_decay_rate"),
        F.log1p(gap).alias("log_time_gap"),
        gap_bucket(gap).alias("gap_bucket"),
        forgotten("p_recall").alias("forgotten"),
        *[c for c in CARRIED_COLUMNS if c not in keys],
    )


def learning_curve(features: DataFrame) -> DataFrame:
    """Mean recall and row count at each attempt number."""
    return features.groupBy(F.col("attempt_idx").cast("int").alias("attempt_idx")).agg(
        F.avg("p_recall").alias("mean_recall"), F.count(F.lit(1)).alias("n_rows")
    )


def recall_decay_by_gap(features: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean recall decay rate per gap bucket (and ``by``); buckets without a rate are dropped."""
    by = by or []
    rows = features.where(F.col("gap_bucket").isNotNull())
    for c in by:
        rows = rows.where(F.col(c).isNotNull())
    out = (
        rows.groupBy(*by, "gap_bucket")
        .agg(
            F.avg("recall_decay_rate").alias("mean_decay_rate"),
            F.count("recall_decay_rate").alias("n_rates"),
        )
        .where(F.col("n_rates") > 0)
    )
    return out.select(
        *by, gap_bucket_order("gap_bucket").alias("bucket_order"), "gap_bucket", "mean_decay_rate", "n_rates"
    )


def gap_recall_correlation(features: DataFrame) -> DataFrame:
    """Pearson correlation of hours since the previous row with recall."""
    both = features.where(F.col("time_diff_hours").isNotNull() & F.col("p_recall").isNotNull())
    return both.agg(
        pearson(F.col("time_diff_hours"), F.col("p_recall")).alias("corr"),
        F.count(F.lit(1)).alias("n"),
    )


def user_time_recall(traces: DataFrame) -> DataFrame:
    """Mean recall and row count per learner and instant."""
    return traces.groupBy("user_id", "timestamp").agg(
        F.avg("p_recall").alias("p_recall"), F.count(F.lit(1)).alias("n_rows")
    )


def rolling_recall(instants: DataFrame, rows: int = 5) -> DataFrame:
    """Trailing mean of recall over the current and up to ``rows - 1`` earlier instants."""
    base = instants.select("user_id", "timestamp", "p_recall")
    return trailing_mean(base, ["user_id"], ["timestamp"], "p_recall", rows, "rolling_recall")
