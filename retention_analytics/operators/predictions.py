"""The newest score per (trace, model version) of an external recall model.

Rescoring batches arrive over time; the table keeps, per key, the row with the
latest ``scored_at`` (ties: the larger score), ignoring NULL scores.  The rule
is a commutative, idempotent merge, so merging batches in any order, or twice,
gives the same table.  It runs as one ``max_by`` aggregate with map-side
partial aggregation, so a heavily rescored key does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["trace_id", "model_version"]
COLUMNS = ["trace_id", "model_version", "p_recall_hat", "scored_at"]


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """One row per (trace_id, model_version): the newest non-NULL score."""
    rows = predictions.where(F.col("p_recall_hat").isNotNull())
    best = rows.groupBy(*KEY).agg(
        F.max_by(
            F.struct("p_recall_hat", "scored_at"), F.struct("scored_at", "p_recall_hat")
        ).alias("_best")
    )
    return best.select(*KEY, "_best.p_recall_hat", "_best.scored_at")


def merge_predictions(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of scores into a latest-score table."""
    return latest_predictions(table.select(*COLUMNS).unionByName(batch.select(*COLUMNS)))


def scored_traces(traces: DataFrame, latest: DataFrame, model_version: str | None = None) -> DataFrame:
    """Curated traces with a score: label (any answer right), score and predicted class."""
    scores = latest if model_version is None else latest.where(F.col("model_version") == model_version)
    joined = traces.select("trace_id", "session_correct").join(scores, "trace_id")
    return joined.select(
        "trace_id",
        "model_version",
        F.when(F.col("session_correct") > 0, 1).otherwise(0).alias("label"),
        F.col("p_recall_hat").alias("score"),
        F.when(F.col("p_recall_hat") > 0.5, 1).otherwise(0).alias("prediction"),
    )
