"""Per-learner engagement kept up to date as practice files arrive.

The validated, deduplicated stream of :mod:`retention_analytics.streaming.ingest`
feeds the batch engagement aggregation, run as a stateful streaming
aggregation: each micro-batch emits the learners whose metrics changed, and
they replace those learners' rows in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention_analytics.operators.engagement import user_engagement
from retention_analytics.streaming.ingest import accepted_stream
from retention_analytics.streaming.upserts import current_table, drain_into_table, replace_by


def drain_user_engagement(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 16
) -> None:
    """Fold every file now in ``source_dir`` that earlier runs have not into the metrics, then stop."""
    metrics = user_engagement(accepted_stream(spark, source_dir, files_per_trigger))
    drain_into_table(metrics, table_dir, checkpoint_dir, replace_by("user_id"))


def current_user_engagement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each learner's metrics as of the latest batch."""
    return current_table(spark, table_dir)
