"""The newest score of every trace and model version, kept up to date as rescoring batches arrive.

The merge takes the newest score whatever order files come in, so late, repeated
and replayed rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention_analytics.operators.predictions import latest_predictions, merge_predictions
from retention_analytics.sources.tables import RECALL_PREDICTIONS_SCHEMA
from retention_analytics.streaming.upserts import current_table, drain_into_table


def drain_predictions(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 16
) -> None:
    """Merge every file of scores now in ``source_dir`` that earlier runs have not, then stop."""
    scores = (
        spark.readStream.schema(RECALL_PREDICTIONS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
    drain_into_table(scores, table_dir, checkpoint_dir, merge_predictions, "append")


def current_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per trace and model version: its newest non-null score."""
    return latest_predictions(current_table(spark, table_dir))
