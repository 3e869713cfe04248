"""Mean recall and practice counts of vocabulary items, kept up to date as practice files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.operators.difficulty import MIN_PRACTICE, lexeme_stats
from retention_analytics.streaming.ingest import accepted_stream
from retention_analytics.streaming.upserts import current_table, drain_into_table, replace_by


def drain_lexeme_difficulty(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, files_per_trigger: int = 16
) -> None:
    """Fold every file now in ``source_dir`` that earlier runs have not into the items' figures, then stop."""
    stats = lexeme_stats(accepted_stream(spark, source_dir, files_per_trigger))
    drain_into_table(stats, table_dir, checkpoint_dir, replace_by("lexeme_id"))


def current_lexeme_difficulty(spark: SparkSession, table_dir: str, min_rows: int = MIN_PRACTICE) -> DataFrame:
    """Items practised at least ``min_rows`` times by now, with mean recall and count."""
    return current_table(spark, table_dir).where(F.col("n_rows") >= min_rows).select("lexeme_id", "mean_recall", "n_rows")
