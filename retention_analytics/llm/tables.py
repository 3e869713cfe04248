"""Reading the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention_analytics.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(table_path(tables_dir, "documents"))
