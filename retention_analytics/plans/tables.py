"""Jobs that curate the raw log and report on the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention_analytics.operators import ingest
from retention_analytics.plans import context
from retention_analytics.sources import csv
from retention_analytics.sources.tables import TRACE_COLUMNS


def write_table(spark: SparkSession, tables_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as result table ``name`` (replacing it) and return the written table."""
    path = context.output_path(spark, tables_dir, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ingest_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and deduplicate the raw log and write the curated trace table.

    The validated table is partitioned by status and event day; the curated
    table is its 'accepted' part.  A rerun overwrites it with the same rows.
    """
    return context.curated_traces(spark, tables_dir).select(*TRACE_COLUMNS)


def trace_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that fail validation, one per trace, with the first rule broken."""
    return context.quarantined_traces(spark, tables_dir)


def validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of rows read, copies, accepted and quarantined per reason."""
    return ingest.validation_report(
        context.raw_traces(spark, tables_dir), context.validated_traces(spark, tables_dir)
    )


def read_trace_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the whole practice log as CSV under the run folder and read it back typed."""

    def build(path: str) -> None:
        csv.write_trace_csv(context.raw_traces(spark, tables_dir), path)

    return csv.read_trace_csv(spark, context.once(spark, tables_dir, "practice_traces_csv", build))
