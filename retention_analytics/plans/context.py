"""Shared inputs of the jobs: the curated trace table and per-row sequence features.

The raw log is validated and deduplicated once for each state of its folder,
written as the curated table, and every analysis in every application reads
that table.  Per-learner sequence features (gaps, previous recall, attempt number)
feed a dozen analyses, so they are written once as well; writing also cuts
the lineage, so a lost executor recomputes from the written files.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from retention_analytics.operators.ingest import (
    curated_from_validated,
    quarantine_from_validated,
    read_validated,
    write_validated,
)
from retention_analytics.operators.sequences import trace_sequence_features
from retention_analytics.sources.tables import (
    read_lexicon,
    read_practice_traces,
    read_recall_predictions,
    table_path,
)
from retention_analytics.storage import is_finished, mark_finished, run_dir

_lock = threading.RLock()


def raw_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw practice log as delivered."""
    return read_practice_traces(spark, table_path(tables_dir, "practice_traces"))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary table."""
    return read_lexicon(spark, table_path(tables_dir, "lexicon"))


def raw_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw recall-model scores."""
    return read_recall_predictions(spark, table_path(tables_dir, "recall_predictions"))


def output_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job over ``tables_dir`` writes table ``name``."""
    return f"{run_dir(spark, tables_dir)}/{name}"


def once(spark: SparkSession, tables_dir: str, name: str, build) -> str:
    """Run ``build(path)`` the first time table ``name`` is needed for these inputs.

    Later applications use the finished table; files added to the inputs give a
    new one.
    """
    with _lock:
        path = output_path(spark, tables_dir, name)
        if not is_finished(spark, path):
            build(path)
            mark_finished(spark, path)
        return path


def validated_path(spark: SparkSession, tables_dir: str) -> str:
    """Build (once) and locate the validated, deduplicated trace table."""

    def build(path: str) -> None:
        write_validated(raw_traces(spark, tables_dir), path)

    return once(spark, tables_dir, "validated_traces", build)


def validated_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated traces: one row per distinct trace_id with status and reason."""
    return read_validated(spark, validated_path(spark, tables_dir))


def curated_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated trace table every analysis reads."""
    return curated_from_validated(validated_traces(spark, tables_dir))


def quarantined_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that failed validation, with their first broken rule."""
    return quarantine_from_validated(validated_traces(spark, tables_dir))


def sequence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-trace sequence features over the curated table, written once."""

    def build(path: str) -> None:
        trace_sequence_features(curated_traces(spark, tables_dir)).write.mode("overwrite").parquet(path)

    return spark.read.parquet(once(spark, tables_dir, "trace_sequence_features", build))
