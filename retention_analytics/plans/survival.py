"""Jobs on retention: survival records, Kaplan-Meier curves and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention_analytics.operators import resampling
from retention_analytics.operators import survival as ops
from retention_analytics.plans import context
from retention_analytics.plans.tables import write_table


def _records(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    return ops.survival_frame(context.sequence_features(spark, tables_dir), extra)


def survival_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours since the previous practice row and whether recall fell below one half."""
    return _records(spark, tables_dir)


def kaplan_meier_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kaplan-Meier curve over every retention record; written as the curve table."""
    curve = ops.kaplan_meier(_records(spark, tables_dir)).drop("var_sum")
    return write_table(spark, tables_dir, "kaplan_meier_curve", curve)


def km_confidence_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% log-log band of the Kaplan-Meier curve."""
    return ops.confidence_band(ops.kaplan_meier(_records(spark, tables_dir)))


def learner_survival_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95% band of the Kaplan-Meier curve at whole hours of a week, from resamples of whole learners."""
    return resampling.learner_band(_records(spark, tables_dir, ["user_id"]))


def km_median_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median retention time with record and event counts."""
    records = _records(spark, tables_dir)
    return ops.km_median_summary(records, ops.kaplan_meier(records))


def kaplan_meier_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kaplan-Meier curve and median per learning language."""
    return ops.kaplan_meier_by(_records(spark, tables_dir, ["learning_language"]), "learning_language")


def retention_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fast, medium and slow forgetters by their own median retention time."""
    return ops.retention_segments(_records(spark, tables_dir, ["user_id"]))


def retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline retention figures for all learners and each segment; written as the report table."""
    report = ops.retention_report(
        _records(spark, tables_dir, ["user_id"]),
        retention_segments(spark, tables_dir),
        context.curated_traces(spark, tables_dir),
    )
    return write_table(spark, tables_dir, "retention_report", report)
