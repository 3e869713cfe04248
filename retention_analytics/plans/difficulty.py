"""Jobs on vocabulary-item difficulty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retention_analytics.operators import ability, confusion
from retention_analytics.operators import difficulty as ops
from retention_analytics.plans import context
from retention_analytics.plans.tables import write_table


def hardest_lexemes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 hardest items practised at least 30 times, with dictionary details; written."""
    report = ops.hardest_lexemes_report(
        context.curated_traces(spark, tables_dir), context.lexicon(spark, tables_dir)
    )
    return write_table(spark, tables_dir, "hardest_lexemes_report", report)


def lexeme_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recall and count of every item practised at least 30 times."""
    return ops.lexeme_difficulty(context.curated_traces(spark, tables_dir))


def lexeme_difficulty_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the per-item means of well-practised items."""
    return ops.lexeme_difficulty_summary(lexeme_difficulty(spark, tables_dir))


def hardest_lexemes_any_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 items with the lowest mean recall, however rarely practised."""
    return ops.hardest_lexemes(context.curated_traces(spark, tables_dir), k=10, min_rows=1)


def lexeme_mean_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recall of every item."""
    return ops.lexeme_mean_recall(context.curated_traces(spark, tables_dir))


def token_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean recall per (language, written form), ranked hardest first."""
    return ops.token_difficulty(context.curated_traces(spark, tables_dir))


def lexeme_mean_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-bin histogram of per-item mean recall over well-practised items."""
    return ops.lexeme_mean_histogram(lexeme_difficulty(spark, tables_dir))


def lexeme_difficulty_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 hardest well-practised items in each language."""
    return ops.lexeme_difficulty_by_language(context.curated_traces(spark, tables_dir))


def approx_lexeme_recall_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate recall quartiles of every item."""
    return ops.approx_lexeme_recall_quantiles(context.curated_traces(spark, tables_dir))


def approx_learners_per_lexeme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and approximate distinct learners of every item."""
    return ops.approx_learners_per_lexeme(context.curated_traces(spark, tables_dir))


def words_forgotten_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of words that learners often forget in the same session."""
    return confusion.forgotten_together(context.curated_traces(spark, tables_dir))


def ability_and_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of learners and words against an average counterpart; written as the ability table."""
    table = ability.ability_and_difficulty(context.curated_traces(spark, tables_dir))
    return write_table(spark, tables_dir, "ability_and_difficulty", table)
