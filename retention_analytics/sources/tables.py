"""Declared schemas and readers for the three input tables.

Schemas are declared rather than inferred so that a malformed file fails the
read instead of silently changing a column type, and so that Spark can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per learner practising one vocabulary item in one session.
PRACTICE_TRACES_SCHEMA = T.StructType(
    [
        T.StructField("trace_id", T.LongType()),
        T.StructField("p_recall", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("delta", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("learning_language", T.StringType()),
        T.StructField("ui_language", T.StringType()),
        T.StructField("lexeme_id", T.StringType()),
        T.StructField("lexeme_string", T.StringType()),
        T.StructField("history_seen", T.LongType()),
        T.StructField("history_correct", T.LongType()),
        T.StructField("session_seen", T.LongType()),
        T.StructField("session_correct", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)

# Scores of an external recall model, per trace and model version.
RECALL_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("trace_id", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("p_recall_hat", T.DoubleType()),
        T.StructField("scored_at", T.TimestampNTZType()),
    ]
)

# The vocabulary items of each course.
LEXICON_SCHEMA = T.StructType(
    [
        T.StructField("lexeme_id", T.StringType()),
        T.StructField("learning_language", T.StringType()),
        T.StructField("lexeme_string", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("pos", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

TRACE_COLUMNS = [f.name for f in PRACTICE_TRACES_SCHEMA.fields]


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_practice_traces(spark: SparkSession, path: str) -> DataFrame:
    """The raw practice log, as delivered, with the declared schema."""
    return spark.read.schema(PRACTICE_TRACES_SCHEMA).parquet(path)


def read_recall_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Raw recall-model scores, rescorings and copies included."""
    return spark.read.schema(RECALL_PREDICTIONS_SCHEMA).parquet(path)


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """The vocabulary table."""
    return spark.read.schema(LEXICON_SCHEMA).parquet(path)
