"""Validation, deduplication and curation of the raw practice log.

Every analysis reads the curated table this module builds: one row per
distinct ``trace_id`` among rows that pass validation.  Rows that fail go to a
quarantine table with the first rule they break, so nothing is lost silently.

Scale notes.  The written layout is range-partitioned on (status, event day,
learner, time, trace), which balances tasks even when one learner holds a large
share of the rows, and writes few files per day.  Copies of a trace are
identical, so the same shuffle brings them together, and all but one are dropped
there.  Traces delivered so often that their copies would fill a task are
collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention_analytics.functions.columns import nan_to_null, nfc, normalized_language
from retention_analytics.sources.tables import PRACTICE_TRACES_SCHEMA, TRACE_COLUMNS

# Validation rules in the order they are checked; a row's reason is the first it breaks.
QUARANTINE_REASONS = ["missing_key", "bad_session_counts", "bad_history_counts", "bad_recall"]

# Checks reported by the validation report, in report order.
REPORT_CHECKS = ["rows_read", "duplicate_copies", "accepted", *QUARANTINE_REASONS]

QUARANTINE_COLUMNS = [
    "trace_id",
    "reason",
    "user_id",
    "lexeme_id",
    "timestamp",
    "p_recall",
    "session_seen",
    "session_correct",
    "history_seen",
    "history_correct",
]

MASS_OF_COPIES = 1000

VALIDATED_SCHEMA = T.StructType(
    PRACTICE_TRACES_SCHEMA.fields
    + [
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_day", T.DateType()),
    ]
)


def failure_reason() -> Column:
    """First validation rule a (NaN-free) trace row breaks, or NULL if none.

    A comparison with a NULL operand does not break a rule, so a missing
    ``p_recall`` or ``session_correct`` alone keeps the row.
    """
    c = F.col
    return (
        F.when(
            c("user_id").isNull() | c("lexeme_id").isNull() | c("timestamp").isNull(),
            F.lit("missing_key"),
        )
        .when(
            (c("session_seen") < 1)
            | (c("session_correct") < 0)
            | (c("session_correct") > c("session_seen")),
            F.lit("bad_session_counts"),
        )
        .when(
            (c("history_seen") < 0)
            | (c("history_correct") < 0)
            | (c("history_correct") > c("history_seen")),
            F.lit("bad_history_counts"),
        )
        .when((c("p_recall") < 0) | (c("p_recall") > 1), F.lit("bad_recall"))
    )


def _normalized() -> dict[str, Column]:
    return {
        "p_recall": nan_to_null("p_recall"),
        "learning_language": normalized_language("learning_language"),
        "lexeme_string": nfc(F.trim(F.col("lexeme_string"))),
    }


def normalize_traces(raw: DataFrame) -> DataFrame:
    """Clean values without dropping rows.

    NaN recall becomes NULL; the language code is trimmed and lower-cased
    (empty becomes NULL); ``lexeme_string`` is trimmed and put in Unicode NFC.
    Keys are left exactly as delivered.
    """
    return raw.select(*TRACE_COLUMNS).withColumns(_normalized())


def event_day(timestamp: Column | str = "timestamp") -> Column:
    """UTC calendar day of an epoch-seconds time, independent of the session zone."""
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.date_from_unix_date(F.floor(ts / 86400).cast("int"))


def validate_traces(raw: DataFrame) -> DataFrame:
    """One row per distinct trace, normalized, with its ``reason`` and ``status``.

    ``status`` is 'accepted' when no rule is broken, else 'quarantined'.
    """
    return _with_status(normalize_traces(raw)).dropDuplicates(["trace_id"])


def _with_status(traces: DataFrame) -> DataFrame:
    """Adds the first broken rule, the status it leads to and the event day."""
    return (
        traces.withColumn("reason", failure_reason())
        .withColumn(
            "status",
            F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined")),
        )
        .withColumn("event_day", event_day("timestamp"))
    )


def _without_masses_of_copies(raw: DataFrame) -> DataFrame:
    """Collapse traces of which a thousandth of all rows, and at least 1,000, are copies."""
    candidates = raw.freqItems(["trace_id"], 0.001).first()[0]
    counts = raw.where(F.col("trace_id").isin(candidates)).groupBy("trace_id").count()
    often = [r["trace_id"] for r in counts.where(F.col("count") >= MASS_OF_COPIES).collect()]
    if not often:
        return raw
    is_often = F.coalesce(F.col("trace_id").isin(often), F.lit(False))
    return raw.where(~is_often).unionByName(raw.where(is_often).dropDuplicates(["trace_id"]))


def validated_in_layout(raw: DataFrame) -> DataFrame:
    """The rows of :func:`validate_traces`, sorted and partitioned as they are written."""
    layout = ["status", "event_day", "user_id", "timestamp", "trace_id"]
    rows = _without_masses_of_copies(raw.select(*TRACE_COLUMNS)).withColumn("p_recall", nan_to_null("p_recall"))
    return (
        _with_status(rows)
        .repartitionByRange(*layout)
        .dropDuplicates(layout)
        .withColumns(_normalized())
        .sortWithinPartitions(*layout)
    )


def write_validated(raw: DataFrame, path: str) -> None:
    """Write validated traces partitioned by status and event day, replacing ``path``.

    Overwriting makes a rerun, or a run after a failed one, give the same table.
    """
    validated_in_layout(raw).write.mode("overwrite").partitionBy("status", "event_day").parquet(path)


def read_validated(spark: SparkSession, path: str) -> DataFrame:
    """The validated table written by :func:`write_validated`."""
    return spark.read.schema(VALIDATED_SCHEMA).option("basePath", path).parquet(path)


def curated_from_validated(validated: DataFrame) -> DataFrame:
    """Accepted traces with the columns of the raw log."""
    return validated.where(F.col("status") == "accepted").select(*TRACE_COLUMNS)


def quarantine_from_validated(validated: DataFrame) -> DataFrame:
    """Rejected traces with their first broken rule and the checked columns."""
    return validated.where(F.col("status") == "quarantined").select(*QUARANTINE_COLUMNS)


def validation_report(raw: DataFrame, validated: DataFrame) -> DataFrame:
    """Rows read, copies, accepted and per-reason counts: always all six checks.

    One global aggregate over the raw rows and the validated rows together;
    partial counts are combined on the map side.
    """
    outcome = F.coalesce(F.col("reason"), F.lit("accepted"))
    rows = raw.select(F.lit("rows_read").alias("check")).unionByName(
        validated.select(outcome.alias("check"))
    )
    wide = rows.agg(
        *[F.count_if(F.col("check") == c).alias(c) for c in ["rows_read", "accepted", *QUARANTINE_REASONS]]
    )
    wide = wide.withColumn(
        "duplicate_copies",
        F.col("rows_read") - sum((F.col(c) for c in ["accepted", *QUARANTINE_REASONS]), F.lit(0)),
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in REPORT_CHECKS)
    return wide.selectExpr(f"stack({len(REPORT_CHECKS)}, {stack}) AS (check, n_rows)").select(
        "check", F.col("n_rows").cast("bigint").alias("n_rows")
    )
