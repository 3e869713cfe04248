"""What is known before a session starts, and nothing that came later.

A recall score belongs to the learner and word of the trace that it was made
for.  A later session of the same learner and word may use it; a session that
was over when the score was made may not, or the model would learn from its own
outcome.  Scores and sessions of a learner and word are therefore put on one
time line, and each session takes the last score before it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention_analytics.functions.columns import is_correct
from retention_analytics.operators.ordered import last_known, prefix_sums

COUNTERS = ["history_seen", "history_correct", "delta"]
FEATURES = ["known_score", "has_score", "log_seen", "log_correct", "log_gap"]


def _micros(time: Column) -> Column:
    """Microseconds since 1970 of a zone-free UTC time, whatever the session's zone."""
    seconds = F.unix_date(time.cast("date")).cast("bigint") * 86400 + F.hour(time) * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def _utc(micros: Column) -> Column:
    """The time that :func:`_micros` counts to."""
    zero = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return zero + F.make_dt_interval(secs=(micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))


def _pair() -> Column:
    """The learner and word as 128 bits of a SHA-256: half as long as the two ids, and sorted as often."""
    text = F.concat(F.length("user_id").cast("string"), F.lit(":"), "user_id", "lexeme_id")
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16).alias("pair")


def owned_scores(traces: DataFrame, predictions: DataFrame) -> DataFrame:
    """Scores with the ``pair`` of learner and word that they are about.

    Missing scores, and those of unknown traces, are left out.  Adaptive execution
    splits a trace with very many scores.
    """
    known = predictions.where(F.col("p_recall_hat").isNotNull() & ~F.isnan("p_recall_hat"))
    return known.select("trace_id", "scored_at", "p_recall_hat").join(traces.select("trace_id", _pair()), "trace_id")


def presession_frame(traces: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row per trace with a known outcome: the newest earlier score, the counters, the outcome.

    ``prior_score`` and ``prior_scored_at`` are NULL where no score was made
    before the session's start.  Of scores made at the same time, the largest counts.
    """
    sessions = traces.where(F.col("session_correct").isNotNull()).select(
        _pair(),
        (F.col("timestamp") * 1_000_000).alias("_at"),
        F.lit(0).alias("_is_score"),  # a score made at the session's very start comes after it
        F.lit(0.0).alias("_score"),
        "trace_id",
        *COUNTERS,
        is_correct().alias("is_correct"),
    )
    scores = owned_scores(traces, predictions).select(
        "pair",
        _micros(F.col("scored_at")).alias("_at"),
        F.lit(1).alias("_is_score"),
        F.col("p_recall_hat").alias("_score"),
    )
    line = sessions.unionByName(scores, allowMissingColumns=True)
    order = ["_at", "_is_score", "_score", "trace_id"]
    made = F.when(F.col("_is_score") == 1, F.struct("_score", "_at"))
    kept = ["trace_id", "_at", *COUNTERS, "is_correct"]
    known = last_known(line, ["pair"], order, made, "_prior", wanted=F.col("_is_score") == 0, columns=kept)
    return known.select(
        "trace_id",
        F.expr("_at div 1000000").alias("timestamp"),
        F.col("_prior._score").alias("prior_score"),
        _utc(F.col("_prior._at")).alias("prior_scored_at"),
        *COUNTERS,
        "is_correct",
    )


def model_rows(frame: DataFrame) -> DataFrame:
    """Features of the rows that have a history and no negative gap."""
    rows = frame.where("delta >= 0 and history_seen is not null and history_correct is not null")
    return rows.select(
        "trace_id",
        "timestamp",
        F.col("is_correct").alias("label"),
        F.coalesce("prior_score", F.lit(0.0)).alias("known_score"),
        F.col("prior_score").isNotNull().cast("double").alias("has_score"),
        F.log1p("history_seen").alias("log_seen"),
        F.log1p("history_correct").alias("log_correct"),
        F.log1p(F.col("delta") / 3600.0).alias("log_gap"),
    )


def split_by_time(rows: DataFrame, test_share: float) -> DataFrame:
    """Adds ``split``: the latest ceil(test_share * N) rows by (timestamp, trace_id) are 'test'."""
    n_test = math.ceil(test_share * rows.count())
    if n_test == 0:
        return rows.withColumn("split", F.lit("train"))
    counts = rows.groupBy("timestamp").agg(F.count("*").alias("_n"))
    since = prefix_sums(counts, [], ["timestamp"], {"_since": F.col("_n")}, descending=True)
    cut = since.where(F.col("_since") >= n_test).orderBy(F.desc("timestamp")).first()
    # Of the second in which the test rows start, those with the largest trace_ids.
    at_cut = rows.where(F.col("timestamp") == cut["timestamp"])
    spare = cut["_since"] - n_test
    ids = at_cut.select("trace_id").orderBy("trace_id").offset(spare).limit(1)
    first_id = ids.first()["trace_id"]
    late = (F.col("timestamp") > cut["timestamp"]) | (
        (F.col("timestamp") == cut["timestamp"]) & (F.col("trace_id") >= first_id)
    )
    return rows.withColumn("split", F.when(late, F.lit("test")).otherwise(F.lit("train")))
