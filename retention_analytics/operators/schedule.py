"""When to review a word: a model of forgetting, solved for the gap at which recall fails.

The model gives the chance that a word is forgotten after a gap, from the
learner's history with it.  For every learner and word, the schedule holds that
chance as of now, and the gap at which it reaches one half.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention_analytics.operators.newton import linear_score, probability

GAP = "log_gap"
FEATURES = [GAP, "log_seen", "log_correct"]


def _history(seen: Column, correct: Column) -> list[Column]:
    return [F.log1p(seen).alias("log_seen"), F.log1p(correct).alias("log_correct")]


def forgetting_rows(traces: DataFrame) -> DataFrame:
    """Model rows: whether recall was below one half, with the gap and the history before it.

    Rows without recall or history, and those with a negative gap, are left out.
    """
    rows = traces.where("delta >= 0 and p_recall is not null and history_seen is not null and history_correct is not null")
    return rows.select(
        "trace_id",
        F.when(F.col("p_recall") < 0.5, 1).otherwise(0).alias("label"),
        F.log1p(F.col("delta") / 3600.0).alias(GAP),
        *_history(F.col("history_seen"), F.col("history_correct")),
    )


def latest_practice(traces: DataFrame) -> DataFrame:
    """Per learner and word: hours since the last practice, and the history after it.

    "Now" is the time of the newest trace.  Missing counters count as 0.

    Finding the last row sorts rows.  They are dealt out first, since one split of
    a dense file can hold more of them than a task can sort in memory; the rows of
    one learner and word may still lie in many tasks.
    """
    counters = ["history_seen", "history_correct", "session_seen", "session_correct"]
    order = ["user_id", "lexeme_id", "timestamp", "trace_id"]
    last = traces.select(*order, *counters).repartitionByRange(*order).groupBy("user_id", "lexeme_id").agg(
        F.max_by(F.struct("timestamp", *counters), F.struct("timestamp", "trace_id")).alias("_last")
    )
    now = traces.agg(F.max("timestamp")).first()[0]
    count = {c: F.coalesce(F.col(f"_last.{c}"), F.lit(0)) for c in counters}
    return last.select(
        "user_id",
        "lexeme_id",
        ((F.lit(now) - F.col("_last.timestamp")) / 3600.0).alias("hours_since"),
        *_history(
            count["history_seen"] + count["session_seen"], count["history_correct"] + count["session_correct"]
        ),
    )


def review_schedule(traces: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The chance that each word is forgotten by now, and the gap after which a review is due.

    A word that fails right away is due after 0 hours; where a longer gap doesn't
    raise the chance of forgetting, the time is NULL.
    """
    at_once = linear_score({name: w for name, w in weights.items() if name != GAP})
    slope = weights[GAP]
    due = F.when(at_once >= 0, 0.0)
    if slope > 0:
        due = due.otherwise(F.expm1(-at_once / F.lit(slope)))
    return latest_practice(traces).select(
        "user_id",
        "lexeme_id",
        "hours_since",
        probability(at_once + F.lit(slope) * F.log1p("hours_since")).alias("forget_probability"),
        due.alias("review_after_hours"),
    )
