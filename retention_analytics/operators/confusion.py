"""Words that learners forget together: frequent sets over practice sessions.

A session is all that a learner practised at one time.  MLlib's parallel
FP-growth finds the sets; how often their words were merely practised together
is then counted over the sessions that hold each set's rarest word.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention_analytics.storage import written


def practice_sessions(traces: DataFrame) -> DataFrame:
    """Per session, the distinct words practised and those with a recall below one half."""
    words = traces.groupBy("user_id", "timestamp", "lexeme_id").agg(
        F.coalesce(F.bool_or(F.col("p_recall") < 0.5), F.lit(False)).alias("_forgotten")
    )
    return words.groupBy("user_id", "timestamp").agg(
        F.collect_list("lexeme_id").alias("practised"),
        F.collect_list(F.when(F.col("_forgotten"), F.col("lexeme_id"))).alias("forgotten"),
    )


def forgotten_together(traces: DataFrame, min_sessions: int = 3, min_share: float = 1e-4) -> DataFrame:
    """Sets of two or more words forgotten in the same session often enough.

    A set counts if that happened in at least ``min_sessions`` sessions and in
    ``min_share`` of all.  One row per set: its words in ascending order, and the
    sessions in which all of them were forgotten, and practised.
    """
    sessions = written(practice_sessions(traces), "practice-sessions")
    candidates = sessions.where(F.size("forgotten") >= 2).select(F.col("forgotten").alias("items"))
    n_candidates = candidates.count()
    least = max(min_sessions, math.ceil(round(min_share * sessions.count(), 6)))
    if n_candidates < least:
        return _empty(traces)
    # Half a session below the count, so that rounding can't raise it.
    growth = FPGrowth(minSupport=(least - 0.5) / n_candidates, itemsCol="items")
    found = growth.fit(candidates).freqItemsets.where(F.size("items") >= 2)
    sets = written(
        found.select(F.array_sort("items").alias("lexeme_ids"), F.col("freq").alias("n_forgotten")), "forgotten-sets"
    )
    return sets.join(_practised_together(sessions, sets), "lexeme_ids").select(
        "lexeme_ids", "n_forgotten", "n_practised"
    )


def _practised_together(sessions: DataFrame, sets: DataFrame) -> DataFrame:
    """For each set, in how many sessions all of its words were practised."""
    wanted = sets.select(F.explode("lexeme_ids").alias("lexeme_id")).distinct()
    practised = sessions.select("practised", F.explode("practised").alias("lexeme_id"))
    frequency = practised.join(wanted, "lexeme_id", "left_semi").groupBy("lexeme_id").agg(F.count("*").alias("_n"))
    rarest = (
        sets.select("lexeme_ids", F.explode("lexeme_ids").alias("lexeme_id"))
        .join(frequency, "lexeme_id")
        .groupBy("lexeme_ids")
        .agg(F.min_by("lexeme_id", F.struct("_n", "lexeme_id")).alias("lexeme_id"))
    )
    # The sessions' files are far smaller than their rows in memory, so Spark could take them for a small table and
    # send them all to every executor.  A merge join keeps them distributed; only sessions with a wanted word take part.
    candidates = practised.join(rarest.select("lexeme_id").distinct(), "lexeme_id", "left_semi").hint("merge")
    together = rarest.join(candidates, "lexeme_id").where(F.size(F.array_except("lexeme_ids", "practised")) == 0)
    return together.groupBy("lexeme_ids").agg(F.count("*").alias("n_practised"))


def _empty(traces: DataFrame) -> DataFrame:
    return traces.sparkSession.createDataFrame([], "lexeme_ids array<string>, n_forgotten bigint, n_practised bigint")
