"""How fast learners forget and words are forgotten."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention_analytics.operators.ordered import CHUNK, prefix_sums, range_chunks

MIN_ROWS = 30


def _gaps(features: DataFrame) -> DataFrame:
    """Rows with a positive gap and a recall."""
    return features.where("time_diff_hours > 0 and p_recall is not null")


def _slope(log_rate: float, rows: pd.DataFrame) -> float:
    """Slope of the log-likelihood in the decay rate, from recalled and forgotten shares summed by gap."""
    gaps = rows["time_diff_hours"].to_numpy()
    x = np.minimum(gaps * math.exp(log_rate), 700)
    return float((rows["forgotten"].to_numpy() * gaps / np.expm1(x)).sum() - (rows["recalled"].to_numpy() * gaps).sum())


def _bracket(shortest: float, longest: float) -> tuple[float, float]:
    """Logs of decay rates that surely enclose the best one."""
    return -math.log(longest) - 60, -math.log(shortest) + 60


def half_life(rows: pd.DataFrame) -> float | None:
    """The half-life that makes recall after each gap most likely, when recall halves every half-life.

    The slope of the log-likelihood in the decay rate only falls, so its root is
    bracketed and halved down to the last bits.  None if nothing was forgotten, 0 if all was.
    """
    if not rows["forgotten"].sum() > 0:
        return None
    if not rows["recalled"].sum() > 0:
        return 0.0
    low, high = _bracket(rows["time_diff_hours"].min(), rows["time_diff_hours"].max())
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if _slope(middle, rows) > 0 else (low, middle)
    return math.log(2) / math.exp((low + high) / 2)


def _slopes(rates: dict[str, np.ndarray]):
    """applyInPandas body: a partition's part in each learner's slope at the rates between the bracket's ends."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        own = [(u, part) for u, part in rows.groupby("user_id") if u in rates]
        parts = [(u, [_slope(r, part) for r in rates[u][1:-1]]) for u, part in own]
        return pd.DataFrame(parts, columns=["user_id", "slopes"])

    return run


def _shared_half_lives(rows: DataFrame) -> dict[str, float | None]:
    """Half-lives of learners whose rows lie in several partitions.

    Each pass has every partition return its part of the slope at 63 rates, which
    narrows the bracket of each learner to a 64th.
    """
    totals = rows.groupBy("user_id").agg(
        F.min("time_diff_hours"), F.max("time_diff_hours"), F.sum("recalled"), F.sum("forgotten")
    )
    found, brackets = {}, {}
    for user, shortest, longest, recalled, forgotten in totals.collect():
        if recalled > 0 and forgotten > 0:
            brackets[user] = _bracket(shortest, longest)
        else:
            found[user] = 0.0 if forgotten > 0 else None
    for _ in range(10 if brackets else 0):
        rates = {user: np.linspace(*ends, 65) for user, ends in brackets.items()}
        total = {user: np.zeros(63) for user in rates}
        for r in rows.groupBy(CHUNK).applyInPandas(_slopes(rates), "user_id string, slopes array<double>").collect():
            total[r.user_id] += r.slopes
        for user, slope in total.items():
            k = int((slope > 0).sum())
            brackets[user] = (float(rates[user][k]), float(rates[user][k + 1]))
    return found | {user: math.log(2) / math.exp(sum(ends) / 2) for user, ends in brackets.items()}


def user_half_life(features: DataFrame) -> DataFrame:
    """Recall half-life of every learner with a positive gap.

    Rows are summed by gap and range-partitioned by learner and gap.  Learners
    within one partition are solved there.  Those that lie in several, at most one
    for each partition, are solved by all of these together.
    """
    sums = _gaps(features).groupBy("user_id", "time_diff_hours").agg(
        F.sum("p_recall").alias("recalled"), F.sum(1 - F.col("p_recall")).alias("forgotten"), F.count("*").alias("n")
    )
    rows = range_chunks(sums, ["user_id"], ["time_diff_hours"])
    spans = sorted(rows.groupBy(CHUNK).agg(F.min("user_id"), F.max("user_id")).collect())
    shared = sorted({a[2] for a, b in zip(spans, spans[1:]) if a[2] == b[1]})

    def solved(own: pd.DataFrame) -> pd.DataFrame:
        found = [(user, half_life(part), part["n"].sum()) for user, part in own.groupby("user_id") if user not in shared]
        table = pd.DataFrame(found, columns=["user_id", "half_life_hours", "n_rows"])
        return table.astype({"half_life_hours": float, "n_rows": int})

    columns = "user_id string, half_life_hours double, n_rows long"
    whole = rows.groupBy(CHUNK).applyInPandas(solved, columns)
    if not shared:
        return whole
    split = rows.where(F.col("user_id").isin(shared))
    lives = features.sparkSession.createDataFrame(
        list(_shared_half_lives(split).items()), "user_id string, half_life_hours double"
    )
    counts = split.groupBy("user_id").agg(F.sum("n").alias("n_rows"))
    return whole.unionByName(counts.join(F.broadcast(lives), "user_id").select("user_id", "half_life_hours", "n_rows"))


def lexeme_forgetting_rate(features: DataFrame, traces: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """Vocabulary items by the slope of recall on the logarithm of the gap, fastest forgotten first."""
    rows = _gaps(features).select("trace_id", "time_diff_hours", "log_time_gap", "p_recall")
    rows = rows.join(traces.select("trace_id", "lexeme_id").where("lexeme_id is not null"), "trace_id")
    slopes = rows.groupBy("lexeme_id").agg(
        F.round(F.regr_slope("p_recall", "log_time_gap"), 9).alias("slope"),
        F.count("*").alias("n_rows"),
        (F.min("time_diff_hours") < F.max("time_diff_hours")).alias("varies"),
    )
    ranked = slopes.where(F.col("varies") & (F.col("n_rows") >= min_rows)).select(
        "lexeme_id", (F.col("slope") + 0.0).alias("slope"), "n_rows"
    )
    ranked = prefix_sums(ranked, [], ["slope", "lexeme_id"], {"position": F.lit(1)})
    return ranked.select(F.col("position").cast("int"), "lexeme_id", "slope", "n_rows")
