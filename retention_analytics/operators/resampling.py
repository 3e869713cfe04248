"""A band for the survival curve that allows for one learner's rows being alike.

The usual band takes all rows for independent.  Here whole learners are drawn
anew: a resample holds each learner's rows k times, with k from the Poisson
distribution with mean 1.  All resamples are followed at once.  A learner's
draws come from a hash, so every task knows them without a table.

Rows are range-partitioned by time.  Rows at risk in later partitions, one number
a resample and partition, pass through Spark's driver, as do the rows of a time
that lies in several partitions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention_analytics.operators.ordered import CHUNK, range_chunks

HOURS = 168
# Rows whose draws are held at a time.
_BLOCK = 2048


def _poisson_table() -> np.ndarray:
    """Draws from the Poisson distribution with mean 1 for 65,536 equally likely numbers."""
    below = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(below, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.int8)


_DRAWS = _poisson_table()


def draws(learners: np.ndarray, resamples: int, seed: int) -> np.ndarray:
    """How often each learner (a 64-bit hash) is in each resample; column 0 is the data itself."""
    with np.errstate(over="ignore"):
        words = np.arange(1, -(-resamples // 4) + 1, dtype=np.uint64) + (np.uint64(seed) << np.uint64(32))
        z = learners.astype(np.int64).view(np.uint64)[:, None] + words * np.uint64(0x9E3779B97F4A7C15)
        # The finalizer of the SplitMix64 generator.
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        z ^= z >> np.uint64(31)
    drawn = _DRAWS[z.view(np.uint16)[:, :resamples]]
    return np.concatenate([np.ones((len(learners), 1), np.int8), drawn], axis=1)


def _weighted(rows: pd.DataFrame, column: str, resamples: int, seed: int) -> np.ndarray:
    """The column's total in each resample."""
    learner, names = pd.factorize(rows["learner"])
    count = np.bincount(learner, rows[column], len(names))
    total = np.zeros(resamples + 1)
    for i in range(0, len(names), _BLOCK):
        total += count[i : i + _BLOCK] @ draws(names[i : i + _BLOCK].to_numpy(), resamples, seed)
    return total


def _chunk_totals(shared: set[float], resamples: int, seed: int):
    """applyInPandas body: a partition's rows in each resample, and rows and events of its shared times."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        chunk = int(rows[CHUNK].iloc[0])
        out = [(chunk, None, _weighted(rows, "n", resamples, seed), None)]
        for time in sorted(shared & {rows["time"].min(), rows["time"].max()}):
            own = rows[rows["time"] == time]
            out.append((chunk, time, *[_weighted(own, c, resamples, seed) for c in ("n", "d")]))
        return pd.DataFrame(out, columns=["chunk", "time", "n", "d"])

    return run


def _hour(time: np.ndarray) -> np.ndarray:
    """The first whole hour that is not before a time."""
    return np.ceil(time).astype(int)


def _log_share(died: np.ndarray, at_risk: np.ndarray) -> np.ndarray:
    """Log of the share that stays; nothing changes where nobody is at risk."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(died > 0, np.log1p(-died / at_risk), 0.0)


def _chunk_steps(later: dict[int, np.ndarray], shared: set[float], resamples: int, seed: int):
    """applyInPandas body: what a partition's times add to the log of survival, by hour."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("time", ascending=False, ignore_index=True)
        time, learner, n = rows["time"].to_numpy(), rows["learner"].to_numpy(), rows["n"].to_numpy(float)
        d = np.where(rows["time"].isin(shared), 0, rows["d"]).astype(float)
        ends = np.append(time[1:] != time[:-1], True)
        at_risk, died, before = later[int(rows[CHUNK].iloc[0])], np.zeros(resamples + 1), np.zeros(resamples + 1)
        steps: dict[int, np.ndarray] = {}
        for i in range(0, len(rows), _BLOCK):
            block = slice(i, i + _BLOCK)
            code, names = pd.factorize(learner[block])
            drawn = draws(names, resamples, seed)[code]
            risks = at_risk + np.cumsum(drawn * n[block, None], axis=0)
            deaths = died + np.cumsum(drawn * d[block, None], axis=0)
            at = np.flatnonzero(ends[block])
            if len(at):
                logs = _log_share(np.diff(deaths[at], axis=0, prepend=before[None]), risks[at])
                before = deaths[at[-1]]
                hours = _hour(time[block][at])
                for hour in np.unique(hours[hours <= HOURS]).tolist():
                    steps[hour] = steps.get(hour, 0.0) + logs[hours == hour].sum(axis=0)
            at_risk, died = risks[-1], deaths[-1]
        return pd.DataFrame({"hour": list(steps), "log": list(steps.values())})

    return run


def learner_band(records: DataFrame, resamples: int = 1000, seed: int = 42) -> DataFrame:
    """Survival at each whole hour of a week, with the 2.5% and 97.5% quantiles over resampled learners.

    ``records`` has user_id, duration and event.  Resamples without rows don't
    count.  No rows if there are no records.
    """
    counts = records.groupBy(
        F.col("duration").cast("double").alias("time"), F.xxhash64("user_id").alias("learner")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("event").alias("d"))
    rows = range_chunks(counts, [], ["time", "learner"])
    spark = records.sparkSession
    columns = "hour int, survival double, lower double, upper double"
    spans = sorted(rows.groupBy(CHUNK).agg(F.min("time"), F.max("time")).collect())
    if not spans:
        return spark.createDataFrame([], columns)
    shared = {b[1] for a, b in zip(spans, spans[1:]) if a[2] == b[1]}

    totals, parts = {}, []
    found = rows.groupBy(CHUNK).applyInPandas(
        _chunk_totals(shared, resamples, seed), "chunk int, time double, n array<double>, d array<double>"
    )
    for r in found.collect():
        if r.time is None:
            totals[r.chunk] = np.array(r.n)
        else:
            parts.append((r.time, r.chunk, np.array(r.n), np.array(r.d)))
    later, total = {}, np.zeros(resamples + 1)
    for chunk in sorted(totals, reverse=True):
        later[chunk] = total
        total = total + totals[chunk]

    logs = np.zeros((HOURS + 1, resamples + 1))
    near = [s[0] for s in spans if s[1] <= HOURS]
    steps = rows.where(F.col(CHUNK) <= max(near, default=-1)).groupBy(CHUNK).applyInPandas(
        _chunk_steps(later, shared, resamples, seed), "hour int, log array<double>"
    )
    for r in steps.collect():
        logs[r.hour] += r.log
    for time in (t for t in shared if t <= HOURS):
        own = sorted((p[1:] for p in parts if p[0] == time), key=lambda p: p[0])
        last, n_last, _ = own[-1]
        n, d = sum(p[1] for p in own), sum(p[2] for p in own)
        logs[_hour(time)] += _log_share(d, later[last] + totals[last] - n_last + n)

    survival = np.exp(np.cumsum(logs, axis=0))
    drawn = survival[:, 1:][:, total[1:] > 0]
    if not drawn.size:
        drawn = survival[:, :1]
    lower, upper = np.quantile(drawn, [0.025, 0.975], axis=1, method="inverted_cdf")
    band = zip(range(HOURS + 1), survival[:, 0].tolist(), lower.tolist(), upper.tolist())
    return spark.createDataFrame(list(band), columns)
