"""Recall scores corrected to the recall observed, by isotonic regression.

The corrected recall never falls as the score rises and is as close to the
observed recall as that allows.  Neighbouring scores whose mean recall falls are
pooled.  Each range partition of the scores pools its own first.  Then the whole
is cut where no pool can reach across: for a recall r, the sum of (recall - r)
over all rows up to a score is least at a score that parts the corrected values
below r from those above.  The stretches between such cuts are finished apart, so
no task needs all scores of a model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention_analytics.operators.ordered import CHUNK, last_known, range_chunks
from retention_analytics.storage import written

MODEL, SCORE = "model_version", "p_recall_hat"


def scored_recall(traces: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows and their summed recall per model and distinct score; NaN scores are left out."""
    scores = latest.where(F.col(SCORE).isNotNull() & ~F.isnan(SCORE)).select("trace_id", MODEL, SCORE)
    rows = traces.where("p_recall is not null").select("trace_id", "p_recall").join(scores, "trace_id")
    return rows.groupBy(MODEL, SCORE).agg(F.count("*").alias("n"), F.sum("p_recall").alias("total"))


def _pooled(rows: pd.DataFrame) -> pd.DataFrame:
    """Rows in order of score, pooled with those before them until their means rise."""
    pools: list[tuple[int, int, float]] = []
    for first, (n, total) in enumerate(zip(rows["n"].tolist(), rows["total"].tolist())):
        while pools and pools[-1][2] * n >= total * pools[-1][1]:
            first, more, sum_before = pools.pop()
            n, total = n + more, total + sum_before
        pools.append((first, n, total))
    first, n, total = zip(*pools)
    return rows.iloc[list(first)].assign(n=n, total=total)


def _pool_chunk(rows: pd.DataFrame) -> pd.DataFrame:
    """applyInPandas body: the pools of each model in a range partition."""
    rows = rows.sort_values([MODEL, SCORE])
    return pd.concat([_pooled(own) for _, own in rows.groupby(MODEL)])


def _lowest_sums(before: dict, levels: dict):
    """applyInPandas body: where a partition's sum of (recall - level) is least, for each level."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        model, chunk = rows[MODEL].iloc[0], int(rows[CHUNK].iloc[0])
        rows, level = rows.sort_values(SCORE), levels[model]
        n0, total0 = before[model, chunk]
        n = n0 + np.append(0, np.cumsum(rows["n"]))
        total = total0 + np.append(0.0, np.cumsum(rows["total"]))
        # Means rise within the partition, so the sum falls up to the level and rises after it.
        at = np.searchsorted((rows["total"] / rows["n"]).to_numpy(), level)
        return pd.DataFrame({MODEL: model, "level": level, "rows": n[at], "sum": total[at] - level * n[at]})

    return run


def _stretches(before: dict, cuts: dict):
    """applyInPandas body: the number of cuts before each pool."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        model, chunk = rows[MODEL].iloc[0], int(rows[CHUNK].iloc[0])
        rows = rows.sort_values(SCORE)
        start = before[model, chunk][0] + np.cumsum(rows["n"]) - rows["n"]
        return rows.assign(stretch=np.searchsorted(cuts[model], start, side="right"))

    return run


def calibrated(levels: DataFrame) -> DataFrame:
    """Per model and score: rows, mean recall, and the recall that the score stands for.

    ``levels`` has model_version, p_recall_hat, n and total, as :func:`scored_recall` returns them.
    """
    columns = f"{MODEL} string, {SCORE} double, n bigint, total double, {CHUNK} int"
    chunks = range_chunks(levels, [MODEL], [SCORE])
    pools = written(chunks.groupBy(CHUNK).applyInPandas(_pool_chunk, columns), "calibration-pools")

    # One row for each model in a partition; the number of levels is that of the partitions.
    earlier = Window.partitionBy(MODEL).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    sums = pools.groupBy(MODEL, CHUNK).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    sums = sums.select(MODEL, CHUNK, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("n", "total")])
    before = {(r[MODEL], r[CHUNK]): (r["n"], r["total"]) for r in sums.collect()}
    count = int(levels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [(k + 1) / (count + 1) for k in range(count)]
    means = pools.groupBy(MODEL).agg(F.percentile_approx(F.col("total") / F.col("n"), shares).alias("levels"))
    wanted = {r[MODEL]: np.unique(r["levels"]) for r in means.collect()}

    lowest = pools.groupBy(MODEL, CHUNK).applyInPandas(
        _lowest_sums(before, wanted), f"{MODEL} string, level double, rows bigint, sum double"
    )
    lowest = lowest.groupBy(MODEL, "level").agg(F.min_by("rows", F.struct("sum", "rows")).alias("rows"))
    found = lowest.groupBy(MODEL).agg(F.array_sort(F.collect_set("rows")).alias("rows"))
    cuts = {r[MODEL]: np.array(r["rows"]) for r in found.collect()}

    stretches = pools.groupBy(MODEL, CHUNK).applyInPandas(_stretches(before, cuts), f"{columns}, stretch int")
    final = stretches.groupBy(MODEL, "stretch").applyInPandas(
        lambda rows: _pooled(rows.sort_values(SCORE)), f"{columns}, stretch int"
    )
    # A pool's value holds from its first score to the next pool.
    starts = final.select(MODEL, SCORE, F.lit(0).alias("own"), "n", "total", (F.col("total") / F.col("n")).alias("value"))
    scores = chunks.select(MODEL, SCORE, F.lit(1).alias("own"), "n", "total", F.lit(None).cast("double").alias("value"))
    line = last_known(starts.unionByName(scores), [MODEL], [SCORE, "own"], "value", "calibrated_recall")
    return line.where("own = 1").select(
        MODEL, SCORE, F.col("n").alias("n_rows"), (F.col("total") / F.col("n")).alias("mean_recall"), "calibrated_recall"
    )
