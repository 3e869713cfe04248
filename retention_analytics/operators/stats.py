"""Distribution statistics computed without pulling data to one place.

- :func:`exact_quantiles`: linearly interpolated quantiles, per group, from
  counts per distinct value and distributed running totals.  Spark's exact
  ``percentile`` aggregate keeps every distinct value of a group in one map,
  which does not survive a column with billions of distinct values.
- :func:`summary_stats`: count, mean, sample std, min, quartiles and max.
- :func:`equal_width_histogram`: fixed-count equal-width bins, empty bins kept.
- :func:`gaussian_kde`: a kernel density curve over value counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention_analytics.operators.ordered import prefix_sums


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Quantiles of non-NULL ``value`` per ``keys``, linear between closest ranks.

    Quantile p sits at 0-based position (n - 1) p of the sorted values.  One
    row per key group with at least one value; columns ``keys`` + ``names``.
    """
    keys = list(keys)
    if not keys:
        quantiles = exact_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, probs, names)
        return quantiles.drop("_all")
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    ranked = prefix_sums(
        counts, keys, [value], {"_before": F.col("_cnt")}, include_current=False
    )
    sizes = counts.groupBy(*keys).agg(F.sum("_cnt").alias("_n"))
    targets = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - 1) * F.lit(float(p))
        targets += [
            F.floor(pos).alias(f"_lo{i}"),
            F.ceil(pos).alias(f"_hi{i}"),
            (pos - F.floor(pos)).alias(f"_fr{i}"),
        ]
    sizes = sizes.select(*keys, "_n", *targets)
    joined = ranked.join(sizes, keys)

    def covers(idx: Column) -> Column:
        return (F.col("_before") <= idx) & (idx < F.col("_before") + F.col("_cnt"))

    hits = [covers(F.col(f"_lo{i}")) | covers(F.col(f"_hi{i}")) for i in range(len(probs))]
    picked = joined.where(F.greatest(*hits) if len(hits) > 1 else hits[0])
    aggs = []
    for i in range(len(probs)):
        aggs += [
            F.max(F.when(covers(F.col(f"_lo{i}")), F.col(value))).alias(f"_vlo{i}"),
            F.max(F.when(covers(F.col(f"_hi{i}")), F.col(value))).alias(f"_vhi{i}"),
            F.first(f"_fr{i}").alias(f"_f{i}"),
        ]
    per_key = picked.groupBy(*keys).agg(*aggs)
    return per_key.select(
        *keys,
        *[
            (
                F.col(f"_vlo{i}").cast("double")
                + (F.col(f"_vhi{i}").cast("double") - F.col(f"_vlo{i}").cast("double")) * F.col(f"_f{i}")
            ).alias(name)
            for i, name in enumerate(names)
        ],
    )


def summary_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group: n, mean, std (sample), min, q25, q50, q75, max of non-NULL ``value``.

    Without keys there is always exactly one row; n = 0 leaves the rest NULL.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    aggs = [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]
    if keys:
        moments = df.groupBy(*keys).agg(*aggs)
        frame = df.select(*keys, v.alias("_x"))
        join_keys = keys
    else:
        moments = df.agg(*aggs).withColumn("_all", F.lit(0))
        frame = df.select(F.lit(0).alias("_all"), v.alias("_x"))
        join_keys = ["_all"]
    quarts = exact_quantiles(frame, join_keys, "_x", [0.25, 0.5, 0.75], ["q25", "q50", "q75"])
    out = moments.join(quarts if keys else F.broadcast(quarts), join_keys, "left")
    return out.select(*keys, "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def value_range(df: DataFrame, value: str) -> tuple[float | None, float | None, int]:
    """(min, max, count) of non-NULL ``value``: three numbers reach the driver."""
    row = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(value).alias("n")).first()
    lo = None if row["lo"] is None else float(row["lo"])
    hi = None if row["hi"] is None else float(row["hi"])
    return lo, hi, int(row["n"])


def equal_width_histogram(df: DataFrame, value: str, bins: int) -> DataFrame:
    """Counts in ``bins`` equal bins from min to max; bin i is [lo_i, hi_i), the last closed.

    Edges are ``lo + i * w``.  When min = max the range is widened by 0.5 each
    way.  Every bin is returned, empty ones with n = 0; no rows without values.
    """
    spark = df.sparkSession
    lo, hi, n = value_range(df, value)
    if n == 0:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    x = F.col(value).cast("double")
    guess = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")

    def edge(i: Column) -> Column:
        return F.lit(lo) + i.cast("double") * F.lit(width)

    fixed = (
        F.when(x < edge(guess), guess - 1).when(x >= edge(guess + 1), guess + 1).otherwise(guess)
    )
    idx = F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))
    counts = df.where(x.isNotNull()).groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    frame = frame.select("bin", edge(F.col("bin")).alias("lo"), edge(F.col("bin") + 1).alias("hi"))
    return (
        frame.join(F.broadcast(counts), "bin", "left")
        .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
    )


def gaussian_kde(df: DataFrame, value: str, points: int = 200, hist_bins: int = 20) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced points from min to max.

    Bandwidth is ``s * n^(-1/5)`` (s the sample std).  The sum runs over
    counts per distinct value, and the grid is a fixed number of points, so
    each task evaluates ``points`` kernels per distinct value it holds.
    ``scaled`` multiplies by ``n * (max - min) / hist_bins`` to overlay a
    histogram with ``hist_bins`` bins.  No rows if n < 2 or s = 0.
    """
    spark = df.sparkSession
    x = F.col(value).cast("double")
    row = df.agg(
        F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n"), F.stddev_samp(x).alias("s")
    ).first()
    n = int(row["n"])
    empty = spark.createDataFrame([], "point int, x double, density double, scaled double")
    if n < 2 or row["s"] is None or row["s"] == 0:
        return empty
    lo, hi, s = float(row["lo"]), float(row["hi"]), float(row["s"])
    h = s * n ** (-1.0 / 5.0)
    step = (hi - lo) / (points - 1)
    grid = spark.range(points).select(
        F.col("id").cast("int").alias("point"), (F.lit(lo) + F.col("id") * F.lit(step)).alias("x")
    )
    counts = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    # Each distinct value contributes to every grid point: a fixed-size fan-out.
    contrib = counts.select(
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.lit(points - 1)),
                lambda i: F.struct(
                    i.alias("point"),
                    (F.col("c") * F.exp(-F.pow((F.lit(lo) + i * F.lit(step) - F.col("v")) / F.lit(h), 2) / 2)).alias(
                        "k"
                    ),
                ),
            )
        ).alias("e")
    ).select("e.point", "e.k")
    dens = contrib.groupBy("point").agg((F.sum("k") * F.lit(norm)).alias("density"))
    scale = n * (hi - lo) / hist_bins
    return (
        grid.join(dens, "point", "left")
        .select(
            "point",
            "x",
            F.coalesce(F.col("density"), F.lit(0.0)).alias("density"),
            (F.coalesce(F.col("density"), F.lit(0.0)) * F.lit(scale)).alias("scaled"),
        )
    )


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate, NULL for a constant column (no division error)."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
