"""Profiles of any range of days from small daily summaries.

A day's summary holds counts, extremes and two kinds of mergeable sketches:
KLL sketches answer quantiles, HyperLogLog sketches distinct learners.  A range
merges the summaries of its days, so its cost depends on the number of days and
not on the rows behind them.  Several summaries of one day merge like those of
several days: late rows can be summarized alone and appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention_analytics.operators.ingest import event_day

PROFILED = ["p_recall", "delta", "history_seen", "history_correct", "session_seen", "session_correct"]

# A KLL sketch of this size is off by about 0.3 % of the rows in rank, and
# 2 ** LEARNER_BITS registers are off by about 0.8 % of the learners.
QUANTILE_SKETCH_SIZE = 1000
LEARNER_BITS = 14


def daily_summaries(traces: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per UTC day with at least one trace.

    ``learners`` is a sketch of the distinct learners; ``columns`` holds, for
    each column, the number of values, the extremes and a quantile sketch.
    """
    columns = columns or PROFILED
    aggs = [F.hll_sketch_agg("user_id", LEARNER_BITS).alias("learners")]
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n_{c}"),
            F.min(x).alias(f"min_{c}"),
            F.max(x).alias(f"max_{c}"),
            F.kll_sketch_agg_double(x, QUANTILE_SKETCH_SIZE).alias(f"sketch_{c}"),
        ]
    wide = traces.groupBy(event_day("timestamp").alias("day")).agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n_{c}").alias("n"),
            F.col(f"min_{c}").alias("min"),
            F.col(f"max_{c}").alias("max"),
            F.col(f"sketch_{c}").alias("sketch"),
        )
        for c in columns
    ]
    return wide.select("day", "learners", F.array(*entries).alias("columns"))


def range_profiles(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Profile every range of ``ranges`` (first_day, last_day), both days included.

    One row per range and column: number of values, extremes, approximate
    quartiles and approximate number of distinct learners.  Quartiles and
    extremes are NULL without values; a range without a summary has no row.
    """
    keys = ["first_day", "last_day"]
    days = ranges.select(*keys).distinct().withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    parts = summaries.join(days, "day")
    learners = parts.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg("learners")).alias("approx_learners"))
    merged = (
        parts.select(*keys, F.inline("columns"))
        .groupBy(*keys, "column_name")
        .agg(
            F.sum("n").alias("n_present"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("sketch"))).alias("_sketch"),
        )
    )
    quartiles = [
        F.when(F.col("n_present") > 0, F.kll_sketch_get_quantile_double("_sketch", F.lit(p))).alias(name)
        for name, p in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75)]
    ]
    return merged.select(*keys, "column_name", "n_present", "min", *quartiles, "max").join(learners, keys)


def trailing_ranges(summaries: DataFrame, days: int) -> DataFrame:
    """For each summarized day, the range of ``days`` days that ends on it."""
    return summaries.select(F.date_sub("day", days - 1).alias("first_day"), F.col("day").alias("last_day")).distinct()
