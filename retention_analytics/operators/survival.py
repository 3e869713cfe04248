"""Kaplan-Meier retention curves, confidence bands, medians and retention segments.

A retention record is one practice row with the hours since the learner's
previous row (``duration``) and whether recall then fell below one half
(``event``).  Curves are built from counts per distinct duration; the at-risk
counts and the running product are distributed running totals
(:func:`retention_analytics.operators.ordered.prefix_sums`), never an
unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention_analytics.operators.ordered import prefix_sums
from retention_analytics.operators.stats import exact_quantiles

Z95 = 1.959964
HALF = 0.5 + 1e-12


def survival_frame(features: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Retention records: every row with a previous row, zero gaps included."""
    return features.where(F.col("time_diff_hours").isNotNull()).select(
        "trace_id",
        F.col("time_diff_hours").alias("duration"),
        F.col("forgotten").cast("int").alias("event"),
        *extra,
    )


def kaplan_meier(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Product-limit survival curve of single records (duration, event), per group of ``keys``."""
    keys = list(keys)
    counts = records.groupBy(*keys, F.col("duration").cast("double").alias("time")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("event").alias("d")
    )
    return kaplan_meier_of_counts(counts, keys)


def kaplan_meier_of_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Product-limit survival curve per group of ``keys``, from ``n`` records and ``d`` events at each ``time``.

    One row per distinct duration t of the group, plus t = 0 when absent:
    at_risk counts rows with duration >= t, events and censored the rows at t,
    survival the running product of (1 - events / at_risk).  ``var_sum`` is
    the running sum of d / (n (n - d)) used by the confidence band.
    """
    keys = list(keys)
    per_time = counts.select(*keys, "time", F.col("n").alias("_n"), F.col("d").alias("_d"))
    origin = counts.select(*keys).distinct().select(
        *keys, F.lit(0.0).alias("time"), F.lit(0).cast("bigint").alias("_n"), F.lit(0).cast("bigint").alias("_d")
    )
    per_time = per_time.unionByName(origin).groupBy(*keys, "time").agg(
        F.sum("_n").alias("_n"), F.sum("_d").alias("_d")
    )
    at_risk = prefix_sums(per_time, keys, ["time"], {"at_risk": F.col("_n")}, descending=True)
    at_risk_n = F.col("at_risk").cast("double")  # its square exceeds a bigint
    factor = 1.0 - F.col("_d") / F.col("at_risk")
    steps = at_risk.select(
        "*",
        F.when(factor > 0, F.log(factor)).otherwise(F.lit(0.0)).alias("_log"),
        F.when(factor <= 0, 1).otherwise(0).alias("_zero"),
        F.try_divide(F.col("_d").cast("double"), at_risk_n * (at_risk_n - F.col("_d"))).alias("_g"),
    )
    curve = prefix_sums(
        steps,
        keys,
        ["time"],
        {"_logsum": F.col("_log"), "_zeros": F.col("_zero"), "var_sum": F.col("_g")},
    )
    return curve.select(
        *keys,
        "time",
        F.col("at_risk").cast("bigint"),
        F.col("_d").cast("bigint").alias("events"),
        (F.col("_n") - F.col("_d")).cast("bigint").alias("censored"),
        F.when(F.col("_zeros") > 0, F.lit(0.0)).otherwise(F.exp("_logsum")).alias("survival"),
        "var_sum",
    )


def confidence_band(curve: DataFrame, z: float = Z95) -> DataFrame:
    """Pointwise log-log confidence band; where survival is 0 or 1 both bounds equal it."""
    s = F.col("survival")
    spread = F.lit(z) * F.sqrt(F.col("var_sum")) / F.log(s)
    inside = (s > 0) & (s < 1)
    return curve.select(
        *[c for c in curve.columns if c not in ("at_risk", "events", "censored", "survival", "var_sum")],
        "survival",
        F.when(inside, F.pow(s, F.exp(-spread))).otherwise(s).alias("lower"),
        F.when(inside, F.pow(s, F.exp(spread))).otherwise(s).alias("upper"),
    )


def median_survival(curve: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """First time with survival <= 0.5 (an exact half counts), NULL if never."""
    return curve.groupBy(*keys).agg(
        F.min(F.when(F.col("survival") <= HALF, F.col("time"))).alias("median_hours")
    )


def km_median_summary(records: DataFrame, curve: DataFrame) -> DataFrame:
    """Median retention time with the record and event counts: one row."""
    counts = records.agg(F.count(F.lit(1)).alias("n_rows"), F.sum("event").alias("n_events"))
    median = curve.agg(F.min(F.when(F.col("survival") <= HALF, F.col("time"))).alias("median_hours"))
    both = median.withColumn("_one", F.lit(1)).join(
        F.broadcast(counts.withColumn("_one", F.lit(1))), "_one"
    )
    return both.select(
        "median_hours",
        F.col("n_rows").cast("bigint"),
        F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events"),
    )


def kaplan_meier_by(records: DataFrame, key: str) -> DataFrame:
    """Curve and median per value of ``key`` (NULL key left out)."""
    rows = records.where(F.col(key).isNotNull())
    curve = kaplan_meier(rows, [key])
    med = median_survival(curve, [key])
    return curve.join(med, key).select(
        key, "time", "at_risk", "events", "censored", "survival", "median_hours"
    )


def retention_segments(records: DataFrame) -> DataFrame:
    """Fast, medium and slow forgetters by each learner's own median retention time.

    Cut-offs are the 1/3 and 2/3 quantiles of the non-NULL medians; a learner
    whose curve never reaches one half is slow.
    """
    curve = kaplan_meier(records, ["user_id"])
    med = median_survival(curve, ["user_id"])
    sizes = records.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    cuts = exact_quantiles(med, [], "median_hours", [1.0 / 3.0, 2.0 / 3.0], ["c1", "c2"])
    per_user = med.join(sizes, "user_id").withColumn("_one", F.lit(1))
    # At most one row of cut-offs; a constant key attaches it to every learner.
    with_cuts = per_user.join(F.broadcast(cuts.withColumn("_one", F.lit(1))), "_one", "left")
    m = F.col("median_hours")
    segment = (
        F.when(m.isNull(), "slow")
        .when(m <= F.col("c1"), "fast")
        .when(m <= F.col("c2"), "medium")
        .otherwise("slow")
    )
    return with_cuts.select("user_id", "median_hours", F.col("n_rows").cast("bigint"), segment.alias("segment"))


def retention_report(records: DataFrame, segments: DataFrame, traces: DataFrame, hours: Sequence[int] = (6, 12, 24, 48)) -> DataFrame:
    """Learners, mean recall, median retention time and retained shares, for all learners and each segment.

    ``records`` has user_id beside duration and event; ``segments`` user_id and segment.
    """
    own = segments.select("user_id", "segment")

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.withColumn("segment", F.lit("all")).unionByName(rows.join(own, "user_id"))

    practice = traces.select("user_id", "p_recall").where("user_id is not null")
    learners = practice.groupBy("user_id").agg(F.sum("p_recall").alias("_sum"), F.count("p_recall").alias("_n"))
    heads = grouped(learners).groupBy("segment").agg(
        F.count("*").alias("n_learners"), F.try_divide(F.sum("_sum"), F.sum("_n")).alias("mean_recall")
    )
    times = grouped(records.select("user_id", "duration", "event"))
    curve = kaplan_meier(times, ["segment"])
    retained = [
        F.max_by("survival", F.when(F.col("time") <= h, F.col("time"))).alias(f"retained_{h}h") for h in hours
    ]
    median = F.min(F.when(F.col("survival") <= HALF, F.col("time"))).alias("median_hours")
    return heads.join(curve.groupBy("segment").agg(median, *retained), "segment", "left")
