"""Survival curves and forgetting rates against values worked out by hand."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retention_analytics.operators import forgetting, survival


def test_curve_of_billions_of_records(spark):
    counts = spark.createDataFrame(
        [(1.0, 1_000_000_000, 1_000_000_000), (2.0, 2_000_000_000, 1_500_000_000), (3.0, 1_000_000_000, 0)],
        "time double, n bigint, d bigint",
    )
    curve = survival.kaplan_meier_of_counts(counts)
    rows = {r.time: r for r in curve.collect()}
    assert [rows[t].at_risk for t in (0.0, 1.0, 2.0, 3.0)] == [4 * 10**9, 4 * 10**9, 3 * 10**9, 10**9]
    assert [rows[t].survival for t in (0.0, 1.0, 2.0, 3.0)] == pytest.approx([1, 0.75, 0.375, 0.375])
    band = {r.time: r for r in survival.confidence_band(curve).collect()}
    variance = 1 / (4e9 * 3) + 1.5 / (3e9 * 1.5)
    spread = survival.Z95 * math.sqrt(variance) / math.log(0.375)
    assert band[2.0].lower == pytest.approx(0.375 ** math.exp(-spread), abs=1e-12)


def test_report_per_segment(spark):
    # Made-up retention records of three learners.
    records = spark.createDataFrame(
        [("a", 4.0, 1), ("a", 8.0, 0), ("b", 10.0, 1), ("b", 30.0, 0)], "user_id string, duration double, event int"
    )
    segments = spark.createDataFrame([("a", "fast"), ("b", "slow")], "user_id string, segment string")
    traces = spark.createDataFrame(
        [("a", 0.0), ("a", 1.0), ("b", 1.0), ("c", None), ("c", 0.0)], "user_id string, p_recall double"
    )
    got = {r.segment: r for r in survival.retention_report(records, segments, traces).collect()}
    assert {k: r.n_learners for k, r in got.items()} == {"all": 3, "fast": 1, "slow": 1}
    assert (got["all"].mean_recall, got["fast"].mean_recall) == (0.5, 0.5)
    assert (got["fast"].median_hours, got["slow"].median_hours, got["all"].median_hours) == (4.0, 10.0, 10.0)
    shares = [got["all"][f"retained_{h}h"] for h in (6, 12, 24, 48)]
    assert shares == pytest.approx([0.75, 0.375, 0.375, 0.375])


def test_half_life(spark):
    rows = [("even", 6.0, 0.5)] * 3 + [("kept", 6.0, 1.0), ("lost", 6.0, 0.0), ("mixed", 10.0, 0.25), ("mixed", 10.0, 0.75)]
    rows += [("double", 12.0, 0.3), ("double", 4.0, 0.9), ("single", 6.0, 0.3), ("single", 2.0, 0.9), ("none", 0.0, 0.3)]
    features = spark.createDataFrame(rows, "user_id string, time_diff_hours double, p_recall double")
    got = {r.user_id: r.half_life_hours for r in forgetting.user_half_life(features).collect()}
    assert got["even"] == pytest.approx(6)
    assert got["mixed"] == pytest.approx(10)
    assert got["double"] == pytest.approx(2 * got["single"])
    assert (got["kept"], got["lost"], "none" in got) == (None, 0.0, False)


def test_forgetting_rate(spark):
    rows = spark.range(120).select(
        F.col("id").alias("trace_id"),
        (F.col("id") % 10 + 1).cast("double").alias("time_diff_hours"),
        F.log1p((F.col("id") % 10 + 1).cast("double")).alias("log_time_gap"),
    )
    rows = rows.withColumn("p_recall", F.when(F.col("trace_id") < 60, 0.5).otherwise(1 - F.col("log_time_gap") / 4))
    lexeme = F.when(F.col("trace_id") < 60, "level").otherwise("falling")
    got = forgetting.lexeme_forgetting_rate(rows, rows.select("trace_id", lexeme.alias("lexeme_id"))).collect()
    assert [(r.position, r.lexeme_id, r.slope, r.n_rows) for r in sorted(got)] == [
        (1, "falling", -0.25, 60),
        (2, "level", 0.0, 60),
    ]


def test_half_life_of_learners_in_several_partitions(spark):
    """One learner has most gaps, so several partitions solve for it together; others have only one kind of recall."""
    rng = np.random.default_rng(6)
    rows = [("busy", float(g), float(rng.random() < 2 ** (-g / 50))) for g in rng.uniform(0.1, 300, 900)]
    rows += [(f"u{i % 9}", float(g), float(rng.random() < 2 ** (-g / 20))) for i, g in enumerate(rng.uniform(0.1, 90, 200))]
    rows += [("x-all", float(g), 1.0) for g in range(1, 400)] + [("x-none", float(g), 0.0) for g in range(1, 400)]
    features = spark.createDataFrame(rows, "user_id string, time_diff_hours double, p_recall double")
    got = {r.user_id: r for r in forgetting.user_half_life(features).collect()}
    want = pd.DataFrame(rows, columns=["user_id", "time_diff_hours", "recalled"])
    want["forgotten"] = 1 - want["recalled"]
    assert got.keys() == set(want["user_id"])
    for user, own in want.groupby("user_id"):
        assert got[user].n_rows == len(own)
        life = forgetting.half_life(own)
        assert got[user].half_life_hours == (life if not life else pytest.approx(life, rel=1e-10))
    assert got["x-all"].half_life_hours is None and got["x-none"].half_life_hours == 0
