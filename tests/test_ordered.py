"""Ordered operators with one learner spread over several partitions."""

import pytest
from pyspark.sql import functions as F

from retention_analytics.operators.features import language_dummies, language_levels
from retention_analytics.operators.ordered import prefix_sums, sequence_context, trailing_mean
from retention_analytics.operators.sampling import sample_n


@pytest.fixture(scope="module")
def steps(spark):
    """Learner a has 400 steps worth their number, learner b two."""
    a = spark.range(1, 401).select(F.lit("a").alias("user"), F.col("id").alias("step"))
    b = spark.range(1, 3).select(F.lit("b").alias("user"), F.col("id").alias("step"))
    return a.union(b).withColumn("value", F.col("step").cast("double")).repartition(7)


def test_running_totals(steps):
    rows = prefix_sums(steps, ["user"], ["step"], {"total": F.col("step")}).collect()
    assert len(rows) == 402
    assert all(r.total == r.step * (r.step + 1) // 2 for r in rows)
    below = prefix_sums(steps, ["user"], ["step"], {"total": F.lit(1)}, descending=True, include_current=False)
    last = {"a": 400, "b": 2}
    assert all(r.total == last[r.user] - r.step for r in below.collect())


def test_previous_row_and_position(steps):
    rows = sequence_context(steps, ["user"], ["step"], ["value"], position="at").collect()
    assert all(r["at"] == r.step and r.prev_value == (r.value - 1 or None) for r in rows)


def test_trailing_mean(steps):
    rows = trailing_mean(steps, ["user"], ["step"], "value", 5, "mean").collect()
    assert all(r["mean"] == pytest.approx((max(1, r.step - 4) + r.step) / 2) for r in rows)


def test_sample_is_exact_and_does_not_depend_on_partitions(steps):
    rows = steps.where("user = 'a'")
    first = {r.step for r in sample_n(rows, 37, key="step").collect()}
    assert len(first) == 37
    assert first == {r.step for r in sample_n(rows.repartition(3), 37, key="step").collect()}


def test_more_than_a_thousand_languages(spark):
    traces = spark.range(1200).select(F.col("id").alias("trace_id"), F.format_string("l%04d", "id").alias("learning_language"))
    levels = language_levels(traces)
    rows = language_dummies(traces, levels)
    assert len(levels) == 1200
    assert rows.count() == 1200 * 1199
    assert rows.where("value = 1 and column_name = concat('lang_l', lpad(trace_id, 4, '0'))").count() == 1199
