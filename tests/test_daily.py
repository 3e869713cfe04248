"""Any range of days is profiled from daily summaries within the stated errors."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import curated_pandas
from retention_analytics.operators import daily
from retention_analytics.plans import context, distributions


def _check(row, values, n_learners):
    values = np.sort(values.dropna().astype(float).to_numpy())
    n = len(values)
    assert row["n_present"] == n
    assert abs(row["approx_learners"] - n_learners) <= max(1, 0.05 * n_learners)
    if n == 0:
        assert all(row[c] is None for c in ("min", "q25", "q50", "q75", "max"))
        return
    assert (row["min"], row["max"]) == (values[0], values[-1])
    for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
        lowest, highest = np.searchsorted(values, row[name]) + 1, np.searchsorted(values, row[name], "right")
        assert lowest <= highest, "not a value of the range"
        assert lowest - 0.01 * n - 1 <= p * n <= highest + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_trailing_week(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = distributions.date_range_profile(spark, tables).collect()
    traces = curated_pandas(spark, tables)
    day = traces["timestamp"] // 86400
    assert {(r["last_day"] - pd.Timestamp(0).date()).days for r in got} == set(day)
    assert len(got) == day.nunique() * len(daily.PROFILED)
    for row in got:
        last = (row["last_day"] - pd.Timestamp(0).date()).days
        week = traces[(day > last - 7) & (day <= last)]
        _check(row, week[row["column_name"]], week["user_id"].nunique())


def test_late_rows_are_appended(spark, data_root):
    """Summaries of two parts of the log answer like those of the whole, for any range."""
    traces = context.curated_traces(spark, os.path.join(data_root, "sf0.001"))
    late = F.col("trace_id") % 5 == 0
    parts = daily.daily_summaries(traces.where(~late)).unionByName(daily.daily_summaries(traces.where(late)))
    ranges = spark.sql("SELECT date'2026-02-03' AS first_day, date'2026-02-14' AS last_day")
    pdf = traces.toPandas()
    day = pd.to_datetime(pdf["timestamp"], unit="s").dt.date
    inside = pdf[(day >= pd.Timestamp("2026-02-03").date()) & (day <= pd.Timestamp("2026-02-14").date())]
    rows = daily.range_profiles(parts, ranges).collect()
    assert {r["column_name"] for r in rows} == set(daily.PROFILED)
    for row in rows:
        _check(row, inside[row["column_name"]], inside["user_id"].nunique())


def test_column_without_values(spark):
    traces = spark.createDataFrame([("u", 10, None)], "user_id string, timestamp long, p_recall double")
    summaries = daily.daily_summaries(traces, ["p_recall"])
    row = daily.range_profiles(summaries, daily.trailing_ranges(summaries, 7)).first()
    _check(row, pd.Series([None]), 1)
