"""The curated log takes one shuffle, and keeps one of many copies."""

import datetime as dt

from retention_analytics.operators import ingest
from retention_analytics.sources.tables import PRACTICE_TRACES_SCHEMA


def test_copies_are_dropped_in_the_shuffle_that_sorts_the_log(spark, monkeypatch):
    monkeypatch.setattr(ingest, "MASS_OF_COPIES", 50)
    t = dt.datetime(2026, 2, 3, 10, 21, 20)
    rows = [
        (i, float("nan") if i % 3 else 0.5, 1770114080 + i, 60, f"u{i % 4}", " FR ", "en", "x1", " chat ", 3, 2, 1, i % 5, t)
        for i in range(40)
    ]
    raw = spark.createDataFrame(rows * 2 + rows[:1] * 100, PRACTICE_TRACES_SCHEMA).repartition(3)
    got = ingest.validated_in_layout(raw)
    want = ingest.validate_traces(raw)
    assert sorted(map(repr, got.select(*want.columns).collect())) == sorted(map(repr, want.collect()))
    usual = ingest.validated_in_layout(raw.dropDuplicates().where("trace_id > 0").localCheckpoint())
    plan = usual._jdf.queryExecution().executedPlan().toString().split("AdaptiveSparkPlan")[-1]
    assert plan.count("Exchange") == 1
    below = plan.split("Exchange")[1]
    assert "Sort" not in below and "Aggregate" not in below
