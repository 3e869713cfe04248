"""Review schedule and pre-session features against values found by other means."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention_analytics.operators import ordered, presession, schedule
from retention_analytics.storage import written

TRACES = (
    "trace_id long, user_id string, lexeme_id string, timestamp long, delta long, p_recall double, "
    "history_seen long, history_correct long, session_seen long, session_correct long"
)


def _log_loss_optimum(x, y, penalty):
    """Weights by plain gradient descent with the intercept first, unpenalized."""
    x = np.c_[np.ones(len(x)), x]
    ridge = np.r_[0.0, np.full(x.shape[1] - 1, penalty)]
    w = np.zeros(x.shape[1])
    rate = 1.0 / (np.linalg.eigvalsh(x.T @ x).max() / 4 + penalty)
    for _ in range(200_000):
        slope = x.T @ (1 / (1 + np.exp(-x @ w)) - y) + ridge * w
        if np.abs(slope).max() < 1e-10:
            break
        w -= rate * slope
    return w


def _brute_force(sessions, scores):
    """For each session, the newest score of the same key from before it."""
    out = {}
    for trace, key, at in sessions:
        earlier = [(made, score) for k, made, score in scores if k == key and made < at]
        out[trace] = max(earlier)[1] if earlier else None
    return out


@pytest.mark.parametrize("pieces", [1, 7])
def test_last_known_with_a_hot_key(spark, pieces):
    rng = np.random.default_rng(pieces)
    keys = ["hot" if rng.random() < 0.6 else f"k{rng.integers(4)}" for _ in range(400)]
    rows = [(i, k, int(rng.integers(100)), float(i) if rng.random() < 0.2 else None) for i, k in enumerate(keys)]
    frame = spark.createDataFrame(rows, "id long, key string, at long, value double")
    got = ordered.last_known(frame, ["key"], ["at", "id"], "value", "known", num_chunks=pieces)
    known = {r["id"]: r["known"] for r in got.collect()}
    for i, key, at, _ in rows:
        upto = [(a, j, v) for j, k, a, v in rows if k == key and v is not None and (a, j) <= (at, i)]
        assert known[i] == (max(upto)[2] if upto else None)


def test_last_known_over_small_batches_shuffles_rows_once(spark):
    """Values go on over batches and chunks; distinct keys don't make the rows move again."""
    rows = [(i, f"k{i // 90}" if i < 270 else f"k{i}", f"v{i}" if i % 50 == 7 else None) for i in range(600)]
    frame = spark.createDataFrame(rows, "id long, key string, value string")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "7")
    try:
        got = ordered.last_known(frame, ["key"], ["id"], "value", "known", num_chunks=9, wanted=F.col("id") % 2 == 0)
        known = {r["id"]: r["known"] for r in got.collect()}
    finally:
        spark.conf.set(batch, before)
    want, last = {}, {}
    for i, key, value in rows:
        last[key] = value or last.get(key)
        want[i] = last[key]
    assert known == {i: v for i, v in want.items() if i % 2 == 0}
    assert "hashpartitioning" not in got._jdf.queryExecution().toString()


def test_last_known_writes_only_what_is_asked_for(spark, monkeypatch):
    """Keys that aren't returned are written at the edges of chunks only, where values cross over."""
    tables = []
    monkeypatch.setattr(ordered, "written", lambda frame, name: tables.append(written(frame, name)) or tables[-1])
    rows = [(i, f"k{i // 40:02d}", float(i) if i % 20 == 3 else None) for i in range(800)]
    frame = spark.createDataFrame(rows, "id long, key string, number double")
    value = F.when(F.col("number").isNotNull(), F.struct("number", "id"))
    got = ordered.last_known(frame, ["key"], ["id"], value, "known", num_chunks=5, columns=["id"])
    assert got.columns == ["id", "known"]
    assert {r["id"]: r["known"] and r["known"]["id"] for r in got.collect()} == {
        i: None if i % 40 < 3 else i - (i - 3) % 20 for i in range(800)
    }
    assert tables[0].where("_key is not null").count() <= 5 * 41


def test_last_practice_sorts_rows_after_they_are_dealt_out(spark):
    traces = spark.createDataFrame([(1, "u", "w", 1000, 10, 1.0, 1, 1, 1, 1)], TRACES)
    plan = schedule.latest_practice(traces)._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("partial_max_by") < plan.index("rangepartitioning")


def test_later_scores_do_not_leak(spark):
    """Scores made at or after a session, for it or for others, change nothing about it."""
    traces = spark.createDataFrame(
        [(i, "u", "w", 1000 * i, 10, 1.0, 1, 1, 1, i % 2) for i in range(1, 9)]
        + [(20 + i, "v", "w", 1000 * i, 10, 1.0, 1, 1, 1, 1) for i in range(3)],
        TRACES,
    )
    scores = [(1, 1500, 0.3), (1, 1500, 0.4), (2, 3000, 0.5), (3, 9000, 0.9), (21, 500, 0.7), (99, 10, 0.2)]
    predictions = spark.createDataFrame(
        [(t, "m", s, at) for t, at, s in scores] * 3 + [(2, "m", None, 3100), (2, "m", float("nan"), 3200)],
        "trace_id long, model_version string, p_recall_hat double, at long",
    ).selectExpr("trace_id", "model_version", "p_recall_hat", "timestamp'1970-01-01' + make_interval(0,0,0,0,0,0,at) as t")
    predictions = predictions.withColumn("scored_at", F.col("t").cast("timestamp_ntz")).drop("t")
    frame = presession.presession_frame(traces, predictions)
    got = {r["trace_id"]: r["prior_score"] for r in frame.collect()}
    sessions = [(r["trace_id"], r["user_id"], r["timestamp"]) for r in traces.collect()]
    assert got == _brute_force(sessions, [("v" if t > 20 else "u", at, s) for t, at, s in scores if t != 99])


def test_split_by_time(spark):
    rows = spark.createDataFrame([(i, i // 4) for i in range(23)], "trace_id long, timestamp long")
    split = {r["trace_id"]: r["split"] for r in presession.split_by_time(rows, 0.2).collect()}
    assert [i for i, s in sorted(split.items()) if s == "test"] == [18, 19, 20, 21, 22]
