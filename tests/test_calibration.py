"""Calibrated recall against the formula for isotonic regression, evaluated over all spans of scores."""

import numpy as np
import pytest

from retention_analytics.operators.calibration import calibrated, scored_recall


def _isotonic(n, total):
    """At each score the largest, over starts up to it, of the least mean to an end from it on."""
    n, total = np.append(0, np.cumsum(n)), np.append(0, np.cumsum(total))
    size = len(n) - 1
    mean = np.array([[(total[b + 1] - total[a]) / (n[b + 1] - n[a]) if b >= a else np.inf for b in range(size)] for a in range(size)])
    return [max(mean[a, i:].min() for a in range(i + 1)) for i in range(size)]


@pytest.mark.parametrize("shape", ["noisy", "rising", "falling", "flat"])
def test_equals_formula(spark, shape):
    rng = np.random.default_rng(2)
    rows = []
    for model, size in (("a", 90), ("b", 7), ("c", 1)):
        x = np.linspace(0, 1, size)
        y = {"noisy": x + rng.normal(0, 0.3, size), "rising": x, "falling": 1 - x, "flat": 0 * x + 0.5}[shape]
        n = rng.integers(1, 9, size)
        rows += [(model, float(s), int(k), float(k * m)) for s, k, m in zip(x, n, y)]
    frame = spark.createDataFrame(rows, "model_version string, p_recall_hat double, n long, total double")
    got = calibrated(frame).toPandas().sort_values(["model_version", "p_recall_hat"])
    assert len(got) == len(rows)
    for model, own in got.groupby("model_version"):
        want = [(n, t) for m, _, n, t in rows if m == model]
        n, total = np.array(want).T
        assert np.allclose(own["mean_recall"], total / n)
        assert np.allclose(own["calibrated_recall"], _isotonic(n, total))


def test_rows_without_score_or_recall_are_left_out(spark):
    traces = spark.createDataFrame([(1, 0.5), (2, 1.0), (3, None), (4, 0.0), (5, 1.0)], "trace_id long, p_recall double")
    scores = [(1, "m", 0.3), (2, "m", 0.3), (3, "m", 0.3), (4, "m", float("nan")), (9, "m", 0.1), (5, "k", 0.2)]
    latest = spark.createDataFrame(scores, "trace_id long, model_version string, p_recall_hat double")
    got = {tuple(r) for r in calibrated(scored_recall(traces, latest)).collect()}
    assert got == {("m", 0.3, 2, 0.75, 0.75), ("k", 0.2, 1, 1.0, 1.0)}
    assert calibrated(scored_recall(traces.limit(0), latest)).count() == 0
