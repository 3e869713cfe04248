"""Ability and difficulty are the optimum of the stated loss, and undo the choice of words."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retention_analytics.operators import ability

TRACES = "user_id string, lexeme_id string, session_seen long, session_correct long"


def _optimum(rows):
    """All weights at once by Newton's method with dense matrices; b first."""
    u, users = pd.factorize(rows["user_id"])
    i, words = pd.factorize(rows["lexeme_id"])
    x = np.zeros((len(rows), 1 + len(users) + len(words)))
    x[:, 0] = 1
    x[np.arange(len(rows)), 1 + u] = 1
    x[np.arange(len(rows)), 1 + len(users) + i] = -1
    n, right = rows["session_seen"].to_numpy(float), rows["session_correct"].to_numpy(float)
    ridge = np.r_[0.0, np.ones(x.shape[1] - 1)]
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve(
            (x * (n * p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (n * p - right) + ridge * w
        )
        w -= step
    out = {("learner", name): w[0] + w[1 + k] for k, name in enumerate(users)}
    out |= {("lexeme", name): w[0] - w[1 + len(users) + k] for k, name in enumerate(words)}
    return {k: 1 / (1 + np.exp(-v)) for k, v in out.items()}


def _answers(spark, rng, learners, words, rows, hot_share):
    """Simulated answers; one learner gives a large share, and weak learners get their own words."""
    skill, difficulty = rng.normal(size=learners), rng.normal(size=words)
    data = []
    for _ in range(rows):
        u = 0 if rng.random() < hot_share else int(rng.integers(learners))
        i = int(rng.integers(words // 2)) + (words // 2 if skill[u] < 0 else 0)
        if rng.random() < 0.1:
            i = int(rng.integers(words))
        n = int(rng.integers(1, 6))
        data.append((f"u{u}", f"w{i}", n, int(rng.binomial(n, 1 / (1 + np.exp(difficulty[i] - skill[u] - 0.5))))))
    data += [("u1", "w1", 3, None), ("u2", "w2", None, 1)]
    return spark.createDataFrame(data, TRACES), skill, difficulty


@pytest.mark.parametrize("seed,hot_share", [(1, 0.0), (2, 0.4)])
def test_equals_dense_newton(spark, seed, hot_share):
    traces, _, _ = _answers(spark, np.random.default_rng(seed), 30, 20, 400, hot_share)
    got = {(r["kind"], r["id"]): r for r in ability.ability_and_difficulty(traces).collect()}
    rows = traces.where("session_seen is not null and session_correct is not null").toPandas()
    want = _optimum(rows)
    assert set(got) == set(want)
    for key, value in want.items():
        assert got[key]["adjusted_accuracy"] == pytest.approx(value, abs=1e-6)
    counted = rows.groupby("user_id")[["session_seen", "session_correct"]].sum()
    for name, row in counted.iterrows():
        assert got["learner", name]["n_answers"] == row["session_seen"]
        assert got["learner", name]["accuracy"] == pytest.approx(row["session_correct"] / row["session_seen"])


def test_recovers_simulated_difficulty(spark):
    """The adjusted order of words is nearer to the true one than that of plain means."""
    traces, _, difficulty = _answers(spark, np.random.default_rng(8), 200, 40, 6000, 0.0)
    rows = [r for r in ability.ability_and_difficulty(traces, 0.01).collect() if r["kind"] == "lexeme"]
    true = np.array([difficulty[int(r["id"][1:])] for r in rows])
    adjusted = -np.corrcoef(true, [r["adjusted_accuracy"] for r in rows])[0, 1]
    plain = -np.corrcoef(true, [r["accuracy"] for r in rows])[0, 1]
    assert adjusted > 0.95 and adjusted > plain


@pytest.mark.parametrize("right", [0, 2])
def test_one_outcome_only(spark, right):
    traces = spark.createDataFrame([("u", "w", 2, right), ("v", "w", 2, right)], TRACES)
    assert ability.ability_and_difficulty(traces).count() == 0


def test_steps_leave_the_answers_in_place(spark):
    """However small the tables that Spark would broadcast by itself, a step doesn't shuffle the answers."""
    rows = [(f"u{i % 7}", f"w{i}", 3, i % 4) for i in range(60)]
    answers = spark.createDataFrame(rows, "user_id string, lexeme_id string, n long, right long")
    words = answers.select("lexeme_id", F.lit(0.5).alias("e"))
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        placed = ability._by_learner(ability._learners(answers), words)
        assert "hashpartitioning" not in placed._jdf.queryExecution().toString()
        got = [tuple(r) for r in placed.select("user_id", "lexeme_id", "n", "right").collect()]
    finally:
        spark.conf.set(name, before)
    assert sorted(got) == sorted(rows)
    assert sum(a[0] != b[0] for a, b in zip(got, got[1:])) == 6
