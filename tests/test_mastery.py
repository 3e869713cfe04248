"""Word mastery against a forward-backward pass written out row by row."""

import numpy as np
import pytest

from retention_analytics.operators.mastery import Chances, MasteryModel

TRACES = "user_id string, lexeme_id string, timestamp long, trace_id long, p_recall double"


def _chain(good, c):
    """Forward-backward over one chain: expected cases, log-likelihood and the last state."""
    move = np.array([[1 - c.learn, c.learn], [c.forget, 1 - c.forget]])
    seen = [np.array([c.guess, 1 - c.slip]) if g else np.array([1 - c.guess, c.slip]) for g in good]
    forward = [np.array([1 - c.start, c.start]) * seen[0]]
    for s in seen[1:]:
        forward.append(forward[-1] @ move * s)
    backward = [np.ones(2)]
    for s in reversed(seen[1:]):
        backward.insert(0, move @ (s * backward[0]))
    total = forward[-1].sum()
    state = [f * b / total for f, b in zip(forward, backward)]
    moves = sum(
        (np.outer(forward[i - 1], seen[i] * backward[i]) * move / total for i in range(1, len(good))), np.zeros((2, 2))
    )
    right = sum((s for s, g in zip(state, good) if g), np.zeros(2))
    wrong = sum((s for s, g in zip(state, good) if not g), np.zeros(2))
    return np.r_[state[0], moves.ravel(), right, wrong, np.log(total)], state[-1][1]


def _fit(chains, rounds):
    c, likelihoods = Chances(), []
    for _ in range(rounds):
        n = sum(_chain(g, c)[0] for g in chains.values())
        likelihoods.append(n[-1])
        c = Chances(n[1] / (n[0] + n[1]), n[3] / (n[2] + n[3]), n[4] / (n[4] + n[5]), n[6] / (n[6] + n[8]), n[9] / (n[7] + n[9]))
    return c, likelihoods


@pytest.fixture
def chains():
    """Simulated chains of 1 to 12 rows, and one with a third of all rows."""
    rng = np.random.default_rng(5)
    out = {}
    for k in range(60):
        known, good = rng.random() < 0.4, []
        for _ in range(200 if k == 30 else rng.integers(1, 13)):
            good.append(bool(rng.random() < (0.85 if known else 0.25)))
            known = rng.random() < (0.95 if known else 0.3)
        out[f"u{k % 7}", f"w{k}"] = good
    return out


@pytest.mark.parametrize("partitions,longest", [(1, 1 << 18), (8, 1 << 18), (1, 50), (8, 16)])
def test_equals_row_by_row_fit(spark, chains, partitions, longest):
    rows = [(u, w, t // 2, t, 0.5 if g else 0.49) for (u, w), good in chains.items() for t, g in enumerate(good)]
    rows += [("u0", "w0", 0, 99, None), ("u9", "w0", 0, 1, None)]
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.execution.arrow.maxRecordsPerBatch": 20}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        model = MasteryModel(spark.createDataFrame(rows[::-1], TRACES), longest)
        assert bool(model.chains) == (partitions > 1 or longest < 200)
        steps = model.fit(4)
        got = {(r.user_id, r.lexeme_id): (r.n_rows, r.p_known) for r in model.known(steps[-1][0]).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want, likelihoods = _fit(chains, 4)
    assert np.allclose(steps[-1][0], want, atol=1e-10)
    assert np.allclose([s[1] for s in steps[:-1]], likelihoods)
    assert (np.diff([s[1] for s in steps]) >= 0).all()
    assert got.keys() == chains.keys()
    for key, good in chains.items():
        assert got[key] == (len(good), pytest.approx(_chain(good, want)[1], abs=1e-9))


def test_chances_without_cases_stay(spark):
    """Chains of one row say nothing of learning or forgetting; no rows say nothing at all."""
    one = MasteryModel(spark.createDataFrame([("u", "w", 1, 1, 1.0)], TRACES)).fit(2)
    assert one[-1][0][1:3] == Chances()[1:3]
    none = MasteryModel(spark.createDataFrame([], TRACES))
    assert none.fit(1)[-1] == (Chances(), 0.0)
    assert none.known(Chances()).count() == 0
