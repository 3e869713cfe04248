"""Sets of words forgotten together equal those found by listing every subset."""

import os
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from compare import curated_pandas
from retention_analytics.operators import confusion
from retention_analytics.plans import difficulty


def _every_subset(traces, min_sessions, min_share):
    forgotten, practised, total = Counter(), Counter(), 0
    sessions = []
    for _, rows in traces.groupby(["user_id", "timestamp"]):
        total += 1
        lost = sorted(set(rows["lexeme_id"][rows["p_recall"] < 0.5]))
        sessions.append(set(rows["lexeme_id"]))
        for size in range(2, len(lost) + 1):
            forgotten.update(combinations(lost, size))
    kept = {s: n for s, n in forgotten.items() if n >= min_sessions and n >= min_share * total}
    for s in kept:
        practised[s] = sum(words.issuperset(s) for words in sessions)
    return {s: (n, practised[s]) for s, n in kept.items()}


def _found(frame):
    rows = frame.collect()
    got = {tuple(r["lexeme_ids"]): (r["n_forgotten"], r["n_practised"]) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = _found(difficulty.words_forgotten_together(spark, tables))
    assert got == _every_subset(curated_pandas(spark, tables), 3, 1e-4)


@pytest.mark.parametrize("min_sessions,min_share", [(3, 0.0), (1, 0.06), (1000, 0.0)])
def test_dense_sessions(spark, min_sessions, min_share):
    rng = np.random.default_rng(11)
    rows = [
        (f"u{s % 4}", s, f"w{w}", None if rng.random() < 0.1 else float(rng.random()))
        for s in range(60)
        for w in rng.integers(0, 7, size=5)
    ]
    traces = spark.createDataFrame(rows, "user_id string, timestamp long, lexeme_id string, p_recall double")
    got = _found(confusion.forgotten_together(traces, min_sessions, min_share))
    assert got == _every_subset(traces.toPandas(), min_sessions, min_share)
    assert bool(got) == (min_sessions < 1000)


def test_sessions_are_never_sent_whole_to_every_task(spark):
    sessions = spark.createDataFrame([(["a", "b", "c"],), (["a", "b"],)], "practised array<string>")
    sets = spark.createDataFrame([(["a", "b"],)], "lexeme_ids array<string>")
    counts = confusion._practised_together(sessions, sets)
    assert [tuple(r) for r in counts.collect()] == [(["a", "b"], 2)]
    plan = counts._jdf.queryExecution().sparkPlan().toString()
    assert "array_except" in next(line for line in plan.splitlines() if "SortMergeJoin" in line)
