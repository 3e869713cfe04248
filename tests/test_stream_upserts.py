"""Streamed tables over a few made-up rows, with a restart between deliveries."""

import datetime as dt
import tempfile

import pytest

from retention_analytics.sources.tables import PRACTICE_TRACES_SCHEMA, RECALL_PREDICTIONS_SCHEMA
from retention_analytics.streaming import difficulty, predictions

T0 = dt.datetime(2026, 2, 3, 10, 0, 0)


@pytest.fixture
def folders():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return f"{scratch}/src", f"{scratch}/table", f"{scratch}/checkpoint"


def practice(trace_id, recall, minutes, logged_after=0, lexeme="x1"):
    """A practice row ``minutes`` after T0, logged ``logged_after`` minutes later."""
    at = T0 + dt.timedelta(minutes=minutes)
    seconds = int(at.replace(tzinfo=dt.timezone.utc).timestamp())
    logged = at + dt.timedelta(minutes=logged_after)
    return (trace_id, recall, seconds, 60, "u:a1", "fr", "en", lexeme, "chat/chat<n>", 3, 2, 2, 1, logged)


def test_an_older_score_never_replaces_a_newer_one(spark, folders):
    later = T0 + dt.timedelta(hours=1)
    deliveries = [
        [(1, "m", 0.5, later), (2, "m", 0.1, T0), (3, "m", None, T0)],
        [(1, "m", 0.9, T0), (1, "n", 0.3, T0), (2, "m", 0.2, T0), (2, "m", None, later)],
    ]
    for n, rows in enumerate(deliveries):
        spark.createDataFrame(rows, RECALL_PREDICTIONS_SCHEMA).write.parquet(f"{folders[0]}/{n}")
        predictions.drain_predictions(spark, *folders)
    got = sorted(tuple(r) for r in predictions.current_predictions(spark, folders[1]).collect())
    assert got == [(1, "m", 0.5, later), (1, "n", 0.3, T0), (2, "m", 0.2, T0)]


def test_difficulty_counts_copies_once_and_keeps_unchanged_items(spark, folders):
    first = [practice(1, 0.5, 0), practice(2, 1.0, 1), practice(3, None, 2, lexeme="x2")]
    for n, rows in enumerate([first, [first[1], practice(4, 0.0, 3)]]):
        spark.createDataFrame(rows, PRACTICE_TRACES_SCHEMA).write.parquet(f"{folders[0]}/{n}")
        difficulty.drain_lexeme_difficulty(spark, *folders)
    got = sorted(tuple(r) for r in difficulty.current_lexeme_difficulty(spark, folders[1], min_rows=1).collect())
    assert got == [("x1", 0.5, 3), ("x2", None, 1)]
