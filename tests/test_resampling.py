"""The learner band against resamples that are written out and fitted one by one."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retention_analytics.operators.resampling import HOURS, draws, learner_band
from retention_analytics.operators.survival import confidence_band, kaplan_meier

RECORDS = "user_id string, duration double, event int"


def _curve(time, event, weight):
    """Kaplan-Meier survival at whole hours, time by time."""
    out, now = np.ones(HOURS + 1), 1.0
    for t in np.unique(time[weight > 0]):
        now *= 1 - (weight * event)[time == t].sum() / weight[time >= t].sum()
        if t <= HOURS:
            out[int(np.ceil(t)) :] = now
    return out


def _records(rng, rows, learners, hot):
    """Simulated records; a third of the rows has one time, and one learner gives the share ``hot``."""
    user = np.where(rng.random(rows) < hot, 0, rng.integers(learners, size=rows))
    time = np.where(rng.random(rows) < 0.33, 7.0, np.round(rng.exponential(60, rows), 1))
    return pd.DataFrame({"user_id": [f"u{u}" for u in user], "duration": time, "event": rng.integers(2, size=rows)})


@pytest.mark.parametrize("hot", [0.0, 0.4])
def test_equals_resamples_one_by_one(spark, hot):
    rows = _records(np.random.default_rng(3), 600, 40, hot)
    frame = spark.createDataFrame(rows, RECORDS)
    got = learner_band(frame, 100, seed=1).orderBy("hour").toPandas()
    hashes = frame.select("user_id", F.xxhash64("user_id").alias("h")).distinct().toPandas().set_index("user_id")["h"]
    weight = draws(hashes[rows["user_id"]].to_numpy(), 100, 1).astype(float)
    time, event = rows["duration"].to_numpy(), rows["event"].to_numpy()
    curves = np.array([_curve(time, event, weight[:, b]) for b in range(101)])
    assert np.allclose(got["survival"], curves[0])
    assert np.allclose(got["lower"], np.quantile(curves[1:], 0.025, axis=0, method="inverted_cdf"))
    assert np.allclose(got["upper"], np.quantile(curves[1:], 0.975, axis=0, method="inverted_cdf"))
    for c in ("survival", "lower", "upper"):
        assert (np.diff(got[c]) <= 0).all()


def test_agrees_with_greenwood_on_independent_rows(spark):
    rng = np.random.default_rng(8)
    rows = pd.DataFrame(
        {"user_id": [f"u{i}" for i in range(4000)], "duration": rng.integers(1, 169, 4000), "event": rng.integers(2, size=4000)}
    ).astype({"duration": float})
    frame = spark.createDataFrame(rows, RECORDS)
    usual = confidence_band(kaplan_meier(frame)).toPandas().set_index("time")
    got = learner_band(frame).toPandas().set_index("hour")
    middle = got.loc[10:150].join(usual, rsuffix="_usual")
    assert (abs(middle["lower"] - middle["lower_usual"]) < 0.006).all()
    assert (abs(middle["upper"] - middle["upper_usual"]) < 0.006).all()


def test_draws_follow_the_distribution(spark):
    drawn = draws(np.arange(2000) * 7919, 1000, 42)[:, 1:]
    assert abs(drawn.mean() - 1) < 0.005 and abs(drawn.var() - 1) < 0.01
    assert abs(np.corrcoef(drawn[:, :50].T) - np.eye(50)).max() < 0.12


def test_no_records(spark):
    assert learner_band(spark.createDataFrame([], RECORDS)).count() == 0
