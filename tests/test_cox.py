"""The Cox fit maximizes the penalized Efron partial likelihood, checked by brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention_analytics.operators import cox
from retention_analytics.storage import written


def _efron_loglik(x, duration, event, b):
    """Efron partial log-likelihood, one risk set at a time."""
    xb = x @ b
    ll = 0.0
    for t in np.unique(duration[event == 1]):
        dead = (duration == t) & (event == 1)
        d = int(dead.sum())
        at_risk = np.exp(xb[duration >= t]).sum()
        tied = np.exp(xb[dead]).sum()
        ll += xb[dead].sum() - sum(np.log(at_risk - (l / d) * tied) for l in range(d))
    return ll


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(7)
    n = 80
    x = rng.normal(size=(n, 3))
    # Few distinct durations, so many events tie; one duration holds a third of the rows.
    duration = rng.integers(1, 9, size=n).astype(float)
    duration[: n // 3] = 4.0
    event = (rng.random(n) < 0.6).astype(int)
    return x, duration, event


def test_fit_is_penalized_maximum(spark, rows):
    x, duration, event = rows
    n = len(duration)
    data = [
        (i, float(duration[i]), int(event[i]), *map(float, x[i]), 1.0) for i in range(n)
    ]
    frame = spark.createDataFrame(
        data, "trace_id long, duration double, event int, a double, b double, c double, flat double"
    ).repartition(5)
    penalizer = 0.01
    fit = cox.fit_cox(frame, ["a", "b", "c", "flat"], penalizer=penalizer)
    assert fit.dropped == ["flat"]
    assert fit.converged
    assert fit.n_rows == n and fit.n_events == int(event.sum())
    assert fit.log_likelihood == pytest.approx(_efron_loglik(x, duration, event, fit.coef), rel=1e-9)

    def objective(b):
        return _efron_loglik(x, duration, event, b) - n * penalizer * b.dot(b) / 2

    h = 1e-5
    for j in range(3):
        step = np.zeros(3)
        step[j] = h
        slope = (objective(fit.coef + step) - objective(fit.coef - step)) / (2 * h)
        assert abs(slope) < 1e-4
    for trial in np.random.default_rng(3).normal(scale=0.05, size=(5, 3)):
        assert objective(fit.coef + trial) <= objective(fit.coef) + 1e-9


def test_hazard_ratio_order(spark):
    coefs = spark.createDataFrame(
        [("x", 0.5), ("y", -0.2), ("z", 0.5), ("(log_likelihood)", -10.0)], "covariate string, coef double"
    )
    got = [tuple(r) for r in cox.hazard_ratios(coefs).collect()]
    assert [g[1] for g in got] == ["x", "z", "y"]
    assert [g[0] for g in got] == [1, 2, 3]
    assert got[2][2] == pytest.approx(np.exp(-0.2))


# Published remission times of leukaemia patients in weeks, with a '+' where the patient was still in remission.
TREATED = "6 6 6 6+ 7 9+ 10 10+ 11+ 13 16 17+ 19+ 20+ 22 23 25+ 32+ 32+ 34+ 35+"
CONTROL = "1 1 2 2 3 4 4 5 5 8 8 8 8 11 11 12 12 15 17 22 23"


@pytest.fixture(scope="module")
def remission(spark):
    rows = [(t, 0.0) for t in TREATED.split()] + [(t, 1.0) for t in CONTROL.split()]
    data = [(i, float(t.rstrip("+")), int("+" not in t), x) for i, (t, x) in enumerate(rows)]
    return spark.createDataFrame(data, "trace_id long, duration double, event int, control double")


@pytest.fixture()
def shuffle_partitions(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(request.param))
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("shuffle_partitions", [1, 8, 200], indirect=True)
def test_published_figures_at_any_number_of_partitions(spark, remission, shuffle_partitions):
    fit = cox.fit_cox(remission, ["control"], penalizer=0.0)
    assert fit.coef[0] == pytest.approx(1.572125, abs=1e-6)
    assert fit.log_likelihood == pytest.approx(-85.008425, abs=1e-6)
    row = cox.summary_table(spark, fit).first()
    assert row["se"] == pytest.approx(0.412397, abs=1e-6)
    assert row["z"] == pytest.approx(1.572125 / 0.412397, abs=1e-4)
    assert row["exp_coef_lower"] == pytest.approx(np.exp(1.572125 - 1.959964 * 0.412397), rel=1e-5)


def test_long_gaps_without_events(spark, remission):
    """Rows that outlast every event change the risk sets alone."""
    late = spark.createDataFrame(
        [(100 + i, 100.0 + i, 0, float(i % 2)) for i in range(40)],
        "trace_id long, duration double, event int, control double",
    )
    rows = remission.unionByName(late)
    fit = cox.fit_cox(rows, ["control"], penalizer=0.0)
    pdf = rows.toPandas()
    x, duration, event = pdf[["control"]].to_numpy(), pdf["duration"].to_numpy(), pdf["event"].to_numpy()
    assert fit.log_likelihood == pytest.approx(_efron_loglik(x, duration, event, fit.coef), rel=1e-9)
    assert all(_efron_loglik(x, duration, event, fit.coef + h) < fit.log_likelihood for h in (-1e-3, 1e-3))


def test_baseline_curve(remission):
    fit = cox.fit_cox(remission, ["control"], penalizer=0.0)
    pdf = remission.toPandas()
    weight = np.exp(pdf["control"] * fit.coef[0])
    hazard = 0.0
    want = {}
    for t in sorted(pdf["duration"].unique()):
        hazard += pdf["event"][pdf["duration"] == t].sum() / weight[pdf["duration"] >= t].sum()
        want[t] = hazard
    got = {r["time"]: r for r in cox.baseline_survival(remission, fit).collect()}
    assert sorted(got) == sorted(want)
    for t, h in want.items():
        assert got[t]["cumulative_hazard"] == pytest.approx(h, rel=1e-9)
        assert got[t]["baseline_survival"] == pytest.approx(np.exp(-h), abs=1e-9)


def test_proportional_hazards_statistic(remission):
    """The statistic from residuals worked out one risk set at a time."""
    fit = cox.fit_cox(remission, ["control"], penalizer=0.0)
    pdf = remission.toPandas().sort_values(["duration", "trace_id"])
    x, t, event = (pdf[c].to_numpy() for c in ("control", "duration", "event"))
    w = np.exp(x * fit.coef[0])
    residuals = []
    for i in np.flatnonzero(event == 1):
        dead = (t == t[i]) & (event == 1)
        fractions = np.arange(dead.sum()) / dead.sum()
        risk = t >= t[i]
        mean = np.mean(
            [((w * x)[risk].sum() - f * (w * x)[dead].sum()) / (w[risk].sum() - f * w[dead].sum()) for f in fractions]
        )
        residuals.append(x[i] - mean)
    d, v = len(residuals), fit.covariance[0, 0]
    g = np.arange(1, d + 1) - (d + 1) / 2
    want = (g * np.array(residuals) * d * v).sum() ** 2 / (d * v * (g**2).sum())
    got = {r["transform"]: r for r in cox.ph_assumption_test(remission, fit).collect()}
    assert got["rank"]["test_statistic"] == pytest.approx(want, rel=1e-6)
    assert not got["rank"]["violated"] and not got["km"]["violated"]


def test_residual_test_of_ties_against_row_by_row_figures(spark, rows, small_batches):
    """Both time scales with several covariates, tied events, and a written frame that is in order."""
    x, duration, event = rows
    names = ["a", "b", "c"]
    data = [(i, float(duration[i]), int(event[i]), *map(float, x[i])) for i in range(len(duration))]
    frame = spark.createDataFrame(data, "trace_id long, duration double, event int, a double, b double, c double")
    fit = cox.fit_cox(frame, names)
    w = np.exp(x @ fit.coef)
    dead = sorted(np.flatnonzero(event == 1), key=lambda i: (duration[i], i))
    residuals, forgotten, survival, at = [], [], 1.0, None
    for i in dead:
        tied, risk = (duration == duration[i]) & (event == 1), duration >= duration[i]
        share = np.arange(tied.sum()) / tied.sum()
        means = [((w[risk] @ x[risk]) - f * (w[tied] @ x[tied])) / (w[risk].sum() - f * w[tied].sum()) for f in share]
        residuals.append(x[i] - np.mean(means, axis=0))
        if duration[i] != at:
            survival, at = survival * (1 - tied.sum() / risk.sum()), duration[i]
        forgotten.append(1 - survival)
    scaled = len(dead) * np.array(residuals) @ fit.covariance
    ordered = cox._by_risk(frame).withColumn("place", F.monotonically_increasing_id())
    for tested in (frame, written(ordered, "in-order")):
        got = {(r["covariate"], r["transform"]): r["test_statistic"] for r in cox.ph_assumption_test(tested, fit).collect()}
        for label, g in (("rank", np.arange(1.0, len(dead) + 1)), ("km", np.array(forgotten))):
            g = g - g.mean()
            for j, name in enumerate(names):
                want = (g @ scaled[:, j]) ** 2 / (len(dead) * fit.covariance[j, j] * (g @ g))
                assert got[name, label] == pytest.approx(want, rel=1e-6)


def test_covariate_table_is_written_in_the_order_of_the_fit(spark):
    """The fit reads it as it is: no second sorted copy, and the same coefficients as from shuffled rows."""
    rng = np.random.default_rng(5)
    columns = ["attempt_idx", "session_seen", "session_correct", "history_seen", "history_correct"]
    data = [
        (i, float(rng.integers(0, 40)), int(rng.random() < 0.4), float(rng.random()), float(rng.random()), "de" if i % 3 else "en",
         *map(int, rng.integers(1, 9, size=5)))
        for i in range(300)
    ]
    features = spark.createDataFrame(
        data,
        "trace_id long, time_diff_hours double, forgotten int, prev_recall double, log_time_gap double, "
        "learning_language string, " + ", ".join(f"{c} long" for c in columns),
    )
    table = written(cox.cox_frame_wide(features, ["de", "en"]), "covariates")
    durations = [r["duration"] for r in table.orderBy("place").collect()]
    assert durations == sorted((r[1] for r in data if r[1] > 0), reverse=True)
    covs = cox.cox_covariates(["de", "en"])
    assert cox._ordered_rows(table, covs).inputFiles() == table.inputFiles()
    assert cox.fit_cox(table, covs).coef == pytest.approx(cox.fit_cox(table.drop("place").repartition(3), covs).coef, abs=1e-8)


@pytest.fixture()
def small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    yield
    spark.conf.set(name, before)


def test_step_over_batches_needs_no_shuffle(spark, rows, small_batches):
    """Durations that go on over batches and tasks, in jobs of one stage each."""
    x, duration, event = rows
    duration = np.where(np.arange(len(duration)) % 2 == 0, duration, np.arange(len(duration)) / 9)
    data = [(i, float(duration[i]), int(event[i]), *map(float, x[i])) for i in range(len(duration))]
    frame = spark.createDataFrame(data, "trace_id long, duration double, event int, a double, b double, c double")
    b = np.array([0.3, -0.2, 0.1])
    ordered = cox._ordered_rows(frame, ["a", "b", "c"])
    spark.sparkContext.setJobGroup("step", "one Newton step")
    value, slope, information = cox._step_sums(ordered, ["a", "b", "c"], b, 0.5)
    tracker = spark.sparkContext.statusTracker()
    jobs = tracker.getJobIdsForGroup("step")
    spark.sparkContext.setJobGroup("other", "")
    assert jobs and all(len(tracker.getJobInfo(j).stageIds) == 1 for j in jobs)
    assert value == pytest.approx(_efron_loglik(x, duration, event, b), rel=1e-12)
    for j, h in enumerate(np.eye(3) * 1e-4):
        up, down = (_efron_loglik(x, duration, event, b + d) for d in (h, -h))
        assert slope[j] == pytest.approx((up - down) / 2e-4, rel=1e-5, abs=1e-5)
        assert information[j, j] == pytest.approx((2 * value - up - down) / 1e-8, rel=1e-4)
