"""Cox proportional-hazards regression of forgetting, with Efron ties and a ridge penalty.

The rows are sorted by duration once and written.  Each Newton step then reads
them twice, without a shuffle:

1. Every task sums w, w x and w x x' over its rows (w = exp(x.b - c), c a shift
   against overflow).  The sums over all longer durations, which give the risk
   sets, follow from these totals.
2. Every task adds up Efron's terms for its own durations: for l = 0..d-1 of a
   duration with d events, log(phi), the means m and the information.

Only these sums, p x p numbers a task, reach the driver, where the Newton
system is solved with step halving.  The objective is the partial
log-likelihood minus ``n * penalizer * (b.b) / 2``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention_analytics.operators.features import standardized
from retention_analytics.operators.ordered import prefix_sums
from retention_analytics.operators.sampling import sample_n as draw
from retention_analytics.operators.survival import kaplan_meier
from retention_analytics.storage import written

Z95 = 1.959964


@dataclass
class CoxFit:
    covariates: list[str]
    coef: np.ndarray
    covariance: np.ndarray
    log_likelihood: float
    n_rows: int
    n_events: int
    iterations: int
    converged: bool
    dropped: list[str] = field(default_factory=list)


def _sums(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Sums of w, w x and w x x' in one vector."""
    return np.r_[w.sum(), w @ x, ((x * w[:, None]).T @ x).ravel()]


def _tied_sums(x: np.ndarray, w: np.ndarray, event: np.ndarray) -> np.ndarray:
    """Of rows with one duration: the sums over all, the sums over events, and the number of events."""
    return np.r_[_sums(x, w), _sums(x[event], w[event]), event.sum()]


def _by_risk(rows: DataFrame) -> DataFrame:
    """Rows from the longest duration to the shortest, ties by trace_id, in range partitions."""
    order = [F.col("duration").desc(), F.col("trace_id").desc()]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def _ordered_rows(frame: DataFrame, covs: list[str]) -> DataFrame:
    """The model's rows from the longest duration to the shortest, written once; ``place`` numbers them.

    A frame that has ``place`` is a written one in this order and is used as it is.
    """
    if "place" in frame.columns:
        return frame.select("duration", (F.col("event") == 1).alias("event"), *covs, "place")
    rows = frame.select(
        "trace_id",
        F.col("duration").cast("double").alias("duration"),
        (F.col("event") == 1).alias("event"),
        *[F.col(c).cast("double").alias(c) for c in covs],
    )
    return written(_by_risk(rows).drop("trace_id").withColumn("place", F.monotonically_increasing_id()), "risk-order")


def _runs(batches: Iterator[pd.DataFrame], covs: list[str], b: np.ndarray, shift: float):
    """Unbroken runs of places in a task's batches: whether a new run starts, its place, and the rows' values."""
    last = None
    for pdf in batches:
        place = pdf["place"].to_numpy()
        x = pdf[covs].to_numpy(dtype=float).reshape(len(pdf), len(covs))
        duration, event = pdf["duration"].to_numpy(), pdf["event"].fillna(False).to_numpy(dtype=bool)
        score = x @ b
        w = np.exp(score - shift)
        bounds = [0, *(np.flatnonzero(np.diff(place) != 1) + 1), len(pdf)]
        for i, j in zip(bounds, bounds[1:]):
            if i < j:
                yield last is None or place[i] != last + 1, int(place[i]), duration[i:j], event[i:j], x[i:j], w[i:j], score[i:j]
                last = place[j - 1]


def _run_totals(covs: list[str], b: np.ndarray, shift: float):
    """mapInPandas body: each run's sums, and those of its longest and its shortest duration alone.

    Only these two durations may have rows in other runs as well.
    """

    def run(batches):
        found = []
        for new, place, t, event, x, w, score in _runs(batches, covs, b, shift):
            first, last = (_tied_sums(x[own], w[own], event[own]) for own in (t == t[0], t == t[-1]))
            if new:
                own = {"place": place, "total": 0.0, "events": 0.0, "head_t": t[0], "head": 0.0, "tail_t": t[0], "tail": 0.0}
                found.append(own)
            own["total"] += _sums(x, w)
            own["events"] += np.r_[event.sum(), score[event].sum(), x[event].sum(axis=0)]
            if t[0] == own["head_t"]:
                own["head"] += first
            own["tail"] = own["tail"] + first if t[0] == own["tail_t"] else first
            if t[-1] != t[0]:
                own["tail"] = last
            own["tail_t"] = t[-1]
        if found:
            yield pd.DataFrame(found)

    return run


def _efron(base: np.ndarray, x: np.ndarray, w: np.ndarray, event: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Efron terms of whole durations: sum of log(phi), of the means m, and the information.

    ``base`` holds the sums over all longer durations; ``group`` numbers the
    rows' durations from 0 in order.
    """
    p, n = x.shape[1], group[-1] + 1
    starts = np.searchsorted(group, np.arange(n))
    all_rows = np.c_[w, x * w[:, None]]
    risk = base[: 1 + p] + np.cumsum(np.add.reduceat(all_rows, starts), axis=0)
    tied = np.add.reduceat(all_rows * event[:, None], starts)
    sums = _tie_sums(risk[:, 0], tied[:, 0], np.bincount(group, event, n).astype(np.int64))
    r, e = risk[:, 1:], tied[:, 1:]
    later = np.cumsum(sums["1"][::-1])[::-1]  # a row is at risk at its own duration and all shorter ones
    second = sums["1"].sum() * base[1 + p :].reshape(p, p)
    second = second + (x * (w * (later[group] - event * sums["f"][group]))[:, None]).T @ x
    return _terms(sums, r, e, second)


def _tie_sums(risk: np.ndarray, tied: np.ndarray, d: np.ndarray, chunk: int = 1 << 20) -> dict[str, np.ndarray]:
    """For durations with d events: sums over l < d of log(phi), and of 1, f, f f over phi and its square.

    f is l / d, and phi the risk set's weight without the share f of the tied events.
    """
    out = {name: np.zeros(len(d)) for name in ("log", "1", "f", "11", "1f", "ff")}
    ends = np.cumsum(d)
    for at in range(0, int(ends[-1]), chunk):
        term = np.arange(at, min(at + chunk, ends[-1]))
        g = np.searchsorted(ends, term, side="right")
        f = (term - (ends - d)[g]) / d[g]
        phi = risk[g] - f * tied[g]
        values = {"log": np.log(phi), "1": 1 / phi, "f": f / phi, "11": phi**-2, "1f": f / phi**2, "ff": (f / phi) ** 2}
        for name, value in values.items():
            out[name] += np.bincount(g, value, len(d))
    return out


def _terms(sums: dict[str, np.ndarray], r: np.ndarray, e: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Puts log(phi), means and information of some durations into one vector."""
    cross = (r * sums["1f"][:, None]).T @ e
    squares = (r * sums["11"][:, None]).T @ r - cross - cross.T + (e * sums["ff"][:, None]).T @ e
    return np.r_[sums["log"].sum(), sums["1"] @ r - sums["f"] @ e, (second - squares).ravel()]


def _efron_tied(risk: np.ndarray, tied: np.ndarray, d: int, p: int) -> np.ndarray:
    """Efron terms of a single duration from the sums over its risk set and over its events."""
    sums = _tie_sums(risk[:1], tied[:1], np.array([round(d)]))
    second = sums["1"] * risk[1 + p :] - sums["f"] * tied[1 + p :]
    return _terms(sums, risk[None, 1 : 1 + p], tied[None, 1 : 1 + p], second.reshape(p, p))


def _inner_terms(covs: list[str], b: np.ndarray, shift: float, before: dict[int, np.ndarray]):
    """mapInPandas body: Efron terms of all durations but each run's longest and shortest.

    ``before`` has the sums over all earlier runs by a run's first place.
    """
    p = len(covs)
    width = 1 + p + p * p

    def run(batches):
        total, held, held_t, head_t, sums = np.zeros(width), None, None, None, None
        for new, place, t, event, x, w, _ in _runs(batches, covs, b, shift):
            if new:
                sums, held, held_t, head_t = before[place], 0.0, t[0], t[0]
            group = np.r_[0, np.cumsum(np.diff(t) != 0)]
            for own in (group == 0,) if group[-1] == 0 else (group == 0, group == group[-1]):
                duration = t[own][0]
                if duration != held_t:
                    # The duration held so far is complete.
                    sums = sums + held[:width]
                    if held_t != head_t and held[-1] > 0:
                        total += _efron_tied(sums, held[width:-1], held[-1], p)
                    held, held_t = 0.0, duration
                    inner = (group > 0) & (group < group[-1])
                    if own[-1] and group[-1] > 0 and inner.any():
                        total += _efron(sums, x[inner], w[inner], event[inner], group[inner] - 1)
                        sums = sums + _sums(x[inner], w[inner])
                held = held + _tied_sums(x[own], w[own], event[own])
        yield pd.DataFrame({"v": [total]})

    return run


def _step_sums(rows: DataFrame, covs: list[str], b: np.ndarray, shift: float) -> tuple[float, np.ndarray, np.ndarray]:
    """Partial log-likelihood, score and information at ``b`` (weights shifted by ``shift``).

    ``rows`` come from :func:`_ordered_rows`.  One pass sums each run of rows;
    the second adds the Efron terms, knowing the sums of all longer durations.
    Durations at a run's ends, two a run at most, are put together here.
    """
    p = len(covs)
    width = 1 + p + p * p
    vectors = "total array<double>, events array<double>, head_t double, head array<double>, tail_t double, tail array<double>"
    runs = sorted(rows.mapInPandas(_run_totals(covs, b, shift), f"place long, {vectors}").collect())
    before, ends, sums, events = {}, {}, np.zeros(width), np.zeros(2 + p)
    for r in runs:
        before[r["place"]] = sums
        for t, own in {r["head_t"]: r["head"], r["tail_t"]: r["tail"]}.items():
            tied = np.array(own[width:]) + (ends[t][1] if t in ends else 0.0)
            ends[t] = (sums + np.array(r["total"] if t == r["tail_t"] else own[:width]), tied)
        sums = sums + np.array(r["total"])
        events = events + np.array(r["events"])
    parts = rows.mapInPandas(_inner_terms(covs, b, shift, before), "v array<double>").collect()
    total = sum((np.array(r["v"]) for r in parts), np.zeros(width))
    for risk, tied in ends.values():
        if tied[-1] > 0:
            total = total + _efron_tied(risk, tied[:-1], tied[-1], p)
    return events[1] - total[0] - events[0] * shift, events[2:] - total[1 : 1 + p], total[1 + p :].reshape(p, p)


def _max_xb(frame: DataFrame, covs: list[str], b: np.ndarray) -> float:
    xb = sum((F.lit(float(b[j])) * F.col(c).cast("double") for j, c in enumerate(covs)), F.lit(0.0))
    v = frame.agg(F.max(xb)).first()[0]
    return 0.0 if v is None else float(v)


def constant_covariates(frame: DataFrame, covs: list[str]) -> list[str]:
    """Covariates with one value on every row (no information for the model)."""
    row = frame.agg(*[(F.max(c) == F.min(c)).alias(c) for c in covs]).first()
    return [c for c in covs if row[c] is None or row[c]]


def fit_cox(
    frame: DataFrame,
    covariates: list[str],
    penalizer: float = 0.01,
    max_iter: int = 50,
    tol: float = 1e-9,
) -> CoxFit:
    """Maximize the Efron partial log-likelihood minus ``n * penalizer * (b.b) / 2``.

    ``frame`` has ``trace_id``, ``duration``, ``event`` (0/1) and the covariate columns;
    covariates constant on every row are left out and listed in ``dropped``.
    """
    dropped = constant_covariates(frame, covariates)
    covs = [c for c in covariates if c not in dropped]
    p = len(covs)
    n = frame.count()
    lam = n * penalizer
    b = np.zeros(p)
    rows = _ordered_rows(frame, covs)
    ll, grad, info = _step_sums(rows, covs, b, 0.0)
    obj = ll - lam * b.dot(b) / 2
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        h = info + lam * np.eye(p)
        step = np.linalg.solve(h, grad - lam * b) if p else np.zeros(0)
        scale = 1.0
        while True:
            cand = b + scale * step
            ll_c, grad_c, info_c = _step_sums(rows, covs, cand, _max_xb(rows, covs, cand))
            obj_c = ll_c - lam * cand.dot(cand) / 2
            if obj_c >= obj - 1e-12 * max(1.0, abs(obj)) or scale < 1e-6:
                break
            scale /= 2
        moved = float(np.max(np.abs(cand - b))) if p else 0.0
        b, ll, grad, info, obj = cand, ll_c, grad_c, info_c, obj_c
        if moved < tol:
            converged = True
            break
    if not converged:
        raise RuntimeError(f"the Cox fit has not converged after {max_iter} steps; its last step moved {moved}")
    cov = np.linalg.inv(info + lam * np.eye(p)) if p else np.zeros((0, 0))
    events = int(frame.where(F.col("event") == 1).count())
    return CoxFit(covs, b, cov, ll, n, events, it, converged, dropped)


def coefficient_table(spark: SparkSession, fit: CoxFit) -> DataFrame:
    """One row per covariate with its coefficient, plus '(log_likelihood)'."""
    rows = [(c, float(v)) for c, v in zip(fit.covariates, fit.coef)]
    rows.append(("(log_likelihood)", float(fit.log_likelihood)))
    return spark.createDataFrame(rows, "covariate string, coef double")


def covariance_table(spark: SparkSession, fit: CoxFit) -> DataFrame:
    """The p x p covariance of the coefficients in long form."""
    rows = [
        (a, b, float(fit.covariance[i, j]))
        for i, a in enumerate(fit.covariates)
        for j, b in enumerate(fit.covariates)
    ]
    return spark.createDataFrame(rows, "covariate_a string, covariate_b string, covariance double")


def summary_table(spark: SparkSession, fit: CoxFit, z: float = Z95) -> DataFrame:
    """Per covariate: coef, exp(coef), se, 95% bounds on both scales, z, p and -log2(p)."""
    rows = []
    for i, c in enumerate(fit.covariates):
        coef = float(fit.coef[i])
        se = math.sqrt(max(float(fit.covariance[i, i]), 0.0))
        zv = coef / se if se > 0 else float("nan")
        p = math.erfc(abs(zv) / math.sqrt(2)) if se > 0 else float("nan")
        lo, hi = coef - z * se, coef + z * se
        rows.append(
            (
                c,
                coef,
                math.exp(coef),
                se,
                lo,
                hi,
                math.exp(lo),
                math.exp(hi),
                zv,
                p,
                -math.log2(p) if p > 0 else float("inf"),
            )
        )
    return spark.createDataFrame(
        rows,
        "covariate string, coef double, exp_coef double, se double, coef_lower double, "
        "coef_upper double, exp_coef_lower double, exp_coef_upper double, z double, p double, "
        "neg_log2_p double",
    )


def hazard_ratios(coefficients: DataFrame) -> DataFrame:
    """exp(coef) per covariate, largest first, ties by covariate."""
    rows = coefficients.where(F.col("covariate") != "(log_likelihood)").select(
        "covariate", F.exp("coef").alias("hazard_ratio")
    )
    # One row per covariate: a handful of rows.
    w = Window.orderBy(F.col("hazard_ratio").desc(), F.col("covariate").asc())
    return rows.select(F.row_number().over(w).cast("int").alias("position"), "covariate", "hazard_ratio")


@F.pandas_udf(T.StructType([T.StructField("whole", T.DoubleType()), T.StructField("shared", T.DoubleType())]))
def _tie_shares(risk: pd.Series, tied: pd.Series, d: pd.Series) -> pd.DataFrame:
    """Per duration with d events: the sums over l < d of 1 / phi and of (l / d) / phi, divided by d."""
    sums = _tie_sums(risk.to_numpy(), tied.to_numpy(), d.to_numpy())
    return pd.DataFrame({"whole": sums["1"] / d.to_numpy(), "shared": sums["f"] / d.to_numpy()})


def _efron_means(frame: DataFrame, covs: list[str], b: np.ndarray) -> DataFrame:
    """Per event duration: its events ``d``, those from it on ``d_from``, their sums ``x_j`` and the means ``mu_j``.

    ``mu_j`` is the Efron-averaged risk-set mean of covariate j.
    """
    p = len(covs)
    x = [F.col(c).cast("double") for c in covs]
    xb = sum((F.lit(float(b[j])) * x[j] for j in range(p)), F.lit(0.0))
    w = F.exp(xb - F.lit(_max_xb(frame, covs, b)))
    ev = F.col("event") == 1
    aggs = [F.sum(w).alias("a0"), F.sum(F.when(ev, w)).alias("e0"), F.count_if(ev).alias("d")]
    for j in range(p):
        aggs += [F.sum(w * x[j]).alias(f"a1_{j}"), F.sum(F.when(ev, w * x[j])).alias(f"e1_{j}")]
        aggs.append(F.sum(F.when(ev, x[j])).alias(f"x_{j}"))
    per = frame.groupBy(F.col("duration").cast("double").alias("duration")).agg(*aggs)
    sums = {"r0": F.col("a0"), "d_from": F.col("d")} | {f"r1_{j}": F.col(f"a1_{j}") for j in range(p)}
    risk = prefix_sums(per, [], ["duration"], sums, descending=True).where(F.col("d") > 0)
    return risk.withColumn("tie", _tie_shares("r0", "e0", "d")).select(
        "duration",
        "d",
        "d_from",
        *[f"x_{j}" for j in range(p)],
        *[(F.col(f"r1_{j}") * F.col("tie.whole") - F.col(f"e1_{j}") * F.col("tie.shared")).alias(f"mu_{j}") for j in range(p)],
    )


def _run_ranks(covs: list[str]):
    """mapInPandas body: for the events of each run, their number, sum x, and sum k x with k counted from 0."""

    def run(batches):
        found = []
        for new, place, _, event, x, _, _ in _runs(batches, covs, np.zeros(len(covs)), 0.0):
            if new:
                own = {"place": place, "n": 0, "x": 0.0, "kx": 0.0}
                found.append(own)
            own["kx"] = own["kx"] + (own["n"] + np.arange(event.sum())) @ x[event]
            own["x"] = own["x"] + x[event].sum(axis=0)
            own["n"] += int(event.sum())
        if found:
            yield pd.DataFrame(found)

    return run


def _ranked_covariates(rows: DataFrame, covs: list[str], d_total: int) -> np.ndarray:
    """Sum of each covariate over the events, times the event's rank less the mean rank."""
    runs = rows.mapInPandas(_run_ranks(covs), "place long, n long, x array<double>, kx array<double>").collect()
    total, longer = np.zeros(len(covs)), 0
    for r in sorted(runs):
        total += (d_total - longer - (d_total + 1) / 2) * np.array(r["x"]) - np.array(r["kx"])
        longer += r["n"]
    return total


def ph_assumption_test(frame: DataFrame, fit: CoxFit, alpha: float = 0.05) -> DataFrame:
    """Scaled Schoenfeld residual test of each covariate, under rank and Kaplan-Meier time.

    For event row i the residual is x_i minus the Efron risk-set mean at its
    duration; scaled residuals are s = D r V.  With g the time transform
    (rank of the event by duration then trace_id, or 1 - S(t)), the statistic
    for covariate j is (sum (g - mean g) s_j)^2 / (D V_jj sum (g - mean g)^2),
    chi-square with one degree of freedom.

    The means, and 1 - S(t), are the same for all events of a duration, so sums
    per duration suffice; only the ranks need the rows, in their order.
    """
    spark = frame.sparkSession
    covs = fit.covariates
    p = len(covs)
    columns = "covariate string, transform string, test_statistic double, p double, violated boolean"
    if p == 0:
        return spark.createDataFrame([], columns)
    n = fit.n_events
    curve = kaplan_meier(frame.select(F.col("duration").cast("double").alias("duration"), "event")).select(
        F.col("time").alias("duration"), (1.0 - F.col("survival")).alias("g")
    )
    times = _efron_means(frame, covs, fit.coef).join(curve, "duration")
    d, g = F.col("d"), F.col("g")
    # Events of one duration have successive ranks; this is their sum less as many mean ranks.
    ranks = d * (F.lit(n) - F.col("d_from") + (d + 1) / 2 - F.lit((n + 1) / 2))
    aggs = [F.sum(d * g).alias("g"), F.sum(d * g * g).alias("gg")]
    for j in range(p):
        residual = F.col(f"x_{j}") - d * F.col(f"mu_{j}")
        aggs += [F.sum(residual).alias(f"r_{j}"), F.sum(g * residual).alias(f"gr_{j}")]
        aggs.append(F.sum(ranks * F.col(f"mu_{j}")).alias(f"rank_mu_{j}"))
    row = times.agg(*aggs).first()

    def values(name: str) -> np.ndarray:
        return np.array([row[f"{name}_{j}"] or 0.0 for j in range(p)])

    mean = row["g"] / n if n else 0.0
    tests = [
        ("rank", _ranked_covariates(_ordered_rows(frame, covs), covs, n) - values("rank_mu"), n * (n * n - 1) / 12),
        ("km", values("gr") - mean * values("r"), row["gg"] - n * mean * mean if n else 0.0),
    ]
    out = []
    for label, residuals, spread in tests:
        scaled = n * residuals @ fit.covariance
        for j, c in enumerate(covs):
            den = n * fit.covariance[j, j] * spread
            stat = scaled[j] ** 2 / den if den > 0 else float("nan")
            pval = math.erfc(math.sqrt(stat / 2)) if stat == stat else float("nan")
            out.append((c, label, float(stat), float(pval), bool(pval < alpha) if pval == pval else False))
    return spark.createDataFrame(out, columns)


def cox_covariates(levels: list[str]) -> list[str]:
    """Covariates of the forgetting model, language indicators last."""
    return [
        "prev_recall",
        "attempt_idx",
        "log_time_gap",
        "session_seen",
        "session_correct",
        "history_seen",
        "history_correct",
        *[f"lang_{lv}" for lv in levels[1:]],
    ]


def cox_frame_wide(features: DataFrame, levels: list[str], sample_n: int | None = None) -> DataFrame:
    """Wide covariate table: positive gaps, complete covariates, sample-std standardized.

    Indicators are made over all rows before filtering (NULL language gives
    zeros).  A covariate whose std is 0 or undefined is left unchanged.

    Rows go from the longest duration to the shortest, numbered by ``place``, so
    that the fit and the curves can read the written table without sorting it.
    """
    rows = draw(features, sample_n) if sample_n else features
    covs = cox_covariates(levels)
    plain = covs[: len(covs) - len(levels[1:])]
    kept = rows.select(
        "trace_id",
        F.col("time_diff_hours").alias("duration"),
        F.col("forgotten").cast("int").alias("event"),
        *plain,
        "learning_language",
    )
    kept = kept.where(F.col("duration") > 0).na.drop(subset=plain)

    def with_dummies(df: DataFrame) -> DataFrame:
        return df.select(
            "trace_id",
            "duration",
            "event",
            *[F.col(c).cast("double").alias(c) for c in plain],
            *[F.when(F.col("learning_language") == lv, 1.0).otherwise(0.0).alias(f"lang_{lv}") for lv in levels[1:]],
        )

    scaled = standardized(with_dummies(kept), covs, ddof=1)
    return with_dummies(_by_risk(kept)).select(
        "trace_id", "duration", "event", *scaled, F.monotonically_increasing_id().alias("place")
    )


def cox_frame_long(wide: DataFrame, covs: list[str]) -> DataFrame:
    """One row per (trace, covariate) of the wide covariate table."""
    entries = [F.struct(F.lit(c).alias("covariate"), F.col(c).alias("value")) for c in covs]
    return wide.select("trace_id", "duration", "event", F.explode(F.array(*entries)).alias("e")).select(
        "trace_id", "duration", "event", "e.covariate", "e.value"
    )


def linear_score(covs: list[str], coef) -> Column:
    """x.b for fitted coefficients."""
    return sum((F.lit(float(b)) * F.col(c) for c, b in zip(covs, coef)), F.lit(0.0))


def baseline_survival(frame: DataFrame, fit: CoxFit) -> DataFrame:
    """Baseline curve of a fitted model (Breslow): one row per distinct duration.

    The survival of a trace with covariates x is ``baseline_survival`` to the
    power exp(x . b).
    """
    score = sum((F.col(c) * F.lit(float(b)) for c, b in zip(fit.covariates, fit.coef)), F.lit(0.0))
    times = frame.groupBy(F.col("duration").cast("double").alias("time")).agg(
        F.sum(F.col("event").cast("bigint")).alias("_events"), F.sum(F.exp(score)).alias("_risk")
    )
    at_risk = prefix_sums(times, [], ["time"], {"_at_risk": F.col("_risk")}, descending=True)
    hazard = at_risk.withColumn("_hazard", F.col("_events") / F.col("_at_risk"))
    curve = prefix_sums(hazard, [], ["time"], {"cumulative_hazard": F.col("_hazard")})
    return curve.select("time", "cumulative_hazard", F.exp(-F.col("cumulative_hazard")).alias("baseline_survival"))
