"""Jobs on the proportional-hazards model of forgetting.

The standardized covariate table is written once and every Newton step of the
fit reads it, so a lost executor recomputes from files, not from the raw log.
The fitted coefficients, their covariance and the covariates left out as
constant are written next to it; the summary, hazard ratios and the
proportional-hazards test read that fit.
"""

from __future__ import annotations

import json
import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from retention_analytics.operators import cox as ops
from retention_analytics.operators import features
from retention_analytics.plans import context
from retention_analytics.plans.tables import write_table

PENALIZER = 0.01

log = logging.getLogger(__name__)


def _levels(spark: SparkSession, tables_dir: str) -> list[str]:
    return features.language_levels(context.sequence_features(spark, tables_dir))


def _wide(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    levels = _levels(spark, tables_dir)
    covs = ops.cox_covariates(levels)

    def build(path: str) -> None:
        ops.cox_frame_wide(context.sequence_features(spark, tables_dir), levels).write.mode(
            "overwrite"
        ).parquet(path)

    return spark.read.parquet(context.once(spark, tables_dir, "cox_frame_wide", build)), covs


def cox_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardized covariates of every kept retention record, one row per (trace, covariate)."""
    wide, covs = _wide(spark, tables_dir)
    return ops.cox_frame_long(wide, covs)


def _fit_path(spark: SparkSession, tables_dir: str) -> str:
    def build(path: str) -> None:
        wide, covs = _wide(spark, tables_dir)
        fit = ops.fit_cox(wide, covs, penalizer=PENALIZER)
        if fit.dropped:
            log.warning("covariates constant on every row, left out of the model: %s", fit.dropped)
        ops.coefficient_table(spark, fit).write.mode("overwrite").parquet(f"{path}/coefficients")
        ops.covariance_table(spark, fit).write.mode("overwrite").parquet(f"{path}/covariance")
        meta = {
            "dropped": fit.dropped,
            "n_rows": fit.n_rows,
            "n_events": fit.n_events,
            "iterations": fit.iterations,
            "converged": fit.converged,
            "penalizer": PENALIZER,
        }
        spark.createDataFrame([(json.dumps(meta),)], "fit string").write.mode("overwrite").json(f"{path}/fit")

    return context.once(spark, tables_dir, "cox_fit", build)


def load_fit(spark: SparkSession, path: str) -> ops.CoxFit:
    """Read a fit written by :func:`cox_hazard_model` back into memory (p numbers)."""
    coefs = spark.read.parquet(f"{path}/coefficients").collect()
    ll = next(r["coef"] for r in coefs if r["covariate"] == "(log_likelihood)")
    names = [r["covariate"] for r in coefs if r["covariate"] != "(log_likelihood)"]
    b = np.array([r["coef"] for r in coefs if r["covariate"] != "(log_likelihood)"])
    index = {c: i for i, c in enumerate(names)}
    cov = np.zeros((len(names), len(names)))
    for r in spark.read.parquet(f"{path}/covariance").collect():
        cov[index[r["covariate_a"]], index[r["covariate_b"]]] = r["covariance"]
    meta = json.loads(spark.read.json(f"{path}/fit").first()["fit"])
    return ops.CoxFit(
        names, b, cov, ll, meta["n_rows"], meta["n_events"], meta["iterations"], meta["converged"], meta["dropped"]
    )


def cox_hazard_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ridge-penalized Efron Cox fit: coefficient per covariate and the log-likelihood row."""
    return spark.read.parquet(f"{_fit_path(spark, tables_dir)}/coefficients")


def cox_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient, hazard ratio, standard error, 95% bounds, z and p per covariate."""
    return ops.summary_table(spark, load_fit(spark, _fit_path(spark, tables_dir)))


def hazard_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """exp(coef) per covariate, largest first."""
    return ops.hazard_ratios(cox_hazard_model(spark, tables_dir))


def ph_assumption_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled Schoenfeld residual test per covariate under rank and Kaplan-Meier time."""
    wide, _ = _wide(spark, tables_dir)
    return ops.ph_assumption_test(wide, load_fit(spark, _fit_path(spark, tables_dir)))


def cox_baseline_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline survival curve of the fitted model; written as a table for later predictions."""
    wide, _ = _wide(spark, tables_dir)
    curve = ops.baseline_survival(wide, load_fit(spark, _fit_path(spark, tables_dir)))
    return write_table(spark, tables_dir, "cox_baseline_survival", curve)
