"""Correctness classifiers on MLlib: L2 logistic regression and a random forest.

Both fit with MLlib's distributed solvers (tree aggregation per iteration,
distributed split statistics for the trees); only model parameters reach the
driver.  Scores are computed row by row with no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABEL = "is_correct"
FOREST_ROWS_PER_TASK = 250_000


@dataclass
class FittedLogistic:
    model: LogisticRegressionModel
    features: list[str]
    n_train: int


@dataclass
class FittedForest:
    model: RandomForestClassificationModel
    features: list[str]
    n_train: int


def _assemble(df: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(
        df.select("trace_id", *[F.col(c).cast("double") for c in features], F.col(LABEL).cast("double").alias("label"))
    )


def _in_small_partitions(rows: DataFrame) -> DataFrame:
    """Spread rows over more tasks where files are so dense that a task would hold too many.

    MLlib keeps every row with its weight in each tree, half a kilobyte for 100 trees.
    """
    needed = math.ceil(rows.count() / FOREST_ROWS_PER_TASK)
    return rows.repartition(needed, "trace_id") if needed > rows.rdd.getNumPartitions() else rows


def fit_logistic(train: DataFrame, features: list[str], c: float = 1.0, max_iter: int = 500) -> FittedLogistic:
    """Minimize summed log-loss + ||w||^2 / (2C) on unscaled features, intercept free.

    MLlib minimizes mean log-loss + regParam ||w||^2 / 2, so regParam is
    1 / (C * n_train) for the same optimum.  MLlib keeps the rows in memory as
    blocks of numbers, so they are not cached here as well.
    """
    data = _assemble(train, features)
    n = data.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=1.0 / (c * max(n, 1)),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=1e-10,
    )
    model = lr.fit(data)
    return FittedLogistic(model, features, n)


def logistic_scores(fitted: FittedLogistic, rows: DataFrame) -> DataFrame:
    """Per row: label, P(correct) from the sigmoid of the linear score, and the class."""
    w = fitted.model.coefficients.toArray()
    b0 = float(fitted.model.intercept)
    margin = F.lit(b0)
    for name, coef in zip(fitted.features, w):
        margin = margin + F.lit(float(coef)) * F.col(name).cast("double")
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return rows.select(
        "trace_id",
        F.col(LABEL).cast("int").alias("label"),
        score.alias("score"),
    ).withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))


def coefficient_table(session: SparkSession, fitted: FittedLogistic) -> DataFrame:
    """Intercept (position 0) and features ranked 1.. by absolute coefficient, ties by name."""
    rows = [(name, float(v)) for name, v in zip(fitted.features, fitted.model.coefficients.toArray())]
    ranked = sorted(rows, key=lambda r: (-abs(r[1]), r[0]))
    data = [(0, "(intercept)", float(fitted.model.intercept), abs(float(fitted.model.intercept)))]
    data += [(i + 1, n, v, abs(v)) for i, (n, v) in enumerate(ranked)]
    return session.createDataFrame(data, "position int, term string, coefficient double, abs_coefficient double")


def fit_forest(
    train: DataFrame,
    features: list[str],
    num_trees: int = 100,
    max_depth: int = 10,
    features_per_split: int | None = None,
    seed: int = 42,
    max_bins: int = 256,
) -> FittedForest:
    """Gini forest of bootstrapped trees; ``features_per_split`` defaults to floor(sqrt(p))."""
    k = features_per_split or max(1, int(math.floor(math.sqrt(len(features)))))
    data = _in_small_partitions(_assemble(train, features)).cache()
    n = data.count()
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        impurity="gini",
        featureSubsetStrategy=str(k),
        bootstrap=True,
        subsamplingRate=1.0,
        maxBins=max_bins,
        seed=seed,
    )
    model = rf.fit(data)
    data.unpersist()
    return FittedForest(model, features, n)


def forest_scores(fitted: FittedForest, rows: DataFrame) -> DataFrame:
    """Per row: label, mean over trees of the leaf share of class 1, and the class."""
    scored = fitted.model.transform(_assemble(rows, fitted.features))
    return scored.select(
        "trace_id",
        F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("score"),
    ).withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))


def forest_importances(nodes: DataFrame, features: list[str]) -> DataFrame:
    """Share of each feature in the Gini decrease of all splits of a saved forest, ranked.

    ``nodes`` is the table of tree nodes that MLlib saves with a forest
    (:func:`saved_nodes`).  A split counts with the rows that reach it; the sums
    run over all trees together, so that a tree with little to gain weighs little.
    """
    node = F.col("nodeData")
    rows_reached = F.aggregate(node["impurityStats"], F.lit(0.0), lambda total, n: total + n)
    gains = (
        nodes.where(node["leftChild"] >= 0)
        .groupBy(node["split"]["featureIndex"].alias("_feature"))
        .agg(F.sum(node["gain"] * rows_reached).alias("_gain"))
        .collect()
    )
    gain = {r["_feature"]: r["_gain"] for r in gains}
    total = sum(gain.values()) or 1.0
    shares = sorted(((n, gain.get(i, 0.0) / total) for i, n in enumerate(features)), key=lambda r: (-r[1], r[0]))
    data = [(i + 1, n, v) for i, (n, v) in enumerate(shares)]
    return nodes.sparkSession.createDataFrame(data, "position int, feature string, importance double")


def saved_nodes(session: SparkSession, model_path: str) -> DataFrame:
    """The tree nodes of a forest saved at ``model_path``."""
    return session.read.parquet(f"{model_path}/data")
