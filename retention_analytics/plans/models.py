"""Jobs on sampling, model inputs, correctness classifiers and external recall scores."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.operators import classify, features, metrics, predictions, sampling
from retention_analytics.operators import sequences as seq_ops
from retention_analytics.plans import context
from retention_analytics.plans.tables import write_table

SEED = 42
DEFAULT_MODEL_VERSION = "recall-2026.2"
SAMPLE_COLUMNS = [
    "trace_id",
    "user_id",
    "lexeme_id",
    "timestamp",
    "p_recall",
    "history_seen",
    "history_correct",
    "session_seen",
    "session_correct",
    "learning_language",
]


# Sampling ---------------------------------------------------------------------


def sample_fraction(spark: SparkSession, tables_dir: str, frac: float = 0.001) -> DataFrame:
    """A repeatable uniform sample of exactly round(frac * N) curated traces."""
    return sampling.sample_fraction(context.curated_traces(spark, tables_dir), frac, seed=SEED).select(
        *SAMPLE_COLUMNS
    )


def sample_n(spark: SparkSession, tables_dir: str, n: int = 10000) -> DataFrame:
    """A repeatable uniform sample of exactly min(n, N) curated traces."""
    return sampling.sample_n(context.curated_traces(spark, tables_dir), n, seed=SEED).select(*SAMPLE_COLUMNS)


def sample_users(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """``k`` distinct learners, each equally likely."""
    return sampling.sample_keys(context.curated_traces(spark, tables_dir), "user_id", k, seed=SEED)


def user_recall_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling recall rows of five randomly drawn learners.

    The learners are drawn first and the rows filtered with a semi-join on the
    five keys before the rolling mean, which only depends on a learner's own
    rows, so the values equal those over the whole table.
    """
    traces = context.curated_traces(spark, tables_dir)
    users = sampling.sample_keys(traces, "user_id", 5, seed=SEED)
    mine = traces.join(F.broadcast(users), "user_id", "left_semi")
    rolled = seq_ops.rolling_recall(seq_ops.user_time_recall(mine))
    return rolled.select("user_id", "timestamp", "rolling_recall")


def sampled_learning_curve(spark: SparkSession, tables_dir: str, frac: float = 0.001) -> DataFrame:
    """Learning curve with attempts numbered inside a uniform sample of the rows."""
    sample = sampling.sample_fraction(context.curated_traces(spark, tables_dir), frac, seed=SEED)
    return seq_ops.learning_curve(seq_ops.trace_sequence_features(sample))


# Model inputs -----------------------------------------------------------------


def model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows for the correctness models (recall and the four counters)."""
    return features.model_frame(context.curated_traces(spark, tables_dir))


def leak_free_model_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model frame without the session_correct feature."""
    return features.model_frame(context.curated_traces(spark, tables_dir), features.LEAK_FREE_FEATURES)


def latest_recall_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest score per trace and model version; written as the prediction table."""
    table = predictions.latest_predictions(context.raw_predictions(spark, tables_dir))
    return write_table(spark, tables_dir, "latest_recall_predictions", table)


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    def build(path: str) -> None:
        predictions.latest_predictions(context.raw_predictions(spark, tables_dir)).write.mode(
            "overwrite"
        ).parquet(path)

    return spark.read.parquet(context.once(spark, tables_dir, "latest_predictions_cache", build))


def model_frame_with_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model frame with the default model version's latest score as second feature."""
    return features.model_frame_with_predictions(
        model_frame(spark, tables_dir), _latest(spark, tables_dir), DEFAULT_MODEL_VERSION
    )


def language_dummies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicators of learning language, one per language but the first, long form."""
    traces = context.curated_traces(spark, tables_dir)
    return features.language_dummies(traces, features.language_levels(traces))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 split of a 1% sample of the model frame."""
    sample = sampling.sample_fraction(model_frame(spark, tables_dir), 0.01, seed=SEED)
    return sampling.train_test_split(sample, 0.2, seed=SEED).select("trace_id", "split")


# Correctness classifiers ---------------------------------------------------------


def _split(spark: SparkSession, tables_dir: str, name: str, cols: list[str]) -> DataFrame:
    """The whole model frame over ``cols`` split 80/20, written once."""

    def build(path: str) -> None:
        frame = features.model_frame(context.curated_traces(spark, tables_dir), cols)
        sampling.train_test_split(frame, 0.2, seed=SEED).write.mode("overwrite").parquet(path)

    return spark.read.parquet(context.once(spark, tables_dir, f"{name}_split", build))


def _logistic_run(spark: SparkSession, tables_dir: str, model: str, cols: list[str]) -> str:
    """Fit on the training rows, then write the model, test scores and metrics."""

    def build(path: str) -> None:
        split = _split(spark, tables_dir, model, cols)
        fitted = classify.fit_logistic(split.where(F.col("split") == "train"), cols)
        fitted.model.write().overwrite().save(f"{path}/model")
        classify.logistic_scores(fitted, split.where(F.col("split") == "test")).write.mode(
            "overwrite"
        ).parquet(f"{path}/test_scores")
        scores = spark.read.parquet(f"{path}/test_scores")
        metrics.metric_rows(scores, model, fitted.n_train).write.mode("overwrite").parquet(f"{path}/metrics")

    return context.once(spark, tables_dir, f"{model}_run", build)


def _forest_run(spark: SparkSession, tables_dir: str) -> str:
    cols = features.MODEL_FEATURES

    def build(path: str) -> None:
        split = _split(spark, tables_dir, "logistic", cols)
        fitted = classify.fit_forest(split.where(F.col("split") == "train"), cols, seed=SEED)
        fitted.model.write().overwrite().save(f"{path}/model")
        classify.forest_scores(fitted, split.where(F.col("split") == "test")).write.mode(
            "overwrite"
        ).parquet(f"{path}/test_scores")
        scores = spark.read.parquet(f"{path}/test_scores")
        metrics.metric_rows(scores, "forest", fitted.n_train).write.mode("overwrite").parquet(f"{path}/metrics")
        nodes = classify.saved_nodes(spark, f"{path}/model")
        classify.forest_importances(nodes, cols).write.mode("overwrite").parquet(f"{path}/importances")

    return context.once(spark, tables_dir, "forest_run", build)


def correctness_logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of the logistic correctness model."""
    return spark.read.parquet(f"{_logistic_run(spark, tables_dir, 'logistic', features.MODEL_FEATURES)}/metrics")


def leak_free_logistic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of the logistic model without session_correct."""
    run = _logistic_run(spark, tables_dir, "logistic_reduced", features.LEAK_FREE_FEATURES)
    return spark.read.parquet(f"{run}/metrics")


def logistic_test_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per held-out row: the logistic model's probability and class."""
    return spark.read.parquet(f"{_logistic_run(spark, tables_dir, 'logistic', features.MODEL_FEATURES)}/test_scores")


def logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the logistic model fitted on the whole model frame."""
    frame = model_frame(spark, tables_dir)
    fitted = classify.fit_logistic(frame, features.MODEL_FEATURES)
    return classify.coefficient_table(spark, fitted)


def correctness_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of the random forest correctness model."""
    return spark.read.parquet(f"{_forest_run(spark, tables_dir)}/metrics")


def forest_test_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per held-out row: the forest's mean tree probability and class."""
    return spark.read.parquet(f"{_forest_run(spark, tables_dir)}/test_scores")


def forest_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impurity importance of each feature in the correctness forest."""
    return spark.read.parquet(f"{_forest_run(spark, tables_dir)}/importances")


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out AUC of the logistic and forest models on the same test rows."""
    parts = []
    for model, scores in (
        ("logistic", logistic_test_scores(spark, tables_dir)),
        ("forest", forest_test_scores(spark, tables_dir)),
    ):
        auc = metrics.roc_auc(scores)
        parts.append(
            auc.select(
                F.lit(model).alias("model"),
                "roc_auc",
                (F.col("n_pos") + F.col("n_neg")).cast("bigint").alias("n_test"),
            )
        )
    return parts[0].unionByName(parts[1])


def load_logistic_model(path: str) -> LogisticRegressionModel:
    """A logistic model persisted by the correctness job."""
    return LogisticRegressionModel.load(path)


def load_forest_model(path: str) -> RandomForestClassificationModel:
    """A forest persisted by the correctness job."""
    return RandomForestClassificationModel.load(path)


# External recall model ------------------------------------------------------------


def prediction_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the default model version."""
    scored = predictions.scored_traces(
        context.curated_traces(spark, tables_dir), _latest(spark, tables_dir), DEFAULT_MODEL_VERSION
    )
    return metrics.classification_report(scored)


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of scored traces whose correctness each model version predicts right."""
    scored = predictions.scored_traces(context.curated_traces(spark, tables_dir), _latest(spark, tables_dir))
    return metrics.accuracy_by(scored, ["model_version"])


def prediction_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of each model version's score against session correctness."""
    scored = predictions.scored_traces(context.curated_traces(spark, tables_dir), _latest(spark, tables_dir))
    return metrics.roc_auc(scored, ["model_version"])
