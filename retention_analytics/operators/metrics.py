"""Quality of binary predictions: exact ROC AUC, accuracy and per-class report.

The AUC is the rank formula over counts per distinct score: with ``neg_below``
the negatives scored strictly lower, AUC = sum(pos * (neg_below + neg / 2)) /
(P * N).  ``neg_below`` is a distributed running total, so the number of
distinct scores does not matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention_analytics.operators.ordered import prefix_sums


def roc_auc(scored: DataFrame, keys: Sequence[str] = (), label: str = "label", score: str = "score") -> DataFrame:
    """Exact AUC per group (ties count half); NULL when a class is absent."""
    keys = list(keys)
    group = keys or ["_all"]
    rows = scored if keys else scored.withColumn("_all", F.lit(0))
    per_score = rows.groupBy(*group, F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    ranked = prefix_sums(per_score, group, ["_s"], {"_below": F.col("_neg")}, include_current=False)
    out = ranked.groupBy(*group).agg(
        F.sum("_pos").cast("bigint").alias("n_pos"),
        F.sum("_neg").cast("bigint").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_u"),
    )
    auc = F.when(
        (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
        F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")),
    )
    return out.select(*keys, "n_pos", "n_neg", auc.alias("roc_auc"))


def _ratio(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), F.when(b != 0, b.cast("double"))), F.lit(0.0))


def confusion(scored: DataFrame, keys: Sequence[str] = (), label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: counts of true/false positives and negatives, and totals."""
    l, p = F.col(label), F.col(prediction)
    return scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((l == 1) & (p == 1)).alias("tp"),
        F.count_if((l == 0) & (p == 1)).alias("fp"),
        F.count_if((l == 0) & (p == 0)).alias("tn"),
        F.count_if((l == 1) & (p == 0)).alias("fn"),
    )


def class_rates(counts: DataFrame) -> DataFrame:
    """Accuracy and precision, recall and F1 for classes 0 and 1 (0/0 gives 0)."""
    tp, fp, tn, fn, n = (F.col(c) for c in ["tp", "fp", "tn", "fn", "n"])
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    return counts.select(
        "*",
        _ratio(tp + tn, n).alias("accuracy"),
        p0.alias("precision_0"),
        r0.alias("recall_0"),
        _ratio(2 * p0 * r0, p0 + r0).alias("f1_0"),
        p1.alias("precision_1"),
        r1.alias("recall_1"),
        _ratio(2 * p1 * r1, p1 + r1).alias("f1_1"),
    )


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg' and 'weighted avg' of precision, recall, F1, support."""
    rates = class_rates(confusion(scored, [], label, prediction))
    s0 = F.col("tn") + F.col("fp")
    s1 = F.col("tp") + F.col("fn")
    n = F.col("n")

    def weighted(a: str, b: str):
        return _ratio(F.col(a) * s0 + F.col(b) * s1, n)

    def row(name, precision, recall, f1, support):
        return F.struct(
            F.lit(name).alias("row_label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    entries = [
        row("0", F.col("precision_0"), F.col("recall_0"), F.col("f1_0"), s0),
        row("1", F.col("precision_1"), F.col("recall_1"), F.col("f1_1"), s1),
        row("accuracy", none, none, F.col("accuracy"), n),
        row(
            "macro avg",
            (F.col("precision_0") + F.col("precision_1")) / 2,
            (F.col("recall_0") + F.col("recall_1")) / 2,
            (F.col("f1_0") + F.col("f1_1")) / 2,
            n,
        ),
        row(
            "weighted avg",
            weighted("precision_0", "precision_1"),
            weighted("recall_0", "recall_1"),
            weighted("f1_0", "f1_1"),
            n,
        ),
    ]
    return rates.select(F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.row_label").alias("row_label"),
        F.col("e.precision").alias("precision"),
        F.col("e.recall").alias("recall"),
        F.col("e.f1").alias("f1"),
        F.col("e.support").cast("bigint").alias("support"),
    )


def accuracy_by(scored: DataFrame, keys: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: rows, right predictions and their share."""
    right = F.count_if(F.col(label) == F.col(prediction))
    return scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), right.alias("n_right")).select(
        *keys, "n", "n_right", (F.col("n_right") / F.col("n")).alias("accuracy")
    )


def metric_rows(scored: DataFrame, model: str, n_train: int) -> DataFrame:
    """Long table (model, metric, value): sizes, AUC, accuracy and per-class rates."""
    rates = class_rates(confusion(scored)).withColumn("_one", F.lit(1))
    auc = roc_auc(scored).withColumn("_one", F.lit(1))
    # Both sides hold exactly one row; the constant key pairs them.
    wide = rates.join(F.broadcast(auc), "_one")
    names = ["roc_auc", "accuracy", "precision_0", "recall_0", "f1_0", "precision_1", "recall_1", "f1_1"]
    entries = [
        F.struct(F.lit("n_train").alias("metric"), F.lit(float(n_train)).alias("value")),
        F.struct(F.lit("n_test").alias("metric"), F.col("n").cast("double").alias("value")),
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in names],
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(model).alias("model"), F.col("e.metric").alias("metric"), F.col("e.value").alias("value")
    )
