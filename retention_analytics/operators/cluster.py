"""Learner segmentation: k-means on standardized behaviour profiles, and segment summaries.

MLlib's k-means (k-means|| seeding, distributed Lloyd iterations) is run
under several seeds and the run with the lowest within-cluster cost is kept.
A few extra Lloyd steps, each one distributed aggregate of k x p means, then
make every learner's segment the one with the nearest mean.  Only centres
and costs reach the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention_analytics.functions.columns import round_half_even
from retention_analytics.operators.stats import exact_quantiles
from retention_analytics.storage import written

BOX_FEATURES = ["recall_mean", "recall_var", "session_seen_mean"]


def _nearest(features: list[str], centers: list[list[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean distance), ties to the lower index."""
    dists = [
        sum(((F.col(f) - F.lit(float(c[j]))) ** 2 for j, f in enumerate(features)), F.lit(0.0))
        for c in centers
    ]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        closer = dists[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dists[i]).otherwise(best_d)
    return best


def kmeans_segments(
    scaled: DataFrame,
    features: list[str],
    k: int = 3,
    runs: int = 10,
    seed: int = 42,
    max_iter: int = 300,
) -> DataFrame:
    """Cluster index per ``user_id``: best of ``runs`` k-means fits, then refined to stability."""
    data = VectorAssembler(inputCols=features, outputCol="features").transform(scaled).cache()
    best = None
    for r in range(runs):
        model = KMeans(k=k, seed=seed + r, maxIter=max_iter, tol=1e-9, featuresCol="features").fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
    data.unpersist()
    centers = best[1]
    points = written(scaled.select("user_id", *features), "scaled-profiles")
    while True:
        nearest = _nearest(features, centers)
        means = {
            r["cluster"]: [r[f] for f in features]
            for r in points.groupBy(nearest.alias("cluster")).agg(*[F.avg(f).alias(f) for f in features]).collect()
        }
        centers = [means.get(i, centers[i]) for i in range(len(centers))]
        # Averages may differ in the last digit from run to run; segments settle.
        if not points.where(_nearest(features, centers) != nearest).head(1):
            break
    assigned = points.withColumn("cluster", nearest)
    return assigned.select("user_id", "cluster")


def number_by(segments: DataFrame, profiles: DataFrame, feature: str = "recall_mean") -> DataFrame:
    """Renumber clusters 0, 1, ... by ascending mean of an unscaled ``feature``."""
    means = (
        segments.join(profiles.select("user_id", feature), "user_id")
        .groupBy("cluster")
        .agg(F.avg(feature).alias("_m"))
        .collect()
    )
    order = sorted(means, key=lambda r: (r["_m"] is None, r["_m"], r["cluster"]))
    mapping = F.create_map(*[x for i, r in enumerate(order) for x in (F.lit(r["cluster"]), F.lit(i))])
    return segments.select("user_id", mapping[F.col("cluster")].cast("int").alias("cluster"))


def cluster_profiles(segments: DataFrame, profiles: DataFrame, features: list[str]) -> DataFrame:
    """Members and rounded mean unscaled features per cluster."""
    joined = segments.join(profiles, "user_id")
    return joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_users"), *[round_half_even(F.avg(f), 3).alias(f) for f in features]
    )


def cluster_box_stats(segments: DataFrame, profiles: DataFrame, features: list[str] = BOX_FEATURES) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per (cluster, feature)."""
    joined = segments.join(profiles.select("user_id", *features), "user_id")
    long = joined.select(
        "cluster",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
        ).alias("e"),
    ).select("cluster", "e.feature", "e.value").where(F.col("value").isNotNull())
    quarts = exact_quantiles(long, ["cluster", "feature"], "value", [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    fences = quarts.select(
        "*",
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    # One fence row per (cluster, feature): a handful of rows.
    tagged = long.join(F.broadcast(fences), ["cluster", "feature"])
    v = F.col("value")
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    return tagged.groupBy("cluster", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(inside, v)).alias("whisker_lo"),
        F.max(F.when(inside, v)).alias("whisker_hi"),
        F.count_if(~inside).alias("n_outliers"),
    )


def cluster_scatter_points(segments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Users per (cluster, recall mean, recall variance) point."""
    joined = segments.join(profiles.select("user_id", "recall_mean", "recall_var"), "user_id")
    return (
        joined.where(F.col("recall_mean").isNotNull() & F.col("recall_var").isNotNull())
        .groupBy("cluster", F.col("recall_mean").alias("x"), F.col("recall_var").alias("y"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
