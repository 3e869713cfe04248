"""Forest importances from splits written down by hand, and how classifiers hold their rows."""

import pytest

from retention_analytics.operators import classify

NODES = (
    "treeID int, nodeData struct<id:int,impurityStats:array<double>,gain:double,leftChild:int,"
    "split:struct<featureIndex:int>>"
)


def test_gains_are_summed_over_trees_before_they_are_normalized(spark):
    nodes = [
        (0, (0, [60.0, 40.0], 0.3, 1, (0,))),
        (0, (1, [50.0, 0.0], -1.0, -1, (-1,))),
        (0, (2, [10.0, 40.0], 0.1, 3, (1,))),
        (1, (0, [90.0, 10.0], 0.05, 1, (1,))),  # a tree with little to gain
    ]
    table = spark.createDataFrame(nodes, NODES)
    got = [tuple(r) for r in classify.forest_importances(table, ["a", "b", "unused"]).orderBy("position").collect()]
    assert got == [(1, "a", pytest.approx(0.75)), (2, "b", pytest.approx(0.25)), (3, "unused", 0.0)]


def test_dense_files_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(classify, "FOREST_ROWS_PER_TASK", 100)
    rows = spark.range(1000).selectExpr("id AS trace_id", "id % 2 AS is_correct", "id % 7 AS a").coalesce(1)
    data = classify._in_small_partitions(classify._assemble(rows, ["a"]))
    sizes = data.rdd.glom().map(len).collect()
    assert len(sizes) == 10 and sum(sizes) == 1000 and max(sizes) < 200


def test_rows_of_a_logistic_fit_are_kept_in_memory_once(spark, monkeypatch):
    given, fit = [], classify.LogisticRegression.fit

    def watched(self, rows):
        given.append(rows.is_cached)
        return fit(self, rows)

    monkeypatch.setattr(classify.LogisticRegression, "fit", watched)
    rows = spark.range(200).selectExpr("id AS trace_id", "int(id % 3 = 0) AS is_correct", "id % 7 AS a")
    assert classify.fit_logistic(rows, ["a"]).n_train == 200
    assert given == [False]
