"""Rankings tie on equal means, in whatever order their rows were summed."""

from functools import reduce
from operator import add

from retention_analytics.operators import difficulty, engagement


def test_equal_means_rank_by_id(spark):
    # 0.1 + 0.2 + 0.3 differs from 0.3 + 0.2 + 0.1 in its last digit.
    recalls = {"b": [0.1, 0.2, 0.3], "a": [0.3, 0.2, 0.1], "d": [0.3, 0.1, 0.2], "c": [0.2, 0.1, 0.3]}
    assert len({reduce(add, v) for v in recalls.values()}) > 1
    rows = [(k, k, p, "en", f"{k}/{k}<n>") for k, values in recalls.items() for p in values]
    traces = spark.createDataFrame(
        rows, "user_id string, lexeme_id string, p_recall double, learning_language string, lexeme_string string"
    ).coalesce(1)
    hardest = difficulty.hardest_lexemes(traces).orderBy("position").collect()
    assert [r["lexeme_id"] for r in hardest] == ["a", "b", "c", "d"]
    by_language = difficulty.lexeme_difficulty_by_language(traces, min_rows=1).orderBy("position").collect()
    assert [r["lexeme_id"] for r in by_language] == ["a", "b", "c", "d"]
    tokens = difficulty.token_difficulty(traces, min_rows=1).orderBy("rank_in_language").collect()
    assert [r["token"] for r in tokens] == ["a", "b", "c", "d"]
    users = engagement.top_users(engagement.user_mean_recall(traces)).orderBy("position").collect()
    assert [r["user_id"] for r in users] == ["a", "b", "c", "d"]
