"""Learner ability and word difficulty, estimated together.

A mean confuses hard words with weak learners.  Here a learner with ability a
answers a word of difficulty d right with probability 1 / (1 + exp(-(b + a - d))),
and b, all a and all d minimize the log-loss of all answers plus half the sum of
squares of a and d.

The search alternates.  Given the words, each learner's ability is a problem in
one unknown, solved where the learner's answers lie.  What remains is a function
of the words alone, which L-BFGS minimizes.  Its vectors, with a number per
word, stay in tables: the driver only sees their products with each other and
the factors of the next step.  Written as e = d - b, the words need no b of their
own: d sums to 0 at the optimum, so b is minus the mean of e.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention_analytics.storage import written

# Earlier steps that L-BFGS learns the curvature from.
MEMORY = 8


def answer_counts(traces: DataFrame) -> DataFrame:
    """Answers and right answers per learner and word; sessions without both counts are left out."""
    rows = traces.where("session_seen is not null and session_correct is not null")
    return rows.groupBy("user_id", "lexeme_id").agg(
        F.sum("session_seen").alias("n"), F.sum("session_correct").alias("right")
    )


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -700, 700)))


def _abilities(learner: np.ndarray, n: np.ndarray, right: np.ndarray, ease: np.ndarray, count: int) -> np.ndarray:
    """Each learner's ability: right answers equal the expected ones plus the ability itself.

    Newton steps that leave the interval known to hold the solution give way to its middle.
    """
    low = np.bincount(learner, right - n, count)
    high = np.bincount(learner, right, count)
    ability = np.zeros(count)
    for _ in range(200):
        p = _sigmoid(ability[learner] + ease)
        excess = np.bincount(learner, n * p - right, count) + ability
        low, high = np.where(excess < 0, ability, low), np.where(excess >= 0, ability, high)
        step = ability - excess / (np.bincount(learner, n * p * (1 - p), count) + 1)
        step = np.where((step < low) | (step > high), (low + high) / 2, step)
        moved = np.abs(step - ability).max(initial=0.0)
        ability = step
        if moved < 1e-13:
            break
    return ability


def _whole_learners(batches):
    """Batches of rows sorted by learner, recut so that none splits a learner.

    A learner has a row per word, so what is held back is bounded by the vocabulary.
    """
    held = []
    for batch in batches:
        if batch.empty:
            continue
        last = batch["user_id"].to_numpy() == batch["user_id"].iloc[-1]
        if not last.all():
            yield pd.concat([*held, batch[~last]], ignore_index=True)
            held = []
        held.append(batch[last])
    if held:
        yield pd.concat(held, ignore_index=True)


def _solved(batches):
    """Per batch of whole learners: the rows, each row's learner, learners' names and abilities."""
    for rows in _whole_learners(batches):
        learner, names = pd.factorize(rows["user_id"])
        n, right, ease = (rows[c].to_numpy(dtype=float) for c in ("n", "right", "ease"))
        yield rows, learner, names, _abilities(learner, n, right, ease, len(names)), n, right, ease


def _word_sums(batches):
    """mapInPandas body: each row's part in its word's loss, slope and curvature."""
    for rows, learner, names, ability, n, right, ease in _solved(batches):
        z = ability[learner] + ease
        p = _sigmoid(z)
        bend = n * p * (1 - p)
        loss = n * np.logaddexp(0, z) - right * z
        # The penalty on a learner's ability goes to the learner's first row.
        first = np.unique(learner, return_index=True)[1]
        loss[first] += ability**2 / 2
        # A word's difficulty acts on the loss directly and through the ability that answers it.
        through = bend**2 / (np.bincount(learner, bend, len(names)) + 1)[learner]
        yield pd.DataFrame(
            {"lexeme_id": rows["lexeme_id"], "loss": loss, "slope": right - n * p, "bend": bend - through}
        )


def _learner_rows(batches):
    """mapInPandas body: the ability of each learner."""
    for _, _, names, ability, _, _, _ in _solved(batches):
        yield pd.DataFrame({"user_id": names, "ability": ability})


def _learners(answers: DataFrame) -> DataFrame:
    """A row per learner with the counts of all words, written once; it is bounded by the vocabulary."""
    counts = F.collect_list(F.struct("lexeme_id", "n", "right")).alias("counts")
    return written(answers.groupBy("user_id").agg(counts), "learner-answers")


def _by_learner(learners: DataFrame, words: DataFrame) -> DataFrame:
    """Answers with the ease of their word, learner by learner.

    A number per word goes to every task, so the answers stay where and in the order they are.
    """
    ease = words.select("lexeme_id", (-F.col("e")).alias("ease"))
    return learners.select("user_id", F.inline("counts")).join(F.broadcast(ease), "lexeme_id")


def _products(words: DataFrame) -> np.ndarray:
    """Products of every two of the vectors ``steps``, ``changes`` and ``g``, summed over all words."""

    def run(batches):
        total = 0.0
        for batch in batches:
            vectors = [np.stack(batch[c].to_numpy()) for c in ("steps", "changes") if len(batch)]
            if vectors:
                m = np.column_stack([*vectors, batch["g"].to_numpy()])
                total = total + m.T @ m
        if np.ndim(total):
            yield pd.DataFrame({"products": [total.ravel()]})

    parts = words.select("steps", "changes", "g").mapInPandas(run, "products array<double>").collect()
    flat = np.sum([r["products"] for r in parts], axis=0)
    return flat.reshape((round(len(flat) ** 0.5),) * 2)


def _direction(products: np.ndarray, steps: int) -> np.ndarray:
    """L-BFGS direction as factors of the past steps, the past changes in slope, and the slope.

    ``products`` holds the products of these 2 * steps + 1 vectors, newest step first.
    """
    factors = np.zeros(2 * steps + 1)
    factors[-1] = -1.0
    alpha = np.zeros(steps)
    for i in range(steps):
        alpha[i] = products[i] @ factors / products[i, steps + i]
        factors[steps + i] -= alpha[i]
    if steps:
        factors *= products[0, steps] / products[steps, steps]
    for i in reversed(range(steps)):
        factors[i] += alpha[i] - products[steps + i] @ factors / products[i, steps + i]
    return factors


def _combined(factors: np.ndarray, steps: int) -> Column:
    """The sum of a word's past steps, changes in slope and slope, each times its factor."""
    vectors = [F.col("steps")[i] for i in range(steps)] + [F.col("changes")[i] for i in range(steps)] + [F.col("g")]
    return sum((F.lit(float(f)) * v for f, v in zip(factors, vectors)), F.lit(0.0))


def fit_words(learners: DataFrame, tolerance: float = 3e-6, max_steps: int = 200) -> DataFrame:
    """The optimum for the words: ``lexeme_id`` and ``e``, difficulty minus b.

    ``learners`` come from :func:`_learners` and are read once for each step.

    Slopes and steps are scaled by each word's own curvature at the start.  The
    search ends when the slope, as a vector over all words, is shorter than ``tolerance``.
    """

    def evaluated(moved: DataFrame) -> tuple[DataFrame, float]:
        """Words with the slope of the objective at ``e``, and the objective."""
        sums = _by_learner(learners, moved).mapInPandas(
            _word_sums, "lexeme_id string, loss double, slope double, bend double"
        )
        sums = sums.groupBy("lexeme_id").agg(*[F.sum(c).alias(c) for c in ("loss", "slope", "bend")])
        scale = F.coalesce("scale", 1 / F.sqrt(F.col("bend") + 1))
        table = written(moved.join(sums, "lexeme_id").withColumn("scale", scale).drop("bend"), "word-steps")
        total = table.agg(F.sum("loss"), F.sum("e"), F.sum(F.col("e") * F.col("e")), F.count("*")).first()
        mean = total[1] / total[3]
        slope = (F.col("slope") + F.col("e") - F.lit(mean)) * F.col("scale")
        change = F.when(F.col("g").isNotNull(), F.array(slope - F.col("g"))).otherwise(F.array().cast("array<double>"))
        table = table.withColumn("changes", F.slice(F.concat(change, "changes"), 1, MEMORY)).withColumn("g", slope)
        return table.drop("loss", "slope"), total[0] + (total[2] - total[1] * mean) / 2

    none = F.array().cast("array<double>")
    start = learners.select(F.inline("counts")).select("lexeme_id").distinct().select(
        "lexeme_id",
        F.lit(0.0).alias("e"),
        F.lit(None).cast("double").alias("scale"),
        F.lit(None).cast("double").alias("g"),
        none.alias("steps"),
        none.alias("changes"),
    )
    words, value = evaluated(start)
    for done in range(max_steps):
        steps = min(done, MEMORY)
        products = _products(words)
        if products[-1, -1] < tolerance**2:
            break
        factors = _direction(products, steps)
        expected = factors @ products[-1]
        share = 1.0
        while True:
            move = F.lit(share) * _combined(factors, steps)
            moved = words.select(
                "lexeme_id",
                (F.col("e") + F.col("scale") * move).alias("e"),
                "scale",
                "g",
                F.slice(F.concat(F.array(move), "steps"), 1, MEMORY).alias("steps"),
                "changes",
            )
            tried, reached = evaluated(moved)
            if reached <= value + 1e-4 * share * expected + 1e-12 * abs(value) or share < 1e-6:
                break
            share /= 2
        words, value = tried, reached
    return words.select("lexeme_id", "e")


def ability_and_difficulty(traces: DataFrame, tolerance: float = 3e-6) -> DataFrame:
    """Accuracy of every learner and word, as counted and against an average counterpart.

    No rows where all answers are right, or all wrong: then no optimum exists.
    """
    answers = written(answer_counts(traces), "answer-counts")
    total = answers.agg(F.sum("n"), F.sum("right")).first()
    columns = "kind string, id string, n_answers bigint, accuracy double, adjusted_accuracy double"
    if not total[1] or total[0] == total[1]:
        return traces.sparkSession.createDataFrame([], columns)
    by_learner = _learners(answers)
    words = fit_words(by_learner, tolerance)
    b = -words.agg(F.avg("e")).first()[0]
    learners = _by_learner(by_learner, words).mapInPandas(_learner_rows, "user_id string, ability double")

    def accuracies(kind: str, key: str, scores: DataFrame) -> DataFrame:
        counts = answers.groupBy(key).agg(F.sum("n").alias("n_answers"), F.sum("right").alias("_right"))
        return counts.join(scores, key).select(
            F.lit(kind).alias("kind"),
            F.col(key).alias("id"),
            "n_answers",
            (F.col("_right") / F.col("n_answers")).alias("accuracy"),
            (1 / (1 + F.exp(-F.col("score")))).alias("adjusted_accuracy"),
        )

    learner_scores = learners.select("user_id", (F.col("ability") + F.lit(b)).alias("score"))
    word_scores = words.select("lexeme_id", (-F.col("e")).alias("score"))
    return accuracies("learner", "user_id", learner_scores).unionByName(accuracies("lexeme", "lexeme_id", word_scores))
