import random

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Builds documents from texts: extra and clashing columns, ids in order."""

    def build(texts, start=0):
        rows = [(start + i, t, "en", "a", None, i, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, begin long, seed string"
        )

    return build


@pytest.fixture
def passages():
    """Made-up texts that share passages, with copies, repeats and odd rows."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdefghé") for _ in range(rng.randint(1, 7))) for _ in range(300)]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    shared = [text(n) for n in (60, 75, 49, 130)]
    texts = [None, "", "   \n", "one", "a " * 400, "a " * 300, "b" * 350, "b" * 350]
    for _ in range(40):
        parts = [text(rng.randint(0, 80))]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(shared), text(rng.randint(0, 60))]
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    near = text(200).split(" ")
    for _ in range(12):
        copy = list(near)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    texts += [texts[20]] * 5
    rng.shuffle(texts)
    return texts
