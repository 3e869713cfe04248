"""Spelling variants against a comparison of every two words."""

import random
import re
import zlib
from collections import Counter

import pytest

from retention_analytics.llm import spelling


def _count(rows, rate):
    counts = Counter()
    for doc_id, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in word)
            h = zlib.crc32(f"{doc_id}:{word}".encode())
            if rate and h % rate == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    return {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def _brute_force(counts):
    out = {}
    for word, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if _one_edit(word, v)]
        best = min(near, default=(0, None))
        form = best[1] if -best[0] >= 2 * n else None
        out[word] = [form, word, n, len(near), -best[0] if form else None]
    for word, row in out.items():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {w: tuple(r) for w, r in out.items()}


def _found(frame):
    rows = [tuple(r) for r in frame.select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: r[1:] for r in rows}


@pytest.fixture
def texts():
    """Made-up words with misspellings, some of them of long words and of words in one letter."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéÉö×") for _ in range(rng.randint(4, 9))) for _ in range(60)]
    words += ["Aaaaaa", "aaaaaaa", "aaaaaaaa", "z" * 40, "z" * 41, "z" * 30 + "y" + "z" * 9, "ab" * 15, "ab" * 15 + "a"]
    texts = [None, "", "1234 ...", "x"]
    for _ in range(120):
        line = []
        for _ in range(60):
            word = rng.choice(words[: rng.randint(1, len(words))])
            if rng.random() < 0.3:
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "a", "É", word[at] + "b"]) + word[at + 1 :]
            line.append(word)
        texts.append(rng.choice([" ", "\n", "-", "1"]).join(line))
    return texts


@pytest.mark.parametrize("rate", [None, 5, spelling.TYPO_RATE])
@pytest.mark.parametrize("symbols", [2, 6])
def test_equals_brute_force(odd_documents, texts, rate, symbols):
    docs = odd_documents(texts).repartition(5)
    counts = _count([(r["doc_id"], r["text"]) for r in docs.collect()], rate)
    words = spelling.vocabulary(docs, typo_rate=rate)
    assert {r["word"]: r["n"] for r in words.collect()} == counts
    found = _found(spelling.spelling_variants(words, symbols=symbols))
    assert found == _brute_force(counts)
    assert any(r[0] for r in found.values())


def test_empty_table(odd_documents):
    assert spelling.spelling_variants(spelling.vocabulary(odd_documents(["x"]).where("false"))).count() == 0


def test_chain_of_forms_ends_at_the_root(spark):
    counts = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48, "bbbbb": 96, "ccccc": 5}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = _found(spelling.spelling_variants(words))
    assert {w: r[1] for w, r in found.items()} == {w: "bbbbb" for w in counts} | {"ccccc": "ccccc"}
