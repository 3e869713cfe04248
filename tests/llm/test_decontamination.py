"""Benchmark items in documents, against an edit-distance search of every whole text."""

import random

import pytest

from retention_analytics.llm.decontamination import benchmark_matches


def _alignments(text, item, edits):
    """(edits, end, begin) of the best alignment at each end, the shortest of equals."""
    row = [(0, -j) for j in range(len(text) + 1)]
    for i, c in enumerate(item, 1):
        new = [(i, 0)]
        for j, t in enumerate(text, 1):
            ways = (row[j - 1][0] + (c != t), row[j - 1][1]), (row[j][0] + 1, row[j][1]), (new[-1][0] + 1, new[-1][1])
            new.append(min(ways))
        row = new
    return [(n, end, -begin) for end, (n, begin) in enumerate(row) if n <= edits]


def _search(texts, items, error_rate):
    out = set()
    for d, text in enumerate(texts):
        for i, item in items:
            if not text or not item:
                continue
            a, b = text.encode().lower(), item.encode().lower()
            taken = []
            for n, end, begin in sorted(_alignments(a, b, int(len(b) * error_rate))):
                if all(end <= x or begin >= y for x, y, _ in taken):
                    taken.append((begin, end, n))
            out |= {(d, i, *t) for t in taken}
    return out


def _edited(rng, text, edits):
    for _ in range(edits):
        k = rng.randrange(len(text))
        text = text[:k] + rng.choice(["", "x", text[k] + "y"]) + text[k + 1 :]
    return text


@pytest.mark.parametrize("error_rate", [0.05, 0.2])
def test_equals_search_of_whole_texts(spark, odd_documents, error_rate):
    rng = random.Random(3)

    def made(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    items = [made(n) for n in (3, 9, 11, 12, 20, 23, 24, 40, 61, 130)] + ["two plus 2", "ab" * 12, "é", None, ""]
    texts = [None, "", "a", "We say two plus 2, TWO PLUS 2.", "ab" * 60, "abab x" * 9, "É é"]
    for _ in range(40):
        parts = [made(rng.randrange(30))]
        for _ in range(rng.randrange(5)):
            item = rng.choice([t for t in items if t])
            parts += [_edited(rng, item, rng.randrange(1 + int(1.4 * error_rate * len(item)))), made(rng.randrange(9))]
        texts.append("".join(parts))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = [tuple(r) for r in benchmark_matches(odd_documents(texts), benchmark, error_rate).collect()]
    assert len(got) == len(set(got))
    assert set(got) == _search(texts, list(enumerate(items)), error_rate)


def test_an_item_twice_whatever_else_the_benchmark_holds(spark, odd_documents):
    rng = random.Random(4)
    item, other = ("".join(rng.choice("abcdefghij ") for _ in range(n)) for n in (90, 4000))
    text = f"{item} and {item}"
    benchmark = spark.createDataFrame([(1, item), (2, other)], "item_id long, text string")
    got = {tuple(r) for r in benchmark_matches(odd_documents([text]), benchmark).collect()}
    assert got == {(0, 1, 0, 90, 0), (0, 1, 95, 185, 0)}
