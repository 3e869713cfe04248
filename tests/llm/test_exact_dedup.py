"""Exact copies against a grouping of whole texts in memory."""

import hashlib
from collections import defaultdict

import pytest

from retention_analytics.llm import exact_dedup

WHITE = str.maketrans("", "", " \t\n\x0b\x0c\r")


def _brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(WHITE)].append((-len(text or ""), doc_id))
    out = {}
    for bare, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            out[doc_id] = (keep, len(members), doc_id == keep, hashlib.sha256(bare.encode()).hexdigest())
    return out


def _found(docs):
    rows = exact_dedup.exact_copies(docs).collect()
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], bytes(r["digest"]).hex()) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture
def copies(passages):
    texts = list(passages)
    texts += [t.replace(" ", "\n") for t in texts[:30] if t] + [t.replace(" ", "  ", 1) for t in texts[10:30] if t]
    # No white space here: U+00A0 and U+0085 are text.
    texts += ["same text"] * 90 + ["sametext ", " same text", "same text", "same\u0085text", "x" * 300_000, "é é"]
    return texts


@pytest.mark.parametrize("held", [exact_dedup.HELD_BYTES, 0])
def test_equals_brute_force(odd_documents, copies, monkeypatch, held):
    monkeypatch.setattr(exact_dedup, "HELD_BYTES", held)
    docs = odd_documents(copies).repartition(7)
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert _found(docs) == _brute_force(rows)


def test_hot_digests_are_dealt_over_salts(odd_documents, copies, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SALTS", 3)
    monkeypatch.setattr(exact_dedup, "HOT_SHARE", 50)
    docs = odd_documents(copies).repartition(40)
    assert _found(docs) == _brute_force([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "ab"), (None, "a  b"), (2, None), (3, ""), (None, "c")], "doc_id long, text string")
    rows = sorted(exact_dedup.exact_copies(docs).collect(), key=str)
    ab = [r for r in rows if r["group_size"] == 3]
    assert len(ab) == 3 and sum(r["kept"] for r in ab) == 1
    assert {r["keep_id"] for r in ab} == {None}  # "a  b" has the most characters
    assert sum(r["kept"] for r in rows) == 3
    kept = exact_dedup.without_exact_copies(docs)
    assert [tuple(r) for r in kept.collect()] == [(2, None)]


def test_empty_table_and_columns(odd_documents):
    docs = odd_documents(["x"])
    assert exact_dedup.exact_copies(docs.where("false")).count() == 0
    assert exact_dedup.without_exact_copies(docs).columns == docs.columns
