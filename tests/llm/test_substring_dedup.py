import re

from retention_analytics.llm.substring_dedup import without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, length):
    words = [WORD.findall(t or "") for t in texts]
    first = {}
    for d, w in enumerate(words):
        for i in range(len(w) - length + 1):
            first.setdefault(tuple(w[i : i + length]), d)
    kept = []
    for d, w in enumerate(words):
        gone = set()
        for i in range(len(w) - length + 1):
            if first[tuple(w[i : i + length])] < d:
                gone.update(range(i, i + length))
        kept.append(" ".join(x for i, x in enumerate(w) if i not in gone))
    return kept


def test_equals_brute_force(odd_documents, passages):
    for length, gram in ((50, 25), (20, 9)):
        got = without_repeated_passages(odd_documents(passages), length, gram).collect()
        assert {r.doc_id: r.kept for r in got} == dict(enumerate(brute_force(passages, length)))
        assert len(got) == len(passages)


def test_repeated_rows_and_missing_ids_are_no_earlier_documents(spark):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = without_repeated_passages(docs).collect()
    assert sorted((r.doc_id or 0, len(r.kept) > 0) for r in got) == [(0, True), (1, True), (1, True), (2, False)]


def test_empty_table(odd_documents):
    assert without_repeated_passages(odd_documents([])).collect() == []
