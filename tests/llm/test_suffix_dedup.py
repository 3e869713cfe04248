import numpy as np

from retention_analytics.llm.suffix_dedup import multikey_order, without_repeated_strings


def brute_force(texts, length):
    seen, kept = set(), []
    for t in texts:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            s = data[i : i + length]
            if s in seen:
                gone[i : i + length] = True
            seen.add(s)
        runs = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        kept.append((bytes(np.frombuffer(data, np.uint8)[~gone]), runs))
    return kept


def test_equals_brute_force(odd_documents, passages):
    for length, gram in ((100, 32), (30, 12)):
        got = without_repeated_strings(odd_documents(passages), length, gram).collect()
        assert len(got) == len(passages)
        want = brute_force(passages, length)
        assert {r.doc_id: (bytes(r.kept), len(r.removed or [])) for r in got} == dict(enumerate(want))


def test_one_string_over_many_buckets(odd_documents):
    texts = [f"{i:03d}" + "common passage " * 12 + f"{i:03d}" * (i % 3) for i in range(150)]
    got = without_repeated_strings(odd_documents(texts)).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == {i: k for i, (k, _) in enumerate(brute_force(texts, 100))}


def test_repeated_rows_do_not_remove_themselves(spark):
    text = "".join(f"{i} " for i in range(100))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = without_repeated_strings(docs).collect()
    assert sorted((r.doc_id or 0, len(r.kept) > 0) for r in got) == [(0, True), (1, True), (1, True), (2, False)]


def test_multikey_order_sorts_by_successive_keys():
    rng = np.random.default_rng(3)
    a, b, c = (rng.integers(0, 4, 200) for _ in range(3))
    order = multikey_order([lambda r: a[r], lambda r: b[r], lambda r: c[r]], 200)
    assert order.tolist() == np.lexsort((c, b, a)).tolist()


def test_empty_table(odd_documents):
    assert without_repeated_strings(odd_documents([])).collect() == []
