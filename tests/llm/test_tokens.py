import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from retention_analytics.llm.chunks import default_tokenizer
from retention_analytics.llm.encoder import text_encoder
from retention_analytics.llm.packing import best_fit, pack_pieces, packed_documents
from retention_analytics.llm.token_counts import prefix_counter, stored_counts, token_counts

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'re", "'", "'ll ", "é", "1", "23", "!!", "<|endoftext|>", "\x1c", "\xa0", "日本", "aaaa", "²"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(200)]
    return [None, "", "word" * 3000, "many words " * 900, *made]


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_counts_equal_the_tokenizer(odd_documents, texts, ids):
    got = {r.doc_id: r for r in token_counts(odd_documents(texts), default_tokenizer(), (5, 512)).collect()}
    assert {k: r.n_tokens for k, r in got.items()} == {i: len(x) for i, x in enumerate(ids)}
    assert got[3].fits[1] == len(" ".join(["many words"] * 256))


def test_counts_at_every_prefix(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    plain = [t for t in texts[4:60] if "<|" not in t]
    for text, counts in zip(plain, prefix_counter(default_tokenizer())(plain), strict=True):
        for size in range(len(text) + 1):
            assert counts.at(size) == len(tokenizer.encode(text[:size], add_special_tokens=False).ids)


def test_stored_counts_answer_any_prefix_and_budget(odd_documents, texts):
    path = default_tokenizer()
    rows = {r.doc_id: r for r in token_counts(odd_documents(texts), path).collect()}
    plain = [i for i, t in enumerate(texts) if i != 2 and "<|" not in (t or "")][:40]
    for i, counts in zip(plain, prefix_counter(path)([texts[i] or "" for i in plain]), strict=True):
        stored = stored_counts(path, texts[i], rows[i].chunk_ends)
        size = len(texts[i] or "")
        assert stored.total == rows[i].n_tokens
        assert [stored.at(n) for n in range(0, size, 1 + size // 20)] == [
            counts.at(n) for n in range(0, size, 1 + size // 20)
        ]
        assert [stored.fitting(b) for b in (0, 3, 9, 700)] == [counts.fitting(b) for b in (0, 3, 9, 700)]


def test_encoder_gives_the_tokenizers_ids(texts, ids):
    encode = text_encoder(default_tokenizer())
    assert [encode(t or "").tolist() for t in texts] == ids
    many_spaces = " " * 2_000_000 + "x"
    tokenizer = Tokenizer.from_file(default_tokenizer())
    assert encode(many_spaces).tolist() == tokenizer.encode(many_spaces, add_special_tokens=False).ids


def test_packed_documents_hold_every_token_once(odd_documents, texts, ids):
    rows = packed_documents(odd_documents(texts), capacity=64).collect()
    pieces, places = defaultdict(dict), defaultdict(list)
    for r in rows:
        pieces[r.doc_id][r.piece] = r
        places[r.sequence_id].append((r.offset, r.length))
    for doc, own in enumerate(ids):
        at = 0
        for n in range(len(pieces[doc])):
            r = pieces[doc][n]
            part = np.array([*own, 0][at : at + r.length], "<u4")
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(part.tobytes()))
            assert n == 0 or r.length == 64
            at += r.length
        assert at == len(own) + 1
    for bins in places.values():
        assert [o for o, _ in sorted(bins)] == [sum(n for _, n in sorted(bins)[:i]) for i in range(len(bins))]
        assert sum(n for _, n in bins) <= 64
    assert packed_documents(odd_documents([])).collect() == []


def test_underfull_bins_of_many_nodes_are_merged(spark, monkeypatch):
    monkeypatch.setattr("retention_analytics.llm.packing.PIECES_PER_NODE", 3)
    rng = random.Random(9)
    sizes = [rng.randint(1, 40) for _ in range(200)]
    rows = pack_pieces(spark.createDataFrame(list(enumerate(sizes)), "item long, length long"), 100).collect()
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    assert sorted(r["length"] for r in rows) == sorted(sizes)
    for bins in places.values():
        bins.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(bins, bins[1:], strict=False))
        assert bins[0][0] == 0 and sum(bins[-1]) <= 100
    assert len(places) < 67  # one bin for each node's three items and no merging would be more


def test_bins_without_a_partner_are_tried_further_up(spark, monkeypatch):
    monkeypatch.setattr("retention_analytics.llm.packing.PIECES_PER_NODE", 3)
    sizes = [20 if i % 25 == 0 else 90 for i in range(300)]
    rows = pack_pieces(spark.createDataFrame(list(enumerate(sizes)), "item long, length long"), 100).collect()
    fills = defaultdict(int)
    for r in rows:
        fills[r.sequence_id] += r["length"]
    assert sum(fills.values()) == sum(sizes) and max(fills.values()) <= 100
    assert sum(n <= 50 for n in fills.values()) <= 1


def test_best_fit_takes_the_fullest_bin():
    bins, offsets, fills = best_fit(np.array([6, 5, 4, 5]), 10)
    assert (bins.tolist(), offsets.tolist(), fills.tolist()) == ([0, 1, 0, 1], [0, 0, 6, 5], [10, 10])


def test_sequences_hold_the_tokens_themselves(odd_documents, texts, ids):
    parts = defaultdict(list)
    for r in packed_documents(odd_documents(texts), capacity=64).collect():
        assert len(r.ids) == 4 * r.length
        parts[r.doc_id].append((r.start, bytes(r.ids)))
    for doc, own in enumerate(ids):
        assert np.frombuffer(b"".join(p for _, p in sorted(parts[doc])), "<u4").tolist() == [*own, 0]
