import random
import re

from retention_analytics.llm.components import connected_components
from retention_analytics.llm.ngram_join import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def brute_force(texts, size, percent):
    sets = []
    for t in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    links = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return list(zip(map(len, sets), components(len(sets), links), strict=True))


def test_equals_brute_force(odd_documents, passages):
    rng = random.Random(5)
    # Made-up families of near copies: chains, stars without a centre, equal sets.
    texts = list(passages)
    for n in (40, 90, 160):
        base = [f"w{rng.randrange(5000)}" for _ in range(n)]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.choice((0, 1, 1, 2, 3, 4))):
                copy[rng.randrange(n)] = f"v{rng.randrange(5000)}"
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
        for _ in range(10):
            base[rng.randrange(n)] = f"u{rng.randrange(5000)}"
            texts.append(" ".join(base))
    texts += ["one two", "One  TWO", "one two three", "É a", "é a"]
    for size, percent in ((3, 90), (5, 80)):
        got = near_duplicates(odd_documents(texts), size, percent).collect()
        assert len(got) == len(texts)
        want = brute_force(texts, size, percent)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == dict(enumerate(want))


def test_empty_table(odd_documents):
    assert near_duplicates(odd_documents([])).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(50, i) for i in range(40, 60)] + [(7, 7), (3, 2), (71, 70)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {n: 0 for n in range(31)} | {n: 40 for n in range(40, 60)} | {70: 70, 71: 70}
    assert {r.node: r.component for r in got} == want
    assert len(got) == len(want)
