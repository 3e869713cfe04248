"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: lower case, accents dropped, look-alike letters of
other scripts and digits that stand for letters read as Latin letters, and
punctuation as spaces.  An Aho-Corasick automaton then finds all lexicon
entries in one pass.  Entries match where a word starts, so one stem covers its
endings.  Hits inside exception phrases don't count.  The weights of the hits
are summed, normalised by length and turned into a probability.

The lexicon starts from a few insults and learns further stems, in whatever
language, from labelled documents: those that toxic documents have far more
often than chance allows.
"""

from __future__ import annotations

import math
import string
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.llm.rolling import Spans, mix, rows_of, signed, text_blocks, words
from retention_analytics.llm.tables import documents
from retention_analytics.sources.tables import table_path
from retention_analytics.storage import written

# Insults that need no learning, and their weight where no other is learnt.
SEEDS = ("idiot", "moron", "stupid", "imbecile", "scumbag", "pathetic", "worthless", "disgusting", "loser", "trash")
SEED_WEIGHT = 2.0
# Fingerprints by which copies are found, and the min-hashes in each.
_KEYS, _HASHES = 8, 16
# Phrases in which such a word is no insult.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "trash collection", "sore loser rule")

# Letters of Cyrillic and Greek that look like Latin ones, and digits and signs used for letters.
_LOOKS = dict(zip("аеорсухіѕјкмтвнαοειкνρτυ", "aeopcyxisjkmtbhaoeiknptu", strict=True))
_DIGITS = dict(zip("01345@$7", "oieas" + "as" + "t", strict=True))


def _folding() -> dict[int, str]:
    table = {c: " " for c in map(ord, string.punctuation + string.whitespace)}
    table |= {c: chr(c).lower() for c in range(ord("A"), ord("Z") + 1)}
    for c in [*range(0xC0, 0x250), *range(0x370, 0x460), *range(0xFF01, 0xFF5F)]:
        plain = unicodedata.normalize("NFKD", chr(c))[0].lower()
        table[c] = _LOOKS.get(plain, plain)
    table |= {ord(a): b for a, b in _DIGITS.items()}
    return table


_FOLD = _folding()


def fold(text: str) -> str:
    """The text as it reads, in plain lower-case letters and spaces, with a space at each end."""
    return f" {text.translate(_FOLD)} "


def _terms(folded: str) -> set[str]:
    """What a lexicon could hold of a text: word starts of four to six letters, and whole words."""
    found = set()
    for word in set(folded.split()):
        if len(word) > 2 and len(word) < 25:
            found.add(f" {word} ")
            found.update(f" {word[:n]}" for n in range(4, min(6, len(word)) + 1))
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by folded entry, exception phrases, and the logistic curve of the normalised sum."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), 0.0))
        found.make_automaton()
        return found


def lexicon_sum(automaton: ahocorasick.Automaton, text: str) -> float:
    """Weights of the text's hits outside exception phrases, over the root of its length."""
    folded = fold(text)
    hits = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)] if len(automaton) else []
    if not hits:
        return 0.0
    spared = [(a, b) for a, b, w in hits if not w]
    total = sum(w for a, b, w in hits if w and not any(x <= a and b <= y for x, y in spared))
    return total / math.sqrt(1 + folded.count(" ") / 100)


def _sums(model: ToxicityModel, kept: list[str], name: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            found = [lexicon_sum(automaton, t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in kept), pa.array(found, pa.float64())], [*kept, name])

    return score


def _copy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of each text of which near copies share at least one.

    Each stands for several min-hashes taken together, so that pages of one template
    differ.  Texts of under 64 words have too few shingles for that and are compared whole.
    """
    for batch in batches:
        for rows, data, offsets in text_blocks(batch):
            n = rows.stop - rows.start
            prints, begins, _ = words(data, offsets, fold=True)
            triples = Spans(prints).windows(3)
            row = rows_of(begins, np.arange(len(prints)))
            own = np.flatnonzero(row[: len(triples)] == row[2:])
            least = np.full((n, _HASHES * _KEYS), np.iinfo(np.uint64).max, np.uint64)
            place = (triples[own] % np.uint64(_HASHES * _KEYS)).astype(np.int64)
            np.minimum.at(least, (row[own], place), triples[own])
            keys = mix(least).reshape(n, _KEYS, _HASHES).sum(axis=2, dtype=np.uint64)
            few = np.diff(begins) < 64
            keys[few] = Spans(prints).of(begins[:-1], begins[1:])[few, None]
            lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * _KEYS, pa.array(signed(keys.ravel())))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], lists], ["doc_id", "keys"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            counts[toxic].update(_terms(fold(text)))
    # A term that no toxic text of this task has may still be in another task's.
    terms = list(counts[0].keys() | counts[1].keys())
    for at in range(0, len(terms), 50_000):
        part = terms[at : at + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), *(pa.array([c[t] for t in part], pa.int64()) for c in counts)], ["term", "clean", "toxic"]
        )


def _learnt_weights(terms: DataFrame, n_clean: int, n_toxic: int, most: int) -> dict[str, float]:
    """Entries that toxic texts have more often than chance allows, the strongest first, none inside another."""
    rate = F.lit(n_toxic / (n_clean + n_toxic))
    expected = (F.col("toxic") + F.col("clean")) * rate
    # Chernoff's bound on the chance of so many toxic texts, as a negative logarithm.
    surprise = F.col("toxic") * F.log(F.col("toxic") / expected) - F.col("toxic") + expected
    likely = terms.where(F.col("toxic") >= 3)
    least = math.log(max(1, likely.count())) + 3
    found = likely.where((F.col("toxic") > 2 * expected) & (surprise > least))
    found = found.orderBy(surprise.desc(), "term").limit(most).collect()
    weights: dict[str, float] = {}
    for r in found:
        if not any(r.term.startswith(t) or t.startswith(r.term) for t in weights):
            odds = (r.toxic + 0.5) / (n_toxic + 1) / ((r.clean + 0.5) / (n_clean + 1))
            weights[r.term] = math.log(odds)
    return weights


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a ridge logistic curve, by Newton's method."""
    design, beta = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 1e-2 * beta
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2), gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000, most_terms: int = 2_000) -> ToxicityModel:
    """Fit lexicon and curve on labelled documents (doc_id, text; doc_id, toxic 0 or 1).

    At most ``most_labels`` labels are used, drawn by a hash of doc_id, and at
    most ``most_terms`` entries are learnt; these bound what the driver holds.
    Copies and near copies count once, by the smallest doc_id, lest a copied
    text's own words pass for insults.  Without labels of both kinds the model has its first entries only.
    """
    seeds = {f" {s}": SEED_WEIGHT for s in SEEDS}
    drawn = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_labels)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
    texts = texts.groupBy("doc_id").agg(F.min(F.struct("toxic", "text")).alias("first")).select("doc_id", "first.*")
    texts = written(texts, "labelled-texts")
    firsts = texts.mapInArrow(_copy_keys, "doc_id long, keys array<long>")
    for n in range(_KEYS):
        firsts = firsts.groupBy(F.col("keys")[n]).agg(F.min(F.struct("doc_id", "keys")).alias("first")).select("first.*")
    texts = texts.join(written(firsts.select("doc_id"), "different-texts"), "doc_id", "left_semi")
    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel(seeds)
    terms = texts.select("text", "toxic").mapInArrow(_count_terms, "term string, clean long, toxic long")
    terms = terms.groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    learnt = _learnt_weights(written(terms.where("toxic > 0"), "toxic-terms"), sizes[0], sizes[1], most_terms)
    # Insults that the labels don't show weigh as much as the usual learnt one.
    usual = float(np.median([*learnt.values()])) if learnt else SEED_WEIGHT
    rest = {s: usual for s in seeds if not any(s.startswith(t) or t.startswith(s) for t in learnt)}
    model = ToxicityModel(learnt | rest)
    sums = texts.mapInArrow(_sums(model, ["toxic"], "total"), "toxic int, total double").toPandas()
    slope, offset = _logistic(sums["total"].to_numpy(float), sums["toxic"].to_numpy(float))
    return ToxicityModel(model.weights, slope=slope, offset=offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) for every row of ``docs``; a null text scores as an empty one."""
    sums = docs.select("doc_id", "text").mapInArrow(_sums(model, ["doc_id"], "total"), "doc_id long, total double")
    return sums.select("doc_id", (1 / (1 + F.exp(-(model.slope * F.col("total") + model.offset)))).alias("score"))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a quarter of the documents takes no part in learning."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out)
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
