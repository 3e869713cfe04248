"""Group spelling variants: words that differ by one letter, found in a reduced alphabet.

Hashing letters to a few symbols maps words to reduced words.  Words one edit
apart have reduced words at most one edit apart, and with few symbols all edits
of a reduced word can be listed.  The lists are joined with the reduced
vocabulary, and the words behind each match are compared as they are.

Each pair is looked for from one side, which leaves a third of the full
neighbourhood to list: an insertion is the other word's deletion, and of a
replacement, one side has the smaller symbol.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.llm.tables import documents
from retention_analytics.storage import written

_RUN = re.compile("[a-zÀ-ÿ]+")

# One in so many (document, word) pairs loses a letter.
TYPO_RATE = 97

# Words that a task counts before it passes the counts on.
HELD_WORDS = 300_000

# Multiplier of the reduced words' rolling hash.
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _with_typos(doc_id: int, words: list[str], rate: int, changes: Counter) -> None:
    """Notes in ``changes`` which of a document's words lose a letter, by a hash of both."""
    start = zlib.crc32(f"{doc_id}:".encode())
    hit = [w for w in set(words) if zlib.crc32(w.encode(), start) % rate == 0]
    for word in hit:
        at = zlib.crc32(word.encode(), start) % len(word)
        count = words.count(word)
        changes[word] -= count
        changes[word[:at] + word[at + 1 :]] += count


def _count_words(rate: int | None):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def finished() -> pa.RecordBatch:
            found = {w: n for w, n in counts.items() if n}
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"]
            )

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                # Lower case for A-Z alone: bytes.lower leaves other letters as they are.
                words = _RUN.findall((text.as_py() or "").encode().lower().decode())
                counts.update(words)
                if rate:
                    _with_typos(doc_id.as_py(), words, rate, counts)
                if len(counts) > HELD_WORDS:
                    yield finished()
                    counts.clear()
        yield finished()

    return count


def vocabulary(docs: DataFrame, min_length: int = 5, min_count: int = 3, typo_rate: int | None = None) -> DataFrame:
    """Words of the Latin alphabet in whole texts, with their number of occurrences n.

    Words are maximal runs of letters A-Z and U+00C0 to U+00FF; A-Z become lower
    case.  With ``typo_rate``, a letter is deleted from one in so many words of a
    document, the same ones in every run.  Null texts have no words.
    """
    texts = docs.select("doc_id", "text").where("text is not null")
    counts = texts.mapInArrow(_count_words(typo_rate), "word string, n long")
    counts = counts.groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count))


def _reduced(words: list[str], length: int, symbols: int) -> np.ndarray:
    """Symbols (from 1) of equally long words, one row per word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)
    return (codes % symbols + 1).astype(np.uint64)


def _edits(reduced: np.ndarray, symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the reduced words one edit away, as (row, key): deletions, and larger symbols."""
    rows, length = reduced.shape
    powers = _BASE ** np.arange(length, dtype=np.uint64)
    terms = reduced * powers
    shifted = np.zeros_like(terms)
    shifted[:, 1:] = reduced[:, 1:] * powers[:-1]
    total = terms.sum(axis=1, dtype=np.uint64)
    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
    after = shifted[:, ::-1].cumsum(axis=1, dtype=np.uint64)[:, ::-1] - shifted
    everyone = np.arange(rows)
    for at in range(length):
        # Deleting any symbol of a run of equal ones gives the same word.
        own = everyone if at == 0 else np.flatnonzero(reduced[:, at] != reduced[:, at - 1])
        yield own, before[own, at] + after[own, at]
        for more in range(1, symbols):
            own = np.flatnonzero(reduced[:, at] + np.uint64(more) <= symbols)
            yield own, total[own] + np.uint64(more) * powers[at]


def _keys(symbols: int, edited: bool):
    """Keys of the words' reduced forms, or of all their edits."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column("word").to_pylist(), dtype=object)
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            for length in np.unique(lengths):
                here = np.flatnonzero(lengths == length)
                reduced = _reduced(words[here], length, symbols)
                own = reduced * _BASE ** np.arange(length, dtype=np.uint64)
                found = [(np.arange(len(here)), own.sum(axis=1, dtype=np.uint64))]
                if edited:
                    found += _edits(reduced, symbols)
                for rows, keys in found:
                    taken = batch.take(pa.array(here[rows]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), *taken.columns], ["key", *taken.schema.names]
                    )

    return find


def near_words(words: DataFrame, symbols: int = 6) -> DataFrame:
    """Pairs of different words with exactly one letter inserted, deleted or replaced.

    ``words`` has word (each once) and n.  Every pair is returned in both
    orders: word, n, near, near_n.
    """
    listed = words.mapInArrow(_keys(symbols, False), "key long, word string, n long")
    edits = words.mapInArrow(_keys(symbols, True), "key long, word string, n long")
    other = listed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = edits.join(other.hint("shuffle_hash"), "key").where(F.levenshtein("word", "near", 1) == 1)
    # Words with the same reduced form find each other from both sides.
    pairs = pairs.select(
        F.least("word", "near").alias("a"),
        F.when(F.col("word") < F.col("near"), F.col("n")).otherwise(F.col("near_n")).alias("a_n"),
        F.greatest("word", "near").alias("b"),
        F.when(F.col("word") < F.col("near"), F.col("near_n")).otherwise(F.col("n")).alias("b_n"),
    )
    once = written(pairs.distinct(), "near-words")
    there = once.toDF("word", "n", "near", "near_n")
    return there.unionByName(once.toDF("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Each word with a form, and the last word that its forms lead to.

    A form occurs at least twice as often as its word, so paths end; each round
    doubles the steps that a word has taken.
    """
    links = written(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = links.join(ahead, "root", "left")
        moved = written(
            moved.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            "word-roots",
        )
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, min_ratio: int = 2, symbols: int = 6) -> DataFrame:
    """For every word, the more frequent near word that it is probably a variant of.

    ``words`` has word (each once) and n.  A word's form is its near word with
    the largest n (then the first in code-point order), if that n is at least
    ``min_ratio`` times its own; root is the last word that forms lead to, the
    word itself if it has none.  Also returns n_near, the number of near words,
    and form_n.
    """
    words = written(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = near_words(words, symbols).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = words.join(near, "word", "left")
    likely = -F.col("best.order") >= min_ratio * F.col("n")
    forms = written(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(likely, F.col("best.near")).alias("form"),
            F.when(likely, -F.col("best.order")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the corpus's words, some of which lose a letter first."""
    return spelling_variants(vocabulary(documents(spark, tables_dir), typo_rate=TYPO_RATE))
