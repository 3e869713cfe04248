"""Token counts at every prefix of a text, by dynamic programming.

The count at a chunk's end is the count at its start plus its own tokens.
Inside a chunk, the tokens of a prefix are those of a shorter prefix plus one
last token: the only one that no merge would have joined with its neighbour.
So one pass over a text answers how many tokens any prefix has, and how much of
the text fits a budget, without encoding it again.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.llm.chunks import ChunkTokenizer, chunk_tokenizer, default_tokenizer, white
from retention_analytics.llm.encoder import byte_alphabet
from retention_analytics.llm.tables import documents


class Merges:
    """When the merges of a BPE join neighbours, and what it makes of a word's prefixes."""

    def __init__(self, model: dict, byte_of: dict[str, int]):
        self.rank: dict[tuple[bytes, bytes], int] = {}
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self.longest = 1
        for n, merge in enumerate(model["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (bytes(byte_of[c] for c in token) for token in pair)
            self.rank[left, right] = n
            self.halves[left + right] = (left, right)
            self.longest = max(self.longest, len(left) + len(right))

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """What stands at a token's edge while it is built, each with the rank of the merge that ends it."""
        found, until = [(token, math.inf)], math.inf
        while token in self.halves:
            until = self.rank[self.halves[token]]
            token = self.halves[token][side]
            found.append((token, until))
        return found

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """No merge joins the two tokens' edges before each has grown past it.

        Of two merges of one rank, the one further left comes first.
        """
        rights = self._edge(right, 0)
        for a, a_ends in self._edge(left, 1):
            for b, b_ends in rights:
                n = self.rank.get((a, b))
                if n is not None and n < a_ends and n <= b_ends:
                    return False
        return True

    def prefix_counts(self, word: bytes) -> list[int]:
        """Tokens of word[:i], for every i."""
        counts, last = [0], [b""]
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                token = word[start:end]
                known = end - start == 1 or token in self.halves
                if known and (not start or self.stay_apart(last[start], token)):
                    break
            counts.append(counts[start] + 1)
            last.append(token)
        return counts


class PrefixCounts:
    """Exact token counts at the prefixes of one text."""

    def __init__(self, tokenizer: ChunkTokenizer, merges: Merges, chunks: list[str], ends: Iterable[int] | None = None):
        self.tokenizer, self.merges, self.chunks = tokenizer, merges, chunks
        self.tokens = [0, *(accumulate(tokenizer.cache[c] for c in chunks) if ends is None else ends)]

    @property
    def total(self) -> int:
        return self.tokens[-1]

    def _inside(self, k: int) -> list[int]:
        """Tokens of the text up to each character of chunk ``k``."""
        chunk, base = self.chunks[k], self.tokens[k]
        if self.tokenizer.special and self.tokenizer.special.fullmatch(chunk):
            raise ValueError("a special token has no prefix")
        counts = [self._up_to(k)]
        for word, _ in self.tokenizer.tokenizer.pre_tokenizer.pre_tokenize_str(chunk):
            data = bytes(_ALPHABET[c] for c in word)
            inner = self.merges.prefix_counts(data)
            if data in (b"'re", b"'ve", b"'ll"):
                inner[2] = 2  # half an ending is split as a quote and a letter
            ends = [i for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]
            counts += [base + inner[i] for i in ends]
            base += inner[-1]
        if k and white(chunk[0]) and white(self.chunks[k - 1]):
            counts[1] = self._run(k - 1, chunk[0])
        return counts

    def _run(self, k: int, last: str) -> int:
        """Tokens up to the end of chunk ``k`` and one more character, all white space that the cut makes one run."""
        return self.tokens[k] + self.merges.prefix_counts((self.chunks[k] + last).encode())[-1]

    def _up_to(self, k: int) -> int:
        """Tokens of the first ``k`` chunks as a text of their own."""
        if k > 1 and white(self.chunks[k - 1]) and white(self.chunks[k - 2]):
            return self._run(k - 2, self.chunks[k - 1])
        return self.tokens[k]

    def fitting(self, budget: int) -> int:
        """Characters of the longest prefix, up to the first chunk that doesn't fit, of at most ``budget`` tokens."""
        k = bisect_right(self.tokens, budget) - 1
        size = sum(map(len, self.chunks[:k]))
        if k == len(self.chunks):
            return size
        if self.tokenizer.special and self.tokenizer.special.fullmatch(self.chunks[k]):
            return size
        return size + max(i for i, n in enumerate(self._inside(k)) if n <= budget)

    def at(self, size: int) -> int:
        """Tokens of the text's first ``size`` characters."""
        for k, chunk in enumerate(self.chunks):
            if size < len(chunk):
                return self._inside(k)[size] if size else self._up_to(k)
            size -= len(chunk)
        return self.total


_ALPHABET = byte_alphabet()
_merges: dict[str, Merges] = {}


def _tokenizer_and_merges(path: str) -> tuple[ChunkTokenizer, Merges]:
    tokenizer = chunk_tokenizer(path)
    if path not in _merges:
        _merges[path] = Merges(tokenizer.model, _ALPHABET)
    return tokenizer, _merges[path]


def stored_counts(path: str, text: str | None, chunk_ends: Iterable[int]) -> PrefixCounts:
    """The counts at any prefix of a text, from its ``chunk_ends`` and without encoding it again."""
    tokenizer, merges = _tokenizer_and_merges(path)
    return PrefixCounts(tokenizer, merges, tokenizer.chunks(text or ""), chunk_ends)


def prefix_counter(path: str):
    """A function from a list of texts to their ``PrefixCounts``."""
    tokenizer, merges = _tokenizer_and_merges(path)

    def count(texts: list[str]) -> Iterator[PrefixCounts]:
        for at in range(0, len(texts), 256):
            chunked = [tokenizer.chunks(t) for t in texts[at : at + 256]]
            tokenizer.learn(chunked)
            for chunks in chunked:
                yield PrefixCounts(tokenizer, merges, chunks)
            tokenizer.forget(chunked)

    return count


def token_counts(docs: DataFrame, tokenizer_path: str, budgets: tuple[int, ...] = (512,)) -> DataFrame:
    """Token count of every text, and how many characters of it fit each budget.

    ``tokenizer_path`` names a tokenizers file with a byte-level BPE that every
    executor can read.  Special strings in a text count as one token, and no
    token is added.  Returns doc_id, n_bytes, n_tokens, fits (array, one entry a
    budget) and chunk_ends (array, the count at each chunk's end) for each row of
    ``docs``; a null text is empty.  ``stored_counts`` answers other prefixes and
    budgets from chunk_ends.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer_path)
        for batch in batches:
            found = [
                (c.total, [c.fitting(b) for b in budgets], np.array(c.tokens[1:], np.int32))
                for c in counter(batch.column("text").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("n_bytes"),
                    pa.array([n for n, _, _ in found], pa.int64()),
                    pa.array([f for _, f, _ in found], pa.list_(pa.int64())),
                    pa.array([e for _, _, e in found], pa.list_(pa.int32())),
                ],
                ["doc_id", "n_bytes", "n_tokens", "fits", "chunk_ends"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, fits array<long>, chunk_ends array<int>")


def token_count_report(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of every document and of its prefixes that end with a chunk, and whether it exceeds 512."""
    path = tokenizer_path or default_tokenizer()
    return token_counts(documents(spark, tables_dir), path).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
        F.col("fits")[0].alias("chars_within_limit"),
        "chunk_ends",
    )
