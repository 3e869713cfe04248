"""Find benchmark items inside documents, also slightly changed ones.

Q-gram lemma filtering: a region that differs from an item of m characters by
at most e edits still shares m + 1 - q (e + 1) of its q-grams, all on nearly
the same diagonal (place in the document less place in the item).  Shared
q-grams are counted in overlapping bands of diagonals, as wide as the item's
edits need.  Bands that reach the bound are verified by alignment within the band.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.llm.rolling import LOWER, rows_of, text_blocks
from retention_analytics.llm.tables import documents
from retention_analytics.sources.tables import table_path

# Length of q-grams; items too short for it have shorter ones.
Q = 12
# Benchmark text sent to every task at a time.
BLOCK_BYTES = 8 << 20
_SLOTS = 1 << 22
# An edit in the costs of an alignment, which also hold where it begins.
_EDIT = 1 << 40
_FOUND = "doc_id long, item_id long, begin long, end long, edits int"


def _grams(data: np.ndarray, q: int) -> np.ndarray:
    """An integer for every q-gram: its first eight bytes, mixed with the others."""
    n = len(data) - q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    data = np.append(data, np.zeros(16, np.uint8))
    head, tail = (np.ndarray((n,), "<u8", data, offset=k, strides=(1,)) for k in (0, 8))
    head = head & np.uint64((1 << 8 * min(q, 8)) - 1)
    tail = tail & np.uint64((1 << 8 * max(q - 8, 0)) - 1)
    return head * np.uint64(0x9E3779B97F4A7C15) ^ (tail + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(42)).astype(np.int64)


class _GramIndex:
    """Where the q-grams of some items are, for one length of q-grams."""

    def __init__(self, texts: list[np.ndarray], items: np.ndarray, q: int):
        self.q = q
        grams = [_grams(texts[i], q) for i in items]
        item = np.repeat(items, [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.item, self.place = item[order], place[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.slots = np.zeros(_SLOTS, bool)
        self.slots[_slot(self.grams)] = True

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Text, item and diagonal of every shared q-gram; diagonals count from the text's start."""
        grams = _grams(data, self.q)
        at = np.flatnonzero(self.slots[_slot(grams)])
        known = np.searchsorted(self.grams, grams[at])
        fits = known < len(self.grams)
        fits[fits] = self.grams[known[fits]] == grams[at[fits]]
        at, known = at[fits], known[fits]
        row = rows_of(offsets, at)
        inside = at + self.q <= offsets[row + 1]
        at, known, row = at[inside], known[inside], row[inside]
        count = self.count[known]
        entry = np.repeat(self.first[known] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.stack([np.repeat(row, count), self.item[entry], np.repeat(at - offsets[row], count) - self.place[entry]])


class BenchmarkIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.texts = [LOWER[np.frombuffer(t.encode(), np.uint8)] for _, t in items]
        sizes = np.array([len(t) for t in self.texts])
        self.edits = (sizes * error_rate).astype(np.int64)
        # The longest q-grams of which at least one outlives all edits.
        q = np.clip(sizes // (self.edits + 1), 1, Q)
        self.bound = np.maximum(sizes + 1 - q * (self.edits + 1), 1)
        self.indexes = [_GramIndex(self.texts, np.flatnonzero(q == k), int(k)) for k in np.unique(q)]

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(row, item, begin, end, edits) of every place where a text holds an item."""
        data = LOWER[data]
        row, item, diagonal = np.concatenate([index.hits(data, offsets) for index in self.indexes], axis=1)
        # Shared q-grams of one place lie on at most edits + 1 diagonals, so in one of two overlapping bands.
        band = diagonal // (self.edits[item] + 1)
        keys = np.stack([np.tile(row, 2), np.tile(item, 2), np.append(band, band - 1)])
        keys = keys[:, np.lexsort(keys[::-1])]
        begin = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[: keys.shape[1]])
        count = np.diff(np.append(begin, keys.shape[1]))
        bands = keys[:, begin[count >= self.bound[keys[1, begin]]]].T.tolist()
        for (r, i), group in groupby(bands, lambda key: key[:2]):
            text = data[offsets[r] : offsets[r + 1]]
            found, low, high = [], None, None
            for _, _, b in group:
                if high is not None and b > high + 1:
                    found += self.alignments(text, i, low, high)
                    low = None
                low, high = b if low is None else low, b
            found += self.alignments(text, i, low, high)
            for begin_at, end, edits in _apart(found):
                yield r, i, begin_at, end, edits

    def alignments(self, text: np.ndarray, item: int, first: int, last: int) -> list[tuple[int, int, int]]:
        """(edits, end, begin) of the item's best alignment at each end, within neighbouring bands.

        Of alignments with equally few edits, the shortest counts.
        """
        pattern, edits = self.texts[item], int(self.edits[item])
        # An alignment leaves the diagonal of a shared q-gram by at most its edits.
        low, high = first * (edits + 1) - edits, (last + 2) * (edits + 1) + edits
        low, high = max(low, -edits), min(high, len(text) - len(pattern) + edits + 1)
        # Cell j of row i is text place low + i + j; its cost is edits * _EDIT - begin.
        places = np.arange(low, high)
        far = (len(pattern) + 1) * _EDIT
        cost = np.where((places >= 0) & (places <= len(text)), -places, far)
        ways = np.arange(len(places)) * _EDIT
        # Text under each cell, with a value beside it that no byte has.
        around = np.full(len(places) + len(pattern), -1, np.int16)
        begin, end = max(low, 0), min(low + len(around), len(text))
        around[begin - low : end - low] = text[begin:end]
        for i, c in enumerate(pattern.tolist()):
            under = around[i : i + len(places)]
            step = np.where(under < 0, far, cost + (under != c) * _EDIT)
            step[:-1] = np.minimum(step[:-1], cost[1:] + _EDIT)
            # Extra characters in the text: the cheapest cell to the left, plus the way.
            cost = np.minimum.accumulate(step - ways) + ways
            cost[places + i + 1 > len(text)] = far
        number = -(-cost // _EDIT)
        at = np.flatnonzero(number <= edits)
        return list(
            zip(number[at].tolist(), (places[at] + len(pattern)).tolist(), (number[at] * _EDIT - cost[at]).tolist())
        )


def _apart(found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """(begin, end, edits) of alignments that don't overlap, those with the fewest edits first, then the earliest."""
    taken: list[tuple[int, int, int]] = []
    for edits, end, begin in sorted(found):
        k = bisect(taken, (begin, end, edits))
        if (k == 0 or taken[k - 1][1] <= begin) and (k == len(taken) or taken[k][0] >= end):
            taken.insert(k, (begin, end, edits))
    return taken


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks of a bounded size; only one block is on the driver at a time."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """Where documents hold benchmark items with at most ``error_rate`` edits a byte.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  A-Z count as
    a-z.  Returns doc_id, item_id, begin, end (bytes of the UTF-8 text) and
    edits, one row for each place; documents without a match have none.  Places
    of one item don't overlap: those with fewer edits go first, then earlier
    ones.  Items of any length are found; null and empty texts match nothing.
    The benchmark is compared in blocks of 8 MB, each with all documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("octet_length(text) > 0")
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("octet_length(text) > 0")
    spark = docs.sparkSession
    found = spark.createDataFrame([], _FOUND)
    for block in _blocks(items):
        index = spark.sparkContext.broadcast(BenchmarkIndex(block, error_rate))
        found = found.unionByName(texts.mapInArrow(_find(index), _FOUND))
    return found


def _find(index):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        schema = pa.schema(
            [("doc_id", pa.int64()), ("item_id", pa.int64()), ("begin", pa.int64()), ("end", pa.int64()), ("edits", pa.int32())]
        )
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for rows, data, offsets in text_blocks(batch):
                found = [
                    {"doc_id": ids[rows.start + r], "item_id": int(own.ids[i]), "begin": b, "end": e, "edits": n}
                    for r, i, b, e, n in own.matches(data, offsets)
                ]
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    return find


def decontamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place in the corpus that holds a benchmark item."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return benchmark_matches(documents(spark, tables_dir), benchmark)
