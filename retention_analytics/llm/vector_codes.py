"""Compress vectors to a few bytes: product quantization in exact integers.

A vector is cut into parts, and each part is coded by the nearest entry of its
codebook.  The parts are laid out once along a Hilbert curve and cut into flat
blocks, which hold near parts together and store the smallest box around them
and their sum.  In each round, distances between boxes and entries leave a short
list of entries for a block; only those are compared with its parts.  If one
entry is left, the whole block counts by its sum.

All arithmetic is in integers, so results don't depend on how Spark deals the
rows.  Codebooks have a fixed size and travel with the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.sources.tables import table_path
from retention_analytics.storage import written

BLOCK = 128

_BLOCKS = (
    "part int, rows array<long>, ids array<long>, labels array<long>, "
    "values binary, low binary, high binary, total binary"
)


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Vectors as integers floor(scale * x), with a number per row of the table.

    ``vectors`` has vec_id, label and embedding.  Vectors that are missing or
    hold a missing or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    return kept.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("whole"),
    )


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (a row of integers below 2 ** bits) on a Hilbert curve, as uint64.

    Skilling's transform: undo the curve's turns from the highest bit down, then
    read the bits of all axes together.
    """
    x = points.astype(np.uint64).T.copy()
    high = np.uint64(1 << (bits - 1))
    bit = high
    while bit > 1:
        below = bit - np.uint64(1)
        for axis in x:
            turned = (axis & bit) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(turned, below, swap)
            axis ^= swap
        bit >>= np.uint64(1)
    x[:] = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    bit = high
    while bit > 1:
        flips ^= np.where((x[-1] & bit) != 0, bit - np.uint64(1), np.uint64(0))
        bit >>= np.uint64(1)
    x ^= flips
    place = np.zeros_like(x[0])
    for shift in reversed(range(bits)):
        for axis in x:
            place = (place << np.uint64(1)) | ((axis >> np.uint64(shift)) & np.uint64(1))
    return place


def _on_curve(parts: int, low: np.ndarray, high: np.ndarray):
    """One row per part of each vector, with its place on the part's curve."""
    width = len(low) // parts
    axes = min(width, 63)
    bits = min(63 // axes, 16)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = batch.column("whole").flatten().to_numpy().reshape(batch.num_rows, parts, width)
            for part in range(parts):
                own = slice(part * width, part * width + axes)
                span = np.maximum(high[own] - low[own], 1).astype(float)
                cells = ((whole[:, part, :axes] - low[own]) / span * (2**bits - 1)).astype(np.int64)
                values = whole[:, part]
                columns = [
                    pa.array(np.full(batch.num_rows, part, np.int32)),
                    pa.array(hilbert_index(cells, bits).astype(np.int64)),
                    *(batch.column(c) for c in ("row", "vec_id", "label")),
                    pa.array([v.tobytes() for v in values], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["part", "place", "row", "vec_id", "label", "values"])

    return place


def _cut_blocks(stored: str):
    """Blocks of consecutive parts with their box and sum; ``stored`` is a type that holds every component."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column("part").to_numpy()
            breaks = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            blocks = []
            for first, last in zip(breaks[:-1], breaks[1:]):
                for begin in range(first, last, BLOCK):
                    own = batch.slice(begin, min(BLOCK, last - begin))
                    values = np.frombuffer(b"".join(own.column("values").to_pylist()), np.int64)
                    values = values.reshape(own.num_rows, -1)
                    blocks.append(
                        (
                            int(part[begin]),
                            *(own.column(c).to_pylist() for c in ("row", "vec_id", "label")),
                            values.astype(stored).tobytes(),
                            *(m.tobytes() for m in (values.min(axis=0), values.max(axis=0), values.sum(axis=0))),
                        )
                    )
            if blocks:
                longs = pa.list_(pa.int64())
                types = [pa.int32(), longs, longs, longs, *[pa.binary()] * 4]
                names = [field.split()[0] for field in _BLOCKS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*blocks), types)], names)

    return cut


def _short_list(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Entries that are nearest to some point of the box, and perhaps others, in order."""
    nearest = np.maximum(np.maximum(low - entries, entries - high), 0)
    farthest = np.maximum(np.abs(entries - low), np.abs(entries - high))
    return np.flatnonzero((nearest**2).sum(axis=1) <= (farthest**2).sum(axis=1).min())


def _blocks(batches: Iterator[pa.RecordBatch], books: np.ndarray, stored: str) -> Iterator[tuple]:
    """Each block as its batch, place in it, part, values and short list of entries."""
    for batch in batches:
        for i, part in enumerate(batch.column("part").to_pylist()):
            low, high = (np.frombuffer(batch.column(c)[i].as_py(), np.int64) for c in ("low", "high"))
            values = np.frombuffer(batch.column("values")[i].as_py(), stored).reshape(-1, len(low))
            yield batch, i, part, values, _short_list(low, high, books[part])


def _nearest(values: np.ndarray, entries: np.ndarray, exact: str) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the first of the nearest entries, and the squared distance to it."""
    values, entries = values.astype(exact), entries.astype(exact)
    distances = (values**2).sum(axis=1)[:, None] - 2 * (values @ entries.T) + (entries**2).sum(axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(values)), nearest].astype(np.int64)


def _entry_sums(books: np.ndarray, stored: str, exact: str):
    """Sum and number (at position -1) of the parts that each entry is nearest to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(books.shape, np.int64)
        counts = np.zeros(books.shape[:2], np.int64)
        for batch, i, part, values, listed in _blocks(batches, books, stored):
            if len(listed) == 1:
                sums[part, listed[0]] += np.frombuffer(batch.column("total")[i].as_py(), np.int64)
                counts[part, listed[0]] += len(values)
                continue
            codes = listed[_nearest(values, books[part][listed], exact)[0]]
            np.add.at(sums[part], codes, values)
            counts[part] += np.bincount(codes, minlength=counts.shape[1])
        part, entry = counts.nonzero()
        totals = np.column_stack([counts[part, entry], sums[part, entry]])
        width = totals.shape[1]
        columns = [np.repeat(part, width), np.repeat(entry, width), np.tile(np.arange(width) - 1, len(part)), totals.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "position", "total"])

    return run


def _codes(books: np.ndarray, stored: str, exact: str):
    """The nearest entry of each part, with its squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, part, values, listed in _blocks(batches, books, stored):
            nearest, errors = _nearest(values, books[part][listed], exact)
            own = [batch.column(c)[i].values for c in ("rows", "ids", "labels")]
            found = [np.full(len(values), part), listed[nearest], errors]
            yield pa.RecordBatch.from_arrays(
                [*own, *[pa.array(c, pa.int64()) for c in found]], ["row", "vec_id", "label", "part", "code", "error"]
            )

    return run


def vector_codes(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position within the part).

    ``vectors`` has vec_id, label and embedding; other columns are ignored.
    Codebooks start as the parts of the vectors with the smallest vec_ids.  Each
    round assigns every part to its nearest entry (the first of equals) and
    moves entries to the floor of their parts' mean; unused entries stay.

    Returns vec_id, label, codes (an entry per part) and error (the squared
    distances summed over the parts), a row per vector.  Left out are vectors
    that are missing or have a missing or non-finite component, and those whose
    length differs from the first vector's, which must be a multiple of
    ``parts``.  Rows that share a vec_id are separate vectors.
    """
    whole = written(whole_vectors(vectors, scale), "whole-vectors")
    first = [r["whole"] for r in whole.orderBy(F.col("vec_id").asc_nulls_last(), "row").limit(entries).collect()]
    empty = vectors.sparkSession.createDataFrame([], "vec_id long, label long, codes array<int>, error long")
    if not first:
        return empty, np.zeros((parts, 0, 0), np.int64)
    width = len(first[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    whole = whole.where(F.size("whole") == width)
    books = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, parts, width // parts).transpose(1, 0, 2)

    ranges = whole.select(F.posexplode("whole")).groupBy("pos").agg(F.min("col").alias("low"), F.max("col").alias("high"))
    low, high = np.array([(r["low"], r["high"]) for r in ranges.orderBy("pos").collect()], np.int64).T
    largest = max(-int(low.min()), int(high.max())) + 1
    if 4 * width * largest**2 >= 2**63:
        raise ValueError("squared distances between these vectors exceed 64 bits; use a smaller scale")
    # Floats multiply matrices much faster, and are exact up to 2 ** 53.
    exact = "f8" if 4 * width * largest**2 < 2**53 else "i8"
    stored = "i2" if largest < 2**15 else "i8"

    placed = whole.mapInArrow(
        _on_curve(parts, low, high), "part int, place long, row long, vec_id long, label long, values binary"
    )
    # The row number splits places that very many parts share.
    placed = placed.repartitionByRange("part", "place", "row").sortWithinPartitions("part", "place", "row")
    blocks = written(placed.mapInArrow(_cut_blocks(stored), _BLOCKS), "vector-blocks")

    for _ in range(rounds):
        sums = blocks.mapInArrow(_entry_sums(books, stored, exact), "part long, entry long, position long, total long")
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for r in sums.groupBy("part", "entry", "position").agg(F.sum("total").alias("total")).collect():
            totals[r["part"], r["entry"], r["position"] + 1] = r["total"]
        counts = totals[..., :1]
        books = np.where(counts > 0, totals[..., 1:] // np.maximum(counts, 1), books)

    coded = blocks.mapInArrow(
        _codes(books, stored, exact), "row long, vec_id long, label long, part long, code long, error long"
    )
    in_order = F.array_sort(F.collect_list(F.struct("part", "code")))
    joined = coded.groupBy("row", "vec_id", "label").agg(in_order.alias("codes"), F.sum("error").alias("error"))
    return joined.select("vec_id", "label", F.col("codes.code").cast("array<int>").alias("codes"), "error"), books


def vector_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of each embedding, the error of its label, and a digest of the codebooks."""
    codes, books = vector_codes(spark.read.parquet(table_path(tables_dir, "embeddings")))
    codes = written(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    two_digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.array_join(two_digits, "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
