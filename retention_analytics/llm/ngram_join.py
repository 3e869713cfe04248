"""Link documents whose word n-gram sets are nearly equal: a prefix-filter join.

Every document's n-grams are put in one order, rare ones first.  Two sets as
similar as asked for must then share an n-gram among their first few, so
documents are joined on these prefixes alone.  Sizes, the places of the shared
n-gram, and a 512-bit parity sketch of the sets (two sets differ in at least as
many elements as their sketches in bits) rule out most other pairs; the sets
themselves settle the rest, once per pair.

A prefix n-gram that many documents share would make pairs without end, so the
join goes in two steps.  First each document is compared with one document of
each group only.  That connects groups of copies.  Then documents of one group
are compared if they are still apart.  Documents with equal sets are one from
the start.  No link that would connect two components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.llm.components import connected_components
from retention_analytics.llm.packed_texts import PACKED, grown_texts, shrunk_texts
from retention_analytics.llm.rolling import Spans, mix, rows_of, signed, text_blocks, words
from retention_analytics.llm.tables import documents
from retention_analytics.storage import written

# Counters of the sketch that orders n-grams by how rare they are.  Its size is
# fixed, so it can be sent to every task.
COUNTERS = 1 << 18
_CHUNK = 1 << 12
_SKETCH = [f"s{i}" for i in range(8)]


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int):
    """Distinct shingles of each text: (row, shingle), in order of both."""
    prints, begins, _ = words(data, offsets, fold=True)
    spans = Spans(prints)
    row = rows_of(begins, np.arange(len(prints)))
    grams = spans.windows(size)
    own = np.flatnonzero(row[: len(grams)] == row[size - 1 :]) if len(grams) else np.zeros(0, np.int64)
    n = np.diff(begins)
    short = np.flatnonzero((n > 0) & (n < size))
    rows = np.concatenate([row[own], short])
    grams = np.concatenate([grams[own], spans.of(begins[short], begins[short + 1])])
    order = np.lexsort((grams, rows))
    rows, grams = rows[order], grams[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])
    return rows[new], grams[new]


def _count(size: int):
    """Counts of a task's shingles by counter, in chunks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch):
                _, grams = _shingles(data, offsets, size)
                total += np.bincount((grams % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        if total.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(0, COUNTERS, _CHUNK)), pa.array(total.reshape(-1, _CHUNK).tolist())],
                ["chunk", "counts"],
            )

    return count


def gram_counts(texts: DataFrame, size: int) -> np.ndarray:
    """How many documents have a shingle of each counter, over all of ``texts``."""
    each = texts.mapInArrow(_count(size), "chunk long, counts array<long>")
    summed = each.select("chunk", F.posexplode("counts")).groupBy("chunk", "pos").agg(F.sum("col").alias("n"))
    total = np.zeros(COUNTERS, np.int64)
    for row in summed.groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("pos", "n"))).alias("n")).collect():
        total[row.chunk : row.chunk + _CHUNK] = [x.n for x in row.n]
    return total


def _signatures(size: int, percent: int, counts):
    """Set size, set identity, sketch and prefix of every text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = counts.value
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                n = rows.stop - rows.start
                row, grams = _shingles(data, offsets, size)
                bounds = np.searchsorted(row, np.arange(n + 1))
                sums = [np.append(np.uint64(0), np.cumsum(mix(grams ^ np.uint64(k)))) for k in (1, 2)]
                keys = [signed(s[bounds[1:]] - s[bounds[:-1]]) for s in sums]
                bits = np.bincount(row * 512 + (grams >> np.uint64(55)).astype(np.int64), minlength=n * 512) & 1
                sketch = np.packbits(bits.reshape(n, 512).astype(bool), axis=1).view(np.int64)
                order = np.lexsort((grams, common[(grams % np.uint64(COUNTERS)).astype(np.int64)], row))
                count = np.diff(bounds)
                reach = count - (count * percent + 99) // 100 + 1
                place = np.arange(len(row)) - np.repeat(bounds[:-1], count)
                first = place < np.repeat(reach, count)
                ends = np.append(0, np.cumsum(first))[bounds].astype(np.int32)
                prefix = pa.ListArray.from_arrays(ends, pa.array(signed(grams[order][first])))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[rows],
                        pa.array(count),
                        *map(pa.array, keys),
                        *(pa.array(np.ascontiguousarray(sketch[:, i])) for i in range(8)),
                        prefix,
                    ],
                    ["doc_id", "n", "key1", "key2", *_SKETCH, "prefix"],
                )

    return sign


def _with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a range of n-grams whose n-gram another row has too.

    The first and the last n-gram of the range stay, as they may go on in the next one.
    """
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    grams = table.column("gram").to_numpy()
    order = np.argsort(grams, kind="stable")
    ordered = grams[order]
    same = ordered[1:] == ordered[:-1]
    keep = np.append(True, same) | np.append(same, True)
    yield from table.take(order[keep]).to_batches(max_chunksize=50_000)


def _similar(size: int, percent: int):
    """The pairs of packed texts whose sets are similar enough."""

    def sets(batch: pa.RecordBatch, side: str) -> list[np.ndarray]:
        texts = pa.RecordBatch.from_arrays([batch.column(f"{side}_{c}") for c in ("size", "packed")], ["size", "packed"])
        found = []
        for rows, data, offsets in text_blocks(grown_texts(texts)):
            row, grams = _shingles(data, offsets, size)
            found += np.split(grams, np.searchsorted(row, np.arange(1, rows.stop - rows.start)))
        return found

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                some = batch.slice(begin, 500)
                alike = []
                for a, b in zip(sets(some, "a"), sets(some, "b"), strict=True):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    alike.append(100 * common >= percent * (len(a) + len(b) - common))
                yield some.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return verify


def _side(frame: DataFrame, name: str) -> DataFrame:
    return frame.select(*(F.col(c).alias(c if c == "gram" else f"{name}_{c}") for c in frame.columns))


def _may_link(percent: int) -> Column:
    """Whether sizes and the places of a shared n-gram leave room for the similarity."""
    shared = F.least(F.col("x_n") - F.col("x_pos"), F.col("y_n") - F.col("y_pos"))
    return shared * (100 + percent) >= percent * (F.col("x_n") + F.col("y_n"))


def _sketches_agree(percent: int) -> Column:
    """Sets this similar differ in at most (1 - t) / (1 + t) of their elements."""
    differ = sum((F.bit_count(F.col(f"x_{s}").bitwiseXOR(F.col(f"y_{s}"))) for s in _SKETCH), F.lit(0))
    return differ * (100 + percent) <= (100 - percent) * (F.col("x_n") + F.col("y_n"))


def _verified(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    Only texts of pairs are shuffled, packed: they take a fraction of the room of their sets.
    """
    pairs = written(pairs, "candidate-pairs")
    involved = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    involved = texts.where("text is not null").join(written(involved, "candidates"), "doc_id")
    packed = written(involved.mapInArrow(shrunk_texts, PACKED), "candidate-texts")
    left, right = (packed.toDF(side, f"{side}_size", f"{side}_packed") for side in "ab")
    both = pairs.join(left, "a").join(right, "b")
    return both.mapInArrow(_similar(size, percent), "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links between sets of word shingles.

    ``docs`` has doc_id and text; other columns are ignored.  A document's set
    has its distinct shingles of ``size`` words, with A-Z in lower case; a
    shorter text is one shingle.  Two documents link if their sets share at
    least ``percent`` of their union.  Returns doc_id, n_shingles and
    component_id (the smallest doc_id that links lead to, itself included) for
    each row with a doc_id.  A text without words has no shingle and no link.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    counts = spark.sparkContext.broadcast(gram_counts(texts, size))
    schema = "doc_id long, n long, key1 long, key2 long, " + ", ".join(f"{s} long" for s in _SKETCH)
    signed_docs = written(
        texts.mapInArrow(_signatures(size, percent, counts), f"{schema}, prefix array<long>"), "shingle-signatures"
    )
    equal = signed_docs.where("n > 0").groupBy("key1", "key2").agg(F.min("doc_id").alias("first_doc"))
    members = signed_docs.select("doc_id", "n", "key1", "key2").join(equal, ["key1", "key2"], "left")
    copies = written(members.where("doc_id <> first_doc").select("doc_id").distinct(), "equal-sets")
    first = signed_docs.where("n > 0").join(copies, "doc_id", "left_anti")
    grams = first.select(F.posexplode("prefix").alias("pos", "gram"), "doc_id", "n")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grams = grams.repartitionByRange(buckets, "gram", "doc_id").mapInArrow(_with_neighbours, grams.schema)
    grams = written(grams, "shared-prefixes")
    sketches = signed_docs.select("doc_id", *_SKETCH).dropDuplicates(["doc_id"])

    # The document with the rarest n-grams behind it stands for its group.
    centre = grams.groupBy("gram").agg(F.min(F.struct("pos", "doc_id", "n")).alias("y")).select("gram", "y.*")
    near = _side(grams, "x").join(_side(centre, "y"), "gram").where(F.col("x_doc_id") != F.col("y_doc_id"))
    pairs = near.where(_may_link(percent)).select("x_doc_id", "x_n", "y_doc_id", "y_n").distinct()
    pairs = pairs.join(_side(sketches, "x"), "x_doc_id").join(_side(sketches, "y"), "y_doc_id")
    pairs = _ordered_pairs(pairs.where(_sketches_agree(percent)))
    links = written(_verified(texts, pairs, size, percent), "links-to-centres")
    groups = connected_components(links)

    labelled = grams.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
    mixed = labelled.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = labelled.join(mixed.where("low < high").select("gram"), "gram").join(sketches, "doc_id")
    apart = written(apart, "prefixes-apart")
    left, right = _side(apart, "x").alias("l"), _side(apart, "y").alias("r")
    met = left.join(
        right,
        (F.col("l.gram") == F.col("r.gram"))
        & (F.col("x_component") < F.col("y_component"))
        & _may_link(percent)
        & _sketches_agree(percent),
    )
    more = _verified(texts, _ordered_pairs(met), size, percent)
    groups = connected_components(links.unionByName(more))

    found = members.join(groups.withColumnRenamed("node", "first_doc"), "first_doc", "left")
    return found.select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component", F.when(F.col("n") > 0, F.col("first_doc")), "doc_id").alias("component_id"),
    )


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    least, greatest = F.least("x_doc_id", "y_doc_id"), F.greatest("x_doc_id", "y_doc_id")
    return pairs.select(least.alias("a"), greatest.alias("b")).distinct()


def ngram_join_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by links at nine tenths of their three-word shingles."""
    return near_duplicates(documents(spark, tables_dir), size=3, percent=90)
