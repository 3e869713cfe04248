"""Remove byte strings that repeat anywhere in the corpus: a distributed suffix array.

A suffix array puts equal strings next to each other.  Here Spark samples
splitters and range-partitions the suffixes by their leading tokens, each
bucket sorts its own by multikey quicksort, and neighbours are compared.  It
runs twice, so that a byte of text does not cost a row:

1. Sampled suffixes.  Every window of ``length`` bytes hangs on a seed (the
   least fingerprint among its shorter grams), and windows in a run share one.
   The suffixes at these runs are sorted by two tokens: the seed, and a
   fingerprint of all the bytes the run covers.  Runs with a seed of their own
   repeat nothing, unless the seed comes again inside the run.  Runs equal in both tokens repeat the first of them whole.
2. All suffixes of the runs that are left, mostly those that share a seed with a
   run of other bytes.  Their bytes are sorted and compared themselves.

A bucket can't see whether its first and last seed go on in the next bucket.
What is still open there is compared across buckets in a last step, one row
per bucket and string.  A string that a third of the corpus shares is spread
over as many buckets as it fills.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.llm.rolling import byte_values, seed_runs, signed, text_blocks
from retention_analytics.llm.spans import kept_spans, merged_spans
from retention_analytics.llm.tables import documents
from retention_analytics.storage import written

_RUNS = "seed long, around long, doc_id long, begin long, windows long, again boolean"
_RUN_NAMES = ["seed", "around", "doc_id", "begin", "windows", "again"]


def multikey_order(keys: list, n: int) -> np.ndarray:
    """Order of ``n`` rows by successive keys; only rows still tied look at the next key.

    ``keys`` are functions that take row numbers and return one key column.
    Rows tied in every key keep their order.
    """
    order = np.arange(n)
    tied = np.arange(n)  # places in ``order`` that are not settled
    group = np.zeros(n, np.int64)
    for key in keys:
        values = key(order[tied])
        by = np.lexsort((values, group))
        order[tied] = order[tied][by]
        values, group = values[by], group[by]
        new = np.ones(len(tied), bool)
        new[1:] = (values[1:] != values[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        tied, group = tied[~alone], group[~alone]
        if not len(tied):
            break
    return order


def _sampled_suffixes(gram: int, length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for rows, data, offsets in text_blocks(batch):
                seed, around, row, begin, count, again = seed_runs(byte_values(data), offsets, gram, length)
                arrays = [signed(seed), signed(around), ids[rows][row], begin, count]
                arrays = [*(pa.array(a, pa.int64()) for a in arrays), pa.array(again)]
                yield pa.RecordBatch.from_arrays(arrays, _RUN_NAMES)

    return find


def _changes(*columns: np.ndarray) -> np.ndarray:
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _at_border(seeds: np.ndarray) -> np.ndarray:
    """Rows of the first and the last seed of a sorted bucket."""
    return (seeds == seeds[0]) | (seeds == seeds[-1])


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort a bucket of sampled suffixes; tell runs that repeat from runs to look at closely."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    columns = [np.asarray(table.column(n)) for n in _RUN_NAMES]
    order = multikey_order([lambda r, c=c: c[r] for c in columns[:4]], len(table))
    seed, around, doc, begin, count, again = (c[order] for c in columns)
    new_seed, new_run = _changes(seed), _changes(seed, around)
    first = np.flatnonzero(new_run)[np.cumsum(new_run) - 1]
    repeat = (doc != doc[first]) | (begin != begin[first])
    variants = np.bincount(np.cumsum(new_seed) - 1, new_run)[np.cumsum(new_seed) - 1]
    look = new_run & (again | (variants > 1) | _at_border(seed))
    keep = repeat | look
    arrays = [pa.array(c[keep], pa.int64()) for c in (seed, doc, begin, count)]
    yield pa.RecordBatch.from_arrays(
        [*arrays, pa.array(repeat[keep])], ["seed", "doc_id", "begin", "windows", "repeated"]
    )


def _cut_runs(length: int):
    """The bytes that each open run covers."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: dict[str, list] = {"seed": [], "doc_id": [], "begin": [], "content": []}
            for doc, text, runs in zip(*(batch.column(n) for n in ("doc_id", "text", "runs")), strict=True):
                data = text.as_py().encode()
                for run in runs.as_py():
                    out["seed"].append(run["seed"])
                    out["doc_id"].append(doc.as_py())
                    out["begin"].append(run["begin"])
                    out["content"].append(data[run["begin"] : run["begin"] + run["windows"] + length - 1])
            yield pa.RecordBatch.from_pydict(
                out,
                pa.schema([("seed", pa.int64()), ("doc_id", pa.int64()), ("begin", pa.int64()), ("content", pa.binary())]),
            )

    return cut


def _compare_suffixes(length: int):
    """Sort all suffixes of a bucket's runs by their first ``length`` bytes; find repeats.

    Rows with a null ``string`` are settled.  Others are the first of their
    string here, but the string may also stand in another bucket.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("begin", pa.int64()), ("string", pa.binary())])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        seeds, docs, begins = (table.column(n).to_numpy() for n in ("seed", "doc_id", "begin"))
        contents = table.column("content").to_pylist()
        sizes = np.array([len(c) for c in contents])
        data = np.frombuffer(b"".join(contents) + bytes(8), np.uint8)
        count = np.maximum(sizes - (length - 1), 0)
        run = np.repeat(np.arange(len(sizes)), count)
        inner = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(np.cumsum(sizes) - sizes, count) + inner
        if not len(at):
            return
        doc, begin, border = docs[run], begins[run] + inner, np.isin(seeds[run], [seeds.min(), seeds.max()])
        # Eight bytes at a time; the last word overlaps the one before.
        places = [*range(0, length - 8, 8), max(0, length - 8)]
        eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
        words = [lambda r, p=p: eight[at[r] + p] for p in places]
        order = multikey_order([*words, lambda r: doc[r], lambda r: begin[r]], len(at))
        at, doc, begin, border = (x[order] for x in (at, doc, begin, border))
        new = np.zeros(len(at), bool)
        new[0] = True
        for p in places:
            w = eight[at + p]
            new[1:] |= w[1:] != w[:-1]
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        repeat = (doc != doc[first]) | (begin != begin[first])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[repeat]), pa.array(begin[repeat]), pa.nulls(int(repeat.sum()), pa.binary())], schema=schema
        )
        for part in np.array_split(np.flatnonzero(new & border), 1 + int((new & border).sum()) // 10_000):
            strings = [data[a : a + length].tobytes() for a in at[part]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[part]), pa.array(begin[part]), pa.array(strings, pa.binary())], schema=schema
            )

    return compare


def repeated_strings(docs: DataFrame, length: int = 100, gram: int = 32) -> DataFrame:
    """Maximal byte spans covered by strings of ``length`` bytes that also start earlier.

    ``docs`` has doc_id and text; other columns are ignored.  Earlier means a
    smaller doc_id, or a smaller start in the same document.  Returns one row
    per document with repeats: doc_id, removed (array of byte spans of the
    UTF-8 text, end exclusive).  Texts that are null or shorter than ``length``
    hold no such string; rows without a doc_id are left out; rows that share a
    doc_id count as one document.  ``length`` is at least 8.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    long_texts = texts.where(F.octet_length("text") >= length)
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = written(
        long_texts.mapInArrow(_sampled_suffixes(gram, length), _RUNS)
        .repartitionByRange(buckets, "seed", "around", "doc_id", "begin")
        .mapInArrow(_compare_runs, "seed long, doc_id long, begin long, windows long, repeated boolean"),
        "compared-runs",
    )
    whole = runs.where("repeated").select(
        "doc_id", "begin", (F.col("begin") + F.col("windows") + (length - 1)).alias("end")
    )
    open_runs = runs.where("not repeated").groupBy("doc_id")
    open_runs = open_runs.agg(F.collect_list(F.struct("seed", "begin", "windows")).alias("runs"))
    contents = written(
        long_texts.join(open_runs, "doc_id").mapInArrow(
            _cut_runs(length), "seed long, doc_id long, begin long, content binary"
        ),
        "open-runs",
    )
    suffixes = written(
        contents.repartitionByRange(buckets, "seed", "content", "doc_id", "begin").mapInArrow(
            _compare_suffixes(length), "doc_id long, begin long, string binary"
        ),
        "compared-suffixes",
    )
    across = suffixes.where("string is not null")
    first = across.groupBy("string").agg(F.min(F.struct("doc_id", "begin")).alias("first"), F.count("*").alias("times"))
    late = across.join(first.where("times > 1"), "string").where(F.struct("doc_id", "begin") > F.col("first"))
    single = suffixes.where("string is null").unionByName(late.select("doc_id", "begin", "string"))
    return merged_spans(whole.unionByName(single.select("doc_id", "begin", (F.col("begin") + length).alias("end"))))


def without_repeated_strings(docs: DataFrame, length: int = 100, gram: int = 32) -> DataFrame:
    """Every document's bytes without the strings that also start earlier.

    Returns doc_id, n_bytes, removed (byte spans, null if none) and kept
    (binary: a cut may fall inside a character), a row per row of ``docs``.  A
    null text is empty.
    """
    spans = written(repeated_strings(docs, length, gram), "repeated-strings")
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("content")
    ).join(spans, "doc_id", "left")
    found = found.withColumn("n_bytes", F.octet_length("content").cast("long"))
    pieces = F.transform(
        kept_spans(F.col("removed"), F.col("n_bytes")),
        lambda s: F.hex(F.substring(F.col("content"), s["begin"].cast("int") + 1, (s["end"] - s["begin"]).cast("int"))),
    )
    kept = F.when(F.col("removed").isNull(), F.col("content")).otherwise(F.unhex(F.array_join(pieces, "")))
    return found.select("doc_id", "n_bytes", "removed", kept.alias("kept"))


def suffix_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes and spans each document loses, and a digest of what stays."""
    removed = without_repeated_strings(documents(spark, tables_dir))
    return removed.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
