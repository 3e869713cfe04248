"""Remove passages that repeat across documents: seed and extend.

Every window of ``length`` consecutive words hangs on a winnowed seed (the
least fingerprint among its shorter word grams), so documents that share a
passage share its seeds.  Documents are joined on seeds.  Where the text
around a shared seed is the same in both, the match extends over all of it at
once; elsewhere it is extended window by window.  Windows that match merge
into maximal repeats.  Matches are looked up by fingerprint against the first
document that has them, never as pairs of documents, so a passage that a third
of the corpus shares costs one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.llm.packed_texts import PACKED, grown_texts, shrunk_texts
from retention_analytics.llm.rolling import Spans, rows_of, seed_runs, signed, text_blocks, words
from retention_analytics.llm.spans import kept_spans, merged_spans
from retention_analytics.llm.tables import documents
from retention_analytics.storage import written

WORD_BREAKS = "[ \\t\\n\\x0B\\f\\r]+"

_SEEDS = "seed long, around long, doc_id long, begin long, windows long"
_WINDOWS = "print1 long, print2 long, doc_id long, begin long"


def _seeds(gram: int, length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for rows, data, offsets in text_blocks(batch):
                prints, begins, _ = words(data, offsets)
                seed, around, row, begin, count, _ = seed_runs(prints, begins, gram, length)
                arrays = [signed(seed), signed(around), ids[rows][row], begin, count]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a, pa.int64()) for a in arrays], ["seed", "around", "doc_id", "begin", "windows"]
                )

    return find


def _windows(length: int):
    """Two fingerprints of every window that starts in one of the row's ``runs``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            runs = batch.column("runs")
            bounds = np.asarray(runs.offsets)
            fields = runs.values.flatten()
            first, count = (np.asarray(f).astype(np.int64) for f in fields)
            for rows, data, offsets in text_blocks(grown_texts(batch)):
                prints, begins, _ = words(data, offsets)
                own = slice(bounds[rows.start], bounds[rows.stop])
                row = np.repeat(np.arange(rows.stop - rows.start), np.diff(bounds[rows.start : rows.stop + 1]))
                starts = np.repeat(begins[row] + first[own], count[own])
                starts += np.arange(len(starts)) - np.repeat(np.cumsum(count[own]) - count[own], count[own])
                starts = starts[starts + length <= len(prints)]
                row = rows_of(begins, starts)
                arrays = [signed(Spans(prints, k).of(starts, starts + length)) for k in (0, 1)]
                arrays += [ids[rows][row], starts - begins[row]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a, pa.int64()) for a in arrays], ["print1", "print2", "doc_id", "begin"]
                )

    return find


def repeated_passages(docs: DataFrame, length: int = 50, gram: int = 25) -> DataFrame:
    """Maximal runs of words covered by windows that an earlier document also has.

    ``docs`` has doc_id and text; other columns are ignored.  A document is
    earlier if its doc_id is smaller.  Returns one row per document that
    repeats something: doc_id, removed (array of word spans, end exclusive).
    Null and short texts have no window.  Rows without a doc_id are left out;
    rows that share a doc_id count as one document and never repeat each other.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    texts = texts.where(F.length("text") >= 2 * length - 1)
    seeds = texts.mapInArrow(_seeds(gram, length), _SEEDS)
    shared = seeds.groupBy("seed").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = shared.where("low < high").select("seed")
    joined = written(seeds.join(shared, "seed"), "shared-seeds")

    same = joined.groupBy("seed", "around").agg(F.min("doc_id").alias("first_doc"))
    several = same.groupBy("seed").agg(F.count("*").alias("variants"))
    matched = joined.join(same, ["seed", "around"])
    whole = matched.where("doc_id > first_doc").select(
        "doc_id", "begin", (F.col("begin") + F.col("windows") + (length - 1)).alias("end")
    )

    open_runs = (
        matched.where("doc_id = first_doc")
        .join(several.where("variants > 1"), "seed")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("begin", "windows")).alias("runs"))
    )
    packed = texts.mapInArrow(shrunk_texts, PACKED)
    windows = written(packed.join(open_runs, "doc_id").mapInArrow(_windows(length), _WINDOWS), "edge-windows")
    first = windows.groupBy("print1", "print2").agg(F.min("doc_id").alias("first_doc"))
    partly = (
        windows.join(first, ["print1", "print2"])
        .where("doc_id > first_doc")
        .select("doc_id", "begin", (F.col("begin") + length).alias("end"))
    )
    return merged_spans(whole.unionByName(partly))


def without_repeated_passages(docs: DataFrame, length: int = 50, gram: int = 25) -> DataFrame:
    """Every document's words without those that repeat an earlier document.

    Returns doc_id, n_words, removed (word spans, null if none) and kept (the
    other words joined by one space; empty for a null text), a row per row of
    ``docs``.
    """
    # Written once, so that its size is known when Spark picks the join.
    spans = written(repeated_passages(docs, length, gram), "repeated-passages")
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(spans, "doc_id", "left")
    split = F.filter(F.split(F.coalesce("text", F.lit("")), WORD_BREAKS), lambda w: w != "")
    listed = found.select("doc_id", "removed", split.alias("words")).withColumn("n_words", F.size("words").cast("long"))
    kept = F.flatten(
        F.transform(
            kept_spans(F.col("removed"), F.col("n_words")),
            lambda s: F.slice("words", (s["begin"] + 1).cast("int"), (s["end"] - s["begin"]).cast("int")),
        )
    )
    kept = F.when(F.col("removed").isNull(), F.col("words")).otherwise(kept)
    return listed.select("doc_id", "n_words", "removed", F.array_join(kept, " ").alias("kept"))


def substring_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a digest of what stays."""
    left = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return without_repeated_passages(documents(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        F.coalesce(left, F.lit(0).cast("long")).alias("n_removed"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
    )
