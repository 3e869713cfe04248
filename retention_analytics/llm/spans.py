"""Merging spans and keeping what lies between them, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merged_spans(spans: DataFrame) -> DataFrame:
    """One row per doc_id with its maximal spans: array of (begin, end), in order.

    ``spans`` has doc_id, begin and end (exclusive); spans that overlap or touch
    become one.
    """
    before = Window.partitionBy("doc_id").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    islands = spans.withColumn("gap", F.coalesce(F.col("begin") > F.max("end").over(before), F.lit(False)))
    running = Window.partitionBy("doc_id").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        islands.withColumn("island", F.sum(F.col("gap").cast("long")).over(running))
        .groupBy("doc_id", "island")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("removed"))
    )


def kept_spans(removed: Column, length: Column) -> Column:
    """What ``removed`` leaves of [0, length): array of (begin, end), empty ones left out."""
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(removed, lambda s: s["end"].cast("long")))
    ends = F.concat(F.transform(removed, lambda s: s["begin"].cast("long")), F.array(length.cast("long")))
    pairs = F.zip_with(begins, ends, lambda b, e: F.struct(b.alias("begin"), e.alias("end")))
    return F.filter(pairs, lambda s: s["end"] > s["begin"])
