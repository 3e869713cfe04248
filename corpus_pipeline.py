"""Prepare a text corpus for training: five stages, each over all that the one before it kept.

A stage takes (spark, docs, tables_dir) and returns the documents that stay, with
the columns of ``documents``; the last one returns their token ids, packed into
sequences.  Every stage's result is written to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.llm.decontamination import benchmark_matches
from retention_analytics.llm.ngram_join import near_duplicates
from retention_analytics.llm.packing import packed_documents
from retention_analytics.llm.quality import quality_verdicts, without_boilerplate
from retention_analytics.llm.surrogates import with_surrogates
from retention_analytics.llm.tables import documents
from retention_analytics.sources.tables import table_path
from retention_analytics.storage import written


def _measured(docs: DataFrame) -> DataFrame:
    """Sets n_chars anew after a stage that changes texts."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return _measured(without_boilerplate(docs, quality_verdicts(docs)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked as near duplicates, keep the one with the smallest doc_id."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    leaks = written(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "leaking-documents")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    key = spark.conf.get("spark.retention.surrogateKey", "example key, set your own").encode()
    return _measured(with_surrogates(docs, key).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the corpus in ``tables_dir``."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
