"""Find exact copies of documents, whatever their white space: combine in three stages.

Each task first combines the copies it meets by itself.  What is left, one row
per text and task, is merged by digest, where digests with very many such rows
are dealt over salts; at last the salts' winners are combined.  So a text that
a third of all documents share never meets in one task.  Every stage compares
whole texts and not just digests: texts travel as zstd, which is lossless, so
equal bytes are equal texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.llm.tables import documents
from retention_analytics.storage import written

WHITE_SPACE = b"\t\n\x0b\x0c\r "

# Compressed texts that a task holds before it passes its groups on.
HELD_BYTES = 64 << 20

# A digest is dealt over salts if more than one in HOT_SHARE of the rows to merge has it,
# so at most HOT_SHARE digests are.
HOT_SHARE = 1000
SALTS = 64

_SCHEMA = (
    "doc_id long, row long, group_id long, digest binary, "
    "packed binary, members long, size long, best_id long, best_row long"
)
_NAMES = [field.split()[0] for field in _SCHEMA.split(", ")]
_TYPES = [pa.binary() if field.endswith("binary") else pa.int64() for field in _SCHEMA.split(", ")]


def _order(size: int, doc_id: int | None, row: int) -> tuple:
    """The document that stays sorts first: most characters, then the smallest doc_id."""
    return -size, doc_id is None, doc_id or 0, row


def _combine_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document with its group, and a row per group with its text and best document."""
    codec = pa.Codec("zstd")
    row = TaskContext.get().partitionId() << 36
    groups, held = {}, 0

    def table(rows: list) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(_NAMES)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], _NAMES)

    def finished() -> pa.RecordBatch:
        return table(
            [
                (None, None, group, digest, packed, members, -best[0], None if best[1] else best[2], best[3])
                for (digest, packed), (group, members, best) in groups.items()
            ]
        )

    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        sizes = pc.utf8_length(texts).to_pylist()
        members = []
        for doc_id, text, size in zip(batch.column("doc_id").to_pylist(), texts.cast(pa.large_binary()), sizes):
            bare = text.as_py().translate(None, WHITE_SPACE)
            digest = hashlib.sha256(bare).digest()
            key = digest, codec.compress(bare, asbytes=True)
            row += 1
            order = _order(size, doc_id, row)
            group, count, best = groups.get(key, (row, 0, order))
            held += 0 if count else len(key[1])
            groups[key] = group, count + 1, min(best, order)
            members.append((doc_id, row, group, digest, None, None, None, None, None))
        yield table(members)
        if held > HELD_BYTES:
            yield finished()
            groups, held = {}, 0
    yield finished()


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the digest of its text.

    Texts are equal if they are so without white space (space, tab, line and
    page breaks); a null text is an empty one.  Of equal texts, the document with
    the most characters is kept, white space included, then the one with the
    smallest doc_id (a missing doc_id comes last).  Rows that share a doc_id are
    separate documents, of which at most one is kept.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    combined = written(texts.mapInArrow(_combine_locally, _SCHEMA), "locally-combined")
    members = combined.where("packed is null").select("doc_id", "row", "group_id", "digest")
    groups = combined.where("packed is not null").select(
        "digest",
        "packed",
        "members",
        F.struct(
            (-F.col("size")).alias("size"), F.col("best_id").isNull().alias("unnamed"), "best_id", F.col("best_row").alias("row")
        ).alias("best"),
        F.array("group_id").alias("group_ids"),
    )

    many = F.lit(groups.count() / HOT_SHARE)
    hot = groups.groupBy("digest").agg(F.count("*").alias("n")).where((F.col("n") > many) & (F.col("n") > SALTS))
    salt = F.when(F.col("n").isNotNull(), F.pmod(F.xxhash64("group_ids"), F.lit(SALTS)))
    salted = groups.join(F.broadcast(hot), "digest", "left").withColumn("salt", salt).drop("n")

    def merged(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy("digest", "packed", *keys).agg(
            F.sum("members").alias("members"),
            F.min("best").alias("best"),
            F.flatten(F.collect_list("group_ids")).alias("group_ids"),
        )

    by_salt = merged(salted, "salt")
    outcome = ["members", "best", "group_ids"]
    once = written(by_salt.select(*outcome, "salt", *[F.when(F.col("salt").isNotNull(), F.col(c)).alias(c) for c in ("digest", "packed")]), "salt-winners")
    everywhere = once.where("salt is null").select(*outcome).unionByName(
        merged(once.where("salt is not null")).select(*outcome)
    )
    kept = everywhere.select(
        F.explode("group_ids").alias("group_id"),
        F.col("members").alias("group_size"),
        F.col("best.best_id").alias("keep_id"),
        F.col("best.row").alias("keep_row"),
    )
    return members.join(kept, "group_id").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest"
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns; those without a doc_id are left out.

    Rows that share a doc_id stay together if one of them is kept.
    """
    kept = exact_copies(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def exact_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each document, how many are equal to it, and a digest of its text."""
    return exact_copies(documents(spark, tables_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
