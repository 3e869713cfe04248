"""A table that the micro-batches of a stream update by key.

Every batch merges its rows into the version before it and writes the result
as a new version, so a reader takes one whole version and never sees half a
batch.  A batch replayed after a failure starts from the same earlier version
and gives the same table.  Older versions may be deleted at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.storage import finished_tables, mark_finished

Merge = Callable[[DataFrame, DataFrame], DataFrame]


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as of the latest finished batch."""
    return spark.read.parquet(f"{table_dir}/{finished_tables(spark, table_dir)[-1]}")


def replace_by(key: str) -> Merge:
    """A merge in which a changed row takes the place of the table's row with its key."""

    def merge(table: DataFrame, changed: DataFrame) -> DataFrame:
        rows = table.withColumn("is_new", F.lit(False)).unionByName(changed.withColumn("is_new", F.lit(True)))
        newest = rows.groupBy(key).agg(F.max_by(F.struct(*[c for c in table.columns if c != key]), "is_new").alias("row"))
        return newest.select(key, "row.*").select(*table.columns)

    return merge


def drain_into_table(
    changes: DataFrame, table_dir: str, checkpoint_dir: str, merge: Merge, output_mode: str = "update"
) -> None:
    """Merge all that the stream ``changes`` holds now, and earlier runs have not seen, then stop."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"batch-{batch_id:012d}"
        earlier = [v for v in finished_tables(spark, table_dir) if v < name]
        rows = batch
        if earlier:
            rows = merge(spark.read.schema(batch.schema).parquet(f"{table_dir}/{earlier[-1]}"), batch)
        path = f"{table_dir}/{name}-{uuid.uuid4().hex}"
        rows.write.parquet(path)
        mark_finished(spark, path)

    query = (
        changes.writeStream.outputMode(output_mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
