"""Where jobs write their tables.

Jobs write intermediate and result tables under the shared folder that the
cluster names in ``spark.checkpoint.dir``; that folder must be visible to every
executor (HDFS, S3, a shared mount).  The same folder serves ``checkpoint()``.
Where it is not set, a session on one machine gets a temporary folder; on a
cluster that is an error, as executors would write to their own disks.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.split("[")[0] == "local":
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spark-shared-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def _file_system(spark: SparkSession, path: str):
    """Hadoop's view of a path: its file system and path object."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _contents(spark: SparkSession, folder: str) -> str:
    """What tells one state of a folder of tables from another: sizes, file counts and times."""
    fs, place = _file_system(spark, folder)
    states = []
    for table in fs.listStatus(place):
        total = fs.getContentSummary(table.getPath())
        states.append(
            (table.getPath().getName(), total.getLength(), total.getFileCount(), table.getModificationTime())
        )
    return repr(sorted(states))


def run_dir(spark: SparkSession, tables_dir: str) -> str:
    """Output folder for one state of a folder of tables, the same in every application."""
    folder = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    digest = hashlib.sha1(f"{folder} {_contents(spark, tables_dir)}".encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/retention_analytics/{digest}"


def is_finished(spark: SparkSession, path: str) -> bool:
    """Whether :func:`mark_finished` was called for the path, in any application."""
    fs, place = _file_system(spark, f"{path}.finished")
    return fs.exists(place)


def mark_finished(spark: SparkSession, path: str) -> None:
    fs, place = _file_system(spark, f"{path}.finished")
    fs.create(place, True).close()


def finished_tables(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folder's tables that :func:`mark_finished` was called for, in order."""
    fs, place = _file_system(spark, folder)
    names = [f.getPath().getName() for f in fs.listStatus(place)] if fs.exists(place) else []
    return sorted(n.removesuffix(".finished") for n in names if n.endswith(".finished"))


def subfolders(spark: SparkSession, path: str) -> dict[str, str]:
    """Folders in ``path`` by name, with their full paths."""
    fs, place = _file_system(spark, path)
    return {f.getPath().getName(): f.getPath().toString() for f in fs.listStatus(place) if f.isDirectory()}


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared folder and read it back.

    This cuts the lineage: later steps, and retries after a lost executor,
    start from files, and Spark knows the table's size when it picks a join.
    """
    path = f"{shared_dir(frame.sparkSession)}/intermediate/{name}-{uuid.uuid4().hex}"
    schema = frame.schema
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(schema).parquet(path)
