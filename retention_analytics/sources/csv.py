"""CSV export and import of the practice log.

Some consumers take the log as CSV: a header line, comma-separated fields,
fields quoted (with doubled quotes inside) where they hold commas, quotes or
line breaks, an empty field for a missing value and microsecond wall-clock
times.  Reading uses the declared schema, never inference, and keeps leading
and trailing spaces of text exactly; a 'NaN' recall share and an empty field
(also empty text) read as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention_analytics.sources.tables import PRACTICE_TRACES_SCHEMA

# Wall-clock time layout of logged_at in the CSV files.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Quoted line breaks keep a file from being split, so one task reads it whole.
ROWS_PER_FILE = 250_000

_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_trace_csv(traces: DataFrame, path: str) -> None:
    """Write the practice log as a folder of CSV files of at most :data:`ROWS_PER_FILE` rows."""
    traces.write.mode("overwrite").options(maxRecordsPerFile=ROWS_PER_FILE, **_OPTIONS).csv(path)


def read_trace_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export of the practice log into the practice_traces columns and types.

    ``multiLine`` lets a quoted field span lines; files are still split
    across tasks file by file.
    """
    raw = (
        spark.read.schema(PRACTICE_TRACES_SCHEMA)
        .options(**_OPTIONS)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return raw.withColumn("p_recall", F.when(~F.isnan("p_recall"), F.col("p_recall")))
