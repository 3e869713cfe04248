"""Profiles of a table: types, missing values, moments and quantiles per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention_analytics.operators.stats import pearson, summary_stats

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.DoubleType, T.FloatType)


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _missing(df: DataFrame, name: str) -> F.Column:
    c = F.col(name)
    dt = df.schema[name].dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _present_value(df: DataFrame, name: str) -> F.Column:
    """The column as double with NaN turned into NULL."""
    c = F.col(name).cast("double")
    return F.when(~F.isnan(c), c)


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: place, type, row and missing counts, and numeric statistics.

    Statistics cover bigint and double columns (NaN counts as missing); the
    quartiles are exact, interpolated at position (n - 1) p.
    """
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)],
    )
    stack = ", ".join(f"'{c}', m{i}" for i, c in enumerate(df.columns))
    missing = counts.selectExpr(
        "n_rows", f"stack({len(df.columns)}, {stack}) AS (column_name, n_missing)"
    )
    numeric = _numeric_columns(df)
    stats = None
    if numeric:
        long = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), _present_value(df, c).alias("value"))
                        for c in numeric
                    ]
                )
            ).alias("e")
        ).select("e.column_name", "e.value")
        stats = summary_stats(long, ["column_name"], "value").withColumnRenamed("n", "n_present")
    out = meta.join(F.broadcast(missing), "column_name")
    if stats is not None:
        out = out.join(F.broadcast(stats), "column_name", "left")
    else:
        for c in ["n_present", "mean", "std", "min", "q25", "q50", "q75", "max"]:
            out = out.withColumn(c, F.lit(None).cast("bigint" if c == "n_present" else "double"))
    return out.select(
        "position",
        "column_name",
        "data_type",
        F.col("n_rows").cast("bigint"),
        F.col("n_missing").cast("bigint"),
        F.col("n_present").cast("bigint"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )


def approx_table_profile(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact counts, min and max with sketch-based quartiles for every numeric column.

    One pass; each ``percentile_approx`` sketch has bounded size and a rank
    error of about 1 / accuracy.
    """
    numeric = _numeric_columns(df)
    aggs = []
    for i, c in enumerate(numeric):
        v = _present_value(df, c)
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("n_present"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"q{i}")[0].alias("q25"),
                F.col(f"q{i}")[1].alias("q50"),
                F.col(f"q{i}")[2].alias("q75"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(numeric)
        ]
    )
    return wide.select(F.explode(rows).alias("r")).select("r.*")


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair on pairwise-complete rows.

    NULL when fewer than two rows or a constant column; the diagonal is 1 and
    the matrix symmetric by construction.
    """
    aggs = []
    pairs = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            if j < i:
                continue
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            if i == j:
                r = F.when(F.regr_sxx(x, x) > 0, F.lit(1.0))
            else:
                r = F.least(F.greatest(pearson(x, y), F.lit(-1.0)), F.lit(1.0))
            aggs += [r.alias(f"r_{i}_{j}"), F.count_if(both).alias(f"n_{i}_{j}")]
            pairs.append((i, j))
    wide = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        for a, b in {(i, j), (j, i)}:
            entries.append(
                F.struct(
                    F.lit(columns[a]).alias("column_a"),
                    F.lit(columns[b]).alias("column_b"),
                    F.col(f"r_{i}_{j}").alias("corr"),
                    F.col(f"n_{i}_{j}").alias("n"),
                )
            )
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def target_correlations(matrix: DataFrame, target: str) -> DataFrame:
    """Correlations with ``target``, strongest positive first, NULLs last."""
    rows = matrix.where(F.col("column_b") == target).select(
        F.col("column_a").alias("column_name"), "corr"
    )
    w = Window.orderBy(F.col("corr").desc_nulls_last(), F.col("column_name").asc())
    # The input holds one row per column of the matrix: a handful of rows.
    return rows.select(F.row_number().over(w).cast("int").alias("position"), "column_name", "corr")


def scatter_point_counts(df: DataFrame, plots: dict[str, tuple[str, str]]) -> DataFrame:
    """Rows per (plot, x, y) point for each named (x column, y column) pair."""
    parts = [
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("plot"), "x", "y", "n")
        for name, (x, y) in plots.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
