"""Order-dependent computations that stay balanced under skew.

A window ``PARTITION BY learner ORDER BY time`` sends every row of a learner
to one task; when one learner holds a third of the log, that task holds a
third of the data.  A running total over a whole table is worse: an
unpartitioned window runs in a single task.

The operators here have Spark range-partition the rows by key and order, so a
hot key is split across many tasks, and write them once with the number of
their partition as the chunk.  Every later step reads that table.
Each chunk is processed with an ordinary window partitioned by (key, chunk),
and a small per-chunk summary -- at most one row per (key, chunk), so bounded
by #keys + #chunks -- stitches the chunk boundaries together:

- :func:`prefix_sums`: running totals (row numbers, at-risk counts, ...).
- :func:`previous_row`: the previous row's values (``lag``).
- :func:`last_known`: the last non-NULL value up to each row.
- :func:`trailing_mean`: mean over the current and a few preceding rows.

The sort key (keys + order columns) must identify rows uniquely, so that
"previous" is well defined; key columns must not be NULL.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention_analytics.storage import written

CHUNK = "_chunk"


def _order_cols(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(o).desc() if descending else F.col(o).asc() for o in order]


def range_chunks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
    num_chunks: int | None = None,
) -> DataFrame:
    """Add ``_chunk``: which contiguous piece of the sorted (keys, order) sequence a row is in.

    There are as many pieces as the session has shuffle partitions, or
    ``num_chunks``.  The input is computed once and written to the shared folder.
    """
    chunks = num_chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_by = [F.col(k) for k in keys] + _order_cols(order, descending)
    return written(df.repartitionByRange(chunks, *sorted_by).withColumn(CHUNK, F.spark_partition_id()), "ordered-chunks")


def _attach(local: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-(key, chunk) summary rows back to the rows.

    Without keys the summary holds one row per chunk, a size fixed by the
    number of chunks, so it is broadcast.
    """
    if not keys:
        return local.join(F.broadcast(summary), [CHUNK])
    return local.join(summary, [*keys, CHUNK])


def prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    descending: bool = False,
    include_current: bool = True,
    num_chunks: int | None = None,
) -> DataFrame:
    """Running totals of each ``sums`` expression within ``keys`` along ``order``.

    Adds one column per entry of ``sums``: the total over rows up to and
    including the current one (``include_current=False``: strictly before).
    ``descending`` walks the order from the largest value down.
    """
    names = list(sums)
    cols = df.columns
    values = df.select("*", *[sums[n].alias(f"_v_{n}") for n in names])
    chunked = range_chunks(values, keys, order, descending, num_chunks)
    upto = 0 if include_current else -1
    w_local = (
        Window.partitionBy(*keys, CHUNK)
        .orderBy(*_order_cols(order, descending))
        .rowsBetween(Window.unboundedPreceding, upto)
    )
    local = chunked.select(
        "*", *[F.coalesce(F.sum(f"_v_{n}").over(w_local), F.lit(0)).alias(f"_l_{n}") for n in names]
    )
    totals = chunked.groupBy(*keys, CHUNK).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    w_chunks = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        CHUNK,
        *[F.coalesce(F.sum(f"_t_{n}").over(w_chunks), F.lit(0)).alias(f"_o_{n}") for n in names],
    )
    joined = _attach(local, offsets, keys)
    return joined.select(
        *[F.col(c) for c in cols], *[(F.col(f"_l_{n}") + F.col(f"_o_{n}")).alias(n) for n in names]
    )


def sequence_context(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lag_cols: Sequence[str],
    position: str | None = None,
    prefix: str = "prev_",
    num_chunks: int | None = None,
) -> DataFrame:
    """Previous row's ``lag_cols`` (as ``prev_<col>``) and an optional 1-based position.

    The first row of each key gets NULL previous values.
    """
    cols = df.columns
    chunked = range_chunks(df, keys, order, False, num_chunks)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(o) for o in order])
    local = chunked.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in lag_cols],
    )
    summary = chunked.groupBy(*keys, CHUNK).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct(*[F.col(c) for c in lag_cols]), F.struct(*[F.col(o) for o in order])).alias(
            "_last"
        ),
    )
    ws = Window.partitionBy(*keys).orderBy(CHUNK)
    carry = summary.select(
        *keys,
        CHUNK,
        F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "_offset"
        ),
        F.lag("_last").over(ws).alias("_carry"),
    )
    joined = _attach(local, carry, keys)
    out = [F.col(c) for c in cols]
    if position:
        out.append((F.col("_pos") + F.col("_offset")).cast("bigint").alias(position))
    out += [
        F.when(F.col("_pos") == 1, F.col("_carry").getField(c))
        .otherwise(F.col(f"_lag_{c}"))
        .alias(f"{prefix}{c}")
        for c in lag_cols
    ]
    return joined.select(*out)


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lag_cols: Sequence[str],
    prefix: str = "prev_",
    num_chunks: int | None = None,
) -> DataFrame:
    """The previous row's values within each key, as ``prev_<col>``."""
    return sequence_context(df, keys, order, lag_cols, None, prefix, num_chunks)


def _filled(keys: Sequence[str], value: str):
    """mapInArrow body: adds the last value of the key within the partition, the partition, and its edges.

    Edges are the rows of its first key, which may have begun earlier, and its last row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, key, carried, ready, first = TaskContext.get().partitionId(), None, None, None, True
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            if ready is not None:
                yield _marked(ready, part, False)
            values = batch.column(value)
            new = np.zeros(n, bool)
            for k in keys:
                ids = batch.column(k)
                new[1:] |= pc.not_equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)
            rows = np.arange(n)
            start = np.maximum.accumulate(np.where(new, rows, 0))
            at = np.maximum.accumulate(np.where(values.is_valid().to_numpy(zero_copy_only=False), rows, -1))
            goes_on = key == [batch.column(k)[0].as_py() for k in keys]
            first = first and (goes_on or key is None)
            # Place 0 holds what the batch before knew of the key that goes on.
            known = pa.concat_arrays([carried if goes_on else pa.nulls(1, values.type), values])
            filled = known.take(pa.array(np.where(at >= start, at + 1, 0), mask=(at < start) & (start > 0)))
            key, carried = [batch.column(k)[n - 1].as_py() for k in keys], filled[n - 1 :]
            opens = pa.array((start == 0) & first)
            first = first and not start[-1]
            ready = pa.RecordBatch.from_arrays([*batch.columns, filled, opens], [*batch.schema.names, "_known", "_opens"])
        if ready is not None:
            yield _marked(ready, part, True)

    return run


def _marked(batch: pa.RecordBatch, part: int, ends: bool) -> pa.RecordBatch:
    last = np.zeros(batch.num_rows, bool)
    last[-1] = ends
    chunk = np.full(batch.num_rows, part, np.int32)
    names = [*batch.schema.names, CHUNK, "_last"]
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(chunk), pa.array(last)], names)


def last_known(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str | Column,
    name: str,
    num_chunks: int | None = None,
    wanted: Column | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Adds ``name``: the last non-NULL ``value`` of the key up to and including each row.

    With rows that carry a value and rows that ask for it on one time line, this
    is an as-of join in which no key has to fit into a task.  Only the ``wanted``
    rows and ``columns`` are returned, by default all.

    One shuffle sorts the rows, and each task carries values forward.  Only the
    first key of a chunk can have begun in an earlier one, so a row per chunk
    tells what the next ones need.  A ``value`` that is an expression is computed
    after the shuffle.
    """
    chunks = num_chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = df.columns if columns is None else list(columns)
    rows = df.repartitionByRange(chunks, *keys, *order).sortWithinPartitions(*keys, *order)
    if isinstance(value, Column):
        rows, value = rows.withColumn("_value", value), "_value"
    added = [T.StructField("_known", rows.schema[value].dataType), T.StructField("_opens", T.BooleanType())]
    added += [T.StructField(CHUNK, T.IntegerType()), T.StructField("_last", T.BooleanType())]
    filled = rows.mapInArrow(_filled(keys, value), T.StructType([*rows.schema.fields, *added]))
    wanted = F.lit(True) if wanted is None else F.coalesce(wanted, F.lit(False))
    key = F.when(F.col("_opens") | F.col("_last"), F.struct(*keys)).alias("_key")
    filled = filled.select(*kept, key, "_known", CHUNK, "_last", wanted.alias("_wanted")).where("_wanted or _last")
    filled = written(filled, "last-known")
    end = F.when(F.col("_known").isNotNull(), F.struct(F.col("_key").alias("key"), F.col("_known").alias("value")))
    earlier = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)  # over a row per chunk
    carried = filled.where("_last").select(CHUNK, F.last(end, ignorenulls=True).over(earlier).alias("_carried"))
    from_before = F.when(F.col("_key") == F.col("_carried.key"), F.col("_carried.value"))
    return (
        filled.where("_wanted")
        .join(F.broadcast(carried), CHUNK)
        .select(*kept, F.coalesce("_known", from_before).alias(name))
    )


def trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    rows: int,
    name: str,
    num_chunks: int | None = None,
) -> DataFrame:
    """Mean of the non-NULL ``value`` over the current row and up to ``rows - 1`` before it.

    Rows near the start of a key use the rows that exist.  The mean is NULL
    only when every value in the frame is NULL.
    """
    back = rows - 1
    cols = df.columns
    chunked = range_chunks(df, keys, order, False, num_chunks)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(o) for o in order])
    frame = w.rowsBetween(-back, 0)
    local = chunked.select(
        "*",
        F.row_number().over(w).alias("_pos"),
        F.coalesce(F.sum(value).over(frame), F.lit(0.0)).alias("_lsum"),
        F.count(value).over(frame).alias("_lcnt"),
    )
    w_back = Window.partitionBy(*keys, CHUNK).orderBy(*[F.col(o).desc() for o in order])
    tail_rows = chunked.select(
        *keys, CHUNK, *order, value, F.row_number().over(w_back).alias("_rpos")
    ).where(F.col("_rpos") <= back)
    tails = tail_rows.groupBy(*keys, CHUNK).agg(
        F.array_sort(F.collect_list(F.struct(*[F.col(o) for o in order], F.col(value).alias("v")))).alias(
            "_tail"
        )
    )
    w_prev = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(-back, -1)
    context = tails.select(
        *keys,
        CHUNK,
        F.transform(F.flatten(F.collect_list("_tail").over(w_prev)), lambda s: s.getField("v")).alias(
            "_ctx"
        ),
    )
    joined = _attach(local, context, keys)
    ctx = F.coalesce(F.col("_ctx"), F.array().cast("array<double>"))
    need = F.greatest(F.lit(rows) - F.col("_pos"), F.lit(0))
    take = F.least(need, F.size(ctx))
    used = F.when(take > 0, F.slice(ctx, F.size(ctx) - take + 1, take)).otherwise(
        F.array().cast("array<double>")
    )
    present = F.filter(used, lambda x: x.isNotNull())
    csum = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x)
    ccnt = F.size(present)
    total_n = F.col("_lcnt") + ccnt
    mean = F.when(total_n > 0, (F.col("_lsum") + csum) / total_n)
    return joined.select(*[F.col(c) for c in cols], mean.alias(name))
