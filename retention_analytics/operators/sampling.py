"""Repeatable uniform samples of an exact size.

Every row gets a pseudo-random rank: the 64-bit ``xxhash64`` of (seed, salt,
key).  A sample of n rows is the n rows with the smallest (hash, key), which
is uniform without replacement and the same whatever the partitioning or file
layout.  Different salts give independent draws (sampling vs. splitting).

The cut-off is found without sorting the table: counts per hash prefix (at
most 65,536 numbers per level) locate the prefix that holds the n-th row, and
the search narrows 16 bits at a time to one hash value; rows that share it are
told apart by their key.  The sample itself is then a plain filter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def sample_rank(key: str, seed: int = DEFAULT_SEED, salt: str = "sample") -> Column:
    """The pseudo-random rank of a row, from its key."""
    return F.xxhash64(F.lit(seed), F.lit(salt), F.col(key))


def smallest_by_rank(
    df: DataFrame, key: str, n: int, seed: int = DEFAULT_SEED, salt: str = "sample"
) -> Column:
    """A filter condition selecting the ``n`` rows of ``df`` with the smallest rank.

    ``key`` must be unique.  All rows are selected when ``df`` has at most ``n``.
    """
    h = sample_rank(key, seed, salt)
    if n <= 0:
        return F.lit(False)
    chosen = F.lit(False)
    within = F.lit(True)
    need = n
    for shift in (48, 32, 16, 0):
        prefix = F.shiftright(h, shift) if shift else h
        counts = sorted(
            (r["b"], r["c"])
            for r in df.where(within).groupBy(prefix.alias("b")).agg(F.count(F.lit(1)).alias("c")).collect()
        )
        total = sum(c for _, c in counts)
        if total <= need:
            return chosen | within
        before = 0
        for bucket, c in counts:
            if before + c >= need:
                break
            before += c
        chosen = chosen | (within & (prefix < F.lit(bucket)))
        need -= before
        within = within & (prefix == F.lit(bucket))
    last = df.where(within).select(F.col(key).alias("k")).orderBy("k").limit(need).agg(F.max("k").alias("k")).first()["k"]
    return chosen | (within & (F.col(key) <= F.lit(last).cast(df.schema[key].dataType)))


def round_half_even(x: float) -> int:
    """Round to the nearest integer, halves to even."""
    return int(round(x))


def sample_fraction(
    df: DataFrame, frac: float, key: str = "trace_id", seed: int = DEFAULT_SEED, salt: str = "sample"
) -> DataFrame:
    """Exactly round(frac * N) rows (halves to even), uniform and repeatable."""
    n = round_half_even(frac * df.count())
    return df.where(smallest_by_rank(df, key, n, seed, salt))


def sample_n(
    df: DataFrame, n: int, key: str = "trace_id", seed: int = DEFAULT_SEED, salt: str = "sample"
) -> DataFrame:
    """Exactly min(n, N) rows, uniform and repeatable."""
    return df.where(smallest_by_rank(df, key, n, seed, salt))


def sample_keys(
    df: DataFrame, key: str, k: int, seed: int = DEFAULT_SEED, salt: str = "keys"
) -> DataFrame:
    """``k`` distinct values of ``key``, each equally likely whatever its row count."""
    keys = df.where(F.col(key).isNotNull()).select(key).distinct()
    return keys.orderBy(sample_rank(key, seed, salt), F.col(key)).limit(k)


def train_test_split(
    df: DataFrame,
    test_share: float = 0.2,
    key: str = "trace_id",
    seed: int = DEFAULT_SEED,
    salt: str = "split",
) -> DataFrame:
    """Adds ``split``: exactly ceil(test_share * N) rows are 'test', the rest 'train'."""
    n_test = math.ceil(test_share * df.count())
    test = smallest_by_rank(df, key, n_test, seed, salt)
    return df.withColumn("split", F.when(test, F.lit("test")).otherwise(F.lit("train")))
