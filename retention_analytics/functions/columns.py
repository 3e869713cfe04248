"""Column expressions shared by the operators.

Everything here is a built-in Spark expression (JVM-side, inside whole-stage
codegen) except :func:`nfc`, which needs Python's Unicode tables and runs as
an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Right-closed time-gap buckets in hours, as (label, lower, upper): a gap g
# falls in the bucket with lower < g <= upper.  0 and gaps above 168 h have none.
GAP_BUCKETS = [
    ("(0, 1]", 0, 1),
    ("(1, 6]", 1, 6),
    ("(6, 12]", 6, 12),
    ("(12, 24]", 12, 24),
    ("(24, 48]", 24, 48),
    ("(48, 72]", 48, 72),
    ("(72, 168]", 72, 168),
]


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so that averages skip it as a missing value."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_correct(session_correct: Column | str = "session_correct") -> Column:
    """1 if any answer in the session was right, else 0 (also for NULL)."""
    c = F.col(session_correct) if isinstance(session_correct, str) else session_correct
    return F.when(c > 0, 1).otherwise(0).cast("int")


def forgotten(p_recall: Column | str = "p_recall", threshold: float = 0.5) -> Column:
    """1 if recall fell below ``threshold``, else 0 (also for NULL)."""
    c = F.col(p_recall) if isinstance(p_recall, str) else p_recall
    return F.when(c < threshold, 1).otherwise(0).cast("int")


def gap_bucket(hours: Column | str) -> Column:
    """Label of the right-closed bucket holding a gap in hours, else NULL."""
    h = F.col(hours) if isinstance(hours, str) else hours
    out = F.lit(None).cast("string")
    for label, lo, hi in reversed(GAP_BUCKETS):
        out = F.when((h > lo) & (h <= hi), F.lit(label)).otherwise(out)
    return out


def gap_bucket_order(label: Column | str) -> Column:
    """1-based place of a bucket label in :data:`GAP_BUCKETS`."""
    c = F.col(label) if isinstance(label, str) else label
    out = F.lit(None).cast("int")
    for i, (name, _, _) in reversed(list(enumerate(GAP_BUCKETS, start=1))):
        out = F.when(c == name, F.lit(i)).otherwise(out)
    return out


def normalized_language(c: Column | str = "learning_language") -> Column:
    """Language code trimmed and lower-cased; empty becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.trim(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form (composed accents)."""
    return s.str.normalize("NFC")


def token_of(lexeme_string: Column | str = "lexeme_string") -> Column:
    """Written word form: text before the first '/', trimmed and lower-cased.

    Expects ``lexeme_string`` already in NFC, as the curated table stores it.
    """
    c = F.col(lexeme_string) if isinstance(lexeme_string, str) else lexeme_string
    return F.lower(F.trim(F.substring_index(c, "/", 1)))


def round_half_even(c: Column | str, digits: int = 3) -> Column:
    """Round on the binary value with ties to even, as ``rint(x * 10^d) / 10^d``."""
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**digits)
    return F.rint(c * scale) / scale


def ranking_value(mean: Column | str, digits: int = 12) -> Column:
    """A mean to rank by: rounded, so that equal means tie whatever order their rows were summed in."""
    return F.round(F.col(mean) if isinstance(mean, str) else mean, digits)
