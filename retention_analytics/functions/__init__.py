"""Column expressions shared by the operators."""

from retention_analytics.functions.columns import (
    GAP_BUCKETS,
    forgotten,
    gap_bucket,
    gap_bucket_order,
    is_correct,
    nan_to_null,
    nfc,
    normalized_language,
    ranking_value,
    round_half_even,
    token_of,
)

__all__ = [
    "GAP_BUCKETS",
    "forgotten",
    "gap_bucket",
    "gap_bucket_order",
    "is_correct",
    "nan_to_null",
    "nfc",
    "normalized_language",
    "ranking_value",
    "round_half_even",
    "token_of",
]
