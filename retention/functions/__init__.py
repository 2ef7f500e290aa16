"""Reusable column expressions (NaN handling, safe division, UTC dates, split hashing, metrics)."""

from retention.functions.columns import (
    date_lit,
    f1,
    finite,
    is_nonfinite,
    is_test_flag,
    mcc,
    month_start,
    ratio_or_zero,
    safe_div,
    spend_level,
    split_bucket,
    utc_date,
)

__all__ = [
    "date_lit",
    "f1",
    "finite",
    "is_nonfinite",
    "is_test_flag",
    "mcc",
    "month_start",
    "ratio_or_zero",
    "safe_div",
    "spend_level",
    "split_bucket",
    "utc_date",
]
