"""Column expressions shared by the jobs. All are JVM-side Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """The value when it is a finite number; NULL for NaN, +Infinity and -Infinity."""
    c = col_of(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(INF)), c)


def is_nonfinite(c) -> Column:
    """True for NaN and plus or minus Infinity; False for NULL and finite values."""
    c = col_of(c)
    return F.coalesce(F.isnan(c) | (F.abs(c) == F.lit(INF)), F.lit(False))


def safe_div(num, den) -> Column:
    """num / den in doubles; NULL when either side is NULL or den is 0 (never inf or NaN)."""
    num, den = col_of(num).cast("double"), col_of(den).cast("double")
    return F.when(den != F.lit(0.0), num / den)


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(micros_per_day)).cast("int"))


def month_start(d) -> Column:
    return F.trunc(col_of(d), "month")


def split_bucket(key, seed: int) -> Column:
    """Unsigned value of the first 8 hex digits of md5('<seed>:<key>'), modulo 100.

    Reproducible across engines and runs; independent of order and partitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(100))


def is_test_flag(key, seed: int, test_fraction: float) -> Column:
    return (split_bucket(key, seed) < F.lit(round(100 * test_fraction))).cast("int")


def spend_level(total, width: float, top_level: int) -> Column:
    """Right-closed bin of a running total: (0, w] is 0, (w, 2w] is 1, ..., above top*w is top.

    NULL when the total is NULL, zero or negative.
    """
    t = col_of(total)
    return F.when(
        t > F.lit(0.0),
        F.least(F.ceil(t / F.lit(float(width))) - F.lit(1), F.lit(top_level)).cast("int"),
    )


def mcc(tp, tn, fp, fn) -> Column:
    """Matthews correlation in doubles (no long overflow); 0 when undefined."""
    tp, tn, fp, fn = (col_of(c).cast("double") for c in (tp, tn, fp, fn))
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return F.when(den > F.lit(0.0), (tp * tn - fp * fn) / den).otherwise(F.lit(0.0))


def ratio_or_zero(num, den) -> Column:
    """num / den in doubles, 0 when undefined (the convention of classification reports)."""
    return F.coalesce(safe_div(num, den), F.lit(0.0))


def f1(p, r) -> Column:
    p, r = col_of(p), col_of(r)
    return ratio_or_zero(F.lit(2.0) * p * r, p + r)
