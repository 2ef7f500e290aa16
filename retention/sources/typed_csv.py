"""CSV files whose types nobody declared: find each column's narrowest type in one pass, then read them typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.sources.csv_io import NO_TOKEN
from retention.sources.delivery import INFINITY_TOKENS, NEG_INFINITY_TOKENS, is_missing, parse_date, parse_long, trimmed

# Sign, digits, and a point with digits, an exponent, or both.
_DOUBLE = r"^[+-]?[0-9]+(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)\z"
# Types by rank, each with the bit that a value sets if it fits.
_TYPES = (("bigint", 1), ("double", 2), ("date", 4))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files as text columns, exactly as written; a quoted empty field is an empty text.

    All files must have the same header. Fields may hold line breaks, so one task reads one file.
    """
    return (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .option("multiLine", True)
        .option("nullValue", NO_TOKEN)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _double(name: str) -> Column:
    """A number in digits, with an exponent or not, or an infinity token; NULL otherwise."""
    low = F.lower(trimmed(name))
    return (
        F.when(low.isin(*INFINITY_TOKENS), F.lit(float("inf")))
        .when(low.isin(*NEG_INFINITY_TOKENS), F.lit(float("-inf")))
        .when(trimmed(name).rlike(_DOUBLE) | parse_long(name).isNotNull(), F.expr(f"try_cast(trim(`{name}`) AS DOUBLE)"))
    )


_PARSERS = {"bigint": parse_long, "double": _double, "date": parse_date}


def column_types(text: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """The first of bigint, double, date, string that all present values of each column fit; None without any value.

    One aggregation over all rows: every value says by bits which types it fits.
    """

    def fits(name: str) -> Column:
        bits = [F.when(_PARSERS[kind](name).isNotNull(), bit).otherwise(0) for kind, bit in _TYPES]
        return F.when(~is_missing(name), bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]))

    [found] = text.agg(*[F.bit_and(fits(name)).alias(name) for name in columns]).collect()
    return {name: None if found[name] is None else next((kind for kind, bit in _TYPES if found[name] & bit), "string") for name in columns}


def typed(text: DataFrame, types: dict[str, str | None], as_written: tuple[str, ...] = ()) -> DataFrame:
    """The columns named in ``types`` in their types; missing values are NULL, texts stay as written, as do all columns of ``as_written``."""

    def value(name: str) -> Column:
        kind = types[name]
        return F.when(~is_missing(name), _PARSERS[kind](name) if kind in _PARSERS and name not in as_written else F.col(name)).alias(name)

    return text.select(*[value(name) for name in types])
