"""Rows in sorted ranges of about equal size, for ordered work over groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.sources.scratch import stage

RANGE = "range_no"

#: Rows that a task sorts at once. With their windows, panel rows take several hundred bytes each in memory.
ROWS_IN_A_TASK = 500_000


def parts_for(rows: DataFrame) -> int | None:
    """How many parts keep every task's share of ``rows`` in memory; None if so few that the session's own number serves."""
    parts = -(-rows.count() // ROWS_IN_A_TASK)
    return parts if parts > rows.sparkSession.sparkContext.defaultParallelism else None


def sorted_ranges(rows: DataFrame, keys: list[str], name: str, count: int | None = None, unique: bool = False) -> DataFrame:
    """The rows with the number of their range in ``range_no``; one row per value of ``keys`` if ``unique``.

    Every key in a range is smaller than every key in the next one, so a group of
    any size is spread over neighbouring ranges. Spark picks the bounds from a
    sample and may pick others when asked again, so the ranges are stored and all
    later steps read the same ones. ``count`` is the session's number of shuffle
    partitions unless given.
    """
    columns = [*([count] if count else []), *keys]
    ranged = rows.repartitionByRange(*columns).withColumn(RANGE, F.spark_partition_id())
    return stage(ranged.dropDuplicates(keys) if unique else ranged, name)
