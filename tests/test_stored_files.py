"""How tables are cut into files, so that one task never has to read or hold a large share of them."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from retention.sources import scratch


def test_large_rows_are_stored_in_small_groups(spark):
    rows = spark.range(7).select("id", F.repeat(F.lit("x"), 1000).alias("long")).coalesce(1)
    stored = scratch.stage(rows, "large-rows", rows_together=2)
    [file] = stored.inputFiles()
    meta = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert [meta.row_group(k).num_rows for k in range(meta.num_row_groups)] == [2, 2, 2, 1]
    assert sorted(stored.collect()) == rows.collect()
