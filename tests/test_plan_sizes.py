"""Queries whose size or memory must not follow the data."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from retention.plans import features, modeling


def plan_of(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


def test_one_hot_query_stays_small_with_many_plans(spark, monkeypatch):
    table = spark.range(500).select(F.col("id").alias("row_id"), F.when(F.col("id") > 0, F.format_string("plan %04d", "id")).alias("plan_type"))
    monkeypatch.setattr(features, "model_table_frame", lambda *_: table)
    found = modeling.one_hot_plan(spark, "unused")
    spark.conf.set("spark.sql.debug.maxToStringFields", 10_000)  # long expressions are shortened otherwise
    assert len(plan_of(found)) < 5_000
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    for row_id, _, onehot in found.collect():
        assert len(onehot) == 499 and [k for k, bit in enumerate(onehot) if bit] == ([row_id - 1] if row_id else [])
