"""Approximate aggregates, samples, point-in-time features and the CSV round trip."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from tables_folder import data_dir
from retention.plans import cohorts
from retention.settings import DEFAULTS
from retention.sources.tables import PANEL_SCHEMA, read_panel


def test_stratified_sample_keeps_whole_customers_at_the_fraction(spark):
    sample = cohorts.stratified_label_sample(spark, data_dir("sf0.01"), DEFAULTS, fraction=0.1)
    panel = read_panel(spark, data_dir("sf0.01")).dropDuplicates(["row_id"]).where(F.col("customer_id").isNotNull())
    classes = panel.groupBy("customer_id").agg(F.max("churn").alias("c"))
    kept = sample.select("customer_id").distinct().withColumn("kept", F.lit(1))
    per_class = (
        classes.join(kept, "customer_id", "left")
        .groupBy("c")
        .agg(F.count(F.lit(1)).alias("n"), F.count("kept").alias("k"))
        .collect()
    )
    for r in per_class:
        n, k = r["n"], r["k"]
        assert abs(k - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1e-9, (r["c"], n, k)
    # Whole customers: every row of a kept customer is present.
    full = panel.join(kept, "customer_id").count()
    assert sample.count() == full
    again = cohorts.stratified_label_sample(spark, data_dir("sf0.01"), DEFAULTS, fraction=0.1)
    assert sorted(r[0] for r in sample.select("row_id").collect()) == sorted(r[0] for r in again.select("row_id").collect())


def test_point_in_time_features_ignore_later_rows(spark):
    cutoff = dt.date(2024, 1, 1)
    base = [
        (1, 5, dt.date(2023, 11, 1), None, 10.0, "Basic", 0, dt.datetime(2023, 11, 2)),
        (2, 5, dt.date(2023, 12, 1), None, 30.0, "Premium", 0, dt.datetime(2023, 12, 31, 23, 59)),
    ]
    later = [
        (3, 5, dt.date(2024, 1, 2), None, 999.0, "Standard", 1, dt.datetime(2024, 1, 3)),  # dated after the cutoff
        (4, 5, dt.date(2023, 12, 20), None, 999.0, "Standard", 1, dt.datetime(2024, 2, 1)),  # loaded after it
    ]
    a = cohorts.features_at(spark.createDataFrame(base, PANEL_SCHEMA), cutoff, DEFAULTS).collect()
    b = cohorts.features_at(spark.createDataFrame(base + later, PANEL_SCHEMA), cutoff, DEFAULTS).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    row = a[0]
    assert row["txn_count"] == 2 and row["avg_amount"] == 20.0 and row["recency_days"] == 31
    assert row["last_plan"] == "Premium" and row["plan_switch_count"] == 1


def test_monthly_snapshots_equal_single_cutoffs(spark):
    """Each snapshot holds the point-in-time features of its cutoff, and the label follows from later rows."""
    snapshots = [r.asDict() for r in cohorts.monthly_training_snapshots(spark, data_dir("sf0.001")).collect()]
    assert len({r["cutoff"] for r in snapshots}) == 13
    seen = read_panel(spark, data_dir("sf0.001")).where("customer_id is not null and date is not null").select("customer_id", "date").collect()
    for cutoff in (dt.date(2023, 1, 1), dt.date(2023, 8, 1), dt.date(2024, 1, 1)):
        got = {r["customer_id"]: r for r in snapshots if r["cutoff"] == cutoff}
        want = {r["customer_id"]: r.asDict() for r in cohorts.point_in_time_features(spark, data_dir("sf0.001"), cutoff=cutoff).collect()}
        assert got.keys() == want.keys() and want
        active = {r["customer_id"] for r in seen if cutoff <= r["date"] <= cutoff + dt.timedelta(days=58)}
        for customer, row in want.items():
            for name, value in row.items():
                same = math.isclose(got[customer][name], value, rel_tol=1e-9, abs_tol=1e-9) if isinstance(value, float) else got[customer][name] == value
                assert same, (cutoff, customer, name, got[customer][name], value)
            assert got[customer]["horizon_churn"] == int(customer not in active)


def test_snapshots_of_an_empty_panel(spark):
    empty = spark.createDataFrame([], PANEL_SCHEMA)
    assert cohorts.snapshots_at(empty, [dt.date(2023, 1, 1)], 59).count() == 0
