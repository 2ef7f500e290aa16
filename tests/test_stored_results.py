"""Stored results follow their input and settings; explanation bins follow the saved cut points."""

from __future__ import annotations

import datetime as dt

from panels import EDGE_ROWS, edge_panel
from pyspark.sql import functions as F

from retention.operators import explain as X
from retention.plans import features as FE
from retention.settings import DEFAULTS, FEATURES
from retention.sources import storage


def test_model_table_follows_a_panel_changed_under_the_same_name(spark, tmp_path):
    panel = f"{tmp_path}/account_history.parquet"
    edge_panel(spark).coalesce(1).write.parquet(panel)
    before = FE.model_table_frame(spark, str(tmp_path))
    files = before.inputFiles()
    assert FE.model_table_frame(spark, str(tmp_path)).inputFiles() == files
    edge_panel(spark, EDGE_ROWS[:4]).coalesce(1).write.mode("overwrite").parquet(panel)
    assert FE.model_table_frame(spark, str(tmp_path)).count() == 4
    assert before.count() == len(EDGE_ROWS)


def test_model_table_follows_the_settings(spark, tmp_path):
    edge_panel(spark).write.parquet(f"{tmp_path}/account_history.parquet")
    first = FE.model_table_frame(spark, str(tmp_path)).inputFiles()
    later = DEFAULTS.replace(as_of=DEFAULTS.as_of + dt.timedelta(days=365))
    assert set(FE.model_table_frame(spark, str(tmp_path), later).inputFiles()).isdisjoint(first)


def test_only_finished_versions_are_found(spark, tmp_path):
    place = str(tmp_path)
    done = storage.publish(spark, storage.new_version(place, "k"))
    half = storage.new_version(place, "k")
    spark.range(3).write.parquet(f"{half}/rows")
    assert storage.finished_version(spark, place, "k").endswith(done.rsplit("/", 1)[1])
    assert storage.finished_version(spark, place, "other") is None


def profile_with_empty_bins():
    """Every feature has cut points 0, 1, 2 and 4; nothing lies between 1 and 2 or above 4."""
    rows = []
    for f in FEATURES:
        for number, low, high, freq in ((0, -1.0, 0.0, 0.5), (1, 0.0, 1.0, 0.25), (3, 2.0, 4.0, 0.25)):
            rows.append({"feature": f, "bin": number, "lower": low, "upper": high, "freq": freq, "mean": (low + high) / 2, "std": 0.1, "cuts": [0.0, 1.0, 2.0, 4.0]})
    return X.Profile(rows)


def test_conditions_and_neighbours_follow_the_saved_cut_points(spark):
    profile = profile_with_empty_bins()
    values = {1: -0.5, 2: 1.0, 3: 1.5, 4: 3.0, 5: 9.0}
    instances = spark.createDataFrame([(k, *[v] * len(FEATURES)) for k, v in values.items()], ["row_id", *map(X.filled, FEATURES)])
    name = FEATURES[0]
    explained = X.explain(instances, lambda rows: rows.withColumn("churn_probability", F.lit(0.5)), profile, DEFAULTS, len(FEATURES))
    found = {r["row_id"]: r["condition"] for r in explained.where(F.col("feature") == name).collect()}
    assert found == {1: f"{name} <= 0.00", 2: f"0.00 < {name} <= 1.00", 3: f"1.00 < {name} <= 2.00", 4: f"2.00 < {name} <= 4.00", 5: f"{name} > 4.00"}
    wide = X.neighbours(instances, profile, DEFAULTS.replace(lime_samples=2000)).where("sample > 0")
    share = {r[0]: r[1] for r in wide.groupBy("row_id").agg(F.avg(f"z_{name}")).collect()}
    assert abs(share[1] - 0.5) < 0.05 and abs(share[2] - 0.25) < 0.05 and abs(share[4] - 0.25) < 0.05
    assert share[3] == share[5] == 0.0
