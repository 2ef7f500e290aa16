"""Forecasts from monthly snapshots: quality, and no look into the forecast window."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tables_folder import data_dir
from retention.operators import evaluation as E
from retention.plans import cohorts, forecasts
from retention.settings import DEFAULTS
from retention.sources.tables import read_panel

CUTOFF = dt.date(2024, 1, 1)
SMALL = DEFAULTS.replace(num_trees=5)


def test_forecast_quality(spark):
    forecast = forecasts.forecast_target_window_churn(spark, data_dir("sf0.01"), SMALL)
    known = cohorts.point_in_time_features(spark, data_dir("sf0.01"), cutoff=CUTOFF)
    assert forecast.count() == known.count()
    pairs = forecast.select(F.col("horizon_churn").alias("label"), "prediction")
    assert E.accuracy_mcc(E.confusion_counts(pairs, []), []).first()["mcc"] >= 0.75


def test_later_rows_do_not_change_a_forecast(spark):
    panel = read_panel(spark, data_dir("sf0.001"))
    scores = []
    for rows in (panel, panel.where(F.col("date") < F.lit(CUTOFF))):
        snapshots = cohorts.snapshots_at(rows, cohorts.month_starts(dt.date(2023, 7, 1), CUTOFF), forecasts.HORIZON_DAYS)
        model = forecasts.fit_snapshots(forecasts.labelled_by(snapshots, CUTOFF), SMALL)
        scored = forecasts.score_snapshots(model, snapshots.where(F.col("cutoff") == F.lit(CUTOFF)))
        scores.append({r["customer_id"]: r["churn_probability"] for r in scored.collect()})
    assert scores[0] and scores[0] == pytest.approx(scores[1], abs=1e-12)


def test_backtest_has_a_row_for_each_month(spark):
    rows = forecasts.snapshot_model_backtest(spark, data_dir("sf0.001"), DEFAULTS.replace(num_trees=2, max_depth=3)).collect()
    assert [r["train_cutoff"] for r in rows] == cohorts.month_starts(dt.date(2023, 1, 1), dt.date(2023, 11, 1))
    assert all((r["test_cutoff"] - r["train_cutoff"]).days >= forecasts.HORIZON_DAYS for r in rows)
    assert sum(r["mcc"] for r in rows if r["mcc"] is not None) / len(rows) >= 0.5
