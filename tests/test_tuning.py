"""Tuning by the first trees of one ensemble against models fitted for each size."""

from __future__ import annotations

import statistics
import threading

import pytest
from pyspark.sql import functions as F

from retention.operators import modeling as M
from retention.operators import preparation as PR
from retention.plans import modeling as MO
from retention.settings import DEFAULTS
from tables_folder import data_dir


def test_tuning_equals_a_fit_for_each_size(spark):
    folder, sizes = data_dir("sf0.001"), (2, 5)
    table = {(r["max_depth"], r["num_trees"]): r for r in MO.tune_boosted_trees(spark, folder, folds=2, sizes=sizes).collect()}
    assert set(table) == {(depth, size) for depth in (3, 6) for size in sizes}
    rows = PR.training_rows(MO.split_rows(spark, folder)).withColumn("is_test", PR.fold_of("customer_id", DEFAULTS.seed, 2)).cache()
    folds = []
    for fold in (0, 1):
        own = rows.withColumn("is_test", (F.col("is_test") == fold).cast("int"))
        small, _ = M.fit_pipeline(own, M.boosted_trees(DEFAULTS, num_trees=2, max_depth=3))
        large, _ = M.fit_pipeline(own, M.boosted_trees(DEFAULTS, num_trees=5, max_depth=3))
        want = {r["row_id"]: r["churn_probability"] for r in M.score(small, own).collect()}
        assert {r["row_id"]: r["churn_probability"] for r in M.score_by_first_trees(large, own, 2).collect()} == pytest.approx(want, abs=1e-12)
        folds.append(MO._test_quality(small, own).first()["mcc"])
    found = table[3, 2]
    assert (found["mean_mcc"], found["std_mcc"]) == pytest.approx((statistics.mean(folds), statistics.pstdev(folds)), abs=1e-12)
    order = sorted(table.values(), key=lambda r: (-r["mean_mcc"], r["num_trees"], r["max_depth"]))
    assert [r["best"] for r in order] == [1, 0, 0, 0]


def test_all_models_are_fitted_at_the_same_time(spark, monkeypatch):
    together, fit = threading.Barrier(6, timeout=120), M.fit_pipeline

    def waiting(*given):
        together.wait()
        return fit(*given)

    monkeypatch.setattr(M, "fit_pipeline", waiting)
    assert MO.tune_boosted_trees(spark, data_dir("sf0.001"), folds=3, sizes=(1,)).count() == 2
