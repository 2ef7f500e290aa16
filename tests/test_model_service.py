"""Which model serves, what scoring jobs return, and metrics over awkward logs."""

from __future__ import annotations

import datetime as dt
import json
import threading

import pytest
from panels import EDGE_ROWS, edge_panel
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from retention.operators import evaluation as E
from retention.operators import modeling as M
from retention.plans import modeling as MO
from retention.plans import monitoring
from retention.settings import DEFAULTS, NUMERIC_FEATURES
from retention.sources import storage
from retention.sources.tables import PREDICTIONS_SCHEMA, read_requests
from tables_folder import data_dir

SMALL = DEFAULTS.replace(num_trees=3)


def scores(model, rows, key):
    return {r[key]: r["churn_probability"] for r in M.score(model, rows).collect()}


@pytest.fixture(scope="module")
def two_models(spark):
    """A model, and one that was taught the opposite of every label."""
    folder = data_dir("sf0.001")
    rows = MO.split_rows(spark, folder, SMALL)
    place = MO._model_location(spark, folder)
    opposite = rows.withColumn("churn", 1 - F.col("churn"))
    return rows, *[MO._train_on(spark, r, storage.new_version(place, name), SMALL) for name, r in (("good", rows), ("bad", opposite))]


@pytest.mark.parametrize("better", ["retrained", "current"])
def test_scoring_jobs_follow_the_better_model(spark, two_models, better):
    folder, (rows, good, bad) = data_dir("sf0.001"), two_models
    current, retrained = (bad, good) if better == "retrained" else (good, bad)
    MO.put_into_service(spark, folder, current, SMALL)
    assert MO.model_in_service(spark, folder, SMALL).endswith(current.rsplit("/", 1)[1])
    table = {r["model"]: r for r in MO.serve_better_model(spark, folder, current, retrained, rows, SMALL).collect()}
    assert {name: r["in_service"] for name, r in table.items()} == {better: 1, ({"current", "retrained"} - {better}).pop(): 0}
    assert table["current"]["n"] == table["retrained"]["n"] == rows.where("is_test = 1 AND churn IS NOT NULL").count()
    requests = read_requests(spark, folder)
    scored = {r["request_id"]: r for r in MO.score_new_records(spark, folder, SMALL).collect()}
    assert {k: r["churn_probability"] for k, r in scored.items()} == scores(PipelineModel.load(f"{good}/pipeline"), requests, "request_id")
    assert all(r["prediction_label"] == ("Churn" if r["churn_probability"] > 0.5 else "No Churn") for r in scored.values())


def test_equal_models_leave_the_current_one_in_service(spark, two_models):
    folder, (rows, good, _) = data_dir("sf0.001"), two_models
    table = MO.serve_better_model(spark, folder, good, good, rows, SMALL)
    assert {r["model"]: r["in_service"] for r in table.collect()} == {"current": 1, "retrained": 0}


def test_retraining_judges_both_models_on_the_delivered_panel(spark):
    folder = data_dir("sf0.001")
    table = {r["model"]: r for r in MO.retrain_after_delivery(spark, folder, SMALL).collect()}
    best = "retrained" if table["retrained"]["mcc"] > table["current"]["mcc"] else "current"
    assert table[best]["in_service"] == 1 and sum(r["in_service"] for r in table.values()) == 1
    serving, trained = MO.model_in_service(spark, folder, SMALL), MO.trained_model_dir(spark, folder, SMALL)
    assert (serving.rsplit("/", 1)[1] == trained.rsplit("/", 1)[1]) == (best == "current")
    assert table["current"]["n"] > MO.split_rows(spark, folder, SMALL).where("is_test = 1 AND churn IS NOT NULL").count()


def test_a_missing_current_model_is_trained_beside_the_new_one(spark, monkeypatch):
    together, train = threading.Barrier(2, timeout=120), MO._train_on

    def waiting(*given):
        together.wait()
        return train(*given)

    monkeypatch.setattr(MO, "_train_on", waiting)
    assert MO.retrain_after_delivery(spark, data_dir("sf0.001"), DEFAULTS.replace(num_trees=1)).count() == 2


def test_other_settings_have_a_service_of_their_own(spark, tmp_path):
    edge_panel(spark).write.parquet(f"{tmp_path}/account_history.parquet")
    MO.put_into_service(spark, str(tmp_path), "any/model-1", SMALL)
    MO.put_into_service(spark, str(tmp_path), "any/model-2", SMALL)
    assert MO.model_in_service(spark, str(tmp_path), SMALL).endswith("/churn_model/model-2")
    other = f"service-{MO._model_key(spark, str(tmp_path), DEFAULTS, 'customer_id')}"
    assert storage.current_version(spark, MO._model_location(spark, str(tmp_path)), other) is None


def test_probabilities_of_every_row(spark, two_models):
    folder = data_dir("sf0.001")
    rows = MO.predict_churn_probability(spark, folder, SMALL).collect()
    want = scores(MO.load_model(spark, folder, SMALL), two_models[0], "row_id")
    assert {r["row_id"]: r["prob_churn"] for r in rows} == want
    assert all(r["prob_no_churn"] == 1 - r["prob_churn"] and r["prediction"] == int(r["prob_churn"] > 0.5) for r in rows)


def test_nonfinite_features_become_null(spark, tmp_path):
    edge_panel(spark).write.parquet(f"{tmp_path}/account_history.parquet")
    odd = F.array(F.lit(float("inf")), F.lit(float("-inf")), F.lit(float("nan")), F.lit(None).cast("double"), F.col("transaction_gap"))
    requests = read_requests(spark, data_dir("sf0.001")).withColumn("transaction_gap", odd[(F.col("request_id") % 5).cast("int")])
    requests.write.parquet(f"{tmp_path}/score_requests.parquet")
    got = {r["id"]: r for r in MO.nullify_nonfinite_features(spark, str(tmp_path)).where("source = 'requests'").collect()}
    given = read_requests(spark, str(tmp_path)).collect()
    assert len(got) == len(given)
    for r in given:
        for f in NUMERIC_FEATURES:
            known = r[f] is not None and abs(r[f]) < float("inf")
            assert got[r["request_id"]][f] == (r[f] if known else None)


def test_plan_indicators(spark, tmp_path):
    edge_panel(spark).write.parquet(f"{tmp_path}/a/account_history.parquet")
    got = {(r["plan_type"], tuple(r["plan_onehot"])) for r in MO.one_hot_plan(spark, f"{tmp_path}/a").collect()}
    assert got == {("Basic", (1, 0, 0)), ("Premium", (0, 1, 0)), ("Standard", (0, 0, 1)), (None, (0, 0, 0))}
    edge_panel(spark, [r for r in EDGE_ROWS if r[1] == 3]).write.parquet(f"{tmp_path}/b/account_history.parquet")
    assert [list(r["plan_onehot"]) for r in MO.one_hot_plan(spark, f"{tmp_path}/b").collect()] == [[]]


def test_reports_keep_model_names_that_look_like_numbers(spark, tmp_path):
    at = dt.datetime(2024, 1, 5)
    log = [(k, name, k, k, at, 0.5, p, y) for k, (name, p, y) in enumerate([("007", 1, 1), ("007", 0, 1), ("7", 0, 0), ("1e3", 1, 0)])]
    spark.createDataFrame(log, PREDICTIONS_SCHEMA).write.parquet(f"{tmp_path}/prediction_log.parquet")
    reports = {r["model_name"]: json.loads(r["report"]) for r in monitoring.metrics_report_json(spark, str(tmp_path)).collect()}
    assert {name: report["accuracy"] for name, report in reports.items()} == {"007": 0.5, "7": 1.0, "1e3": 0.0}


def test_scores_that_are_no_number_count_nowhere(spark):
    log = spark.createDataFrame([("m", 1, 0.9), ("m", 0, 0.2), ("m", 1, float("nan")), ("m", 0, None)], "model string, label int, churn_probability double")
    fixed = E.threshold_counts(log, ["model"], [0.5]).first()
    assert (fixed["tp"], fixed["fp"], fixed["tn"], fixed["fn"]) == (1, 0, 1, 0)
    cuts = {r["threshold"]: (r["tp"], r["fp"], r["tn"], r["fn"]) for r in E.score_cut_counts(log, ["model"]).collect()}
    assert cuts == {0.9: (1, 0, 1, 0), 0.2: (1, 1, 0, 0)}


def test_models_of_both_splits_are_trained_at_the_same_time(monkeypatch):
    class Met(Exception):
        pass

    both = threading.Barrier(2)

    def train(*_, **__):
        both.wait(timeout=20)
        raise Met

    monkeypatch.setattr(MO.FE, "model_table_frame", lambda *_: None)
    monkeypatch.setattr(MO, "trained_model_dir", train)
    with pytest.raises(Met):
        MO.row_vs_customer_split(None, "unused")
