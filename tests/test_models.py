"""Preparation stages, learning a planted rule, save/load, and planted explanations."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tables_folder import data_dir
from retention.operators import evaluation as E
from retention.operators import explain as X
from retention.operators import modeling as M
from retention.operators import panel as P
from retention.operators import preparation as PR
from retention.settings import DEFAULTS, FEATURES
from retention.sources.tables import read_panel, read_requests

SMALL = DEFAULTS.replace(num_trees=20)


def _matrix_rows(spark, columns):
    """Model-table-like rows: given feature columns, zeros elsewhere, all training rows."""
    n = len(next(iter(columns.values())))
    rows = []
    for i in range(n):
        row = {f: 0.0 for f in FEATURES if f != "plan_type"}
        row["plan_type"] = "Basic"
        for k, v in columns.items():
            row[k] = v[i]
        rows.append((i, i, 0, 0, *[row[f] for f in FEATURES]))
    schema = "row_id long, customer_id long, is_test int, churn int, " + ", ".join(
        f"{f} {'string' if f == 'plan_type' else 'double'}" for f in FEATURES
    )
    return spark.createDataFrame(rows, schema)


def test_plan_codes_in_code_point_order_with_extra_code(spark):
    df = _matrix_rows(spark, {"plan_type": ["Standard", "Standard", "Basic", "Premium", None]})
    model, _ = PR.fit_preparation(df)
    codes = [r[PR.PLAN_CODE] for r in model.transform(df).orderBy("row_id").collect()]
    assert codes == [2.0, 2.0, 0.0, 1.0, 3.0]


def test_fill_values_ignore_infinity(spark):
    df = _matrix_rows(spark, {"transaction_amount": [1.0, float("inf"), None, 3.0]})
    model, stats = PR.fit_preparation(df)
    filled = [r[PR.filled("transaction_amount")] for r in model.transform(df).orderBy("row_id").collect()]
    assert filled == [1.0, 2.0, 2.0, 3.0]
    amount = next(s for s in stats if s["feature"] == "transaction_amount")
    assert amount["fill_value"] == 2.0 and amount["train_values"] == 2


def test_population_scaling(spark):
    df = _matrix_rows(spark, {"transaction_gap": [1.0, 2.0, 3.0], "loyalty_score": [5.0, 5.0, 5.0]})
    model, _ = PR.fit_preparation(df)
    rows = model.transform(df).orderBy("row_id").collect()
    assert [r[PR.scaled("transaction_gap")] for r in rows] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r[PR.scaled("loyalty_score")] for r in rows] == [0.0, 0.0, 0.0]


def test_all_missing_feature_is_reported_by_name(spark):
    df = _matrix_rows(spark, {"transaction_trend_score": [None, float("nan")]})
    with pytest.raises(PR.MissingTrainingValues, match="transaction_trend_score"):
        PR.fit_preparation(df)


def test_quartile_profile(spark):
    df = _matrix_rows(spark, {"transaction_amount": [1.0, 2.0, 3.0, 4.0]})
    model, _ = PR.fit_preparation(df)
    profile = X.feature_bin_profile(model.transform(df))
    bins = profile.where(F.col("feature") == "transaction_amount").orderBy("bin").collect()
    assert [b["upper"] for b in bins[:-1]] == pytest.approx([1.75, 2.5, 3.25])
    assert [b["rows"] for b in bins] == [1, 1, 1, 1]
    assert bins[0]["lower"] == 1.0 and bins[-1]["upper"] == 4.0


@pytest.fixture(scope="module")
def planted(spark):
    """The panel's model table with a planted label, split by customer."""
    features = P.panel_features(read_panel(spark, data_dir("sf0.01")), DEFAULTS)
    table = P.model_table(features)
    rule = (F.col("total_transactions_count") <= 6) | (
        (F.col("premium_ratio") < 0.1) & (F.col("spending_variability") > 0.55)
    )
    labelled = table.withColumn("churn", F.coalesce(rule, F.lit(False)).cast("int"))
    return PR.with_split(labelled, DEFAULTS)


def test_planted_rule_is_learned(spark, planted):
    model, _ = M.fit_pipeline(planted, M.boosted_trees(SMALL))
    test = M.score(model, planted.where(F.col("is_test") == 1)).select(F.col("churn").alias("label"), "prediction")
    quality = E.accuracy_mcc(E.confusion_counts(test, []), []).first()
    assert quality["mcc"] >= 0.9


def test_saved_model_scores_identically(spark, planted):
    model, _ = M.fit_pipeline(planted, M.boosted_trees(SMALL.replace(num_trees=5)))
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "pipeline")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    requests = read_requests(spark, data_dir("sf0.001"))
    a = {r["request_id"]: r["churn_probability"] for r in M.score(model, requests).collect()}
    b = {r["request_id"]: r["churn_probability"] for r in M.score(reloaded, requests).collect()}
    assert a == b


def test_planted_explanations_rank_planted_features(spark):
    """Uniform features (made up for the test) labelled by positions 3, 7 and 9."""
    rng = random.Random(5)
    numeric = [f for f in FEATURES if f != "plan_type"]
    cols = {f: [rng.random() for _ in range(4000)] for f in numeric}
    f3, f7, f9 = FEATURES[3], FEATURES[7], FEATURES[9]
    labels = [int(a > 0.75 or (b > 0.75 and c > 0.5)) for a, b, c in zip(cols[f3], cols[f7], cols[f9])]
    rows = _matrix_rows(spark, cols)
    rows = rows.join(spark.createDataFrame(list(enumerate(labels)), "row_id long, planted int"), "row_id")
    rows = rows.withColumn("churn", F.col("planted")).drop("planted")
    model, _ = M.fit_pipeline(rows, M.boosted_trees(SMALL.replace(num_trees=30, max_depth=4)))
    fill = PipelineModel(stages=model.stages[:3])
    profile = X.Profile.of(X.feature_bin_profile(fill.transform(rows)))
    instances = fill.transform(rows.where(F.col("row_id") < 20))
    tail = PipelineModel(stages=model.stages[3:])
    explained = X.explain(
        instances, lambda wide: M.churn_probability(tail.transform(wide)), profile, SMALL.replace(lime_samples=2000), 10
    )
    top = X.top_contributions(explained, "row_id", 1).collect()
    assert len(top) == 20
    hits = sum(1 for r in top if r["feature"] in {f3, f7, f9})
    assert hits >= 19


def test_exact_quartiles_match_interpolated_order_statistics(spark):
    """Quartiles of skewed data with many ties equal NumPy's linear interpolation."""
    import numpy as np

    rng = np.random.default_rng(3)
    rows = []
    for name, data in {
        "ties": rng.integers(0, 4, 5000).astype(float),
        "skewed": rng.exponential(2.0, 7000),
        "tiny": np.array([1.0, 2.0, 3.0, 4.0]),
        "single": np.array([7.5]),
    }.items():
        rows += [(name, float(v)) for v in data]
    values = spark.createDataFrame(rows, "feature string, value double")
    got = {r["feature"]: r["q"] for r in X.exact_quartiles(values, accuracy=200).collect()}
    for name in ("ties", "skewed", "tiny", "single"):
        data = np.array([v for f, v in rows if f == name])
        want = np.percentile(data, [25, 50, 75])
        assert got[name] == pytest.approx(list(want), abs=1e-12), name


def test_same_rows_and_seed_give_same_model(spark):
    """Input order and partitioning do not change the fitted trees."""
    from retention.plans import modeling as MO

    rows = MO.split_rows(spark, data_dir("sf0.001"), DEFAULTS)
    shuffled = rows.orderBy(F.rand(11)).repartition(3)
    settings = DEFAULTS.replace(num_trees=5)
    requests = read_requests(spark, data_dir("sf0.001"))
    scores = []
    for source in (rows, shuffled):
        model, _ = M.fit_pipeline(source, M.boosted_trees(settings))
        scores.append(sorted((r["request_id"], r["churn_probability"]) for r in M.score(model, requests).collect()))
    assert scores[0] == scores[1]


def test_roundtrip_job_scores_with_the_fitted_model(spark):
    from retention.plans import modeling as MO

    rows = MO.model_save_load_roundtrip(spark, data_dir("sf0.001"), DEFAULTS.replace(num_trees=3)).collect()
    assert len(rows) == read_requests(spark, data_dir("sf0.001")).count()
    assert all(r["same"] == 1 and r["prob_before"] == r["prob_after"] for r in rows)


def test_stored_preparation_gives_the_same_matrix(spark):
    from retention.plans import modeling as MO

    folder = data_dir("sf0.001")
    matrix = MO.prepare_feature_matrix(spark, folder)
    again = MO.load_preparation(spark, folder).transform(MO.split_rows(spark, folder))
    want = {r["row_id"]: r["features"] for r in matrix.collect()}
    assert {r["row_id"]: r["f"] for r in again.select("row_id", PR.feature_array().alias("f")).collect()} == want
