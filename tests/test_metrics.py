"""Classification metrics against the golden report and edge cases."""

from __future__ import annotations

import json

import pytest

from retention.operators import evaluation as E


def _pairs(spark, counts, scale=1):
    rows = []
    for (label, prediction), n in counts.items():
        rows += [(label, prediction)] * (n * scale)
    return spark.createDataFrame(rows, "label int, prediction int")


GOLDEN = {(0, 0): 162, (0, 1): 2, (1, 0): 12, (1, 1): 64}


def test_golden_accuracy_and_mcc(spark):
    counts = E.confusion_counts(_pairs(spark, GOLDEN), [])
    row = E.accuracy_mcc(counts, []).first()
    assert row["accuracy"] == pytest.approx(0.9416666666666667, abs=1e-12)
    assert row["mcc"] == pytest.approx(0.8645959558641901, abs=1e-12)


def test_golden_class_report(spark):
    counts = E.confusion_counts(_pairs(spark, GOLDEN), [])
    report = {r["report_row"]: r for r in E.class_report(counts, []).collect()}
    assert report["1.0"]["precision"] == pytest.approx(0.9696969696969697, abs=1e-12)
    assert report["1.0"]["recall"] == pytest.approx(0.8421052631578947, abs=1e-12)
    assert report["1.0"]["f1_score"] == pytest.approx(0.9014084507042254, abs=1e-12)
    assert report["0.0"]["support"] == 164
    assert report["macro avg"]["f1_score"] == pytest.approx(0.9299941661805151, abs=1e-12)
    assert report["weighted avg"]["precision"] == pytest.approx(0.9432776036224311, abs=1e-12)
    assert report["weighted avg"]["support"] == 240


def test_golden_json_report_keys(spark):
    counts = E.confusion_counts(_pairs(spark, GOLDEN), [])
    report = json.loads(E.report_json(counts, []).first()["report"])
    assert set(report) == {"0.0", "1.0", "accuracy", "macro avg", "weighted avg", "matthews_corrcoef"}
    assert report["macro avg"]["recall"] == pytest.approx(0.9149550706033376, abs=1e-12)
    assert report["1.0"]["support"] == 76 and isinstance(report["1.0"]["support"], int)


def test_mcc_does_not_overflow(spark):
    big = E.confusion_counts(_pairs(spark, {k: v for k, v in GOLDEN.items()}, scale=1), [])
    scaled = big.select(*[(big[c] * 10_000).alias(c) for c in ("tp", "tn", "fp", "fn", "n")])
    assert E.accuracy_mcc(scaled, []).first()["mcc"] == pytest.approx(0.8645959558641901, abs=1e-12)


def test_all_negative_predictions(spark):
    counts = E.confusion_counts(_pairs(spark, {(0, 0): 5, (1, 0): 3}), [])
    row = E.accuracy_mcc(counts, []).first()
    assert row["mcc"] == 0.0
    cells = {(r["actual"], r["predicted"]): r["n"] for r in E.confusion_cells(counts, []).collect()}
    assert cells == {(0, 0): 5, (0, 1): 0, (1, 0): 3, (1, 1): 0}
    report = {r["report_row"]: r for r in E.class_report(counts, []).collect()}
    assert report["1.0"]["precision"] == 0.0


def test_null_labels_are_not_counted(spark):
    df = spark.createDataFrame([(1, 1), (None, 1), (0, None), (0, 0)], "label int, prediction int")
    row = E.confusion_counts(df, []).first()
    assert (row["tp"], row["tn"], row["n"]) == (1, 1, 2)


def test_score_cut_counts_match_brute_force(spark):
    data = [(0.1, 0), (0.4, 1), (0.4, 0), (0.8, 1), (0.9, 1), (None, 1), (0.2, None)]
    df = spark.createDataFrame(data, "churn_probability double, label int")
    got = {r["threshold"]: (r["tp"], r["fp"], r["tn"], r["fn"]) for r in E.score_cut_counts(df, []).collect()}
    labelled = [(p, y) for p, y in data if p is not None and y is not None]
    for t in {p for p, _ in labelled}:
        tp = sum(1 for p, y in labelled if p >= t and y == 1)
        fp = sum(1 for p, y in labelled if p >= t and y == 0)
        tn = sum(1 for p, y in labelled if p < t and y == 0)
        fn = sum(1 for p, y in labelled if p < t and y == 1)
        assert got[t] == (tp, fp, tn, fn)
