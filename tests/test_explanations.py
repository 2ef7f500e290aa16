"""Explanations against weighted ridge fits written out plainly, and how much the model is asked."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retention.operators import explain as X
from retention.settings import DEFAULTS, FEATURES

SETTINGS = DEFAULTS.replace(lime_samples=400)


def profile():
    """Four bins of different weight for each feature; the last feature has one value only."""
    cuts, freq = [0.25, 0.5, 0.75], [0.4, 0.3, 0.2, 0.1]
    rows = [
        {"feature": f, "bin": b, "lower": b / 4, "upper": (b + 1) / 4, "freq": freq[b], "mean": b / 4 + 0.1, "std": 0.1, "cuts": cuts}
        for f in FEATURES[:-1]
        for b in range(4)
    ]
    return X.Profile([*rows, {"feature": FEATURES[-1], "bin": 0, "lower": 2.0, "upper": 2.0, "freq": 1.0, "mean": 2.0, "std": 0.0, "cuts": [2.0]}])


def instances(spark):
    rng = np.random.default_rng(4)
    rows = [(k, *rng.random(len(FEATURES) - 1).tolist(), 2.0) for k in range(1, 41)]
    rows += [(41, *rows[0][1:]), (2**62, *[0.25] * len(FEATURES))]  # a repeated record, and one that lies on cut points
    return spark.createDataFrame(rows, ["row_id", *map(X.filled, FEATURES)])


def scorer(rows):
    a, b, c = (F.col(X.filled(FEATURES[k])) for k in (1, 4, 6))
    return rows.withColumn("churn_probability", 0.1 + 0.5 * (a > 0.5).cast("double") + 0.3 * b * c)


def plain_ridge(z, y, w, alpha):
    x = np.column_stack([z, np.ones(len(z))])
    penalty = np.diag([alpha] * z.shape[1] + [0.0])
    fit = np.linalg.solve(x.T @ (w[:, None] * x) + penalty, x.T @ (w * y))
    residual, middle = y - x @ fit, np.average(y, weights=w)
    return fit[:-1], fit[-1], 1 - (w * residual**2).sum() / (w * (y - middle) ** 2).sum()


@pytest.mark.parametrize("k", [3, len(FEATURES)])
def test_explanations_equal_plain_fits_over_the_neighbours(spark, k):
    rows = scorer(X.neighbours(instances(spark), profile(), SETTINGS)).toPandas()
    found = X.explain(instances(spark), scorer, profile(), SETTINGS, k).toPandas()
    assert len(found) == 42 * k and not found.duplicated(["row_id", "feature"]).any()
    for row_id, near in rows.groupby("row_id"):
        assert len(near) == SETTINGS.lime_samples
        z = near[[f"z_{f}" for f in FEATURES]].to_numpy(float)
        y, w = near["churn_probability"].to_numpy(), np.exp(-(1 - z).sum(1) / (2 * 0.75**2 * len(FEATURES)))
        strongest = np.argsort(-np.abs(plain_ridge(z, y, w, 0.01)[0]), kind="stable")[:k]
        slopes, intercept, r2 = plain_ridge(z[:, strongest], y, w, 1.0)
        own = found[found["row_id"] == row_id]
        assert dict(zip(own["feature"], own["weight"], strict=True)) == pytest.approx({FEATURES[j]: s for j, s in zip(strongest, slopes, strict=True)}, abs=1e-9)
        assert own[["intercept", "r2", "local_pred"]].to_numpy() == pytest.approx(np.tile([intercept, r2, intercept + slopes.sum()], (k, 1)), abs=1e-9)


def test_the_model_scores_the_neighbours_once_for_all_instances(spark):
    asked = []

    def counting(rows):
        asked.append(rows.count())
        return scorer(rows)

    X.explain(instances(spark), counting, profile(), SETTINGS, 10)
    assert sorted(asked) == [42, SETTINGS.lime_samples - 1]


def test_equal_scores_everywhere_explain_nothing(spark):
    rows = X.explain(instances(spark), lambda r: r.withColumn("churn_probability", F.lit(0.3)), profile(), SETTINGS, 5).collect()
    assert all(r["r2"] == 0.0 and abs(r["weight"]) < 1e-9 and abs(r["local_pred"] - 0.3) < 1e-9 for r in rows)


def test_no_instances_give_no_explanations(spark):
    none = instances(spark).where("row_id < 0")
    assert X.explain(none, scorer, profile(), SETTINGS, 5).count() == X.neighbours(none, profile(), SETTINGS).count() == 0


def test_values_lie_in_their_bins_and_bins_come_by_frequency(spark):
    settings = DEFAULTS.replace(lime_samples=5000)
    near = X.neighbours(instances(spark).where("row_id = 7"), profile(), settings).where("sample > 0").toPandas()
    for f in FEATURES[:-1]:
        assert near[X.filled(f)].between(near[f"bin_{f}"] / 4, (near[f"bin_{f}"] + 1) / 4).all()
        shares = near[f"bin_{f}"].value_counts(normalize=True)
        assert all(abs(shares[b] - p) < 4 * (p * (1 - p) / 5000) ** 0.5 for b, p in enumerate([0.4, 0.3, 0.2, 0.1]))
