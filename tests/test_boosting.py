"""Boosted trees on histograms against sums over plain rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from retention.operators import boosting
from retention.operators.boosting import BoostedTrees


def table(spark, x, y):
    rows = spark.createDataFrame([(*map(float, r), int(label)) for r, label in zip(x, y)], "a double, b double, c double, label int")
    return rows.select(array_to_vector(F.array("a", "b", "c")).alias("v"), "label")


@pytest.fixture(scope="module")
def sample():
    x = np.random.default_rng(4).integers(-20, 20, (3000, 3))
    return x, (x[:, 0] > 3) ^ (x[:, 1] > -5)


def test_first_split_and_leaves_equal_sums_over_rows(spark, sample):
    x, y = sample
    model = BoostedTrees("v", "label", trees=1, depth=1, rate=0.3, bins=256).fit(table(spark, x, y))
    (feature,), (bound,), leaves = model.getOrDefault("trees")[0]

    def side(rows):  # sums of first and second order gradients at probability 0.5
        return (0.5 - y[rows]).sum(), 0.25 * rows.sum()

    def gain(f, cut):
        return sum(g * g / (h + 1) for g, h in (side(x[:, f] < cut), side(x[:, f] >= cut)))

    best = max(((f, cut) for f in range(3) for cut in range(-19, 20)), key=lambda split: gain(*split))
    assert (feature, bound) == best
    assert leaves == pytest.approx([-0.3 * g / (h + 1) for g, h in (side(x[:, feature] < bound), side(x[:, feature] >= bound))])


def test_rows_in_any_order_and_partitions_give_the_same_trees(spark, sample):
    x, y = sample
    learner = BoostedTrees("v", "label", trees=3, depth=3, rate=0.3, bins=16)
    rows = table(spark, x, y)
    found = [learner.fit(given).getOrDefault("trees") for given in (rows.coalesce(1), rows.orderBy(F.rand(3)).repartition(7))]
    assert found[0] == found[1]


def test_probabilities_follow_the_labels(spark, sample):
    x, y = sample
    rows = table(spark, x, y)
    scored = BoostedTrees("v", "label", trees=10, depth=3, rate=0.5, bins=256).fit(rows).transform(rows)
    assert scored.where(F.col("prediction") == F.col("label")).count() == len(y)


def test_blocks_longer_and_shorter_than_a_chunk_are_added_up_whole(spark):
    rng, rows = np.random.default_rng(5), boosting.CHUNK_ROWS + 7
    x, y = rng.integers(0, 9, (1, rows)).astype(np.uint8), rng.integers(0, 2, rows).astype(np.uint8)
    cuts = (slice(0, rows - 3), slice(rows - 3, rows))
    blocks = spark.sparkContext.parallelize([(x[:, part], y[part], np.zeros(len(y[part]), np.float32)) for part in cuts], 1)
    _, cut, *sides = boosting._splits(blocks, [0], [None], 0, [0], [9])[0]
    for (gradient, weight), side in zip(sides, (x[0] < cut, x[0] >= cut), strict=True):
        assert (gradient, weight) == ((0.5 - y[side]).sum() * boosting.UNIT, side.sum() * boosting.UNIT / 4)
