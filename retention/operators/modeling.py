"""Fitting and applying churn classifiers on the prepared matrix."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.operators.boosting import BoostedTrees
from retention.operators.preparation import VECTOR, fit_preparation, training_rows
from retention.settings import Settings

LABEL = "label_value"


def boosted_trees(settings: Settings, num_trees: int | None = None, max_depth: int | None = None) -> BoostedTrees:
    """Binary gradient-boosted trees with the reference size and rate by default."""
    return BoostedTrees(
        features=VECTOR,
        label=LABEL,
        trees=num_trees or settings.num_trees,
        depth=max_depth or settings.max_depth,
        rate=settings.learning_rate,
        bins=settings.max_bins,
    )


def model_families(settings: Settings) -> dict:
    """The four classifier families compared on one split."""
    return {
        "logistic_regression": LogisticRegression(featuresCol=VECTOR, labelCol=LABEL, maxIter=100),
        "decision_tree": DecisionTreeClassifier(
            featuresCol=VECTOR, labelCol=LABEL, maxDepth=settings.max_depth, seed=settings.seed
        ),
        "random_forest": RandomForestClassifier(
            featuresCol=VECTOR, labelCol=LABEL, numTrees=50, maxDepth=settings.max_depth, seed=settings.seed
        ),
        "gradient_boosted_trees": boosted_trees(settings),
    }


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn(LABEL, F.col("churn").cast("double"))


# Training rows per partition: tree learners aggregate per-partition histograms
# at every tree level, so a few large partitions beat many small ones.
ROWS_PER_TRAINING_PARTITION = 100_000


def deterministic_layout(df: DataFrame, *keys: str) -> DataFrame:
    """Rows hash-partitioned by ``keys`` and sorted within partitions.

    Tree learners sample split candidates per partition, so a fixed layout
    makes the same rows and seed give the same model on every run, however
    the rows were produced. The partition count follows the row count alone
    (about ``ROWS_PER_TRAINING_PARTITION`` each).
    """
    wanted = -(-df.count() // ROWS_PER_TRAINING_PARTITION)
    return df.repartition(max(2, wanted), *keys).sortWithinPartitions(*keys)


def fit_pipeline(rows: DataFrame, classifier) -> tuple[PipelineModel, list[dict]]:
    """Fit preparation and a classifier on the labelled training rows of ``rows`` (with is_test).

    Returns one PipelineModel holding every fitted stage, and the feature statistics.
    """
    prep, stats = fit_preparation(rows)
    train = with_label(prep.transform(training_rows(rows)))
    if not isinstance(classifier, BoostedTrees):  # these give the same model for any layout
        train = deterministic_layout(train, "row_id")
    fitted = classifier.fit(train)
    return PipelineModel(stages=[*prep.stages, fitted]), stats


def churn_probability(scored: DataFrame) -> DataFrame:
    """Add churn_probability (class-1 probability) and prediction (1 when it is above 0.5)."""
    p = vector_to_array("probability")[1]
    return scored.withColumn("churn_probability", p).withColumn(
        "prediction", (F.col("churn_probability") > F.lit(0.5)).cast("int")
    )


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return churn_probability(model.transform(rows))


def score_by_first_trees(model: PipelineModel, rows: DataFrame, count: int) -> DataFrame:
    """Scores by the first ``count`` trees of a boosted model: those of a model fitted with that many trees only.

    Boosting adds trees one after another, so a small ensemble is the beginning of a larger one.
    """
    *preparation, boosted = model.stages
    return score(PipelineModel(stages=[*preparation, boosted.first_trees(count)]), rows)
