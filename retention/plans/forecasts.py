"""Churn forecasts learned from monthly snapshots of what was known about each customer.

A snapshot's label depends on the days after its cutoff. A model may therefore learn
from a snapshot only when these days have passed by the cutoff that it forecasts at.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.operators import evaluation as E
from retention.operators import modeling as M
from retention.operators.preparation import VECTOR
from retention.plans.cohorts import month_starts, monthly_training_snapshots
from retention.settings import DEFAULTS, Settings
from retention.sources import scratch, storage

NUMBERS = ["txn_count", "avg_amount", "std_amount", "recency_days", "plan_switch_count", "premium_ratio"]
HORIZON_DAYS = 59


def _prepared(snapshots: DataFrame) -> DataFrame:
    """Features as doubles, without the last digits, in which sums differ with the order of their rows."""
    numbers = {name: F.round(F.col(name).cast("double"), 9) for name in NUMBERS}
    return snapshots.withColumns(numbers | {M.LABEL: F.col("horizon_churn").cast("double")})


def fit_snapshots(snapshots: DataFrame, settings: Settings = DEFAULTS) -> PipelineModel:
    """Plan codes, mean filling, scaling and boosted trees, all fitted on ``snapshots``."""
    filled = [f"filled_{name}" for name in NUMBERS]
    stages = [
        StringIndexer(inputCol="last_plan", outputCol="plan_code", stringOrderType="alphabetAsc", handleInvalid="keep"),
        Imputer(inputCols=NUMBERS, outputCols=filled),
        VectorAssembler(inputCols=[*filled, "plan_code"], outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol=VECTOR, withMean=True),
        M.boosted_trees(settings),
    ]
    return Pipeline(stages=stages).fit(M.deterministic_layout(_prepared(snapshots), "cutoff", "customer_id"))


def score_snapshots(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    return M.score(model, _prepared(snapshots)).select("customer_id", "churn_probability", "prediction", "horizon_churn")


def labelled_by(snapshots: DataFrame, cutoff: dt.date, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Snapshots whose labels depend on days before ``cutoff`` only."""
    return snapshots.where(F.date_add("cutoff", horizon_days) <= F.lit(cutoff))


def forecast_target_window_churn(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, cutoff: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Each customer's probability of no activity in the 59 days from the cutoff on, and what then happened.

    The fitted model and the forecast are stored together.
    """
    snapshots = scratch.stage(monthly_training_snapshots(spark, data_dir, settings, last=cutoff, horizon_days=HORIZON_DAYS), "snapshots")
    model = fit_snapshots(labelled_by(snapshots, cutoff), settings)
    key = storage.state_key(spark, data_dir, ["account_history"], settings, cutoff)
    version = storage.new_version(storage.table_location(spark, data_dir, "churn_forecast"), key)
    model.save(f"{version}/pipeline")
    forecast = storage.write_table(score_snapshots(model, snapshots.where(F.col("cutoff") == F.lit(cutoff))), f"{version}/rows")
    storage.publish(spark, version)
    return forecast


def snapshot_model_backtest(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Quality of a model trained on one monthly snapshot and tested on the one two months later, for each month.

    Accuracy and MCC are null where the training snapshot lacks a class or the test snapshot is empty.
    """
    cutoffs = month_starts(dt.date(2023, 1, 1), dt.date(2024, 1, 1))
    snapshots = scratch.stage(monthly_training_snapshots(spark, data_dir, settings, cutoffs[0], cutoffs[-1], HORIZON_DAYS), "snapshots")
    counts = snapshots.groupBy("cutoff").agg(F.count(F.lit(1)), F.sum("horizon_churn")).collect()
    sizes = {cutoff: (rows, churned) for cutoff, rows, churned in counts}

    def run(pair: tuple[dt.date, dt.date]) -> tuple:
        train, test = pair
        (rows, churned), (test_rows, test_churned) = (sizes.get(c, (0, 0)) for c in pair)
        quality = (None, None)
        if 0 < churned < rows and test_rows:
            model = fit_snapshots(snapshots.where(F.col("cutoff") == F.lit(train)), settings)
            scored = score_snapshots(model, snapshots.where(F.col("cutoff") == F.lit(test)))
            pairs = scored.select(F.col("horizon_churn").alias("label"), "prediction")
            quality = E.accuracy_mcc(E.confusion_counts(pairs, []), []).select("accuracy", "mcc").first()
        return train, test, rows, test_rows, test_churned, *quality

    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(run, zip(cutoffs, cutoffs[2:], strict=False)))
    return spark.createDataFrame(
        results,
        "train_cutoff date, test_cutoff date, train_rows bigint, test_rows bigint, test_churned bigint, accuracy double, mcc double",
    )
