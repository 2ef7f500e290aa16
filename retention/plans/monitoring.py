"""Jobs over the log of past model outputs: quality, thresholds and drift per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retention.functions import mcc, month_start, ratio_or_zero, utc_date
from retention.operators import evaluation as E
from retention.operators.ranges import RANGE, sorted_ranges
from retention.settings import DEFAULTS, Settings
from retention.sources import storage
from retention.sources.tables import read_predictions

MODEL = ["model_name"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(spark, data_dir)


def confusion_matrix(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each model's counts by actual and predicted class, empty cells kept as 0."""
    counts = E.confusion_counts(_log(spark, data_dir), MODEL)
    return E.confusion_cells(counts, MODEL)


def accuracy_and_mcc(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each model's accuracy and Matthews correlation against observed labels."""
    counts = E.confusion_counts(_log(spark, data_dir), MODEL)
    return E.accuracy_mcc(counts, MODEL).select(
        "model_name", F.col("n").cast("long"), "tp", "tn", "fp", "fn", "accuracy", "mcc"
    )


def class_report(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages, per model."""
    counts = E.confusion_counts(_log(spark, data_dir), MODEL)
    return E.class_report(counts, MODEL)


def metrics_report_json(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each model's evaluation as one JSON report, also written as one JSON file per model."""
    counts = E.confusion_counts(_log(spark, data_dir), MODEL)
    reports = E.report_json(counts, MODEL)
    path = storage.table_location(spark, data_dir, "metrics_reports")
    reports.write.mode("overwrite").partitionBy("model_name").text(path)
    stored = spark.read.schema("value string, model_name string").text(path)  # names such as 007 stay text
    return stored.select("model_name", F.col("value").alias("report"))


SWEEP = [k / 20 for k in range(1, 20)]


def threshold_sweep(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Confusion counts, precision, recall and MCC of each model at cuts 0.05, 0.10, ..., 0.95."""
    counts = E.threshold_counts(_log(spark, data_dir), MODEL, SWEEP)
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        "model_name",
        "threshold",
        "tp",
        "fp",
        "tn",
        "fn",
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        mcc(tp, tn, fp, fn).alias("mcc"),
    )


def metrics_by_scoring_month(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each model's accuracy, MCC and positive rate by UTC month of scoring."""
    log = _log(spark, data_dir).withColumn("month", month_start(utc_date("scored_at")))
    counts = E.confusion_counts(log, MODEL + ["month"])
    return counts.select(
        "model_name",
        "month",
        F.col("n").cast("long"),
        ratio_or_zero(F.col("tp") + F.col("tn"), "n").alias("accuracy"),
        mcc("tp", "tn", "fp", "fn").alias("mcc"),
        ratio_or_zero(F.col("tp") + F.col("fp"), "n").alias("positive_rate"),
    )


def score_drift_by_month(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Distribution of each model's predicted churn probabilities by UTC month of scoring."""
    p = F.col("churn_probability")
    log = _log(spark, data_dir).where(p.isNotNull())
    return (
        log.groupBy("model_name", month_start(utc_date("scored_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg(p).alias("mean_probability"),
            F.avg((p >= F.lit(0.5)).cast("double")).alias("share_above_half"),
            F.max(p).alias("max_probability"),
        )
    )


def score_calibration_by_decile(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Predicted probability against the observed churn rate in each tenth of every model's scores.

    Scores are ranked inside sorted ranges and shifted by the sizes of the ranges
    before, so that no model's log has to fit in one task. Tenths differ by at most
    one row, the larger ones first.
    """
    p = F.col("churn_probability")
    known = _log(spark, data_dir).where(F.col("label").isin(0, 1) & p.between(0.0, 1.0))
    keys = ["model_name", "churn_probability", "prediction_id"]
    scores = sorted_ranges(known.select(*keys, "label"), keys, "scores")
    by_model = Window.partitionBy("model_name")
    earlier = by_model.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sizes = scores.groupBy("model_name", RANGE).agg(F.count(F.lit(1)).alias("size")).select(
        "model_name",
        RANGE,
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
        F.sum("size").over(by_model).alias("total"),
    )
    within = Window.partitionBy("model_name", RANGE).orderBy("churn_probability", "prediction_id")
    ranked = scores.withColumn("place", F.row_number().over(within)).join(sizes, ["model_name", RANGE])
    tenths = ranked.selectExpr(
        "*", "before + place - 1 AS position", "total div 10 AS small", "total % 10 AS larger"
    ).selectExpr(
        "*",
        """CAST(1 + CASE WHEN position < larger * (small + 1) THEN position div (small + 1)
           ELSE larger + (position - larger * (small + 1)) div greatest(small, 1) END AS INT) AS decile""",
    )
    churned = F.count_if(F.col("label") == 1)
    return tenths.groupBy("model_name", "decile").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(p).alias("min_probability"),
        F.max(p).alias("max_probability"),
        F.avg(p).alias("mean_probability"),
        churned.alias("churned"),
        (churned / F.count(F.lit(1))).alias("churn_rate"),
    )


def latest_prediction_per_row(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each model's latest scoring of each panel row (later scored_at, then greater prediction_id)."""
    log = _log(spark, data_dir)
    payload = ["prediction_id", "customer_id", "scored_at", "churn_probability", "prediction", "label"]
    best = log.groupBy("model_name", "row_id").agg(
        F.max(F.struct(F.col("scored_at"), *[F.col(c) for c in payload if c != "scored_at"])).alias("v")
    )
    return best.select("model_name", "row_id", *[F.col("v")[c].alias(c) for c in payload])


def mcc_optimal_threshold(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """For each model, the probability cut (among its scores) with the highest MCC; ties to the smaller."""
    cuts = E.score_cut_counts(_log(spark, data_dir), MODEL).withColumn("mcc", mcc("tp", "tn", "fp", "fn"))
    best = cuts.groupBy("model_name").agg(
        F.min(
            F.struct(
                (-F.col("mcc")).alias("neg_mcc"),
                F.col("threshold"),
                F.col("tp"),
                F.col("fp"),
                F.col("tn"),
                F.col("fn"),
                F.col("mcc"),
            )
        ).alias("b")
    )
    return best.select(
        "model_name",
        F.col("b.threshold").alias("best_threshold"),
        *[F.col(f"b.{c}").cast("long").alias(c) for c in ("tp", "fp", "tn", "fn")],
        F.col("b.mcc").alias("mcc"),
    )
