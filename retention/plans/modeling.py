"""Model jobs: split, prepare, train, evaluate, score, compare and tune churn classifiers.

Training happens once per input folder and settings within a process: the
fitted ``PipelineModel`` (plan codes, fill values, scaling, trees) is saved
under the warehouse together with the feature statistics, the training
feature profile and the held-out predictions; later jobs load it from there,
as a scoring service would.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.functions import finite, is_nonfinite
from retention.operators import evaluation as E
from retention.operators import modeling as M
from retention.operators import panel as P
from retention.operators import preparation as PR
from retention.plans import features as FE
from retention.plans import quality
from retention.settings import DEFAULTS, NUMERIC_FEATURES, Settings
from retention.sources import storage
from retention.sources.tables import read_panel, read_requests

# Bumped whenever the saved model bundle changes shape, so older bundles are not reused.
BUNDLE_VERSION = "3"


def _model_location(spark: SparkSession, data_dir: str) -> str:
    return storage.table_location(spark, data_dir, "churn_model")


def _model_key(spark: SparkSession, data_dir: str, settings: Settings, split_key: str) -> str:
    return storage.state_key(spark, data_dir, ["account_history"], BUNDLE_VERSION, settings, split_key)


def split_rows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, split_key: str | None = None) -> DataFrame:
    """The stored model table with is_test from the seeded split."""
    return PR.with_split(FE.model_table_frame(spark, data_dir, settings), settings, split_key)


def _train(spark: SparkSession, data_dir: str, settings: Settings, split_key: str) -> str:
    path = storage.new_version(_model_location(spark, data_dir), _model_key(spark, data_dir, settings, split_key))
    return _train_on(spark, split_rows(spark, data_dir, settings, split_key), path, settings)


def _train_on(spark: SparkSession, rows: DataFrame, path: str, settings: Settings) -> str:
    """Fit the churn model on the training rows of ``rows`` and save it, with all that later jobs need, under ``path``."""
    model, stats = M.fit_pipeline(rows, M.boosted_trees(settings))
    model.save(f"{path}/pipeline")
    spark.createDataFrame(stats).write.mode("overwrite").parquet(f"{path}/statistics")
    _save_profile(PipelineModel(stages=model.stages[:-1]), rows, path)
    held_out = M.score(model, rows.where(F.col("is_test") == 1)).select(
        "row_id", "customer_id", F.col("churn").alias("label"), "churn_probability", "prediction"
    )
    storage.write_table(held_out, f"{path}/test_predictions")
    return storage.publish(spark, path)


def _save_profile(preparation: PipelineModel, rows: DataFrame, path: str) -> None:
    from retention.operators import explain as X

    storage.write_table(X.feature_bin_profile(preparation.transform(PR.training_rows(rows))), f"{path}/profile")


def training_profile_dir(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> str:
    """Folder of the fitted preparation and the feature profile of the training rows.

    It is the trained model's folder if there is one. Without a model only the
    preparation is fitted, since the profile doesn't depend on the classifier.
    """
    key = _model_key(spark, data_dir, settings, settings.split_key)
    place = storage.table_location(spark, data_dir, "training_profile")
    for location in (_model_location(spark, data_dir), place):
        if found := storage.finished_version(spark, location, key):
            return found
    rows = split_rows(spark, data_dir, settings)
    preparation, _ = PR.fit_preparation(rows)
    path = storage.new_version(place, key)
    preparation.save(f"{path}/pipeline")
    _save_profile(preparation, rows, path)
    return storage.publish(spark, path)


def trained_model_dir(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, split_key: str | None = None) -> str:
    """Folder of the saved model bundle for this input and these settings.

    Trained on first use. A later call, in this process or another, finds the
    finished bundle as long as the panel's files and the settings are the same.
    """
    key_col = split_key or settings.split_key
    found = storage.finished_version(spark, _model_location(spark, data_dir), _model_key(spark, data_dir, settings, key_col))
    return found or _train(spark, data_dir, settings, key_col)


def model_in_service(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> str:
    """Folder of the model that scoring jobs use: the one last put into service for this input, else the trained one."""
    service = f"service-{_model_key(spark, data_dir, settings, settings.split_key)}"
    return storage.current_version(spark, _model_location(spark, data_dir), service) or trained_model_dir(spark, data_dir, settings)


def put_into_service(spark: SparkSession, data_dir: str, model_dir: str, settings: Settings = DEFAULTS) -> None:
    """Switch scoring jobs to a saved model in one step; jobs that have loaded the old one finish with it."""
    service = f"service-{_model_key(spark, data_dir, settings, settings.split_key)}"
    storage.switch_to(spark, _model_location(spark, data_dir), service, model_dir)


def load_model_in_service(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> PipelineModel:
    return PipelineModel.load(f"{model_in_service(spark, data_dir, settings)}/pipeline")


def load_model(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> PipelineModel:
    return PipelineModel.load(f"{trained_model_dir(spark, data_dir, settings)}/pipeline")


def _statistics(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return spark.read.parquet(f"{trained_model_dir(spark, data_dir, settings)}/statistics")


# ---------------------------------------------------------------- preparation


def split_train_test(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Seeded 80/20 split of model-table rows, all rows of a customer on one side."""
    return split_rows(spark, data_dir, settings).select("row_id", "customer_id", "is_test")


def label_encode_plan(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Plan codes in code-point order fitted on training rows; NULL and unseen plans get k."""
    rows = split_rows(spark, data_dir, settings)
    indexer = PR.plan_indexer().fit(PR.training_rows(rows))
    return indexer.transform(rows).select("row_id", "plan_type", F.col(PR.PLAN_CODE).cast("int").alias("plan_code"))


def nullify_nonfinite_features(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The 12 numeric features of the model table and of scoring requests, non-finite values as NULL."""

    def clean(df: DataFrame, source: str, key: str) -> DataFrame:
        cols = [
            (finite(F.col(f)) if f in _DOUBLES else F.col(f)).alias(f)
            for f in NUMERIC_FEATURES
        ]
        return df.select(F.lit(source).alias("source"), F.col(key).alias("id"), *cols)

    table = FE.model_table_frame(spark, data_dir, settings)
    return clean(table, "model_table", "row_id").unionByName(clean(read_requests(spark, data_dir), "requests", "request_id"))


_DOUBLES = {
    "transaction_amount",
    "transaction_gap",
    "spending_variability",
    "loyalty_score",
    "transaction_trend_score",
    "premium_ratio",
    "standard_ratio",
    "basic_ratio",
}


def _fitted_statistics(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    rows = split_rows(spark, data_dir, settings)
    train = PR.training_rows(rows)
    encoded = PR.nullify_stage().transform(PR.plan_indexer().fit(train).transform(train))
    return PR.feature_statistics(encoded)


def impute_feature_means(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-feature fill value: the training mean of known (finite, non-null) values."""
    stats = _fitted_statistics(spark, data_dir, settings)
    return stats.select("feature", "fill_value", F.col("train_values").cast("long"))


def standardize_features(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-feature centring and population-deviation scale of the filled training values."""
    stats = _fitted_statistics(spark, data_dir, settings)
    return stats.select("feature", "mean", "scale")


def one_hot_plan(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """One indicator per plan value (code-point order over the whole table); NULL gives all zeros."""
    table = FE.model_table_frame(spark, data_dir, settings)
    indexer = StringIndexer(
        inputCol="plan_type", outputCol="plan_index", stringOrderType="alphabetAsc", handleInvalid="keep"
    ).fit(table)
    k = len(indexer.labels)
    code, zero = F.col("plan_index").cast("int"), F.lit(0)
    # Runs of zeros instead of a condition per plan: the query stays small, however many plans there are.
    marked = F.concat(F.array_repeat(zero, code), F.array(F.lit(1)), F.array_repeat(zero, F.lit(k - 1) - code))
    onehot = F.when(code < k, marked).otherwise(F.array_repeat(zero, F.lit(k)))
    return indexer.transform(table).select("row_id", "plan_type", onehot.alias("plan_onehot"))


def load_preparation(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> PipelineModel:
    """The stages that ``prepare_feature_matrix`` fitted on this input with these settings."""
    place = storage.table_location(spark, data_dir, "feature_preparation")
    version = storage.finished_version(spark, place, _model_key(spark, data_dir, settings, settings.split_key))
    if version is None:
        raise FileNotFoundError(f"no fitted preparation under {place}; run prepare_feature_matrix first")
    return PipelineModel.load(f"{version}/pipeline")


def prepare_feature_matrix(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Encoded, filled and scaled features (13 doubles), fitted on training rows only.

    The fitted stages are stored, so that later rows can be prepared in the same way.
    """
    rows = split_rows(spark, data_dir, settings)
    prep, _ = PR.fit_preparation(rows)
    place = storage.table_location(spark, data_dir, "feature_preparation")
    version = storage.new_version(place, _model_key(spark, data_dir, settings, settings.split_key))
    prep.save(f"{version}/pipeline")
    storage.publish(spark, version)
    return prep.transform(rows).select(
        "row_id", "customer_id", "is_test", F.col("churn").alias("label"), PR.feature_array().alias("features")
    )


# ---------------------------------------------------------------- training and scoring


def train_churn_model(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit the boosted-tree classifier on training rows; held-out rows with their predictions."""
    return spark.read.parquet(f"{trained_model_dir(spark, data_dir, settings)}/test_predictions")


def _evaluation(pairs: DataFrame) -> DataFrame:
    counts = E.confusion_counts(pairs, [])
    report = E.class_report(counts, [])
    summary = E.accuracy_mcc(counts, []).select("accuracy", "mcc")
    return report.crossJoin(summary)


def evaluate_churn_model(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Class report, accuracy and MCC on held-out rows; writes the JSON report and confusion table."""
    path = trained_model_dir(spark, data_dir, settings)
    pairs = train_churn_model(spark, data_dir, settings).where(F.col("label").isNotNull())
    counts = E.confusion_counts(pairs, [])
    E.report_json(counts, []).write.mode("overwrite").text(f"{path}/metrics_report")
    E.confusion_cells(counts, []).write.mode("overwrite").parquet(f"{path}/confusion_matrix")
    return _evaluation(pairs)


def predict_churn_probability(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Class probabilities and class for every row of the feature matrix (train and test)."""
    model = load_model(spark, data_dir, settings)
    scored = M.score(model, split_rows(spark, data_dir, settings))
    return scored.select(
        "row_id",
        (F.lit(1.0) - F.col("churn_probability")).alias("prob_no_churn"),
        F.col("churn_probability").alias("prob_churn"),
        "prediction",
    )


def _scored_requests(model: PipelineModel, requests: DataFrame) -> DataFrame:
    scored = M.score(model, requests)
    return scored.select(
        "request_id",
        "customer_id",
        "churn_probability",
        "prediction",
        F.when(F.col("prediction") == 1, F.lit("Churn")).otherwise(F.lit("No Churn")).alias("prediction_label"),
    )


def score_requests_frame(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Score feature records (bound by name) with a loaded churn model."""
    return _scored_requests(model, requests)


def score_new_records(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Score unseen feature records with the model in service; label each Churn or No Churn."""
    model = load_model_in_service(spark, data_dir, settings)
    out = _scored_requests(model, read_requests(spark, data_dir))
    return storage.write_table(out, storage.table_location(spark, data_dir, "scored_requests"))


def model_save_load_roundtrip(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit the model, save every fitted stage, reload it, and compare the scores of the two."""
    in_memory, _ = M.fit_pipeline(split_rows(spark, data_dir, settings), M.boosted_trees(settings))
    key = _model_key(spark, data_dir, settings, settings.split_key)
    path = storage.new_version(storage.table_location(spark, data_dir, "churn_model_copy"), key)
    in_memory.save(path)
    reloaded = PipelineModel.load(path)
    requests = read_requests(spark, data_dir)
    before = M.score(in_memory, requests).select("request_id", F.col("churn_probability").alias("prob_before"))
    after = M.score(reloaded, requests).select("request_id", F.col("churn_probability").alias("prob_after"))
    return before.join(after, "request_id").withColumn(
        "same", F.col("prob_before").eqNullSafe(F.col("prob_after")).cast("int")
    )


def score_current_customers(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Churn probability of every customer's latest model-table row; written as a table."""
    features = P.panel_features(read_panel(spark, data_dir), settings)
    latest = P.model_table(FE.last_rows(features))
    scored = M.score(load_model_in_service(spark, data_dir, settings), latest).select(
        "customer_id", "row_id", "churn_probability", "prediction"
    )
    return storage.write_table(scored, storage.table_location(spark, data_dir, "customer_scores"))


# ---------------------------------------------------------------- retraining


def serve_better_model(
    spark: SparkSession, data_dir: str, current: str, retrained: str, rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Judge two saved models on the labelled test rows of ``rows`` and put the retrained one into service if its MCC is higher.

    Each model prepares the rows with its own plan codes, fill values and scaling.
    """
    folders = {"current": current, "retrained": retrained}
    found = {name: _test_quality(PipelineModel.load(f"{folder}/pipeline"), rows).first() for name, folder in folders.items()}
    best = "retrained" if found["retrained"]["mcc"] > found["current"]["mcc"] else "current"
    put_into_service(spark, data_dir, folders[best], settings)
    return spark.createDataFrame(
        [(name, int(q["n"]), float(q["accuracy"]), float(q["mcc"]), int(name == best)) for name, q in found.items()],
        "model string, n bigint, accuracy double, mcc double, in_service int",
    )


def retrain_after_delivery(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Retrain the churn model on the panel with all deliveries applied; it serves from now on only if it beats the current one.

    The current model serves until the switch. Both are judged on the same test
    customers, of which neither has seen a row in training.
    """
    path = storage.new_version(_model_location(spark, data_dir), "retrained")
    with ThreadPoolExecutor(max_workers=1) as pool:  # without a current model, both are trained at the same time
        current = pool.submit(trained_model_dir, spark, data_dir, settings)
        table = P.model_table(P.panel_features(quality.upsert_panel_delivery(spark, data_dir, settings), settings))
        rows = PR.with_split(storage.write_table(table, f"{path}/rows"), settings)
        retrained = _train_on(spark, rows, path, settings)
    return serve_better_model(spark, data_dir, current.result(), retrained, rows, settings)


# ---------------------------------------------------------------- comparisons


def _test_quality(model: PipelineModel, rows: DataFrame, trees: int | None = None) -> DataFrame:
    """Accuracy and MCC on the labelled test rows, by the first ``trees`` of a boosted model if given."""
    test = rows.where((F.col("is_test") == 1) & F.col("churn").isNotNull())
    scored = M.score_by_first_trees(model, test, trees) if trees else M.score(model, test)
    pairs = scored.select(F.col("churn").alias("label"), "prediction")
    return E.accuracy_mcc(E.confusion_counts(pairs, []), [])


def compare_models(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Four classifier families on one split, ranked by test MCC, then accuracy, then name."""
    rows = split_rows(spark, data_dir, settings)
    families = M.model_families(settings)

    def run(item):
        name, estimator = item
        if name == "gradient_boosted_trees":
            # The same classifier on the same split as the saved churn model.
            model = load_model(spark, data_dir, settings)
        else:
            model, _ = M.fit_pipeline(rows, estimator)
        return name, _test_quality(model, rows).first()

    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(run, families.items()))
    table = spark.createDataFrame(
        [(name, int(r["n"]), float(r["accuracy"]), float(r["mcc"])) for name, r in results],
        "model string, n bigint, accuracy double, mcc double",
    )
    from pyspark.sql import Window

    order = Window.orderBy(F.col("mcc").desc(), F.col("accuracy").desc(), F.col("model"))
    return table.withColumn("rank", F.row_number().over(order))


TUNING_DEPTHS, TUNING_SIZES = (3, 6), (20, 100)


def tune_boosted_trees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, folds: int = 3, sizes: tuple[int, ...] = TUNING_SIZES
) -> DataFrame:
    """Customer-fold cross-validation of boosted-tree depth and size; mean and spread of MCC.

    One model is fitted per depth and fold, of the largest size; its first trees stand for the smaller sizes.
    """
    rows = split_rows(spark, data_dir, settings)
    labelled = PR.training_rows(rows).withColumn("fold", PR.fold_of("customer_id", settings.seed, folds))
    labelled = storage.materialize(labelled, data_dir, "tuning_rows")

    def run(job):
        depth, fold = job
        fold_rows = labelled.withColumn("is_test", (F.col("fold") == fold).cast("int"))
        model, _ = M.fit_pipeline(fold_rows, M.boosted_trees(settings, num_trees=max(sizes), max_depth=depth))
        found = {size: _test_quality(model, fold_rows, size if size < max(sizes) else None).first() for size in sizes}
        return [(depth, size, fold, float(quality["mcc"])) for size, quality in found.items()]

    fits = [(depth, fold) for depth in TUNING_DEPTHS for fold in range(folds)]
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:  # a tree's steps are short, so one fit leaves most cores idle
        results = [row for found in pool.map(run, fits) for row in found]
    per_fold = spark.createDataFrame(results, "max_depth int, num_trees int, fold int, mcc double")
    summary = per_fold.groupBy("max_depth", "num_trees").agg(
        F.avg("mcc").alias("mean_mcc"), F.stddev_pop("mcc").alias("std_mcc")
    )
    from pyspark.sql import Window

    best = Window.orderBy(F.col("mean_mcc").desc(), F.col("num_trees"), F.col("max_depth"))
    return summary.withColumn("best", (F.row_number().over(best) == 1).cast("int"))


def row_vs_customer_split(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Test quality with a row-level split against a customer-level split of the same table."""
    keys = ("row_id", "customer_id")
    FE.model_table_frame(spark, data_dir, settings)  # stored once, before both models need it
    with ThreadPoolExecutor(max_workers=len(keys)) as pool:
        paths = list(pool.map(lambda key: trained_model_dir(spark, data_dir, settings, split_key=key), keys))
    out = []
    for key, path in zip(keys, paths, strict=True):
        held_out = spark.read.parquet(f"{path}/test_predictions").where(F.col("label").isNotNull())
        rows = split_rows(spark, data_dir, settings, key).where(F.col("churn").isNotNull())
        sides = rows.groupBy("customer_id").agg(F.countDistinct("is_test").alias("sides"))
        shared = sides.where(F.col("sides") == 2).count()
        q = E.accuracy_mcc(E.confusion_counts(held_out, []), []).first()
        out.append(
            (key, int(q["n"]), held_out.select("customer_id").distinct().count(), int(shared), float(q["accuracy"]), float(q["mcc"]))
        )
    return spark.createDataFrame(
        out,
        "split_key string, test_rows bigint, test_customers bigint, shared_customers bigint, accuracy double, mcc double",
    )


def rule_baseline_metrics(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The high_churn_risk flag scored as a churn predictor against the supplied label."""
    table = FE.model_table_frame(spark, data_dir, settings)
    pairs = table.select(F.col("churn").alias("label"), F.col("high_churn_risk").alias("prediction"))
    counts = E.confusion_counts(pairs, [])
    return E.accuracy_mcc(counts, []).select(
        F.lit("high_churn_risk").alias("model_name"), F.col("n").cast("long"), "tp", "tn", "fp", "fn", "accuracy", "mcc"
    )


def feature_drift_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Distribution of each numeric feature in the model table against scoring requests."""

    def long_form(df: DataFrame, source: str) -> DataFrame:
        entries = F.array(
            *[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in NUMERIC_FEATURES]
        )
        return df.select(F.lit(source).alias("source"), F.inline(entries))

    values = long_form(FE.model_table_frame(spark, data_dir, settings), "model_table").unionByName(
        long_form(read_requests(spark, data_dir), "requests")
    )
    v = finite("value")
    return values.groupBy("feature", "source").agg(
        F.count(v).alias("n"),
        F.count_if(F.col("value").isNull() | is_nonfinite("value")).alias("null_count"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def churn_end_to_end(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The whole flow from the raw panel: enriched panel, model table, split, preparation,
    training, evaluation (JSON report and confusion table) and explanations of chosen test rows.

    Every side output is written under the warehouse and replaced on a rerun;
    the returned rows are the evaluation report.
    """
    from retention.plans import explanations as EX

    FE.enrich_panel(spark, data_dir, settings)
    FE.build_model_table(spark, data_dir, settings)
    _train(spark, data_dir, settings, settings.split_key)
    report = evaluate_churn_model(spark, data_dir, settings)
    EX.explain_test_predictions(spark, data_dir, settings)
    return report
