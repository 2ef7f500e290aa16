"""Turning the model table into the model's numeric matrix, with fitting on training rows only.

The fitted steps are ordinary Spark ML stages, so the whole chain (plan codes,
non-finite values to NULL, mean fill, centring and population scaling, vector
assembly and the classifier) saves and loads as one ``PipelineModel``:

* plan codes: ``StringIndexer`` in code-point order; NULL and unseen plans
  take the extra code k;
* fill values and scaling come from **one** aggregation over the training rows:
  filling with the mean keeps the mean and scales the population variance by
  k / n, so both follow from the mean, variance and count of known values;
* fill and scaling are applied by ``SQLTransformer`` stages whose constants
  are exact double literals.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.functions import is_test_flag
from retention.settings import FEATURES, Settings

PLAN_CODE = "plan_code"
VECTOR = "features_vec"


def raw(name: str) -> str:
    return f"raw_{name}"


def filled(name: str) -> str:
    return f"filled_{name}"


def scaled(name: str) -> str:
    return f"scaled_{name}"


def source_column(name: str) -> str:
    """Column holding a feature's value before cleaning (the plan's code for plan_type)."""
    return PLAN_CODE if name == "plan_type" else name


def with_split(model_table: DataFrame, settings: Settings, key: str | None = None) -> DataFrame:
    """Add is_test from the seeded hash of the split key (customer_id by default)."""
    return model_table.withColumn("is_test", is_test_flag(key or settings.split_key, settings.seed, settings.test_fraction))


def fold_of(key: str, seed: int, folds: int):
    """Fold number from the same seeded hash as the split."""
    text = F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(folds)).cast("int")


def training_rows(df: DataFrame) -> DataFrame:
    return df.where((F.col("is_test") == 0) & F.col("churn").isNotNull())


def _double_literal(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


def plan_indexer():
    return StringIndexer(
        inputCol="plan_type", outputCol=PLAN_CODE, stringOrderType="alphabetAsc", handleInvalid="keep"
    )


def nullify_stage() -> SQLTransformer:
    """NaN and +-Infinity become NULL; every feature becomes a double ``raw_*`` column."""
    exprs = []
    for f in FEATURES:
        c = f"CAST({source_column(f)} AS DOUBLE)"
        exprs.append(f"CASE WHEN isnan({c}) OR abs({c}) = double('inf') THEN NULL ELSE {c} END AS {raw(f)}")
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def feature_statistics(encoded_train: DataFrame) -> DataFrame:
    """One row per feature: fill value (training mean of known values), their count,
    and the centring and scale applied after filling (population deviation, 1 if 0)."""
    aggs = []
    for f in FEATURES:
        c = F.col(raw(f))
        aggs += [
            F.count(c).alias(f"n_{f}"),
            F.avg(c).alias(f"mean_{f}"),
            F.var_pop(c).alias(f"var_{f}"),
        ]
    wide = encoded_train.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"mean_{f}").alias("fill_value"),
                F.col(f"n_{f}").alias("train_values"),
                F.col(f"var_{f}").alias("var_known"),
            )
            for f in FEATURES
        ]
    )
    stats = wide.select("rows", F.posexplode(entries).alias("position", "s")).select(
        "position", "s.feature", "s.fill_value", "s.train_values", "s.var_known", "rows"
    )
    var_filled = F.col("var_known") * F.col("train_values") / F.col("rows")
    return stats.select(
        "position",
        "feature",
        "fill_value",
        "train_values",
        F.col("fill_value").alias("mean"),
        F.when(F.sqrt(var_filled) > 0, F.sqrt(var_filled)).otherwise(F.lit(1.0)).alias("scale"),
    )


class MissingTrainingValues(ValueError):
    """A feature has no known value among the training rows, so it cannot be filled."""


def fill_and_scale_stages(stats: list[dict]) -> list[SQLTransformer]:
    missing = [s["feature"] for s in stats if s["fill_value"] is None]
    if missing:
        raise MissingTrainingValues(f"no non-null training value for feature(s): {', '.join(missing)}")
    fill = ", ".join(f"coalesce({raw(s['feature'])}, {_double_literal(s['fill_value'])}) AS {filled(s['feature'])}" for s in stats)
    scale = ", ".join(
        f"({filled(s['feature'])} - {_double_literal(s['mean'])}) / {_double_literal(s['scale'])} AS {scaled(s['feature'])}"
        for s in stats
    )
    return [
        SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__"),
        SQLTransformer(statement=f"SELECT *, {scale} FROM __THIS__"),
    ]


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=[scaled(f) for f in FEATURES], outputCol=VECTOR, handleInvalid="error")


def fit_preparation(with_split_rows: DataFrame) -> tuple[PipelineModel, list[dict]]:
    """Fit encoder, fill values and scaling on the labelled training rows.

    Returns the fitted stages as one ``PipelineModel`` and the per-feature
    statistics (13 small dicts, the fitted parameters).
    """
    train = training_rows(with_split_rows)
    indexer = plan_indexer().fit(train)
    nullify = nullify_stage()
    encoded = nullify.transform(indexer.transform(train))
    stats = [r.asDict() for r in feature_statistics(encoded).orderBy("position").collect()]
    for s in stats:
        if s["fill_value"] is not None and not math.isfinite(s["fill_value"]):
            raise MissingTrainingValues(f"feature {s['feature']} has a non-finite training mean")
    stages = [indexer, nullify, *fill_and_scale_stages(stats), assembler()]
    return PipelineModel(stages=stages), stats


def feature_array(prefix_fn=scaled):
    return F.array(*[F.col(prefix_fn(f)) for f in FEATURES])
