"""Local explanations of churn predictions (tabular LIME), as a distributed job.

1. ``feature_bin_profile``: each training feature is cut at its distinct
   quartiles (right-closed bins); every bin records bounds, frequency, mean and
   population deviation. At most 13 x 4 rows: a fitted parameter of bounded size.
2. ``drawn_pool``: random rows drawn bin by bin (bin by frequency, then a normal
   truncated to the bin). All instances share them as their neighbours, for the
   draws don't depend on the instance; only which of their bins match does.
3. The saved model scores the pool once and each instance once. An instance's
   neighbours are weighted by an exponential kernel of the number of features
   whose bin differs, and its weighted ridge fits are solved from moment sums,
   many instances at a time, in one pass over the instances without a shuffle.
"""

from __future__ import annotations

import math
import statistics

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention.operators.preparation import filled
from retention.settings import FEATURES, Settings

QUANTILES = (0.25, 0.5, 0.75)
# Points of the tabulated inverse CDF of each bin's truncated normal.
_GRID = 1024


def long_values(train_values: DataFrame, column=filled) -> DataFrame:
    """(feature, value) rows of the 13 filled training features."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(column(f)).alias("value")) for f in FEATURES])
    return train_values.select(F.inline(entries))


def exact_quartiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per feature: n, min, max and the quartiles interpolated between order statistics.

    Exact, without gathering a feature's values in one place: a bounded
    quantile sketch gives, for each quartile, a value bracket around the two
    order statistics it needs; exact counts below and inside each bracket
    verify it (widening it when a sketch falls short), and only the distinct
    values inside a bracket are ranked.
    """
    spark = values.sparkSession
    probs = list(QUANTILES)
    base = values.groupBy("feature").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    margin = 3.0 / accuracy
    while True:
        levels = sorted({min(max(p + d, 0.0), 1.0) for p in probs for d in (-margin, margin)})
        sketch = values.groupBy("feature").agg(F.percentile_approx("value", levels, accuracy).alias("s"))
        brackets = []
        for row in base.join(sketch, "feature").collect():
            at = dict(zip(levels, row["s"]))
            for k, p in enumerate(probs):
                h = p * (row["n"] - 1)
                lo, hi = math.floor(h), math.ceil(h)
                low = at[min(max(p - margin, 0.0), 1.0)] if p - margin > 0 else row["min"]
                high = at[min(max(p + margin, 0.0), 1.0)] if p + margin < 1 else row["max"]
                brackets.append((row["feature"], k, lo, hi, h - lo, float(low), float(high)))
        table = spark.createDataFrame(
            brackets, "feature string, k int, lo long, hi long, frac double, low double, high double"
        )
        tagged = values.join(F.broadcast(table), "feature")
        inside = F.col("value").between(F.col("low"), F.col("high"))
        checks = tagged.groupBy("feature", "k", "lo", "hi").agg(
            F.count_if(F.col("value") < F.col("low")).alias("below"),
            F.count_if(F.col("value") <= F.col("high")).alias("upto"),
        )
        ok = checks.where((F.col("below") <= F.col("lo")) & (F.col("upto") > F.col("hi"))).count()
        if ok == len(brackets) or margin >= 1.0:
            break
        margin = min(1.0, margin * 10)
    counts = (
        tagged.where(inside)
        .groupBy("feature", "k", "lo", "hi", "frac", "value")
        .agg(F.count(F.lit(1)).alias("c"))
        .join(checks.select("feature", "k", "below"), ["feature", "k"])
    )
    order = Window.partitionBy("feature", "k").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("upto", F.col("below") + F.sum("c").over(order))
    picked = ranked.groupBy("feature", "k", "frac").agg(
        F.min(F.when(F.col("upto") > F.col("lo"), F.col("value"))).alias("v_lo"),
        F.min(F.when(F.col("upto") > F.col("hi"), F.col("value"))).alias("v_hi"),
    )
    quartile = F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))
    per_feature = picked.groupBy("feature").agg(
        F.array_sort(F.collect_list(F.struct("k", quartile.alias("q")))).alias("qs")
    )
    return base.join(per_feature, "feature").select(
        "feature", "n", "min", "max", F.transform("qs", lambda e: e["q"]).alias("q")
    )


def feature_bin_profile(train_values: DataFrame) -> DataFrame:
    """Training feature profile: one row per (feature, non-empty bin), each with all cut points of its feature."""
    values = long_values(train_values)
    q = exact_quartiles(values).select(
        "feature", "n", "min", "max", F.array_distinct(F.array_sort("q")).alias("cuts")
    )
    binned = values.join(F.broadcast(q), "feature").withColumn(
        "bin", F.size(F.filter("cuts", lambda c: c < F.col("value")))
    )
    per_bin = binned.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std"),
        F.first("n").alias("n"),
        F.first("cuts").alias("cuts"),
        F.first("min").alias("fmin"),
        F.first("max").alias("fmax"),
    )
    k = F.size("cuts")
    return per_bin.select(
        "feature",
        F.col("bin").cast("int"),
        F.when(F.col("bin") == 0, F.col("fmin")).otherwise(F.element_at("cuts", F.col("bin"))).alias("lower"),
        F.when(F.col("bin") == k, F.col("fmax")).otherwise(F.element_at("cuts", F.col("bin") + 1)).alias("upper"),
        F.col("rows").cast("long"),
        (F.col("rows") / F.col("n")).alias("freq"),
        "mean",
        "std",
        "cuts",
    )


def approx_quartiles(train_values: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Per feature: exact n and approximate quartiles (actual values, rank error below n / accuracy)."""
    values = long_values(train_values)
    return values.groupBy("feature").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", list(QUANTILES), accuracy).alias("q"),
    ).select("feature", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"))


# ------------------------------------------------------------------ sampling


def _truncnorm_table(mean: float, std: float, lower: float, upper: float) -> np.ndarray:
    """Inverse CDF of N(mean, std) truncated to [lower, upper], at _GRID + 1 evenly spaced levels."""
    if not std or std <= 0 or not math.isfinite(std) or upper <= lower:
        return np.full(_GRID + 1, float(min(max(mean, lower), upper)))
    nd = statistics.NormalDist(mean, std)
    lo, hi = nd.cdf(lower), nd.cdf(upper)
    out = np.empty(_GRID + 1)
    for i in range(_GRID + 1):
        p = lo + (hi - lo) * i / _GRID
        p = min(max(p, 1e-300), 1 - 1e-16)
        out[i] = nd.inv_cdf(p)
    out[0], out[-1] = lower, upper
    return np.clip(out, lower, upper)


class Profile:
    """Driver-side copy of a feature bin profile (at most 13 x 4 bins)."""

    def __init__(self, rows: list[dict]):
        self.bins: dict[str, list[dict]] = {f: [] for f in FEATURES}
        for r in sorted(rows, key=lambda r: (r["feature"], r["bin"])):
            self.bins[r["feature"]].append(r)
        self.cuts: dict[str, list[float]] = {f: list(bins[0]["cuts"]) if bins else [] for f, bins in self.bins.items()}
        self.tables = {
            f: np.stack([_truncnorm_table(b["mean"], b["std"] or 0.0, b["lower"], b["upper"]) for b in bins])
            for f, bins in self.bins.items()
            if bins
        }

    @classmethod
    def of(cls, profile: DataFrame) -> "Profile":
        return cls([r.asDict() for r in profile.collect()])


def _neighbour_schema() -> T.StructType:
    fields = [T.StructField("row_id", T.LongType()), T.StructField("sample", T.IntegerType())]
    fields += [T.StructField(filled(f), T.DoubleType()) for f in FEATURES]
    fields += [T.StructField(f"bin_{f}", T.IntegerType()) for f in FEATURES]
    fields += [T.StructField(f"z_{f}", T.IntegerType()) for f in FEATURES]
    return T.StructType(fields)


def drawn_pool(profile: Profile, settings: Settings) -> tuple[np.ndarray, np.ndarray]:
    """(values, bins) of the random neighbours, one row each and one column per feature.

    There are ``lime_samples`` - 1 of them, however many instances are explained;
    the same profile and seed give the same rows.
    """
    rng, n = np.random.default_rng(settings.seed), settings.lime_samples - 1
    values, drawn = [], []
    for f in FEATURES:
        bins = profile.bins[f]
        share = np.cumsum([b["freq"] for b in bins])
        pick = np.minimum(np.searchsorted(share / share[-1], rng.random(n), side="right"), len(bins) - 1)
        level = rng.random(n) * _GRID
        low = np.floor(level).astype(np.int64)
        table = profile.tables[f]
        values.append(table[pick, low] * (1 - level + low) + table[pick, low + 1] * (level - low))
        drawn.append(np.array([b["bin"] for b in bins])[pick])
    return np.stack(values, axis=1), np.stack(drawn, axis=1)


def _own_bins(frame: pd.DataFrame, columns: list[str], cuts: list[list[float]]) -> np.ndarray:
    return np.stack([np.searchsorted(c, frame[name], side="left") for name, c in zip(columns, cuts, strict=True)], axis=1)


def neighbours(instances: DataFrame, profile: Profile, settings: Settings) -> DataFrame:
    """Random neighbours of each instance (sample 0 is the instance), one wide row per sample.

    ``instances`` has ``row_id`` and the 13 ``filled_*`` values.
    """
    columns, cuts = [filled(f) for f in FEATURES], [profile.cuts[f] for f in FEATURES]
    values, drawn = drawn_pool(profile, settings)
    schema = _neighbour_schema()

    def generate(batches):
        for frame in batches:
            own = _own_bins(frame, columns, cuts)
            for row_id, given, bins in zip(frame["row_id"], frame[columns].to_numpy(float), own, strict=True):
                all_bins = np.vstack([bins, drawn])
                parts = [np.vstack([given, values]), all_bins, all_bins == bins]
                out = pd.concat([pd.DataFrame(part) for part in parts], axis=1)
                out.insert(0, "sample", np.arange(len(out)), allow_duplicates=True)
                out.insert(0, "row_id", row_id, allow_duplicates=True)
                yield out.set_axis(schema.names, axis=1)

    return instances.select("row_id", *columns).mapInPandas(generate, schema)


def long_neighbours(wide: DataFrame) -> DataFrame:
    """(row_id, sample, feature, value, bin, z) rows of wide neighbours."""
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(filled(f)).alias("value"),
                F.col(f"bin_{f}").alias("bin"),
                F.col(f"z_{f}").alias("z"),
            )
            for f in FEATURES
        ]
    )
    return wide.select("row_id", "sample", F.inline(entries))


# ------------------------------------------------------------------ weighted ridge


EXPLANATION_SCHEMA = "row_id long, feature string, condition string, weight double, intercept double, r2 double, local_pred double"

#: Bin patterns whose moment sums are computed at a time.
_PATTERNS = 32


def _pattern_moments(patterns: np.ndarray, drawn: np.ndarray, scores: np.ndarray, width: float) -> np.ndarray:
    """Weighted sums of products of (z of each feature, score, 1) over the pool, for each pattern of bins."""
    out = []
    for start in range(0, len(patterns), _PATTERNS):
        z = drawn[None] == patterns[start : start + _PATTERNS, None]
        d = z.shape[2]
        weights = np.exp((z.sum(2) - d) / (2 * width * width * d))
        rest = np.broadcast_to(np.stack([scores, np.ones_like(scores)], axis=1), (*z.shape[:2], 2))
        terms = np.concatenate([z, rest], axis=2)
        out.append((terms * weights[:, :, None]).transpose(0, 2, 1) @ terms)
    return np.concatenate(out)


def _ridge(moments: np.ndarray, kept: np.ndarray, alpha: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(coefficients, intercepts, r2) of weighted ridge fits of the score on the ``kept`` features, one per row.

    The intercept is not penalised: sums are centred by the weighted means first.
    """
    total = moments[:, -1, -1]
    means = moments[:, -1, :-1] / total[:, None]
    centred = moments[:, :-1, :-1] - total[:, None, None] * means[:, :, None] * means[:, None, :]
    xx = np.take_along_axis(np.take_along_axis(centred, kept[:, :, None], 1), kept[:, None, :], 2)
    xy = np.take_along_axis(centred[:, :, -1], kept, 1)
    slopes = np.linalg.solve(xx + alpha * np.eye(kept.shape[1]), xy[:, :, None])[:, :, 0]
    intercepts = means[:, -1] - (slopes * np.take_along_axis(means, kept, 1)).sum(1)
    spread = centred[:, -1, -1]
    left = spread - 2 * (slopes * xy).sum(1) + np.einsum("ni,nij,nj->n", slopes, xx, slopes)
    varies = spread > 1e-12 * moments[:, -2, -2]  # else all scores are equal but for rounding
    return slopes, intercepts, np.where(varies, 1 - left / np.where(varies, spread, 1), 0.0)


def bin_conditions(feature: str, cuts: list[float]) -> list[str]:
    """The condition that each bin between the cut points stands for, as text."""
    if not cuts:
        return [feature]
    inner = [f"{low:.2f} < {feature} <= {high:.2f}" for low, high in zip(cuts, cuts[1:], strict=False)]
    return [f"{feature} <= {cuts[0]:.2f}", *inner, f"{feature} > {cuts[-1]:.2f}"]


def explain(instances: DataFrame, scorer, profile: Profile, settings: Settings, k: int) -> DataFrame:
    """Explanations of ``instances`` (row_id + filled_* values): one row per (row_id, kept feature).

    A first fit on all features picks the k strongest, a second one on those
    gives the weights. ``scorer`` maps a DataFrame of filled_* columns to one
    with churn_probability; it sees the shared neighbours once and each instance once.
    """
    columns, cuts = [filled(f) for f in FEATURES], [profile.cuts[f] for f in FEATURES]
    texts = [np.array(bin_conditions(f, profile.cuts[f]), object) for f in FEATURES]
    values, drawn = drawn_pool(profile, settings)
    rows = [(n, *row) for n, row in enumerate(values.tolist())]
    pool = instances.sparkSession.createDataFrame(rows, "sample long, " + ", ".join(f"{c} double" for c in columns))
    scored = scorer(pool).select("sample", "churn_probability").collect()  # lime_samples rows at most
    scores = np.array([score for _, score in sorted(scored)], float)
    names, width = np.array(FEATURES, object), settings.lime_kernel_width
    first_alpha, last_alpha = settings.lime_selection_alpha, settings.lime_final_alpha

    def fit(batches):
        for frame in batches:
            if frame.empty:
                continue
            own = _own_bins(frame, columns, cuts)
            patterns, which = np.unique(own, axis=0, return_inverse=True)
            itself = np.ones((len(frame), len(columns) + 2))  # its own bins all match, with weight 1
            itself[:, -2] = frame["churn_probability"]
            sums = _pattern_moments(patterns, drawn, scores, width)[which.ravel()] + itself[:, :, None] * itself[:, None, :]
            everything = np.tile(np.arange(len(columns)), (len(frame), 1))
            strength = np.abs(_ridge(sums, everything, first_alpha)[0])
            kept = np.argsort(-strength, axis=1, kind="stable")[:, :k]
            slopes, intercepts, r2 = _ridge(sums, kept, last_alpha)
            each = kept.shape[1]
            conditions = np.stack([t[b] for t, b in zip(texts, own.T, strict=True)], axis=1)
            yield pd.DataFrame(
                {
                    "row_id": np.repeat(frame["row_id"].to_numpy(), each),
                    "feature": names[kept].ravel(),
                    "condition": np.take_along_axis(conditions, kept, 1).ravel(),
                    "weight": slopes.ravel(),
                    "intercept": np.repeat(intercepts, each),
                    "r2": np.repeat(r2, each),
                    "local_pred": np.repeat(intercepts + slopes.sum(1), each),
                }
            )

    return scorer(instances.select("row_id", *columns)).select("row_id", *columns, "churn_probability").mapInPandas(fit, EXPLANATION_SCHEMA)


def top_contributions(explanations: DataFrame, key: str, k: int) -> DataFrame:
    """The k rows of each explanation with the largest absolute weight (ties to the smaller feature)."""
    w = Window.partitionBy(key).orderBy(F.abs("weight").desc(), F.col("feature"))
    return (
        explanations.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(key, F.col("rank").cast("int"), "feature", "condition", "weight")
    )


def global_importance(explanations: DataFrame, key: str) -> DataFrame:
    """Mean absolute weight per feature over all explanations, and how often it ranks first."""
    top = top_contributions(explanations, key, 1).groupBy("feature").agg(F.count(F.lit(1)).alias("top1"))
    total = explanations.select(key).distinct().count()
    per_feature = explanations.groupBy("feature").agg(
        F.count_distinct(key).alias("requests"), F.avg(F.abs("weight")).alias("mean_abs_weight")
    )
    ranked = per_feature.join(top, "feature", "left").select(
        "feature",
        F.col("requests").cast("long"),
        "mean_abs_weight",
        (F.coalesce(F.col("top1"), F.lit(0)) / F.lit(float(max(total, 1)))).alias("share_top1"),
    )
    order = Window.orderBy(F.col("mean_abs_weight").desc(), F.col("feature"))
    return ranked.withColumn("rank", F.row_number().over(order))
