"""Classification metrics as DataFrame aggregates.

Everything derives from one grouped count of (label, prediction) pairs, so a
table of any size is scanned once and only a handful of counts per model are
combined afterwards. Counts are turned into doubles before multiplying, so
the Matthews correlation never overflows.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.functions import f1, mcc, ratio_or_zero

CLASS_ROWS = ("0.0", "1.0", "macro avg", "weighted avg")


def counted_pairs(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows with both a label and a prediction."""
    return df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())


def confusion_counts(
    df: DataFrame, group: list[str], label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """One row per group with tp, tn, fp, fn and n (conditional counts, combined map-side)."""
    y, p = F.col(label), F.col(prediction)
    return (
        counted_pairs(df, label, prediction)
        .groupBy(*group)
        .agg(
            F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count_if((y == 0) & (p == 0)).alias("tn"),
            F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"),
        )
        .withColumn("n", F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))
    )


def confusion_cells(counts: DataFrame, group: list[str]) -> DataFrame:
    """Long form of confusion counts: (group..., actual, predicted, n), all four cells kept."""
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
            for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
        ]
    )
    return counts.select(*group, F.inline(cells)).select(
        *group, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("long")
    )


def accuracy_mcc(counts: DataFrame, group: list[str]) -> DataFrame:
    return counts.select(
        *group,
        "n",
        "tp",
        "tn",
        "fp",
        "fn",
        ratio_or_zero(F.col("tp") + F.col("tn"), "n").alias("accuracy"),
        mcc("tp", "tn", "fp", "fn").alias("mcc"),
    )


def _class_metrics(counts: DataFrame) -> dict[str, Column]:
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    return {"p0": p0, "r0": r0, "f0": f1(p0, r0), "p1": p1, "r1": r1, "f1": f1(p1, r1)}


def class_report(counts: DataFrame, group: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted averages."""
    m = _class_metrics(counts)
    s0 = (F.col("tn") + F.col("fp")).cast("long")
    s1 = (F.col("tp") + F.col("fn")).cast("long")
    n = F.col("n").cast("long")
    w0, w1 = ratio_or_zero(s0, n), ratio_or_zero(s1, n)

    def row(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(
            F.lit(name).alias("report_row"),
            p.alias("precision"),
            r.alias("recall"),
            f.alias("f1_score"),
            support.alias("support"),
        )

    half = F.lit(0.5)
    rows = F.array(
        row("0.0", m["p0"], m["r0"], m["f0"], s0),
        row("1.0", m["p1"], m["r1"], m["f1"], s1),
        row(
            "macro avg",
            (m["p0"] + m["p1"]) * half,
            (m["r0"] + m["r1"]) * half,
            (m["f0"] + m["f1"]) * half,
            n,
        ),
        row(
            "weighted avg",
            m["p0"] * w0 + m["p1"] * w1,
            m["r0"] * w0 + m["r1"] * w1,
            m["f0"] * w0 + m["f1"] * w1,
            n,
        ),
    )
    return counts.select(*group, F.inline(rows))


def report_json(counts: DataFrame, group: list[str]) -> DataFrame:
    """One row per group with ``report``: the JSON text of the classic metrics report."""
    m = _class_metrics(counts)
    s0 = (F.col("tn") + F.col("fp")).cast("long")
    s1 = (F.col("tp") + F.col("fn")).cast("long")
    n = F.col("n").cast("long")
    w0, w1 = ratio_or_zero(s0, n), ratio_or_zero(s1, n)
    half = F.lit(0.5)

    def entry(p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(p.alias("precision"), r.alias("recall"), f.alias("f1-score"), s.alias("support"))

    report = F.struct(
        entry(m["p0"], m["r0"], m["f0"], s0).alias("0.0"),
        entry(m["p1"], m["r1"], m["f1"], s1).alias("1.0"),
        ratio_or_zero(F.col("tp") + F.col("tn"), "n").alias("accuracy"),
        entry((m["p0"] + m["p1"]) * half, (m["r0"] + m["r1"]) * half, (m["f0"] + m["f1"]) * half, n).alias(
            "macro avg"
        ),
        entry(m["p0"] * w0 + m["p1"] * w1, m["r0"] * w0 + m["r1"] * w1, m["f0"] * w0 + m["f1"] * w1, n).alias(
            "weighted avg"
        ),
        mcc("tp", "tn", "fp", "fn").alias("matthews_corrcoef"),
    )
    return counts.select(*group, F.to_json(report).alias("report"))


def parse_report(text: str) -> dict:
    """The report text as a dictionary."""
    return json.loads(text)


def threshold_counts(
    df: DataFrame, group: list[str], thresholds: list[float], label: str = "label", score: str = "churn_probability"
) -> DataFrame:
    """Confusion counts at each fixed threshold (predict 1 when score >= t), one scan of the data. A NaN score counts as none."""
    y, s = F.col(label), F.col(score)
    aggs = []
    for k, t in enumerate(thresholds):
        hit = s >= F.lit(float(t))
        aggs += [
            F.count_if(hit & (y == 1)).alias(f"tp_{k}"),
            F.count_if(hit & (y == 0)).alias(f"fp_{k}"),
            F.count_if(~hit & (y == 0)).alias(f"tn_{k}"),
            F.count_if(~hit & (y == 1)).alias(f"fn_{k}"),
        ]
    wide = df.where(y.isNotNull() & s.isNotNull() & ~F.isnan(s)).groupBy(*group).agg(*aggs)
    per_t = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"tp_{k}").alias("tp"),
                F.col(f"fp_{k}").alias("fp"),
                F.col(f"tn_{k}").alias("tn"),
                F.col(f"fn_{k}").alias("fn"),
            )
            for k, t in enumerate(thresholds)
        ]
    )
    return wide.select(*group, F.inline(per_t))


def score_cut_counts(
    df: DataFrame, group: list[str], label: str = "label", score: str = "churn_probability", bucket_bits: int = 20
) -> DataFrame:
    """Confusion counts at every distinct score used as a threshold (predict 1 when score >= t). A NaN score counts as none.

    Scores are first counted per (group, score) with map-side combining. The
    running totals from the top score down are two-level, so no model's
    scores sit in one task: scores fall into 2^bucket_bits equal-width buckets
    (probabilities lie in [0, 1]); bucket totals are accumulated per group,
    and each bucket accumulates its own scores on top of the buckets above it.
    """
    y, s = F.col(label), F.col(score)
    per_score = (
        df.where(y.isNotNull() & s.isNotNull() & ~F.isnan(s))
        .groupBy(*group, s.alias("threshold"))
        .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
        .withColumn("bucket", F.floor(F.col("threshold") * F.lit(float(1 << bucket_bits))).cast("long"))
    )
    buckets = per_score.groupBy(*group, "bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    above = Window.partitionBy(*group).orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    carried = buckets.select(
        *group,
        "bucket",
        F.coalesce(F.sum("bpos").over(above), F.lit(0)).alias("pos_above"),
        F.coalesce(F.sum("bneg").over(above), F.lit(0)).alias("neg_above"),
        F.sum("bpos").over(whole).alias("all_pos"),
        F.sum("bneg").over(whole).alias("all_neg"),
    )
    within = Window.partitionBy(*group, "bucket").orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = per_score.join(carried, [*group, "bucket"])
    tp = F.col("pos_above") + F.sum("pos").over(within)
    fp = F.col("neg_above") + F.sum("neg").over(within)
    return joined.select(
        *group,
        "threshold",
        tp.alias("tp"),
        fp.alias("fp"),
        (F.col("all_neg") - fp).alias("tn"),
        (F.col("all_pos") - tp).alias("fn"),
    )
