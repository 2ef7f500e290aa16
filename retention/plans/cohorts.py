"""Labelling, point-in-time snapshots, cohorts and plan movements of customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retention.functions import date_lit, finite, month_start
from retention.operators import panel as P
from retention.settings import DEFAULTS, PLAN_PREMIUM, Settings
from retention.sources import storage
from retention.sources.tables import read_panel


def horizon_labels(panel: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows dated before ``start`` with horizon_churn = 1 when the customer has no row in [start, end]."""
    rows = panel.dropDuplicates(["row_id"]).where(F.col("customer_id").isNotNull())
    in_window = F.col("date").between(date_lit(start), date_lit(end))
    active = rows.groupBy("customer_id").agg(F.max(F.coalesce(in_window, F.lit(False)).cast("int")).alias("active"))
    history = rows.where(F.col("date") < date_lit(start))
    return history.join(active, "customer_id").select(
        "row_id", "customer_id", "date", (F.lit(1) - F.col("active")).cast("int").alias("horizon_churn")
    )


def horizon_churn_label(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Churned = no activity in the target window; only history before the window is kept."""
    return horizon_labels(read_panel(spark, data_dir), settings.window_start, settings.window_end)


PIT_COLUMNS = [
    "customer_id",
    "txn_count",
    "avg_amount",
    "std_amount",
    "last_date",
    "recency_days",
    "plan_switch_count",
    "last_plan",
    "premium_ratio",
]


def known_before(panel: DataFrame, cutoff: dt.date) -> DataFrame:
    """Rows dated and loaded before ``cutoff`` (midnight UTC)."""
    midnight = F.lit(dt.datetime(cutoff.year, cutoff.month, cutoff.day, tzinfo=dt.timezone.utc))
    return panel.where((F.col("date") < date_lit(cutoff)) & (F.col("ingested_at") < midnight))


def features_at(panel: DataFrame, cutoff: dt.date, settings: Settings) -> DataFrame:
    """Customer features as known at ``cutoff``: no row dated or loaded later is used."""
    profile = P.panel_profile(known_before(panel, cutoff), settings.replace(as_of=cutoff))
    return profile.withColumn("recency_days", F.datediff(date_lit(cutoff), F.col("last_date"))).select(*PIT_COLUMNS)


def point_in_time_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, cutoff: dt.date = dt.date(2024, 1, 1)
) -> DataFrame:
    """Customer features from rows dated and loaded before the cutoff."""
    return features_at(read_panel(spark, data_dir), cutoff, settings)


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first
    while d <= last:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def snapshots_at(panel: DataFrame, cutoffs: list[dt.date], horizon_days: int) -> DataFrame:
    """The rows of ``features_at`` for every cutoff, each with the label ``horizon_churn``, from one scan.

    To a cutoff, a panel row is either known (dated and loaded before it) or
    tells that the customer is active in the ``horizon_days`` from it on. Rows
    with the same customer, plan and part in all cutoffs are summed up first;
    only these sums are repeated for each cutoff that they matter to.
    """
    calendar = F.array(
        *[
            F.struct(
                date_lit(c).alias("cutoff"),
                F.lit(dt.datetime(c.year, c.month, c.day, tzinfo=dt.timezone.utc)).alias("midnight"),
                date_lit(c + dt.timedelta(days=horizon_days - 1)).alias("end"),
            )
            for c in cutoffs
        ]
    )
    day, loaded = F.col("date"), F.col("ingested_at")
    parts = F.transform(
        calendar,
        lambda c: F.struct(
            c["cutoff"].alias("cutoff"),
            F.coalesce((day < c["cutoff"]) & (loaded < c["midnight"]), F.lit(False)).alias("known"),
            day.between(c["cutoff"], c["end"]).alias("active"),
        ),
    )
    amount = finite("transaction_amount")
    rows = panel.where(F.col("customer_id").isNotNull() & day.isNotNull()).dropDuplicates(["row_id"])
    sums = (
        rows.withColumn("parts", F.filter(parts, lambda p: p["known"] | p["active"]))
        .groupBy("customer_id", "plan_type", "parts")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(amount).alias("amounts"),
            F.sum(amount).alias("total"),
            (F.var_pop(amount) * F.count(amount)).alias("m2"),
            F.max(F.struct("date", "row_id", "plan_type")).alias("last_row"),
        )
    )
    known_columns = ["plan_type", "n", "amounts", "total", "m2", "last_row"]
    each = sums.select("customer_id", *known_columns, F.inline("parts")).select(
        "customer_id", "cutoff", "active", *[F.when(F.col("known"), F.col(c)).alias(c) for c in known_columns]
    )
    snapshot = Window.partitionBy("customer_id", "cutoff")
    mean = F.try_divide(F.sum("total").over(snapshot), F.sum("amounts").over(snapshot))
    off_mean = F.try_divide("total", "amounts") - F.col("mean")
    by_plan = (
        each.withColumn("mean", mean)
        .groupBy("customer_id", "cutoff", "plan_type")
        .agg(
            F.sum("n").alias("n"),
            F.sum("amounts").alias("amounts"),
            F.max("mean").alias("mean"),
            F.sum(F.col("m2") + F.col("amounts") * off_mean * off_mean).alias("m2"),
            F.max("last_row").alias("last_row"),
            F.max("active").alias("active"),
        )
    )
    plan = F.col("plan_type")
    customers = (
        by_plan.groupBy("customer_id", "cutoff")
        .agg(
            F.sum("n").alias("n"),
            F.sum("amounts").alias("amounts"),
            F.max("mean").alias("mean"),
            F.sum("m2").alias("m2"),
            F.max("last_row").alias("last_row"),
            F.max("active").alias("active"),
            F.count(plan).alias("plans"),
            F.min(F.when(plan.isNotNull(), F.struct(-F.col("n"), plan)))["plan_type"].alias("plan_mode"),
            F.coalesce(F.sum(F.when(plan == PLAN_PREMIUM, F.col("n"))), F.lit(0)).alias("premium"),
            F.coalesce(F.sum(F.when(plan.isNull(), F.col("n"))), F.lit(0)).alias("unknown"),
        )
        .where("n > 0")
    )
    count = F.when(F.col("amounts") > 0, F.col("n")).otherwise(F.lit(0)).cast("long")
    filled = F.when(F.col("plan_mode") == PLAN_PREMIUM, F.col("unknown")).otherwise(F.lit(0))
    return customers.select(
        "cutoff",
        "customer_id",
        count.alias("txn_count"),
        F.col("mean").alias("avg_amount"),
        F.when(count >= 2, F.sqrt(F.col("m2") / (F.col("n") - 1))).otherwise(F.lit(0.0)).alias("std_amount"),
        F.col("last_row.date").alias("last_date"),
        F.datediff("cutoff", "last_row.date").alias("recency_days"),
        (F.col("plans") - 1).cast("int").alias("plan_switch_count"),
        F.coalesce("last_row.plan_type", "plan_mode").alias("last_plan"),
        ((F.col("premium") + filled) / F.col("n")).alias("premium_ratio"),
        (~F.col("active")).cast("int").alias("horizon_churn"),
    )


def monthly_training_snapshots(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first: dt.date = dt.date(2023, 1, 1),
    last: dt.date = dt.date(2024, 1, 1),
    horizon_days: int = 59,
) -> DataFrame:
    """One labelled snapshot per month: features known at the cutoff, churn over the next 59 days.

    Each state of the panel and set of cutoffs is stored on its own.
    """
    snapshots = snapshots_at(read_panel(spark, data_dir), month_starts(first, last), horizon_days)
    place = storage.table_location(spark, data_dir, "training_snapshots")
    version = storage.new_version(place, storage.state_key(spark, data_dir, ["account_history"], first, last, horizon_days))
    stored = storage.write_table(snapshots, f"{version}/rows", ["cutoff"])
    storage.publish(spark, version)
    return stored.select(*snapshots.columns)


def plan_transition_counts(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Moves between consecutive (imputed) plans over all customer histories."""
    f = P.panel_features(read_panel(spark, data_dir), settings)
    moves = f.where(F.col("seq") > 1).select(
        F.col("prev_plan_type").alias("from_plan"), F.col("plan_type").alias("to_plan"), "customer_id"
    )
    counts = moves.groupBy("from_plan", "to_plan").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers")
    )
    per_from = Window.partitionBy("from_plan")
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(per_from))


def _labelled_profile(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return P.panel_profile(read_panel(spark, data_dir), settings).where(F.col("label").isNotNull())


def plan_churn_rates(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Churn rate of labelled customers by their last plan."""
    p = _labelled_profile(spark, data_dir, settings)
    return p.groupBy("last_plan").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("label") == 1).alias("churned"),
    ).withColumn("churn_rate", F.col("churned") / F.col("customers"))


def cohort_churn_rates(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Churn rate of labelled customers by the month their account started."""
    p = _labelled_profile(spark, data_dir, settings)
    return p.groupBy(month_start("first_issuing_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("label") == 1).alias("churned"),
        F.avg("n_rows").alias("avg_rows"),
    ).select(
        "cohort_month", "customers", "churned", (F.col("churned") / F.col("customers")).alias("churn_rate"), "avg_rows"
    )


def cohort_retention_matrix(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Share of each monthly cohort of new customers that is active so many months later.

    A customer joins in the month of its earliest row and is active in every month
    with a row. Months without an active customer of the cohort have no row.
    """
    dated = read_panel(spark, data_dir).where(F.col("customer_id").isNotNull() & F.col("date").isNotNull())
    active = dated.select("customer_id", month_start("date").alias("month")).distinct()
    joined = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = joined.groupBy("cohort_month", months.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    founders = F.max(F.when(F.col("months_since") == 0, F.col("active_customers")))
    return counts.withColumn("cohort_customers", founders.over(Window.partitionBy("cohort_month"))).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def customer_segment_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, idle_days: int = 28, new_days: int = 180
) -> DataFrame:
    """Every customer's segment (at-risk, new or loyal) with its spend, tenure and plan mix.

    At risk: no row for ``idle_days`` or no dated row at all. New: an account younger
    than ``new_days``. All others, those without a known start included, are loyal.
    """
    profile = P.panel_profile(read_panel(spark, data_dir), settings).select(
        "*",
        F.datediff(date_lit(settings.as_of), F.col("first_issuing_date")).alias("tenure_days"),
        F.datediff(date_lit(settings.as_of), F.col("last_date")).alias("recency_days"),
    )
    idle = F.col("recency_days").isNull() | (F.col("recency_days") >= idle_days)
    segment = F.when(idle, "at-risk").when(F.col("tenure_days") < new_days, "new").otherwise("loyal")
    return profile.select(
        "customer_id",
        segment.alias("segment"),
        # Missing amounts count as the customer's mean.
        (F.col("avg_amount") * F.col("n_rows")).alias("total_spend"),
        "avg_amount",
        "tenure_days",
        "recency_days",
        "last_plan",
        "premium_ratio",
        "standard_ratio",
        "basic_ratio",
    )


def customer_draw(key: str, seed: int):
    """A uniform number in [0, 1) from a seeded hash of the key: the same key always draws the same."""
    h = F.xxhash64(F.lit(seed), F.lit("sample"), F.col(key))
    return (h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double")) / F.lit(float(1 << 53))


def stratified_label_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, fraction: float = 0.1
) -> DataFrame:
    """All rows of a seeded random sample of whole customers, the same fraction in every class.

    Each customer is kept independently with probability ``fraction``, from a
    hash of its id, so every class (largest churn value, NULL included) is
    sampled at the same rate without any per-class bookkeeping.
    """
    rows = read_panel(spark, data_dir).dropDuplicates(["row_id"]).where(F.col("customer_id").isNotNull())
    kept = rows.where(customer_draw("customer_id", settings.seed) < F.lit(float(fraction)))
    return kept.select("row_id", "customer_id", "date", "transaction_amount", "plan_type", "churn")
