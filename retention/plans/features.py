"""Panel feature jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of input tables (``account_history.parquet`` etc.).
Jobs that the product stores write their table under the session warehouse
and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.functions import date_lit
from retention.operators import panel as P
from retention.settings import DEFAULTS, Settings
from retention.sources import csv_io, scratch, storage, typed_csv
from retention.sources.tables import MODEL_TABLE_SCHEMA, read_panel


def _features(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return P.panel_features(read_panel(spark, data_dir), settings)


def _profile(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return P.panel_profile(read_panel(spark, data_dir), settings)


def impute_panel(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Deduplicated panel with missing amounts filled by the customer's mean and
    missing plans by the customer's most frequent plan."""
    f = _features(spark, data_dir, settings)
    return f.select("row_id", "customer_id", "date", "issuing_date", "transaction_amount", "plan_type", "churn")


def customer_plan_mode(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Each customer's most frequent plan (ties to the smallest) and its count of rows with a plan."""
    p = _profile(spark, data_dir, settings)
    return p.select("customer_id", "plan_mode", F.col("plan_rows").cast("long"))


def sort_panel(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Position of each row in its customer's history (date, NULL dates last, then row_id)."""
    f = _features(spark, data_dir, settings)
    return f.select("row_id", "customer_id", "date", "seq")


def customer_spend_stats(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per-customer count, mean, sample deviation, max and min of imputed amounts."""
    p = P.customer_statistics(read_panel(spark, data_dir))
    return p.select("customer_id", "txn_count", "avg_amount", "std_amount", "max_amount", "min_amount")


def customer_activity_span(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """First and last observation dates and days from the last one to the as-of date."""
    p = P.customer_statistics(read_panel(spark, data_dir))
    return p.select(
        "customer_id",
        "first_date",
        "last_date",
        F.datediff(date_lit(settings.as_of), F.col("last_date")).alias("recency_days"),
    )


def plan_mix_summary(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """First and last plan, distinct-plan switch count and plan shares per customer."""
    p = _profile(spark, data_dir, settings)
    return p.select(
        "customer_id", "first_plan", "last_plan", "plan_switch_count", "premium_ratio", "standard_ratio", "basic_ratio"
    )


def transaction_deltas(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Previous amount, change from it, and gap since the previous row in 30-day months."""
    f = _features(spark, data_dir, settings)
    return f.select("row_id", "customer_id", "prev_transaction", "transaction_trend", "inactive_months")


def rolling_spend_trend(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Mean amount over the last 3 and last 6 rows and their difference."""
    f = _features(spark, data_dir, settings)
    return f.select("row_id", "customer_id", "rolling_avg_3m", "rolling_avg_6m", "transaction_trend_score")


def plan_change_flags(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Moves out of (downgrade) or into (upgrade) the Premium plan against the previous row."""
    f = _features(spark, data_dir, settings)
    return f.select("row_id", "customer_id", "is_plan_downgraded", "is_plan_upgraded")


def cumulative_spend_level(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Running total of amounts and its right-closed 100-wide spending level."""
    f = _features(spark, data_dir, settings)
    return f.select("row_id", "customer_id", "cumulative_transaction_amount", "transaction_amount_level")


def tenure_and_gap(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Days since account start, customer recency and their ratio."""
    f = _features(spark, data_dir, settings)
    return f.select("row_id", "customer_id", "customer_tenure_days", "days_since_last_txn", "transaction_gap")


def spending_variability(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Coefficient of variation of each customer's spending (NULL for a zero or missing mean)."""
    from retention.functions import safe_div

    p = P.customer_statistics(read_panel(spark, data_dir))
    return p.select("customer_id", safe_div("std_amount", "avg_amount").alias("spending_variability"))


def loyalty_score(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Tenure times running spend over (plan switch count + 1)."""
    f = _features(spark, data_dir, settings)
    return f.select("row_id", "customer_id", "loyalty_score")


def high_churn_risk_flags(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Rows that come 28 days or more after the customer's previous row."""
    f = _features(spark, data_dir, settings)
    return f.select("row_id", "customer_id", "inactive_months", "high_churn_risk")


def inactive_falling_spend(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Customers whose latest row shows a 28-day gap and a falling short-term trend."""
    f = _features(spark, data_dir, settings)
    last = f.where(F.col("seq") == F.col("n_rows"))
    return last.where((F.col("high_churn_risk") == 1) & (F.col("transaction_trend_score") < 0)).select(
        "customer_id", F.col("date").alias("last_date"), "inactive_months", "transaction_trend_score"
    )


#: Rows to a part of the stored enriched panel, and the most parts it gets.
PART_ROWS, MOST_PARTS = 10_000_000, 10_000


def in_parts(enriched: DataFrame, parts: int) -> DataFrame:
    """``enriched`` with the columns ``parts`` and ``part``, all rows of a customer in one part.

    Rows come together by part, a large one in several tasks, so that few files are written.
    """
    part = F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int")
    rows = enriched.withColumn("parts", F.lit(parts)).withColumn("part", part)
    return rows.hint("rebalance", "part") if parts > 1 else rows


def enrich_panel(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, part_rows: int = PART_ROWS) -> DataFrame:
    """Raw panel -> enriched panel (imputed rows + 24 behaviour columns), stored as a table.

    The table is cut by customer into parts of about ``part_rows`` rows, so that
    later deliveries replace only the parts of their customers.
    """
    out = P.enriched_panel(_features(spark, data_dir, settings))
    parts = min(MOST_PARTS, read_panel(spark, data_dir).count() // part_rows + 1)
    place = storage.table_location(spark, data_dir, "enriched_panel")
    return storage.write_table(in_parts(out, parts), place, ["parts", "part"]).select(out.columns)


def replace_customers(spark: SparkSession, place: str, customers: DataFrame, refreshed: DataFrame) -> list[int]:
    """Put ``refreshed`` in the place of all rows of ``customers`` in the enriched panel stored at ``place``.

    Only the parts that hold these customers are written; returns their numbers.
    A run that was cut short is made good by running it again.
    """
    stored = spark.read.parquet(place)
    first = stored.select("parts").first()
    parts = first["parts"] if first else 1
    part = F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int")
    touched = sorted(r["part"] for r in customers.select(part.alias("part")).distinct().collect())  # MOST_PARTS numbers at most
    kept = stored.where(F.col("part").isin(touched)).join(customers, "customer_id", "left_anti").select(refreshed.columns)
    rows = scratch.stage(in_parts(kept.unionByName(refreshed), parts), "enriched-parts")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("parts", "part").parquet(place)
    filled = {r["part"] for r in rows.select("part").distinct().collect()}
    for emptied in set(touched) - filled:  # a part without rows isn't replaced by the write above
        rows.drop("parts", "part").limit(0).write.mode("overwrite").parquet(f"{place}/parts={parts}/part={emptied}")
    return touched


def _model_table_key(spark: SparkSession, data_dir: str, settings: Settings) -> str:
    return storage.state_key(spark, data_dir, ["account_history"], settings)


def build_model_table(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Raw panel -> model table (key, 13 features, label), stored as a table."""
    out = P.model_table(_features(spark, data_dir, settings))
    version = storage.new_version(storage.table_location(spark, data_dir, "model_table"), _model_table_key(spark, data_dir, settings))
    stored = storage.write_table(out, f"{version}/rows")
    storage.publish(spark, version)
    return stored


def model_table_frame(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The model table, read from storage when this very input was already processed with these settings."""
    key = _model_table_key(spark, data_dir, settings)
    version = storage.finished_version(spark, storage.table_location(spark, data_dir, "model_table"), key)
    return spark.read.parquet(f"{version}/rows") if version else build_model_table(spark, data_dir, settings)


def last_rows(features: DataFrame) -> DataFrame:
    """Each customer's last row in (date, NULL last, row_id) order."""
    return features.where(F.col("seq") == F.col("n_rows"))


def model_table_from_csv(spark: SparkSession, path: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The feature stage on its own: enriched-panel CSV files of unknown types -> model table, written as headed CSV.

    Every column gets the narrowest type that all its values fit. Plans stay as
    written, but for the usual placeholders, which are NULL. Columns without any
    value are NULL. A needed column that is absent, or that holds other things than
    numbers, stops the job by name.
    """
    text = typed_csv.read_text(spark, path)
    needed = [*P.ENRICHED_INPUTS, "plan_type"]
    if absent := [name for name in needed if name not in text.columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(absent)}")
    types = typed_csv.column_types(text, needed)
    if unfit := [name for name in P.ENRICHED_INPUTS if types[name] in ("date", "string")]:
        raise ValueError(f"{path} holds other values than numbers in {', '.join(unfit)}")
    table = P.model_table_of_enriched(typed_csv.typed(text, types, as_written=("plan_type",)), settings)
    out = storage.table_location(spark, path, "model_table_csv")
    csv_io.write_csv(table, out)
    return csv_io.read_csv(spark, out, MODEL_TABLE_SCHEMA)
