"""Declared schemas of the input tables and their readers.

Tables are read with a declared schema (no inference) so that a drifted file
fails loudly instead of silently changing types, and only the columns a job
selects are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("issuing_date", T.DateType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("churn", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PANEL_FIELDS = (
    "row_id",
    "customer_id",
    "date",
    "issuing_date",
    "transaction_amount",
    "plan_type",
    "churn",
)

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in PANEL_FIELDS]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("transaction_gap", T.DoubleType()),
        T.StructField("spending_variability", T.DoubleType()),
        T.StructField("loyalty_score", T.DoubleType()),
        T.StructField("high_churn_risk", T.IntegerType()),
        T.StructField("transaction_trend_score", T.DoubleType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("is_plan_downgraded", T.IntegerType()),
        T.StructField("is_plan_upgraded", T.IntegerType()),
        T.StructField("total_transactions_count", T.LongType()),
        T.StructField("premium_ratio", T.DoubleType()),
        T.StructField("standard_ratio", T.DoubleType()),
        T.StructField("basic_ratio", T.DoubleType()),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("prediction_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
    ]
)

MODEL_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("transaction_gap", T.DoubleType()),
        T.StructField("spending_variability", T.DoubleType()),
        T.StructField("loyalty_score", T.DoubleType()),
        T.StructField("high_churn_risk", T.IntegerType()),
        T.StructField("transaction_trend_score", T.DoubleType()),
        T.StructField("plan_type", T.StringType()),
        T.StructField("is_plan_downgraded", T.IntegerType()),
        T.StructField("is_plan_upgraded", T.IntegerType()),
        T.StructField("total_transactions_count", T.LongType()),
        T.StructField("premium_ratio", T.DoubleType()),
        T.StructField("standard_ratio", T.DoubleType()),
        T.StructField("basic_ratio", T.DoubleType()),
        T.StructField("churn", T.IntegerType()),
    ]
)

SCHEMAS = {
    "account_history": PANEL_SCHEMA,
    "panel_delivery": DELIVERY_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
    "prediction_log": PREDICTIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_history")


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "panel_delivery")


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")
