"""Small hand-made panels used by the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from retention.sources.tables import PANEL_SCHEMA

D = dt.date
TS = dt.datetime(2024, 1, 1, 12, 0, 0)

# row_id, customer_id, date, issuing_date, transaction_amount, plan_type, churn
EDGE_ROWS = [
    (1, 1, D(2023, 1, 1), D(2023, 1, 1), 100.0, "Premium", 0),
    (2, 1, D(2023, 2, 1), D(2023, 1, 1), None, "Basic", 0),
    (3, 1, D(2023, 3, 1), D(2023, 1, 1), 200.0, None, 0),
    (4, 1, D(2023, 3, 28), D(2023, 1, 1), 300.0, "Premium", 0),
    (5, 1, D(2023, 6, 1), D(2023, 1, 1), 200.0, "Basic", 1),
    (6, 2, D(2023, 12, 1), D(2022, 12, 1), 3200.5, "Standard", 1),
    (7, 3, D(2023, 5, 1), D(2023, 4, 1), None, None, 0),
    (8, 4, D(2023, 5, 1), D(2023, 4, 1), 0.0, "Standard", 0),
    (9, 4, D(2023, 5, 1), D(2023, 4, 1), 0.0, "Basic", 0),
]


def edge_panel(spark: SparkSession, rows=EDGE_ROWS):
    return spark.createDataFrame([r + (TS,) for r in rows], PANEL_SCHEMA)
