"""Row-level and customer-level panel features on a hand-made edge-case panel."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panels import EDGE_ROWS, TS, edge_panel
from retention.operators import panel as P
from retention.operators.ranges import RANGE
from retention.settings import DEFAULTS
from retention.sources.tables import PANEL_SCHEMA

CLOSE = 1e-6


def _by_row(df):
    return {r["row_id"]: r.asDict() for r in df.collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= CLOSE * max(1.0, abs(b))


@pytest.fixture(scope="module")
def edge(spark):
    return _by_row(P.panel_features(edge_panel(spark), DEFAULTS))


# row: amount, plan, tenure, trend, inactive, risk, avg3, avg6, down, up, total, level, gap, loyalty
EXPECTED_ROWS = {
    1: (100, "Premium", 0, None, 0, 0, 100, 100, 0, 1, 100, 0, None, 0),
    2: (200, "Basic", 31, 100, 1.033333, 1, 150, 150, 1, 0, 300, 2, 8.838710, 4650),
    3: (200, "Basic", 59, 0, 0.933333, 1, 166.666667, 166.666667, 0, 0, 500, 4, 4.644068, 14750),
    4: (300, "Premium", 86, 100, 0.9, 0, 233.333333, 200, 0, 1, 800, 7, 3.186047, 34400),
    5: (200, "Basic", 151, -100, 2.166667, 1, 233.333333, 200, 1, 0, 1000, 9, 1.814570, 75500),
    6: (3200.5, "Standard", 365, None, 0, 0, 3200.5, 3200.5, 0, 0, 3200.5, 32, 0.249315, 1168182.5),
    7: (None, None, 30, None, 0, 0, None, None, 0, 0, None, None, 10.166667, None),
    8: (0, "Standard", 30, None, 0, 0, 0, 0, 0, 0, 0, None, 10.166667, 0),
    9: (0, "Basic", 30, 0, 0, 0, 0, 0, 0, 0, 0, None, 10.166667, 0),
}
ROW_COLUMNS = (
    "transaction_amount",
    "plan_type",
    "customer_tenure_days",
    "transaction_trend",
    "inactive_months",
    "high_churn_risk",
    "rolling_avg_3m",
    "rolling_avg_6m",
    "is_plan_downgraded",
    "is_plan_upgraded",
    "cumulative_transaction_amount",
    "transaction_amount_level",
    "transaction_gap",
    "loyalty_score",
)


@pytest.mark.parametrize("row_id", sorted(EXPECTED_ROWS))
def test_edge_rows(edge, row_id):
    got = edge[row_id]
    for column, want in zip(ROW_COLUMNS, EXPECTED_ROWS[row_id]):
        value = got[column]
        if isinstance(want, str) or want is None or isinstance(value, str):
            assert value == want, (row_id, column, value, want)
        else:
            assert _close(float(value), float(want)), (row_id, column, value, want)


# customer: count, mean, std, recency, switch count, premium ratio, variability
EXPECTED_CUSTOMERS = {
    1: (5, 200, 70.710678, 274, 1, 0.4, 0.353553),
    2: (1, 3200.5, 0, 91, 0, 0, 0),
    3: (0, None, 0, 305, -1, 0, None),
    4: (2, 0, 0, 305, 1, 0, None),
}


def test_edge_customers(edge):
    by_customer = {}
    for row in edge.values():
        by_customer.setdefault(row["customer_id"], row)
    for customer, want in EXPECTED_CUSTOMERS.items():
        got = by_customer[customer]
        values = (
            got["txn_count"],
            got["avg_amount"],
            got["std_amount"],
            got["days_since_last_txn"],
            got["plan_switch_count"],
            got["premium_ratio"],
            got["spending_variability"],
        )
        for v, w in zip(values, want):
            if w is None:
                assert v is None, (customer, values, want)
            else:
                assert _close(float(v), float(w)), (customer, values, want)


def test_threshold_stays_in_doubles(edge):
    # 28 days after the previous row is flagged; 27 days is not.
    assert edge[3]["high_churn_risk"] == 1
    assert edge[4]["high_churn_risk"] == 0


def test_tied_mode_goes_to_smallest_plan(edge):
    assert edge[3]["plan_type"] == "Basic"


def _comparable(df):
    cols = [c for c in df.columns]
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_segment_size_does_not_change_results(spark):
    """Splitting customers' histories over many ranges gives the same features."""
    panel = edge_panel(spark)
    whole = P.enriched_panel(P.panel_features(panel, DEFAULTS))
    split = P.enriched_panel(P.panel_features(panel, DEFAULTS.replace(panel_ranges=20)))
    a, b = _comparable(whole), _comparable(split)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert _close(u, v)
            else:
                assert u == v


def _long_history(spark, n=40, spread=1):
    """One customer with many same-day rows and a NULL date; made up for the test."""
    rows = []
    for i in range(n):
        day = dt.date(2023, 1, 1) + dt.timedelta(days=(i // 4) * 9)
        amount = None if i % 7 == 3 else float((i * 37) % 500)
        plan = [None, "Basic", "Premium", "Standard", "premium "][i % 5]
        rows.append(((1000 + i) * spread, 7, day, dt.date(2022, 12, 1), amount, plan, i % 2, TS))
    rows.append((2000 * spread, 7, None, dt.date(2022, 12, 1), 50.0, "Premium", 0, TS))
    rows.append((1005 * spread, 7, dt.date(2023, 1, 10), dt.date(2022, 12, 1), 185.0, None, 1, TS))  # exact copy
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def _brute_force(rows):
    """Sequential computation of the ordered features, as a reference."""
    seen, clean = set(), []
    for r in rows:
        if r[0] in seen or r[1] is None:
            continue
        seen.add(r[0])
        clean.append(r)
    clean.sort(key=lambda r: (r[2] is None, r[2] or dt.date.min, r[0]))
    known = [r[4] for r in clean if r[4] is not None]
    mean = sum(known) / len(known)
    plans = {}
    for r in clean:
        if r[5] is not None:
            plans[r[5]] = plans.get(r[5], 0) + 1
    mode = min(plans, key=lambda p: (-plans[p], p))
    amounts = [r[4] if r[4] is not None else mean for r in clean]
    out, total = {}, 0.0
    for i, r in enumerate(clean):
        total += amounts[i]
        prev = amounts[i - 1] if i else None
        last3 = amounts[max(0, i - 2) : i + 1]
        last6 = amounts[max(0, i - 5) : i + 1]
        gap = 0 if i == 0 or r[2] is None or clean[i - 1][2] is None else (r[2] - clean[i - 1][2]).days
        out[r[0]] = {
            "seq": i + 1,
            "prev_transaction": prev,
            "rolling_avg_3m": sum(last3) / len(last3),
            "rolling_avg_6m": sum(last6) / len(last6),
            "cumulative_transaction_amount": total,
            "inactive_months": gap / 30.0,
            "plan_type": r[5] if r[5] is not None else mode,
        }
    return out


@pytest.mark.parametrize("ranges,spread", [(None, 1), (3, 1), (3, 2**40), (50, 2**40)])
def test_long_history_matches_sequential_reference(spark, ranges, spread):
    panel = _long_history(spark, spread=spread)
    raw = [tuple(r) for r in panel.collect()]
    want = _brute_force(raw)
    got = _by_row(P.panel_features(panel, DEFAULTS.replace(panel_ranges=ranges)))
    assert set(got) == set(want)
    for row_id, expected in want.items():
        for column, value in expected.items():
            actual = got[row_id][column]
            if isinstance(value, float):
                assert _close(actual, value), (row_id, column, actual, value)
            else:
                assert actual == value, (row_id, column, actual, value)


def test_large_panels_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("retention.operators.ranges.ROWS_IN_A_TASK", 3)
    session_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean = P.clean_panel(_long_history(spark))  # 41 rows and a copy
    assert clean.select(RANGE).distinct().count() > session_parts
    assert P.ordered_rows(clean).rdd.getNumPartitions() == 14 > session_parts


def test_features_do_not_depend_on_input_order(spark):
    panel = _long_history(spark)
    shuffled = panel.orderBy(F.rand(7)).repartition(5)
    a = _comparable(P.model_table(P.panel_features(panel, DEFAULTS)))
    b = _comparable(P.model_table(P.panel_features(shuffled, DEFAULTS)))
    assert a == b


def test_null_customer_rows_are_dropped(spark):
    rows = [r + (TS,) for r in EDGE_ROWS] + [(99, None, dt.date(2023, 1, 1), None, 5.0, "Basic", 0, TS)]
    out = P.panel_features(spark.createDataFrame(rows, PANEL_SCHEMA), DEFAULTS)
    assert out.where(F.col("row_id") == 99).count() == 0
    assert out.count() == len(EDGE_ROWS)
