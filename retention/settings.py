"""Tunable parameters of the churn jobs, gathered in one frozen object.

Every job takes a ``Settings`` (or uses ``DEFAULTS``); nothing reads globals.
"""

from __future__ import annotations

import dataclasses
import datetime as dt


# The 13 model features, in the order the model consumes them.
FEATURES = (
    "transaction_amount",
    "transaction_gap",
    "spending_variability",
    "loyalty_score",
    "high_churn_risk",
    "transaction_trend_score",
    "plan_type",
    "is_plan_downgraded",
    "is_plan_upgraded",
    "total_transactions_count",
    "premium_ratio",
    "standard_ratio",
    "basic_ratio",
)

# The 12 numeric model features (everything but the plan name).
NUMERIC_FEATURES = tuple(f for f in FEATURES if f != "plan_type")

# Numeric features stored as doubles (the others are 0/1 or counts).
DOUBLE_FEATURES = (
    "transaction_amount",
    "transaction_gap",
    "spending_variability",
    "loyalty_score",
    "transaction_trend_score",
    "premium_ratio",
    "standard_ratio",
    "basic_ratio",
)

# Subscription plans, as stored in clean data.
PLAN_BASIC, PLAN_STANDARD, PLAN_PREMIUM = "Basic", "Standard", "Premium"
KNOWN_PLANS = (PLAN_BASIC, PLAN_STANDARD, PLAN_PREMIUM)


@dataclasses.dataclass(frozen=True)
class Settings:
    # Reference date for recency ("days since last transaction").
    as_of: dt.date = dt.date(2024, 3, 1)
    # Target window of the churn label, both ends inclusive.
    window_start: dt.date = dt.date(2024, 1, 1)
    window_end: dt.date = dt.date(2024, 2, 28)
    # Gap (in 30-day months) above which a row is flagged as high churn risk;
    # the literal just below 28/30, so a 28-day gap is flagged and 27 is not.
    risk_threshold: float = 0.933333333333333
    # Rolling windows, counted in rows.
    short_window: int = 3
    long_window: int = 6
    # Spending levels: right-closed bins of this width; the last level is open.
    level_width: float = 100.0
    top_level: int = 32
    # Plan whose entry or exit counts as an upgrade or downgrade.
    top_plan: str = PLAN_PREMIUM
    # Seeded split.
    seed: int = 42
    test_fraction: float = 0.2
    split_key: str = "customer_id"
    # Boosted trees: 100 trees of depth 6, learning rate 0.3, and 256-bin
    # feature histograms (the defaults of the original booster).
    num_trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    max_bins: int = 256
    # Local explanations.
    lime_samples: int = 5000
    lime_kernel_width: float = 0.75
    lime_features: int = 10
    lime_selection_alpha: float = 0.01
    lime_final_alpha: float = 1.0
    lime_instance_offset: int = 5
    # Sorted ranges that the panel is cut into for ordered features; by default
    # as many as the session has shuffle partitions, or more for a large panel.
    panel_ranges: int | None = None

    def replace(self, **changes) -> "Settings":
        return dataclasses.replace(self, **changes)


DEFAULTS = Settings()
