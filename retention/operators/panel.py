"""Cleaning and behaviour features of the customer panel.

Layout of the work, chosen so that no customer's history has to fit in one task:

* Rows are sorted into ranges of (customer, date, row id) of about equal size
  and stored in scratch storage with the number of their range. The rows of one
  customer in one range are a *segment*: a contiguous run of its history. Most
  customers have one segment; a customer with a third of all rows has as many as
  a third of the ranges. Exact re-delivered copies meet in the same range and are
  dropped there.
* Per-customer statistics (count, mean, deviation, extremes, plan mix, plan
  mode) are plain ``groupBy`` aggregates with map-side partial aggregation.
* Ordered features (previous row, rolling means, running totals, position) are
  computed inside each segment with row-frame windows, then corrected with a
  small per-segment *carry* (the sum, null count and last rows of all earlier
  segments of the customer), computed by a window over segments, not rows.

Imputation (missing amount -> customer mean, missing plan -> customer mode) is
applied when the carries are joined back: every ordered feature is derived from
the raw values plus the customer's fill values, so rows never shuffle by
customer. Where ranges end changes sums by rounding only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retention.functions import date_lit, finite, safe_div, spend_level
from retention.operators.ranges import RANGE, parts_for, sorted_ranges
from retention.settings import DEFAULTS, PLAN_BASIC, PLAN_PREMIUM, PLAN_STANDARD, Settings

SEGMENT_KEYS = ["customer_id", RANGE]
# Day number given to rows without a date, so that they sort after every real date.
NULL_DAY = 2**31 - 1
# Previous rows a row needs: the longest rolling window minus the row itself.
_TAIL = 5


def panel_rows(panel: DataFrame) -> DataFrame:
    """The panel columns used by the feature jobs, with non-finite amounts as NULL."""
    return panel.select(
        "row_id",
        "customer_id",
        "date",
        "issuing_date",
        finite("transaction_amount").alias("transaction_amount"),
        "plan_type",
        "churn",
    )


def clean_panel(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per row_id with a known customer, stored in ranges of (customer, date, row_id).

    Non-finite amounts become NULL; re-delivered copies (same row_id) are dropped.
    """
    rows = panel_rows(panel).where(F.col("customer_id").isNotNull() & F.col("row_id").isNotNull())
    dated = rows.withColumn("day_key", F.coalesce(F.unix_date("date"), F.lit(NULL_DAY)))
    ranges = settings.panel_ranges or parts_for(panel)
    return sorted_ranges(dated, ["customer_id", "day_key", "row_id"], "panel", ranges, unique=True)


def _segment_order():
    return Window.partitionBy(*SEGMENT_KEYS).orderBy("day_key", "row_id")


def _hist_entry() -> Column:
    return F.struct(
        F.col("transaction_amount").alias("amt"),
        F.col("plan_type").alias("plan"),
        F.col("date").alias("date"),
    )


def ordered_rows(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Within-segment positions, previous row, sliding sums and running sums.

    All native window functions over one sort of the segment-partitioned rows;
    the first rows of a segment are completed later from the segment's carry.
    A large panel is dealt to more tasks than the session has shuffle partitions,
    since a sort that doesn't fit its task's memory goes to disk.
    """
    if parts := parts_for(clean):
        clean = clean.repartition(parts, *SEGMENT_KEYS)
    w = _segment_order()
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    short = w.rowsBetween(-(settings.short_window - 1), Window.currentRow)
    long_ = w.rowsBetween(-(settings.long_window - 1), Window.currentRow)
    amt = F.col("transaction_amount")
    return clean.withColumns(
        {
            "pos": F.row_number().over(w),
            "seg_rows": F.count(F.lit(1)).over(whole),
            "lag_amt": F.lag(amt).over(w),
            "lag_date": F.lag("date").over(w),
            "lag_plan": F.lag("plan_type").over(w),
            "short_sum": F.sum(amt).over(short),
            "short_known": F.count(amt).over(short),
            "long_sum": F.sum(amt).over(long_),
            "long_known": F.count(amt).over(long_),
            "local_sum": F.sum(amt).over(running),
            "local_nulls": F.sum(amt.isNull().cast("long")).over(running),
        }
    )


def segment_summary(rows: DataFrame, tail: int = _TAIL) -> DataFrame:
    """One row per segment with mergeable partial statistics of its rows."""
    amt, plan = F.col("transaction_amount"), F.col("plan_type")
    order_key = F.struct("day_key", "row_id", plan.alias("plan"))
    tail_entry = F.struct(F.col("pos"), _hist_entry().alias("entry"))
    return rows.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("seg_n"),
        F.sum(amt).alias("seg_sum"),
        F.count(amt).alias("seg_amt_n"),
        F.coalesce(F.var_pop(amt) * F.count(amt), F.lit(0.0)).alias("seg_m2"),
        F.max(amt).alias("seg_max"),
        F.min(amt).alias("seg_min"),
        F.min("date").alias("seg_first_date"),
        F.max("date").alias("seg_last_date"),
        F.min(order_key).alias("seg_first_row"),
        F.max(order_key).alias("seg_last_row"),
        F.min("issuing_date").alias("seg_first_issuing"),
        F.max("churn").alias("seg_label"),
        F.count(plan).alias("seg_plan_rows"),
        F.count_if(plan == F.lit(PLAN_PREMIUM)).alias("seg_premium"),
        F.count_if(plan == F.lit(PLAN_STANDARD)).alias("seg_standard"),
        F.count_if(plan == F.lit(PLAN_BASIC)).alias("seg_basic"),
        F.array_sort(F.collect_list(F.when(F.col("pos") > F.col("seg_rows") - F.lit(tail), tail_entry))).alias(
            "tail"
        ),
    )


def plan_counts(rows: DataFrame) -> DataFrame:
    """Per-customer plan mode and number of distinct non-null plans.

    The mode is the plan on the most rows; ties go to the smallest value in
    code-point order. Counting combines map-side, so a customer with a huge
    history costs one small row per task and plan.
    """
    per_plan = (
        rows.where(F.col("plan_type").isNotNull())
        .groupBy("customer_id", F.col("plan_type").alias("plan"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_plan.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_plans"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("plan"))).getField("plan").alias("plan_mode"),
    )


PROFILE_COLUMNS = [
    "customer_id",
    "n_rows",
    "fill_amount",
    "plan_mode",
    "plan_rows",
    "txn_count",
    "avg_amount",
    "std_amount",
    "max_amount",
    "min_amount",
    "first_date",
    "last_date",
    "first_plan",
    "last_plan",
    "plan_switch_count",
    "premium_ratio",
    "standard_ratio",
    "basic_ratio",
    "first_issuing_date",
    "label",
]


def segment_carries(summary: DataFrame, plans: DataFrame, tail: int = _TAIL) -> DataFrame:
    """Per segment: what its rows need from the rest of the customer's history.

    * carries from earlier segments: rows, amount sum and null count before the
      segment, and its last rows (at most five, oldest first);
    * the customer profile (``PROFILE_COLUMNS``), the same on every segment of a
      customer: counts, mean, sample deviation, extremes, dates, plan mix and
      plan mode of the imputed panel. Filling with the mean keeps the mean, max
      and min and adds no squared deviation, so the imputed statistics follow
      from the raw partials. Deviations merge segment moments around the
      customer mean (no cancellation-prone sums of squares).

    The window runs over segments, partitioned by customer: a customer with a
    huge history contributes one small row per segment.
    """
    w = Window.partitionBy("customer_id").orderBy(RANGE)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("customer_id")
    recent = F.flatten(F.collect_list(F.transform("tail", lambda t: t["entry"])).over(w.rowsBetween(-tail, -1)))
    totals = summary.join(plans, "customer_id", "left").select(
        *SEGMENT_KEYS,
        F.coalesce(F.sum("seg_n").over(before), F.lit(0)).alias("prior_rows"),
        F.coalesce(F.sum("seg_sum").over(before), F.lit(0.0)).alias("prior_sum"),
        F.coalesce(F.sum(F.col("seg_n") - F.col("seg_amt_n")).over(before), F.lit(0)).alias("prior_nulls"),
        F.slice(recent, F.greatest(F.size(recent) - F.lit(tail - 1), F.lit(1)), tail).alias("prior_tail"),
        "seg_amt_n",
        "seg_sum",
        "seg_m2",
        F.sum("seg_n").over(whole).alias("n_rows"),
        F.sum("seg_amt_n").over(whole).alias("amt_n"),
        (F.sum("seg_sum").over(whole) / F.sum("seg_amt_n").over(whole)).alias("fill_amount"),
        F.max("seg_max").over(whole).alias("max_amount"),
        F.min("seg_min").over(whole).alias("min_amount"),
        F.min("seg_first_date").over(whole).alias("first_date"),
        F.max("seg_last_date").over(whole).alias("last_date"),
        F.min("seg_first_row").over(whole).alias("first_row"),
        F.max("seg_last_row").over(whole).alias("last_row"),
        F.min("seg_first_issuing").over(whole).alias("first_issuing_date"),
        F.max("seg_label").over(whole).alias("label"),
        F.sum("seg_plan_rows").over(whole).alias("plan_rows"),
        F.sum("seg_premium").over(whole).alias("n_premium"),
        F.sum("seg_standard").over(whole).alias("n_standard"),
        F.sum("seg_basic").over(whole).alias("n_basic"),
        F.coalesce(F.col("n_plans"), F.lit(0)).alias("n_plans"),
        "plan_mode",
    )
    seg_mean = F.col("seg_sum") / F.col("seg_amt_n")
    spread = F.when(
        F.col("seg_amt_n") > 0,
        F.col("seg_m2") + F.col("seg_amt_n") * F.pow(seg_mean - F.col("fill_amount"), F.lit(2.0)),
    )
    merged = totals.withColumn("m2", F.sum(spread).over(whole))

    n = F.col("n_rows")
    txn_count = F.when(F.col("amt_n") > 0, n).otherwise(F.lit(0)).cast("long")
    std = F.when(txn_count >= 2, F.sqrt(F.col("m2") / (n - F.lit(1)).cast("double"))).otherwise(F.lit(0.0))
    mode = F.col("plan_mode")
    null_plans = n - F.col("plan_rows")

    def share(count_col: str, value: str, name: str) -> Column:
        filled = F.col(count_col) + F.when(mode == F.lit(value), null_plans).otherwise(F.lit(0))
        return (filled.cast("double") / n.cast("double")).alias(name)

    return merged.select(
        *SEGMENT_KEYS,
        "prior_rows",
        "prior_sum",
        "prior_nulls",
        "prior_tail",
        "n_rows",
        "fill_amount",
        "plan_mode",
        "plan_rows",
        txn_count.alias("txn_count"),
        F.col("fill_amount").alias("avg_amount"),
        std.alias("std_amount"),
        "max_amount",
        "min_amount",
        "first_date",
        "last_date",
        F.when(mode.isNotNull(), F.coalesce(F.col("first_row.plan"), mode)).alias("first_plan"),
        F.when(mode.isNotNull(), F.coalesce(F.col("last_row.plan"), mode)).alias("last_plan"),
        (F.col("n_plans") - F.lit(1)).cast("int").alias("plan_switch_count"),
        share("n_premium", PLAN_PREMIUM, "premium_ratio"),
        share("n_standard", PLAN_STANDARD, "standard_ratio"),
        share("n_basic", PLAN_BASIC, "basic_ratio"),
        "first_issuing_date",
        "label",
    )


def customer_profile(carries: DataFrame) -> DataFrame:
    """One row per customer: the profile columns, taken from its first segment."""
    return carries.where(F.col("prior_rows") == 0).select(*PROFILE_COLUMNS)


def panel_profile(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Raw panel -> one profile row per customer (see ``segment_carries``)."""
    clean = clean_panel(panel, settings)
    tail = settings.long_window - 1
    summary = segment_summary(ordered_rows(clean, settings), tail)
    return customer_profile(segment_carries(summary, plan_counts(clean), tail))


def customer_statistics(panel: DataFrame) -> DataFrame:
    """Spend and dates of each customer, as in the profile, from the raw panel without ordering it.

    These values need no order, so copies are dropped by row_id and customers are
    summed up with partial results: a large one costs each task one small row.
    Filling missing amounts with the mean changes the count only.
    """
    amt = F.col("transaction_amount")
    rows = panel_rows(panel).where(F.col("customer_id").isNotNull() & F.col("row_id").isNotNull()).dropDuplicates(["row_id"])
    sums = rows.groupBy("customer_id").agg(
        F.when(F.count(amt) > 0, F.count(F.lit(1))).otherwise(F.lit(0)).alias("txn_count"),
        F.avg(amt).alias("avg_amount"),
        (F.var_pop(amt) * F.count(amt)).alias("m2"),
        F.max(amt).alias("max_amount"),
        F.min(amt).alias("min_amount"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    n = F.col("txn_count")
    deviation = F.when(n >= 2, F.sqrt(F.col("m2") / (n - 1))).otherwise(F.lit(0.0))
    return sums.withColumn("std_amount", deviation).drop("m2")


def _tail_sum(tail: Column, count: Column, fill: Column) -> Column:
    """Sum of the filled amounts of the last ``count`` entries of a carried tail."""
    recent = F.slice(tail, -count, count)
    return F.aggregate(recent, F.lit(0.0), lambda acc, e: acc + F.coalesce(e["amt"], fill))


def _rolling_mean(size: int, local_sum: str, local_known: str, fill: Column) -> Column:
    """Mean of the (filled) amounts of this row and up to ``size - 1`` rows before it.

    The native sliding window covers rows of the same segment; only the first
    rows of a segment reach back into the carried tail of earlier segments.
    """
    in_segment = F.least(F.col("pos"), F.lit(size))
    local = F.coalesce(F.col(local_sum), F.lit(0.0)) + (in_segment - F.col(local_known)).cast("double") * fill
    carried = F.least(F.lit(size) - in_segment, F.size("prior_tail"))
    from_tail = F.when(carried > 0, _tail_sum(F.col("prior_tail"), carried, fill)).otherwise(F.lit(0.0))
    return F.when(fill.isNotNull(), (local + from_tail) / (in_segment + carried).cast("double"))


def sequence_features(clean: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Row-level ordered features of the imputed panel, with the customer profile attached.

    Adds: seq, transaction_amount and plan_type (imputed), prev_transaction,
    transaction_trend, inactive_months, rolling_avg_3m, rolling_avg_6m,
    is_plan_downgraded, is_plan_upgraded, cumulative_transaction_amount,
    transaction_amount_level, the customer profile, and the derived model
    features. ``clean`` comes from ``clean_panel``; its rows meet their segment's
    carry in the partitioning that the windows need anyway.
    """
    tail = settings.long_window - 1
    rows = ordered_rows(clean, settings)
    carries = segment_carries(segment_summary(rows, tail), plan_counts(clean), tail)
    joined = rows.join(carries, SEGMENT_KEYS)

    fill, mode = F.col("fill_amount"), F.col("plan_mode")
    amount = F.coalesce(F.col("transaction_amount"), fill)
    plan = F.coalesce(F.col("plan_type"), mode)
    first_in_segment = F.col("pos") == 1
    last_carried = F.try_element_at(F.col("prior_tail"), F.lit(-1))
    has_prev = ~first_in_segment | (F.size("prior_tail") > 0)
    prev_amount = F.when(has_prev, F.coalesce(F.when(first_in_segment, last_carried["amt"]).otherwise(F.col("lag_amt")), fill))
    prev_plan = F.when(has_prev, F.coalesce(F.when(first_in_segment, last_carried["plan"]).otherwise(F.col("lag_plan")), mode))
    prev_date = F.when(first_in_segment, last_carried["date"]).otherwise(F.col("lag_date"))
    gap_days = F.datediff(F.col("date"), prev_date)
    inactive = F.coalesce(gap_days, F.lit(0)).cast("double") / F.lit(30.0)
    nulls_so_far = F.col("prior_nulls") + F.col("local_nulls")
    cumulative = F.when(
        amount.isNotNull(),
        F.col("prior_sum") + F.coalesce(F.col("local_sum"), F.lit(0.0)) + nulls_so_far.cast("double") * fill,
    )
    top = F.lit(settings.top_plan)

    base = joined.select(
        F.col("row_id"),
        F.col("customer_id"),
        F.col("date"),
        F.col("issuing_date"),
        amount.alias("transaction_amount"),
        plan.alias("plan_type"),
        F.col("churn"),
        (F.col("prior_rows") + F.col("pos")).cast("int").alias("seq"),
        prev_amount.alias("prev_transaction"),
        prev_plan.alias("prev_plan_type"),
        inactive.alias("inactive_months"),
        _rolling_mean(settings.short_window, "short_sum", "short_known", fill).alias("rolling_avg_3m"),
        _rolling_mean(settings.long_window, "long_sum", "long_known", fill).alias("rolling_avg_6m"),
        (prev_plan.eqNullSafe(top) & ~plan.eqNullSafe(top)).cast("int").alias("is_plan_downgraded"),
        (plan.eqNullSafe(top) & ~prev_plan.eqNullSafe(top)).cast("int").alias("is_plan_upgraded"),
        cumulative.alias("cumulative_transaction_amount"),
        *[F.col(c) for c in PROFILE_COLUMNS if c != "customer_id"],
    )
    return base.withColumns(
        {
            "transaction_trend": F.col("transaction_amount") - F.col("prev_transaction"),
            "transaction_trend_score": F.col("rolling_avg_3m") - F.col("rolling_avg_6m"),
            "high_churn_risk": (F.col("inactive_months") > F.lit(float(settings.risk_threshold))).cast("int"),
            "transaction_amount_level": spend_level(
                "cumulative_transaction_amount", settings.level_width, settings.top_level
            ),
            "customer_tenure_days": F.datediff(F.col("date"), F.col("issuing_date")),
            "days_since_last_txn": F.datediff(date_lit(settings.as_of), F.col("last_date")),
        }
    ).withColumns(
        {
            "transaction_gap": safe_div("days_since_last_txn", "customer_tenure_days"),
            "spending_variability": safe_div("std_amount", "avg_amount"),
            "loyalty_score": safe_div(
                F.col("customer_tenure_days").cast("double") * F.col("cumulative_transaction_amount"),
                F.col("plan_switch_count") + F.lit(1),
            ),
        }
    )


def panel_features(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Raw panel -> every row-level feature (see ``sequence_features``)."""
    return sequence_features(clean_panel(panel, settings), settings)


ENRICHED_COLUMNS = [
    ("row_id", "bigint"),
    ("customer_id", "bigint"),
    ("date", "date"),
    ("issuing_date", "date"),
    ("transaction_amount", "double"),
    ("plan_type", "string"),
    ("churn", "int"),
    ("customer_tenure_days", "int"),
    ("total_transactions_count", "bigint"),
    ("avg_transaction_amount", "double"),
    ("std_transaction_amount", "double"),
    ("max_transaction_amount", "double"),
    ("min_transaction_amount", "double"),
    ("prev_transaction", "double"),
    ("transaction_trend", "double"),
    ("inactive_months", "double"),
    ("first_transaction_date", "date"),
    ("last_transaction_date", "date"),
    ("days_since_last_txn", "int"),
    ("rolling_avg_3m", "double"),
    ("rolling_avg_6m", "double"),
    ("first_plan", "string"),
    ("last_plan", "string"),
    ("plan_switch_count", "int"),
    ("premium_ratio", "double"),
    ("standard_ratio", "double"),
    ("basic_ratio", "double"),
    ("is_plan_downgraded", "int"),
    ("is_plan_upgraded", "int"),
    ("cumulative_transaction_amount", "double"),
    ("transaction_amount_level", "int"),
]

_ENRICHED_SOURCES = {
    "total_transactions_count": "txn_count",
    "avg_transaction_amount": "avg_amount",
    "std_transaction_amount": "std_amount",
    "max_transaction_amount": "max_amount",
    "min_transaction_amount": "min_amount",
    "first_transaction_date": "first_date",
    "last_transaction_date": "last_date",
}


def enriched_panel(features: DataFrame) -> DataFrame:
    """The enriched panel: imputed rows plus the 24 behaviour columns, in a fixed order."""
    return features.select(
        *[F.col(_ENRICHED_SOURCES.get(name, name)).cast(kind).alias(name) for name, kind in ENRICHED_COLUMNS]
    )


MODEL_TABLE_COLUMNS = [
    ("row_id", "bigint"),
    ("customer_id", "bigint"),
    ("transaction_amount", "double"),
    ("transaction_gap", "double"),
    ("spending_variability", "double"),
    ("loyalty_score", "double"),
    ("high_churn_risk", "int"),
    ("transaction_trend_score", "double"),
    ("plan_type", "string"),
    ("is_plan_downgraded", "int"),
    ("is_plan_upgraded", "int"),
    ("total_transactions_count", "bigint"),
    ("premium_ratio", "double"),
    ("standard_ratio", "double"),
    ("basic_ratio", "double"),
    ("churn", "int"),
]


#: Numeric columns of an enriched panel that ``model_table_of_enriched`` needs besides ``plan_type``.
ENRICHED_INPUTS = (
    *("row_id", "customer_id", "transaction_amount", "days_since_last_txn", "customer_tenure_days"),
    *("std_transaction_amount", "avg_transaction_amount", "cumulative_transaction_amount", "plan_switch_count"),
    *("inactive_months", "rolling_avg_3m", "rolling_avg_6m", "is_plan_downgraded", "is_plan_upgraded"),
    *("total_transactions_count", "premium_ratio", "standard_ratio", "basic_ratio", "churn"),
)


def model_table(features: DataFrame) -> DataFrame:
    """Key, the 13 model features and the label, one row per panel row."""
    return features.select(
        *[F.col(_ENRICHED_SOURCES.get(name, name)).cast(kind).alias(name) for name, kind in MODEL_TABLE_COLUMNS]
    )


def model_table_of_enriched(enriched: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """The model table from the columns of an enriched panel alone, by the same formulas as from the raw panel."""
    tenure = F.col("customer_tenure_days").cast("double")
    derived = enriched.withColumns(
        {
            "transaction_gap": safe_div("days_since_last_txn", "customer_tenure_days"),
            "spending_variability": safe_div("std_transaction_amount", "avg_transaction_amount"),
            "loyalty_score": safe_div(tenure * F.col("cumulative_transaction_amount"), F.col("plan_switch_count") + F.lit(1)),
            "high_churn_risk": F.col("inactive_months") > F.lit(float(settings.risk_threshold)),
            "transaction_trend_score": F.col("rolling_avg_3m") - F.col("rolling_avg_6m"),
        }
    )
    return derived.select(*[F.col(name).cast(kind) for name, kind in MODEL_TABLE_COLUMNS])
