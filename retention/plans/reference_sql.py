"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent, row-by-row statement of a job's result over
the input tables registered as views under their own names. The test suite
runs them in DuckDB and compares with the Spark jobs; they are never used to
compute results.
"""

from __future__ import annotations

# The cleaned, imputed panel with each row's position in its customer's history.
IMPUTED_PANEL_CTE = """
WITH dedup AS (
  SELECT DISTINCT ON (row_id) row_id, customer_id, "date", issuing_date,
         CASE WHEN isfinite(transaction_amount) THEN transaction_amount END AS amt,
         plan_type, churn
  FROM account_history WHERE customer_id IS NOT NULL
),
plan_counts AS (
  SELECT customer_id, plan_type, count(*) AS c FROM dedup
  WHERE plan_type IS NOT NULL GROUP BY customer_id, plan_type
),
modes AS (
  SELECT customer_id, plan_type AS plan_mode, plan_rows FROM (
    SELECT customer_id, plan_type, sum(c) OVER (PARTITION BY customer_id) AS plan_rows,
           row_number() OVER (PARTITION BY customer_id ORDER BY c DESC, plan_type) AS rn
    FROM plan_counts) WHERE rn = 1
),
imputed AS (
  SELECT d.row_id, d.customer_id, d."date", d.issuing_date,
         coalesce(d.amt, avg(d.amt) OVER (PARTITION BY d.customer_id)) AS transaction_amount,
         coalesce(d.plan_type, m.plan_mode) AS plan_type, d.churn
  FROM dedup d LEFT JOIN modes m USING (customer_id)
),
ordered AS (
  SELECT *,
    row_number() OVER w AS seq,
    lag(transaction_amount) OVER w AS prev_amt,
    lag("date") OVER w AS prev_date,
    lag(plan_type) OVER w AS prev_plan,
    CASE WHEN row_number() OVER w > 1 THEN 1 ELSE 0 END AS has_prev,
    avg(transaction_amount) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS r3,
    avg(transaction_amount) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS r6,
    CASE WHEN transaction_amount IS NOT NULL THEN
      sum(transaction_amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum,
    count(*) OVER (PARTITION BY customer_id) AS n_rows
  FROM imputed
  WINDOW w AS (PARTITION BY customer_id ORDER BY "date" ASC NULLS LAST, row_id)
),
cust AS (
  SELECT customer_id,
    count(transaction_amount) AS txn_count,
    avg(transaction_amount) AS avg_amount,
    CASE WHEN count(transaction_amount) >= 2 THEN stddev_samp(transaction_amount) ELSE 0.0 END AS std_amount,
    max(transaction_amount) AS max_amount, min(transaction_amount) AS min_amount,
    min("date") AS first_date, max("date") AS last_date,
    count(DISTINCT plan_type) - 1 AS plan_switch_count,
    avg(CASE WHEN plan_type = 'Premium' THEN 1.0 ELSE 0.0 END) AS premium_ratio,
    avg(CASE WHEN plan_type = 'Standard' THEN 1.0 ELSE 0.0 END) AS standard_ratio,
    avg(CASE WHEN plan_type = 'Basic' THEN 1.0 ELSE 0.0 END) AS basic_ratio,
    arg_min(plan_type, CASE WHEN plan_type IS NOT NULL THEN seq END) AS first_plan,
    arg_max(plan_type, CASE WHEN plan_type IS NOT NULL THEN seq END) AS last_plan
  FROM ordered GROUP BY customer_id
),
features AS (
  SELECT o.*, c.txn_count, c.avg_amount, c.std_amount, c.plan_switch_count,
    c.premium_ratio, c.standard_ratio, c.basic_ratio, c.last_date, c.first_date,
    c.max_amount, c.min_amount, c.first_plan, c.last_plan,
    CASE WHEN has_prev = 1 THEN prev_amt END AS prev_transaction,
    CAST(coalesce(o."date" - o.prev_date, 0) AS DOUBLE) / 30.0 AS inactive_months,
    CAST(o."date" - o.issuing_date AS INTEGER) AS customer_tenure_days,
    CAST(DATE '2024-03-01' - c.last_date AS INTEGER) AS days_since_last_txn
  FROM ordered o JOIN cust c USING (customer_id)
)
"""

IMPUTE_PANEL_SQL = IMPUTED_PANEL_CTE + """
SELECT row_id, customer_id, "date", issuing_date, transaction_amount, plan_type, churn FROM imputed
"""

CUSTOMER_PLAN_MODE_SQL = IMPUTED_PANEL_CTE + """
SELECT DISTINCT d.customer_id, m.plan_mode, CAST(coalesce(m.plan_rows, 0) AS BIGINT) AS plan_rows
FROM dedup d LEFT JOIN modes m USING (customer_id)
"""

SORT_PANEL_SQL = IMPUTED_PANEL_CTE + """
SELECT row_id, customer_id, "date", CAST(seq AS INTEGER) AS seq FROM ordered
"""

CUSTOMER_SPEND_STATS_SQL = IMPUTED_PANEL_CTE + """
SELECT customer_id, CAST(txn_count AS BIGINT) AS txn_count, avg_amount, std_amount, max_amount, min_amount FROM cust
"""

CUSTOMER_ACTIVITY_SPAN_SQL = IMPUTED_PANEL_CTE + """
SELECT customer_id, first_date, last_date, CAST(DATE '2024-03-01' - last_date AS INTEGER) AS recency_days FROM cust
"""

PLAN_MIX_SUMMARY_SQL = IMPUTED_PANEL_CTE + """
SELECT customer_id, first_plan, last_plan, CAST(plan_switch_count AS INTEGER) AS plan_switch_count,
       premium_ratio, standard_ratio, basic_ratio FROM cust
"""

TRANSACTION_DELTAS_SQL = IMPUTED_PANEL_CTE + """
SELECT row_id, customer_id, prev_transaction, transaction_amount - prev_transaction AS transaction_trend,
       inactive_months FROM features
"""

ROLLING_SPEND_TREND_SQL = IMPUTED_PANEL_CTE + """
SELECT row_id, customer_id, r3 AS rolling_avg_3m, r6 AS rolling_avg_6m, r3 - r6 AS transaction_trend_score
FROM features
"""

PLAN_CHANGE_FLAGS_SQL = IMPUTED_PANEL_CTE + """
SELECT row_id, customer_id,
  CASE WHEN has_prev = 1 AND prev_plan IS NOT DISTINCT FROM 'Premium'
            AND plan_type IS DISTINCT FROM 'Premium' THEN 1 ELSE 0 END AS is_plan_downgraded,
  CASE WHEN plan_type IS NOT DISTINCT FROM 'Premium'
            AND NOT (has_prev = 1 AND prev_plan IS NOT DISTINCT FROM 'Premium') THEN 1 ELSE 0 END AS is_plan_upgraded
FROM features
"""

CUMULATIVE_SPEND_LEVEL_SQL = IMPUTED_PANEL_CTE + """
SELECT row_id, customer_id, cum AS cumulative_transaction_amount,
  CAST(CASE WHEN cum > 0 THEN least(ceil(cum / 100.0) - 1, 32) END AS INTEGER) AS transaction_amount_level
FROM features
"""

TENURE_AND_GAP_SQL = IMPUTED_PANEL_CTE + """
SELECT row_id, customer_id, customer_tenure_days, days_since_last_txn,
  CASE WHEN customer_tenure_days <> 0
       THEN CAST(days_since_last_txn AS DOUBLE) / customer_tenure_days END AS transaction_gap
FROM features
"""

SPENDING_VARIABILITY_SQL = IMPUTED_PANEL_CTE + """
SELECT customer_id, CASE WHEN avg_amount <> 0 THEN std_amount / avg_amount END AS spending_variability FROM cust
"""

LOYALTY_SCORE_SQL = IMPUTED_PANEL_CTE + """
SELECT row_id, customer_id,
  CASE WHEN plan_switch_count + 1 <> 0
       THEN customer_tenure_days * cum / (plan_switch_count + 1) END AS loyalty_score
FROM features
"""

HIGH_CHURN_RISK_FLAGS_SQL = IMPUTED_PANEL_CTE + """
SELECT row_id, customer_id, inactive_months,
  CASE WHEN inactive_months > CAST(0.933333333333333 AS DOUBLE) THEN 1 ELSE 0 END AS high_churn_risk
FROM features
"""

INACTIVE_FALLING_SPEND_SQL = IMPUTED_PANEL_CTE + """
SELECT customer_id, "date" AS last_date, inactive_months, r3 - r6 AS transaction_trend_score
FROM features
WHERE seq = n_rows AND inactive_months > CAST(0.933333333333333 AS DOUBLE) AND r3 - r6 < 0
"""

DOWNGRADE_EXPR = """CASE WHEN has_prev = 1 AND prev_plan IS NOT DISTINCT FROM 'Premium'
  AND plan_type IS DISTINCT FROM 'Premium' THEN 1 ELSE 0 END"""
UPGRADE_EXPR = """CASE WHEN plan_type IS NOT DISTINCT FROM 'Premium'
  AND NOT (has_prev = 1 AND prev_plan IS NOT DISTINCT FROM 'Premium') THEN 1 ELSE 0 END"""
LEVEL_EXPR = "CAST(CASE WHEN cum > 0 THEN least(ceil(cum / 100.0) - 1, 32) END AS INTEGER)"
GAP_EXPR = "CASE WHEN customer_tenure_days <> 0 THEN CAST(days_since_last_txn AS DOUBLE) / customer_tenure_days END"
VARIABILITY_EXPR = "CASE WHEN avg_amount <> 0 THEN std_amount / avg_amount END"
LOYALTY_EXPR = "CASE WHEN plan_switch_count + 1 <> 0 THEN customer_tenure_days * cum / (plan_switch_count + 1) END"
RISK_EXPR = "CASE WHEN inactive_months > CAST(0.933333333333333 AS DOUBLE) THEN 1 ELSE 0 END"

ENRICH_PANEL_SQL = IMPUTED_PANEL_CTE + f"""
SELECT row_id, customer_id, "date", issuing_date, transaction_amount, plan_type, churn,
  customer_tenure_days, CAST(txn_count AS BIGINT) AS total_transactions_count,
  avg_amount AS avg_transaction_amount, std_amount AS std_transaction_amount,
  max_amount AS max_transaction_amount, min_amount AS min_transaction_amount,
  prev_transaction, transaction_amount - prev_transaction AS transaction_trend, inactive_months,
  first_date AS first_transaction_date, last_date AS last_transaction_date, days_since_last_txn,
  r3 AS rolling_avg_3m, r6 AS rolling_avg_6m, first_plan, last_plan,
  CAST(plan_switch_count AS INTEGER) AS plan_switch_count, premium_ratio, standard_ratio, basic_ratio,
  {DOWNGRADE_EXPR} AS is_plan_downgraded, {UPGRADE_EXPR} AS is_plan_upgraded,
  cum AS cumulative_transaction_amount, {LEVEL_EXPR} AS transaction_amount_level
FROM features
"""

MODEL_TABLE_SELECT = f"""
SELECT row_id, customer_id, transaction_amount, {GAP_EXPR} AS transaction_gap,
  {VARIABILITY_EXPR} AS spending_variability, {LOYALTY_EXPR} AS loyalty_score,
  {RISK_EXPR} AS high_churn_risk, r3 - r6 AS transaction_trend_score, plan_type,
  {DOWNGRADE_EXPR} AS is_plan_downgraded, {UPGRADE_EXPR} AS is_plan_upgraded,
  CAST(txn_count AS BIGINT) AS total_transactions_count, premium_ratio, standard_ratio, basic_ratio, churn
FROM features
"""

BUILD_MODEL_TABLE_SQL = IMPUTED_PANEL_CTE + MODEL_TABLE_SELECT

RULE_BASELINE_METRICS_SQL = (
    IMPUTED_PANEL_CTE
    + ", mt AS ("
    + MODEL_TABLE_SELECT
    + """),
counts AS (
  SELECT count(*) FILTER (WHERE churn = 1 AND high_churn_risk = 1) AS tp,
         count(*) FILTER (WHERE churn = 0 AND high_churn_risk = 0) AS tn,
         count(*) FILTER (WHERE churn = 0 AND high_churn_risk = 1) AS fp,
         count(*) FILTER (WHERE churn = 1 AND high_churn_risk = 0) AS fn,
         count(*) AS n
  FROM mt WHERE churn IS NOT NULL)
SELECT 'high_churn_risk' AS model_name, n, tp, tn, fp, fn, CAST(tp + tn AS DOUBLE) / n AS accuracy, """
    + "MCC_PLACEHOLDER AS mcc FROM counts"
)

SPLIT_TRAIN_TEST_SQL = IMPUTED_PANEL_CTE + """
SELECT row_id, customer_id,
  CAST(CAST('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8) AS BIGINT) % 100 < 20 AS INTEGER)
    AS is_test
FROM dedup
"""

PLAN_TRANSITION_COUNTS_SQL = IMPUTED_PANEL_CTE + """,
moves AS (SELECT prev_plan AS from_plan, plan_type AS to_plan, customer_id FROM ordered WHERE seq > 1),
c AS (SELECT from_plan, to_plan, count(*) AS transitions, count(DISTINCT customer_id) AS customers
      FROM moves GROUP BY from_plan, to_plan)
SELECT from_plan, to_plan, transitions, customers,
       CAST(transitions AS DOUBLE) / sum(transitions) OVER (PARTITION BY from_plan) AS share
FROM c
"""

PLAN_CHURN_RATES_SQL = IMPUTED_PANEL_CTE + """,
lab AS (SELECT customer_id, max(churn) AS label FROM dedup GROUP BY customer_id)
SELECT last_plan, count(*) AS customers, count(*) FILTER (WHERE label = 1) AS churned,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) AS churn_rate
FROM cust JOIN lab USING (customer_id) WHERE label IS NOT NULL GROUP BY last_plan
"""

COHORT_CHURN_RATES_SQL = IMPUTED_PANEL_CTE + """,
lab AS (SELECT customer_id, max(churn) AS label, min(issuing_date) AS first_issue, count(*) AS n
        FROM dedup GROUP BY customer_id)
SELECT CAST(date_trunc('month', first_issue) AS DATE) AS cohort_month, count(*) AS customers,
       count(*) FILTER (WHERE label = 1) AS churned,
       CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) / count(*) AS churn_rate,
       avg(n) AS avg_rows
FROM lab WHERE label IS NOT NULL GROUP BY 1
"""

RISK_ALERTS_SQL = IMPUTED_PANEL_CTE + f"""
SELECT row_id, customer_id, "date", inactive_months FROM features WHERE {RISK_EXPR} = 1
"""

VALIDATE_PANEL_SQL = """
WITH p AS (SELECT * FROM account_history),
same_day AS (
  SELECT customer_id, "date", count(DISTINCT row_id) AS ids FROM p
  WHERE customer_id IS NOT NULL AND "date" IS NOT NULL GROUP BY 1, 2
)
SELECT 'null_customer_id' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations,
       min(row_id) FILTER (WHERE customer_id IS NULL) AS example_row_id FROM p
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE "date" IS NULL), min(row_id) FILTER (WHERE "date" IS NULL) FROM p
UNION ALL SELECT 'null_issuing_date', count(*) FILTER (WHERE issuing_date IS NULL),
                 min(row_id) FILTER (WHERE issuing_date IS NULL) FROM p
UNION ALL SELECT 'negative_tenure', count(*) FILTER (WHERE "date" < issuing_date),
                 min(row_id) FILTER (WHERE "date" < issuing_date) FROM p
UNION ALL SELECT 'nonfinite_amount', count(*) FILTER (WHERE NOT isfinite(transaction_amount)),
                 min(row_id) FILTER (WHERE NOT isfinite(transaction_amount)) FROM p
UNION ALL SELECT 'negative_amount', count(*) FILTER (WHERE isfinite(transaction_amount) AND transaction_amount < 0),
                 min(row_id) FILTER (WHERE isfinite(transaction_amount) AND transaction_amount < 0) FROM p
UNION ALL SELECT 'unknown_plan',
                 count(*) FILTER (WHERE plan_type IS NOT NULL AND plan_type NOT IN ('Basic', 'Standard', 'Premium')),
                 min(row_id) FILTER (WHERE plan_type IS NOT NULL AND plan_type NOT IN ('Basic', 'Standard', 'Premium'))
          FROM p
UNION ALL SELECT 'repeated_row_id', count(*), min(row_id)
          FROM (SELECT row_id, count(*) OVER (PARTITION BY row_id) AS c FROM p) WHERE c > 1
UNION ALL SELECT 'same_day_repeat', count(*), min(row_id)
          FROM p JOIN same_day USING (customer_id, "date") WHERE ids > 1
UNION ALL SELECT 'null_churn', count(*) FILTER (WHERE churn IS NULL), min(row_id) FILTER (WHERE churn IS NULL) FROM p
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) * FROM account_history),
x AS (SELECT "date", CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS loaded FROM d WHERE "date" IS NOT NULL)
SELECT CAST(date_trunc('month', loaded) AS DATE) AS load_month, count(*) AS rows,
       count(*) FILTER (WHERE loaded - "date" > 30) AS late_rows,
       CAST(max(loaded - "date") AS INTEGER) AS max_delay_days, min("date") AS oldest_date
FROM x GROUP BY 1
"""

MONTHLY_PANEL_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) * FROM account_history)
SELECT CAST(date_trunc('month', "date") AS DATE) AS month, count(DISTINCT customer_id) AS customers,
       count(*) AS rows, sum(CASE WHEN isfinite(transaction_amount) THEN transaction_amount END) AS total_amount,
       count(*) FILTER (WHERE transaction_amount IS NULL OR NOT isfinite(transaction_amount)) AS null_amounts,
       count(*) FILTER (WHERE plan_type = 'Premium') AS premium_rows
FROM d WHERE customer_id IS NOT NULL AND "date" IS NOT NULL GROUP BY 1
"""

HORIZON_CHURN_LABEL_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) * FROM account_history WHERE customer_id IS NOT NULL),
a AS (SELECT customer_id,
             max(CASE WHEN "date" BETWEEN DATE '2024-01-01' AND DATE '2024-02-28' THEN 1 ELSE 0 END) AS active
      FROM d GROUP BY customer_id)
SELECT row_id, customer_id, "date", CAST(1 - active AS INTEGER) AS horizon_churn
FROM d JOIN a USING (customer_id) WHERE "date" < DATE '2024-01-01'
"""

CUSTOMER_RUNNING_STATS_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) * FROM account_history WHERE customer_id IS NOT NULL)
SELECT customer_id, count(*) AS rows,
       sum(CASE WHEN isfinite(transaction_amount) THEN transaction_amount END) AS total_amount,
       min("date") AS first_date, max("date") AS last_date, max(ingested_at) AS last_ingested_at
FROM d GROUP BY customer_id
"""

DAILY_PLAN_SPEND_SQL = """
WITH d AS (SELECT DISTINCT ON (row_id) * FROM account_history WHERE "date" IS NOT NULL)
SELECT "date", plan_type, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       sum(CASE WHEN isfinite(transaction_amount) THEN transaction_amount END) AS total_amount
FROM d GROUP BY "date", plan_type
"""

# Delivered text fields: trimmed, with the missing-value tokens and per-type parse checks.
DELIVERY_FIELDS_CTE = """
WITH lines AS (
  SELECT *,
    trim(row_id) AS t_row_id, trim(customer_id) AS t_customer_id, trim("date") AS t_date,
    trim(issuing_date) AS t_issuing_date, trim(transaction_amount) AS t_amount, trim(plan_type) AS t_plan,
    trim(churn) AS t_churn
  FROM panel_delivery
),
typed AS (
  SELECT source_file, line_no, arrived_at,
    (t_row_id = '' OR lower(t_row_id) IN ('na', 'n/a', 'null', 'nan', 'none')) AS m_row_id,
    (t_customer_id = '' OR lower(t_customer_id) IN ('na', 'n/a', 'null', 'nan', 'none')) AS m_customer_id,
    (t_date = '' OR lower(t_date) IN ('na', 'n/a', 'null', 'nan', 'none')) AS m_date,
    (t_issuing_date = '' OR lower(t_issuing_date) IN ('na', 'n/a', 'null', 'nan', 'none')) AS m_issuing_date,
    (t_amount = '' OR lower(t_amount) IN ('na', 'n/a', 'null', 'nan', 'none')) AS m_amount,
    (t_plan = '' OR lower(t_plan) IN ('na', 'n/a', 'null', 'nan', 'none')) AS m_plan,
    (t_churn = '' OR lower(t_churn) IN ('na', 'n/a', 'null', 'nan', 'none')) AS m_churn,
    CASE WHEN regexp_full_match(t_row_id, '[+-]?[0-9]+') THEN TRY_CAST(t_row_id AS BIGINT) END AS v_row_id,
    CASE WHEN regexp_full_match(t_customer_id, '[+-]?[0-9]+') THEN TRY_CAST(t_customer_id AS BIGINT) END
      AS v_customer_id,
    CASE WHEN regexp_full_match(t_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(t_date, '%Y-%m-%d') AS DATE) END AS v_date,
    CASE WHEN regexp_full_match(t_issuing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(TRY_STRPTIME(t_issuing_date, '%Y-%m-%d') AS DATE) END AS v_issuing_date,
    CASE WHEN regexp_full_match(t_amount, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(t_amount AS DOUBLE)
         WHEN lower(t_amount) IN ('inf', '+inf', 'infinity') THEN CAST('inf' AS DOUBLE)
         WHEN lower(t_amount) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) END AS v_amount,
    plan_type AS v_plan,
    CASE WHEN t_churn IN ('0', '1') THEN CAST(t_churn AS INTEGER) END AS v_churn
  FROM lines
),
valid AS (
  SELECT * FROM typed
  WHERE NOT m_row_id AND v_row_id IS NOT NULL AND NOT m_customer_id AND v_customer_id IS NOT NULL
    AND NOT m_date AND v_date IS NOT NULL
    AND (m_issuing_date OR v_issuing_date IS NOT NULL)
    AND (m_amount OR v_amount IS NOT NULL)
    AND (m_churn OR v_churn IS NOT NULL)
),
delivered AS (
  SELECT source_file, line_no, arrived_at, v_row_id AS row_id, v_customer_id AS customer_id, v_date AS "date",
    CASE WHEN NOT m_issuing_date THEN v_issuing_date END AS issuing_date,
    CASE WHEN NOT m_amount THEN v_amount END AS transaction_amount,
    CASE WHEN NOT m_plan THEN v_plan END AS plan_type,
    CASE WHEN NOT m_churn THEN v_churn END AS churn
  FROM valid
)
"""

INGEST_PANEL_DELIVERY_SQL = DELIVERY_FIELDS_CTE + """
SELECT source_file, line_no, arrived_at, row_id, customer_id, "date", issuing_date, transaction_amount,
       plan_type, churn
FROM delivered
"""

RECORD_VERSIONS_CTE = DELIVERY_FIELDS_CTE + """,
versions AS (
  SELECT row_id, customer_id, "date", issuing_date, transaction_amount, plan_type, churn,
         ingested_at AS t, 0 AS prio, '' AS f, CAST(0 AS BIGINT) AS l
  FROM account_history
  UNION ALL
  SELECT row_id, customer_id, "date", issuing_date, transaction_amount, plan_type, churn,
         arrived_at, 1, source_file, line_no
  FROM delivered
)"""

UPSERT_PANEL_DELIVERY_SQL = RECORD_VERSIONS_CTE + """
SELECT row_id, customer_id, "date", issuing_date, transaction_amount, plan_type, churn, t AS ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY t DESC, prio DESC, f DESC, l DESC) AS rn
      FROM versions)
WHERE rn = 1
"""

PANEL_VERSION_HISTORY_SQL = RECORD_VERSIONS_CTE + """,
winners AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id, t ORDER BY prio DESC, f DESC, l DESC) AS rn
                 FROM versions)
  WHERE rn = 1
),
compared AS (
  SELECT *, lag(t) OVER w IS NULL
    OR customer_id IS DISTINCT FROM lag(customer_id) OVER w
    OR "date" IS DISTINCT FROM lag("date") OVER w
    OR issuing_date IS DISTINCT FROM lag(issuing_date) OVER w
    OR transaction_amount IS DISTINCT FROM lag(transaction_amount) OVER w
    OR plan_type IS DISTINCT FROM lag(plan_type) OVER w
    OR churn IS DISTINCT FROM lag(churn) OVER w AS changed
  FROM winners WINDOW w AS (PARTITION BY row_id ORDER BY t)
)
SELECT row_id, customer_id, "date", issuing_date, transaction_amount, plan_type, churn, t AS valid_from,
       lead(t) OVER (PARTITION BY row_id ORDER BY t) AS valid_to
FROM compared WHERE changed
"""

INFER_DELIVERY_TYPES_SQL = """
WITH v AS (
  SELECT 'row_id' AS field, row_id AS text FROM panel_delivery
  UNION ALL SELECT 'customer_id', customer_id FROM panel_delivery
  UNION ALL SELECT 'date', "date" FROM panel_delivery
  UNION ALL SELECT 'issuing_date', issuing_date FROM panel_delivery
  UNION ALL SELECT 'transaction_amount', transaction_amount FROM panel_delivery
  UNION ALL SELECT 'plan_type', plan_type FROM panel_delivery
  UNION ALL SELECT 'churn', churn FROM panel_delivery
),
t AS (SELECT field, trim(text) AS t FROM v),
k AS (
  SELECT field, (t = '' OR lower(t) IN ('na', 'n/a', 'null', 'nan', 'none')) AS missing,
    regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL AS is_long,
    regexp_full_match(t, '[+-]?[0-9]+[.][0-9]+')
      OR lower(t) IN ('inf', '+inf', 'infinity', '-inf', '-infinity') AS is_dec,
    regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(t, '%Y-%m-%d') IS NOT NULL AS is_date
  FROM t
),
a AS (
  SELECT field, count(*) FILTER (WHERE NOT missing) AS present_count, count(*) FILTER (WHERE missing) AS missing_count,
    count(*) FILTER (WHERE NOT missing AND NOT is_long) AS not_long,
    count(*) FILTER (WHERE NOT missing AND NOT (is_long OR is_dec)) AS not_double,
    count(*) FILTER (WHERE NOT missing AND NOT is_date) AS not_date
  FROM k GROUP BY field
)
SELECT field,
  CASE WHEN present_count = 0 THEN 'string' WHEN not_long = 0 THEN 'bigint' WHEN not_double = 0 THEN 'double'
       WHEN not_date = 0 THEN 'date' ELSE 'string' END AS inferred_type,
  present_count, missing_count
FROM a
"""

FEATURE_DRIFT_SUMMARY_SQL = (
    IMPUTED_PANEL_CTE
    + ", mt AS ("
    + MODEL_TABLE_SELECT
    + """),
both_sources AS (
  SELECT 'model_table' AS source, CAST(transaction_amount AS DOUBLE) AS transaction_amount,
    CAST(transaction_gap AS DOUBLE) AS transaction_gap, CAST(spending_variability AS DOUBLE) AS spending_variability,
    CAST(loyalty_score AS DOUBLE) AS loyalty_score, CAST(high_churn_risk AS DOUBLE) AS high_churn_risk,
    CAST(transaction_trend_score AS DOUBLE) AS transaction_trend_score,
    CAST(is_plan_downgraded AS DOUBLE) AS is_plan_downgraded, CAST(is_plan_upgraded AS DOUBLE) AS is_plan_upgraded,
    CAST(total_transactions_count AS DOUBLE) AS total_transactions_count, premium_ratio, standard_ratio, basic_ratio
  FROM mt
  UNION ALL
  SELECT 'requests', transaction_amount, transaction_gap, spending_variability, loyalty_score,
    CAST(high_churn_risk AS DOUBLE), transaction_trend_score, CAST(is_plan_downgraded AS DOUBLE),
    CAST(is_plan_upgraded AS DOUBLE), CAST(total_transactions_count AS DOUBLE), premium_ratio, standard_ratio,
    basic_ratio
  FROM score_requests
),
long_values AS (
  SELECT source, 'transaction_amount' AS feature, transaction_amount AS value FROM both_sources
  UNION ALL SELECT source, 'transaction_gap' AS feature, transaction_gap AS value FROM both_sources
  UNION ALL SELECT source, 'spending_variability' AS feature, spending_variability AS value FROM both_sources
  UNION ALL SELECT source, 'loyalty_score' AS feature, loyalty_score AS value FROM both_sources
  UNION ALL SELECT source, 'high_churn_risk' AS feature, high_churn_risk AS value FROM both_sources
  UNION ALL SELECT source, 'transaction_trend_score' AS feature, transaction_trend_score AS value FROM both_sources
  UNION ALL SELECT source, 'is_plan_downgraded' AS feature, is_plan_downgraded AS value FROM both_sources
  UNION ALL SELECT source, 'is_plan_upgraded' AS feature, is_plan_upgraded AS value FROM both_sources
  UNION ALL SELECT source, 'total_transactions_count' AS feature, total_transactions_count AS value FROM both_sources
  UNION ALL SELECT source, 'premium_ratio' AS feature, premium_ratio AS value FROM both_sources
  UNION ALL SELECT source, 'standard_ratio' AS feature, standard_ratio AS value FROM both_sources
  UNION ALL SELECT source, 'basic_ratio' AS feature, basic_ratio AS value FROM both_sources
)
SELECT feature, source, count(*) FILTER (WHERE isfinite(value)) AS n,
  count(*) FILTER (WHERE value IS NULL OR NOT isfinite(value)) AS null_count,
  avg(value) FILTER (WHERE isfinite(value)) AS mean,
  stddev_pop(value) FILTER (WHERE isfinite(value)) AS std,
  min(value) FILTER (WHERE isfinite(value)) AS min,
  max(value) FILTER (WHERE isfinite(value)) AS max
FROM long_values GROUP BY feature, source
"""
)


# Counted (label, prediction) pairs of the prediction log, per model.
COUNTS_CTE = """
WITH counts AS (
  SELECT model_name,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) AS n
  FROM prediction_log WHERE label IS NOT NULL AND prediction IS NOT NULL
  GROUP BY model_name
)
"""

CONFUSION_MATRIX_SQL = COUNTS_CTE + """
SELECT model_name, 0 AS actual, 0 AS predicted, tn AS n FROM counts
UNION ALL SELECT model_name, 0, 1, fp FROM counts
UNION ALL SELECT model_name, 1, 0, fn FROM counts
UNION ALL SELECT model_name, 1, 1, tp FROM counts
"""

MCC_EXPR = """CASE WHEN (CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) > 0
  THEN (CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn)
       / sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0.0 END"""

ACCURACY_AND_MCC_SQL = COUNTS_CTE + f"""
SELECT model_name, n, tp, tn, fp, fn, CAST(tp + tn AS DOUBLE) / n AS accuracy, {MCC_EXPR} AS mcc FROM counts
"""

CLASS_REPORT_SQL = COUNTS_CTE + """,
m AS (
  SELECT model_name, n, tn + fp AS s0, tp + fn AS s1,
    CASE WHEN tn + fn > 0 THEN CAST(tn AS DOUBLE) / (tn + fn) ELSE 0.0 END AS p0,
    CASE WHEN tn + fp > 0 THEN CAST(tn AS DOUBLE) / (tn + fp) ELSE 0.0 END AS r0,
    CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 0.0 END AS p1,
    CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 0.0 END AS r1
  FROM counts
),
f AS (
  SELECT *, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0,
            CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1 FROM m
)
SELECT model_name, '0.0' AS report_row, p0 AS precision, r0 AS recall, f0 AS f1_score, s0 AS support FROM f
UNION ALL SELECT model_name, '1.0', p1, r1, f1, s1 FROM f
UNION ALL SELECT model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f
UNION ALL SELECT model_name, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,
                 (f0 * s0 + f1 * s1) / n, n FROM f
"""

THRESHOLD_SWEEP_SQL = f"""
WITH t AS (SELECT CAST(k AS DOUBLE) / 20 AS threshold FROM range(1, 20) r(k)),
counts AS (
  SELECT model_name, threshold,
    count(*) FILTER (WHERE churn_probability >= threshold AND label = 1) AS tp,
    count(*) FILTER (WHERE churn_probability >= threshold AND label = 0) AS fp,
    count(*) FILTER (WHERE churn_probability < threshold AND label = 0) AS tn,
    count(*) FILTER (WHERE churn_probability < threshold AND label = 1) AS fn
  FROM prediction_log, t
  WHERE label IS NOT NULL AND churn_probability IS NOT NULL
  GROUP BY model_name, threshold
)
SELECT model_name, threshold, tp, fp, tn, fn,
  CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN CAST(tp AS DOUBLE) / (tp + fn) ELSE 0.0 END AS recall,
  {MCC_EXPR} AS mcc
FROM counts
"""

METRICS_BY_SCORING_MONTH_SQL = f"""
WITH counts AS (
  SELECT model_name, CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
    count(*) AS n
  FROM prediction_log WHERE label IS NOT NULL AND prediction IS NOT NULL
  GROUP BY 1, 2
)
SELECT model_name, month, n, CAST(tp + tn AS DOUBLE) / n AS accuracy, {MCC_EXPR} AS mcc,
       CAST(tp + fp AS DOUBLE) / n AS positive_rate
FROM counts
"""

SCORE_DRIFT_BY_MONTH_SQL = """
SELECT model_name, CAST(date_trunc('month', scored_at AT TIME ZONE 'UTC') AS DATE) AS month,
  count(*) AS n, count(DISTINCT customer_id) AS customers, avg(churn_probability) AS mean_probability,
  avg(CASE WHEN churn_probability >= 0.5 THEN 1.0 ELSE 0.0 END) AS share_above_half,
  max(churn_probability) AS max_probability
FROM prediction_log WHERE churn_probability IS NOT NULL
GROUP BY 1, 2
"""

LATEST_PREDICTION_PER_ROW_SQL = """
SELECT model_name, row_id, prediction_id, customer_id, scored_at, churn_probability, prediction, label
FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, row_id
                               ORDER BY scored_at DESC, prediction_id DESC) AS rn
  FROM prediction_log) WHERE rn = 1
"""

MCC_OPTIMAL_THRESHOLD_SQL = f"""
WITH s AS (
  SELECT model_name, churn_probability AS threshold,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM prediction_log WHERE label IS NOT NULL AND churn_probability IS NOT NULL
  GROUP BY 1, 2
),
c AS (
  SELECT model_name, threshold,
    sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(neg) OVER (PARTITION BY model_name) - sum(neg) OVER w AS tn,
    sum(pos) OVER (PARTITION BY model_name) - sum(pos) OVER w AS fn
  FROM s WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
m AS (SELECT *, {MCC_EXPR} AS mcc FROM c)
SELECT model_name, threshold AS best_threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn, mcc
FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY mcc DESC, threshold) AS rn FROM m)
WHERE rn = 1
"""


RULE_BASELINE_METRICS_SQL = RULE_BASELINE_METRICS_SQL.replace("MCC_PLACEHOLDER", MCC_EXPR)


def all_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        name[: -len("_SQL")].lower(): text
        for name, text in globals().items()
        if name.endswith("_SQL") and isinstance(text, str)
    }

COHORT_RETENTION_MATRIX_SQL = """
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', date) AS DATE) AS month
    FROM account_history WHERE customer_id IS NOT NULL AND date IS NOT NULL
), joined AS (
    SELECT month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM active
), counts AS (
    SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM joined GROUP BY ALL
), cohorts AS (
    SELECT cohort_month, active_customers AS cohort_customers FROM counts WHERE months_since = 0
)
SELECT cohort_month, months_since, cohort_customers, active_customers,
       active_customers / cohort_customers AS retention
FROM counts JOIN cohorts USING (cohort_month)
"""

CUSTOMER_SEGMENT_SUMMARY_SQL = f"""
WITH customers AS (
    SELECT customer_id, sum(transaction_amount) AS total_spend, max(avg_transaction_amount) AS avg_amount,
           CAST(DATE '2024-03-01' - min(issuing_date) AS INTEGER) AS tenure_days,
           max(days_since_last_txn) AS recency_days, max(last_plan) AS last_plan,
           max(premium_ratio) AS premium_ratio, max(standard_ratio) AS standard_ratio, max(basic_ratio) AS basic_ratio
    FROM ({ENRICH_PANEL_SQL}) GROUP BY customer_id
)
SELECT customer_id,
       CASE WHEN recency_days IS NULL OR recency_days >= 28 THEN 'at-risk'
            WHEN tenure_days < 180 THEN 'new' ELSE 'loyal' END AS segment,
       total_spend, avg_amount, tenure_days, recency_days, last_plan, premium_ratio, standard_ratio, basic_ratio
FROM customers
"""

SCORE_CALIBRATION_BY_DECILE_SQL = """
WITH ranked AS (
    SELECT model_name, churn_probability AS p, label,
           CAST(ntile(10) OVER (PARTITION BY model_name ORDER BY churn_probability, prediction_id) AS INTEGER) AS decile
    FROM prediction_log WHERE label IN (0, 1) AND churn_probability BETWEEN 0 AND 1
)
SELECT model_name, decile, count(*) AS n, min(p) AS min_probability, max(p) AS max_probability,
       avg(p) AS mean_probability, CAST(sum(label) AS BIGINT) AS churned, sum(label) / count(*) AS churn_rate
FROM ranked GROUP BY model_name, decile
"""
