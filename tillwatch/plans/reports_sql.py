"""DuckDB SQL reference queries for the report jobs."""

from tillwatch.plans.inputs_sql import (
    AMOUNT_DECIMAL,
    EVENT_TIME,
    TRANSACTION_HISTORY,
    HISTORY_SILVER,
    AMOUNT_REMAINDER,
    MEAN_AMOUNT,
    customer_rows,
    fact_rows,
    merchant_rows,
    percent,
    time_rows,
    total_amount,
)

_STAR_SCHEMA_CTES = f"""silver AS {HISTORY_SILVER}, fact AS {fact_rows("silver")},
    customers AS {customer_rows("silver")}, merchants AS {merchant_rows("silver")},
    times AS {time_rows("silver")}"""
_FRAUD_COUNTS = """count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) FILTER (fraud_flag) AS flagged_count"""
_CONFUSION_MATRIX_COUNTS = """count(*) FILTER (flagged AND is_fraud = 1) AS true_positives,
    count(*) FILTER (flagged AND is_fraud = 0) AS false_positives,
    count(*) FILTER (NOT flagged AND is_fraud = 1) AS false_negatives,
    count(*) FILTER (NOT flagged AND is_fraud = 0) AS true_negatives"""


def _fraud_rate_sql(
    group_keys: str, count_alias: str = "total_transactions", among: str = "true"
) -> str:
    return f"""SELECT {group_keys}, count(*) AS {count_alias}, sum(is_fraud)::BIGINT AS fraud_count,
        {percent("sum(is_fraud)", "count(*)")} AS fraud_rate_pct
    FROM (SELECT *, {EVENT_TIME} AS moment FROM {HISTORY_SILVER}) WHERE {among} GROUP BY ALL"""


def _top_ten_sql(query: str, metric: str) -> str:
    return f"SELECT * FROM ({query}) ORDER BY {metric} DESC NULLS LAST, 1 NULLS LAST LIMIT 10"


FRAUD_RATE_BY_CATEGORY = _fraud_rate_sql("category")
FRAUD_RATE_BY_GENDER = _fraud_rate_sql("gender")
FRAUD_RATE_BY_HOUR = _fraud_rate_sql("hour(moment)::INTEGER AS hour_of_day")
FRAUD_RATE_BY_AGE_GROUP = _fraud_rate_sql("age_group", "txn_count")
FRAUD_RATE_BY_STATE = _top_ten_sql(
    f"{_fraud_rate_sql('state')} HAVING count(*) >= 100", "fraud_rate_pct"
)
FRAUD_RATE_BY_MERCHANT = _top_ten_sql(
    f"{_fraud_rate_sql('merchant')} HAVING count(*) >= 30", "fraud_rate_pct"
)
FRAUD_RATE_BY_TIME_PERIOD = _fraud_rate_sql(
    "if(hour(moment) BETWEEN 6 AND 21, 'Day (6am-10pm)', 'Night (10pm-6am)') AS time_period"
)
FRAUD_RATE_BY_DAY_TYPE = _fraud_rate_sql(
    "if(isodow(moment) >= 6, 'Weekend', 'Weekday') AS day_type"
)
FRAUD_RATE_BY_RISK_BUCKET = _fraud_rate_sql(
    """CASE WHEN risk_score < 25 THEN 'Low (0-24)' WHEN risk_score < 50 THEN 'Medium (25-49)'
    WHEN risk_score < 75 THEN 'High (50-74)' ELSE 'Very High (75-100)' END AS risk_bucket""",
    among="risk_score IS NOT NULL",
)
FRAUD_RATE_BY_SIGNALS = _fraud_rate_sql(
    "high_amount_flag, high_velocity_flag, high_risk_merchant_flag, blacklisted_merchant_flag",
    "txn_count",
)

AMOUNT_BY_FRAUD_STATUS = f"""
SELECT is_fraud, txn_count,
    if(left_over = 0,
        sign(cents) * ((abs(cents) * 200)::HUGEINT + n) // nullif(2 * n, 0) / 100e0,
        round((cents::DOUBLE + left_over) / n, 2)) AS avg_amount,
    round((round(100 * amounts[(n + 1) // 2]) + round(100 * amounts[n // 2 + 1])) / 2) / 100
        AS median_amount,
    round(amounts[n], 2) AS max_amount
FROM (
    SELECT is_fraud, count(*) AS txn_count, count(amt) AS n, sum({AMOUNT_DECIMAL}) AS cents,
        sum({AMOUNT_REMAINDER}) AS left_over, list(amt ORDER BY amt) FILTER (amt IS NOT NULL) AS amounts
    FROM {TRANSACTION_HISTORY} GROUP BY is_fraud)"""

TOP_CUSTOMERS_BY_SPEND = _top_ten_sql(
    f"""SELECT customer_first_name || ' ' || customer_last_name AS customer_full_name,
        {total_amount(of_nothing="NULL")} AS total_spend FROM {TRANSACTION_HISTORY} GROUP BY ALL""",
    "total_spend",
)
TOP_MERCHANTS_BY_AVG_AMOUNT = _top_ten_sql(
    f"""SELECT merchant, {MEAN_AMOUNT} AS avg_transaction_amount,
        count(transaction_id) AS total_transactions FROM {TRANSACTION_HISTORY} GROUP BY ALL""",
    "avg_transaction_amount",
)
TOP_MERCHANTS_BY_VOLUME = _top_ten_sql(
    f"SELECT merchant, count(transaction_id) AS transaction_count FROM {TRANSACTION_HISTORY} GROUP BY ALL",
    "transaction_count",
)
TOP_MERCHANTS_BY_FRAUD = _top_ten_sql(
    f"SELECT merchant, count(*) AS fraud_count FROM {TRANSACTION_HISTORY} WHERE is_fraud = 1 GROUP BY ALL",
    "fraud_count",
)
TOP_MERCHANTS_BY_FLAGS = _top_ten_sql(
    f"SELECT merchant, count(*) AS fraud_count FROM {HISTORY_SILVER} WHERE fraud_flag GROUP BY ALL",
    "fraud_count",
)

MERCHANT_COMPLIANCE = (
    f"SELECT DISTINCT merchant, category, compliance_status FROM {HISTORY_SILVER}"
)

DETECTOR_EVALUATION = f"""
SELECT *, {percent("true_positives", "true_positives + false_positives")} AS precision_pct,
    {percent("true_positives", "true_positives + false_negatives")} AS recall_pct
FROM (
    SELECT {percent("count(*) FILTER (flagged)", "count(*)")} AS my_detection_flag_rate_pct,
        {_CONFUSION_MATRIX_COUNTS}
    FROM (SELECT is_fraud, fraud_flag AS flagged FROM {HISTORY_SILVER}))"""

SIGNAL_ABLATION = f"""
WITH trials AS (
    SELECT is_fraud,
        unnest(['none', 'high_amount_flag', 'high_velocity_flag', 'high_risk_merchant_flag',
            'blacklisted_merchant_flag']) AS left_out,
        risk_score_computed - unnest([0, 25 * high_amount_flag, 30 * high_velocity_flag,
            25 * high_risk_merchant_flag, 20 * blacklisted_merchant_flag]) >= 50 AS flagged
    FROM {HISTORY_SILVER}
)
SELECT *, {percent("true_positives", "true_positives + false_positives")} AS precision_pct,
    {percent("true_positives", "true_positives + false_negatives")} AS recall_pct,
    {percent("flagged_count", "total_transactions")} AS flag_rate_pct
FROM (
    SELECT left_out, count(*) AS total_transactions, count(*) FILTER (flagged) AS flagged_count,
        {_CONFUSION_MATRIX_COUNTS}
    FROM trials GROUP BY left_out)"""

THRESHOLD_COSTS = f"""
WITH trials AS (
    SELECT threshold::INTEGER AS threshold, is_fraud, amt,
        risk_score_computed >= threshold AS flagged
    FROM range(0, 110, 5) AS steps(threshold) LEFT JOIN {HISTORY_SILVER} ON is_fraud IN (0, 1)
), costs AS (
    SELECT threshold, {_CONFUSION_MATRIX_COUNTS},
        {total_amount("FILTER (NOT flagged AND is_fraud = 1 AND amt > 0)")} AS missed,
        missed + 5 * count(*) FILTER (flagged) AS cost
    FROM trials GROUP BY threshold
)
SELECT * EXCLUDE (missed, cost), missed::DOUBLE AS missed_amount, cost::DOUBLE AS total_cost,
    row_number() OVER (ORDER BY cost, threshold) = 1 AS is_best
FROM costs"""

DAILY_TREND = f"""
WITH {_STAR_SCHEMA_CTES}
SELECT *, 100 * sum(fraud_count) OVER week / sum(txn_count) OVER week AS fraud_rate_7d_pct
FROM (
    SELECT date, count(*) AS txn_count, {_FRAUD_COUNTS},
        {total_amount()} AS total_amount,
        {total_amount("FILTER (is_fraud = 1)")} AS fraud_amount
    FROM fact JOIN times USING (event_timestamp) WHERE date IS NOT NULL GROUP BY date)
WINDOW week AS (ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

RISK_HEATMAP = f"""
WITH {_STAR_SCHEMA_CTES}
SELECT merchant_category, day_of_week, hour_of_day, count(*) AS txn_count, {_FRAUD_COUNTS},
    avg(risk_score_computed) AS avg_risk_score
FROM fact JOIN times USING (event_timestamp) LEFT JOIN merchants USING (merchant_id)
WHERE hour_of_day IS NOT NULL GROUP BY ALL"""

STAR_SCHEMA_TOTALS = f"""
WITH {_STAR_SCHEMA_CTES}, holders AS (
    FROM customers QUALIFY row_number()
        OVER (PARTITION BY customer_id ORDER BY state NULLS LAST, age_group NULLS LAST) = 1
)
SELECT grouping(state, age_group, compliance_status)::INTEGER AS total_level, state, age_group,
    compliance_status, count(*) AS txn_count, count(DISTINCT customer_id) AS customer_count,
    {_FRAUD_COUNTS}, {total_amount()} AS total_amount
FROM fact LEFT JOIN holders USING (customer_id) LEFT JOIN merchants USING (merchant_id)
GROUP BY CUBE (state, age_group, compliance_status) HAVING count(*) > 0"""
