"""DuckDB reference queries for the data quality jobs."""

from tillwatch.plans.inputs_sql import (
    DECODED_TRANSACTIONS,
    TRANSACTION_HISTORY,
    HISTORY_SILVER,
    TRANSACTION_COLUMNS,
    customer_rows,
    fact_rows,
    merchant_rows,
    time_rows,
)

NULL_KEYS = """
SELECT column_name, transaction_id, event_timestamp, if(isfinite(amt), amt, NULL) AS amt
FROM (SELECT 'customer_id' AS column_name, * FROM card_transactions WHERE cc_num IS NULL
    UNION ALL SELECT 'merchant_id', * FROM card_transactions WHERE merchant IS NULL)
WHERE transaction_id IS NOT NULL"""

DUPLICATE_CUSTOMERS = f"""
SELECT customer_id AS unique_field, count(*) AS n_records FROM {customer_rows(HISTORY_SILVER)}
GROUP BY ALL HAVING n_records > 1"""

NEGATIVE_AMOUNTS = f"""
SELECT transaction_id, event_timestamp, customer_id, merchant_id, amt
FROM {fact_rows(HISTORY_SILVER)} WHERE amt < 0"""

ORPHANED_KEYS = f"""
WITH arrived AS (FROM {DECODED_TRANSACTIONS} WHERE transaction_id IS NOT NULL)
SELECT 'customer_id' AS column_name, sha256(cc_num) AS missing_key, count(*) AS fact_rows
FROM arrived ANTI JOIN card_transactions USING (cc_num) WHERE cc_num IS NOT NULL GROUP BY cc_num
UNION ALL
SELECT 'merchant_id', merchant, count(*)
FROM arrived ANTI JOIN card_transactions USING (merchant) WHERE merchant IS NOT NULL
GROUP BY merchant"""

GOLD_CHECK_RESULTS = f"""
WITH silver AS {HISTORY_SILVER}, fact AS {fact_rows("silver")},
    customers AS {customer_rows("silver")}, merchants AS {merchant_rows("silver")},
    times AS {time_rows("silver")}
SELECT *, failures <> 0 AS should_warn, failures <> 0 AS should_error FROM (
    SELECT 'not_null' AS check_type, 'dim_customers' AS table_name, 'customer_id' AS column_name,
        count(*) AS failures FROM customers WHERE customer_id IS NULL
    UNION ALL SELECT 'not_null', 'dim_merchants', 'merchant_id', count(*)
        FROM merchants WHERE merchant_id IS NULL
    UNION ALL SELECT 'not_null', 'dim_time', 'event_timestamp', count(*)
        FROM times WHERE event_timestamp IS NULL
    UNION ALL SELECT 'not_null', 'fact_transactions', 'transaction_id', count(*)
        FROM fact WHERE transaction_id IS NULL
    UNION ALL SELECT 'not_null', 'fact_transactions', 'customer_id', count(*)
        FROM fact WHERE customer_id IS NULL
    UNION ALL SELECT 'not_null', 'fact_transactions', 'merchant_id', count(*)
        FROM fact WHERE merchant_id IS NULL
    UNION ALL SELECT 'unique', 'dim_customers', 'customer_id', count(*)
        FROM (SELECT customer_id FROM customers GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'relationships', 'fact_transactions', 'customer_id', count(customer_id)
        FROM fact ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'relationships', 'fact_transactions', 'merchant_id', count(merchant_id)
        FROM fact ANTI JOIN merchants USING (merchant_id)
    UNION ALL SELECT 'non_negative', 'fact_transactions', 'amt', count(*)
        FROM fact WHERE amt < 0)"""

DUPLICATE_TRANSACTION_IDS = """
SELECT transaction_id, count(*) AS duplicate_count FROM card_transactions
GROUP BY ALL HAVING duplicate_count > 1"""

BRONZE_TOTALS = f"""
SELECT count(*) AS row_count, count(transaction_id) AS total_transactions,
    count(*) FILTER (is_fraud = 1) AS total_fraud,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT {TRANSACTION_COLUMNS} FROM {TRANSACTION_HISTORY}))
        AS duplicate_rows
FROM card_transactions"""
