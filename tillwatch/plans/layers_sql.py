"""DuckDB reference queries for the Bronze, Silver and Gold layer jobs."""

from tillwatch.plans.inputs_sql import (
    DECODED_TRANSACTIONS,
    TRANSACTION_HISTORY,
    HISTORY_SILVER,
    SILVER_COLUMNS,
    STREAMED_SILVER,
    TRANSACTION_COLUMNS,
    ALL_MERCHANT_UPDATES,
    customer_rows,
    fact_rows,
    latest_records,
    merchant_rows,
    time_rows,
    total_amount,
)
from tillwatch.schemas import TRANSACTION

# Gold table name -> (query builder, column count, key column).
_GOLD_TABLE_SPECS = {
    "fact_transactions": (fact_rows, 12, "transaction_id"),
    "dim_customers": (customer_rows, 9, "customer_id"),
    "dim_merchants": (merchant_rows, 5, "merchant_id"),
    "dim_time": (time_rows, 6, "event_timestamp"),
}

LAYER_CONTENTS = """
SELECT 'bronze' AS layer, 'transactions' AS table_name, 21 AS column_count, count(*) AS row_count,
    count(*) - count(transaction_id) AS null_key_count FROM card_transactions
UNION ALL
SELECT 'bronze', 'merchant_updates', 6, count(*), count(*) - count(merchant) FROM merchant_updates
UNION ALL
SELECT 'silver', 'transactions_enriched', 34, count(*), count(*) - count(transaction_id)
FROM card_transactions"""

SILVER_TRANSACTIONS = f"SELECT {SILVER_COLUMNS} FROM {HISTORY_SILVER}"

STAGED_TRANSACTIONS = f"""
SELECT * EXCLUDE (street, lat, long, city_pop, dob, merch_lat, merch_long, last_flagged_date,
    last_updated, txn_count_in_batch)
FROM ({SILVER_TRANSACTIONS})"""

SCORE_CHANGES = f"""
SELECT transaction_id, batch_id, merchant, risk_score_computed AS old_score,
    25 * high_amount_flag + 30 * high_velocity_flag + if(newer.risk_score >= 70, 25, 0)
        + if(newer.is_blacklisted, 20, 0) AS new_score,
    fraud_flag AS old_flag, new_score >= 50 AS new_flag
FROM {HISTORY_SILVER} LEFT JOIN {latest_records(ALL_MERCHANT_UPDATES)} AS newer USING (merchant)
WHERE new_score <> old_score"""

FINAL_TRANSACTIONS = f"""
SELECT {TRANSACTION_COLUMNS}, batch_id,
    min(batch_id) OVER (PARTITION BY transaction_id) AS first_batch_id
FROM (FROM {TRANSACTION_HISTORY} UNION ALL BY NAME FROM {DECODED_TRANSACTIONS})
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id DESC,
    {", ".join(f"{name} DESC NULLS LAST" for name in TRANSACTION.names)}) = 1"""

FACT_TRANSACTIONS = f"SELECT * FROM {fact_rows(HISTORY_SILVER)}"
DIM_CUSTOMERS = f"SELECT * FROM {customer_rows(HISTORY_SILVER)}"
DIM_MERCHANTS = f"SELECT * FROM {merchant_rows(HISTORY_SILVER)}"
DIM_TIME = f"SELECT * FROM {time_rows(TRANSACTION_HISTORY)}"

MODEL_SIZES = f"""
WITH silver AS {HISTORY_SILVER}
SELECT 'stg_transactions' AS model, 'view' AS materialized, 24 AS column_count,
    count(*) AS row_count, count(DISTINCT transaction_id) AS key_count FROM silver
""" + "".join(
    f"""UNION ALL
    SELECT '{name}', 'table', {column_count}, count(*), count(DISTINCT {key}) FROM {build_query("silver")}"""
    for name, (build_query, column_count, key) in _GOLD_TABLE_SPECS.items()
)

GOLD_CHANGES = f"""
WITH old_silver AS {HISTORY_SILVER},
    new_silver AS (FROM old_silver UNION ALL BY NAME FROM {STREAMED_SILVER})
""" + " UNION ALL ".join(
    f"""(WITH earlier AS {build_query("old_silver")}, later AS {build_query("new_silver")}
    SELECT '{name}' AS table_name, (SELECT count(*) FROM earlier) AS rows_before,
        (SELECT count(*) FROM (FROM later EXCEPT ALL FROM earlier)) AS rows_added,
        (SELECT count(*) FROM (FROM earlier EXCEPT ALL FROM later)) AS rows_removed,
        (SELECT count(*) FROM later) AS rows_after)"""
    for name, (build_query, _, _) in _GOLD_TABLE_SPECS.items()
)

FRAUD_ALERT = f"""
SELECT count(*) AS high_risk_count, {total_amount()} AS total_exposure_amount
FROM {TRANSACTION_HISTORY} WHERE transaction_id IS NOT NULL AND is_fraud = 1 HAVING count(*) > 0"""
