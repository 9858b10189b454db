"""DuckDB SQL reference queries for the final output of the streaming jobs."""

from tillwatch.plans.inputs_sql import (
    AMOUNT_DECIMAL,
    DECODED_MERCHANTS,
    DECODED_TRANSACTIONS,
    EVENT_TIME,
    TRANSACTION_HISTORY,
    HISTORY_SILVER,
    AMOUNT_REMAINDER,
    LATEST_RECORD_ORDER,
    SILVER_COLUMNS,
    STREAMED_SILVER,
    TIMED_EVENTS,
    VERSION_TIME,
    ALL_MERCHANT_UPDATES,
    latest_records,
    score_rows,
    total_amount,
)

BRONZE_TRANSACTIONS = f"SELECT * FROM {DECODED_TRANSACTIONS}"
BRONZE_MERCHANT_UPDATES = f"SELECT * FROM {DECODED_MERCHANTS}"
SILVER_TRANSACTIONS = (
    f"SELECT msg_offset, batch_id, {SILVER_COLUMNS} FROM {STREAMED_SILVER}"
)

ROWS_PER_BATCH = f"""
SELECT 'silver_transactions' AS table_name, batch_id, count(*) AS rows_written,
    count(*) FILTER (fraud_flag) AS rows_flagged FROM {STREAMED_SILVER} GROUP BY batch_id
UNION ALL
SELECT 'bronze_transactions', batch_id, count(*), NULL FROM txn_messages GROUP BY batch_id
UNION ALL
SELECT 'bronze_merchant_updates', batch_id, count(*), NULL FROM {DECODED_MERCHANTS}
GROUP BY batch_id"""

CURRENT_MERCHANTS = f"""
SELECT later.*, CASE WHEN earlier.merchant IS NULL THEN 'inserted'
    WHEN later IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS change_type
FROM {latest_records(ALL_MERCHANT_UPDATES)} AS later
LEFT JOIN {latest_records("merchant_updates")} AS earlier ON later.merchant = earlier.merchant"""

_ENRICHED_AT_ARRIVAL = f"""(
    SELECT sale.*, risk_score, is_blacklisted, last_updated
    FROM {DECODED_TRANSACTIONS} AS sale LEFT JOIN {ALL_MERCHANT_UPDATES} AS feed
        ON sale.merchant = feed.merchant AND coalesce(feed.batch_id <= sale.batch_id, true)
    QUALIFY row_number() OVER (PARTITION BY sale.msg_offset ORDER BY {LATEST_RECORD_ORDER}) = 1)"""

SCORES_AT_ARRIVAL = f"""
SELECT msg_offset, batch_id, transaction_id, merchant, risk_score, is_blacklisted, last_updated,
    txn_count_in_batch, risk_score_computed, fraud_flag
FROM {score_rows(_ENRICHED_AT_ARRIVAL)}"""

SALES_BEFORE_BLACKLISTING = f"""
SELECT msg_offset, transaction_id, merchant, event_time, amt, min(notice_time) AS blacklisted_at
FROM (SELECT *, {EVENT_TIME} AS event_time FROM {DECODED_TRANSACTIONS})
JOIN (SELECT merchant, {VERSION_TIME} AS notice_time FROM {DECODED_MERCHANTS} WHERE is_blacklisted)
    USING (merchant)
WHERE notice_time > event_time AND notice_time <= event_time + INTERVAL 24 HOURS
GROUP BY ALL"""

DEDUPLICATED_DELIVERIES = f"""
SELECT transaction_id, msg_offset, batch_id, event_timestamp, merchant, amt, is_fraud
FROM {DECODED_TRANSACTIONS} ANTI JOIN card_transactions USING (transaction_id)
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY batch_id, msg_offset) = 1"""

VELOCITY_WINDOWS = f"""
SELECT cc_num_hash, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS txn_count, {total_amount()} AS total_amount
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(unnest([0, 15, 30, 45]))
    AS window_start FROM {TIMED_EVENTS})
GROUP BY cc_num_hash, window_start HAVING count(*) >= 3"""

CARD_BURSTS = f"""
WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY cc_num ORDER BY event_time) AS gap
    FROM {TIMED_EVENTS}
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 15 MINUTES)
        OVER (PARTITION BY cc_num ORDER BY event_time) AS burst
    FROM gaps
)
SELECT cc_num_hash, min(event_time) AS first_time, max(event_time) AS last_time,
    count(*) AS txn_count, {total_amount()} AS total_amount
FROM numbered GROUP BY cc_num_hash, burst HAVING count(*) >= 3"""

ALERT_WINDOWS = f"""
SELECT window_start, window_start + INTERVAL 15 MINUTES AS window_end, count(*) AS high_risk_count,
    {total_amount()} AS total_exposure_amount
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTES, {EVENT_TIME}) AS window_start
    FROM {HISTORY_SILVER})
WHERE fraud_flag AND transaction_id IS NOT NULL AND window_start IS NOT NULL
GROUP BY window_start"""

SPEND_SPIKES = f"""
SELECT transaction_id, sha256(cc_num) AS cc_num_hash, batch_id, amt, prior_count,
    (cents::DOUBLE + left_over) / prior_count AS prior_mean
FROM (
    SELECT *, count(*) OVER earlier AS prior_count, sum({AMOUNT_DECIMAL}) OVER earlier AS cents,
        sum({AMOUNT_REMAINDER}) OVER earlier AS left_over
    FROM {TRANSACTION_HISTORY} WHERE cc_num IS NOT NULL AND transaction_id IS NOT NULL AND amt > 0
    WINDOW earlier AS (PARTITION BY cc_num ORDER BY batch_id
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
WHERE prior_count >= 5
    AND ({AMOUNT_DECIMAL} * prior_count - 8 * cents)::DOUBLE > 8 * left_over - {AMOUNT_REMAINDER} * prior_count"""
