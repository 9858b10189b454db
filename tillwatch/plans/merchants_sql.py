"""DuckDB reference queries for the merchant risk feed jobs."""

from tillwatch.plans.inputs_sql import (
    EVENT_TIME,
    TRANSACTION_HISTORY,
    HISTORY_SILVER,
    LATEST_RECORD_ORDER,
    VERSION_TIME,
    latest_records,
    score_rows,
    total_amount,
)

LATEST_MERCHANTS = f"SELECT * FROM {latest_records('merchant_updates')}"
HIGH_RISK_VERSIONS = (
    "SELECT merchant, risk_score FROM merchant_updates WHERE risk_score > 70"
)
BLACKLISTED_VERSIONS = (
    "SELECT merchant, is_blacklisted FROM merchant_updates WHERE is_blacklisted"
)
DISTINCT_MERCHANTS = "SELECT DISTINCT merchant FROM card_transactions"

MERCHANTS_MISSING_FROM_FEED = f"""
SELECT *, (
    SELECT min(feed.merchant) FROM merchant_updates AS feed
    WHERE nfc_normalize(lower(trim(feed.merchant, ' ')))
        = nfc_normalize(lower(trim(missing.merchant, ' ')))) AS near_match
FROM (
    SELECT merchant, count(*) AS txn_count, {total_amount()} AS total_amount
    FROM {TRANSACTION_HISTORY} ANTI JOIN merchant_updates USING (merchant)
    WHERE merchant IS NOT NULL GROUP BY merchant) AS missing"""

RISK_PERIODS = f"""
WITH dated AS (
    SELECT merchant, risk_score, is_blacklisted, compliance_status, {VERSION_TIME} AS valid_from
    FROM merchant_updates WHERE merchant IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY merchant, valid_from ORDER BY
        risk_score DESC NULLS LAST, is_blacklisted DESC NULLS LAST,
        compliance_status DESC NULLS LAST) = 1
), starts AS (
    FROM dated QUALIFY (risk_score, is_blacklisted, compliance_status) IS DISTINCT FROM
        lag((risk_score, is_blacklisted, compliance_status))
            OVER (PARTITION BY merchant ORDER BY valid_from)
)
SELECT merchant, (row_number() OVER in_time)::INTEGER AS version, * EXCLUDE (merchant),
    lead(valid_from) OVER in_time AS valid_to
FROM starts WINDOW in_time AS (PARTITION BY merchant ORDER BY valid_from)"""

_POINT_IN_TIME_JOIN = f"""(
    SELECT sale.*, last_updated, risk_score, is_blacklisted
    FROM (
        SELECT transaction_id, event_timestamp, merchant, cc_num, batch_id, amt,
            fraud_flag AS current_flag, {EVENT_TIME} AS event_time FROM {HISTORY_SILVER}) AS sale
    ASOF LEFT JOIN (
        SELECT *, {VERSION_TIME} AS valid_from FROM merchant_updates WHERE valid_from IS NOT NULL
        QUALIFY row_number()
            OVER (PARTITION BY merchant, valid_from ORDER BY {LATEST_RECORD_ORDER}) = 1) AS feed
    ON sale.merchant = feed.merchant AND event_time >= valid_from)"""

SCORES_AT_EVENT_TIME = f"""
SELECT transaction_id, event_timestamp, merchant, last_updated, risk_score, is_blacklisted,
    risk_score_computed, fraud_flag, fraud_flag <> current_flag AS flag_changed
FROM {score_rows(_POINT_IN_TIME_JOIN)}"""
