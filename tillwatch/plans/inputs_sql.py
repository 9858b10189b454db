"""Shared DuckDB subqueries and expressions for the `*_sql` modules."""

from tillwatch.schemas import DOUBLE, INT, SILVER, TRANSACTION

TRANSACTION_COLUMNS = ", ".join(TRANSACTION.names)
SILVER_COLUMNS = ", ".join(SILVER.names)
RISK_COLUMNS = (
    "risk_score, is_blacklisted, last_flagged_date, compliance_status, last_updated"
)
LATEST_RECORD_ORDER = """last_updated DESC NULLS LAST, risk_score DESC NULLS LAST,
    is_blacklisted DESC NULLS LAST, last_flagged_date DESC NULLS LAST,
    compliance_status DESC NULLS LAST"""

# Split each amount into a two-place decimal, which sums exactly, and a floating-point remainder.
AMOUNT_DECIMAL = "if(abs(amt) < 1e15, amt, 0)::DECIMAL(26, 2)"
AMOUNT_REMAINDER = f"(amt - {AMOUNT_DECIMAL}::DOUBLE)"

EVENT_TIME = r"""CASE WHEN regexp_full_match(event_timestamp,
        '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND event_timestamp >= '0001'
    THEN TRY_CAST(event_timestamp AS TIMESTAMP) END"""
VERSION_TIME = r"""CASE WHEN regexp_full_match(last_updated,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?') AND last_updated >= '0001'
    THEN TRY_CAST(last_updated AS TIMESTAMP) END"""
_AGE = r"""trunc((DATE '2024-02-01' - CASE WHEN regexp_full_match(dob, '\d{4}-\d\d-\d\d')
    THEN TRY_CAST(dob AS DATE) END) / 365.25)"""
AGE_GROUP = f"""CASE WHEN {_AGE} < 26 THEN '18-25' WHEN {_AGE} < 36 THEN '26-35'
    WHEN {_AGE} < 51 THEN '36-50' WHEN {_AGE} < 66 THEN '51-65' ELSE '65+' END"""


def mask_columns(*columns: str) -> str:
    """Build a `REPLACE` list that masks every non-empty line in the given columns."""
    line_pattern = r"[^\n\r\x{85}\x{2028}\x{2029}]+"
    return ", ".join(
        f"regexp_replace({c}, '{line_pattern}', '***MASKED***', 'g') AS {c}"
        for c in columns
    )


def percent(numerator: str, denominator: str) -> str:
    """Build a percentage expression, rounded half up to 2 decimals using integer arithmetic."""
    return f"((20000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0)) / 100e0"


def total_amount(clause: str = "", of_nothing: str = "0") -> str:
    """Build an expression summing `amt` as a double, with an optional `FILTER` or `OVER` clause.

    The result defaults to `of_nothing` when there are no non-null amounts.
    """
    return f"coalesce((sum({AMOUNT_DECIMAL}) {clause})::DOUBLE + sum({AMOUNT_REMAINDER}) {clause}, {of_nothing})"


def json_int(document: str, field: str) -> str:
    """Build an expression extracting a JSON field if it is a 32-bit integer, otherwise NULL."""
    return f"""CASE WHEN json_type({document}, '$.{field}') IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST({document} ->> '$.{field}' AS INTEGER) END"""


def latest_records(merchant_updates: str) -> str:
    """Build a subquery selecting the latest record for each merchant."""
    return f"""(SELECT merchant, {RISK_COLUMNS} FROM {merchant_updates} WHERE merchant IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY {LATEST_RECORD_ORDER}) = 1)"""


def score_rows(enriched: str) -> str:
    """Build a subquery adding velocity, signals, score and fraud flag to risk-enriched rows."""
    return f"""(SELECT *,
        coalesce(amt > 200, false)::INTEGER AS high_amount_flag,
        (txn_count_in_batch >= 3)::INTEGER AS high_velocity_flag,
        coalesce(risk_score >= 70, false)::INTEGER AS high_risk_merchant_flag,
        coalesce(is_blacklisted, false)::INTEGER AS blacklisted_merchant_flag,
        25 * high_amount_flag + 30 * high_velocity_flag + 25 * high_risk_merchant_flag
            + 20 * blacklisted_merchant_flag AS risk_score_computed,
        risk_score_computed >= 50 AS fraud_flag
    FROM (SELECT *, (count(transaction_id) OVER (PARTITION BY cc_num, batch_id))::INTEGER
        AS txn_count_in_batch FROM {enriched}))"""


def silver_rows(transactions: str, merchant_updates: str) -> str:
    """Build the Silver subquery for `transactions`, retaining ingestion metadata and `cc_num`."""
    masked_columns = mask_columns(
        "customer_first_name", "customer_last_name", "street", "dob"
    )
    return score_rows(
        f"""(
        SELECT * REPLACE ({masked_columns}), sha256(cc_num) AS cc_num_hash, {AGE_GROUP} AS age_group
        FROM {transactions} LEFT JOIN {latest_records(merchant_updates)} USING (merchant))"""
    )


def fact_rows(silver: str) -> str:
    """Build the fact table subquery from `silver`."""
    return f"""(SELECT transaction_id, event_timestamp, cc_num_hash AS customer_id,
        merchant AS merchant_id, amt, is_fraud, fraud_flag, risk_score_computed, high_amount_flag,
        high_velocity_flag, high_risk_merchant_flag, blacklisted_merchant_flag
    FROM {silver} WHERE transaction_id IS NOT NULL)"""


def customer_rows(silver: str) -> str:
    """Build the customer dimension subquery from `silver`."""
    return f"""(SELECT DISTINCT cc_num_hash AS customer_id, customer_first_name,
        customer_last_name, gender, state, city, zip, job, age_group
    FROM {silver} WHERE cc_num_hash IS NOT NULL)"""


def merchant_rows(silver: str) -> str:
    """Build the merchant dimension subquery from `silver`."""
    return f"""(SELECT merchant AS merchant_id, category AS merchant_category, risk_score,
        is_blacklisted, compliance_status
    FROM {silver} WHERE merchant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY event_timestamp DESC NULLS LAST,
        transaction_id DESC NULLS LAST, category DESC NULLS LAST, risk_score DESC NULLS LAST,
        is_blacklisted DESC NULLS LAST, compliance_status DESC NULLS LAST) = 1)"""


def time_rows(silver: str) -> str:
    """Build the time dimension subquery from `silver`."""
    return f"""(SELECT event_timestamp, moment::DATE AS date, hour(moment)::INTEGER AS hour_of_day,
        dayofweek(moment)::INTEGER AS day_of_week,
        coalesce(dayofweek(moment) IN (0, 6), false) AS is_weekend,
        if(hour(moment) BETWEEN 6 AND 21, 'Day', 'Night') AS time_period
    FROM (SELECT DISTINCT event_timestamp, {EVENT_TIME} AS moment FROM {silver})
    WHERE event_timestamp IS NOT NULL)"""


def _nullify_non_finite(relation: str) -> str:
    double_columns = [field.name for field in TRANSACTION if field.dataType == DOUBLE]
    replacements = ", ".join(
        f"if(isfinite({name}), {name}, NULL) AS {name}" for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {relation})"


def _message_field(name: str) -> str:
    if TRANSACTION[name].dataType == INT:
        return f"{json_int('doc', name)} AS {name}"
    if TRANSACTION[name].dataType == DOUBLE:
        return f"""CASE WHEN json_type(doc, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.{name}' AS DOUBLE) END AS {name}"""
    return f"doc ->> '$.{name}' AS {name}"


MEAN_AMOUNT = (
    f"(avg({AMOUNT_DECIMAL}) FILTER (amt IS NOT NULL) + avg({AMOUNT_REMAINDER}))"
)

TRANSACTION_HISTORY = _nullify_non_finite("card_transactions")
HISTORY_SILVER = silver_rows(TRANSACTION_HISTORY, "merchant_updates")

DECODED_TRANSACTIONS = _nullify_non_finite(f"""(
    SELECT msg_offset, batch_id, {", ".join(map(_message_field, TRANSACTION.names))}
    FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc FROM txn_messages))""")

DECODED_MERCHANTS = f"""(
    SELECT msg_offset, (place - 1)::INTEGER AS record_index, batch_id,
        element ->> '$.merchant' AS merchant, {json_int("element", "risk_score")} AS risk_score,
        CASE WHEN json_type(element, '$.is_blacklisted') = 'BOOLEAN'
            THEN (element ->> '$.is_blacklisted') = 'true' END AS is_blacklisted,
        element ->> '$.last_flagged_date' AS last_flagged_date,
        element ->> '$.compliance_status' AS compliance_status,
        element ->> '$.last_updated' AS last_updated
    FROM (
        SELECT *, unnest(elements) AS element, generate_subscripts(elements, 1) AS place
        FROM (SELECT *, TRY_CAST(msg_value AS JSON) AS doc,
            if(json_array_length(doc) > 0, json_extract(doc, '$[*]'), [doc]) AS elements
            FROM merchant_messages)))"""

ALL_MERCHANT_UPDATES = (
    f"(FROM merchant_updates UNION ALL BY NAME FROM {DECODED_MERCHANTS})"
)
STREAMED_SILVER = silver_rows(DECODED_TRANSACTIONS, ALL_MERCHANT_UPDATES)

TIMED_EVENTS = f"""(
    SELECT *, {EVENT_TIME} AS event_time, sha256(cc_num) AS cc_num_hash FROM {TRANSACTION_HISTORY}
    WHERE event_time IS NOT NULL AND cc_num IS NOT NULL AND transaction_id IS NOT NULL)"""
