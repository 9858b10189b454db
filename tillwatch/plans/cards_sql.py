"""DuckDB reference queries for the card and cardholder jobs."""

from tillwatch.plans.inputs_sql import (
    AGE_GROUP,
    EVENT_TIME,
    TRANSACTION_HISTORY,
    TIMED_EVENTS,
    mask_columns,
    percent,
    total_amount,
)

CUSTOMER_PERIODS = f"""
WITH sightings AS (
    SELECT cc_num, {EVENT_TIME} AS event_time, state, city, zip, job, count(*) AS copies
    FROM card_transactions
    WHERE event_time IS NOT NULL AND cc_num || state || city || zip || job IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, row_number() OVER in_time AS place,
        [state, city, zip, job] IS DISTINCT FROM lag([state, city, zip, job]) OVER in_time AS moved
    FROM sightings
    WINDOW in_time AS (PARTITION BY cc_num ORDER BY event_time, state, city, zip, job)
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY cc_num ORDER BY place) AS step FROM marked
)
SELECT sha256(cc_num) AS customer_id, step::INTEGER AS version, state, city, zip, job,
    min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY cc_num ORDER BY step) AS valid_to,
    sum(copies)::BIGINT AS txn_count
FROM numbered GROUP BY cc_num, step, state, city, zip, job"""

ROLLING_VELOCITY = f"""
SELECT transaction_id, cc_num_hash, event_time,
    count(*) OVER last_hour AS txn_count_1h,
    {total_amount("OVER last_hour")} AS amount_1h,
    count(*) OVER last_day AS txn_count_24h,
    {total_amount("OVER last_day")} AS amount_24h,
    (txn_count_1h >= 3)::INTEGER AS high_velocity_flag
FROM {TIMED_EVENTS}
WINDOW last_hour AS (PARTITION BY cc_num ORDER BY event_time RANGE INTERVAL 3599 SECONDS PRECEDING),
    last_day AS (PARTITION BY cc_num ORDER BY event_time RANGE INTERVAL 86399 SECONDS PRECEDING)"""

_HAVERSINE_KM = """2 * 6371 * asin(sqrt(least(1, sin(radians(merch_lat - lat) / 2) ^ 2
    + cos(radians(lat)) * cos(radians(merch_lat)) * sin(radians(merch_long - long) / 2) ^ 2)))"""
_HAS_VALID_COORDINATES = "abs(merch_lat) <= 90 AND abs(merch_long) <= 180"

DISTANCES_FROM_HOME = f"""
SELECT transaction_id, sha256(cc_num) AS cc_num_hash, merchant,
    CASE WHEN abs(lat) <= 90 AND abs(long) <= 180 AND {_HAS_VALID_COORDINATES} THEN {_HAVERSINE_KM} END
        AS distance_km,
    coalesce(distance_km > 100, false)::INTEGER AS far_from_home_flag
FROM {TRANSACTION_HISTORY}"""

IMPOSSIBLE_TRAVEL = f"""
WITH hops AS (
    SELECT * EXCLUDE (lat, long), lag(event_time) OVER trip AS previous_time,
        lag(merch_lat) OVER trip AS lat, lag(merch_long) OVER trip AS long
    FROM {TIMED_EVENTS} WHERE {_HAS_VALID_COORDINATES}
    WINDOW trip AS (PARTITION BY cc_num ORDER BY event_time, merch_lat, merch_long, transaction_id)
)
SELECT transaction_id, cc_num_hash, previous_time, event_time, {_HAVERSINE_KM} AS distance_km,
    distance_km * 3600 / date_diff('second', previous_time, event_time) AS speed_kmh
FROM hops
WHERE distance_km > 100 AND speed_kmh > 900"""

COMMON_POINTS_OF_PURCHASE = f"""
WITH events AS (
    SELECT *, min(event_time) FILTER (is_fraud = 1) OVER (PARTITION BY cc_num) AS onset
    FROM (SELECT *, {EVENT_TIME} AS event_time FROM card_transactions)
    WHERE cc_num IS NOT NULL AND event_time IS NOT NULL
), visits AS (
    SELECT merchant, count(DISTINCT cc_num) AS cards, count(DISTINCT cc_num)
        FILTER (event_time < onset AND event_time >= onset - INTERVAL 7 DAYS) AS victim_cards
    FROM events WHERE merchant IS NOT NULL AND is_fraud IS DISTINCT FROM 1 GROUP BY merchant
)
SELECT *, {percent("victim_cards", "cards")} AS victim_pct FROM visits WHERE victim_cards >= 3"""

CARD_GROUPS = """
WITH RECURSIVE holders AS (
    SELECT *, sha256(cc_num) AS card FROM card_transactions WHERE cc_num IS NOT NULL
), claims AS (
    SELECT card, [customer_first_name, customer_last_name, dob] AS link FROM holders
    WHERE customer_first_name <> '' AND customer_last_name <> '' AND dob <> ''
    UNION SELECT card, [street, zip] FROM holders WHERE street <> '' AND zip <> ''
), reached(card, other) AS (
    SELECT card, card FROM holders
    UNION
    SELECT reached.card, theirs.card FROM reached
    JOIN claims AS ours ON ours.card = reached.other JOIN claims AS theirs USING (link)
), members AS (
    SELECT card, min(other) AS group_id,
        card IN (SELECT card FROM holders WHERE is_fraud = 1) AS hit
    FROM reached GROUP BY card
)
SELECT card AS customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_cards,
    count(*) FILTER (hit) OVER (PARTITION BY group_id) AS group_fraud_cards
FROM members"""

_PROPAGATION_STEPS = "".join(f""", merchants_{step} AS (
        SELECT merchant, count(*) AS neighbours, avg(risk) AS risk
        FROM edges JOIN cards_{step - 1} USING (cc_num) GROUP BY merchant
    ), cards_{step} AS (
        SELECT cc_num, count(*) AS neighbours,
            0.15 * max(seeds.risk) + 0.85 * avg(near.risk) AS risk
        FROM edges JOIN merchants_{step} AS near USING (merchant)
        JOIN cards_0 AS seeds USING (cc_num) GROUP BY cc_num
    )""" for step in range(1, 11))

PROPAGATED_RISK = f"""
WITH edges AS MATERIALIZED (
    SELECT cc_num, merchant, max(if(is_fraud = 1, 1, 0)) AS hit FROM card_transactions
    WHERE cc_num IS NOT NULL AND merchant IS NOT NULL GROUP BY ALL
), cards_0 AS MATERIALIZED (
    SELECT cc_num, max(hit)::DOUBLE AS risk FROM edges GROUP BY cc_num
){_PROPAGATION_STEPS}
SELECT 'card' AS node_type, sha256(cc_num) AS node_id, neighbours, risk FROM cards_10
UNION ALL SELECT 'merchant', merchant, neighbours, risk FROM merchants_10"""

MASKED_EXPORT = f"""
SELECT transaction_id, event_timestamp, sha256('demo-salt' || cc_num) AS cc_num_hash, merchant,
    category, amt, {mask_columns("customer_first_name", "customer_last_name")}, gender,
    {mask_columns("street", "city", "state", "zip")}, job, {mask_columns("dob")}, merch_lat, merch_long,
    is_fraud, {AGE_GROUP} AS age_group
FROM {TRANSACTION_HISTORY}"""

ANONYMITY_GROUP_SIZES = f"""
SELECT group_size, count(DISTINCT (gender, zip, age_group)) AS group_count,
    count(DISTINCT cc_num) AS card_count, count(*) AS txn_count
FROM (
    SELECT *, count(DISTINCT cc_num) OVER (PARTITION BY gender, zip, age_group) AS group_size
    FROM (SELECT *, {AGE_GROUP} AS age_group FROM card_transactions WHERE cc_num IS NOT NULL))
GROUP BY group_size"""
