"""DuckDB reference queries for the exact profiling jobs."""

from tillwatch.plans.inputs_sql import (
    TRANSACTION_HISTORY,
    MEAN_AMOUNT,
    TRANSACTION_COLUMNS,
)
from tillwatch.schemas import STRING, TRANSACTION


def _statistics_sql(column: str) -> str:
    value = f"{column}::DOUBLE"
    return f"""count({value}) AS value_count, avg({value}) AS mean, stddev_samp({value}) AS std,
        min({value}) AS min_value, quantile_cont({value}, 0.25) AS p25,
        quantile_cont({value}, 0.5) AS p50, quantile_cont({value}, 0.75) AS p75,
        max({value}) AS max_value"""


def _rankings_sql(measure: str, alias: str, *extra_dimensions: str) -> str:
    return " UNION ALL ".join(
        f"""(SELECT '{column}' AS dimension,
            (row_number() OVER (ORDER BY {measure} DESC NULLS LAST, {column}))::INTEGER AS place,
            {column} AS dim_value, {measure} AS {alias}
        FROM {TRANSACTION_HISTORY} WHERE {column} IS NOT NULL
        GROUP BY {column} HAVING count(*) >= {100 if column == "merchant" else 1}
        QUALIFY place <= {2 if column == "gender" else 10})"""
        for column in ("category", "state", "job", "gender", *extra_dimensions)
    )


COLUMN_PROFILE = f"WITH history AS {TRANSACTION_HISTORY} " + " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {ordinal} AS ordinal,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count({field.name}) AS non_null_count, count(*) - count({field.name}) AS null_count,
        count(DISTINCT {field.name}) AS distinct_count FROM history"""
    for ordinal, field in enumerate(TRANSACTION, start=1)
)

NUMERIC_STATISTICS = f"WITH history AS {TRANSACTION_HISTORY} " + " UNION ALL ".join(
    f"SELECT '{field.name}' AS column_name, {_statistics_sql(field.name)} FROM history"
    for field in TRANSACTION
    if field.dataType != STRING
)

AMOUNT_STATISTICS_BY_LABEL = f"""
SELECT is_fraud, {_statistics_sql("amt")} FROM {TRANSACTION_HISTORY} WHERE is_fraud IS NOT NULL GROUP BY is_fraud"""

CLASS_BALANCE = """
SELECT is_fraud, count(*) AS txn_count, count(*) / sum(count(*)) OVER () AS share
FROM card_transactions WHERE is_fraud IS NOT NULL GROUP BY is_fraud"""

TOP_VALUES = _rankings_sql("count(*)", "txn_count")
TOP_BY_FRAUD_SHARE = _rankings_sql("avg(is_fraud)", "fraud_share", "merchant")
TOP_BY_MEAN_AMOUNT = _rankings_sql(MEAN_AMOUNT, "mean_amount", "merchant")

FREQUENT_MERCHANT_TRANSACTIONS = f"""
SELECT {TRANSACTION_COLUMNS} FROM {TRANSACTION_HISTORY}
QUALIFY count(merchant) OVER (PARTITION BY merchant) >= 100"""

FIRST_TRANSACTIONS = f"""
SELECT (row_number() OVER (ORDER BY batch_id, event_timestamp, {TRANSACTION_COLUMNS}))::INTEGER
    AS place, {TRANSACTION_COLUMNS}
FROM {TRANSACTION_HISTORY} QUALIFY place <= 5"""
