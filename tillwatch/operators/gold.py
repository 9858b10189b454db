"""The Gold star schema: a staging projection of Silver, one fact table and three dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rows import evaluate_once
from tillwatch.functions.times import (
    day_of_week,
    day_or_night,
    parse_event_time_ntz,
    is_weekend,
)
from tillwatch.schemas import DIM_CUSTOMER, DIM_MERCHANT, FACT_TRANSACTION, SILVER

# Silver columns that no Gold model may read.
SILVER_ONLY_COLUMNS = (
    "street",
    "lat",
    "long",
    "city_pop",
    "dob",
    "merch_lat",
    "merch_long",
    "last_flagged_date",
    "last_updated",
    "txn_count_in_batch",
)
STAGING_COLUMNS = tuple(
    name for name in SILVER.names if name not in SILVER_ONLY_COLUMNS
)

_GOLD_COLUMN_RENAMES = {
    "cc_num_hash": "customer_id",
    "merchant": "merchant_id",
    "category": "merchant_category",
}


def stg_transactions(silver: DataFrame) -> DataFrame:
    """Select the Silver columns used to build Gold, keeping all rows."""
    return silver.select(*STAGING_COLUMNS)


def fact_transactions(staged: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the fact table from staged rows with a non-null transaction id.

    Duplicate ids and null foreign keys are retained. Columns in `keep` are passed through.
    """
    return select_keyed_gold_rows(staged, "transaction_id").select(
        *FACT_TRANSACTION.names, *keep
    )


def dim_customers(staged: DataFrame) -> DataFrame:
    """Return each cardholder's distinct attribute sets. An address or job change adds a row."""
    return (
        select_keyed_gold_rows(staged, "customer_id")
        .select(*DIM_CUSTOMER.names)
        .distinct()
    )


def dim_merchants(staged: DataFrame) -> DataFrame:
    """Return one row per merchant, with the attributes from its latest transaction."""
    return get_latest_candidates(build_merchant_candidates(staged)).select(
        *DIM_MERCHANT.names
    )


def build_merchant_candidates(staged: DataFrame) -> DataFrame:
    """Return candidate merchant dimension rows with their source transaction's timestamp and id."""
    merchant_rows = select_keyed_gold_rows(staged, "merchant_id")
    return merchant_rows.select(
        *DIM_MERCHANT.names, "event_timestamp", "transaction_id"
    )


def get_latest_candidates(candidates: DataFrame, key: str = "merchant_id") -> DataFrame:
    """Return the latest row per `key` by timestamp string, then id, then the remaining columns."""
    order_cols = ["event_timestamp", "transaction_id"]
    sort_key = F.struct(*order_cols, *candidates.drop(key, *order_cols).columns)
    return (
        candidates.groupBy(key)
        .agg(F.max(sort_key).alias("latest"))
        .select(key, "latest.*")
    )


def dim_time(staged: DataFrame) -> DataFrame:
    """Return one row per distinct non-null timestamp string, including unparseable ones."""
    return add_time_attributes(staged.select("event_timestamp").dropna().distinct())


def add_time_attributes(df: DataFrame) -> DataFrame:
    """Add the time dimension columns, derived solely from `event_timestamp`."""
    timestamp = F.col("clock")
    attributes = {
        "date": timestamp.cast("date"),
        "hour_of_day": F.hour(timestamp),
        "day_of_week": day_of_week(timestamp),
        "is_weekend": is_weekend(timestamp),
        "time_period": day_or_night(timestamp),
    }
    parsed = df.withColumn("clock", evaluate_once(parse_event_time_ntz()))
    return parsed.withColumns(attributes).drop("clock")


def select_keyed_gold_rows(staged: DataFrame, key: str) -> DataFrame:
    """Rename columns to their Gold names and drop rows with a null `key`."""
    return staged.withColumnsRenamed(_GOLD_COLUMN_RENAMES).filter(
        F.col(key).isNotNull()
    )
