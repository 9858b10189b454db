"""Merchant risk feed operators: latest records, high-risk lists, blacklists and feed coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import total_amount
from tillwatch.functions.text import normalize_name
from tillwatch.functions.times import DAY, ceil_second, parse_version_time
from tillwatch.operators.joins import as_of_join, join_lookup, semi_join
from tillwatch.schemas import MERCHANT_RISK


def merchant_version() -> Column:
    """Return a feed record as a sortable struct, where later versions compare greater.

    Records are ordered by `last_updated` as a string; the other fields break ties, nulls first.
    """
    tie_breakers = [name for name in MERCHANT_RISK.names if name != "last_updated"]
    return F.struct("last_updated", *tie_breakers)


def latest_merchants(updates: DataFrame) -> DataFrame:
    """Return the latest record for each non-null merchant, with all fields from one version."""
    return (
        updates.filter(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(F.max(merchant_version()).alias("version"))
        .select("merchant", *(f"version.{name}" for name in MERCHANT_RISK.names))
    )


def filter_relevant_updates(transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Filter the feed to merchants in `transactions`, so a micro-batch avoids shuffling it all."""
    return semi_join(updates, transactions, ["merchant"])


def enrich(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the risk columns from `merchants` (one row per merchant). Unmatched rows get nulls."""
    return join_lookup(transactions, merchants, ["merchant"])


def high_risk_merchants(updates: DataFrame, above: int = 70) -> DataFrame:
    """Return every version whose risk score is strictly greater than `above`."""
    return updates.filter(F.col("risk_score") > above).select("merchant", "risk_score")


def blacklisted_merchants(updates: DataFrame) -> DataFrame:
    """Return every blacklisted version, even if a later version clears the flag."""
    return updates.filter("is_blacklisted").select("merchant", "is_blacklisted")


def classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each record in `after` as `inserted`, `updated` or `unchanged` relative to `before`."""
    previous_versions = before.select("merchant", merchant_version().alias("earlier"))
    change_type = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") != merchant_version(), "updated")
        .otherwise("unchanged")
    )
    return join_lookup(after, previous_versions, ["merchant"]).select(
        *after.columns, change_type.alias("change_type")
    )


def get_blacklist_events(updates: DataFrame) -> DataFrame:
    """Return the feed's distinct blacklist events as `merchant` and `blacklisted_at`."""
    events = updates.filter("is_blacklisted")
    return (
        events.select("merchant", parse_version_time().alias("blacklisted_at"))
        .dropna()
        .distinct()
    )


def find_sales_before_blacklisting(
    sales: DataFrame, blacklist_events: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Return the `sales` whose merchant was blacklisted up to `lookback_seconds` afterwards.

    `blacklisted_at` is the first blacklist event after `event_time`. This forward lookup is an
    as-of join on negated timestamps, which avoids joining a high-volume merchant's sales to all of
    its blacklist events.
    """
    negated_df = blacklist_events.select(
        "merchant",
        (1 - ceil_second(F.col("blacklisted_at"))).alias("position"),
        (-F.unix_micros("blacklisted_at")).alias("negated_micros"),
    )
    window_end = F.timestamp_seconds(F.unix_seconds("event_time") + lookback_seconds)
    blacklisted_at = F.timestamp_micros(-F.col("negated_micros")).alias(
        "blacklisted_at"
    )
    return (
        sales.withColumn("position", -F.unix_seconds("event_time"))
        .transform(
            as_of_join,
            negated_df,
            "merchant",
            "position",
            "negated_micros",
            block_size=DAY,
        )
        .select(*sales.columns, blacklisted_at)
        .filter(F.col("blacklisted_at") <= window_end)
    )


def distinct_merchants(transactions: DataFrame) -> DataFrame:
    """Return the distinct merchant names that the feed must cover."""
    return transactions.select("merchant").distinct()


def find_merchants_missing_from_feed(
    transactions: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the merchants that have no risk record, with their transaction count and total amount.

    `near_match` is a feed name that differs only in case, leading or trailing spaces, or Unicode
    normalization form.
    """
    feed_names = distinct_merchants(updates).dropna()
    volumes = (
        transactions.dropna(subset=["merchant"])
        .groupBy("merchant")
        .agg(F.count("*").alias("txn_count"), total_amount().alias("total_amount"))
    )
    unmatched_df = join_lookup(volumes, feed_names, ["merchant"], "left_anti")
    join_key = normalize_name("merchant").alias("folded")
    near_matches = (
        feed_names.select("merchant", join_key)
        .groupBy("folded")
        .agg(F.min("merchant").alias("near_match"))
    )
    return join_lookup(
        unmatched_df.select("*", join_key), near_matches, ["folded"]
    ).drop("folded")
