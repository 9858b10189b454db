"""SCD Type 2 history for merchants and customers, and transaction deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.personal import card_digest, digest_to_hex
from tillwatch.functions.rows import evaluate_once
from tillwatch.functions.times import event_time, parse_version_time
from tillwatch.operators.joins import semi_join
from tillwatch.operators.timelines import build_validity_periods
from tillwatch.schemas import TRANSACTION

TRACKED_MERCHANT_COLUMNS = ("risk_score", "is_blacklisted", "compliance_status")
TRACKED_CUSTOMER_COLUMNS = ("state", "city", "zip", "job")


def build_merchant_risk_history(updates: DataFrame) -> DataFrame:
    """Build validity periods for each merchant's risk score, blacklist flag and compliance status.

    Versions without a valid timestamp are ignored. On a timestamp tie, the greatest values are kept.
    """
    observations = (
        updates.withColumn("time", evaluate_once(parse_version_time()))
        .dropna(subset=["merchant", "time"])
        .groupBy("merchant", "time")
        .agg(F.max(F.struct(*TRACKED_MERCHANT_COLUMNS)).alias("state"))
    )
    periods = build_validity_periods(observations, "merchant")
    return periods.select("merchant", "version", "state.*", "valid_from", "valid_to")


def build_customer_history(transactions: DataFrame) -> DataFrame:
    """Build validity periods for each cardholder's address and job.

    Rows missing a tracked column, the card number or the event time are ignored.
    """
    observations = transactions.dropna(
        subset=["cc_num", *TRACKED_CUSTOMER_COLUMNS]
    ).select(
        card_digest().alias("card"),
        evaluate_once(event_time()).alias("time"),
        F.struct(*TRACKED_CUSTOMER_COLUMNS).alias("state"),
    )
    return build_validity_periods(observations.dropna(subset=["time"]), "card").select(
        digest_to_hex().alias("customer_id"),
        "version",
        "state.*",
        "valid_from",
        "valid_to",
        F.col("count").alias("txn_count"),
    )


def final_transactions(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each transaction id, with the `first_batch_id` it appeared in.

    Ties are broken by the greatest remaining values. The input may include earlier results, whose
    `first_batch_id` is honoured, so merging deliveries is order-independent and idempotent.
    """
    first_batch_col = (
        "first_batch_id" if "first_batch_id" in deliveries.columns else "batch_id"
    )
    value_cols = TRANSACTION.names[1:]
    return (
        deliveries.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.max(F.struct("batch_id", *value_cols)).alias("last"),
            F.min(first_batch_col).alias("first_batch_id"),
        )
        .select("transaction_id", "last.*", "first_batch_id")
        .select(*TRANSACTION.names, "batch_id", "first_batch_id")
    )


def deduplicate_deliveries(deliveries: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest delivery of each transaction id that is not already in `existing`.

    `existing` may be far larger than `deliveries`, so it is first filtered to the delivered ids.
    """
    key_cols = ["transaction_id"]
    order_cols = ["batch_id", "msg_offset"]
    value_cols = deliveries.drop(*key_cols, *order_cols).columns
    earliest = (
        deliveries.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.min(F.struct(*order_cols, *value_cols)).alias("first"))
        .select(*key_cols, "first.*")
    )
    duplicate_ids = semi_join(
        existing.select(*key_cols), deliveries, key_cols
    ).distinct()
    return earliest.join(duplicate_ids, key_cols, "left_anti")
