"""Jobs that process the merchant risk feed."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import history, merchants
from tillwatch.operators.silver import score_at_event_time
from tillwatch.plans.inputs import JOB_RULES
from tillwatch.rules import Rules
from tillwatch.sources.dataset import Dataset


def latest_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest risk record for each merchant."""
    return merchants.latest_merchants(Dataset(spark, data_dir).merchant_updates())


def high_risk_merchants(
    spark: SparkSession, data_dir: str, above: int = 70
) -> DataFrame:
    """Return all merchant record versions with a risk score greater than `above`."""
    return merchants.high_risk_merchants(
        Dataset(spark, data_dir).merchant_updates(), above
    )


def blacklisted_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all merchant record versions marked as blacklisted."""
    return merchants.blacklisted_merchants(Dataset(spark, data_dir).merchant_updates())


def distinct_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct merchant names in the transactions, which the feed must cover."""
    return merchants.distinct_merchants(Dataset(spark, data_dir).transactions())


def merchants_missing_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants with no risk record, along with near-matching names in the feed."""
    dataset = Dataset(spark, data_dir)
    return merchants.find_merchants_missing_from_feed(
        dataset.transactions(), dataset.merchant_updates()
    )


def merchant_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history for auditing merchant risk and blacklist status over time."""
    return history.build_merchant_risk_history(
        Dataset(spark, data_dir).merchant_updates()
    )


def point_in_time_scoring(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Score each transaction using the merchant record as of its event time.

    Rows are marked when scoring with the latest merchant record gives a different fraud flag.
    """
    dataset = Dataset(spark, data_dir)
    return score_at_event_time(
        dataset.transactions(), dataset.merchant_updates(), rules
    )
