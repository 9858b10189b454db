"""Jobs for profiling and exploratory analysis of transactions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators import breakdowns, profiling, sketches
from tillwatch.operators.joins import filter_min_support
from tillwatch.plans import inputs
from tillwatch.schemas import TRANSACTION
from tillwatch.session import cached, run_concurrently
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.lake import Lake

EXPLORATORY_REPORTS = {
    "profile": profiling.profile_metrics,
    "class_balance": profiling.class_balance,
    "amount_by_label": profiling.describe_by,
    "top_values": breakdowns.top_values,
    "top_by_fraud_share": breakdowns.top_by_fraud_share,
    "top_by_mean_amount": breakdowns.top_by_mean_amount,
}


def profile_transaction_files(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    split: str = "train",
) -> DataFrame:
    """Save all exploratory reports for one split of the CSV exports and return the profile.

    Holdout files are never parsed, which prevents data leakage into the rules.
    """
    lake = Lake(spark, lake_dir)
    split_exports = inputs.exports(spark, data_dir).filter(
        F.col("file_path").startswith(f"{split}/")
    )
    with cached(split_exports.select(*TRANSACTION.names)) as transactions:

        def save_report(name: str) -> DataFrame:
            return lake.save("reports", name, EXPLORATORY_REPORTS[name](transactions))

        profile, *_ = run_concurrently(
            spark, *(partial(save_report, name) for name in EXPLORATORY_REPORTS)
        )
    return profile


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction column's data type and its null, non-null and distinct counts."""
    return profiling.profile_columns(inputs.load_bronze(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    return profiling.describe_numeric(inputs.load_bronze(spark, data_dir))


def describe_amount_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amount statistics for fraudulent and legitimate transactions."""
    return profiling.describe_by(inputs.load_bronze(spark, data_dir), "is_fraud", "amt")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution of the fraud label."""
    return profiling.class_balance(inputs.load_bronze(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent categories, states, jobs and genders."""
    return breakdowns.top_values(inputs.load_bronze(spark, data_dir))


def top_by_fraud_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top categories, states, jobs, genders and high-volume merchants by fraud rate."""
    return breakdowns.top_by_fraud_share(inputs.load_bronze(spark, data_dir))


def top_by_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top categories, states, jobs, genders and high-volume merchants by mean amount."""
    return breakdowns.top_by_mean_amount(inputs.load_bronze(spark, data_dir))


def frequent_merchant_transactions(
    spark: SparkSession, data_dir: str, min_rows: int = 100
) -> DataFrame:
    """Filter transactions to merchants with at least `min_rows` rows, for reliable statistics."""
    return filter_min_support(inputs.load_bronze(spark, data_dir), "merchant", min_rows)


def preview_transactions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first `n` transactions in ingestion order, independent of file layout."""
    sort_columns = ["batch_id", "event_timestamp", "transaction_id"]
    return profiling.preview(
        Dataset(spark, data_dir).transactions(), sort_columns, n
    ).drop("batch_id")


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count without shuffling its values."""
    return sketches.approx_column_distincts(inputs.load_bronze(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per category and label, to help choose amount thresholds."""
    return sketches.approx_amount_quantiles(inputs.load_bronze(spark, data_dir))


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct card counts per category."""
    return sketches.approx_active_cards(inputs.load_bronze(spark, data_dir))
