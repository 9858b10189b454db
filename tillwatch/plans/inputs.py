"""Shared job inputs: Bronze, Silver and Gold models derived from a dataset's history.

Each dimension is built from only the Silver columns it needs, and from as few rows as possible,
so only jobs that read a score incur the cost of scoring.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillwatch.batch.ledger import read_applied_loads
from tillwatch.operators import gold
from tillwatch.operators.ingest import canonicalize, extract_export_split
from tillwatch.operators.merchants import enrich, latest_merchants
from tillwatch.operators.privacy import add_age_group, hash_card, mask_pii
from tillwatch.operators.silver import build_silver_bulk, score_transactions_bulk
from tillwatch.rules import Rules
from tillwatch.schemas import RAW_EXPORT
from tillwatch.session import run_concurrently
from tillwatch.sizing import measured
from tillwatch.sources import tables
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.files import read_archived_csv
from tillwatch.sources.lake import Lake

# Ages are computed as of a fixed date, so reruns produce the same age groups.
JOB_RULES = Rules(age_as_of=date(2024, 2, 1))


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction history without the `batch_id` column."""
    return Dataset(spark, data_dir).transactions().drop("batch_id")


def load_current_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest record per merchant, measuring the table's size for join planning."""
    return measured(latest_merchants(Dataset(spark, data_dir).merchant_updates()))


def load_silver(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Load the transaction history as Silver rows."""
    dataset = Dataset(spark, data_dir)
    return build_silver_bulk(dataset.transactions(), dataset.merchant_updates(), rules)


def load_scored_transactions(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Load transactions with signals, score and flag, omitting the velocity and risk inputs."""
    dataset = Dataset(spark, data_dir)
    return score_transactions_bulk(
        dataset.transactions(), dataset.merchant_updates(), rules
    )


def fact(spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES) -> DataFrame:
    """Build the transaction fact table."""
    return gold.fact_transactions(load_scored_transactions(spark, data_dir, rules))


def load_unscored_facts(
    spark: SparkSession, data_dir: str, predicate: Column
) -> DataFrame:
    """Load unscored fact rows for the stored transactions that match `predicate`."""
    return gold.select_keyed_gold_rows(
        hash_card(Dataset(spark, data_dir).transactions(predicate)), "transaction_id"
    )


def customers(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Build the customer dimension, deduplicating first to hash and mask each cardholder once."""
    name_cols = ["customer_first_name", "customer_last_name"]
    customer_cols = [
        "cc_num",
        *name_cols,
        "gender",
        "state",
        "city",
        "zip",
        "job",
        "dob",
    ]
    cardholders = load_bronze(spark, data_dir).select(*customer_cols).distinct()
    return gold.dim_customers(
        hash_card(mask_pii(add_age_group(cardholders, rules.age_as_of), name_cols))
    )


def merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension, joining only each merchant's latest transaction to the feed."""
    dataset = Dataset(spark, data_dir)
    sales = dataset.transactions().select(
        "merchant", "event_timestamp", "transaction_id", "category"
    )
    latest_sales = gold.get_latest_candidates(
        sales.dropna(subset=["merchant"]), key="merchant"
    )
    return gold.build_merchant_candidates(
        enrich(latest_sales, latest_merchants(dataset.merchant_updates()))
    )


def times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension."""
    return gold.dim_time(load_bronze(spark, data_dir))


def ensure_gold_tables(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None,
    required: Sequence[tables.Table],
) -> Lake:
    """Build any missing `required` Gold tables from the dataset's history and return the lake.

    Nothing is built if the ledger already records applied loads.
    """
    lake = Lake(spark, lake_dir)
    builders = {
        tables.FACT_TRANSACTIONS.name: fact,
        tables.DIM_CUSTOMERS.name: customers,
        tables.DIM_MERCHANTS.name: merchants,
        tables.DIM_TIME.name: times,
    }

    def build_table(table: tables.Table) -> None:
        lake.replace(table, builders[table.name](spark, data_dir))

    missing = [table for table in required if not lake.loads(table)]
    if missing and not read_applied_loads(lake):
        run_concurrently(spark, *(partial(build_table, table) for table in missing))
    return lake


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean all CSV exports, including each record's `file_path` and `split`."""
    raw = read_archived_csv(Dataset(spark, data_dir).export_files(), RAW_EXPORT)
    return canonicalize(raw).withColumn("split", extract_export_split())
