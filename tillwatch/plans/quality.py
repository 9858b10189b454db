"""Jobs that run data quality checks and report failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.batch.gold import store_checks
from tillwatch.operators import profiling, quality
from tillwatch.operators.ingest import decode_transactions
from tillwatch.operators.privacy import hash_card
from tillwatch.plans import inputs
from tillwatch.sources import tables
from tillwatch.sources.dataset import Dataset


def run_gold_checks(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build any missing Gold tables, run the ten data quality checks and save the results."""
    return store_checks(
        inputs.ensure_gold_tables(spark, data_dir, lake_dir, tables.GOLD_TABLES)
    )


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a null customer or merchant key, once per null key."""
    fact = inputs.load_unscored_facts(
        spark, data_dir, F.isnull("cc_num") | F.isnull("merchant")
    )
    failures = quality.check_not_null(fact, "customer_id", "merchant_id")
    return failures.select("column_name", "transaction_id", "event_timestamp", "amt")


def check_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the customer dimension."""
    return quality.check_unique(inputs.customers(spark, data_dir), "customer_id")


def check_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with a negative amount."""
    failures = quality.check_non_negative(
        inputs.load_unscored_facts(spark, data_dir, F.col("amt") < 0)
    )
    return failures.select(
        "transaction_id", "event_timestamp", "customer_id", "merchant_id", "amt"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in new facts that are missing from dimensions built on historical data."""
    dataset = Dataset(spark, data_dir)
    decoded = decode_transactions(dataset.transaction_topic().snapshot())
    new_transactions = hash_card(decoded.dropna(subset=["transaction_id"]))
    history = dataset.transactions()

    def find_orphaned_keys(
        foreign_key: str, join_key: str, parent: DataFrame
    ) -> DataFrame:
        orphaned_keys = quality.check_relationships(
            new_transactions, join_key, parent, join_key
        )
        return orphaned_keys.select(F.lit(foreign_key).alias("column_name"), "*")

    cards = hash_card(history.select("cc_num").distinct())
    orphaned_customer_keys = find_orphaned_keys("customer_id", "cc_num_hash", cards)
    return orphaned_customer_keys.union(
        find_orphaned_keys("merchant_id", "merchant", history)
    )


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs in Bronze."""
    return profiling.duplicate_keys(inputs.load_bronze(spark, data_dir))


def bronze_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, non-null transaction IDs, fraud-labelled rows and exact duplicates in Bronze."""
    return profiling.transaction_totals(inputs.load_bronze(spark, data_dir))
