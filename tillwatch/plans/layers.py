"""Batch jobs that build and maintain the Bronze, Silver and Gold layers."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.batch import gold
from tillwatch.batch.bronze import FINAL_TRANSACTIONS, load_history, upsert_transactions
from tillwatch.batch.ledger import read_applied_loads, clear_applied_loads
from tillwatch.batch.silver import backfill_silver, rescore_silver
from tillwatch.operators import gold as models
from tillwatch.operators.ingest import decode_merchant_updates, decode_transactions
from tillwatch.plans import inputs, streams
from tillwatch.plans.inputs import JOB_RULES, ensure_gold_tables
from tillwatch.rules import Rules
from tillwatch.session import cached, run_concurrently
from tillwatch.sources import tables
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Table


def setup_layers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
) -> DataFrame:
    """Create the layers, backfill Bronze and Silver, and return per-table counts.

    Layer creation runs again before counting to show that it is idempotent.
    """
    dataset = Dataset(spark, data_dir)
    lake = Lake(spark, lake_dir)
    transactions = dataset.transactions()
    updates = dataset.merchant_updates()
    lake.create_layers()
    run_concurrently(
        spark,
        partial(load_history, lake, tables.BRONZE_TRANSACTIONS, transactions),
        partial(load_history, lake, tables.BRONZE_MERCHANT_UPDATES, updates),
        partial(backfill_silver, lake, transactions, updates, rules),
    )
    lake.create_layers()

    def summarize_table(table: Table) -> DataFrame:
        return spark.table(lake.sql_name(table.layer, table.name)).agg(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.lit(len(table.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(table.columns[0])).alias("null_key_count"),
        )

    return reduce(DataFrame.union, map(summarize_table, tables.INGEST_TABLES))


def build_silver(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
) -> DataFrame:
    """Backfill Silver: join merchant risk, mask PII, and add velocity, score and fraud flag."""
    return _backfill_lake(spark, data_dir, lake_dir, rules).read(
        tables.SILVER_TRANSACTIONS
    )


def rescore_after_feed(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
) -> DataFrame:
    """Rescore the Silver table with new merchant updates and return rows whose score changed."""
    dataset = Dataset(spark, data_dir)
    new_updates = decode_merchant_updates(dataset.merchant_topic().snapshot())
    updates = dataset.merchant_updates().unionByName(
        new_updates, allowMissingColumns=True
    )
    return rescore_silver(
        _backfill_lake(spark, data_dir, lake_dir, rules), updates, rules
    )


def merge_transactions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert transactions by ID, deduplicating redelivered messages and applying corrections."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(spark, lake_dir)
    upsert_transactions(lake, dataset.transactions())
    with cached(
        decode_transactions(dataset.transaction_topic().snapshot())
    ) as new_transactions:
        upsert_transactions(lake, new_transactions)
    return lake.read(FINAL_TRANSACTIONS)


def stg_transactions(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Return the staging view: all Silver rows, restricted to the columns allowed in Gold."""
    return models.stg_transactions(inputs.load_silver(spark, data_dir, rules))


def fact_transactions(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
) -> DataFrame:
    """Overwrite the Gold fact table of scored transactions."""
    return _overwrite_gold_table(
        lake_dir, tables.FACT_TRANSACTIONS, inputs.fact(spark, data_dir, rules)
    )


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
) -> DataFrame:
    """Overwrite the Gold customer dimension, keyed by hashed card number."""
    return _overwrite_gold_table(
        lake_dir, tables.DIM_CUSTOMERS, inputs.customers(spark, data_dir, rules)
    )


def dim_merchants(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the Gold merchant dimension using each merchant's latest transaction."""
    return _overwrite_gold_table(
        lake_dir, tables.DIM_MERCHANTS, inputs.merchants(spark, data_dir)
    )


def dim_time(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the Gold time dimension with one row per distinct timestamp string."""
    return _overwrite_gold_table(
        lake_dir, tables.DIM_TIME, inputs.times(spark, data_dir)
    )


def refresh_gold(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
) -> DataFrame:
    """Rebuild the staging view and star schema from Silver, run checks and return a summary."""
    lake = _backfill_lake(spark, data_dir, lake_dir, rules)
    gold.refresh_gold(lake)
    run_concurrently(
        spark, partial(gold.publish_gold, lake), partial(gold.store_checks, lake)
    )
    return gold.describe_models(lake)


def refresh_gold_incremental(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
) -> DataFrame:
    """Stream new messages into Silver, update Gold incrementally and return a change summary.

    An empty lake is first backfilled from historical data.
    """
    lake = Lake(spark, lake_dir)
    if not lake.loads(tables.SILVER_TRANSACTIONS):
        _backfill_lake(spark, data_dir, lake.root, rules)
    if not read_applied_loads(lake):
        gold.refresh_gold(lake)
    streams.stream_silver(spark, data_dir, lake.root, rules)
    return gold.update_gold_incrementally(lake)


def fraud_alert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, above: int = 0
) -> DataFrame:
    """Alert with the count and total amount of fraud-labelled facts if the count exceeds `above`."""
    lake = ensure_gold_tables(spark, data_dir, lake_dir, [tables.FACT_TRANSACTIONS])
    return gold.raise_alert(lake, above=above)


def _backfill_lake(
    spark: SparkSession, data_dir: str, lake_dir: str | None, rules: Rules
) -> Lake:
    dataset = Dataset(spark, data_dir)
    lake = Lake(spark, lake_dir)
    backfill_silver(lake, dataset.transactions(), dataset.merchant_updates(), rules)
    return lake


def _overwrite_gold_table(
    lake_dir: str | None, table: Table, df: DataFrame
) -> DataFrame:
    """Overwrite a Gold table with rows that are not derived from the lake's Silver table."""
    lake = Lake(df.sparkSession, lake_dir)
    clear_applied_loads(lake)
    lake.replace(table, df)
    return lake.read(table)
