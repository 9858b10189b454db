"""End-to-end pipeline from raw file ingestion to alerting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.batch import gold
from tillwatch.plans.inputs import JOB_RULES
from tillwatch.rules import Rules
from tillwatch.sources import tables
from tillwatch.sources.dataset import StreamedDataset
from tillwatch.sources.lake import Lake
from tillwatch.sources.topics import MERCHANT_TOPIC, TRANSACTION_TOPIC
from tillwatch.streaming.ingestion import run_streams
from tillwatch.streaming.intake import (
    QUARANTINE,
    stream_exports,
    stream_merchant_validation,
)
from tillwatch.streaming.runner import await_streams


def files_to_alert(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
) -> DataFrame:
    """Process new raw files through topics, Bronze, Silver, Gold and alerting; count each layer.

    Every stage resumes from its saved progress, so the job can be rerun after an interruption or
    to pick up new files.
    """
    dataset = StreamedDataset(spark, data_dir)
    lake = Lake(spark, lake_dir)
    transaction_topic = lake.topic(TRANSACTION_TOPIC)
    merchant_topic = lake.topic(MERCHANT_TOPIC)
    await_streams(
        stream_exports(dataset.export_files(), lake, transaction_topic),
        stream_merchant_validation(dataset.merchant_files(), lake, merchant_topic),
    )
    run_streams(lake, transaction_topic, merchant_topic, rules)
    run_id = gold.run_hourly(lake)
    return _reconcile_layer_counts(lake, run_id)


def _reconcile_layer_counts(lake: Lake, run_id: str) -> DataFrame:
    silver = lake.read(tables.SILVER_TRANSACTIONS)
    rows_by_metric = {
        "bronze_rows": lake.read(tables.BRONZE_TRANSACTIONS),
        "merchant_records": lake.read(tables.BRONZE_MERCHANT_UPDATES),
        "quarantined": lake.read(QUARANTINE),
        "silver_rows": silver,
        "flagged_rows": silver.filter("fraud_flag"),
        "fact_rows": lake.read(tables.FACT_TRANSACTIONS),
        "customer_rows": lake.read(tables.DIM_CUSTOMERS),
        "merchant_rows": lake.read(tables.DIM_MERCHANTS),
        "time_rows": lake.read(tables.DIM_TIME),
        "failed_checks": lake.read(gold.CHECK_RESULTS, [run_id]).filter("should_error"),
    }
    counts = [
        rows.agg(F.count("*")).scalar().alias(name)
        for name, rows in rows_by_metric.items()
    ]
    return lake.read(gold.EXPOSURES, [run_id]).select(*counts, *gold.EXPOSURES.columns)
