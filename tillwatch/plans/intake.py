"""Jobs that ingest raw files and historical data into topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.operators.sampling import sample_rows
from tillwatch.plans import inputs
from tillwatch.schemas import TRANSACTION
from tillwatch.sources.dataset import StreamedDataset
from tillwatch.sources.files import read_written_csv, write_csv
from tillwatch.sources.lake import Lake
from tillwatch.sources.topics import MERCHANT_TOPIC, TRANSACTION_TOPIC
from tillwatch.streaming.intake import (
    PUBLISHED_RECORD_SCHEMA,
    QUARANTINE,
    stream_merchant_validation,
    stream_history,
)
from tillwatch.streaming.runner import await_streams


def prepare_transaction_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Clean the raw exports and write them as CSV in the canonical schema, partitioned by split."""
    path = Lake(spark, lake_dir).path("exports", "cleaned")
    write_csv(
        inputs.exports(spark, data_dir).drop("file_path"),
        path,
        ["split"],
        mode="overwrite",
    )
    return read_written_csv(spark, path, TRANSACTION).select(*TRANSACTION.names)


def sample_for_replay(
    spark: SparkSession, data_dir: str, n: int = 20_000, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of exactly `n` transactions to replay as events."""
    return sample_rows(inputs.load_bronze(spark, data_dir), n, seed)


def publish_transaction_events(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish historical transactions to the transaction topic as JSON keyed by card number."""
    lake = Lake(spark, lake_dir)
    topic = lake.topic(TRANSACTION_TOPIC)
    await_streams(
        stream_history(StreamedDataset(spark, data_dir).transactions(), lake, topic)
    )
    transaction_id = F.get_json_object("msg_value", "$.transaction_id").alias(
        "transaction_id"
    )
    return topic.snapshot().select("msg_key", transaction_id, "msg_value")


def merchant_feed_gate(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Strictly validate new merchant files and return all records published so far."""
    messages = (
        _validate_new_files(spark, data_dir, lake_dir).topic(MERCHANT_TOPIC).snapshot()
    )
    return messages.select(
        F.inline(F.array(F.from_json("msg_value", PUBLISHED_RECORD_SCHEMA)))
    )


def merchant_feed_quarantine(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Strictly validate new merchant files and return all quarantined records with reasons."""
    return (
        _validate_new_files(spark, data_dir, lake_dir).read(QUARANTINE).drop("content")
    )


def _validate_new_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> Lake:
    lake = Lake(spark, lake_dir)
    files = StreamedDataset(spark, data_dir).merchant_files()
    await_streams(stream_merchant_validation(files, lake, lake.topic(MERCHANT_TOPIC)))
    return lake
