"""Streaming jobs that process new records in the dataset and return their output tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.batch.bronze import load_history
from tillwatch.operators.merchants import classify_changes, latest_merchants
from tillwatch.plans.inputs import JOB_RULES
from tillwatch.rules import Rules
from tillwatch.sources.dataset import Dataset, StreamedDataset
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import (
    BRONZE_MERCHANT_UPDATES,
    BRONZE_TRANSACTIONS,
    SILVER_TRANSACTIONS,
    Table,
)
from tillwatch.sources.topics import TRANSACTION_TOPIC
from tillwatch.streaming import ingestion, merchant_feed, monitors
from tillwatch.streaming.replay import replay_messages
from tillwatch.streaming.runner import await_streams


def stream_bronze_transactions(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Decode the transaction topic and append every event, unmasked, to Bronze."""
    lake = Lake(spark, lake_dir)
    messages = Dataset(spark, data_dir).transaction_topic().read_events()
    await_streams(ingestion.stream_bronze_transactions(messages, lake))
    return _read_with_arrival_columns(lake, BRONZE_TRANSACTIONS)


def stream_bronze_merchants(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Decode the merchant topic and append every version of every record to Bronze."""
    lake = Lake(spark, lake_dir)
    messages = Dataset(spark, data_dir).merchant_topic().read_events()
    await_streams(ingestion.stream_bronze_merchants(messages, lake))
    return _read_with_arrival_columns(lake, BRONZE_MERCHANT_UPDATES)


def stream_silver(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
) -> DataFrame:
    """Ingest pending merchant updates, then enrich, mask and score transactions into Silver."""
    dataset, lake = _init_lake_with_feed_history(spark, data_dir, lake_dir)
    await_streams(
        ingestion.stream_bronze_merchants(dataset.merchant_topic().read_events(), lake)
    )
    await_streams(
        ingestion.stream_silver(dataset.transaction_topic().read_events(), lake, rules)
    )
    return _read_with_arrival_columns(lake, SILVER_TRANSACTIONS)


def run_streams_with_restart(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
    restarts: int = 1,
) -> DataFrame:
    """Run the three ingestion streams with restarts and return their output row counts.

    Transactions are replayed in chunks, and the streams are stopped after each chunk.
    """
    dataset, lake = _init_lake_with_feed_history(spark, data_dir, lake_dir)
    replay_topic = lake.topic(TRANSACTION_TOPIC)
    for _ in replay_messages(
        dataset.transaction_topic().snapshot(), replay_topic, restarts + 1
    ):
        ingestion.run_streams(lake, replay_topic, dataset.merchant_topic(), rules)
    return ingestion.count_streamed_rows(lake)


def run_streams_live(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
    every: str | None = None,
) -> DataFrame:
    """Run the three ingestion streams concurrently and return row counts per batch.

    Micro-batch boundaries depend on arrival timing, so a transaction may be scored just before or
    just after a merchant update is ingested. If the trigger interval `every` is set, the streams
    run until one fails. Otherwise they stop after processing all available data.
    """
    dataset, lake = _init_lake_with_feed_history(spark, data_dir, lake_dir)
    topics = dataset.transaction_topic(), dataset.merchant_topic()
    with ingestion.running_streams(
        lake, *topics, rules, every or "0 seconds"
    ) as queries:
        if every:
            await_streams(*queries)
        else:
            for query in queries:
                query.processAllAvailable()
    return ingestion.read_batch_metrics(lake)


def stream_merchant_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record per merchant and classify each change relative to history."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(spark, lake_dir)
    history = dataset.merchant_updates()
    merchant_feed.upsert_merchants(lake, history)
    await_streams(
        merchant_feed.stream_merchant_upsert(
            dataset.merchant_topic().read_events(), lake
        )
    )
    return classify_changes(
        latest_merchants(history), lake.read(merchant_feed.CURRENT_MERCHANTS)
    )


def stream_scores_live_feed(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
) -> DataFrame:
    """Score each transaction message using the merchant records as of its arrival batch."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(spark, lake_dir)
    streams = (
        dataset.transaction_topic().read_events(),
        dataset.merchant_topic().read_events(),
    )
    await_streams(
        merchant_feed.stream_live_scores(
            *streams, dataset.merchant_updates(), lake, rules
        )
    )
    return lake.read(merchant_feed.LIVE_SCORES)


def stream_blacklist_lookback(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find transactions made in the 24 hours before their merchant was blacklisted."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(spark, lake_dir)
    streams = (
        dataset.transaction_topic().read_events(),
        dataset.merchant_topic().read_events(),
    )
    await_streams(merchant_feed.stream_blacklist_lookback(*streams, lake))
    return lake.read(merchant_feed.RECALLS)


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate transactions against earlier topic messages and the transaction history."""
    dataset = Dataset(spark, data_dir)
    lake = Lake(spark, lake_dir)
    messages = dataset.transaction_topic().read_events()
    await_streams(
        monitors.stream_deduplicated_transactions(
            messages, dataset.transactions(), lake
        )
    )
    return lake.read(monitors.FIRST_DELIVERIES)


def stream_velocity_windows(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
) -> DataFrame:
    """Find cards with three or more transactions in a one-hour sliding event-time window."""
    lake = Lake(spark, lake_dir)
    transactions = StreamedDataset(spark, data_dir).transactions()
    await_streams(monitors.stream_velocity_windows(transactions, lake, rules))
    return lake.read(monitors.VELOCITY_WINDOWS)


def stream_card_bursts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, min_rows: int = 3
) -> DataFrame:
    """Sessionize each card's transactions into bursts with a maximum gap of 15 minutes."""
    lake = Lake(spark, lake_dir)
    transactions = StreamedDataset(spark, data_dir).transactions()
    await_streams(monitors.stream_card_bursts(transactions, lake))
    return monitors.read_card_bursts(lake, min_rows)


def stream_alert_windows(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
) -> DataFrame:
    """Emit an alert for each 15-minute tumbling window that contains flagged transactions."""
    lake = Lake(spark, lake_dir)
    transactions = StreamedDataset(spark, data_dir).transactions()
    updates = Dataset(spark, data_dir).merchant_updates()
    await_streams(monitors.stream_alert_windows(transactions, updates, lake, rules))
    return monitors.read_alert_windows(lake)


def stream_spend_spikes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Find purchases above 8x the card's prior mean, given at least five prior purchases."""
    lake = Lake(spark, lake_dir)
    transactions = StreamedDataset(spark, data_dir).transactions()
    await_streams(monitors.stream_spend_spikes(transactions, lake))
    return lake.read(monitors.SPEND_SPIKES)


def approx_heavy_merchants(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    share: float = 0.002,
) -> DataFrame:
    """Track heavy-hitter merchants with at least `share` of the stream, using fixed-size state."""
    lake = Lake(spark, lake_dir)
    transactions = StreamedDataset(spark, data_dir).transactions()
    await_streams(monitors.stream_heavy_merchants(transactions, lake, share))
    return lake.read(monitors.HEAVY_MERCHANTS)


def _init_lake_with_feed_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None
) -> tuple[Dataset, Lake]:
    dataset = Dataset(spark, data_dir)
    lake = Lake(spark, lake_dir)
    load_history(lake, BRONZE_MERCHANT_UPDATES, dataset.merchant_updates())
    return dataset, lake


def _read_with_arrival_columns(lake: Lake, table: Table) -> DataFrame:
    return lake.read_stored(table).select(*table.bookkeeping.names, *table.columns)
