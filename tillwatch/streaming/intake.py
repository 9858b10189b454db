"""Streams that publish incoming files to topics: validated merchant records and transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.ingest import (
    canonicalize,
    encode_events,
    split_valid,
    validate_records,
)
from tillwatch.schemas import INT, MERCHANT_UPDATE, RAW_EXPORT, STRING, make_schema
from tillwatch.session import cached
from tillwatch.sizing import spread
from tillwatch.sources.files import read_archived_csv
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Table
from tillwatch.sources.topics import Topic
from tillwatch.streaming.runner import MicroBatch, start_stream

_LINEAGE_SCHEMA = make_schema(file_path=STRING, record_index=INT)

# Published merchant records include lineage fields. Consumers ignore unknown fields.
PUBLISHED_RECORD_SCHEMA = make_schema(_LINEAGE_SCHEMA, MERCHANT_UPDATE)
QUARANTINE = Table(
    "ops",
    "merchant_quarantine",
    make_schema(_LINEAGE_SCHEMA, reason=STRING, bad_field=STRING, content=STRING),
)


def stream_merchant_validation(
    files: DataFrame, lake: Lake, topic: Topic, every: str | None = None
) -> StreamingQuery:
    """Publish valid records from the merchant `files` without a key, and quarantine the rest."""

    def process_batch(batch: MicroBatch) -> None:
        with cached(validate_records(batch.rows)) as validated:
            valid, rejected = split_valid(validated)
            batch.append(QUARANTINE, rejected)
            messages = encode_events(valid, PUBLISHED_RECORD_SCHEMA.names, key=None)
            topic.publish_events(messages, batch.segment)

    return start_stream(lake, "feed_gate", files, process_batch, every)


def stream_exports(
    files: DataFrame, lake: Lake, topic: Topic, every: str | None = None
) -> StreamingQuery:
    """Clean the CSV export `files` and publish their records keyed by card.

    Each file is one arrival batch, whose `batch_id` is a 64-bit hash of its path.
    """

    def process_batch(batch: MicroBatch) -> None:
        records = canonicalize(read_archived_csv(batch.rows, RAW_EXPORT))
        messages = encode_events(records).withColumn(
            "batch_id", F.xxhash64("file_path")
        )
        topic.publish_events(messages, batch.segment)

    return start_stream(lake, "exports", files, process_batch, every)


def stream_history(
    transactions: DataFrame, lake: Lake, topic: Topic, every: str | None = None
) -> StreamingQuery:
    """Publish a stream of stored `transactions` keyed by card, preserving their arrival batches."""

    def process_batch(batch: MicroBatch) -> None:
        topic.publish_events(encode_events(spread(batch.rows)), batch.segment)

    return start_stream(lake, "history", transactions, process_batch, every)
