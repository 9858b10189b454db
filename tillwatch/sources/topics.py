"""Message topics backed by Kafka or a folder. Both produce rows with the `schemas.MESSAGE` schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.schemas import MESSAGE
from tillwatch.session import unique_name
from tillwatch.sizing import MESSAGES_PER_TRIGGER
from tillwatch.sources.files import create_file_stream_reader
from tillwatch.sources.folders import Folder

TRANSACTION_TOPIC = "transactions"
MERCHANT_TOPIC = "merchant_updates"

KAFKA_SCHEME = "kafka://"
KAFKA_PARTITION_BITS = 16

_NEXT_OFFSET_MARKER = "_next_offset_"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, to which publishers append named segments.

    Segments are immutable and published atomically. Each contains an empty marker file whose name
    records the next offset, so publishers do not have to scan the topic.
    """

    spark: SparkSession
    path: str

    def create(self) -> "FolderTopic":
        """Create the topic if it does not exist, so that readers can start before publishers."""
        Folder(self.spark, self.path).create()
        return self

    def read_events(self) -> DataFrame:
        """Stream the topic from the earliest message."""
        return create_file_stream_reader(self.spark).schema(MESSAGE).parquet(self.path)

    def snapshot(self) -> DataFrame:
        """Return the messages published so far as a batch DataFrame."""
        return self.spark.read.schema(MESSAGE).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish_events(self, messages: DataFrame, segment: str) -> None:
        """Publish `messages` as `segment`, skipping existing segments so that retries are idempotent.

        If there is no `msg_offset` column, offsets are assigned after those already in the topic.
        """
        topic_dir = Folder(self.spark, self.path)
        if (topic_dir / segment).exists():
            return
        if "msg_offset" not in messages.columns:
            offsets = F.monotonically_increasing_id() + self._next_offset(topic_dir)
            messages = messages.withColumn("msg_offset", offsets)
        staging_dir = topic_dir / unique_name("_publishing")
        messages.to(MESSAGE).write.parquet(staging_dir.path)
        staging_dir.write_file(
            f"{_NEXT_OFFSET_MARKER}{self._offset_after([staging_dir.path])}"
        )
        staging_dir.rename_to(topic_dir / segment)

    def _next_offset(self, topic_dir: Folder) -> int:
        """Return the next offset, scanning only externally added files that have no offset marker."""
        markers = dict(topic_dir.find(f"{_NEXT_OFFSET_MARKER}*"))
        unmarked = [
            name
            for name in topic_dir.names()
            if name not in markers and name[0] not in "_."
        ]
        marker_offsets = (
            int(marker.removeprefix(_NEXT_OFFSET_MARKER)) for marker in markers.values()
        )
        return max(
            [
                self._offset_after([f"{topic_dir.path}/{name}" for name in unmarked]),
                *marker_offsets,
            ]
        )

    def _offset_after(self, paths: list[str]) -> int:
        if not paths:
            return 0
        messages = self.spark.read.schema(MESSAGE).parquet(
            *paths, recursiveFileLookup=True
        )
        return messages.agg(F.zeroifnull(F.max("msg_offset") + 1)).first()[0]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka` connector; `options` are passed through to it."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read_events(self) -> DataFrame:
        """Stream the topic from the earliest offset."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": MESSAGES_PER_TRIGGER.in_session(self.spark),
            **self._connection(),
        }
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def publish_events(self, messages: DataFrame, segment: str) -> None:
        """Publish `messages` with at-least-once delivery, adding a `segment` header to each."""
        records = to_kafka_records(messages, segment)
        records.write.save(format="kafka", topic=self.name, **self._connection())

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open a Kafka topic for `kafka://host:port[,host:port]/name`, or a folder topic otherwise."""
    if not uri.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, uri).create()
    servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, got {uri!r}")
    return KafkaTopic(spark, servers, name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the `MESSAGE` schema.

    The partition ID is packed into the low bits of `msg_offset`, making it unique within the topic
    and ordered within a partition. `batch_id` is null until a micro-batch processes the message.
    """
    return records.select(
        (F.shiftleft("offset", KAFKA_PARTITION_BITS) + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    ).to(MESSAGE)


def to_kafka_records(messages: DataFrame, segment: str) -> DataFrame:
    """Convert messages to Kafka sink records with UTF-8 keys and values and a `segment` header."""
    header = F.struct(
        F.lit("segment").alias("key"), F.lit(segment).cast("binary").alias("value")
    )
    return messages.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
        F.array(header).alias("headers"),
    )
