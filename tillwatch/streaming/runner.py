"""Helpers for starting and awaiting a lake's streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.session import COALESCE_CACHED_SETTING
from tillwatch.sizing import SMALL_LOAD_BYTES, TRIGGERS_PER_SUMMARY
from tillwatch.sources.lake import LOAD_ID_COLUMN, Lake
from tillwatch.sources.stream_loads import (
    STREAM_LOAD_PREFIX,
    parse_load_epochs,
    format_stream_load_name,
)
from tillwatch.sources.tables import Table

_POLL_SECONDS = 0.05

# Auto-assigned batch ids count up from here to avoid colliding with publisher-assigned ids.
_FIRST_ASSIGNED_BATCH = -(2**62)


class LostCheckpointError(RuntimeError):
    """Raised when a stream starts at epoch 0 but its table already holds later micro-batches."""

    def __init__(self, table: Table):
        super().__init__(
            f"{table.name} was written by a stream whose checkpoint is gone."
        )


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one trigger. A retry has the same rows and the same `epoch`.

    Every `period` triggers, a micro-batch also compacts the output of earlier ones.
    """

    lake: Lake
    rows: DataFrame
    epoch: int
    period: int
    appended: list[Table] = field(default_factory=list, init=False)

    @property
    def tidies_up(self) -> bool:
        return self.epoch > 0 and self.epoch % self.period == 0

    @property
    def load(self) -> str:
        """The load id under which this micro-batch writes its rows."""
        return format_stream_load_name(range(self.epoch, self.epoch + 1))

    @property
    def segment(self) -> str:
        """The topic segment name for this micro-batch, unique across streams and checkpoints."""
        query_id = self.lake.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        return f"{self.load}_{query_id}"

    def append(self, table: Table, rows: DataFrame) -> DataFrame:
        """Append `rows` idempotently, replacing any earlier attempt, and return the stored rows."""
        if self.epoch == 0 and any(
            load_id.startswith(STREAM_LOAD_PREFIX) and load_id != self.load
            for load_id in self.lake.loads(table)
        ):
            raise LostCheckpointError(table)
        self.lake.append(table, rows, self.load)
        self.appended.append(table)
        return self.lake.read_stored(table, [self.load]).drop(LOAD_ID_COLUMN)

    def earlier(self, table: Table) -> DataFrame:
        """Return rows written by earlier micro-batches, excluding any attempt at this one."""
        stored = self.lake.read_stored(table, None if self.epoch else [])
        return stored.filter(F.col(LOAD_ID_COLUMN) < self.load).drop(LOAD_ID_COLUMN)

    def so_far(self, table: Table) -> DataFrame:
        """Return rows written by this and earlier micro-batches, including their `load_id`."""
        return self.lake.read_stored(table).filter(
            F.col(LOAD_ID_COLUMN).startswith(STREAM_LOAD_PREFIX)
        )

    def compact(self, table: Table) -> None:
        """Merge the small loads of earlier micro-batches using tiered compaction.

        Each period's loads are merged into one, then `period` such loads into one, and so on. This
        limits write amplification, and no step rewrites more bytes than `period` small loads hold.
        """
        max_bytes = self.period * SMALL_LOAD_BYTES.in_session(self.lake.spark)
        epochs_by_load = parse_load_epochs(self.lake.loads(table))
        tier_spans = [self.period]
        while (
            self.epoch
            and self.epoch % (next_span := tier_spans[-1] * max(self.period, 2)) == 0
        ):
            tier_spans.append(next_span)
        for span in reversed(tier_spans):
            epoch_range = range(self.epoch - span, self.epoch)
            load_ids = [
                load_id
                for load_id, epochs in epochs_by_load.items()
                if epochs[0] in epoch_range and epochs[-1] in epoch_range
            ]
            if (
                len(load_ids) > 1
                and sum(self.lake.sizes(table, load_ids).values()) < max_bytes
            ):
                self.lake.compact(table, load_ids)
                return


def start_stream(
    lake: Lake,
    name: str,
    source: DataFrame,
    process_batch: Callable[[MicroBatch], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `process_batch` for each micro-batch of `source`, checkpointing under `name`.

    Messages without a `batch_id`, such as those from Kafka, get one derived from the epoch.
    """

    def on_trigger(rows: DataFrame, epoch: int) -> None:
        # The stream has its own session, so this setting does not affect the caller's.
        rows.sparkSession.conf.set(COALESCE_CACHED_SETTING, "true")
        if "batch_id" in rows.columns:
            default_batch_id = F.lit(_FIRST_ASSIGNED_BATCH + epoch)
            rows = rows.withColumn("batch_id", F.coalesce("batch_id", default_batch_id))
        batch = MicroBatch(
            lake, rows, epoch, TRIGGERS_PER_SUMMARY.in_session(lake.spark)
        )
        process_batch(batch)
        for table in batch.appended:
            if batch.tidies_up and lake.compacts(table):
                batch.compact(table)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return (
        source.writeStream.queryName(lake.sql_name(name))
        .outputMode(output_mode)
        .option("checkpointLocation", lake.path("checkpoints", name))
        .trigger(**trigger)
        .foreachBatch(on_trigger)
        .start()
    )


def await_streams(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def union_topics(transactions: DataFrame, merchants: DataFrame) -> DataFrame:
    """Union the two message streams so that one checkpoint covers both. See `split_topics`."""
    tagged = transactions.withColumn("is_merchant", F.lit(False))
    return tagged.unionByName(merchants.withColumn("is_merchant", F.lit(True)))


def split_topics(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a micro-batch of `union_topics` into transaction and merchant messages."""
    return messages.filter(~F.col("is_merchant")), messages.filter("is_merchant")
