"""State that monitors persist between micro-batches.

Late rows are always processed, so no watermark could evict entries from Spark's state store.
Unbounded state is kept in lake tables instead, where it uses no executor memory. Each
micro-batch scans them for its own keys and shuffles only the matching rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.numbers import zero_if_null
from tillwatch.operators.activity import (
    TOTALS,
    totals_delta_columns,
    totals_agg_columns,
)
from tillwatch.operators.joins import semi_join
from tillwatch.operators.merchants import latest_merchants
from tillwatch.schemas import LONG, MERCHANT_UPDATE, STRING, make_schema, rename_fields
from tillwatch.session import cached
from tillwatch.sizing import TRIGGERS_PER_SUMMARY
from tillwatch.sources.lake import LOAD_ID_COLUMN, Lake
from tillwatch.sources.stream_loads import STREAM_LOAD_PREFIX
from tillwatch.sources.tables import BRONZE_MERCHANT_UPDATES, Table
from tillwatch.streaming.runner import LostCheckpointError, MicroBatch

FEED_SUMMARY = Table("state", "feed_summary", MERCHANT_UPDATE)

_PRIOR_COLUMN_NAMES = {name: f"prior_{name}" for name in TOTALS.names}


def read_prior_rows_in_time_range(
    batch: MicroBatch,
    table: Table,
    new_rows: DataFrame,
    key_col: str,
    margin_seconds: int,
    span_cols: tuple[str, str] = ("second", "second"),
) -> DataFrame:
    """Return prior rows with a key in `new_rows` and within `margin_seconds` of its time range.

    `span_cols` names the columns that hold a row's first and last second on both sides. The bounds
    are pushed down to the scan as literals, so out-of-range files are skipped using statistics.
    """
    prior_rows, (start_col, end_col) = batch.earlier(table), span_cols
    if batch.epoch == 0:
        return prior_rows
    start, end = new_rows.agg(
        F.min(start_col) - margin_seconds, F.max(end_col) + margin_seconds
    ).first()
    rows_in_range = prior_rows.filter(
        (F.col(end_col) >= F.lit(start)) & (F.col(start_col) <= F.lit(end))
    )
    return semi_join(rows_in_range, new_rows, [key_col])


def read_rows_to_reprocess(
    batch: MicroBatch, table: Table, new_rows: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return prior rows (usually few) with a key in `new_rows`, from its lowest `batch_id` on."""
    prior_rows = batch.earlier(table)
    if batch.epoch == 0:
        return prior_rows
    min_batch_id = new_rows.agg(F.min("batch_id")).first()[0]
    return semi_join(
        prior_rows.filter(F.col("batch_id") >= F.lit(min_batch_id)), new_rows, key_cols
    )


class MerchantFeedState:
    """Incremental reader of the Bronze feed rows needed to resolve each merchant's latest record.

    Starting with the second micro-batch, the feed is periodically summarised to one record per
    merchant. Between refreshes, reads return that summary plus any loads added since.
    """

    def __init__(self, lake: Lake):
        self._lake = lake
        self._reads = 0
        self._summarised = {}

    def read(self) -> DataFrame:
        lake = self._lake
        load_ids = lake.loads(BRONZE_MERCHANT_UPDATES)
        mutable_load_ids = [
            load_id
            for load_id in load_ids
            if not load_id.startswith(STREAM_LOAD_PREFIX)
        ]
        versions = dict.fromkeys(load_ids) | lake.versions(
            BRONZE_MERCHANT_UPDATES, mutable_load_ids
        )
        if not self._summarised.items() <= versions.items():
            self._summarised = {}
        feed = lake.read(
            BRONZE_MERCHANT_UPDATES, sorted(versions.keys() - self._summarised.keys())
        )
        if self._summarised:
            feed = feed.union(lake.read(FEED_SUMMARY))

        self._reads += 1
        if self._reads == 1 or (self._reads - 2) % TRIGGERS_PER_SUMMARY.of(feed):
            return feed
        lake.replace(FEED_SUMMARY, latest_merchants(feed))
        self._summarised = versions
        return lake.read(FEED_SUMMARY)


@dataclass(frozen=True)
class LogAggregator:
    """Per-key `TOTALS` over a transaction `log`, for keys too numerous to update in place.

    The log is append-only. A micro-batch periodically aggregates it into a summary, so the totals
    are always that summary plus a few recent loads. The same micro-batch then compacts the log,
    so no load ever mixes summarised and unsummarised rows.
    """

    log: Table
    key: str

    @property
    def summary(self) -> Table:
        totals_schema = make_schema(StructType([self.log.schema[self.key]]), TOTALS)
        return Table(
            self.log.layer,
            f"{self.log.name}_summary",
            totals_schema,
            make_schema(before_load=STRING),
        )

    def before(self, batch: MicroBatch, new_rows: DataFrame) -> DataFrame:
        """Return partial totals from earlier micro-batches for the keys in `new_rows`."""
        if batch.epoch == 0:
            return batch.lake.read(self.summary, [])
        if batch.tidies_up:
            totals = self._summands(batch).groupBy(self.key).agg(*totals_agg_columns())
            batch.lake.replace(
                self.summary, totals.withColumn("before_load", F.lit(batch.load))
            )
        return semi_join(self._summands(batch), new_rows, [self.key])

    def _summands(self, batch: MicroBatch) -> DataFrame:
        summary = batch.lake.read_stored(self.summary)
        (cutoff_load_id,) = summary.select("before_load").first() or [""]
        is_recent = (F.col(LOAD_ID_COLUMN) >= cutoff_load_id) & (
            F.col(LOAD_ID_COLUMN) < batch.load
        )
        recent_deltas = (
            batch.so_far(self.log)
            .filter(is_recent)
            .select(self.key, *totals_delta_columns())
        )
        return summary.select(*self.summary.columns).unionByName(recent_deltas)


@dataclass(frozen=True)
class RunningTotals:
    """A table of cumulative `TOTALS` with one row per key.

    Each row also stores the epoch of its last update and its previous totals, so that a retried
    micro-batch starts from the same totals as its first attempt.
    """

    layer: str
    name: str
    key: StructType

    @property
    def table(self) -> Table:
        rollback_schema = make_schema(
            rename_fields(TOTALS, _PRIOR_COLUMN_NAMES), epoch=LONG
        )
        return Table(
            self.layer, self.name, make_schema(self.key, TOTALS), rollback_schema
        )

    def add(self, batch: MicroBatch, changes: DataFrame) -> None:
        """Add `changes`, which has the key and `TOTALS` columns, to the running totals."""
        key_cols = self.key.names
        with cached(changes.groupBy(*key_cols).agg(*totals_agg_columns())) as deltas:
            totals = deltas.join(
                self._before(batch, deltas), key_cols, "left"
            ).withColumns(
                {
                    total_col: zero_if_null(F.col(prior_col)) + F.col(total_col)
                    for total_col, prior_col in _PRIOR_COLUMN_NAMES.items()
                }
                | {"epoch": F.lit(batch.epoch).cast("long")}
            )
            rebalanced = totals.hint("rebalance")
            batch.lake.merge(
                self.table, rebalanced, key_cols, keys_from=deltas, top_up=True
            )

    def _before(self, batch: MicroBatch, rows: DataFrame) -> DataFrame:
        stored = batch.lake.read_stored(self.table)
        if batch.epoch == 0 and not stored.filter(F.col("epoch") > 0).isEmpty():
            raise LostCheckpointError(self.table)
        is_retry = F.col("epoch") == batch.epoch
        prior_totals = [
            F.when(is_retry, F.col(prior_col))
            .otherwise(F.col(total_col))
            .alias(prior_col)
            for total_col, prior_col in _PRIOR_COLUMN_NAMES.items()
        ]
        return semi_join(
            stored.select(*self.key.names, *prior_totals), rows, self.key.names
        )
