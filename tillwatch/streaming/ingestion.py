"""The three main streams: Bronze ingestion of both topics, and transaction scoring into Silver."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.operators.ingest import decode_merchant_updates, decode_transactions
from tillwatch.operators.joins import join_lookup, semi_join
from tillwatch.operators.merchants import latest_merchants, filter_relevant_updates
from tillwatch.operators.scoring import score, velocity_counts
from tillwatch.operators.silver import build_silver
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.schemas import LONG, STRING, make_schema
from tillwatch.session import cached
from tillwatch.sizing import measured_in_cache
from tillwatch.sources.lake import LOAD_ID_COLUMN, Lake, collect_load_ids
from tillwatch.sources.stream_loads import STREAM_LOAD_PREFIX
from tillwatch.sources.tables import (
    BRONZE_MERCHANT_UPDATES,
    BRONZE_TRANSACTIONS,
    INGEST_TABLES,
    SILVER_TRANSACTIONS,
    Table,
)
from tillwatch.sources.topics import Topic
from tillwatch.sources.warehouse import Warehouse
from tillwatch.streaming.runner import MicroBatch, await_streams, start_stream
from tillwatch.streaming.state import MerchantFeedState

_METRICS_SCHEMA = make_schema(
    table_name=STRING, batch_id=LONG, rows_written=LONG, rows_flagged=LONG
)
_COUNT_COLUMNS = ("rows_written", "rows_flagged")


def stream_bronze_transactions(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> StreamingQuery:
    """Append every transaction message, decoded but unmasked, to Bronze."""

    def process_batch(batch: MicroBatch) -> None:
        _write_bronze(
            batch, BRONZE_TRANSACTIONS, decode_transactions(batch.rows), warehouse
        )

    return start_stream(lake, "bronze_transactions", messages, process_batch, every)


def stream_bronze_merchants(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> StreamingQuery:
    """Append every version of every merchant record to Bronze."""

    def process_batch(batch: MicroBatch) -> None:
        updates = decode_merchant_updates(batch.rows)
        _write_bronze(batch, BRONZE_MERCHANT_UPDATES, updates, warehouse)

    return start_stream(lake, "bronze_merchant_updates", messages, process_batch, every)


def stream_silver(
    messages: DataFrame,
    lake: Lake,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> StreamingQuery:
    """Mask and score transactions against the Bronze merchant table as of processing time."""
    feed_state = MerchantFeedState(lake)

    def process_batch(batch: MicroBatch) -> None:
        with (
            cached(decode_transactions(batch.rows)) as decoded,
            scoring_tables(decoded, feed_state.read()) as (merchants, counts),
        ):
            silver = build_silver(decoded, merchants, rules, counts)
            stored = _write_rows(batch, SILVER_TRANSACTIONS, silver, warehouse)
        if batch.epoch:
            min_batch_id, max_batch_id = stored.agg(
                F.min("batch_id"), F.max("batch_id")
            ).first()
            in_batch_range = F.col("batch_id").between(
                F.lit(min_batch_id), F.lit(max_batch_id)
            )
            _recompute_velocity(batch, stored, in_batch_range, rules, warehouse)
            metrics = _compute_metrics_delta(batch, in_batch_range)
        else:
            metrics = batch_metrics(SILVER_TRANSACTIONS, stored)
        batch.append(get_metrics_table(SILVER_TRANSACTIONS), metrics)

    return start_stream(lake, "silver_transactions", messages, process_batch, every)


@contextmanager
def scoring_tables(
    rows: DataFrame, updates: DataFrame
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a micro-batch's merchant records and velocity counts, cached and sized for joins."""
    with (
        measured_in_cache(
            latest_merchants(filter_relevant_updates(rows, updates))
        ) as merchants,
        measured_in_cache(velocity_counts(rows)) as counts,
    ):
        yield merchants, counts


@contextmanager
def running_streams(
    lake: Lake,
    transactions: Topic,
    merchants: Topic,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> Iterator[list[StreamingQuery]]:
    """Create missing tables and run the three streams concurrently until the context exits.

    The merchant backlog is drained first, so that no transaction is scored against a stale feed.
    If `warehouse` is given, all three tables are also written to it.
    """
    start_merchant_stream = partial(
        stream_bronze_merchants, merchants.read_events(), lake
    )
    start_fns = [
        *([] if every is None else [start_merchant_stream]),
        partial(stream_bronze_transactions, transactions.read_events(), lake),
        partial(stream_silver, transactions.read_events(), lake, rules),
    ]
    lake.create_layers()
    await_streams(start_merchant_stream(None, warehouse))
    with ExitStack() as stack:
        queries = []
        for start_fn in start_fns:
            queries.append(start_fn(every, warehouse))
            stack.callback(queries[-1].stop)
        yield queries


def run_streams(
    lake: Lake,
    transactions: Topic,
    merchants: Topic,
    rules: Rules = DEFAULT_RULES,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> None:
    """Run the three streams until they catch up or, if `every` is set, until one fails."""
    with running_streams(
        lake, transactions, merchants, rules, every, warehouse
    ) as queries:
        await_streams(*queries)


def batch_metrics(table: Table, rows: DataFrame, *by: str) -> DataFrame:
    """Count rows written and, for Silver, rows flagged per arrival batch and `by` columns."""
    is_silver = table == SILVER_TRANSACTIONS
    table_name = "silver_transactions" if is_silver else f"{table.layer}_{table.name}"
    flagged_count = F.count_if("fraud_flag") if is_silver else F.lit(None).cast("long")
    return rows.groupBy(F.lit(table_name).alias("table_name"), "batch_id", *by).agg(
        F.count("*").alias("rows_written"), flagged_count.alias("rows_flagged")
    )


def get_metrics_table(table: Table) -> Table:
    """Return the table that holds each micro-batch's `batch_metrics` delta for `table`.

    Each stream writes and compacts its own partition of the metrics table.
    """
    return Table("ops", f"batch_metrics/stream={table.name}", _METRICS_SCHEMA)


def read_batch_metrics(lake: Lake) -> DataFrame:
    """Read the recorded `batch_metrics`, summed across micro-batches for each arrival batch."""
    return _sum_metrics(
        *(lake.read(get_metrics_table(table)) for table in INGEST_TABLES)
    )


def count_streamed_rows(lake: Lake) -> DataFrame:
    """Recompute `batch_metrics` from the rows that the streams wrote to the three tables."""
    is_streamed = F.col(LOAD_ID_COLUMN).startswith(STREAM_LOAD_PREFIX)
    counts = (
        batch_metrics(table, lake.read_stored(table).filter(is_streamed))
        for table in INGEST_TABLES
    )
    return reduce(DataFrame.union, counts)


def _write_rows(
    batch: MicroBatch, table: Table, rows: DataFrame, warehouse: Warehouse | None
) -> DataFrame:
    stored = batch.append(table, rows)
    if warehouse:
        warehouse.append_streamed(table, stored, revision=2 * batch.epoch)
    return stored


def _write_bronze(
    batch: MicroBatch, table: Table, rows: DataFrame, warehouse: Warehouse | None
) -> None:
    stored = _write_rows(batch, table, rows, warehouse)
    batch.append(get_metrics_table(table), batch_metrics(table, stored))


def _sum_metrics(*metrics: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return (
        reduce(DataFrame.union, metrics).groupBy("table_name", "batch_id").agg(*totals)
    )


def _compute_metrics_delta(batch: MicroBatch, in_batch_range: Column) -> DataFrame:
    """Return current minus previously recorded Silver metrics for the arrival batches in range.

    The delta includes flags that a velocity recomputation changed in earlier micro-batches.
    """
    table = SILVER_TRANSACTIONS
    current = batch_metrics(table, batch.so_far(table).filter(in_batch_range))
    recorded = batch.earlier(get_metrics_table(table)).filter(in_batch_range)
    delta = _sum_metrics(
        current, recorded.withColumns({name: -F.col(name) for name in _COUNT_COLUMNS})
    )
    return delta.filter((F.col("rows_written") != 0) | (F.col("rows_flagged") != 0))


def _recompute_velocity(
    batch: MicroBatch,
    new_rows: DataFrame,
    in_batch_range: Column,
    rules: Rules,
    warehouse: Warehouse | None,
) -> None:
    """Rescore the Silver rows of cards whose arrival batch spans multiple micro-batches.

    Counts are derived from the stored rows and Silver is rewritten last, so a retry completes
    any partial attempt. The scan skips files that belong to other batches.
    """
    lake, table = batch.lake, SILVER_TRANSACTIONS
    card_batch_key = F.struct("batch_id", "cc_num_hash").alias("card_in_batch")
    streamed = batch.so_far(table).select("*", card_batch_key)
    candidates = streamed.filter(in_batch_range)
    count_mismatches = (
        semi_join(candidates, new_rows, ["batch_id"])
        .groupBy("card_in_batch")
        .agg(
            F.count("transaction_id").alias("count"),
            F.min("txn_count_in_batch").alias("stored"),
        )
        .filter(F.col("count") != F.col("stored"))
        .drop("stored")
    )
    with measured_in_cache(count_mismatches) as counts:
        stale_load_ids = collect_load_ids(
            join_lookup(candidates, counts, ["card_in_batch"], "left_semi")
        )
        if not stale_load_ids:
            return
        corrected_count = F.coalesce("count", "txn_count_in_batch").cast("int")
        rescored = (
            join_lookup(
                streamed.filter(F.col(LOAD_ID_COLUMN).isin(stale_load_ids)),
                counts,
                ["card_in_batch"],
            )
            .withColumn("txn_count_in_batch", corrected_count)
            .transform(score, rules)
        )
        if warehouse:
            changed = rescored.filter(F.col("count").isNotNull())
            warehouse.append_streamed(table, changed, revision=2 * batch.epoch + 1)
        lake.rewrite(table, rescored, stale_load_ids)
