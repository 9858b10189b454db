"""Bulk loads for the Bronze layer, which contains unmasked PII."""

from pyspark.sql import DataFrame

from tillwatch.batch.layout import plan_batch_groups
from tillwatch.operators.history import final_transactions
from tillwatch.schemas import LONG, TRANSACTION, make_schema
from tillwatch.sources.lake import Lake
from tillwatch.sources.tables import Table

HISTORY_LOAD = "history"

FINAL_TRANSACTIONS = Table(
    "bronze",
    "final_transactions",
    make_schema(TRANSACTION, batch_id=LONG, first_batch_id=LONG),
)


def load_history(lake: Lake, table: Table, rows: DataFrame) -> None:
    """Backfill rows that predate streaming ingestion. Rerunning overwrites the previous backfill."""
    lake.append(table, rows, HISTORY_LOAD)


def upsert_transactions(lake: Lake, incoming_df: DataFrame) -> None:
    """Upsert `incoming_df` into `FINAL_TRANSACTIONS`, keeping one row per transaction ID.

    The initial bulk write is partitioned by first-seen batch. Redeliveries are mostly recent
    transactions, so later merges rarely rewrite older loads.
    """
    updates_df = final_transactions(incoming_df)
    is_initial_load = not lake.loads(FINAL_TRANSACTIONS)
    load_group = (
        plan_batch_groups(incoming_df, "first_batch_id") if is_initial_load else None
    )
    merge_keys = ["transaction_id"]
    lake.merge(
        FINAL_TRANSACTIONS,
        updates_df,
        merge_keys,
        final_transactions,
        load_group,
        keys_from=incoming_df,
    )
