"""Backfill and rescoring of the stored Silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.batch.layout import plan_batch_groups
from tillwatch.batch.ledger import read_applied_loads, clear_applied_loads
from tillwatch.operators.joins import semi_join
from tillwatch.operators.merchants import latest_merchants, merchant_version
from tillwatch.operators.silver import build_silver_bulk, rescore
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.schemas import BOOLEAN, INT, LONG, STRING, make_schema
from tillwatch.session import unique_name
from tillwatch.sizing import measured, spread
from tillwatch.sources.lake import LOAD_ID_COLUMN, Lake, collect_load_ids
from tillwatch.sources.stream_loads import STREAM_LOAD_PREFIX
from tillwatch.sources.tables import SILVER_TRANSACTIONS, Table

SCORE_CHANGES = Table(
    "ops",
    "score_changes",
    make_schema(
        transaction_id=STRING,
        batch_id=LONG,
        merchant=STRING,
        old_score=INT,
        new_score=INT,
        old_flag=BOOLEAN,
        new_flag=BOOLEAN,
    ),
    make_schema(silver_load=STRING),
)


def backfill_silver(
    lake: Lake,
    transactions: DataFrame,
    updates: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Score complete arrival batches and merge them into Silver, replacing their earlier backfills.

    Streamed rows with the same batch and transaction ID are also deleted. Other streamed rows are
    kept, because `transactions` does not cover them.
    """
    batch_key = ["batch_id"]
    if applied_loads := read_applied_loads(lake):
        applied_df = lake.read_stored(SILVER_TRANSACTIONS, list(applied_loads))
        if not semi_join(applied_df, transactions, batch_key).isEmpty():
            clear_applied_loads(lake)
    silver_df = build_silver_bulk(spread(transactions), updates, rules)
    batch_group = plan_batch_groups(transactions)
    lake.merge(
        SILVER_TRANSACTIONS,
        silver_df,
        batch_key,
        group=batch_group,
        keys_from=transactions,
    )

    load_ids = lake.loads(SILVER_TRANSACTIONS)
    if stream_load_ids := [
        load_id for load_id in load_ids if load_id.startswith(STREAM_LOAD_PREFIX)
    ]:
        overlap_df = semi_join(
            transactions,
            lake.read_stored(SILVER_TRANSACTIONS, stream_load_ids),
            batch_key,
        )
        lake.delete(
            SILVER_TRANSACTIONS,
            overlap_df.select(*batch_key, "transaction_id"),
            stream_load_ids,
        )


def rescore_silver(
    lake: Lake, updates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rescore stored Silver rows against the full merchant feed and return the score changes.

    Only loads that contain stale rows are rewritten. Changes are logged to `SCORE_CHANGES` first,
    because the rewrite discards the old scores.
    """
    merchants_df = measured(latest_merchants(updates))
    scoring_result = F.struct(
        merchant_version(), *rules.weights, "risk_score_computed", "fraud_flag"
    )

    def rescore_loads(load_ids: list[str] | None) -> DataFrame:
        stored_df = lake.read_stored(SILVER_TRANSACTIONS, load_ids).withColumn(
            "old", scoring_result
        )
        return rescore(stored_df, merchants_df, rules)

    comparison_df = rescore_loads(None).withColumns(
        {
            "old_score": F.col("old.risk_score_computed"),
            "new_score": F.col("risk_score_computed"),
            "old_flag": F.col("old.fraud_flag"),
            "new_flag": F.col("fraud_flag"),
            "silver_load": F.col(LOAD_ID_COLUMN),
        }
    )
    run_id = unique_name("rescore")
    lake.append(
        SCORE_CHANGES,
        comparison_df.filter(F.col("old_score") != F.col("new_score")),
        run_id,
    )

    stale_load_ids = collect_load_ids(
        lake.read_stored(SCORE_CHANGES, [run_id]), "silver_load"
    )
    if remaining_load_ids := sorted(
        set(lake.loads(SILVER_TRANSACTIONS)) - set(stale_load_ids)
    ):
        stale_load_ids += collect_load_ids(
            rescore_loads(remaining_load_ids).filter(F.col("old") != scoring_result)
        )
    if stale_load_ids:
        clear_applied_loads(lake)
        lake.rewrite(SILVER_TRANSACTIONS, rescore_loads(stale_load_ids), stale_load_ids)
    return lake.read(SCORE_CHANGES, [run_id])
