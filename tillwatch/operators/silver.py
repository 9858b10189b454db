"""Bronze-to-Silver transformations shared by backfills and streaming jobs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.times import DAY, ceil_second, event_time, parse_version_time
from tillwatch.operators.joins import as_of_join, join_lookup
from tillwatch.operators.merchants import enrich, latest_merchants, merchant_version
from tillwatch.operators.privacy import add_age_group, hash_card, mask_pii
from tillwatch.operators.scoring import (
    add_velocity,
    score,
    filter_risky_merchants,
    velocity_counts,
)
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.schemas import ARRIVAL, INITIAL_BATCH_ID, MERCHANT_RISK, SILVER
from tillwatch.session import run_concurrently
from tillwatch.sizing import measured

_BATCHES_PER_BLOCK = 10_000


def build_silver(
    transactions: DataFrame,
    merchants: DataFrame,
    rules: Rules = DEFAULT_RULES,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Build one masked, enriched and scored row per transaction.

    `transactions` must have a `batch_id`, and `merchants` one record per merchant. Pass `counts`
    to reuse precomputed `velocity_counts`. The result is evaluated lazily, so Spark can eliminate
    any join whose columns are unused.
    """
    return (
        transactions.transform(add_age_group, rules.age_as_of)
        .transform(mask_pii)
        .transform(add_velocity, counts=counts)
        .transform(enrich, merchants)
        .transform(hash_card)
        .transform(score, rules)
        .transform(conform_silver)
    )


def build_silver_bulk(
    transactions: DataFrame, updates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run `build_silver` on a large transaction history and the full merchant feed.

    Both lookup tables are materialized first, so the transactions are shuffled only if a table
    is too large to broadcast.
    """
    merchants, counts = _measure_tables_concurrently(
        latest_merchants(updates), velocity_counts(transactions)
    )
    return build_silver(transactions, merchants, rules, counts)


def score_transactions_bulk(
    transactions: DataFrame, updates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute only the keys, amount, label, signals, score and flag of `build_silver_bulk`.

    This is cheaper because the lookups hold only merchants and counts that trigger a signal, so
    both can be broadcast at much larger data volumes.
    """
    merchants, counts = _measure_tables_concurrently(
        filter_risky_merchants(latest_merchants(updates), rules),
        velocity_counts(transactions).filter(
            F.col("shared_count") >= rules.high_velocity_from
        ),
    )
    scored = score(enrich(add_velocity(transactions, counts=counts), merchants), rules)
    base_cols = [
        "transaction_id",
        "event_timestamp",
        "cc_num_hash",
        "merchant",
        "amt",
        "is_fraud",
    ]
    return hash_card(scored).select(
        *base_cols, *rules.weights, "risk_score_computed", "fraud_flag"
    )


def conform_silver(rows: DataFrame) -> DataFrame:
    """Select any arrival columns present, followed by the Silver columns in schema order."""
    arrival_cols = [name for name in ARRIVAL.names if name in rows.columns]
    return rows.select(*arrival_cols, *SILVER.names)


def rescore(
    silver: DataFrame, merchants: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rescore Silver rows against `merchants`. Unmatched rows keep their merchant attributes."""
    versions = merchants.select("merchant", merchant_version().alias("version"))
    return (
        join_lookup(silver, versions, ["merchant"])
        .withColumn("version", F.coalesce("version", merchant_version()))
        .transform(_score_with_version, rules)
        .select(*silver.columns)
    )


def score_at_event_time(
    transactions: DataFrame, updates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score each transaction with the merchant record valid as of its event time.

    `flag_changed` marks rows whose fraud flag would differ under the current merchant record.
    """
    versions = updates.select(
        "merchant",
        ceil_second(parse_version_time()).alias("second"),
        F.struct(
            parse_version_time().alias("time"), merchant_version().alias("version")
        ).alias("dated"),
    )
    merchants, counts = _measure_tables_concurrently(
        latest_merchants(updates), velocity_counts(transactions)
    )
    id_cols = ["transaction_id", "event_timestamp", "merchant"]
    return (
        transactions.select(*id_cols, "cc_num", "batch_id", "amt")
        .withColumn("second", F.unix_seconds(event_time()))
        .transform(as_of_join, versions, "merchant", "second", "dated", block_size=DAY)
        .transform(add_velocity, counts=counts)
        .transform(enrich, merchants)
        .transform(score, rules)
        .withColumnRenamed("fraud_flag", "current_flag")
        .withColumn("version", F.col("dated.version"))
        .transform(_score_with_version, rules)
        .select(
            *id_cols,
            "last_updated",
            "risk_score",
            "is_blacklisted",
            "risk_score_computed",
            "fraud_flag",
            (F.col("fraud_flag") != F.col("current_flag")).alias("flag_changed"),
        )
    )


def score_at_arrival(
    transactions: DataFrame, updates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score each transaction with the merchant updates received as of its `batch_id`.

    Updates with a null `batch_id` are treated as history and are visible to every transaction.
    """
    versions = updates.select(
        "merchant",
        F.coalesce("batch_id", F.lit(INITIAL_BATCH_ID)).alias("batch_id"),
        merchant_version().alias("version"),
    )
    return (
        as_of_join(
            transactions,
            versions,
            "merchant",
            "batch_id",
            "version",
            _BATCHES_PER_BLOCK,
        )
        .transform(add_velocity, counts=velocity_counts(transactions))
        .transform(_score_with_version, rules)
    )


def _measure_tables_concurrently(*tables: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        tables[0].sparkSession, *(partial(measured, table) for table in tables)
    )


def _score_with_version(rows: DataFrame, rules: Rules) -> DataFrame:
    risk_cols = {name: F.col("version")[name] for name in MERCHANT_RISK.names}
    return score(rows.withColumns(risk_cols).drop("version"), rules)
