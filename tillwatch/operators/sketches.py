"""Estimates from mergeable sketches of bounded size, for tables too large to profile exactly."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rows import evaluate_once
from tillwatch.functions.times import parse_event_time_ntz
from tillwatch.operators.timelines import add_trailing_day_aggregate

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# A KLL sketch of this size has a rank error within 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

_MERGE_SHARDS = 512


def approx_column_distincts(rows: DataFrame) -> DataFrame:
    """Estimate the number of distinct non-null values in every column in a single scan."""
    return (
        _add_shard(rows)
        .groupBy("shard")
        .agg(*(_distinct_sketch(name).alias(name) for name in rows.columns))
        .agg(
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in rows.columns
            )
        )
        .unpivot([], rows.columns, "column_name", "approx_distinct")
    )


def approx_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate amount percentiles per category and fraud label, without interpolation."""
    fractions = F.lit([percentile / 100 for percentile in percentiles])
    amounts = F.kll_sketch_get_quantile_double("sketch", fractions)
    group_cols = ["category", "is_fraud"]
    return (
        _add_shard(transactions.dropna(subset=["amt", "is_fraud"]))
        .groupBy(*group_cols, "shard")
        .agg(F.kll_sketch_agg_double("amt", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(*group_cols)
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select("*", F.explode(F.map_from_arrays(F.lit(list(percentiles)), amounts)))
        .select(
            *group_cols,
            F.col("key").alias("percentile"),
            F.kll_sketch_get_n_double("sketch").alias("value_count"),
            F.col("value").alias("approx_amount"),
        )
    )


def approx_active_cards(transactions: DataFrame) -> DataFrame:
    """Estimate distinct cards per category for each date and its trailing seven-day window.

    The weekly count is a union of seven daily sketches, so the transactions are scanned once.
    """
    daily = (
        transactions.withColumn(
            "date", evaluate_once(parse_event_time_ntz().cast("date"))
        )
        .dropna(subset=["date", "cc_num"])
        .groupBy("category", "date")
        .agg(F.count("*").alias("txn_count"), _distinct_sketch("cc_num").alias("cards"))
        .withColumn("cards_1d", F.hll_sketch_estimate("cards"))
    )
    weekly_count = F.hll_sketch_estimate(F.hll_union_agg("cards")).alias("cards_7d")
    return add_trailing_day_aggregate(
        daily, weekly_count, days=7, by=["category"]
    ).drop("cards")


def _add_shard(rows: DataFrame) -> DataFrame:
    """Add a `shard` column for two-stage aggregation, so no single task merges every sketch."""
    return rows.withColumn("shard", F.spark_partition_id() % _MERGE_SHARDS)


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of hashed values, since HLL rejects doubles and skips empty strings."""
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, HLL_LG_CONFIG_K)
