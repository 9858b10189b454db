"""Skew-tolerant joins for data in which one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.hot_keys import clear_output_partitioning, split_hot_keys
from tillwatch.sizing import broadcast_if_small, measured


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a `lookup` table that has at most one row per join key.

    A lookup table known to be small is broadcast. Otherwise this is a shuffle join, where adaptive
    query execution (AQE) splits a hot key across tasks. Spark skips that optimisation when a join
    shares its partitioning with an upstream or downstream aggregation, so the output partitioning
    is cleared before and after the join.
    """
    return clear_output_partitioning(
        rows.join(clear_output_partitioning(lookup), list(on), how)
    )


def semi_join(existing: DataFrame, incoming: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the `existing` rows whose key is in `incoming`, which should be cheap to read twice.

    If the incoming keys are small enough to broadcast, `existing` is filtered without a shuffle.
    """
    return join_lookup(
        existing, broadcast_if_small(incoming.select(*on).distinct()), on, "left_semi"
    )


def filter_min_support(
    rows: DataFrame, key: str = "merchant", n: int = 100
) -> DataFrame:
    """Keep the rows whose non-null `key` occurs at least `n` times."""
    frequent_keys = rows.groupBy(key).count().filter(F.col("count") >= n).select(key)
    return join_lookup(rows, measured(frequent_keys), [key], "left_semi").select(
        *rows.columns
    )


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    position: str,
    value: str,
    block_size: int,
) -> DataFrame:
    """Add to each row the maximum `value` among its key's `versions` at or before its `position`.

    `position` is an integer on both sides, such as an epoch second or a batch id. Rows with a null
    key, a null position or no matching version get null. To avoid a many-to-many join, both sides
    are unioned into one timeline per key and a running maximum is computed over it.

    A hot key's timeline is first aggregated to one row per position and partitioned into blocks
    of `block_size` positions, each seeded with the maximum of the preceding blocks.
    """

    def add_running_max(df: DataFrame, *partition_columns: str) -> DataFrame:
        window = Window.partitionBy(key, *partition_columns).orderBy(
            F.asc_nulls_first(position)
        )
        return df.withColumn(value, F.max(value).over(window))

    def join_regular_keys(timeline: DataFrame) -> DataFrame:
        return add_running_max(timeline).filter("is_row")

    def join_hot_keys(timeline: DataFrame) -> DataFrame:
        maxima = (
            timeline.groupBy(key, position)
            .agg(F.max(value).alias(value))
            .withColumn("block", F.floor(F.col(position) / block_size))
        )
        preceding_blocks = (
            Window.partitionBy(key)
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        block_seeds = (
            maxima.groupBy(key, "block")
            .agg(F.max(value).alias(value))
            .withColumn(value, F.max(value).over(preceding_blocks))
        )
        lookup = add_running_max(
            maxima.unionByName(block_seeds, allowMissingColumns=True), "block"
        )
        left_rows = timeline.filter("is_row").drop(value)
        return join_lookup(left_rows, lookup.drop("block").dropna(), [key, position])

    right_rows = versions.select(key, position, value).dropna()
    timeline = rows.withColumn("is_row", F.lit(True)).unionByName(
        right_rows, allowMissingColumns=True
    )
    return split_hot_keys(timeline, key, join_regular_keys, join_hot_keys).select(
        *rows.columns, value
    )
