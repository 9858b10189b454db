"""Handle data skew by separately processing hot keys that are too large for one task."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.session import cached
from tillwatch.sizing import HOT_KEY_ROWS, measured

_MAX_PARTITIONS = 2**31 - 1

Transform = Callable[[DataFrame], DataFrame]


def split_hot_keys(
    df: DataFrame, key: str, default_fn: Transform, hot_key_fn: Transform
) -> DataFrame:
    """Apply `hot_key_fn` to keys with more than `HOT_KEY_ROWS` rows and `default_fn` to the rest.

    Both transforms must give the same result. `default_fn` may process an entire key in one task,
    while `hot_key_fn` uses extra shuffles to avoid that. There may be many hot keys, so they stay
    in a DataFrame instead of being collected to the driver.
    """
    hashed = df.withColumn("key_digest", F.xxhash64(key))
    counts = hashed.groupBy("key_digest").count()
    with cached(
        counts.filter(F.col("count") > HOT_KEY_ROWS.of(df)).drop("count")
    ) as hot_digests:
        if not hot_digests.count():
            return default_fn(df)
        hot_keys = measured(hot_digests)

    def join_hot_keys(how: str) -> DataFrame:
        return clear_output_partitioning(
            hashed.join(hot_keys, "key_digest", how)
        ).select(*df.columns)

    return default_fn(join_hot_keys("left_anti")).unionByName(
        hot_key_fn(join_hot_keys("left_semi"))
    )


def clear_output_partitioning(df: DataFrame) -> DataFrame:
    """Clear the plan's output partitioning metadata without shuffling or merging partitions."""
    return df.coalesce(_MAX_PARTITIONS)
