"""Exact quantiles for groups of any size.

Spark's exact `percentile` collects all of a group's values in one task. This module buckets the
values and aggregates only the bucket counts. The few buckets that contain a target rank are split
into finer buckets, then into individual values. The input is scanned twice, with minimal shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.joins import join_lookup
from tillwatch.session import truncate_lineage
from tillwatch.sizing import measured

# Buckets per factor of e in each pass. Powers of two, so fine buckets nest inside coarse ones.
_BUCKETS_PER_LOG_UNIT = (2**8, 2**24)
_LOG_OF_SMALLEST_DOUBLE = -745


def find_quantile_neighbours(
    df: DataFrame, by: str, column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the values on either side of each quantile per `by` group, including the null group.

    Each entry in `quantiles` becomes a struct column: `low` and `high` are the sorted values around
    position quantile * (n - 1), and `share` is the interpolation weight from `low` to `high`.
    Groups with no non-null values are omitted.
    """
    value = F.col("value")
    count = F.col("count")
    start_rank = F.col("before")
    positions = {
        name: (F.col("total") - 1) * quantile for name, quantile in quantiles.items()
    }

    def has_rank(rank: Column) -> Column:
        return (start_rank <= rank) & (rank < start_rank + count)

    is_target = F.exists(
        F.array(*positions.values()),
        lambda pos: has_rank(F.floor(pos)) | has_rank(F.ceil(pos)),
    )
    coarse, fine = (
        F.floor(_log_scale(value) * resolution) for resolution in _BUCKETS_PER_LOG_UNIT
    )
    values = (
        df.filter(F.col(column).isNotNull())
        .select(
            F.struct(by).alias("group"), F.col(column).cast("double").alias("value")
        )
        .withColumn("coarse", coarse)
    )

    def filter_to_targets(
        histogram: DataFrame, rows: DataFrame, bucket: str
    ) -> DataFrame:
        targets = measured(
            histogram.filter(is_target).select("group", bucket, "before", "total")
        )
        return join_lookup(
            rows.drop("before", "total"), targets, ["group", bucket], "inner"
        )

    # First scan: build a coarse histogram for each group.
    weighted_values = values.withColumns({"count": F.lit(1), "before": F.lit(0)})
    histogram = _count_per_bucket(weighted_values, ["group"], "coarse")
    histogram = histogram.withColumn(
        "total", F.sum(count).over(Window.partitionBy("group"))
    )

    # Second scan: count the occurrences of each value, only in buckets containing a target rank.
    candidates = filter_to_targets(histogram, values, "coarse")
    candidates = truncate_lineage(
        candidates.groupBy(*candidates.columns).count().withColumn("fine", fine)
    )
    parent_keys = ["group", "total", "coarse"]
    candidates = filter_to_targets(
        _count_per_bucket(candidates, parent_keys, "fine"), candidates, "fine"
    )
    histogram = _count_per_bucket(candidates, [*parent_keys, "fine"], "value")

    neighbours = [
        F.struct(
            F.max(F.when(has_rank(F.floor(pos)), value)).alias("low"),
            F.max(F.when(has_rank(F.ceil(pos)), value)).alias("high"),
            F.max(pos - F.floor(pos)).alias("share"),
        ).alias(name)
        for name, pos in positions.items()
    ]
    return histogram.groupBy(F.col("group")[by].alias(by)).agg(*neighbours)


def interpolate_quantile(neighbours: str) -> Column:
    """Linearly interpolate a quantile between `low` and `high` in the `neighbours` struct."""
    low, high, weight = (F.col(neighbours)[field] for field in ("low", "high", "share"))
    return low + (high - low) * weight


def _log_scale(value: Column) -> Column:
    """Map doubles of any magnitude to a signed log scale from -1455 to 1455, preserving order."""
    magnitude = F.log(F.abs(value)) - _LOG_OF_SMALLEST_DOUBLE
    return F.coalesce(F.signum(value) * magnitude, F.lit(0.0))


def _count_per_bucket(
    values: DataFrame, parent_keys: list[str], bucket: str
) -> DataFrame:
    """Return each bucket's `count` and `before`, the number of preceding values in its group."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*parent_keys).orderBy(bucket)
    )
    return (
        values.groupBy(*parent_keys, "before", bucket)
        .agg(F.sum("count").alias("count"))
        .withColumn("before", F.col("before") + cumulative_count - F.col("count"))
    )
