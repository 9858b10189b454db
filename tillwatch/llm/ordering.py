"""Distributed prefix sums over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.llm.tables import Materializer


def add_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    store: Materializer,
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value` within each group.

    A window partitioned by group would send a skewed group to a single task. Instead, rows are
    range-partitioned, and each range is summed independently and offset by the totals of preceding
    ranges. Range boundaries come from sampling, so the ranges are materialized before use.

    `order_by` should have no ties, and `df` should be cheap to read twice.
    """
    ranges = store(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "range", F.struct(*group_by, F.spark_partition_id().alias("number"))
        )
    )
    group_window = Window.partitionBy(
        *(F.col("range")[name] for name in group_by)
    ).orderBy("range")
    range_offsets = (
        ranges.groupBy("range")
        .agg(F.sum(value).alias("total"))
        .select(
            "range", exclusive_window_sum(F.col("total"), group_window).alias("opening")
        )
    )
    local_sum = exclusive_window_sum(
        value, Window.partitionBy("range").orderBy(*order_by)
    )
    return ranges.join(range_offsets, "range").select(
        *df.columns, (F.col("opening") + local_sum).alias("before")
    )


def exclusive_window_sum(value: Column, window: WindowSpec) -> Column:
    """Sum `value` over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
