"""Skew-resistant time series operations that never send a hot key's full history to one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.numbers import as_flag
from tillwatch.functions.times import QUARTER_HOUR, time_bucket
from tillwatch.operators.hot_keys import split_hot_keys
from tillwatch.operators.joins import join_lookup
from tillwatch.session import truncate_lineage
from tillwatch.sizing import measured


def add_trailing_day_aggregate(
    daily: DataFrame, agg_expr: Column, days: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add `agg_expr` over a trailing window of `days` calendar days ending on each row's `date`.

    `daily` must have one row per date and `by` group. Each row is exploded into the `days` dates
    it contributes to; dates without an input row are excluded from the result.
    """
    value_cols = [name for name in daily.columns if name not in (*by, "date")]
    current_row = F.first(
        F.when(F.col("lag") == 0, F.struct(*value_cols)), ignorenulls=True
    )
    aggregated = (
        daily.withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(*by, F.date_add("date", "lag").alias("date"))
        .agg(current_row.alias("own"), agg_expr)
        .filter(F.col("own").isNotNull())
    )
    return aggregated.select(*by, "date", "own.*", aggregated.columns[-1])


def add_range_totals(
    rows: DataFrame,
    key: str,
    order_col: str,
    sum_cols: Sequence[str],
    build_totals: Callable[[WindowSpec], dict[str, Column]],
    max_lookback: int | None = None,
) -> DataFrame:
    """Add the range-window sums of `sum_cols` defined by `build_totals`.

    Windows are partitioned by `key` and ordered by the integer `order_col`; neither may be null.
    Hot keys are pre-aggregated per `order_col` value before the window and joined back afterwards.
    If `max_lookback` is set, no frame may extend further back than that. Hot keys are then also
    split into blocks of that size, each of which depends only on the previous block.
    """
    total_cols = build_totals(Window.partitionBy(key).orderBy(order_col))

    def add_hot_key_totals(hot: DataFrame) -> DataFrame:
        subtotals = hot.groupBy(key, order_col).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        if max_lookback is None:
            totals = subtotals.withColumns(total_cols)
        else:
            block_id = F.floor(F.col(order_col) / max_lookback)
            totals = (
                subtotals.withColumn(
                    "block", F.explode(F.array(block_id, block_id + 1))
                )
                .withColumns(
                    build_totals(Window.partitionBy(key, "block").orderBy(order_col))
                )
                .filter(F.col("block") == block_id)
            )
        return join_lookup(
            hot, totals.select(key, order_col, *total_cols), [key, order_col]
        )

    return split_hot_keys(
        rows, key, lambda cold: cold.withColumns(total_cols), add_hot_key_totals
    )


def build_validity_periods(observations: DataFrame, key: str) -> DataFrame:
    """Collapse each key's consecutive observations with the same state into SCD Type 2 periods.

    `observations` must have non-null `key`, `time` and `state` (struct) columns. The result has
    `key`, `version`, `state`, `valid_from`, `valid_to` and the `count` of observations.
    """

    def build_periods_by_key(rows: DataFrame) -> DataFrame:
        return _find_state_runs(rows.withColumn("count", F.lit(1)), [key]).select(
            key,
            F.col("run").cast("int").alias("version"),
            "state",
            F.col("time").alias("valid_from"),
            F.lead("time")
            .over(Window.partitionBy(key).orderBy("run"))
            .alias("valid_to"),
            "count",
        )

    return split_hot_keys(
        observations,
        key,
        build_periods_by_key,
        lambda hot: _build_periods_by_block(hot, key),
    )


def _find_state_runs(
    observations: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Find consecutive runs of the same `state` in each partition, numbered from 1 in `run`."""
    window = Window.partitionBy(*partition_cols).orderBy("time", "state")
    is_run_start = as_flag(~F.lag("state").over(window).eqNullSafe(F.col("state")))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        observations.withColumn("run", F.sum(is_run_start).over(cumulative_window))
        .groupBy(*partition_cols, "run", "state")
        .agg(F.min("time").alias("time"), F.sum("count").alias("count"))
    )


def _build_periods_by_block(observations: DataFrame, key: str) -> DataFrame:
    """Build validity periods for hot keys from state runs within 15-minute blocks.

    The per-key window sorts only one summary row per block, to compute its version offset.
    """
    state_counts = observations.groupBy(key, "time", "state").count()
    bucketed = state_counts.withColumn(
        "block", time_bucket(F.col("time"), QUARTER_HOUR)
    )
    runs = truncate_lineage(_find_state_runs(bucketed, [key, "block"]))

    block_window = Window.partitionBy(key).orderBy("block")
    is_continuation = as_flag(F.lag("closing").over(block_window) == F.col("opening"))
    cumulative_versions = F.sum(F.col("runs") - is_continuation).over(block_window)
    offsets = (
        runs.groupBy(key, "block")
        .agg(
            F.max("run").alias("runs"),
            F.min_by("state", "run").alias("opening"),
            F.max_by("state", "run").alias("closing"),
        )
        .select(key, "block", (cumulative_versions - F.col("runs")).alias("offset"))
    )

    # Each run contributes to its own version and to the previous version's `valid_to`.
    run_version = (F.col("offset") + F.col("run")).cast("int")
    is_run_version = F.col("version") == run_version
    return (
        join_lookup(runs, measured(offsets), [key, "block"])
        .withColumn("version", F.explode(F.array(run_version, run_version - 1)))
        .filter(F.col("version") > 0)
        .groupBy(key, "version")
        .agg(
            F.max(F.when(is_run_version, F.col("state"))).alias("state"),
            F.min(F.when(is_run_version, F.col("time"))).alias("valid_from"),
            F.min(F.when(~is_run_version, F.col("time"))).alias("valid_to"),
            F.sum(F.when(is_run_version, F.col("count"))).alias("count"),
        )
    )
