"""Exact table profiling statistics. See `sketches` for approximations."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillwatch.functions.numbers import zero_if_null
from tillwatch.functions.rows import FINGERPRINT_COLUMNS, fingerprint
from tillwatch.operators.quantiles import interpolate_quantile, find_quantile_neighbours
from tillwatch.schemas import INT, STRING, make_schema
from tillwatch.session import create_literal_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_COLUMN_INFO_SCHEMA = make_schema(column_name=STRING, ordinal=INT, data_type=STRING)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return `table_name` and `row_count` for each table."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def table_info(rows: DataFrame) -> DataFrame:
    """Return each column's ordinal, data type, and non-null and null counts in a single scan."""
    entries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("non_null_count"),
        )
        for ordinal, (name, data_type) in enumerate(rows.dtypes, start=1)
    ]
    return (
        rows.agg(F.array(*entries).alias("entries"))
        .select(F.inline("entries"))
        .withColumn("null_count", F.col("row_count") - F.col("non_null_count"))
    )


def null_counts(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return `column_name` and `null_count` for the given columns (all columns by default)."""
    return table_info(rows.select(*(columns or rows.columns))).select(
        "column_name", "null_count"
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return the `table_info` statistics plus each column's exact `distinct_count`.

    One `count_distinct` per column would shuffle rows as wide as the table. Unpivoting the columns
    of each type first produces one narrow row per value, and every column is read once.
    """

    def count_values(data_type: str) -> DataFrame:
        names = [name for name, dtype in rows.dtypes if dtype == data_type]
        grouped = rows.unpivot([], names, "column_name", "value").groupBy(
            "column_name", "value"
        )
        return grouped.count().select(
            "column_name", F.isnotnull("value").alias("filled"), "count"
        )

    is_not_null = F.col("filled")
    count = F.col("count")
    aggregates = {
        "row_count": F.sum(count),
        "non_null_count": F.sum(F.when(is_not_null, count)),
        "null_count": F.sum(F.when(~is_not_null, count)),
        "distinct_count": F.count_if(is_not_null),
    }
    totals = (
        reduce(
            DataFrame.union,
            map(count_values, sorted({dtype for _, dtype in rows.dtypes})),
        )
        .groupBy("column_name")
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    entries = [
        (name, ordinal, dtype)
        for ordinal, (name, dtype) in enumerate(rows.dtypes, start=1)
    ]
    column_info = create_literal_df(rows.sparkSession, _COLUMN_INFO_SCHEMA, entries)
    return column_info.join(totals, "column_name", "left").fillna(0, list(aggregates))


def distinct_counts(rows: DataFrame) -> DataFrame:
    """Return `column_name` and the exact `distinct_count` for each column."""
    return profile_columns(rows).select("column_name", "distinct_count")


def duplicate_keys(rows: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Return the duplicate values of `key`, including null, most frequent first."""
    counts = rows.groupBy(key).agg(F.count("*").alias("duplicate_count"))
    return counts.filter(F.col("duplicate_count") > 1).orderBy(
        F.desc("duplicate_count"), key
    )


def count_duplicate_rows(rows: DataFrame, **conditions: Column) -> DataFrame:
    """Return one row with `row_count`, a count for each of `conditions`, and `duplicate_rows`.

    Duplicates are identical rows after the first occurrence, treating nulls as equal. Rows are
    compared by fingerprint, so the shuffle is a small fraction of the table's size.
    """
    predicates = {"row_count": F.lit(True), **conditions}
    fingerprint_counts = (
        rows.withColumns(fingerprint(*rows.columns))
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in predicates.items()
            )
        )
    )
    return fingerprint_counts.agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in predicates),
        zero_if_null(F.sum(F.col("row_count") - 1)).alias("duplicate_rows"),
    )


def transaction_totals(transactions: DataFrame) -> DataFrame:
    """Return one row of counts: all rows, non-null transaction ids, frauds and duplicate rows."""
    return count_duplicate_rows(
        transactions,
        total_transactions=F.col("transaction_id").isNotNull(),
        total_fraud=F.col("is_fraud") == 1,
    )


def describe_by(
    rows: DataFrame, by: str = "is_fraud", column: str = "amt"
) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles per non-null `by` value."""
    non_null_df = rows.filter(F.col(by).isNotNull())
    summary = non_null_df.groupBy(by).agg(*_summary_aggregates(column))
    return _with_quartiles(
        summary, find_quantile_neighbours(non_null_df, by, column, QUARTILES), by
    )


def describe_numeric(
    rows: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the `describe_by` statistics for the given columns (all numeric ones by default)."""
    columns = columns or [
        field.name for field in rows.schema if isinstance(field.dataType, NumericType)
    ]
    entries = [
        F.struct(F.lit(name).alias("column_name"), *_summary_aggregates(name))
        for name in columns
    ]
    summary = rows.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "number")
    neighbours = find_quantile_neighbours(
        unpivoted_df, "column_name", "number", QUARTILES
    )
    return _with_quartiles(summary, neighbours, "column_name")


def class_balance(rows: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Return the row count per non-null label and its `share` of all labelled rows."""
    counts = (
        rows.filter(F.col(label).isNotNull())
        .groupBy(label)
        .count()
        .toDF(label, "txn_count")
    )
    labelled_count = counts.agg(F.sum("txn_count")).scalar()
    return counts.withColumn("share", F.col("txn_count") / labelled_count)


def profile_metrics(rows: DataFrame) -> DataFrame:
    """Return the full profile in long format: `metric`, `column_name` and `metric_value`.

    Table-level metrics use `*` as the column name.
    """

    def unpivot(wide_df: DataFrame) -> DataFrame:
        return wide_df.unpivot("column_name", None, "metric", "metric_value")

    table_stats = count_duplicate_rows(rows).select(
        F.lit("*").alias("column_name"),
        F.col("row_count").alias("rows"),
        "duplicate_rows",
    )
    column_stats = profile_columns(rows).select(
        "column_name",
        F.col("null_count").alias("nulls"),
        F.col("distinct_count").alias("distinct"),
    )
    numeric_stats = describe_numeric(rows).drop("value_count")
    numeric_stats = numeric_stats.withColumnsRenamed(
        {"min_value": "min", "max_value": "max"}
    )
    metrics = (
        unpivot(table_stats).union(unpivot(column_stats)).union(unpivot(numeric_stats))
    )
    return metrics.select("metric", "column_name", "metric_value")


def preview(rows: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first `n` rows, numbered in `place`. Other columns break ties; nulls sort last."""
    tie_breakers = [name for name in rows.columns if name not in order_by]
    sort_keys = [F.asc_nulls_last(name) for name in (*order_by, *tie_breakers)]
    first_rows = rows.orderBy(*sort_keys).limit(n)
    return first_rows.select(
        F.row_number().over(Window.orderBy(*sort_keys)).alias("place"), "*"
    )


def _summary_aggregates(column: str) -> list[Column]:
    value = F.col(column).cast("double")
    return [
        F.count(value).alias("value_count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def _with_quartiles(summary: DataFrame, neighbours: DataFrame, by: str) -> DataFrame:
    quartiles = [interpolate_quantile(name).alias(name) for name in QUARTILES]
    return summary.join(neighbours, by, "left").select(
        by, "value_count", "mean", "std", "min_value", *quartiles, "max_value"
    )
