"""Data quality checks. Each `check_` function returns its failures; `run_checks` counts them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import zero_if_null

# Row-level checks, each mapped to a predicate that is true when a value fails.
_ROW_FAILURE_PREDICATES = {
    "not_null": lambda value: value.isNull(),
    "non_negative": lambda value: value < 0,
}


@dataclass(frozen=True)
class Check:
    """A declarative check on one column. A `relationships` check requires a `parent` table."""

    kind: str
    table: str
    column: str
    parent: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in (*_ROW_FAILURE_PREDICATES, "unique", "relationships"):
            raise ValueError(f"Unknown kind of check: {self.kind!r}")
        if (self.kind == "relationships") != (self.parent is not None):
            raise ValueError("A parent is needed for relationships, and only for them.")


GOLD_CHECKS = (
    Check("not_null", "dim_customers", "customer_id"),
    Check("unique", "dim_customers", "customer_id"),
    Check("not_null", "dim_merchants", "merchant_id"),
    Check("not_null", "dim_time", "event_timestamp"),
    Check("not_null", "fact_transactions", "transaction_id"),
    Check("not_null", "fact_transactions", "customer_id"),
    Check("not_null", "fact_transactions", "merchant_id"),
    Check("relationships", "fact_transactions", "customer_id", parent="dim_customers"),
    Check("relationships", "fact_transactions", "merchant_id", parent="dim_merchants"),
    Check("non_negative", "fact_transactions", "amt"),
)


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return each failing row once per null in `columns`, naming that column in `column_name`."""
    predicates = {
        name: _ROW_FAILURE_PREDICATES["not_null"](F.col(name)) for name in columns
    }
    names = F.array_compact(
        F.array(*(F.when(is_null, name) for name, is_null in predicates.items()))
    )
    failing_df = df.filter(
        reduce(lambda acc, predicate: acc | predicate, predicates.values())
    )
    return failing_df.select(F.explode(names).alias("column_name"), "*")


def check_non_negative(df: DataFrame, column: str = "amt") -> DataFrame:
    """Return the rows where `column` is negative. Zero and null pass."""
    return df.filter(_ROW_FAILURE_PREDICATES["non_negative"](F.col(column)))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values and their counts as `unique_field` and `n_records`."""
    counts = _value_counts(df, column).toDF("unique_field", "n_records")
    return counts.filter(F.col("n_records") > 1)


def check_relationships(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return the non-null `child` keys missing from `parent`, as `missing_key` and `fact_rows`.

    Both sides are aggregated to distinct keys first, so a hot key cannot skew the join.
    """
    counts = _value_counts(child, foreign_key).toDF("missing_key", "fact_rows")
    valid_keys = parent.select(F.col(parent_key).alias("missing_key")).distinct()
    return counts.join(valid_keys, "missing_key", "left_anti")


def run_checks(
    tables: Mapping[str, DataFrame], checks: Sequence[Check] = GOLD_CHECKS
) -> DataFrame:
    """Return one row per check with its `failures`. A table's row-level checks share one scan."""
    results = []
    for name, df in tables.items():
        table_checks = [check for check in checks if check.table == name]
        row_check_results = [
            _check_result_struct(
                check,
                F.count_if(_ROW_FAILURE_PREDICATES[check.kind](F.col(check.column))),
            )
            for check in table_checks
            if check.kind in _ROW_FAILURE_PREDICATES
        ]
        if row_check_results:
            results.append(df.agg(F.array(*row_check_results).alias("results")))
        results += [
            _run_key_check(check, tables)
            for check in table_checks
            if check.kind not in _ROW_FAILURE_PREDICATES
        ]

    missing_tables = {check.table for check in checks} - set(tables)
    if missing_tables:
        raise KeyError(
            f"Checks name tables that were not given: {sorted(missing_tables)}"
        )
    has_failures = F.col("failures") != 0
    return (
        reduce(DataFrame.union, results)
        .select(F.inline("results"))
        .withColumns({"should_warn": has_failures, "should_error": has_failures})
    )


def _run_key_check(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    df = tables[check.table]
    if check.kind == "unique":
        violations = check_unique(df, check.column)
        failure_count = F.count("*")
    else:
        violations = check_relationships(
            df, check.column, tables[check.parent], check.column
        )
        failure_count = zero_if_null(F.sum("fact_rows"))
    return violations.agg(
        F.array(_check_result_struct(check, failure_count)).alias("results")
    )


def _check_result_struct(check: Check, failure_count: Column) -> Column:
    return F.struct(
        F.lit(check.kind).alias("check_type"),
        F.lit(check.table).alias("table_name"),
        F.lit(check.column).alias("column_name"),
        failure_count.alias("failures"),
    )


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull()).groupBy(column).count()
