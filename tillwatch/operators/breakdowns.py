"""Top-N rankings across multiple dimensions, by count, fraud share or mean amount."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.numbers import Money
from tillwatch.schemas import AMOUNT


@dataclass(frozen=True)
class Dimension:
    """A string column to group by, its top-N limit (`places`) and the minimum rows per value."""

    column: str
    places: int = 10
    min_rows: int = 1


DESCRIPTIVE_DIMENSIONS = (
    Dimension("category"),
    Dimension("state"),
    Dimension("job"),
    Dimension("gender", places=2),
)
ALL_DIMENSIONS = (*DESCRIPTIVE_DIMENSIONS, Dimension("merchant", min_rows=100))


def top_values(
    rows: DataFrame, dimensions: Sequence[Dimension] = DESCRIPTIVE_DIMENSIONS
) -> DataFrame:
    """Return the most frequent values of each dimension."""
    return _rank_dimension_values(rows, dimensions, "txn_count", F.count("*"))


def top_by_fraud_share(
    rows: DataFrame, dimensions: Sequence[Dimension] = ALL_DIMENSIONS
) -> DataFrame:
    """Return the values of each dimension with the highest share of labelled fraud."""
    return _rank_dimension_values(
        rows, dimensions, "fraud_share", F.avg("is_fraud"), inputs=["is_fraud"]
    )


def top_by_mean_amount(
    rows: DataFrame, dimensions: Sequence[Dimension] = ALL_DIMENSIONS
) -> DataFrame:
    """Return the values of each dimension with the highest mean amount."""
    amounts = rows.select(
        *(dimension.column for dimension in dimensions), *Money.of().columns()
    )
    mean = Money.named().mean().as_double()
    return _rank_dimension_values(
        amounts, dimensions, "mean_amount", mean, inputs=AMOUNT.names
    )


def _rank_dimension_values(
    rows: DataFrame,
    dimensions: Sequence[Dimension],
    measure_name: str,
    measure: Column,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Rank the non-null values of all dimensions in one scan, breaking ties by ascending value.

    The literal bound on `place` lets Spark keep only each task's top rows before ranking.
    """
    columns = [dimension.column for dimension in dimensions]

    def lookup_setting(settings: list[int]) -> Column:
        return F.map_from_arrays(F.lit(columns), F.lit(settings))[F.col("dimension")]

    limits = [dimension.places for dimension in dimensions]
    rank_window = Window.partitionBy("dimension").orderBy(
        F.desc_nulls_last(measure_name), "dim_value"
    )
    return (
        rows.unpivot(list(inputs), columns, "dimension", "dim_value")
        .filter(F.col("dim_value").isNotNull())
        .groupBy("dimension", "dim_value")
        .agg(F.count("*").alias("rows"), measure.alias(measure_name))
        .filter(
            F.col("rows")
            >= lookup_setting([dimension.min_rows for dimension in dimensions])
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(
            (F.col("place") <= max(limits)) & (F.col("place") <= lookup_setting(limits))
        )
        .select("dimension", "place", "dim_value", measure_name)
    )
