"""Small summary tables of the star schema for dashboards.

Time attributes depend only on the fact's timestamp, so they are derived instead of joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import Money, total_amount
from tillwatch.operators.gold import add_time_attributes
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.timelines import add_trailing_day_aggregate
from tillwatch.sizing import measured

_COUNT_COLUMNS = ("txn_count", "fraud_count", "flagged_count")


def daily_trend(fact: DataFrame) -> DataFrame:
    """Aggregate volume, fraud and flags by date, with the trailing seven-day fraud rate."""
    daily_totals = (
        _filter_dated_facts(fact)
        .groupBy("date")
        .agg(
            *_count_aggregates(),
            total_amount().alias("total_amount"),
            total_amount(F.when(F.col("is_fraud") == 1, F.col("amt"))).alias(
                "fraud_amount"
            ),
        )
    )
    weekly_rate = (100 * F.sum("fraud_count") / F.sum("txn_count")).alias(
        "fraud_rate_7d_pct"
    )
    return add_trailing_day_aggregate(daily_totals, weekly_rate, days=7)


def risk_heatmap(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Aggregate volume, fraud, flags and mean risk score by merchant category, weekday and hour."""
    categories = measured(merchants.select("merchant_id", "merchant_category"))
    return (
        join_lookup(_filter_dated_facts(fact), categories, ["merchant_id"])
        .groupBy("merchant_category", "day_of_week", "hour_of_day")
        .agg(*_count_aggregates(), F.avg("risk_score_computed").alias("avg_risk_score"))
    )


def star_totals(
    fact: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Cube the fact table by customer state, age group and compliance status.

    `total_level` is the grouping id: it adds 4, 2 and 1 respectively for rolled-up columns. A
    customer can have several dimension rows, so only the minimum is joined to avoid double counting.
    Facts are pre-aggregated by customer and status before the cube expands them eightfold.
    """
    nulls_last_key = F.struct(
        F.isnull("state"), "state", F.isnull("age_group"), "age_group"
    )
    customer_attributes = (
        customers.groupBy("customer_id")
        .agg(F.min(nulls_last_key).alias("first"))
        .select("customer_id", "first.state", "first.age_group")
    )
    statuses = measured(merchants.select("merchant_id", "compliance_status"))
    customer_totals = (
        join_lookup(fact, statuses, ["merchant_id"])
        .groupBy("customer_id", "compliance_status")
        .agg(*_count_aggregates(), *Money.of().total().columns())
    )
    cube_cols = ["state", "age_group", "compliance_status"]
    txn_count, *fraud_counts = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    totals = (
        customer_totals.join(customer_attributes, "customer_id", "left")
        .cube(*cube_cols)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            txn_count,
            F.count_distinct("customer_id").alias("customer_count"),
            *fraud_counts,
            Money.named().total().as_double().alias("total_amount"),
        )
    )
    return totals.select("total_level", *totals.drop("total_level").columns)


def _filter_dated_facts(fact: DataFrame) -> DataFrame:
    return add_time_attributes(fact).filter(F.col("date").isNotNull())


def _count_aggregates() -> list[Column]:
    counts = (
        F.count("*"),
        F.count_if(F.col("is_fraud") == 1),
        F.count_if("fraud_flag"),
    )
    return [
        count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS, strict=True)
    ]
