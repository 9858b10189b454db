"""Analyst reports over Silver and Bronze. Fraud rates use `is_fraud`, not `fraud_flag`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import Money, percent
from tillwatch.functions.times import day_or_night, parse_event_time_ntz, is_weekend
from tillwatch.operators.quantiles import find_quantile_neighbours
from tillwatch.schemas import SIGNALS

# Report labels for the 25-point merchant risk buckets and the day/night periods.
RISK_BUCKETS = ("Low (0-24)", "Medium (25-49)", "High (50-74)", "Very High (75-100)")
RISK_BUCKET_WIDTH = 25
TIME_PERIODS = ("Day (6am-10pm)", "Night (10pm-6am)")


def fraud_rate(
    rows: DataFrame,
    group_cols: Sequence[Column | str],
    min_count: int = 1,
    count_name: str = "total_transactions",
) -> DataFrame:
    """Return the row count, fraud count and fraud rate per group with at least `min_count` rows."""
    return (
        rows.groupBy(*group_cols)
        .agg(F.count("*").alias(count_name), F.sum("is_fraud").alias("fraud_count"))
        .filter(F.col(count_name) >= min_count)
        .withColumn("fraud_rate_pct", percent(F.col("fraud_count"), F.col(count_name)))
    )


def fraud_rate_by_category(silver: DataFrame) -> DataFrame:
    """Return the fraud rate per category in descending order."""
    return _sort_descending(fraud_rate(silver, ["category"]))


def fraud_rate_by_state(
    silver: DataFrame, min_count: int = 100, top: int = 10
) -> DataFrame:
    """Return the top states by fraud rate, among those with at least `min_count` rows."""
    return _sort_descending(fraud_rate(silver, ["state"], min_count)).limit(top)


def fraud_rate_by_merchant(
    silver: DataFrame, min_count: int = 30, top: int = 10
) -> DataFrame:
    """Return the top merchants by fraud rate, among those with at least `min_count` rows."""
    return _sort_descending(fraud_rate(silver, ["merchant"], min_count)).limit(top)


def fraud_rate_by_time_period(silver: DataFrame) -> DataFrame:
    """Return the day and night fraud rates. Null event times count as night."""
    period = day_or_night(parse_event_time_ntz(), *TIME_PERIODS).alias("time_period")
    return _sort_descending(fraud_rate(silver, [period]))


def fraud_rate_by_day_type(silver: DataFrame) -> DataFrame:
    """Return the weekend and weekday fraud rates. Null event times count as weekdays."""
    day_type = F.when(is_weekend(parse_event_time_ntz()), "Weekend").otherwise(
        "Weekday"
    )
    return fraud_rate(silver, [day_type.alias("day_type")])


def fraud_rate_by_hour(silver: DataFrame) -> DataFrame:
    """Return the fraud rate per hour of the day. Null event times sort last."""
    rates = fraud_rate(silver, [F.hour(parse_event_time_ntz()).alias("hour_of_day")])
    return rates.orderBy(F.asc_nulls_last("hour_of_day"))


def fraud_rate_by_risk_bucket(silver: DataFrame) -> DataFrame:
    """Return the fraud rate per merchant risk bucket, clamping out-of-range scores."""
    score = F.col("risk_score")
    index = F.greatest(F.floor(score / RISK_BUCKET_WIDTH), F.lit(0)).cast("int")
    bucket = F.coalesce(
        F.get(F.lit(list(RISK_BUCKETS)), index), F.lit(RISK_BUCKETS[-1])
    )
    rates = fraud_rate(silver.filter(score.isNotNull()), [bucket.alias("risk_bucket")])
    return rates.orderBy("risk_bucket")


def fraud_rate_by_gender(silver: DataFrame) -> DataFrame:
    """Return the fraud rate per gender."""
    return fraud_rate(silver, ["gender"])


def fraud_rate_by_signals(silver: DataFrame) -> DataFrame:
    """Return the fraud rate per observed combination of the four signals in descending order."""
    return _sort_descending(fraud_rate(silver, SIGNALS.names, count_name="txn_count"))


def fraud_rate_by_age_group(silver: DataFrame) -> DataFrame:
    """Return the fraud rate per age group in descending order."""
    return _sort_descending(fraud_rate(silver, ["age_group"], count_name="txn_count"))


def amount_by_fraud_status(rows: DataFrame) -> DataFrame:
    """Return the row count and the mean, exact median and maximum amount per fraud label.

    Amounts are rounded half up to cents.
    """
    stats = rows.groupBy("is_fraud").agg(
        F.count("*").alias("txn_count"),
        Money.of().mean().in_cents().alias("avg_amount"),
        F.max("amt").alias("largest"),
    )
    median_bounds = find_quantile_neighbours(rows, "is_fraud", "amt", {"middle": 0.5})
    median_bounds = median_bounds.withColumnRenamed("is_fraud", "label")
    median = (Money.of("middle.low") + Money.of("middle.high")).map(
        lambda part: part / 2
    )
    return stats.join(
        median_bounds, F.col("is_fraud").eqNullSafe(F.col("label")), "left"
    ).select(
        "is_fraud",
        "txn_count",
        "avg_amount",
        median.in_cents().alias("median_amount"),
        F.round("largest", 2).alias("max_amount"),
    )


def top_customers_by_spend(bronze: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` customers by total spend.

    Requires unmasked rows. Customers with the same full name are aggregated together.
    """
    full_name = F.concat("customer_first_name", F.lit(" "), "customer_last_name")
    spend = Money.of().map(F.sum).as_double().alias("total_spend")
    totals = bronze.groupBy(full_name.alias("customer_full_name")).agg(spend)
    return _sort_descending(totals, "total_spend").limit(k)


def top_merchants_by_avg_amount(rows: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` merchants by mean amount, with no minimum transaction count."""
    averages = rows.groupBy("merchant").agg(
        Money.of().mean().as_double().alias("avg_transaction_amount"),
        F.count("transaction_id").alias("total_transactions"),
    )
    return _sort_descending(averages, "avg_transaction_amount").limit(k)


def top_merchants_by_volume(rows: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` merchants by number of rows with a non-null transaction ID."""
    volumes = rows.groupBy("merchant").agg(
        F.count("transaction_id").alias("transaction_count")
    )
    return _sort_descending(volumes, "transaction_count").limit(k)


def top_merchants_by_fraud(rows: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` merchants by number of transactions labelled as fraud."""
    return _top_merchants_among(rows.filter(F.col("is_fraud") == 1), k)


def top_merchants_by_flags(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` merchants by number of transactions flagged by the detector."""
    return _top_merchants_among(silver.filter("fraud_flag"), k)


def merchant_compliance(silver: DataFrame) -> DataFrame:
    """List each merchant once per category, ordered by compliance status."""
    report = silver.select("merchant", "category", "compliance_status").distinct()
    return report.orderBy(
        *map(F.asc_nulls_last, ("compliance_status", "category", "merchant"))
    )


def _top_merchants_among(transactions: DataFrame, k: int) -> DataFrame:
    counts = transactions.groupBy("merchant").agg(F.count("*").alias("fraud_count"))
    return _sort_descending(counts, "fraud_count").limit(k)


def _sort_descending(
    report: DataFrame, metric_col: str = "fraud_rate_pct"
) -> DataFrame:
    """Sort by `metric_col` descending, breaking ties by the leading key columns, nulls last."""
    return report.orderBy(
        F.desc_nulls_last(metric_col), *map(F.asc_nulls_last, report.columns)
    )
