"""Batch jobs for fraud reports and detector performance metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.personal import hash_card_number
from tillwatch.operators import dashboards, evaluation, reports
from tillwatch.operators.merchants import enrich
from tillwatch.operators.privacy import add_age_group
from tillwatch.operators.scoring import add_velocity, score, velocity_counts
from tillwatch.plans import inputs
from tillwatch.plans.inputs import JOB_RULES
from tillwatch.rules import Rules
from tillwatch.session import truncate_lineage
from tillwatch.sizing import measured


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labelled fraud rate per category."""
    return reports.fraud_rate_by_category(inputs.load_bronze(spark, data_dir))


def fraud_rate_by_state(
    spark: SparkSession, data_dir: str, min_count: int = 100, top: int = 10
) -> DataFrame:
    """List the top states by labelled fraud rate, requiring at least `min_count` rows each."""
    return reports.fraud_rate_by_state(
        inputs.load_bronze(spark, data_dir), min_count, top
    )


def fraud_rate_by_merchant(
    spark: SparkSession, data_dir: str, min_count: int = 30, top: int = 10
) -> DataFrame:
    """List the top merchants by labelled fraud rate, requiring at least `min_count` rows each."""
    return reports.fraud_rate_by_merchant(
        inputs.load_bronze(spark, data_dir), min_count, top
    )


def fraud_rate_by_time_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the labelled fraud rate between daytime and nighttime."""
    return reports.fraud_rate_by_time_period(inputs.load_bronze(spark, data_dir))


def fraud_rate_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the labelled fraud rate on weekends and weekdays."""
    return reports.fraud_rate_by_day_type(inputs.load_bronze(spark, data_dir))


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labelled fraud rate for each hour of the day."""
    return reports.fraud_rate_by_hour(inputs.load_bronze(spark, data_dir))


def fraud_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labelled fraud rate per gender."""
    return reports.fraud_rate_by_gender(inputs.load_bronze(spark, data_dir))


def fraud_rate_by_risk_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labelled fraud rate per merchant risk score bucket."""
    enriched = enrich(
        inputs.load_bronze(spark, data_dir),
        inputs.load_current_merchants(spark, data_dir),
    )
    return reports.fraud_rate_by_risk_bucket(enriched)


def fraud_rate_by_signals(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Report the labelled fraud rate for each combination of the four signals."""
    return reports.fraud_rate_by_signals(
        inputs.load_scored_transactions(spark, data_dir, rules)
    )


def fraud_rate_by_age_group(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Report the labelled fraud rate per cardholder age group."""
    with_age_group = add_age_group(inputs.load_bronze(spark, data_dir), rules.age_as_of)
    return reports.fraud_rate_by_age_group(with_age_group)


def amount_by_fraud_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the transaction count and the mean, median and maximum amount per fraud label."""
    return reports.amount_by_fraud_status(inputs.load_bronze(spark, data_dir))


def top_customers_by_spend(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """List the customer names with the highest total spend. The names are not masked."""
    return reports.top_customers_by_spend(inputs.load_bronze(spark, data_dir), k)


def top_merchants_by_avg_amount(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """List the merchants with the highest average amount."""
    return reports.top_merchants_by_avg_amount(inputs.load_bronze(spark, data_dir), k)


def top_merchants_by_volume(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """List the merchants with the most transactions."""
    return reports.top_merchants_by_volume(inputs.load_bronze(spark, data_dir), k)


def top_merchants_by_fraud(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """List the merchants with the most transactions labelled as fraud."""
    return reports.top_merchants_by_fraud(inputs.load_bronze(spark, data_dir), k)


def top_merchants_by_flags(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES, k: int = 10
) -> DataFrame:
    """List the merchants with the most transactions flagged by the detector."""
    return reports.top_merchants_by_flags(
        inputs.load_scored_transactions(spark, data_dir, rules), k
    )


def merchant_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the merchants with their categories and current compliance status."""
    merchant_categories = (
        inputs.load_bronze(spark, data_dir).select("merchant", "category").distinct()
    )
    return reports.merchant_compliance(
        enrich(merchant_categories, inputs.load_current_merchants(spark, data_dir))
    )


def detector_evaluation(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Evaluate the detector against labels: flag rate, confusion matrix, precision and recall."""
    return evaluation.evaluate_detector(
        inputs.load_scored_transactions(spark, data_dir, rules)
    ).select(
        F.col("flag_rate_pct").alias("my_detection_flag_rate_pct"),
        *evaluation.CONFUSION_MATRIX_CELLS,
        "precision_pct",
        "recall_pct",
    )


def holdout_validation(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Evaluate the detector on each split of the CSV exports, treating each file as one batch.

    The exports are parsed once and materialized in scratch storage with card numbers hashed.
    """
    required_columns = [
        "split",
        "file_path",
        "transaction_id",
        "merchant",
        "amt",
        "is_fraud",
    ]
    exports = inputs.exports(spark, data_dir)
    records = truncate_lineage(
        exports.select(*required_columns, hash_card_number().alias("cc_num"))
    )
    with_velocity = add_velocity(
        records, "file_path", measured(velocity_counts(records, "file_path"))
    )
    scored = score(
        enrich(with_velocity, inputs.load_current_merchants(spark, data_dir)), rules
    )
    return evaluation.evaluate_detector(scored, by=["split"]).drop("flag_rate_pct")


def signal_ablation(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Measure each signal's contribution by evaluating the detector without it."""
    return evaluation.signal_ablation(
        inputs.load_scored_transactions(spark, data_dir, rules), rules
    )


def threshold_cost_curve(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = JOB_RULES,
    review_cost: float = 5.0,
) -> DataFrame:
    """Compute missed fraud plus review cost per threshold and mark the lowest-cost threshold."""
    scored = inputs.load_scored_transactions(spark, data_dir, rules)
    return evaluation.threshold_cost_curve(scored, review_cost=review_cost)


def dashboard_daily_trend(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Aggregate daily transaction volume, fraud and flags for the trend chart."""
    return dashboards.daily_trend(inputs.fact(spark, data_dir, rules))


def dashboard_risk_heatmap(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Aggregate risk metrics by merchant category, day of week and hour for the heatmap."""
    fact = inputs.fact(spark, data_dir, rules)
    return dashboards.risk_heatmap(fact, inputs.merchants(spark, data_dir))


def dashboard_star_totals(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Aggregate the fact table as a cube over customer state, age group and compliance status."""
    fact = inputs.fact(spark, data_dir, rules)
    customers = inputs.customers(spark, data_dir, rules)
    return dashboards.star_totals(fact, customers, inputs.merchants(spark, data_dir))
