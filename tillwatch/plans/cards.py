"""Card and cardholder jobs: behavioural analysis, graph analysis and privacy."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators import activity, graph, history, privacy
from tillwatch.plans import inputs
from tillwatch.plans.inputs import JOB_RULES
from tillwatch.rules import Rules
from tillwatch.sizing import spread
from tillwatch.sources.lake import Lake

# For demos only: hashes in a production export are secure only if the salt is secret.
DEMO_SALT = "demo-salt"


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each cardholder's address and job changes."""
    return history.build_customer_history(inputs.load_bronze(spark, data_dir))


def rolling_velocity(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Compute card velocity over 1-hour and 24-hour event-time windows ending at each purchase."""
    return activity.compute_rolling_velocity(inputs.load_bronze(spark, data_dir), rules)


def distance_signal(
    spark: SparkSession, data_dir: str, far_km: float = 100.0
) -> DataFrame:
    """Compute the distance between each purchase and the cardholder's home."""
    return activity.compute_distance_signal(inputs.load_bronze(spark, data_dir), far_km)


def impossible_travel(
    spark: SparkSession, data_dir: str, max_kmh: float = 900.0
) -> DataFrame:
    """Detect purchases that imply an impossible travel speed since the card's previous purchase."""
    return activity.detect_impossible_travel(
        inputs.load_bronze(spark, data_dir), max_kmh
    )


def common_points_of_purchase(
    spark: SparkSession, data_dir: str, min_victims: int = 3
) -> DataFrame:
    """Find the merchants at which several cards were used in the week before their first fraud."""
    return graph.find_common_points_of_purchase(
        inputs.load_bronze(spark, data_dir), min_victims=min_victims
    )


def linked_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cards linked by person or household, and count the cards with fraud in each group."""
    return graph.find_linked_card_groups(inputs.load_bronze(spark, data_dir))


def fraud_risk_propagation(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Rank cards and merchants by graph proximity to known fraud."""
    return graph.propagate_fraud_risk(inputs.load_bronze(spark, data_dir), iterations)


def salted_masked_export(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    rules: Rules = JOB_RULES,
    salt: str = DEMO_SALT,
) -> DataFrame:
    """Export transactions for sharing, with salted card hashes and masked names and addresses."""
    transactions = spread(inputs.load_bronze(spark, data_dir))
    export = privacy.masked_for_sharing(transactions, salt, rules.age_as_of)
    return Lake(spark, lake_dir).save("exports", "masked", export)


def reidentification_risk(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Measure re-identification risk from Silver's quasi-identifiers: gender, zip and age group."""
    rows = privacy.add_age_group(inputs.load_bronze(spark, data_dir), rules.age_as_of)
    return privacy.reidentification_risk(rows, card="cc_num")
