"""Rule-based fraud detection: four signals, a weighted risk score and a fraud flag.

The label `is_fraud` is never an input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import as_flag
from tillwatch.functions.rows import FINGERPRINT_COLUMNS, fingerprint
from tillwatch.operators.joins import join_lookup
from tillwatch.rules import DEFAULT_RULES, Rules


def velocity_counts(rows: DataFrame, batch_col: str | None = "batch_id") -> DataFrame:
    """Count non-null transaction IDs per card and batch, for groups with more than one row.

    Single-row groups, the common case, are omitted because their count can be derived from the
    row itself. The result is keyed by fingerprint, so it is narrow and can be stored without
    card numbers.
    """
    return (
        _with_card_batch_key(rows, batch_col)
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.count("*").alias("rows"), F.count("transaction_id").alias("shared_count")
        )
        .filter(F.col("rows") > 1)
        .drop("rows")
    )


def add_velocity(
    rows: DataFrame, batch_col: str | None = "batch_id", counts: DataFrame | None = None
) -> DataFrame:
    """Add `txn_count_in_batch`, the number of non-null transaction IDs per card and batch.

    Null card numbers are grouped as one card. If `batch_col` is None, all rows form one batch.

    A window would send all rows of a hot card to one task. To avoid that skew, `velocity_counts`
    are partially aggregated before the shuffle and joined back. Pass `counts` to reuse them.
    """
    counts = velocity_counts(rows, batch_col) if counts is None else counts
    txn_count = F.coalesce("shared_count", F.isnotnull("transaction_id").cast("long"))
    return (
        join_lookup(_with_card_batch_key(rows, batch_col), counts, FINGERPRINT_COLUMNS)
        .withColumn("txn_count_in_batch", txn_count.cast("int"))
        .drop(*FINGERPRINT_COLUMNS, "shared_count")
    )


def filter_risky_merchants(
    merchants: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return high-risk or blacklisted merchants with only the columns needed for scoring.

    All other merchants score the same as unknown ones, so the lookup can omit them.
    """
    is_risky = (F.col("risk_score") >= rules.high_risk_from) | F.col("is_blacklisted")
    return merchants.filter(is_risky).select("merchant", "risk_score", "is_blacklisted")


def add_signal_flags(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the four signals as 0/1 flags. A null input yields 0."""
    return rows.withColumns(
        {
            "high_amount_flag": as_flag(F.col("amt") > rules.high_amount_above),
            "high_velocity_flag": as_flag(
                F.col("txn_count_in_batch") >= rules.high_velocity_from
            ),
            "high_risk_merchant_flag": as_flag(
                F.col("risk_score") >= rules.high_risk_from
            ),
            "blacklisted_merchant_flag": as_flag(F.col("is_blacklisted")),
        }
    )


def add_risk_score(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `risk_score_computed`, the weighted sum of the signal flags."""
    weighted_sum = sum(
        F.col(signal) * weight for signal, weight in rules.weights.items()
    )
    return rows.withColumn("risk_score_computed", weighted_sum)


def add_fraud_flag(
    rows: DataFrame, threshold: int = DEFAULT_RULES.flag_from
) -> DataFrame:
    """Add a non-null `fraud_flag` that is true when the score is at least `threshold`."""
    return rows.withColumn("fraud_flag", F.col("risk_score_computed") >= threshold)


def score(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add or recompute the signals, score and flag. Requires velocity and merchant risk columns."""
    return (
        rows.transform(add_signal_flags, rules)
        .transform(add_risk_score, rules)
        .transform(add_fraud_flag, rules.flag_from)
    )


def _with_card_batch_key(rows: DataFrame, batch_col: str | None) -> DataFrame:
    return rows.withColumns(fingerprint("cc_num", *([batch_col] if batch_col else [])))
