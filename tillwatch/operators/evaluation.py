"""Detector evaluation metrics, misclassification costs and fraud alerts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import Money, percent, total_amount
from tillwatch.rules import DEFAULT_RULES, Rules
from tillwatch.schemas import AMOUNT, LONG

# The cells of the confusion matrix, as (flagged, label).
CONFUSION_MATRIX_CELLS = {
    "true_positives": (True, 1),
    "false_positives": (True, 0),
    "false_negatives": (False, 1),
    "true_negatives": (False, 0),
}
SCORE_THRESHOLDS = tuple(range(0, 110, 5))
LABELLED_FRAUD = "is_fraud = 1"


def evaluate_detector(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute flag rate, confusion matrix, precision and recall in one pass, overall or per group.

    Rows labelled neither 0 nor 1 count towards the flag rate but not the confusion matrix.
    """
    flag = F.col("fraud_flag")
    label = F.col("is_fraud")
    true_positives = F.col("true_positives")
    cells = [
        F.count_if((flag == flagged) & (label == fraud_label)).alias(name)
        for name, (flagged, fraud_label) in CONFUSION_MATRIX_CELLS.items()
    ]
    counts = scored.groupBy(*by).agg(
        F.count("*").alias("total_transactions"),
        F.count_if(flag).alias("flagged_count"),
        *cells,
    )
    return counts.withColumns(
        {
            "precision_pct": percent(
                true_positives, true_positives + F.col("false_positives")
            ),
            "recall_pct": percent(
                true_positives, true_positives + F.col("false_negatives")
            ),
            "flag_rate_pct": percent(
                F.col("flagged_count"), F.col("total_transactions")
            ),
        }
    )


def flag_rate(scored: DataFrame) -> DataFrame:
    """Return a single row with the percentage of flagged transactions."""
    return evaluate_detector(scored).select("flag_rate_pct")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return a single row with the four confusion matrix counts."""
    return evaluate_detector(scored).select(*CONFUSION_MATRIX_CELLS)


def precision_recall(scored: DataFrame) -> DataFrame:
    """Return a single row of precision and recall percentages, null where the denominator is 0."""
    return evaluate_detector(scored).select("precision_pct", "recall_pct")


def signal_ablation(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run `evaluate_detector` with each signal `left_out` in turn, plus a `none` baseline."""
    deductions = {"none": F.lit(0)} | {
        name: F.col(name) * weight for name, weight in rules.weights.items()
    }
    variants = [
        F.struct(
            F.lit(name).alias("left_out"),
            (F.col("risk_score_computed") - deduction >= rules.flag_from).alias(
                "fraud_flag"
            ),
        )
        for name, deduction in deductions.items()
    ]
    return evaluate_detector(
        scored.select("is_fraud", F.inline(F.array(*variants))), ["left_out"]
    )


def threshold_cost_curve(
    scored: DataFrame,
    thresholds: Sequence[int] = SCORE_THRESHOLDS,
    review_cost: float = 5.0,
) -> DataFrame:
    """Compute each threshold's cost as the missed fraud amount plus `review_cost` per flagged row.

    The input is scanned once and aggregated by score and label. Four signals give at most
    16 scores, so the totals fit in one small array that is used to evaluate every threshold.
    """
    fraud_loss = Money.of(
        F.when((F.col("is_fraud") == 1) & (F.col("amt") > 0), F.col("amt"))
    )
    totals = (
        scored.filter(F.col("is_fraud").isin(0, 1))
        .groupBy(F.col("risk_score_computed").alias("score"), "is_fraud")
        .agg(F.count("*").alias("rows"), *fraud_loss.total().columns())
        .agg(
            F.collect_list(F.struct("score", "is_fraud", "rows", *AMOUNT.names)).alias(
                "totals"
            )
        )
    )

    def sum_cell(threshold: Column, measure: str, flagged: bool, label: int) -> Column:
        dtype = AMOUNT[measure].dataType if measure in AMOUNT.names else LONG
        cell_totals = F.filter(
            "totals",
            lambda x: ((x["score"] >= threshold) == flagged) & (x["is_fraud"] == label),
        )
        return F.aggregate(
            cell_totals,
            F.lit(0).cast(dtype),
            lambda acc, x: (acc + x[measure]).cast(dtype),
        )

    def evaluate_threshold(threshold: Column) -> Column:
        cells = {
            name: sum_cell(threshold, "rows", *cell)
            for name, cell in CONFUSION_MATRIX_CELLS.items()
        }
        missed_amount = Money(
            *(
                sum_cell(threshold, n, *CONFUSION_MATRIX_CELLS["false_negatives"])
                for n in AMOUNT.names
            )
        )
        review_count = cells["true_positives"] + cells["false_positives"]
        return F.struct(
            (missed_amount + Money.of(review_count * review_cost))
            .as_double()
            .alias("cost"),
            threshold.alias("threshold"),
            *(cell.alias(name) for name, cell in cells.items()),
            missed_amount.as_double().alias("missed_amount"),
        )

    curve = totals.select(
        F.transform(F.lit(list(thresholds)), evaluate_threshold).alias("curve")
    )
    return curve.select(
        F.inline("curve"), F.array_min("curve").alias("cheapest")
    ).select(
        "threshold",
        *CONFUSION_MATRIX_CELLS,
        "missed_amount",
        F.col("cost").alias("total_cost"),
        (F.col("threshold") == F.col("cheapest.threshold")).alias("is_best"),
    )


def fraud_exposure(
    fact: DataFrame, predicate: Column | str = LABELLED_FRAUD
) -> DataFrame:
    """Return a single row with the count and total amount of fact rows matching `predicate`."""
    return fact.filter(predicate).agg(
        F.count("*").alias("high_risk_count"),
        total_amount().alias("total_exposure_amount"),
    )


def build_fraud_alert(exposure: DataFrame, threshold: int = 0) -> DataFrame:
    """Return the `fraud_exposure` row if its count exceeds `threshold`, otherwise no rows."""
    return exposure.filter(F.col("high_risk_count") > threshold)
