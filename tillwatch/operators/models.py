"""Statistical models used to evaluate the hand-written rules and as alternatives to them."""

import math
from dataclasses import dataclass
from operator import mul

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.geo import distance_from_home_km
from tillwatch.functions.numbers import zero_if_null
from tillwatch.functions.rows import FINGERPRINT_COLUMNS, fingerprint
from tillwatch.functions.times import parse_event_time_ntz
from tillwatch.operators.joins import join_lookup
from tillwatch.operators.scoring import add_velocity, velocity_counts
from tillwatch.schemas import DOUBLE, INT, LONG, SIGNALS, STRING, make_schema
from tillwatch.session import truncate_lineage, create_literal_df
from tillwatch.sizing import measured

HOURS = range(24)
MODEL_INPUTS = ("log_amount", "log_distance", "log_velocity", "hour", "slot")

_CATEGORY_HASH_BUCKETS = 128
_NEWTON_STEPS = 200
_BINS_PER_LOG_UNIT = 3

# Log amounts and distances are centred near a typical raw value of about 50.
_LOG_FEATURE_CENTER = 4.0


def fit_signal_weights(silver: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Estimate each signal's fraud odds ratio using ridge logistic regression.

    Spark aggregates the labelled rows to a count per signal combination and label. These counts
    (at most 32) are sufficient statistics, so the data is scanned once, not once per iteration.
    The result is empty unless both labels are present.
    """
    labelled_df = silver.filter(F.col("is_fraud").isin(0, 1))
    signal_counts = labelled_df.groupBy(*SIGNALS.names, "is_fraud").count().collect()
    odds_ratios = []
    if {row["is_fraud"] for row in signal_counts} == {0, 1}:
        matrix = np.array(signal_counts, dtype=float)
        coefficients = _fit_ridge_logistic(
            matrix[:, :-2], matrix[:, -2], matrix[:, -1], penalty
        )
        odds_ratios = zip(
            ["intercept", *SIGNALS.names], np.exp(coefficients).tolist(), strict=True
        )
    return create_literal_df(
        silver.sparkSession, make_schema(term=STRING, odds_ratio=DOUBLE), odds_ratios
    )


def add_model_inputs(transactions: DataFrame) -> DataFrame:
    """Add log-binned amount, distance and velocity, the hour, and the category's hash bucket."""

    def quantize_log(value: Column) -> Column:
        return F.rint(F.log1p(value) * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT

    velocity = F.when(F.col("cc_num").isNotNull(), F.col("txn_count_in_batch"))
    return add_velocity(
        transactions, counts=measured(velocity_counts(transactions))
    ).withColumns(
        {
            "log_amount": quantize_log(F.abs("amt")) - _LOG_FEATURE_CENTER,
            "log_distance": quantize_log(distance_from_home_km()) - _LOG_FEATURE_CENTER,
            "log_velocity": quantize_log(velocity),
            "hour": F.hour(parse_event_time_ntz()),
            "slot": F.pmod(F.hash("category"), _CATEGORY_HASH_BUCKETS),
        }
    )


def fit_classifier(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the rows from `add_model_inputs` that are labelled 0 or 1.

    Rows with identical inputs and label are aggregated into one weighted example, so the history
    is scanned once and the cost per iteration is roughly independent of its size. One
    pseudo-example with null inputs is added per label, as in Laplace smoothing, so the model can
    be fitted even when a label is missing.
    """
    counts = (
        examples.filter(F.col("is_fraud").isin(0, 1))
        .groupBy(*MODEL_INPUTS, "is_fraud")
        .count()
    )
    pseudocounts = create_literal_df(
        counts.sparkSession, make_schema(is_fraud=INT, count=LONG), [(0, 1), (1, 1)]
    )
    weighted_df = truncate_lineage(
        counts.unionByName(pseudocounts, allowMissingColumns=True)
    )
    buckets = F.sequence(F.lit(0), F.lit(_CATEGORY_HASH_BUCKETS - 1))
    one_hot = F.transform(
        buckets, lambda bucket: bucket.eqNullSafe(F.col("slot")).cast("double")
    )
    features = array_to_vector(F.concat(F.array(*_numeric_features()), one_hot))
    estimator = LogisticRegression(
        labelCol="is_fraud", weightCol="count", regParam=1e-3, maxIter=50, tol=1e-4
    )
    return estimator.fit(weighted_df.withColumn("features", features))


def add_fraud_probability(df: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the model's `fraud_probability` to the output of `add_model_inputs`.

    The model is applied as column arithmetic, which is far faster than building a vector per row.
    """
    features = _numeric_features()
    coefficients = model.coefficients.toArray().tolist()
    category_effect = F.get(F.lit(coefficients[len(features) :]), "slot")
    log_odds = sum(map(mul, features, coefficients), category_effect + model.intercept)
    return df.withColumn("fraud_probability", 1 / (1 + F.exp(-log_odds)))


@dataclass(frozen=True)
class Spread:
    """Mean and variance of a quantity on a fixed-point log scale (100 times the natural log)."""

    mean: float
    variance: float

    @classmethod
    def from_moments(cls, mean: float | None, mean_square: float | None) -> "Spread":
        """Build from the first two moments. The variance is at least 1, even with no data."""
        mean_or_zero = mean or 0.0
        return cls(mean_or_zero, max((mean_square or 0.0) - mean_or_zero**2, 1.0))


def add_anomaly_scores(transactions: DataFrame, prior_weight: int = 10) -> DataFrame:
    """Add an unsupervised `anomaly_score` that measures deviation from typical behaviour.

    The score is a negative log likelihood of the amount given the card, the distance from home
    and the hour. Each card's mean log amount is shrunk towards the population mean, weighted as
    `prior_weight` rows, so new cards fall back to the population baseline. Null inputs
    contribute zero.
    """
    features_df = transactions.withColumns(
        {
            "amount_level": _fixed_point_log(F.abs("amt")),
            "distance_level": _fixed_point_log(distance_from_home_km()),
            "hour": F.hour(parse_event_time_ntz()),
            **fingerprint("cc_num"),
        }
    )
    amount = F.col("amount_level")
    distance = F.col("distance_level")
    population = features_df.agg(
        F.struct(F.avg(amount), F.avg(amount * amount)).alias("amounts"),
        F.struct(F.avg(distance), F.avg(distance * distance)).alias("distances"),
        F.array(*(F.count_if(F.col("hour") == hour) + 1 for hour in HOURS)).alias(
            "hours"
        ),
    ).first()
    amount_stats = Spread.from_moments(*population["amounts"])
    distance_stats = Spread.from_moments(*population["distances"])
    hour_scores = [
        math.log(max(population["hours"]) / count) for count in population["hours"]
    ]

    smoothed_mean = (F.sum(amount) + prior_weight * amount_stats.mean) / (
        F.count(amount) + prior_weight
    )
    by_card = features_df.filter(F.col("cc_num").isNotNull()).groupBy(
        *FINGERPRINT_COLUMNS
    )
    card_baselines = measured(by_card.agg(smoothed_mean.alias("usual_level")))
    baseline = F.coalesce("usual_level", F.lit(amount_stats.mean))
    excess_distance = F.greatest(distance - distance_stats.mean, F.lit(0.0))
    score = (
        zero_if_null((amount - baseline) ** 2 / (2 * amount_stats.variance))
        + excess_distance**2 / (2 * distance_stats.variance)
        + zero_if_null(F.get(F.lit(hour_scores), "hour"))
    )
    return join_lookup(features_df, card_baselines, FINGERPRINT_COLUMNS).select(
        *transactions.columns, score.alias("anomaly_score")
    )


def _numeric_features() -> list[Column]:
    amount = F.col("log_amount")
    distance = F.col("log_distance")
    angle = F.col("hour") * (2 * math.pi / len(HOURS))
    basis_terms = [amount, amount**2, distance, distance**2, F.sin(angle), F.cos(angle)]
    return [zero_if_null(feature) for feature in (*basis_terms, F.col("log_velocity"))]


def _fixed_point_log(value: Column) -> Column:
    """Round `100 * log1p(value)` to a whole number, so sums do not depend on row order."""
    return F.rint(100 * F.log1p(value))


def _fit_ridge_logistic(
    signals: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the intercept and coefficients that minimise mean log loss plus an L2 penalty."""
    design = np.column_stack([np.ones(len(labels)), signals])
    weights = counts / counts.sum()
    ridge = np.diag([0.0] + [2 * penalty] * signals.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (weights * (predicted - labels)) + ridge @ coefficients
        hessian = (design.T * (weights * predicted * (1 - predicted))) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        max_logit_change = np.abs(design @ step).max()
        coefficients -= step / max(1.0, max_logit_change)
        if np.abs(step).max() < 1e-10:
            break
    return coefficients
