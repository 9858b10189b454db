"""Machine learning jobs for fraud classification and anomaly detection."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.times import parse_event_time_ntz
from tillwatch.operators import models
from tillwatch.operators.evaluation import evaluate_detector
from tillwatch.plans import inputs
from tillwatch.plans.inputs import JOB_RULES
from tillwatch.rules import Rules
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.lake import Lake

_BASE_COLUMNS = ("transaction_id", "event_timestamp", "is_fraud")


def fit_signal_weights(
    spark: SparkSession, data_dir: str, rules: Rules = JOB_RULES
) -> DataFrame:
    """Estimate the effect of each of the four manually weighted signals on the odds of fraud."""
    return models.fit_signal_weights(
        inputs.load_scored_transactions(spark, data_dir, rules)
    )


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    held_out_from: date = date(2024, 1, 1),
    flag_from: float = 0.5,
) -> DataFrame:
    """Train and save a fraud model on data before `held_out_from`, then score the holdout set.

    Holdout precision and recall, using `flag_from` as the inclusive probability threshold, are
    saved as the `classifier_evaluation` report.
    """
    lake = Lake(spark, lake_dir)
    features = models.add_model_inputs(Dataset(spark, data_dir).transactions())
    is_holdout = parse_event_time_ntz().cast("date") >= F.lit(
        held_out_from.isoformat()
    ).cast("date")

    model_path = lake.path("models", "fraud_classifier")
    models.fit_classifier(features.filter(~is_holdout)).write().overwrite().save(
        model_path
    )
    model = LogisticRegressionModel.load(model_path)

    scored = models.add_fraud_probability(features.filter(is_holdout), model)
    scored = scored.select(*_BASE_COLUMNS, "fraud_probability")
    saved_scores = lake.save("reports", "classifier_scores", scored)
    predictions = saved_scores.withColumn(
        "fraud_flag", F.col("fraud_probability") >= flag_from
    )
    lake.save("reports", "classifier_evaluation", evaluate_detector(predictions))
    return saved_scores


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an unsupervised anomaly score for each transaction relative to its card's activity."""
    return models.add_anomaly_scores(inputs.load_bronze(spark, data_dir)).select(
        *_BASE_COLUMNS, "anomaly_score"
    )
