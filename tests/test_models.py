"""Test fitted models against held-out labels and independent reference calculations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    read_table,
    run_sql,
    make_transaction,
    values,
    write_dataset,
)
from tillwatch.operators.models import add_anomaly_scores
from tillwatch.plans import inputs, layers_sql, models
from tillwatch.plans.inputs_sql import EVENT_TIME
from tillwatch.schemas import SIGNALS

LABELS_SQL = "SELECT transaction_id, event_timestamp, is_fraud FROM card_transactions"


def compute_roc_auc(scored_df, score_col):
    labelled_pdf = scored_df.toArrow().to_pandas().query("is_fraud in (0, 1)")
    fraud_ranks = labelled_pdf[score_col].rank()[labelled_pdf.is_fraud == 1]
    n_fraud = len(fraud_ranks)
    return (fraud_ranks.sum() - n_fraud * (n_fraud + 1) / 2) / (
        n_fraud * (len(labelled_pdf) - n_fraud)
    )


@pytest.mark.parametrize("dataset", ["usual_data", "awkward_data"])
def test_signal_weights_minimise_regularised_loss_over_all_rows(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    odds_ratios = dict(values(models.fit_signal_weights(spark, data_dir)))
    weights = np.log([odds_ratios[name] for name in SIGNALS.names])
    labelled_pdf = (
        run_sql(data_dir, layers_sql.SILVER_TRANSACTIONS)
        .to_pandas()
        .query("is_fraud in (0, 1)")
    )
    signals = labelled_pdf[SIGNALS.names].to_numpy()
    odds = odds_ratios["intercept"] * np.exp(signals @ weights)
    residuals = odds / (1 + odds) - labelled_pdf.is_fraud.to_numpy()
    gradient = [
        residuals.mean(),
        *(residuals @ signals / len(labelled_pdf) + 2 * 0.0005 * weights),
    ]
    assert gradient == pytest.approx([0] * 5, abs=1e-9)


def test_signal_weights_require_both_classes_and_ignore_constant_signals(
    spark, tmp_path
):
    legitimate_rows = [
        make_transaction(amt=900.0, batch_id=batch_id) for batch_id in range(4)
    ]
    data_dir = write_dataset(tmp_path, card_transactions=legitimate_rows)
    assert values(models.fit_signal_weights(spark, data_dir)) == []
    write_dataset(
        data_dir,
        card_transactions=[make_transaction(amt=900.0, is_fraud=1, batch_id=9)],
    )
    expected = {"intercept": 1 / 4} | dict.fromkeys(SIGNALS.names, 1)
    assert dict(values(models.fit_signal_weights(spark, data_dir))) == pytest.approx(
        expected
    )


def test_classifier_detects_held_out_fraud_and_writes_evaluation_report(
    spark, lake, usual_data
):
    scored_df = models.fraud_classifier(spark, usual_data, lake.root)
    assert compute_roc_auc(scored_df, "fraud_probability") >= 0.9
    report = spark.read.parquet(lake.path("reports", "classifier_evaluation")).first()
    true_positives_df = scored_df.where("is_fraud = 1 AND fraud_probability >= 0.5")
    assert report.true_positives == true_positives_df.count()


def test_classifier_scores_all_held_out_rows_without_label_leakage(
    spark, tmp_path, awkward_data
):
    scored_df = models.fraud_classifier(spark, awkward_data)
    holdout_sql = f"{LABELS_SQL} WHERE {EVENT_TIME} >= '2024-01-01'"
    assert_same_table(
        scored_df.drop("fraud_probability"), run_sql(awkward_data, holdout_sql)
    )
    assert all(
        0 <= probability <= 1 for probability in values(scored_df, "fraud_probability")
    )

    relabelled_rows = [
        row | {"is_fraud": 1} if (row["event_timestamp"] or "") >= "2024" else row
        for row in read_table(awkward_data, "card_transactions")
    ]
    rescored_df = models.fraud_classifier(
        spark, write_dataset(tmp_path, card_transactions=relabelled_rows)
    )
    assert_same_table(rescored_df.drop("is_fraud"), scored_df.drop("is_fraud"))


def test_classifier_predicts_even_odds_without_training_data(spark, tmp_path):
    data_dir = write_dataset(tmp_path, card_transactions=[make_transaction()])
    assert values(models.fraud_classifier(spark, data_dir), "fraud_probability") == [
        0.5
    ]


@pytest.mark.parametrize("dataset", ["usual_data", "large_data"])
def test_anomaly_scores_meet_roc_auc_threshold(spark, request, dataset):
    scored_df = models.anomaly_scores(spark, request.getfixturevalue(dataset))
    assert compute_roc_auc(scored_df, "anomaly_score") >= 0.85


@pytest.mark.parametrize("dataset", ["awkward_data", "empty_data"])
def test_every_row_has_finite_anomaly_score(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    scored_df = models.anomaly_scores(spark, data_dir)
    assert_same_table(scored_df.drop("anomaly_score"), run_sql(data_dir, LABELS_SQL))
    assert all(map(math.isfinite, values(scored_df, "anomaly_score")))


def test_anomaly_scores_are_independent_of_labels_and_partitioning(
    spark, strained_spark, awkward_data
):
    relabelled_df = inputs.load_bronze(strained_spark, awkward_data).withColumn(
        "is_fraud", F.lit(1)
    )
    scores = values(add_anomaly_scores(relabelled_df.repartition(5)), "anomaly_score")
    expected = values(models.anomaly_scores(spark, awkward_data), "anomaly_score")
    assert sorted(scores) == sorted(expected)
