"""Tests for fraud scoring and the Bronze-to-Silver transformation."""

from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import (
    HISTORY_SCHEMA,
    assert_same_table,
    make_dataframe,
    make_merchant_record,
    make_transaction,
    values,
)
from tillwatch import Dataset, Rules
from tillwatch.operators.merchants import latest_merchants
from tillwatch.operators.scoring import add_velocity, score
from tillwatch.operators.silver import (
    build_silver,
    build_silver_bulk,
    score_at_event_time,
)
from tillwatch.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    MERCHANT_UPDATE,
    SIGNALS,
    SILVER,
    make_schema,
)

SIGNAL_INPUT_SCHEMA = make_schema(
    amt=DOUBLE, txn_count_in_batch=INT, risk_score=INT, is_blacklisted=BOOLEAN
)


def make_signal_inputs(spark, rows):
    return make_dataframe(
        spark,
        SIGNAL_INPUT_SCHEMA,
        [dict(zip(SIGNAL_INPUT_SCHEMA.names, row)) for row in rows],
    )


def test_nine_of_sixteen_signal_combinations_are_flagged(spark):
    boundary_values = [(200.0, 200.01), (2, 3), (69, 70), (False, True)]
    scored_df = score(make_signal_inputs(spark, product(*boundary_values)))
    assert values(scored_df, *SIGNALS.names) == list(product((0, 1), repeat=4))
    flagged_scores = values(scored_df.filter("fraud_flag"), "risk_score_computed")
    unflagged_scores = values(scored_df.filter("NOT fraud_flag"), "risk_score_computed")
    assert sorted(flagged_scores) == [50, 50, 55, 55, 70, 75, 75, 80, 100]
    assert sorted(unflagged_scores) == [0, 20, 25, 25, 30, 45, 45]


def test_null_inputs_trigger_no_signals(spark):
    scored_df = score(make_signal_inputs(spark, [()]))
    assert values(scored_df, *SIGNALS.names, "fraud_flag") == [(0, 0, 0, 0, False)]


def test_rules_load_from_toml(spark, tmp_path):
    path = tmp_path / "rules.toml"
    path.write_text(
        "high_amount_above=5\namount_weight=7\nflag_from=7\nage_as_of=2020-02-03"
    )
    rules = Rules.from_toml(path)
    assert rules.age_as_of == date(2020, 2, 3)
    scored_df = score(make_signal_inputs(spark, [(5.0,), (6.0,)]), rules)
    assert values(scored_df, "risk_score_computed", "fraud_flag") == [
        (0, False),
        (7, True),
    ]


def test_unknown_rule_key_raises_error(tmp_path):
    (tmp_path / "rules.toml").write_text("flag_form = 7")
    with pytest.raises(TypeError, match="flag_form"):
        Rules.from_toml(tmp_path / "rules.toml")


def test_velocity_counts_non_null_transaction_ids_per_card_and_batch(spark):
    cases = [
        *[(make_transaction(cc_num="busy"), 3, 4)] * 3,
        (make_transaction(cc_num="busy", batch_id=2), 1, 4),
        (make_transaction(cc_num="busy", transaction_id=None), 3, 4),
        (make_transaction(cc_num="lone", transaction_id=None), 0, 0),
        *[(make_transaction(cc_num=None), 2, 2)] * 2,
        (make_transaction(cc_num=""), 1, 1),
    ]
    df = make_dataframe(spark, HISTORY_SCHEMA, [row for row, _, _ in cases])
    assert values(add_velocity(df), "txn_count_in_batch") == [
        count for _, count, _ in cases
    ]
    single_batch_df = add_velocity(df, batch_col=None)
    assert values(single_batch_df, "txn_count_in_batch") == [
        count for _, _, count in cases
    ]


def test_latest_merchant_record_is_kept_intact_regardless_of_arrival_order(spark):
    latest_record = make_merchant_record(
        risk_score=None, last_updated="2024-01-02T00:00:00"
    )
    feed = [
        latest_record,
        make_merchant_record(risk_score=99),
        make_merchant_record(last_updated=None),
    ]
    assert values(latest_merchants(make_dataframe(spark, MERCHANT_UPDATE, feed))) == [
        tuple(latest_record.values())
    ]


def test_silver_matches_schema_and_masks_pii(spark):
    txn = make_transaction()
    silver_df = build_silver(
        make_dataframe(spark, HISTORY_SCHEMA, [txn]),
        make_dataframe(spark, MERCHANT_UPDATE, []),
    )
    assert silver_df.drop("batch_id").schema.toNullable() == SILVER
    pii_columns = [
        "cc_num",
        "customer_first_name",
        "customer_last_name",
        "street",
        "dob",
    ]
    assert not [name for name in pii_columns if txn[name] in repr(values(silver_df))]


def test_silver_is_independent_of_fraud_label_and_partitioning(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    relabelled_df = (
        dataset.transactions()
        .withColumn("is_fraud", 1 - F.col("is_fraud"))
        .repartition(7)
    )
    assert_same_table(
        build_silver_bulk(
            relabelled_df, dataset.merchant_updates().repartition(3)
        ).drop("is_fraud"),
        build_silver_bulk(dataset.transactions(), dataset.merchant_updates()).drop(
            "is_fraud"
        ),
    )


def test_merchant_version_is_effective_from_its_timestamp_inclusive(spark):
    feed = [
        make_merchant_record(risk_score=1, last_updated="2024-01-10T12:00:00"),
        make_merchant_record(risk_score=90, last_updated="2024-01-10T12:00:00.000001"),
    ]
    times = ["11:59:59", "12:00:00", "12:00:01"]
    txns = [
        make_transaction(
            event_timestamp=f"2024-01-10 {time}", amt=500.0, batch_id=batch_id
        )
        for batch_id, time in enumerate(times)
    ]
    scored_df = score_at_event_time(
        make_dataframe(spark, HISTORY_SCHEMA, txns),
        make_dataframe(spark, MERCHANT_UPDATE, feed),
    )
    actual = values(
        scored_df.orderBy("event_timestamp"), "risk_score", "fraud_flag", "flag_changed"
    )
    assert actual == [(None, False, True), (1, False, True), (90, True, False)]
