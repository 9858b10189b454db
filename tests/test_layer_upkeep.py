"""Test the persisted table state after backfills, corrections and hourly runs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    HISTORY_SCHEMA,
    assert_same_table,
    make_dataframe,
    run_sql,
    make_transaction,
    values,
)
from tillwatch import Dataset, Lake, cli
from tillwatch.batch import gold
from tillwatch.batch.bronze import FINAL_TRANSACTIONS, upsert_transactions
from tillwatch.batch.silver import backfill_silver, rescore_silver
from tillwatch.operators.ingest import decode_transactions
from tillwatch.operators.privacy import masked_for_sharing
from tillwatch.operators.quality import Check, run_checks
from tillwatch.plans import layers, layers_sql, quality, streams
from tillwatch.plans.cards import salted_masked_export
from tillwatch.plans.inputs import JOB_RULES
from tillwatch.schemas import DIM_CUSTOMER, DIM_MERCHANT, DIM_TIME, FACT_TRANSACTION
from tillwatch.sources.tables import FACT_TRANSACTIONS, SILVER_TRANSACTIONS

GOLD_SQL = {
    "fact_transactions": layers_sql.FACT_TRANSACTIONS,
    "dim_customers": layers_sql.DIM_CUSTOMERS,
    "dim_merchants": layers_sql.DIM_MERCHANTS,
    "dim_time": layers_sql.DIM_TIME,
}
OUTDATED_FEED_FILTER = "last_updated < '2023-12-31'"


def backfill(lake, data_dir, batch_filter="true", versions="true"):
    dataset = Dataset(lake.spark, data_dir)
    updates_df = dataset.merchant_updates().filter(versions)
    backfill_silver(
        lake, dataset.transactions().filter(batch_filter), updates_df, JOB_RULES
    )


def assert_silver_is_current(lake, data_dir):
    expected = run_sql(data_dir, layers_sql.SILVER_TRANSACTIONS)
    assert_same_table(lake.read(SILVER_TRANSACTIONS), expected)


def assert_gold_is_current(lake, data_dir):
    for table_name, df in gold.read_gold(lake).items():
        assert_same_table(df, run_sql(data_dir, GOLD_SQL[table_name]))


def test_repeated_backfill_overwrites_batch_rows(strained_spark, awkward_data):
    lake = Lake(strained_spark)
    backfill(lake, awkward_data, "batch_id BETWEEN 20 AND 40", OUTDATED_FEED_FILTER)
    backfill(lake, awkward_data, "batch_id <= 30")
    backfill(lake, awkward_data, "batch_id >= 28")
    assert len(lake.loads(SILVER_TRANSACTIONS)) > 8
    assert_silver_is_current(lake, awkward_data)


def test_backfill_replaces_only_matching_streamed_rows(lake, awkward_data):
    dataset = Dataset(lake.spark, awkward_data)
    streamed_count = streams.stream_silver(lake.spark, awkward_data, lake.root).count()
    decoded_df = decode_transactions(dataset.transaction_topic().snapshot())
    backfill_silver(
        lake, decoded_df.filter("batch_id < 65"), dataset.merchant_updates()
    )
    offsets_df = lake.read_stored(SILVER_TRANSACTIONS).select("msg_offset")
    assert_same_table(offsets_df, decoded_df.select("msg_offset"))

    unmatched_df = make_dataframe(
        lake.spark,
        HISTORY_SCHEMA,
        [make_transaction(transaction_id="other", batch_id=66)],
    )
    backfill_silver(lake, unmatched_df, dataset.merchant_updates())
    assert lake.read(SILVER_TRANSACTIONS).count() == streamed_count + 1


def test_alert_and_checks_read_persisted_gold_tables(lake, awkward_data, capsys):
    job_args = lake.spark, awkward_data, lake.root
    layers.refresh_gold_incremental(*job_args)
    orphan_df = make_dataframe(
        lake.spark, FACT_TRANSACTION, [{"transaction_id": "t", "customer_id": "lost"}]
    )
    lake.append(FACT_TRANSACTIONS, orphan_df, "planted")
    fact_df = lake.read(FACT_TRANSACTIONS)
    fraud_count = fact_df.filter("is_fraud = 1").count()
    assert (
        fraud_count
        > run_sql(awkward_data, layers_sql.FRAUD_ALERT)["high_risk_count"][0].as_py()
    )

    assert values(layers.fraud_alert(*job_args), "high_risk_count") == [fraud_count]
    results_df = quality.run_gold_checks(*job_args).filter(
        "check_type = 'relationships'"
    )
    assert dict(values(results_df, "column_name", "failures")) == {
        "customer_id": 1,
        "merchant_id": 0,
    }
    assert (
        cli.main(["check", f"--lake={lake.root}"], lake.spark) == cli.EXIT_CHECKS_FAILED
    )
    assert cli.main(["alert", f"--lake={lake.root}"], lake.spark) == 0
    assert f" {fraud_count}|" in capsys.readouterr().out
    assert sorted(lake.read(FACT_TRANSACTIONS).inputFiles()) == sorted(
        fact_df.inputFiles()
    )


def test_rescore_is_idempotent_and_propagates_to_gold(strained_spark, awkward_data):
    lake = Lake(strained_spark)
    updates_df = Dataset(strained_spark, awkward_data).merchant_updates()
    backfill(lake, awkward_data, versions=OUTDATED_FEED_FILTER)
    gold.refresh_gold(lake)
    assert not rescore_silver(lake, updates_df).isEmpty()
    assert_silver_is_current(lake, awkward_data)

    files_before = sorted(lake.read(SILVER_TRANSACTIONS).inputFiles())
    assert rescore_silver(lake, updates_df).isEmpty()
    assert sorted(lake.read(SILVER_TRANSACTIONS).inputFiles()) == files_before

    with pytest.raises(RuntimeError, match="full refresh"):
        gold.update_gold_incrementally(lake)
    gold.run_hourly(lake, incremental=True)
    assert_gold_is_current(lake, awkward_data)


def test_rescore_updates_merchant_attributes_when_scores_are_unchanged(
    lake, awkward_data
):
    backfill(lake, awkward_data)
    updates_df = Dataset(lake.spark, awkward_data).merchant_updates()
    assert rescore_silver(
        lake, updates_df.withColumn("compliance_status", F.lit("new"))
    ).isEmpty()
    assert set(values(lake.read(SILVER_TRANSACTIONS), "compliance_status")) == {
        "new",
        None,
    }


def test_interrupted_incremental_update_matches_full_refresh_after_retry(
    lake, awkward_data, monkeypatch
):
    backfill(lake, awkward_data, "batch_id < 20")
    gold.refresh_gold(lake)
    backfill(lake, awkward_data, "batch_id >= 20")
    with monkeypatch.context() as patch:
        patch.setattr(gold, "record_applied", lambda lake, loads: None)
        gold.update_gold_incrementally(lake)
    for _ in range(2):
        assert set(
            values(gold.update_gold_incrementally(lake), "rows_added", "rows_removed")
        ) == {(0, 0)}
    assert_gold_is_current(lake, awkward_data)


def test_upsert_is_idempotent_and_order_independent(lake, awkward_data):
    dataset = Dataset(lake.spark, awkward_data)
    decoded_df = decode_transactions(dataset.transaction_topic().snapshot())
    for source_df in (decoded_df, dataset.transactions(), decoded_df):
        upsert_transactions(lake, source_df)
    expected = run_sql(awkward_data, layers_sql.FINAL_TRANSACTIONS)
    assert_same_table(lake.read(FINAL_TRANSACTIONS), expected)


def test_records_exposure_for_every_run_and_alerts_only_above_threshold(lake):
    fact_rows = [
        {"amt": 10.0, "is_fraud": 1, "fraud_flag": False},
        {"amt": None, "is_fraud": 1, "fraud_flag": False},
        {"amt": 7.5, "is_fraud": 0, "fraud_flag": True},
    ]
    lake.replace(
        FACT_TRANSACTIONS, make_dataframe(lake.spark, FACT_TRANSACTION, fact_rows)
    )
    for _ in range(2):
        assert values(gold.raise_alert(lake, "label")) == [(2, 10.0)]
    assert values(gold.raise_alert(lake, "flag", predicate="fraud_flag")) == [(1, 7.5)]
    assert values(gold.raise_alert(lake, "quiet", above=2)) == []
    assert sorted(values(lake.read_stored(gold.ALERTS), "load_id")) == ["flag", "label"]
    assert lake.read(gold.EXPOSURES).count() == 3


def test_each_quality_check_detects_violations(spark):
    orphan_row = {
        "transaction_id": "t",
        "customer_id": "lost",
        "merchant_id": "lost",
        "amt": -0.01,
    }
    tables = {
        "fact_transactions": make_dataframe(
            spark, FACT_TRANSACTION, [orphan_row, orphan_row, {"amt": 0.0}]
        ),
        "dim_customers": make_dataframe(
            spark, DIM_CUSTOMER, [{"customer_id": "twice"}] * 2 + [{}] * 3
        ),
        "dim_merchants": make_dataframe(spark, DIM_MERCHANT, [{}] * 4),
        "dim_time": make_dataframe(spark, DIM_TIME, [{}] * 5),
    }
    results = values(run_checks(tables))
    assert {tuple(key): failures for *key, failures, _, _ in results} == {
        ("not_null", "fact_transactions", "transaction_id"): 1,
        ("not_null", "fact_transactions", "customer_id"): 1,
        ("not_null", "fact_transactions", "merchant_id"): 1,
        ("non_negative", "fact_transactions", "amt"): 2,
        ("relationships", "fact_transactions", "customer_id"): 2,
        ("relationships", "fact_transactions", "merchant_id"): 2,
        ("not_null", "dim_customers", "customer_id"): 3,
        ("unique", "dim_customers", "customer_id"): 1,
        ("not_null", "dim_merchants", "merchant_id"): 4,
        ("not_null", "dim_time", "event_timestamp"): 5,
    }
    assert {row[-2:] for row in results} == {(True, True)}


def test_rejects_invalid_check_definitions():
    with pytest.raises(ValueError, match="Unknown kind"):
        Check("positive", "table", "column")
    with pytest.raises(ValueError, match="parent"):
        Check("relationships", "table", "column")
    with pytest.raises(KeyError, match="absent"):
        run_checks({}, [Check("unique", "absent", "column")])


def test_masked_export_does_not_leak_salt_or_card_numbers(
    spark, tmp_path, awkward_data
):
    # The salt is a dummy test value.
    salted_masked_export(spark, awkward_data, str(tmp_path), salt="pepper")
    files = list(Path(tmp_path).rglob("*.parquet"))
    exported_text = "".join(
        f"{pq.read_table(path).to_pylist()}{path.read_bytes()}" for path in files
    )
    assert "Hot Spot" in exported_text
    assert not [
        text
        for text in ("pepper", "4000000000000001", "Sampleton")
        if text in exported_text
    ]
    with pytest.raises(ValueError, match="salt"):
        masked_for_sharing(
            make_dataframe(spark, HISTORY_SCHEMA, [make_transaction()]), salt=""
        )
