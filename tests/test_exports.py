"""Test jobs that read CSV exports against Python's CSV reader combined with pandas or SQL."""

import math
from pathlib import Path

import pandas as pd
import pytest

from tests.support import (
    assert_same_rows,
    read_exported_transactions,
    read_table,
    run_sql,
    to_transaction_tuples,
    unpack_files,
    values,
    write_dataset,
)
from tillwatch.plans import intake_sql, layers_sql, quality_sql, reports_sql
from tillwatch.plans.end_to_end import files_to_alert
from tillwatch.plans.intake import prepare_transaction_files
from tillwatch.plans.profiling import EXPLORATORY_REPORTS, profile_transaction_files
from tillwatch.plans.reports import holdout_validation
from tillwatch.schemas import RAW_EXPORT, STRING, TRANSACTION
from tillwatch.sources.files import read_csv


@pytest.fixture(params=["usual_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_cleaned_files_match_exported_records(spark, lake, data):
    cleaned_df = prepare_transaction_files(spark, data, lake.root)
    assert cleaned_df.schema == TRANSACTION
    assert_same_rows(
        values(cleaned_df), to_transaction_tuples(read_exported_transactions(data))
    )


def test_cleaning_partitions_by_split_and_overwrites_previous_output(
    spark, tmp_path, awkward_data, empty_data
):
    prepare_transaction_files(spark, awkward_data, str(tmp_path))
    csv_paths = list(Path(tmp_path, "exports", "cleaned").glob("*/*.csv"))
    assert {path.parent.name for path in csv_paths} == {"split=train", "split=test"}
    assert {path.read_text().split("\n")[0] for path in csv_paths} == {
        ",".join(TRANSACTION.names)
    }
    assert prepare_transaction_files(spark, empty_data, str(tmp_path)).isEmpty()


def test_read_csv_resolves_columns_from_each_file_header(spark, tmp_path, data):
    export_dir = unpack_files(read_table(data, "export_files"), tmp_path)
    raw_df = read_csv(spark, export_dir, RAW_EXPORT).drop("file_path")
    assert_same_rows(
        values(raw_df), to_transaction_tuples(read_exported_transactions(data))
    )


def test_training_data_profile_matches_pandas(spark, tmp_path, data):
    train_pdf = pd.DataFrame(read_exported_transactions(data)).query(
        "split == 'train'"
    )[TRANSACTION.names]
    expected = [
        ("rows", "*", len(train_pdf)),
        ("duplicate_rows", "*", train_pdf.duplicated().sum()),
    ]
    for name, column in train_pdf.items():
        expected += [
            ("nulls", name, column.isna().sum()),
            ("distinct", name, column.nunique()),
        ]
        if TRANSACTION[name].dataType != STRING:
            metrics = ["mean", "std", "min", "p25", "p50", "p75", "max"]
            expected += [
                (m, name, value) for m, value in zip(metrics, column.describe()[1:])
            ]
    expected = [
        (*key, None if math.isnan(value) else float(value)) for *key, value in expected
    ]

    assert_same_rows(
        values(profile_transaction_files(spark, data, str(tmp_path))), expected
    )
    assert {path.name for path in Path(tmp_path, "reports").iterdir()} == set(
        EXPLORATORY_REPORTS
    )


def test_empty_input_profile_has_zero_counts_and_null_statistics(spark, empty_data):
    metric_values = values(profile_transaction_files(spark, empty_data), "metric_value")
    assert (metric_values.count(0), metric_values.count(None)) == (44, 49)


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_holdout_validation_evaluates_each_split_independently(
    request, session, tmp_path, data
):
    expected = []
    for split in ("train", "test"):
        records = [
            row for row in read_exported_transactions(data) if row["split"] == split
        ]
        feed = read_table(data, "merchant_updates")
        history_dir = write_dataset(
            tmp_path / split, card_transactions=records, merchant_updates=feed
        )
        flags = run_sql(history_dir, layers_sql.SILVER_TRANSACTIONS)[
            "fraud_flag"
        ].to_pylist()
        _, *metrics = (
            run_sql(history_dir, reports_sql.DETECTOR_EVALUATION)
            .to_pylist()[0]
            .values()
        )
        expected.append((split, len(records), sum(flags), *metrics))
    assert_same_rows(
        values(holdout_validation(request.getfixturevalue(session), data)), expected
    )


def test_files_to_alert_is_incremental_and_idempotent(
    spark, lake, tmp_path, awkward_data
):
    records = read_exported_transactions(awkward_data)
    feed = run_sql(awkward_data, intake_sql.VALID_MERCHANT_RECORDS).to_pylist()
    history_dir = write_dataset(
        tmp_path / "history", card_transactions=records, merchant_updates=feed
    )
    models = run_sql(history_dir, layers_sql.MODEL_SIZES).to_pylist()
    row_counts = {model["model"]: model["row_count"] for model in models}
    silver = run_sql(history_dir, layers_sql.SILVER_TRANSACTIONS)
    checks = run_sql(history_dir, quality_sql.GOLD_CHECK_RESULTS)
    expected = run_sql(history_dir, layers_sql.FRAUD_ALERT).to_pylist()[0] | {
        "bronze_rows": len(records),
        "merchant_records": len(feed),
        "quarantined": run_sql(
            awkward_data, intake_sql.REJECTED_MERCHANT_RECORDS
        ).num_rows,
        "silver_rows": len(records),
        "flagged_rows": sum(silver["fraud_flag"].to_pylist()),
        "fact_rows": row_counts["fact_transactions"],
        "customer_rows": row_counts["dim_customers"],
        "merchant_rows": row_counts["dim_merchants"],
        "time_rows": row_counts["dim_time"],
        "failed_checks": sum(checks["should_error"].to_pylist()),
    }

    exports = read_table(awkward_data, "export_files")
    merchant_files = read_table(awkward_data, "merchant_files")
    input_dir = write_dataset(
        tmp_path / "inbox", export_files=exports[:3], merchant_files=merchant_files
    )
    files_to_alert(spark, input_dir, lake.root)
    write_dataset(input_dir, export_files=exports[3:])
    for _ in range(2):
        assert files_to_alert(spark, input_dir, lake.root).toArrow().to_pylist() == [
            expected
        ]


def test_empty_input_produces_empty_layers_and_no_alert(spark, empty_data):
    assert values(files_to_alert(spark, empty_data)) == [(0,) * 12]
