"""Test ingestion of backdated files, late-arriving data, wide CSVs and unusual file names."""

import json
import os
import time
from pathlib import Path

import pytest

from tests.support import (
    make_merchant_record,
    make_messages,
    make_transaction,
    unpack_files,
    values,
    write_dataset,
)
from tillwatch import cli
from tillwatch.plans import intake, streams
from tillwatch.schemas import RAW_EXPORT
from tillwatch.sources.files import read_csv
from tillwatch.sources.topics import FolderTopic
from tillwatch.streaming.intake import QUARANTINE

MONTH_SECONDS = 30 * 24 * 3600


def append_transactions(data_dir, start_offset):
    transactions = [make_transaction(batch_id=batch_id) for batch_id in (1, 2, 3)]
    messages = [
        *make_messages(transactions[:2], 1, start_offset),
        *make_messages(transactions[2:], 2, start_offset + 2),
    ]
    return write_dataset(
        data_dir, card_transactions=transactions, txn_messages=messages
    )


@pytest.mark.parametrize(
    "job", [streams.stream_bronze_transactions, intake.publish_transaction_events]
)
def test_backdated_new_files_are_ingested_exactly_once(lake, tmp_path, job):
    data_dir = append_transactions(tmp_path, 0)
    assert job(lake.spark, data_dir, lake.root).count() == 3
    existing_files = set(tmp_path.glob("*/*.parquet"))
    for path in (
        set(Path(append_transactions(tmp_path, 10)).glob("*/*.parquet"))
        - existing_files
    ):
        os.utime(path, (time.time() - MONTH_SECONDS,) * 2)
    for _ in range(2):
        assert job(lake.spark, data_dir, lake.root).count() == 6


def test_restarted_streams_ingest_new_messages(lake, tmp_path):
    for start_offset, expected_count in ((10, 3), (0, 6)):
        data_dir = append_transactions(tmp_path, start_offset)
        counts_df = streams.run_streams_with_restart(lake.spark, data_dir, lake.root)
        totals = dict(values(counts_df.groupBy("table_name").sum("rows_written")))
        assert totals == {
            "bronze_transactions": expected_count,
            "silver_transactions": expected_count,
        }


def test_reads_csv_with_100_columns(spark, tmp_path):
    extra_columns = [f"extra{index}" for index in range(98)]
    extra_values = ["x"] * 98
    lines = [
        ",".join([*extra_columns, "amt", "merchant"]),
        ",".join([*extra_values, "2.5", "Corner Shop"]),
        "",
    ]
    (tmp_path / "wide.csv").write_bytes("\r\n".join(lines).encode())
    assert values(read_csv(spark, str(tmp_path), RAW_EXPORT), "amt", "merchant") == [
        (2.5, "Corner Shop")
    ]


def test_gate_command_skips_only_files_with_dot_prefixed_basename(lake, tmp_path):
    paths = ["a.json", "_b.json", "_in/c.json", ".deep/d.json", ".hidden.json"]
    text_by_path = {
        path: json.dumps([make_merchant_record(merchant=path)], indent=1)
        for path in paths
    }
    files = [
        {"file_path": path, "file_text": text}
        for path, text in (text_by_path | {"e": ""}).items()
    ]
    options = {"lake": lake.root, "topic": tmp_path / "feed"}
    options["dropzone"] = unpack_files(files, tmp_path / "drop zone")
    for _ in range(2):
        cli.main(
            ["gate", *(f"--{name}={value}" for name, value in options.items())],
            lake.spark,
        )

    payloads = values(
        FolderTopic(lake.spark, str(options["topic"])).snapshot(), "msg_value"
    )
    assert sorted(json.loads(payload)["merchant"] for payload in payloads) == sorted(
        paths[:4]
    )
    ((quarantined_path, reason),) = values(lake.read(QUARANTINE), "file_path", "reason")
    assert (quarantined_path.rsplit("/", 2)[1:], reason) == (
        ["drop%20zone", "e"],
        "unparseable",
    )
