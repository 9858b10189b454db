"""Verify that streaming results are unaffected by micro-batch boundaries and crash recovery."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    HISTORY_SCHEMA,
    assert_same_table,
    make_dataframe,
    make_merchant_record,
    make_messages,
    read_table,
    run_sql,
    new_session_with_config,
    side_by_side,
    make_transaction,
    values,
    write_dataset,
)
from tests.test_jobs_match_sql import REFERENCE_SQL
from tillwatch import Lake, sizing
from tillwatch.batch import gold
from tillwatch.plans import intake, streams, streams_sql
from tillwatch.schemas import MERCHANT_UPDATE, MESSAGE
from tillwatch.session import COALESCE_CACHED_SETTING
from tillwatch.sources.dataset import StreamedDataset
from tillwatch.sources.tables import (
    BRONZE_MERCHANT_UPDATES,
    BRONZE_TRANSACTIONS,
    FACT_TRANSACTIONS,
    SILVER_TRANSACTIONS,
)
from tillwatch.streaming import ingestion, monitors
from tillwatch.streaming.intake import stream_merchant_validation
from tillwatch.streaming.runner import await_streams
from tillwatch.streaming.state import MerchantFeedState

NUM_DELIVERIES = 3

# Input tables that are delivered incrementally to each job.
STREAM_INPUT_TABLES = {
    streams.stream_bronze_merchants: ["merchant_messages"],
    streams.stream_bronze_transactions: ["txn_messages"],
    streams.stream_blacklist_lookback: ["txn_messages", "merchant_messages"],
    streams.stream_scores_live_feed: ["txn_messages", "merchant_messages"],
    streams.stream_merchant_upsert: ["merchant_messages"],
    streams.stream_spend_spikes: ["card_transactions"],
    streams.stream_alert_windows: ["card_transactions"],
    streams.stream_silver: ["txn_messages"],
    streams.stream_velocity_windows: ["card_transactions"],
    streams.stream_card_bursts: ["card_transactions"],
    streams.stream_drop_redeliveries: ["txn_messages"],
    intake.merchant_feed_gate: ["merchant_files"],
    intake.merchant_feed_quarantine: ["merchant_files"],
}


def get_delivery_rows(rows, index, in_order):
    """Return the rows for one delivery. Batches may span deliveries and arrive out of order."""
    rows = sorted(rows, key=lambda row: row.get("batch_id", 0)) if in_order else rows
    return rows[
        len(rows) * index // NUM_DELIVERIES : len(rows) * (index + 1) // NUM_DELIVERIES
    ]


def delete_last_commits(lake_dir):
    """Delete each checkpoint's last commit to simulate a crash between write and commit."""
    for commits_dir in Path(lake_dir).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def results(request, tmp_path_factory):
    def build_job_args(job, session):
        lake_dir = tmp_path_factory.mktemp("recovery")
        return job, request.getfixturevalue(session), lake_dir, session == "spark"

    def run_with_crashes(job, session, lake_dir, in_order):
        tables = generate_edge_case_tables()
        stream_inputs = {name: tables.pop(name) for name in STREAM_INPUT_TABLES[job]}
        data_dir = write_dataset(lake_dir / "data", **tables)
        for index in range(NUM_DELIVERIES):
            delivery = {
                name: get_delivery_rows(rows, index, in_order)
                for name, rows in stream_inputs.items()
            }
            write_dataset(data_dir, **delivery)
            delete_last_commits(lake_dir)
            result_df = job(session, data_dir, str(lake_dir))
        return result_df.toArrow()

    with side_by_side(request, run_with_crashes, build_job_args) as futures:
        yield futures


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
@pytest.mark.parametrize("job", STREAM_INPUT_TABLES)
def test_output_matches_reference_sql_after_repeated_crashes(
    request, results, awkward_data, job, session
):
    assert_same_table(
        results[request.node].result(), run_sql(awkward_data, REFERENCE_SQL[job])
    )


def test_restarts_record_correct_metrics_and_write_nothing_when_idle(
    lake, awkward_data
):
    expected = run_sql(awkward_data, streams_sql.ROWS_PER_BATCH)
    for _ in range(2):
        counts_df = streams.run_streams_with_restart(
            lake.spark, awkward_data, lake.root, restarts=2
        )
        assert_same_table(counts_df, expected)
    assert len(lake.loads(SILVER_TRANSACTIONS)) == 3
    assert_same_table(ingestion.read_batch_metrics(lake), expected)


def test_batch_split_across_files_is_fully_counted_in_silver_metrics_and_gold(
    lake, tmp_path
):
    for first_offset in (0, 2):
        messages = make_messages(
            [make_transaction(amt=300.0)] * 2, batch_id=7, first_offset=first_offset
        )
        data_dir = write_dataset(tmp_path, txn_messages=messages)
        silver_df = streams.stream_silver(lake.spark, data_dir, lake.root)
        gold.update_gold_incrementally(lake)
    assert values(silver_df, "txn_count_in_batch", "fraud_flag") == [(4, True)] * 4
    assert values(ingestion.read_batch_metrics(lake)) == [
        ("silver_transactions", 7, 4, 4)
    ]
    assert values(lake.read(FACT_TRANSACTIONS), "fraud_flag") == [True] * 4


def test_backlog_is_processed_in_size_limited_micro_batches(spark, tmp_path):
    for offset in range(3):
        data_dir = write_dataset(
            tmp_path,
            txn_messages=make_messages([make_transaction()], first_offset=offset),
        )
    lake = Lake(new_session_with_config(spark, {sizing.BYTES_PER_TRIGGER.setting: "1"}))
    silver_df = streams.stream_silver(lake.spark, data_dir, lake.root)
    assert values(silver_df, "txn_count_in_batch") == [3, 3, 3]
    assert len(lake.loads(SILVER_TRANSACTIONS)) == 3


@pytest.mark.parametrize(
    ("job", "arrival"),
    [
        (
            streams.stream_spend_spikes,
            {"card_transactions": [make_transaction(cc_num="0", batch_id=2)]},
        ),
        (
            streams.stream_merchant_upsert,
            {
                "merchant_messages": make_messages(
                    [make_merchant_record(merchant="0", last_updated="2025")]
                )
            },
        ),
    ],
    ids=["spend_spikes", "merchant_upsert"],
)
def test_single_row_micro_batch_rewrites_few_state_files(lake, tmp_path, job, arrival):
    txns = [make_transaction(cc_num=str(i)) for i in range(200)]
    records = [make_merchant_record(merchant=str(i)) for i in range(200)]
    files_per_run = []
    for tables in ({"card_transactions": txns, "merchant_updates": records}, arrival):
        job(lake.spark, write_dataset(tmp_path, **tables), lake.root)
        files_per_run.append(
            set(Path(lake.root.removeprefix("file:")).rglob("*.parquet"))
        )
    assert files_per_run[0] != files_per_run[1]
    assert len(files_per_run[0] & files_per_run[1]) > 0.9 * len(files_per_run[0])


def test_merchant_feed_state_reuses_snapshot_until_invalidated(lake):
    def append_and_read_scores(load_id, *scores):
        records = [make_merchant_record(risk_score=score) for score in scores]
        lake.append(
            BRONZE_MERCHANT_UPDATES,
            make_dataframe(lake.spark, MERCHANT_UPDATE, records),
            load_id,
        )
        return sorted(values(feed_state.read(), "risk_score"))

    feed_state = MerchantFeedState(lake)
    assert append_and_read_scores("history", 1, 2, 9) == [1, 2, 9]
    assert append_and_read_scores("stream_0", 3) == [9]
    assert append_and_read_scores("stream_1", 4) == [4, 9]
    assert append_and_read_scores("history", 1) == [1, 3, 4]


def test_live_streams_catch_up_with_both_topics(spark, awkward_data):
    metrics_df = streams.run_streams_live(spark, awkward_data)
    txn_count = len(read_table(awkward_data, "txn_messages"))
    update_count = run_sql(awkward_data, streams_sql.BRONZE_MERCHANT_UPDATES).num_rows
    assert dict(values(metrics_df.groupBy("table_name").sum("rows_written"))) == {
        "bronze_transactions": txn_count,
        "bronze_merchant_updates": update_count,
        "silver_transactions": txn_count,
    }
    assert not spark.streams.active


def test_live_scoring_uses_micro_batch_velocity_and_current_merchant_feed(spark, lake):
    txn_topic = lake.topic("sales")
    merchant_topic = lake.topic("feed")
    with ingestion.running_streams(
        lake, txn_topic, merchant_topic, every="50 milliseconds"
    ) as queries:

        def publish_and_process(topic, segment, payloads):
            messages_df = make_dataframe(
                spark, MESSAGE, make_messages(payloads)
            ).select("msg_value")
            topic.publish_events(messages_df, segment)
            for query in queries:
                query.processAllAvailable()

        publish_and_process(
            txn_topic, "early", [make_transaction(transaction_id="early")] * 2
        )
        publish_and_process(
            merchant_topic, "warning", [make_merchant_record(risk_score=95)]
        )
        publish_and_process(
            txn_topic, "late", [make_transaction(transaction_id="late")]
        )
        publish_and_process(txn_topic, "nothing", [])

    silver_df = lake.read(SILVER_TRANSACTIONS)
    scored_rows = values(
        silver_df, "transaction_id", "txn_count_in_batch", "risk_score"
    )
    assert sorted(scored_rows) == [
        ("early", 2, None),
        ("early", 2, None),
        ("late", 1, 95),
    ]
    assert len(lake.loads(BRONZE_TRANSACTIONS)) == 2


def test_two_validation_streams_can_publish_to_same_topic(spark, lake, awkward_data):
    topic = lake.topic("feed")
    files_df = StreamedDataset(spark, awkward_data).merchant_files()
    for stream_lake in (lake, Lake(spark)):
        await_streams(stream_merchant_validation(files_df, stream_lake, topic))
    valid_count = run_sql(
        awkward_data, REFERENCE_SQL[intake.merchant_feed_gate]
    ).num_rows
    assert topic.snapshot().count() == 2 * valid_count


def test_missing_checkpoint_fails_without_duplicating_rows(spark, lake, awkward_data):
    lake.append(
        BRONZE_TRANSACTIONS,
        make_dataframe(spark, HISTORY_SCHEMA, [make_transaction()]),
        "stream_000000000001",
    )
    with pytest.raises(StreamingQueryException, match="checkpoint is gone"):
        streams.stream_bronze_transactions(spark, awkward_data, lake.root)
    assert lake.read(BRONZE_TRANSACTIONS).count() == 1


def test_missing_checkpoint_fails_without_double_counting_totals(
    spark, lake, awkward_data
):
    totals_table = monitors.ALERT_WINDOWS.table
    lake.replace(
        totals_table,
        make_dataframe(
            spark, totals_table.stored_schema, [{"txn_count": 5, "epoch": 1}]
        ),
    )
    with pytest.raises(StreamingQueryException, match="checkpoint is gone"):
        streams.stream_alert_windows(spark, awkward_data, lake.root)
    assert values(lake.read(totals_table), "txn_count") == [5]


def test_small_micro_batch_writes_one_file_despite_many_shuffle_partitions(
    spark, awkward_data
):
    settings = {"spark.sql.shuffle.partitions": "100", COALESCE_CACHED_SETTING: "false"}
    session = new_session_with_config(spark, settings)
    assert len(streams.stream_alert_windows(session, awkward_data).inputFiles()) == 1
    assert session.conf.get(COALESCE_CACHED_SETTING) == "false"


def test_stream_failure_stops_all_streams(spark, lake, monkeypatch):
    def raise_error(*args):
        raise RuntimeError("planted failure")

    monkeypatch.setattr(ingestion, "build_silver", raise_error)
    txn_topic = lake.topic("sales")
    txn_topic.publish_events(
        make_dataframe(spark, MESSAGE, make_messages([make_transaction()])), "only"
    )
    with pytest.raises(StreamingQueryException, match="planted failure"):
        ingestion.run_streams(
            lake, txn_topic, lake.topic("feed"), every="50 milliseconds"
        )
    assert not spark.streams.active
