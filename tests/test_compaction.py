"""Test that compaction keeps a stream's load count low across triggers without changing results."""

from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    make_messages,
    run_sql,
    new_session_with_config,
    side_by_side,
    make_transaction,
    values,
    write_dataset,
)
from tests.test_jobs_match_sql import REFERENCE_SQL
from tests.test_lake import NOTES, make_notes, read_notes
from tests.test_stream_recovery import STREAM_INPUT_TABLES, delete_last_commits
from tillwatch import Lake, sizing
from tillwatch.batch import gold
from tillwatch.plans import streams
from tillwatch.sources.dataset import Dataset
from tillwatch.sources.lake import COMPACT_LAYERS_SETTING
from tillwatch.sources.stream_loads import parse_load_epochs
from tillwatch.sources.tables import (
    BRONZE_TRANSACTIONS,
    FACT_TRANSACTIONS,
    SILVER_TRANSACTIONS,
)
from tillwatch.streaming import ingestion, merchant_feed, monitors
from tillwatch.streaming.runner import MicroBatch

# Maps each job to the compacted table that it aggregates, deletes from or rewrites.
STREAM_LOG_TABLES = {
    streams.stream_drop_redeliveries: monitors.FIRST_DELIVERIES,
    streams.stream_spend_spikes: monitors.PURCHASES,
    streams.stream_scores_live_feed: merchant_feed.LIVE_SCORES,
    streams.stream_card_bursts: monitors.BURST_LOG,
}


def trigger(lake, *epochs):
    for epoch in epochs:
        batch = MicroBatch(lake, make_notes(lake, (epoch, "note")), epoch, period=2)
        batch.append(NOTES, batch.rows)
        if batch.tidies_up:
            batch.compact(NOTES)


def get_epoch_ranges(lake, table=NOTES):
    return [
        (epochs[0], epochs[-1])
        for epochs in parse_load_epochs(lake.loads(table)).values()
    ]


def list_load_dirs(lake):
    return set(Path(lake.root.removeprefix("file:")).glob("ops/notes/load_id=*"))


def read_note_ids(lake):
    return [note_id for note_id, _ in read_notes(lake)]


def test_compaction_is_tiered_and_idempotent_on_retry(lake):
    trigger(lake, *range(11), 10)
    assert read_note_ids(lake) == list(range(11))
    assert get_epoch_ranges(lake) == [(0, 7), (8, 9), (10, 10)]
    assert len(lake.read(NOTES).inputFiles()) == 3
    assert len(list_load_dirs(lake)) == 5


def test_read_started_before_compaction_succeeds(lake):
    trigger(lake, 0, 1)
    snapshot_df = lake.read(NOTES)
    trigger(lake, 2)
    assert snapshot_df.count() == 2


def test_superseded_load_dirs_from_previous_run_are_retained_but_ignored(lake):
    trigger(lake, 0, 1)
    previous_dirs = list_load_dirs(lake)
    resumed_lake = Lake(lake.spark, lake.root)
    trigger(resumed_lake, 2, 3, 4)
    assert previous_dirs < list_load_dirs(lake)
    assert read_note_ids(resumed_lake) == [0, 1, 2, 3, 4]
    resumed_lake.delete(NOTES, lake.spark.range(4))
    assert (read_note_ids(resumed_lake), get_epoch_ranges(resumed_lake)) == (
        [4],
        [(4, 4)],
    )


def test_large_loads_are_not_compacted_or_appended_to(spark):
    lake = Lake(new_session_with_config(spark, {sizing.SMALL_LOAD_BYTES.setting: "10"}))
    trigger(lake, 0, 1, 2)
    for note_id in (3, 4):
        lake.merge(NOTES, make_notes(lake, (note_id, "new")), ["id"], top_up=True)
    assert len(lake.loads(NOTES)) == 5


def test_merge_adds_new_keys_to_small_load_and_empty_merge_is_noop(lake):
    for note_id in range(3):
        lake.merge(NOTES, make_notes(lake, (note_id, "new")), ["id"], top_up=True)
    versions = lake.versions(NOTES)
    assert (read_note_ids(lake), len(versions)) == ([0, 1, 2], 1)
    lake.merge(NOTES, make_notes(lake), ["id"], top_up=True)
    assert lake.versions(NOTES) == versions


def test_layer_tables_reject_compaction_by_default(lake):
    with pytest.raises(ValueError, match="keep their names"):
        lake.compact(SILVER_TRANSACTIONS, [])


def test_layer_compaction_does_not_duplicate_rows_in_sql_gold_or_metrics(
    spark, tmp_path
):
    config = {COMPACT_LAYERS_SETTING: "true", sizing.TRIGGERS_PER_SUMMARY.setting: "2"}
    lake = Lake(new_session_with_config(spark, config), str(tmp_path / "compacted"))
    dataset = Dataset(lake.spark, write_dataset(tmp_path))
    topics = dataset.transaction_topic(), dataset.merchant_topic()
    gold.publish_gold(lake)
    for offset, batch_id in enumerate([7, 7, 8, 7]):
        messages = make_messages(
            [make_transaction(amt=300.0)], batch_id=batch_id, first_offset=offset
        )
        write_dataset(tmp_path, txn_messages=messages)
        if offset == 3:
            # Force a retry of the trigger that compacted; the next one updates the compacted load.
            for name in ("2", ".2.crc"):
                (
                    tmp_path
                    / "compacted/checkpoints/silver_transactions/commits"
                    / name
                ).unlink()
        ingestion.run_streams(lake, *topics)
        if offset % 2:
            gold.update_gold_incrementally(lake)

    for table in (BRONZE_TRANSACTIONS, SILVER_TRANSACTIONS, FACT_TRANSACTIONS):
        assert get_epoch_ranges(lake, table) == [(0, 1), (2, 2), (3, 3)]
        assert lake.spark.table(lake.sql_name(table.layer, table.name)).count() == 4
    assert values(lake.read(FACT_TRANSACTIONS), "fraud_flag").count(True) == 3
    assert get_epoch_ranges(lake, ingestion.get_metrics_table(SILVER_TRANSACTIONS)) == [
        (0, 1),
        (2, 2),
        (3, 3),
    ]
    assert sorted(values(ingestion.read_batch_metrics(lake))) == [
        ("bronze_transactions", 7, 3, None),
        ("bronze_transactions", 8, 1, None),
        ("silver_transactions", 7, 3, 3),
        ("silver_transactions", 8, 1, 0),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    session = new_session_with_config(spark, {sizing.TRIGGERS_PER_SUMMARY.setting: "2"})

    def run(job, work_dir):
        tables = generate_edge_case_tables()
        stream_inputs = {name: tables.pop(name) for name in STREAM_INPUT_TABLES[job]}
        data_dir = write_dataset(work_dir / "data", **tables)
        for i in range(5):
            write_dataset(
                data_dir, **{name: rows[i::5] for name, rows in stream_inputs.items()}
            )
            job(session, data_dir, str(work_dir))
        delete_last_commits(work_dir)
        return job(session, data_dir, str(work_dir)).toArrow(), Lake(
            session, str(work_dir)
        )

    with side_by_side(
        request, run, lambda job: (job, tmp_path_factory.mktemp("tiers"))
    ) as futures:
        yield futures


@pytest.mark.parametrize("job", STREAM_LOG_TABLES)
def test_monitor_recovers_from_crash_after_compaction(
    request, results, awkward_data, job
):
    result, lake = results[request.node].result()
    assert_same_table(result, run_sql(awkward_data, REFERENCE_SQL[job]))
    assert get_epoch_ranges(lake, STREAM_LOG_TABLES[job]) == [(0, 3), (4, 4)]
