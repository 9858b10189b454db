"""Test that lake writes are idempotent, rewrite only affected loads and preserve data on failure."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    HISTORY_SCHEMA,
    make_dataframe,
    new_session_with_config,
    make_transaction,
    values,
)
from tillwatch import Lake
from tillwatch.schemas import LONG, STRING, make_schema
from tillwatch.session import truncate_lineage, create_literal_df
from tillwatch.sources.tables import BRONZE_TRANSACTIONS, Table

NOTES = Table("ops", "notes", make_schema(id=LONG, note=STRING))


def make_notes(lake, *rows):
    return create_literal_df(lake.spark, NOTES.schema, rows)


def read_notes(lake):
    return sorted(values(lake.read(NOTES)))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_append_overwrites_same_load_id_and_resolves_columns_by_name(
    spark, file_format
):
    lake = Lake(spark, file_format=file_format)
    lake.append(NOTES, make_notes(lake, (1, "kept")), "a")
    lake.append(NOTES, make_notes(lake, (2, "first try")), "b")
    lake.append(NOTES, make_notes(lake, (3, "retry")).select("note", "id"), "b")
    assert read_notes(lake) == [(1, "kept"), (3, "retry")]
    lake.append(NOTES, make_notes(lake), "b")
    assert read_notes(lake) == [(1, "kept")]


def test_empty_append_creates_no_load(lake):
    lake.append(NOTES, make_notes(lake), "a")
    assert (lake.loads(NOTES), read_notes(lake)) == ([], [])


def test_append_rejects_missing_column(lake):
    with pytest.raises(ValueError, match="note"):
        lake.append(NOTES, make_notes(lake).drop("note"), "a")


def test_replace_drops_all_previous_loads(lake):
    lake.append(NOTES, make_notes(lake, (1, "old")), "a")
    for rows in ([(2, "new")], [(3, "newer")], []):
        lake.replace(NOTES, make_notes(lake, *rows))
        assert (read_notes(lake), len(lake.loads(NOTES))) == (rows, len(rows))


def test_merge_rewrites_only_loads_with_matching_keys(lake):
    lake.merge(
        NOTES,
        make_notes(lake, (1, "a"), (2, "b"), (3, "c")),
        ["id"],
        group=F.col("id") % 2,
    )
    even_loads = lake.loads(NOTES)[:1]
    even_files = lake.read(NOTES, even_loads).inputFiles()
    lake.merge(NOTES, make_notes(lake, (1, "changed"), (4, "new")), ["id"])
    assert read_notes(lake) == [(1, "changed"), (2, "b"), (3, "c"), (4, "new")]
    assert lake.read(NOTES, even_loads).inputFiles() == even_files


def test_merge_clears_load_when_all_its_rows_move(lake):
    for load_id in ("a", "b"):
        lake.append(NOTES, make_notes(lake, (1, load_id)), load_id)
    lake.merge(NOTES, make_notes(lake, (1, "merged")), ["id"])
    assert read_notes(lake) == [(1, "merged")]


@pytest.mark.parametrize(
    "write",
    [
        lambda lake, df: lake.replace(NOTES, df),
        lambda lake, df: lake.merge(NOTES, df, ["id"], keys_from=df),
    ],
    ids=["replace", "merge"],
)
def test_failed_write_leaves_table_unchanged(lake, write):
    lake.replace(NOTES, make_notes(lake, (1, "safe")))
    lake.append(NOTES, make_notes(lake, (2, "added later")), "update")
    failing_col = F.when(F.col("id") == 99, F.raise_error("planted failure")).otherwise(
        "lost"
    )
    with pytest.raises(Exception, match="planted failure"):
        write(lake, lake.spark.range(100).withColumn("note", failing_col))
    assert read_notes(lake) == [(1, "safe"), (2, "added later")]


def test_recovers_fully_staged_load_after_interrupted_commit(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    table_dir = tmp_path / "ops" / "notes"
    for note_id, load_id in enumerate(["ready", "unfinished"]):
        lake.append(NOTES, make_notes(lake, (note_id, load_id)), load_id)
        (staging_dir := table_dir / f".spark-staging-{load_id}").mkdir()
        (table_dir / f"load_id={load_id}").rename(staging_dir / f"load_id={load_id}")
    (table_dir / ".spark-staging-ready" / "_SUCCESS").touch()
    assert read_notes(Lake(spark, str(tmp_path))) == [(0, "ready")]


def test_task_retries_do_not_duplicate_rows(lake):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planted failure")

    df = lake.spark.range(30_000, numPartitions=2).withColumn("note", F.lit("once"))
    lake.append(NOTES, df.mapInArrow(fail_on_first_attempt, df.schema), "a")
    assert [note_id for note_id, _ in read_notes(lake)] == list(range(30_000))


def test_sql_reads_rows_written_before_and_after_layer_creation(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "it's a lake"))
    transaction_df = make_dataframe(spark, HISTORY_SCHEMA, [make_transaction()])
    lake.append(BRONZE_TRANSACTIONS, transaction_df, "before")
    for load_ids in (["after"], ["after", "before"]):
        lake.create_layers()
        for load_id in load_ids:
            lake.append(BRONZE_TRANSACTIONS, transaction_df, load_id)
            assert values(
                spark.sql("SELECT amt FROM it_s_a_lake_bronze.transactions")
            ) == [10, 10]


def test_create_layers_rejects_database_names_used_by_another_lake(spark, tmp_path):
    Lake(spark, str(tmp_path / "one" / "twin")).create_layers()
    with pytest.raises(ValueError, match="another lake"):
        Lake(spark, str(tmp_path / "other" / "twin")).create_layers()


def test_intermediate_results_use_session_checkpoint_dir(spark, tmp_path):
    session = new_session_with_config(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert truncate_lineage(session.range(3)).count() == 3
    assert list(Path(tmp_path).rglob("*.parquet"))
    assert str(tmp_path) in Lake(session).root


def test_lake_root_falls_back_to_warehouse_without_checkpoint_dir(spark, monkeypatch):
    session = new_session_with_config(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set("spark.checkpoint.dir", "")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Lake(session).root.startswith(spark.conf.get("spark.sql.warehouse.dir"))
