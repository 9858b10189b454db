"""The commands, from folders of raw files to reports on the stored layers."""

import inspect
import re
from datetime import UTC
from functools import partial
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    read_exported_transactions,
    read_table,
    run_sql,
    to_transaction_tuples,
    unpack_files,
    values,
)
from tillwatch import Lake, cli
from tillwatch.batch.gold import ALERTS
from tillwatch.batch.reports import STORED_REPORTS, build_stored_report
from tillwatch.functions.times import event_time
from tillwatch.plans import intake_sql
from tillwatch.plans.catalog import JOBS, get_job_description
from tillwatch.schemas import TRANSACTION
from tillwatch.session import run_concurrently
from tillwatch.sources import tables
from tillwatch.sources.files import read_written_csv
from tillwatch.sources.topics import FolderTopic


def command(spark, *words, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return cli.main([*words, *flags], spark)


@pytest.fixture(scope="module")
def exports(tmp_path_factory, usual_data):
    return unpack_files(
        read_table(usual_data, "export_files"), tmp_path_factory.mktemp("exports")
    )


@pytest.fixture(scope="module")
def filled_lake(spark, tmp_path_factory, usual_data, exports):
    """A lake that the commands have filled from real files."""
    folder = tmp_path_factory.mktemp("commands")
    dropzone = unpack_files(read_table(usual_data, "merchant_files"), folder / "in")
    lake, sales, feed = (str(folder / name) for name in ("operated", "sales", "feed"))
    assert command(spark, "setup", lake=lake) == 0
    assert command(spark, "gold", lake=lake) == 0
    assert command(spark, "gate", lake=lake, dropzone=dropzone, topic=feed) == 0
    assert command(spark, "publish", exports=exports, topic=sales) == 0
    assert command(spark, "stream", lake=lake, transactions=sales, merchants=feed) == 0
    status = command(spark, "gold", "--incremental", lake=lake, alert_on="fraud_flag")
    assert status == cli.EXIT_CHECKS_FAILED
    return Lake(spark, lake)


def test_the_commands_carry_all_records_through_the_layers(filled_lake, usual_data):
    exported = to_transaction_tuples(read_exported_transactions(usual_data))
    assert_same_rows(values(filled_lake.read(tables.BRONZE_TRANSACTIONS)), exported)
    assert filled_lake.read(tables.SILVER_TRANSACTIONS).count() == len(exported)
    valid_records = run_sql(usual_data, intake_sql.VALID_MERCHANT_RECORDS).num_rows
    assert filled_lake.read(tables.BRONZE_MERCHANT_UPDATES).count() == valid_records
    flagged = filled_lake.read(tables.FACT_TRANSACTIONS).filter("fraud_flag").count()
    assert values(filled_lake.read(ALERTS), "high_risk_count") == [flagged]


def test_every_report_can_be_drawn_from_the_stored_layers(spark, filled_lake, capsys):
    def size(name):
        return build_stored_report(filled_lake, name).toArrow().num_rows

    assert all(
        run_concurrently(spark, *(partial(size, name) for name in STORED_REPORTS))
    )
    command(spark, "report", "confusion_matrix", lake=filled_lake.root)
    assert "false_negatives" in capsys.readouterr().out


def test_rescoring_applies_new_rules(spark, lake, filled_lake, tmp_path):
    silver = tables.SILVER_TRANSACTIONS
    lake.replace(silver, filled_lake.read(silver))
    (tmp_path / "rules.toml").write_text("flag_from = 0")
    command(spark, "rescore", lake=lake.root, rules=tmp_path / "rules.toml")
    assert set(values(lake.read(silver), "fraud_flag")) == {True}


def test_cleaning_refuses_to_overwrite_a_folder(spark, exports, tmp_path, usual_data):
    output = str(tmp_path / "clean")
    command(spark, "clean", exports=exports, output=output)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        command(spark, "clean", exports=exports, output=output)
    cleaned = values(read_written_csv(spark, output, TRANSACTION))
    assert_same_rows(
        cleaned, to_transaction_tuples(read_exported_transactions(usual_data))
    )


def test_publishing_makes_a_batch_of_each_hour(filled_lake):
    timed = filled_lake.read_stored(tables.SILVER_TRANSACTIONS).withColumn(
        "time", event_time()
    )
    for batch_id, time in values(timed.dropna(subset=["time"]), "batch_id", "time"):
        assert batch_id == time.replace(tzinfo=UTC).timestamp() // 3600


def test_publishing_a_sample_without_batches(spark, exports, tmp_path):
    command(
        spark, "publish", exports=exports, topic=tmp_path, sample=25, batch_seconds=0
    )
    assert (
        values(FolderTopic(spark, str(tmp_path)).snapshot(), "batch_id") == [None] * 25
    )


def test_a_job_takes_its_own_parameters_and_no_others(spark, usual_data, tmp_path):
    job = partial(command, spark, "run", "top_merchants_by_volume", data=usual_data)
    job(set="k=3", output=tmp_path / "top")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3
    with pytest.raises(SystemExit, match="does not take depth"):
        job(set="depth=3")


def test_the_job_list_in_the_docs_is_current():
    text = Path(__file__).parents[1].joinpath("docs", "jobs.md").read_text()
    documented = re.findall(r"^\| `(\w+)` \| (.*?) \|", text, re.MULTILINE)
    assert documented == [(name, get_job_description(name)) for name in JOBS]


def test_all_jobs_are_listed_and_need_only_a_session_and_a_dataset(capsys):
    assert cli.main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    for job in JOBS.values():
        inspect.signature(job).bind("spark", "data_dir")
