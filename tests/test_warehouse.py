"""Tests for warehouse exports and warehouse-backed reports, using a fake connector."""

from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tests.support import (
    assert_same_table,
    make_messages,
    run_sql,
    make_transaction,
    values,
    write_dataset,
)
from tests.test_stream_recovery import delete_last_commits
from tillwatch import Lake, Warehouse, cli
from tillwatch.plans import layers, reports_sql
from tillwatch.sources.tables import GOLD_TABLES, INGEST_TABLES


@pytest.fixture(scope="module")
def connector(spark):
    """Register a fake connector that stores tables as Parquet with uppercase column names."""

    class TableReaderWriter(DataSourceReader, DataSourceArrowWriter):
        def __init__(self, options):
            self.folder = Path(options["url"], options["dbtable"])

        def read(self, partition):
            yield from pq.read_table(self.folder).to_batches()

        def write(self, batches):
            self.folder.mkdir(parents=True, exist_ok=True)
            for batch in batches:
                renamed_table = pa.table(
                    batch.columns, [name.upper() for name in batch.schema.names]
                )
                pq.write_table(renamed_table, self.folder / uuid4().hex)
            return WriterCommitMessage()

    class FakeWarehouseSource(DataSource):
        def schema(self):
            return from_arrow_schema(
                pq.read_table(TableReaderWriter(self.options).folder).schema
            )

        def reader(self, schema):
            return TableReaderWriter(self.options)

        def writer(self, schema, overwrite):
            assert overwrite == self.options["dbtable"].startswith("gold.")
            return TableReaderWriter(self.options)

    spark.dataSource.register(FakeWarehouseSource)
    return FakeWarehouseSource.name()


def test_gold_round_trips_through_warehouse_and_serves_reports(
    spark, lake, connector, awkward_data, tmp_path
):
    config_path = tmp_path / "warehouse.toml"
    config_path.write_text(
        f"connector = '{connector}'\n[options]\nurl = '{tmp_path}/tables'"
    )
    layers.build_silver(spark, awkward_data, lake.root)
    cli.main(["gold", f"--lake={lake.root}", f"--warehouse={config_path}"], spark)

    warehouse = Warehouse.from_toml(spark, config_path)
    for table in GOLD_TABLES:
        assert_same_table(warehouse.read(table), lake.read(table))

    output_path = str(tmp_path / "trend")
    cli.main(
        [
            "report",
            "daily_trend",
            f"--warehouse={config_path}",
            f"--output={output_path}",
        ],
        spark,
    )
    assert_same_table(
        spark.read.parquet(output_path), run_sql(awkward_data, reports_sql.DAILY_TREND)
    )


def test_streamed_tables_have_no_duplicates_after_retries_and_corrections(
    spark, connector, tmp_path
):
    config_path = tmp_path / "warehouse.toml"
    lake = Lake(spark, str(tmp_path / "mirrored"))
    config_path.write_text(
        f"connector = '{connector}'\n[options]\nurl = '{tmp_path}/tables'\n"
        f"[tables.'bronze.transactions']\nurl = '{tmp_path}/unmasked'"
    )
    topic_args = [f"--transactions={tmp_path}/txn_messages.parquet"]
    topic_args += [f"--merchants={tmp_path}/merchant_messages.parquet"]
    for first_offset in (0, 2):
        txn_messages = make_messages(
            [make_transaction(amt=300.0)] * 2, first_offset=first_offset
        )
        merchant_messages = make_messages([[{}, {}]], first_offset=first_offset)
        write_dataset(
            tmp_path, txn_messages=txn_messages, merchant_messages=merchant_messages
        )
        delete_last_commits(tmp_path / "mirrored")
        cli.main(
            [
                "stream",
                f"--lake={lake.root}",
                *topic_args,
                f"--warehouse={config_path}",
            ],
            spark,
        )

    for table in INGEST_TABLES:
        assert_same_table(
            Warehouse.from_toml(spark, config_path).read(table), lake.read(table)
        )
    assert (tmp_path / "unmasked" / "bronze.transactions").exists()
    output_path = str(tmp_path / "rate")
    cli.main(
        [
            "report",
            "flag_rate",
            f"--warehouse={config_path}",
            f"--output={output_path}",
        ],
        spark,
    )
    assert values(spark.read.parquet(output_path)) == [100]


def test_repr_omits_connection_options(spark):
    # Dummy password, not a real credential.
    assert "swordfish" not in repr(Warehouse(spark, options={"password": "swordfish"}))
