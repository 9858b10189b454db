"""Read and write layer tables in an external warehouse through a Spark connector."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.sources.tables import Table

_MESSAGE_KEY_COLUMNS = ("msg_offset", "record_index")
_REVISION_COLUMN = "revision"


@dataclass(frozen=True)
class Warehouse:
    """A warehouse accessed through any connector that accepts the `dbtable` option, such as JDBC.

    Tables are named `<layer>.<name>`. `tables` maps these names to per-table options, such as JDBC
    read partitioning. Options are omitted from `repr` because they may contain credentials.
    """

    spark: SparkSession
    connector: str = "jdbc"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    tables: Mapping[str, Mapping[str, str]] = field(default_factory=dict, repr=False)

    @classmethod
    def from_toml(cls, spark: SparkSession, path: str) -> "Warehouse":
        """Load a TOML config with `connector`, `[options]` and `[tables."<layer>.<name>"]`."""
        with open(path, "rb") as file:
            return cls(spark, **tomllib.load(file))

    def read(self, table: Table) -> DataFrame:
        """Read the table, normalizing column names and types to its declared schema."""
        df = (
            self.spark.read.format(self.connector)
            .options(**self._options_for(table))
            .load()
        )
        if _REVISION_COLUMN in map(str.lower, df.columns):
            revision_window = Window.partitionBy(*_get_key_columns(table)).orderBy(
                F.desc(_REVISION_COLUMN)
            )
            df = df.withColumn("age", F.row_number().over(revision_window)).filter(
                "age = 1"
            )
        typed_columns = (
            df[column.name].cast(column.dataType) for column in table.schema
        )
        return df.select(*typed_columns).toDF(*table.columns)

    def write(self, table: Table, df: DataFrame, mode: str = "append") -> None:
        """Write `df` in the table's column order, since some connectors match columns by position."""
        self._save(table, df.select(*table.columns), mode)

    def append_streamed(self, table: Table, df: DataFrame, revision: int) -> None:
        """Append streamed rows, with the message key and `revision` as trailing columns.

        Connectors cannot upsert, so retried or corrected rows are appended again. `read`
        deduplicates by message key, keeping the highest revision.
        """
        revision_col = F.lit(revision).cast("long").alias(_REVISION_COLUMN)
        self._save(
            table,
            df.select(*table.columns, *_get_key_columns(table), revision_col),
            "append",
        )

    def _save(self, table: Table, df: DataFrame, mode: str) -> None:
        df.write.format(self.connector).options(**self._options_for(table)).mode(
            mode
        ).save()

    def _options_for(self, table: Table) -> dict[str, str]:
        name = f"{table.layer}.{table.name}"
        return {**self.options, "dbtable": name, **self.tables.get(name, {})}


def _get_key_columns(table: Table) -> list[str]:
    return [name for name in _MESSAGE_KEY_COLUMNS if name in table.bookkeeping.names]
