"""Readers for the input dataset used by the built-in jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.functions.numbers import sanitize_doubles
from tillwatch.schemas import LONG, MERCHANT_UPDATE, TEXT_FILE, TRANSACTION, make_schema
from tillwatch.sources.files import create_file_stream_reader
from tillwatch.sources.topics import FolderTopic


@dataclass(frozen=True)
class Dataset:
    """Up to six Parquet tables in one folder, each a file or a folder named `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def transactions(self, predicate: Column | None = None) -> DataFrame:
        """Read the unmasked transaction history with each row's arrival `batch_id`.

        NaN and infinity are replaced with null. `predicate` is applied to the raw values first,
        so it can be pushed down to the scan.
        """
        history = self._read(
            "card_transactions", make_schema(TRANSACTION, batch_id=LONG)
        )
        filtered = history if predicate is None else history.filter(predicate)
        return filtered.withColumns(sanitize_doubles(TRANSACTION))

    def merchant_updates(self) -> DataFrame:
        """Read all received versions of each merchant's risk record."""
        return self._read("merchant_updates", MERCHANT_UPDATE)

    def transaction_topic(self) -> FolderTopic:
        """Return the topic of transaction messages pending ingestion."""
        return FolderTopic(self.spark, self._path("txn_messages"))

    def merchant_topic(self) -> FolderTopic:
        """Return the topic of merchant messages pending ingestion."""
        return FolderTopic(self.spark, self._path("merchant_messages"))

    def export_files(self) -> DataFrame:
        """Read the archived raw CSV exports, one row per file."""
        return self._read("export_files", TEXT_FILE)

    def merchant_files(self) -> DataFrame:
        """Read the archived merchant landing zone files, one row per file."""
        return self._read("merchant_files", TEXT_FILE)

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))


@dataclass(frozen=True)
class StreamedDataset(Dataset):
    """A `Dataset` that reads its tables in place as streaming file sources."""

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return (
            create_file_stream_reader(self.spark)
            .schema(schema)
            .parquet(self._path(table))
        )
