"""Size-based join and partitioning optimizations. None of them affects query results."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillwatch.session import cached, truncate_lineage

MIB = 2**20


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden in the Spark session config."""

    setting: str
    default: int

    def of(self, rows: DataFrame) -> int:
        return self.in_session(rows.sparkSession)

    def in_session(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


BROADCAST_BYTES = ConfigurableLimit("spark.tillwatch.broadcastBytes", 128 * MIB)
REPARTITION_BELOW_BYTES = ConfigurableLimit(
    "spark.tillwatch.spreadBelowBytes", 128 * MIB
)
HOT_KEY_ROWS = ConfigurableLimit("spark.tillwatch.hotKeyRows", 20_000)
ROWS_PER_LOAD = ConfigurableLimit("spark.tillwatch.rowsPerLoad", 250_000_000)
SMALL_LOAD_BYTES = ConfigurableLimit("spark.tillwatch.smallLoadBytes", 32 * MIB)
BYTES_PER_TRIGGER = ConfigurableLimit(
    "spark.tillwatch.bytesPerTrigger", 64 * 1024 * MIB
)
MESSAGES_PER_TRIGGER = ConfigurableLimit(
    "spark.tillwatch.messagesPerTrigger", 250_000_000
)
TRIGGERS_PER_SUMMARY = ConfigurableLimit("spark.tillwatch.triggersPerSummary", 32)

_MIN_BYTES_PER_TASK = MIB // 4
_BYTES_PER_FIELD = 8


def max_input_bytes(rows: DataFrame) -> int:
    """Return the stored size in bytes of the largest input in the query plan of `rows`.

    An input of unknown size is treated as very large.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether `table` can be broadcast. Runs a Spark job to estimate its size."""
    if not _is_broadcast_enabled(table):
        return False
    return table.agg(_total_bytes(table)).first()[0] <= BROADCAST_BYTES.of(table)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if `table` can be broadcast, otherwise a sort-merge join hint."""
    return with_join_hint(table, fits_broadcast(table))


def with_join_hint(table: DataFrame, broadcast: bool) -> DataFrame:
    """Add an explicit join hint, since Spark would otherwise rely on compressed file sizes."""
    return table.hint("broadcast" if broadcast else "merge")


def measured(table: DataFrame) -> DataFrame:
    """Materialize a lookup table before a join and add a broadcast hint if it is small enough.

    Adaptive execution also detects a small table, but only after it has started shuffling the
    large side. Measuring the size up front avoids that shuffle.
    """
    observation = Observation()
    materialized = truncate_lineage(
        table.observe(observation, _total_bytes(table).alias("bytes"))
    )
    can_broadcast = _is_broadcast_enabled(table) and observation.get[
        "bytes"
    ] <= BROADCAST_BYTES.of(table)
    return with_join_hint(materialized, can_broadcast)


@contextmanager
def measured_in_cache(table: DataFrame) -> Iterator[DataFrame]:
    """Cache `table` for the duration of the context and yield it with a size-based join hint.

    Unlike `measured`, this leaves no files in storage, which makes it suitable for streaming.
    """
    with cached(table) as cached_table:
        yield broadcast_if_small(cached_table)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Parquet splits only at row group boundaries, so a small input may be read by a single task.
    Larger inputs already have enough parallelism and are not shuffled.
    """
    if rows.isStreaming or (
        input_bytes := max_input_bytes(rows)
    ) >= REPARTITION_BELOW_BYTES.of(rows):
        return rows
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        input_bytes // _MIN_BYTES_PER_TASK,
    )
    return rows.repartition(num_partitions) if num_partitions > 2 else rows


def _is_broadcast_enabled(table: DataFrame) -> bool:
    return not table.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _total_bytes(table: DataFrame) -> Column:
    return F.zeroifnull(
        F.sum(sum(map(_field_bytes, table.schema), F.lit(_BYTES_PER_FIELD)))
    )


def _field_bytes(field: StructField) -> Column:
    if not isinstance(
        field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
    ):
        return F.lit(_BYTES_PER_FIELD)
    return (
        F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
        + _BYTES_PER_FIELD
    )
