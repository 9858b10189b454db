"""Helpers for Spark sessions, shared scratch storage and persisting intermediate results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.sources.folders import Folder, TemporaryFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Without this setting, a cached DataFrame keeps all its shuffle partitions regardless of size.
COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a UTC session with adaptive execution. The launcher sets the master and resources."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        COALESCE_CACHED_SETTING: "true",
        # Streaming queries build and compile the same plans for every micro-batch.
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName("tillwatch")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def unique_name(prefix: str) -> str:
    """Return `prefix` with a random suffix, usable as a folder name or SQL identifier."""
    return f"{prefix}_{uuid4().hex[:16]}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    """Create a temporary folder accessible to all executors.

    Uses the checkpoint directory if one is set, otherwise the warehouse directory.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return Folder(spark, base_dir).make_temporary(unique_name(prefix))


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in shared scratch storage so the result survives executor loss.

    Unlike a checkpoint, Parquet gives Spark accurate size statistics and supports column pruning.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step').path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results once all complete."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids Python workers on the executors."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))
