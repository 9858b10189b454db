"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.session import create_scratch_folder, unique_name

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are never read again once a table is written, so they can be cleaned up. Tasks
# process small slices, so larger Arrow batches would only waste memory.
_WRITE_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` for the application's lifetime. Use for tables that results depend on."""
    return _write(df, create_scratch_folder(df.sparkSession, "result").path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    with create_scratch_folder(spark, "work") as folder:
        yield lambda df: _write(df, folder.path)


def text_bytes(column: str = "text") -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def text_digest(column: str = "text") -> Column:
    """Return the SHA-256 digest of `text_bytes`, for use as a grouping or join key."""
    return F.unhex(F.sha2(text_bytes(column), 256))


def deduplicate_texts(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per distinct `text`: its `digest`, bytes, `aggregates` and a new `text_id`.

    Duplicates are combined before the shuffle. Ids are stable only once the result is materialized.
    """
    return (
        df.withColumn("digest", text_digest())
        .groupBy("digest")
        .agg(F.first(text_bytes()).alias("text"), *aggregates)
        .withColumn("text_id", F.monotonically_increasing_id())
    )


def pack_row_struct(df: DataFrame, *excluded: str) -> Column:
    """Pack all columns except `excluded` into a `row` struct to avoid column name collisions."""
    quoted_names = (
        "`" + name.replace("`", "``") + "`" for name in df.drop(*excluded).columns
    )
    return F.struct(*quoted_names).alias("row")


def _write(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    path = f"{folder}/{unique_name('rows')}"
    with ExitStack() as stack:
        for key, value in _WRITE_CONFIG.items():
            if (previous_value := spark.conf.get(key)) != value:
                spark.conf.set(key, value)
                stack.callback(spark.conf.set, key, previous_value)
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
