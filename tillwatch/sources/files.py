"""Readers and writers for CSV exports, CSV archives (one row per file) and the merchant drop zone."""

from collections.abc import Callable, Sequence
from hashlib import sha256
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillwatch.functions.csv_text import split_fields, split_records, try_cast_field
from tillwatch.functions.rows import evaluate_once
from tillwatch.operators.joins import join_lookup
from tillwatch.schemas import STRING, make_schema
from tillwatch.session import unique_name
from tillwatch.sizing import BYTES_PER_TRIGGER, measured, spread
from tillwatch.sources.folders import Folder

# Set lineSep explicitly: if Spark auto-detects CRLF, it also normalizes it inside quoted fields.
_CSV_DIALECT = {"escape": '"', "multiLine": True, "lineSep": "\n", "header": True}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "3650000d"


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a recursive reader that ingests each file once, at any age, in bounded micro-batches."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=BYTES_PER_TRIGGER.in_session(spark),
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with headers under `path`, returning `file_path` and the `schema` columns.

    Spark applies an explicit schema by position, but column order varies between exports. Fields
    are therefore read as strings and mapped by each file's header, which is taken from the file's
    first split. Quoted fields may contain line breaks, so each file is read by a single task and
    large exports should be split into many files.
    """
    first_split_lines = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter((F.col("_metadata.file_block_start") == 0) & (F.col("value") != ""))
        .select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("line"),
        )
    )
    headers = first_split_lines.groupBy("file_path").agg(
        F.min_by("value", "line").alias("header")
    )
    layouts = measured(_locate_columns(headers, schema))
    max_position = layouts.agg(F.max(F.array_max("positions"))).first()[0] or 0

    # Read one extra field to detect whether the last required field ends its line.
    raw_schema = make_schema(
        **{f"field_{index}": STRING for index in range(max_position + 2)}
    )
    records = (
        spark.read.csv(path, raw_schema, recursiveFileLookup=True, **_CSV_DIALECT)
        .select("_metadata.file_path", F.array(*raw_schema.names).alias("fields"))
        .filter(~_get_field(F.lit(0)).eqNullSafe("\r"))
    )
    return _apply_schema(
        join_lookup(records, layouts, ["file_path"]), schema, _get_field_without_cr
    )


def read_archived_csv(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse CSV files stored as rows of `file_path` and `file_text`, with the output of `read_csv`."""
    lines = F.col("lines")
    records = (
        files.select("file_path", split_records(F.col("file_text")).alias("lines"))
        .withColumn("header", F.get(lines, 0))
        .transform(_locate_columns, schema)
        .select(
            "file_path",
            "positions",
            F.explode(F.slice(lines, 2, F.size(lines))).alias("line"),
        )
        .transform(spread)
        .withColumn("fields", evaluate_once(split_fields(F.col("line"))))
    )
    return _apply_schema(records, schema, _get_field)


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Write CSV files with headers, partitioned by the `partition_by` columns."""
    writer = df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    )
    writer.options(**_CSV_DIALECT, **_PRESERVE_WHITESPACE_OPTIONS).csv(path, mode)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output. Rows round-trip exactly, except that empty strings become null."""
    return spark.read.csv(path, schema, **_CSV_DIALECT)


def read_dropzone(spark: SparkSession, path: str, staging_path: str) -> DataFrame:
    """Stream `file_path` and `file_text` for each new file under `path`, recursively.

    Files that Spark skips are read from `staging_path`, where `stage_skipped_files` copies them.
    It is called once here; a long-running stream needs it to be called periodically.
    """
    stage_skipped_files(spark, path, staging_path)
    direct_df, staged_df = (
        create_file_stream_reader(spark).text(p, wholetext=True)
        for p in (path, staging_path)
    )
    parts = F.split("value", "\n", 2)
    return direct_df.select(
        "_metadata.file_path", F.col("value").alias("file_text")
    ).union(staged_df.select(parts[0], parts[1]))


def stage_skipped_files(spark: SparkSession, path: str, staging_path: str) -> None:
    """Copy each file Spark would skip to `staging_path` once, prepending a line with its path.

    Spark skips empty files, files with a leading underscore, and files under a directory with a
    leading underscore or dot. Dotfiles themselves are intentionally not staged.
    """
    dropzone = Folder(spark, path)
    staging_dir = Folder(spark, staging_path)
    staging_dir.create()
    root = dropzone.absolute_path()
    staged_names = set(staging_dir.names())
    for file_path, size in dropzone.files():
        path_parts = file_path.removeprefix(root).split("/")
        is_skipped = size == 0 or any(
            part.startswith(("_", ".")) for part in path_parts
        )
        staged_name = sha256(file_path.encode()).hexdigest()
        if (
            is_skipped
            and not path_parts[-1].startswith(".")
            and staged_name not in staged_names
        ):
            temp_name = unique_name("_staging")
            staging_dir.write_file(
                temp_name,
                f"{quote(file_path, safe='/:')}\n".encode(),
                rest_from=file_path,
            )
            (staging_dir / temp_name).rename_to(staging_dir / staged_name)


def _locate_columns(files: DataFrame, schema: StructType) -> DataFrame:
    """Replace `header` with `positions`: each schema column's zero-based index, or -1 if missing."""
    positions = F.transform(
        F.lit(schema.names),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    parsed_df = files.withColumn("header", evaluate_once(split_fields(F.col("header"))))
    return parsed_df.withColumn("positions", positions).drop("header")


def _get_field(position: Column) -> Column:
    return F.get("fields", position)


def _get_field_without_cr(position: Column) -> Column:
    """Return the field at `position`, stripping the carriage return if it ends a CRLF line."""
    text = _get_field(position)
    ends_line = text.endswith("\r") & _get_field(position + 1).isNull()
    return F.when(ends_line, F.left(text, F.length(text) - 1)).otherwise(text)


def _apply_schema(
    records: DataFrame, schema: StructType, get_field: Callable[[Column], Column]
) -> DataFrame:
    reordered_df = records.select(
        "file_path", F.transform("positions", get_field).alias("texts")
    )
    columns = [
        try_cast_field(F.get("texts", index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]
    return reordered_df.select("file_path", *columns)
