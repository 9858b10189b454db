"""Encode raw exports as messages, and parse messages and feed files into typed rows."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwatch.functions.json_text import (
    is_object,
    parse_document,
    parse_records,
    get_typed_field,
    get_text_field,
)
from tillwatch.functions.numbers import sanitize_doubles
from tillwatch.schemas import (
    ARRIVAL,
    EXPORT_HEADER_NAMES,
    MERCHANT_UPDATE,
    OPTIONAL_MERCHANT_FIELDS,
    STRING,
    TRANSACTION,
)
from tillwatch.sizing import spread


def canonicalize(raw_df: DataFrame) -> DataFrame:
    """Map export records to `file_path` and the transaction columns, dropping the row index."""
    return raw_df.withColumnsRenamed(EXPORT_HEADER_NAMES).select(
        "file_path", *TRANSACTION.names
    )


def extract_export_split() -> Column:
    """Return the top-level folder of an export's relative `file_path`, e.g. `train` or `test`."""
    return F.substring_index("file_path", "/", 1)


def encode_events(
    df: DataFrame,
    fields: Sequence[str] = tuple(TRANSACTION.names),
    key: str | None = "cc_num",
) -> DataFrame:
    """Add `msg_key` and `msg_value`, a JSON object of `fields` that includes null values."""
    return df.withColumns(
        {
            "msg_key": (F.col(key) if key else F.lit(None)).cast("string"),
            "msg_value": F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}),
        }
    )


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Parse each message into one row of arrival and transaction columns.

    A field of the wrong type becomes null without affecting the others. A message that is not a
    complete JSON object yields null transaction columns, so no message is silently dropped.
    """
    parsed = parse_document(F.col("msg_value"), TRANSACTION)
    decoded = spread(messages).select(*ARRIVAL.names, F.inline(F.array(parsed)))
    return decoded.withColumns(sanitize_doubles(TRANSACTION))


def decode_merchant_updates(messages: DataFrame) -> DataFrame:
    """Parse each message, a JSON array of records or a single record, into one row per record.

    Messages with no parseable record and non-object elements each yield a row of null fields.
    """
    element = F.col("element")
    columns = [
        (
            get_text_field(element, field.name)
            if field.dataType == STRING
            else get_typed_field(element, field)
        ).alias(field.name)
        for field in MERCHANT_UPDATE
    ]
    parsed = parse_records(F.col("msg_value"), MERCHANT_UPDATE.names)
    elements = F.posexplode_outer(parsed).alias("index", "element")
    records = spread(messages).select(*ARRIVAL.names, elements)
    return records.select(
        "msg_offset",
        F.coalesce("index", F.lit(0)).alias("record_index"),
        "batch_id",
        *columns
    )


def validate_records(
    files: DataFrame,
    schema: StructType = MERCHANT_UPDATE,
    optional_fields: Collection[str] = OPTIONAL_MERCHANT_FIELDS,
) -> DataFrame:
    """Strictly validate each record in the JSON `files` against `schema`, skipping hidden files.

    Returns one row per record, with `file_path`, `record_index` and the schema's columns. `reason`
    is null for a valid record and `invalid` otherwise, and `bad_field` names the first failing
    field. A file that is not a complete array or object yields one `unparseable` row. Rejected
    rows include their `content`. Extra fields are allowed; ranges and formats are not checked.
    """
    element = F.col("element")
    is_unparseable = F.col("unparseable_text").isNotNull()

    def is_field_invalid(field: StructField) -> Column:
        is_null = F.col(field.name).isNull()
        if field.name in optional_fields:
            return is_null & get_text_field(element, field.name).isNotNull()
        return is_null

    first_failure = F.coalesce(
        *(F.when(is_field_invalid(field), field.name) for field in schema)
    )
    is_invalid = ~F.col("is_object") | F.col("bad_field").isNotNull()
    content = F.coalesce("unparseable_text", F.to_json(element))
    return (
        files.filter(~F.substring_index("file_path", "/", -1).startswith("."))
        .transform(spread)
        .withColumn("records", parse_records(F.col("file_text"), schema.names))
        .withColumn(
            "unparseable_text", F.when(F.col("records").isNull(), F.col("file_text"))
        )
        .select(
            "file_path",
            "unparseable_text",
            F.posexplode_outer("records").alias("record_index", "element"),
        )
        .filter(is_unparseable | F.col("record_index").isNotNull())
        .withColumns({field.name: get_typed_field(element, field) for field in schema})
        .withColumn("is_object", is_object(element))
        .withColumn("bad_field", F.when(F.col("is_object"), first_failure))
        .withColumn(
            "reason", F.when(is_unparseable, "unparseable").when(is_invalid, "invalid")
        )
        .withColumn("content", F.when(F.col("reason").isNotNull(), content))
        .select(
            "file_path", "record_index", *schema.names, "reason", "bad_field", "content"
        )
    )


def split_valid(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of `validate_records` into (valid records, rejected records and files)."""
    error_columns = ["reason", "bad_field", "content"]
    valid_df = validated_df.filter(F.col("reason").isNull()).drop(*error_columns)
    rejected_df = validated_df.filter(F.col("reason").isNotNull())
    return valid_df, rejected_df.select("file_path", "record_index", *error_columns)
