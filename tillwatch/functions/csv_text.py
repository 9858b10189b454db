"""Expressions for splitting CSV text in a column and casting its fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillwatch.functions.numbers import finite_or_null
from tillwatch.schemas import DOUBLE, STRING

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = (
    rf"(?:\A\x{{FEFF}})?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def split_records(text: Column) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quoted fields."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1), "")


def split_fields(line: Column) -> Column:
    """Split a CSV record into fields and unquote them."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def try_cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if it is empty, invalid or non-finite."""
    if data_type == STRING:
        return F.nullif(text, F.lit(""))
    if data_type == DOUBLE:
        return F.when(
            text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast(data_type))
        )
    return text.try_cast(data_type)


def _unquote(field: Column) -> Column:
    content = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"?', "$1")
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
