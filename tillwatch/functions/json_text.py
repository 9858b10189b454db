"""Strict JSON parsing that rejects malformed documents and does not coerce types."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, VariantType

from tillwatch.schemas import BOOLEAN, INT, LONG, STRING, make_schema

# The `schema_of_variant` type name that a JSON value must have for each column type.
_JSON_TYPE_NAMES = {STRING: "STRING", INT: "BIGINT", LONG: "BIGINT", BOOLEAN: "BOOLEAN"}


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def parse_document(text: Column, data_type: DataType) -> Column:
    """Parse `text` as a single complete JSON value of `data_type`, or return null.

    `from_json` stops after the first value and ignores trailing content. To detect that content,
    the text is wrapped in an envelope of exactly two fields. The second is a sentinel that is only
    reached if the text ends cleanly. Its key is a hash of the text, so the input cannot spoof it.
    """
    sentinel_key = F.xxhash64(text).cast("string")
    envelope = F.concat(
        F.lit('{"body":'), text, F.lit(',"'), sentinel_key, F.lit('":null}')
    )
    parsed = F.from_json(
        envelope, MapType(STRING, data_type), {"allowSingleQuotes": "false"}
    )
    expected_keys = F.array(F.lit("body"), sentinel_key)
    return _bind_once(
        parsed, lambda obj: F.when(F.map_keys(obj) == expected_keys, obj["body"])
    )


def parse_records(text: Column, fields: Sequence[str]) -> Column:
    """Parse a JSON array or a single object into an array of variants, or return null.

    An object with duplicate keys cannot be parsed directly as a variant. It is projected onto the
    known `fields`, keeping the last value of each.
    """
    fallback_schema = make_schema(**dict.fromkeys(fields, VariantType()))

    def parse_value(value: Column) -> Column:
        projected = F.to_variant_object(parse_document(value, fallback_schema))
        return F.coalesce(parse_document(value, VariantType()), projected)

    single_record = _bind_once(
        parse_value(text), lambda obj: F.when(obj.isNotNull(), F.array(obj))
    )
    parsed_array = parse_document(text, ArrayType(VariantType()))
    parsed_elements = F.transform(parse_document(text, ArrayType(STRING)), parse_value)
    return F.when(text.rlike(r"\A\s*\{"), single_record).otherwise(
        F.coalesce(parsed_array, parsed_elements)
    )


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return value.try_cast("map<string,variant>").isNotNull()


def get_text_field(value: Column, name: str) -> Column:
    """Extract a field of a variant object as a string; null if it is missing or JSON null."""
    return F.try_variant_get(value, f"$.{name}", "string")


def get_typed_field(value: Column, field: StructField) -> Column:
    """Extract a typed field of a variant object; null if missing, mistyped or out of range."""
    field_value = F.try_variant_get(value, f"$.{field.name}", "variant")
    type_matches = F.schema_of_variant(field_value) == _JSON_TYPE_NAMES[field.dataType]
    return F.when(type_matches, field_value.try_cast(field.dataType))
