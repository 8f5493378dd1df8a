"""Strict JSON parsing without type coercion.

``from_json`` coerces the number 5 to the string "5" and ignores duplicate keys and trailing text.
These expressions use the variant type, which preserves the JSON type of every value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    is_variant_null,
    length,
    lit,
    locate,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, DateType, DoubleType, IntegralType, StringType

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"

# Shorter payloads cannot hit the parser's limits on nesting depth or number, key or string length.
_MIN_PARSER_LIMIT_LENGTH = 1000


def parse_wrapped_json(payload: Column) -> Column:
    """Parse ``[payload, sentinel]`` as a variant. Return null for invalid JSON or duplicate keys.

    The parser stops silently after the first complete value. Wrapping the payload in an array
    forces it to continue, and the sentinel, a hash of the payload, confirms it consumed all input.
    """
    sentinel = xxhash64(payload).cast("string")
    return try_parse_json(concat(lit("["), payload, lit(","), sentinel, lit("]")))


def is_single_json_object(payload: Column, wrapped_json: Column) -> Column:
    """Return whether the payload is exactly one JSON object. The result is never null."""
    is_single_value = try_variant_get(wrapped_json, "$[1]", "long") == xxhash64(payload)
    return coalesce(is_single_value & payload.rlike(_OBJECT_START_PATTERN), lit(False))


def may_be_false_rejection(payload: Column, wrapped_json: Column) -> Column:
    """Return true if a rejected payload may still be one object with unique top-level keys."""
    body = btrim(payload, lit(" \t\r\n"))
    is_long_or_nested = (length(body) >= _MIN_PARSER_LIMIT_LENGTH) | (
        locate("{", body, 2) > 0
    )
    return (
        wrapped_json.isNull()
        & body.startswith("{")
        & body.endswith("}")
        & is_long_or_nested
    )


def may_be_rounded(value: Column) -> Column:
    """Return true if the number was parsed as a double and may have lost precision."""
    return schema_of_variant(value) == "DOUBLE"


def member(wrapped_json: Column, field_name: str) -> Column:
    """Return a top-level field of the payload as a variant, or null if it is absent."""
    return try_variant_get(wrapped_json, f"$[0].{field_name}", "variant")


def is_missing(value: Column) -> Column:
    """Return true if the field is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def decode(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``. Return null if its JSON type or value is incompatible."""
    variant_type = schema_of_variant(value)
    is_number = variant_type.isin("BIGINT", "DOUBLE") | variant_type.startswith(
        "DECIMAL"
    )
    decoded = value.try_cast(data_type)
    match data_type:
        case StringType():
            is_compatible = variant_type == "STRING"
        case DateType():
            is_compatible = value.try_cast("string").rlike(_ISO_DATE)
        case DoubleType():
            is_compatible = is_number
        case IntegralType():
            has_fraction = variant_type.startswith("DECIMAL") & ~variant_type.endswith(
                ",0)"
            )
            is_compatible = (
                is_number & ~has_fraction & (decoded == value.try_cast("double"))
            )
        case _:
            raise ValueError(f"no JSON decoding for {data_type.simpleString()}")
    return when(is_compatible, decoded)
