"""Strict JSON parsing, and serialization of any value to JSON or plain text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from gridspark.functions.columns import (
    FLOAT_TYPES,
    NESTED_TYPES,
    TIMESTAMP_TYPES,
    column,
    null_if_non_finite,
)
from gridspark.functions.dates import as_utc_time, format_timestamp
from gridspark.functions.numbers import format_exact

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_END_SENTINEL = "gridspark end of text"

# Above this scale, casting a small decimal to string may produce scientific notation.
_PLAIN_CAST_SCALE = 6


def parse_json(text: Column, dtype: str) -> Column:
    """Parse `text` as `dtype`, returning null unless it is exactly one valid JSON value.

    Spark stops parsing after the first value, so it accepts `{"a": 1} junk`. Wrapping the input
    in an object that ends with a sentinel key makes trailing content detectable.
    """
    wrapped = F.concat(F.lit('{"values":['), text, F.lit(f'],"{_END_SENTINEL}":[]}}'))
    parsed = F.array(
        F.from_json(wrapped, f"map<string,array<{dtype}>>", _STRICT_JSON_OPTIONS)
    )
    valid = F.filter(
        parsed,
        lambda wrapper: (F.size(wrapper) == 2)
        & F.map_contains_key(wrapper, _END_SENTINEL)
        & (F.size(wrapper["values"]) == 1),
    )
    return F.get(F.get(valid, 0)["values"], 0)


def parse_object(text: Column) -> Column:
    """Parse a JSON object as a string map, leaving nested values as JSON; null for other input."""
    return parse_json(text, "map<string,string>")


def parse_nested_object(text: Column) -> Column:
    """Parse a nested object that `parse_object` has already validated."""
    return F.from_json(text, "map<string,string>")


def encode_base64(data: Column) -> Column:
    """Encode as standard padded base64, without the line breaks that Spark inserts."""
    return F.replace(F.base64(data), F.lit("\r\n"))


def json_safe(value: Column, dtype: DataType) -> Column:
    """Recursively convert `value` to JSON-compatible types.

    NaN and infinities become null. Decimals, dates, timestamps and binary values become strings.
    """
    if isinstance(dtype, (StringType, BooleanType, IntegralType, VariantType)):
        return value
    if isinstance(dtype, FLOAT_TYPES):
        return null_if_non_finite(value)
    if isinstance(dtype, ArrayType):
        return F.transform(value, lambda element: json_safe(element, dtype.elementType))
    if isinstance(dtype, MapType):
        with_string_keys = F.transform_keys(
            value, lambda key, _: as_text(key, dtype.keyType)
        )
        return F.transform_values(
            with_string_keys, lambda _, item: json_safe(item, dtype.valueType)
        )
    if isinstance(dtype, StructType):
        fields = [
            json_safe(value[field.name], field.dataType).alias(field.name)
            for field in dtype
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return as_text(value, dtype)


def as_text(value: Column, dtype: DataType) -> Column:
    """Convert to a string: JSON for nested types, base64 for binary, ISO 8601 for timestamps."""
    if isinstance(dtype, NESTED_TYPES):
        return to_json(json_safe(value, dtype))
    if isinstance(dtype, BinaryType):
        return encode_base64(value)
    if isinstance(dtype, TIMESTAMP_TYPES):
        text = format_timestamp(as_utc_time(value, dtype))
        return (
            F.concat(text, F.lit("+00:00"))
            if isinstance(dtype, TimestampType)
            else text
        )
    if isinstance(dtype, DecimalType) and dtype.scale > _PLAIN_CAST_SCALE:
        return format_exact(value, dtype.scale)
    return value.cast("string")


def to_json(value: Column) -> Column:
    """Serialize to compact JSON, including null fields."""
    return F.to_json(value, _KEEP_NULLS_OPTIONS)


def row_as_json(schema: StructType) -> Column:
    """Serialize the columns in `schema` as one strictly valid JSON object."""
    fields = [
        json_safe(column(field.name), field.dataType).alias(field.name)
        for field in schema
    ]
    return to_json(F.struct(*fields))
