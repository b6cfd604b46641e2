"""Align a DataFrame to the schema of its target table.

The target schema is a `StructType` whose non-nullable fields are required. `enum_field` and
`uuid_field` define string fields for enums and UUIDs, which have no native Spark type.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gridspark.functions.columns import (
    NESTED_TYPES,
    TEMPORAL_TYPES,
    column,
    column_types,
)
from gridspark.functions.dates import (
    as_instant,
    as_utc_time,
    parse_iso_time,
    timestamp_literal,
)
from gridspark.functions.json_text import as_text
from gridspark.functions.numbers import parse_integer, parse_scientific

_LABELS_METADATA_KEY = "labels"
_UUID_METADATA_KEY = "uuid"


def enum_field(name: str, labels: Sequence[str], nullable: bool = True) -> StructField:
    """Create a field restricted to `labels`. If required, it defaults to the first label."""
    return StructField(
        name, StringType(), nullable, {_LABELS_METADATA_KEY: list(labels)}
    )


def uuid_field(name: str, nullable: bool = True) -> StructField:
    """Create a UUID field. If required, it defaults to a new UUID for each row."""
    return StructField(name, StringType(), nullable, {_UUID_METADATA_KEY: True})


def find_missing_columns(
    columns: Collection[str], target_schema: StructType
) -> list[str]:
    """Return the required target columns that are missing from `columns`."""
    return [
        field.name
        for field in target_schema
        if not field.nullable and field.name not in columns
    ]


def align_to_schema(
    df: DataFrame, target_schema: StructType, now: datetime | None = None
) -> DataFrame:
    """Select, reorder and cast columns to match the target schema exactly.

    Missing columns and values that fail to convert become null. Nulls in required columns are then
    filled with the type's default: zero, false, empty, or `now`. Alignment is idempotent.
    """
    source_types = column_types(df)
    now = now or datetime.now(UTC)
    aligned_cols = []
    for field in target_schema:
        if field.name in source_types:
            value = _convert_to_field(
                column(field.name), source_types[field.name], field
            )
        else:
            value = F.lit(None).cast(field.dataType)
        if not field.nullable:
            value = F.coalesce(value, _default_value(field, now))
        aligned_cols.append(value.alias(field.name))
    return df.select(*aligned_cols)


def first_invalid_column(df: DataFrame, target_schema: StructType) -> Column:
    """Return the name of the first column `align_to_schema` cannot convert; null for valid rows."""
    source_types = column_types(df)
    checks = []
    for field in target_schema:
        if field.name in source_types:
            value = column(field.name)
            is_invalid = (
                value.isNotNull()
                & _convert_to_field(value, source_types[field.name], field).isNull()
            )
            checks.append(F.when(is_invalid, field.name))
    return F.coalesce(*checks, F.lit(None).cast("string"))


def _convert_to_field(
    value: Column, source_type: DataType, field: StructField
) -> Column:
    value = _cast(value, source_type, field.dataType)
    labels = field.metadata.get(_LABELS_METADATA_KEY)
    return F.when(value.isin(labels), value) if labels else value


def _cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    from_string = isinstance(source_type, StringType)
    if source_type == target_type:
        return value
    if isinstance(target_type, StringType):
        return as_text(value, source_type)
    if isinstance(target_type, TEMPORAL_TYPES) and (
        from_string or isinstance(source_type, TEMPORAL_TYPES)
    ):
        return _from_utc(
            parse_iso_time(value) if from_string else as_utc_time(value, source_type),
            target_type,
        )
    if from_string and isinstance(target_type, IntegralType):
        return parse_integer(value, target_type)
    if from_string and isinstance(target_type, NumericType):
        return parse_scientific(value, target_type)
    if from_string and isinstance(target_type, NESTED_TYPES):
        return F.try_variant_get(
            F.try_parse_json(value), "$", target_type.simpleString()
        )
    if not from_string and _type_family(source_type) != _type_family(target_type):
        return F.lit(None).cast(target_type)
    return value.try_cast(target_type)


def _type_family(dtype: DataType) -> type:
    """Return the type family, used to reject casts such as date to number or array to struct."""
    return NumericType if isinstance(dtype, (NumericType, BooleanType)) else type(dtype)


def _from_utc(utc_time: Column, target_type: DataType) -> Column:
    return (
        as_instant(utc_time)
        if isinstance(target_type, TimestampType)
        else utc_time.cast(target_type)
    )


def _default_value(field: StructField, now: datetime) -> Column:
    dtype = field.dataType
    if field.metadata.get(_LABELS_METADATA_KEY):
        return F.lit(field.metadata[_LABELS_METADATA_KEY][0])
    if field.metadata.get(_UUID_METADATA_KEY):
        return F.expr("uuid()")
    if isinstance(dtype, TEMPORAL_TYPES):
        return _from_utc(timestamp_literal(now), dtype)
    if isinstance(dtype, NESTED_TYPES):
        return F.parse_json(F.lit("[]" if isinstance(dtype, ArrayType) else "{}")).cast(
            dtype
        )
    return F.lit("" if isinstance(dtype, (StringType, BinaryType)) else 0).cast(dtype)
