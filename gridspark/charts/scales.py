"""Inference and conversion for nominal, quantitative and temporal axis scales."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    StringType,
    TimestampNTZType,
)

from gridspark.charts.measures import as_quantity
from gridspark.charts.settings import NOMINAL, QUANTITATIVE, SCALE_TYPES, TEMPORAL
from gridspark.functions.columns import NESTED_TYPES, column
from gridspark.functions.dates import as_utc_time, time_bucket
from gridspark.functions.json_text import as_text
from gridspark.operators.inference import semantic_schema, to_semantic_type


def infer_scales(df: DataFrame, cols_to_scan: Collection[str]) -> dict[str, str]:
    """Infer each column's scale. String columns are scanned if in `cols_to_scan`, else nominal."""
    semantic_types = {
        field.name: to_semantic_type(field.dataType) for field in df.schema
    }
    if string_cols := [
        name for name, dtype in df.dtypes if name in cols_to_scan and dtype == "string"
    ]:
        semantic_types |= semantic_schema(df.select(*map(column, string_cols)))
    return {
        name: SCALE_TYPES.get(semantic_type, NOMINAL)
        for name, semantic_type in semantic_types.items()
    }


def apply_scale(
    value: Column, dtype: DataType, scale: str, time_unit: str | None
) -> tuple[Column, DataType]:
    """Convert a column for `scale` and return it with its new type. Invalid values become null."""
    if scale == TEMPORAL:
        timestamp = as_utc_time(value, dtype)
        return (
            time_bucket(timestamp, time_unit) if time_unit else timestamp
        ), TimestampNTZType()
    if isinstance(dtype, (*NESTED_TYPES, BinaryType)):
        return as_text(value, dtype), StringType()
    if scale == QUANTITATIVE and isinstance(dtype, StringType):
        return as_quantity(value, dtype), DoubleType()
    return value, dtype
