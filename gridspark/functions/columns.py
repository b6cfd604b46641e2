"""Helpers for columns with user-defined names and types."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from itertools import chain, count
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

FLOAT_TYPES = (FloatType, DoubleType)
TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
TEMPORAL_TYPES = (DateType, *TIMESTAMP_TYPES)
NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


def quote(name: str) -> str:
    """Quote a name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, without treating dots as field access."""
    return F.col(quote(name))


def column_types(df: DataFrame) -> dict[str, DataType]:
    return {field.name: field.dataType for field in df.schema}


def is_sortable(dtype: DataType) -> bool:
    """Return whether Spark can sort and hash values of this type."""
    if isinstance(dtype, ArrayType):
        return is_sortable(dtype.elementType)
    if isinstance(dtype, StructType):
        return all(is_sortable(field.dataType) for field in dtype)
    return not isinstance(dtype, (MapType, VariantType))


def sortable_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if is_sortable(field.dataType)]


def without_nan(value: Column, dtype: DataType) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), value) if isinstance(dtype, FLOAT_TYPES) else value


def null_if_non_finite(value: Column) -> Column:
    """A float with NaN and both infinities turned into null."""
    return F.when(F.abs(value) < float("inf"), value)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the result of the first true condition."""
    (condition, result), *rest = cases
    case_expr = reduce(
        lambda acc, case: acc.when(*case), rest, F.when(condition, result)
    )
    return case_expr.otherwise(default)


def lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `key` in a small constant mapping, returning null for missing keys."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(dict(mapping))), "map<string,string>"), key
    )


def prevent_inlining(value: Column) -> Column:
    """Prevent Catalyst from inlining `value` into downstream filters and projections.

    Predicate pushdown duplicates a projection's expressions, which would parse the same JSON
    string once per condition. Catalyst never inlines the output of a generator.
    """
    return F.explode(F.array(value))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` within a single expression, evaluating `value` only once."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_unique_names(df: DataFrame) -> DataFrame:
    """Add numeric suffixes to duplicate column names: `n`, `n_1`, `n_2`."""
    names, seen = [], set()
    for name in df.columns:
        candidates = chain([name], (f"{name}_{suffix}" for suffix in count(1)))
        names.append(
            next(candidate for candidate in candidates if candidate.lower() not in seen)
        )
        seen.add(names[-1].lower())
    return df if names == df.columns else df.toDF(*names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
