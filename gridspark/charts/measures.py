"""Supported aggregates and color group helpers for chart series."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    NullType,
    NumericType,
    StringType,
)

from gridspark.errors import CellError
from gridspark.functions.columns import TEMPORAL_TYPES, null_if_empty, without_nan
from gridspark.functions.dates import as_instant, as_utc_time
from gridspark.functions.json_text import as_text
from gridspark.functions.numbers import parse_number
from gridspark.operators.aggregation import Measure, Quantile

UNNAMED = "Unnamed"

# The default colors of a chart's groups, in order.
PALETTE = (
    "#713E5A",
    "#D57A66",
    "#6564A6",
    "#CBD20F",
    "#F1BB4F",
    "#22577A",
    "#63A375",
    "#E46B62",
)

QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Counts over raw column values. Null counts as a distinct value.
_COUNT_AGGREGATES = {
    "count": lambda name: F.count("*"),
    "missing": lambda name: F.count("*") - F.count(name),
    "distinct": lambda name: F.count_distinct(name) + F.max(F.isnull(name).cast("int")),
}
# Aggregates over valid values only, excluding null and NaN.
_VALID_VALUE_AGGREGATES = {
    "valid": F.count,
    "sum": lambda name: F.coalesce(F.sum(name), F.lit(0)),
    "product": lambda name: F.when(F.bool_or(F.col(name) == 0), 0.0).otherwise(
        F.product(name)
    ),
    "mean": lambda name: F.avg(F.col(name).cast("double")),
    "average": lambda name: F.avg(F.col(name).cast("double")),
    "min": F.min,
    "max": F.max,
    **{
        name: partial(Quantile, share=probability)
        for name, probability in QUANTILES.items()
    },
    "variance": F.var_samp,
    "variancep": F.var_pop,
    "stdev": F.stddev_samp,
    "stdevp": F.stddev_pop,
    "stderr": lambda name: F.try_divide(F.stddev_samp(name), F.sqrt(F.count(name))),
}
AGGREGATES = _COUNT_AGGREGATES | _VALID_VALUE_AGGREGATES
ANY_TYPE_AGGREGATES = (*_COUNT_AGGREGATES, "valid")

# With a distinct count in the query, Spark shuffles every aggregation buffer once per distinct value.
# These variants give identical results from a shared count, sum and sum of squared deviations.
_COMPACT_AGGREGATES = {
    # The absolute value usually repeats adjacent buffer values, so it compresses better than a flag.
    "product": lambda name: F.when(_min_abs(name) == 0, 0.0).otherwise(F.product(name)),
    "mean": lambda name: _mean(name),
    "average": lambda name: _mean(name),
    "variance": lambda name: _variance(name, of_sample=True),
    "variancep": lambda name: _variance(name, of_sample=False),
    "stdev": lambda name: F.sqrt(_variance(name, of_sample=True)),
    "stdevp": lambda name: F.sqrt(_variance(name, of_sample=False)),
    "stderr": lambda name: F.try_divide(
        _COMPACT_AGGREGATES["stdev"](name), F.sqrt(F.count(name))
    ),
}


def as_quantity(value: Column, dtype: DataType) -> Column:
    """Convert a column to numeric. NaN becomes null; temporal values become epoch milliseconds."""
    if isinstance(dtype, StringType):
        return without_nan(parse_number(value), DoubleType())
    if isinstance(dtype, (BooleanType, NullType)):
        return value.cast("int")
    if isinstance(dtype, TEMPORAL_TYPES):
        return F.unix_millis(as_instant(as_utc_time(value, dtype))).cast("double")
    if not isinstance(dtype, NumericType):
        raise CellError(f"A chart cannot measure values of type {dtype.simpleString()}")
    return without_nan(value, dtype)


def get_preprocessor(
    aggregate: str, dtype: DataType | None = None
) -> Callable[[Column, DataType], Column]:
    """Return the transform to apply to a column before computing `aggregate`.

    If `dtype` is known to be numeric, `valid` uses the same input expression as `mean`.
    """
    if aggregate in _COUNT_AGGREGATES:
        return _identity
    if aggregate == "valid" and isinstance(dtype, NumericType):
        return as_quantity
    return {"valid": without_nan, "min": _to_comparable, "max": _to_comparable}.get(
        aggregate, as_quantity
    )


def build_measure(aggregate: str, input_col: str, compact: bool = False) -> Measure:
    """Build `aggregate` over `input_col`, which must be preprocessed (see `get_preprocessor`).

    With `compact`, measures over the same column share aggregation buffers.
    """
    if aggregate not in AGGREGATES:
        raise CellError(
            f"Unknown aggregate '{aggregate}'; use one of {', '.join(AGGREGATES)}"
        )
    if compact and aggregate in _COMPACT_AGGREGATES:
        return _COMPACT_AGGREGATES[aggregate](input_col)
    return AGGREGATES[aggregate](input_col)


def group_name(value: Column, dtype: DataType) -> Column:
    """Return a color group's legend label. Nulls and empty strings become `Unnamed`."""
    return F.coalesce(null_if_empty(as_text(value, dtype)), F.lit(UNNAMED))


def group_key(value: Column, dtype: DataType) -> Column:
    """Return the color grouping key.

    Numeric and temporal values keep their type to preserve sort order; others use the legend label.
    """
    return (
        value
        if isinstance(dtype, (NumericType, *TEMPORAL_TYPES))
        else group_name(value, dtype)
    )


def palette_color(index: Column) -> Column:
    """Return the palette color at a 0-based index, wrapping around at the end."""
    return F.lit(list(PALETTE))[index % len(PALETTE)]


def _min_abs(name: str) -> Column:
    return F.min(F.abs(F.col(name).cast("double")))


def _mean(name: str) -> Column:
    return F.try_divide(F.sum(F.col(name).cast("double")), F.count(name))


def _variance(name: str, of_sample: bool) -> Column:
    squared_deviations = F.regr_sxx(name, name)
    count = F.count(name)
    return F.try_divide(squared_deviations, count - 1 if of_sample else count)


def _to_comparable(value: Column, dtype: DataType) -> Column:
    return value if isinstance(dtype, TEMPORAL_TYPES) else as_quantity(value, dtype)


def _identity(value: Column, _: DataType) -> Column:
    return value
