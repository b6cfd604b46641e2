"""The calculations in a table's footer. All of them share one aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    NumericType,
    StringType,
)

from gridspark.functions.columns import (
    TEMPORAL_TYPES,
    column,
    column_types,
    is_sortable,
    without_nan,
)
from gridspark.functions.dates import as_day
from gridspark.functions.json_text import as_text
from gridspark.functions.numbers import format_exact, parse_scientific, to_hundredths
from gridspark.operators.aggregation import Measure, Mode, Quantile, aggregate

TOTAL_ROWS = "total_rows"

_ENTRY_SCHEMA = "struct<id string, type string, value string, error string>"


def _countable(value: Column, dtype: DataType) -> Column:
    return value if is_sortable(dtype) else as_text(value, dtype)


def _as_number(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return parse_scientific(value)
    return value if isinstance(dtype, DecimalType) else value.cast("double")


def _as_comparable(name: str) -> Column:
    return without_nan(F.col(name).cast("double"), DoubleType())


def _one_if_any_null(filled: Column) -> Column:
    return (filled < F.col(TOTAL_ROWS)).cast("int")


def _format_percent(count: Column) -> Column:
    share = F.coalesce(F.try_divide(count, TOTAL_ROWS), F.lit(0.0))
    return F.concat(format_exact(share * 100, 2), F.lit("%"))


# The statistics of a column: how it is prepared, and the aggregate over the prepared column.
_STATISTICS = {
    "filled": (_countable, F.count),
    "distinct": (_countable, F.count_distinct),
    "earliest": (as_day, lambda name: F.min(name).cast("string")),
    "latest": (as_day, lambda name: F.max(name).cast("string")),
    "sum": (_as_number, lambda name: F.coalesce(F.sum(name), F.lit(0))),
    "mean": (_as_number, lambda name: F.avg(F.col(name).cast("double"))),
    "median": (_as_number, lambda name: Quantile(name, 0.5)),
    "mode": (_as_number, Mode),
    "min": (_as_number, lambda name: F.min(_as_comparable(name))),
    "max": (_as_number, lambda name: F.max(_as_comparable(name))),
}

# The calculations, each as a function of a lookup of its column's statistics.
COUNT_CALCULATIONS = {
    "Count all": lambda of: F.col(TOTAL_ROWS),
    "Count values": lambda of: of("filled"),
    "Count unique values": lambda of: of("distinct") + _one_if_any_null(of("filled")),
    "Count empty": lambda of: F.col(TOTAL_ROWS) - of("filled"),
    "Percent empty": lambda of: _format_percent(F.col(TOTAL_ROWS) - of("filled")),
    "Percent not empty": lambda of: _format_percent(of("filled")),
}
DATE_CALCULATIONS = {
    "Earliest date": lambda of: of("earliest"),
    "Latest date": lambda of: of("latest"),
    "Date range": lambda of: F.concat(of("earliest"), F.lit(" - "), of("latest")),
}
NUMBER_CALCULATIONS = {
    "Sum": lambda of: of("sum"),
    "Mean": lambda of: of("mean"),
    "Median": lambda of: of("median"),
    "Mode": lambda of: of("mode"),
    "Min": lambda of: of("min"),
    "Max": lambda of: of("max"),
    "Range": lambda of: of("max") - of("min"),
}
_ALL_CALCULATIONS = COUNT_CALCULATIONS | DATE_CALCULATIONS | NUMBER_CALCULATIONS


@dataclass(frozen=True)
class Calculation:
    """One footer entry. Without an id of its own it goes by its column's name."""

    id: str
    column: str
    kind: str

    @classmethod
    def parse(cls, entry: Mapping[str, Any]) -> Calculation:
        name = str(entry.get("column"))
        return cls(
            str(entry.get("id") or name), name, str(entry.get("calculation_type") or "")
        )


class Footer:
    """The row count of a frame and calculations over its columns.

    Calculations of an unknown column or kind are left out. One that does not suit its column's
    type has a null value and an entry in `errors`, and leaves the others unaffected.
    """

    def __init__(self, frame: DataFrame, calculations: Sequence[Calculation]):
        self._frame = frame
        self._types = column_types(frame)
        self.calculations = {
            calculation.id: calculation
            for calculation in calculations
            if calculation.column in self._types
            and calculation.kind in [*_ALL_CALCULATIONS, "None"]
        }
        self.errors = {
            key: f"{calculation.kind} does not apply to {dtype.simpleString()}"
            for key, calculation in self.calculations.items()
            if not _supports_type(
                calculation.kind, dtype := self._types[calculation.column]
            )
        }

    def values(self) -> DataFrame:
        """One row: `total_rows`, and the struct `results` with a typed field per calculation id.

        Numbers have two decimals. They are doubles, except that decimals are summed exactly.
        """
        inputs: dict[str, Column] = {}
        measures: dict[str, Measure] = {TOTAL_ROWS: F.count("*")}

        def statistic(name: str, which: str) -> Column:
            (prepare, measure), number = _STATISTICS[which], list(self._types).index(
                name
            )
            source = f"{prepare.__name__}_{number}"
            result = f"{which}_{number}"
            if source not in inputs:
                inputs[source] = prepare(column(name), self._types[name]).alias(source)
            if result not in measures:
                measures[result] = measure(source)
            return F.col(result)

        results = []
        for key, calculation in self.calculations.items():
            if key in self.errors or calculation.kind == "None":
                result = F.lit(None).cast("string")
            else:
                result = _ALL_CALCULATIONS[calculation.kind](
                    partial(statistic, calculation.column)
                )
                result = _format_result(
                    result, calculation.kind, self._types[calculation.column]
                )
            results.append(result.alias(key))
        totals = aggregate(self._frame.select(*inputs.values()), [], measures)
        return totals.select(TOTAL_ROWS, F.struct(*results).alias("results"))

    def entries(self) -> DataFrame:
        """One row per calculation: `id`, `type`, `value` as text, and `error`."""
        rows = [
            F.struct(
                F.lit(key),
                F.lit(calculation.kind),
                F.col("results")[key].cast("string"),
                F.lit(self.errors.get(key)),
            ).cast(_ENTRY_SCHEMA)
            for key, calculation in self.calculations.items()
        ]
        return self.values().select(
            F.inline(F.array(*rows).cast(f"array<{_ENTRY_SCHEMA}>"))
        )


def _supports_type(kind: str, dtype: DataType) -> bool:
    if kind in DATE_CALCULATIONS:
        return isinstance(dtype, (*TEMPORAL_TYPES, StringType, NullType))
    if kind in NUMBER_CALCULATIONS:
        return isinstance(dtype, (NumericType, BooleanType, StringType, NullType))
    return True


def _format_result(result: Column, kind: str, dtype: DataType) -> Column:
    if kind == "Sum" and isinstance(dtype, DecimalType):
        return F.bround(result, 2) if dtype.scale > 2 else result
    return to_hundredths(result) if kind in NUMBER_CALCULATIONS else result
