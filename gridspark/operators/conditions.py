"""Build Spark predicates from table filter and style rule conditions.

Literals are cast to the column's type rather than the other way around, so that predicates can be
pushed down to the Parquet or JDBC scan.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, time
from decimal import ROUND_CEILING, ROUND_FLOOR, Context, Decimal
from typing import Any

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    TimestampType,
)

from gridspark.functions.columns import TEMPORAL_TYPES, TIMESTAMP_TYPES, column
from gridspark.functions.dates import (
    as_day,
    as_instant,
    parse_date_value,
    timestamp_literal,
)

UNIQUE = "unique"

# A comparison function from the `operator` module.
Comparator = Callable[[Column, Any], Column]

# Values that `eq` treats as true on a boolean column; anything else is false.
TRUE_STRINGS = ("true", "t", "yes", "y", "1")

NUMBER_OPERATORS = {
    "eq": operator.eq,
    "gt": operator.gt,
    "lt": operator.lt,
    "gte": operator.ge,
    "lte": operator.le,
}
DATE_OPERATORS = {"before": operator.lt, "after": operator.gt, "eq": operator.eq}

_INTEGER_BITS = {ByteType: 7, ShortType: 15, IntegerType: 31, LongType: 63}


@dataclass(frozen=True)
class Condition:
    """A condition on one column. `conjunction` combines it with the next condition in the list."""

    column: str | None
    operator: str
    value: Any = None
    conjunction: str = "AND"
    id: str | None = None

    @classmethod
    def parse(
        cls, entry: Mapping[str, Any], default_column: str | None = None
    ) -> Condition:
        column_name = entry.get("column") or default_column
        return cls(
            column=column_name if isinstance(column_name, str) else None,
            operator=str(entry.get("operator")),
            value=entry.get("value"),
            conjunction=str(entry.get("conjunction") or "AND").upper(),
            id=entry.get("id"),
        )

    @property
    def names_a_day(self) -> bool:
        return (
            self.operator in DATE_OPERATORS and parse_date_value(self.value) is not None
        )


@dataclass(frozen=True)
class SkippedCondition:
    """A condition that could not be applied, with the reason."""

    condition: Condition
    reason: str


class InvalidConditionError(ValueError):
    """Raised when a condition cannot be applied to its column."""


def fold(
    conditions: Iterable[Condition],
    dtypes: Mapping[str, DataType],
    date_text_columns: Collection[str] = (),
) -> tuple[Column | None, list[SkippedCondition]]:
    """Combine conditions strictly left to right, so `a OR b AND c` means `(a OR b) AND c`.

    Invalid conditions are skipped along with their conjunctions. The predicate is None if no valid
    conditions remain. `date_text_columns` lists the string columns that contain dates.
    """
    combined, conjunction, skipped = None, "AND", []
    for condition in conditions:
        try:
            predicate = build_predicate(condition, dtypes, date_text_columns)
        except InvalidConditionError as exc:
            skipped.append(SkippedCondition(condition, str(exc)))
            continue
        if combined is not None:
            predicate = (
                combined & predicate if conjunction == "AND" else combined | predicate
            )
        combined = predicate
        conjunction = condition.conjunction
    return combined, skipped


def build_predicate(
    condition: Condition,
    dtypes: Mapping[str, DataType],
    date_text_columns: Collection[str] = (),
) -> Column:
    """Build a predicate with SQL three-valued logic, or raise `InvalidConditionError`."""
    if condition.column not in dtypes:
        raise InvalidConditionError("unknown column")
    col = column(condition.column)
    dtype = dtypes[condition.column]
    op, value = condition.operator, condition.value

    if op in ("null", "notNull", "empty", "notEmpty"):
        is_missing = col.isNull()
        if op in ("empty", "notEmpty") and isinstance(dtype, (StringType, BinaryType)):
            is_missing = is_missing | (col == F.lit("").cast(dtype))
        return ~is_missing if op.startswith("not") else is_missing
    if isinstance(dtype, NumericType) and op in NUMBER_OPERATORS:
        return compare_number(
            col, dtype, NUMBER_OPERATORS[op], parse_number_value(value)
        )
    is_date_text = condition.column in date_text_columns and condition.names_a_day
    if is_date_text or (isinstance(dtype, TEMPORAL_TYPES) and op in DATE_OPERATORS):
        if (day := parse_date_value(value)) is None:
            raise InvalidConditionError("the value is not a date")
        return compare_day(col, dtype, DATE_OPERATORS[op], day)
    if isinstance(dtype, BooleanType) and op in ("true", "false", "eq"):
        return col == (str(value if op == "eq" else op).lower() in TRUE_STRINGS)
    if isinstance(dtype, StringType) and op in _TEXT_OPERATORS:
        if value is None:
            raise InvalidConditionError("the value is missing")
        return _TEXT_OPERATORS[op](col, str(value))
    raise InvalidConditionError(f"'{op}' does not apply to {dtype.simpleString()}")


def parse_number_value(value: Any) -> Decimal:
    """Parse a cell settings value as an exact `Decimal`, or raise `InvalidConditionError`."""
    try:
        float_value = float(str(value))
    except ValueError:
        raise InvalidConditionError("the value is not a number") from None
    return Decimal(
        str(value) if float_value and math.isfinite(float_value) else float_value
    )


def compare_number(
    col: Column, dtype: DataType, compare: Comparator, number: Decimal
) -> Column:
    """Compare `col` with `number`. The comparison is exact for integers and decimals of any size."""
    scale = dtype.scale if isinstance(dtype, DecimalType) else 0
    if not (number.is_finite() and number.copy_abs() < _exact_type_bound(dtype) - 1):
        return compare(col.cast("double"), float(number))

    # Round the literal down and up to the column's scale: for integers, x >= 12.5 becomes x >= 13.
    floor, ceiling = (
        F.lit(number.quantize(Decimal(1).scaleb(-scale), mode, Context(prec=38))).cast(
            dtype
        )
        for mode in (ROUND_FLOOR, ROUND_CEILING)
    )
    return _compare_to_interval(col, compare, ceiling, floor)


def compare_day(col: Column, dtype: DataType, compare: Comparator, day: date) -> Column:
    """Compare a date, timestamp or date string column with `day`, at day granularity."""
    if not isinstance(dtype, TIMESTAMP_TYPES):
        return compare(as_day(col, dtype), timestamp_literal(day).cast("date"))
    start, end = (
        timestamp_literal(datetime.combine(day, bound))
        for bound in (time.min, time.max)
    )
    if isinstance(dtype, TimestampType):
        start, end = as_instant(start), as_instant(end)
    return _compare_to_interval(col, compare, start, end)


def _compare_to_interval(
    col: Column, compare: Comparator, start: Column, end: Column
) -> Column:
    """Compare `col` with the closed interval [`start`, `end`]. Values inside it count as equal."""
    if compare is operator.eq:
        return col.between(start, end)
    return compare(col, start if compare in (operator.lt, operator.ge) else end)


def _exact_type_bound(dtype: DataType) -> int:
    """Return the exclusive upper bound of an integer or decimal type, or 0 for floats."""
    if isinstance(dtype, DecimalType):
        return 10 ** (dtype.precision - dtype.scale)
    return 2 ** _INTEGER_BITS[type(dtype)] if type(dtype) in _INTEGER_BITS else 0


def _search(col: Column, pattern: str) -> Column:
    """Search `col` for a regex match. An invalid pattern evaluates to null for every row."""
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return F.lit(None).cast("boolean")
    return col.rlike(pattern)


_TEXT_OPERATORS = {
    "eq": operator.eq,
    "contains": _search,
    "startsWith": lambda col, prefix: col.startswith(prefix),
    "endsWith": lambda col, suffix: col.endswith(suffix),
}
