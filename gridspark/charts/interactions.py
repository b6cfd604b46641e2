"""Brush and click filters for charts. Each filter applies to the output of the previous one."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from gridspark.functions.columns import TEMPORAL_TYPES, column
from gridspark.functions.dates import parse_date_value
from gridspark.functions.json_text import as_text
from gridspark.operators.conditions import (
    InvalidConditionError,
    compare_day,
    compare_number,
    parse_number_value,
)
from gridspark.operators.inference import find_date_text_columns
from gridspark.operators.windows import with_positions
from gridspark.settings import Settings, entries, parse_settings

KEEP, REMOVE = "keep", "remove"

_ORIGINAL_POSITION_COLUMN = "__original_position"


@dataclass(frozen=True)
class PointSelection:
    """Indexed rows that click filters can keep or remove individually.

    Row indexes are assigned once. A click only updates which original indexes are selected,
    so any number of clicks requires a single sort.
    """

    numbered: DataFrame
    span: range
    removed: tuple[int, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, row_order: Sequence[str]) -> PointSelection:
        indexed_df, row_count = with_positions(
            df, [column(name) for name in row_order], _ORIGINAL_POSITION_COLUMN
        )
        return cls(indexed_df, range(row_count))

    def after(self, clicks: Sequence[Mapping[str, Any]]) -> PointSelection:
        """Apply clicks in order. Each has an `action` and a `row_index` into the remaining rows."""
        selection = self
        for click in clicks:
            selection = selection._clicked(click["action"], click["row_index"])
        return selection

    def rows(self, index_col: str | None = None) -> DataFrame:
        """Return the selected rows, with their new 0-based index in `index_col` if given."""
        original_index = F.col(_ORIGINAL_POSITION_COLUMN)
        selected_df = self.numbered.filter(
            original_index.between(self.span.start, self.span.stop - 1)
            & ~original_index.isin(list(self.removed))
        )
        if index_col:
            removed_before = sum(
                (original_index > index).cast("int") for index in self.removed
            )
            selected_df = selected_df.withColumn(
                index_col, original_index - self.span.start - removed_before
            )
        return selected_df.drop(_ORIGINAL_POSITION_COLUMN)

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Filter `df` using a selection that was built from only its key columns."""
        join_key = F.struct(
            *(
                column(name)
                for name in self.numbered.columns
                if name != _ORIGINAL_POSITION_COLUMN
            )
        )
        is_single_row = len(self.span) == 1
        removed_df = self.numbered.filter(
            F.col(_ORIGINAL_POSITION_COLUMN).isin(list(self.removed))
        )
        keys_df = F.broadcast(
            (self.rows() if is_single_row else removed_df).select(
                join_key.alias("__key")
            )
        )
        join_type = "left_semi" if is_single_row else "left_anti"
        return df.join(keys_df, join_key == F.col("__key"), join_type)

    def _clicked(self, action: str, index: Any) -> PointSelection:
        if not isinstance(index, int) or not 0 <= index < len(self.span) - len(
            self.removed
        ):
            return self
        original_index = self.span[index]
        for removed_index in sorted(self.removed):
            original_index += removed_index <= original_index
        if action == KEEP:
            return PointSelection(
                self.numbered, range(original_index, original_index + 1)
            )
        return replace(self, removed=(*self.removed, original_index))


def apply_interactions(
    df: DataFrame, axis: str, interactions: Settings, row_order: Sequence[str] = ()
) -> DataFrame:
    """Apply `{"filters": [{"action": "keep" | "remove", "range" | "row_index": ...}]}`.

    Ranges are inclusive and apply to the `axis` column. Both keep and remove ranges drop rows
    where that column is null. Invalid filters are ignored.
    """
    filters = [
        entry
        for entry in entries(parse_settings(interactions, "chart filters"), "filters")
        if entry.get("action") in (KEEP, REMOVE)
        and (entry.get("range") is not None or entry.get("row_index") is not None)
    ]
    for is_brush, filter_group in groupby(
        filters, key=lambda entry: entry.get("range") is not None
    ):
        if not is_brush:
            df = _apply_click_filters(df, list(filter_group), row_order)
            continue
        for brush in filter_group:
            in_range = _build_range_condition(df, axis, brush["range"], row_order)
            if in_range is not None:
                df = df.filter(in_range if brush["action"] == KEEP else ~in_range)
    return df


def _apply_click_filters(
    df: DataFrame, clicks: Sequence[Mapping[str, Any]], row_order: Sequence[str]
) -> DataFrame:
    if not row_order:
        return PointSelection.of(df, row_order).after(clicks).rows()
    keys_df = df.select(*map(column, row_order))
    return PointSelection.of(keys_df, row_order).after(clicks).applied_to(df)


def _build_range_condition(
    df: DataFrame, axis: str, points: Any, row_order: Sequence[str]
) -> Column | None:
    """Build a range predicate on `axis` from a pair, a nested pair or a longer list's min/max."""
    if isinstance(points, (list, tuple)) and len(points) == 1:
        points = points[0]
    if not isinstance(points, (list, tuple)) or len(points) < 2 or None in points:
        return None

    axis_col = column(axis)
    dtype = df.schema[axis].dataType
    dates = [_parse_point_date(point) for point in points]
    if isinstance(dtype, NumericType):
        try:
            values, compare = [
                parse_number_value(point) for point in points
            ], compare_number
        except InvalidConditionError:
            return None
    elif None not in dates and (
        isinstance(dtype, TEMPORAL_TYPES)
        or find_date_text_columns(df, row_order, [axis])
    ):
        values, compare = dates, compare_day
    elif isinstance(dtype, TEMPORAL_TYPES):
        return None
    else:
        values = [_text(point) for point in points]
        compare = _compare_text

    low, high = values if len(values) == 2 else (min(values), max(values))
    return compare(axis_col, dtype, operator.ge, low) & compare(
        axis_col, dtype, operator.le, high
    )


def _parse_point_date(point: Any) -> date | None:
    """Parse a brush point as a date. Numbers are epoch milliseconds, as sent by browsers."""
    if not isinstance(point, (int, float)):
        return parse_date_value(point)
    try:
        return date(1970, 1, 1) + timedelta(milliseconds=point)
    except (OverflowError, ValueError):
        return None


def _text(point: Any) -> str:
    return str(point).lower() if isinstance(point, bool) else str(point)


def _compare_text(col: Column, dtype: DataType, compare, text: str) -> Column:
    return compare(as_text(col, dtype), text)
