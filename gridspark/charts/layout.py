"""Layout of aggregated marks: colors, stacking, positions and data labels.

Window functions run over the `mark_count` marks rather than the source rows. Most charts have few
enough marks to fit in one slice, but users can color by a high-cardinality column such as an ID,
so the sliced window operators are used. `position_keys` identify marks that share an axis position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.charts.measures import PALETTE, group_name, palette_color
from gridspark.charts.settings import DEFAULT_GROUP, Series
from gridspark.functions.columns import FLOAT_TYPES, lookup
from gridspark.functions.numbers import format_double, format_exact
from gridspark.operators.windows import (
    group_total,
    running_sum,
    with_running_columns,
    with_value_ranks,
)


def with_colors(
    marks_df: DataFrame, mark_count: int, series: Series, palette_offset: int
) -> DataFrame:
    """Add `palette_index`, based on color rank, and `color_hex`, which honors user overrides."""
    rank, name = F.lit(0), F.lit(DEFAULT_GROUP)
    if series.color_is_group:
        marks_df = with_value_ranks(
            marks_df, [], "color", "palette_index", row_count=mark_count
        )
        rank = F.col("palette_index")
        name = group_name(F.col("color"), marks_df.schema["color"].dataType)
    index = (rank + palette_offset) % len(PALETTE)
    color = F.coalesce(lookup(name, series.color_overrides), palette_color(index))
    return marks_df.withColumns({"palette_index": index, "color_hex": color})


def stack_from_zero(
    marks_df: DataFrame,
    mark_count: int,
    position_keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Add `stack_start` and `stack_end`. Negative values stack downward from 0, others upward."""
    size = F.coalesce(F.col("value"), F.lit(0))
    end = F.col("__end")
    flagged_df = marks_df.withColumn("__below_zero", size < 0)
    return (
        with_running_columns(
            flagged_df,
            [*position_keys, "__below_zero"],
            order_by,
            {"__end": running_sum(size)},
            mark_count,
        )
        .withColumns({"stack_start": end - size, "stack_end": end})
        .drop("__below_zero", "__end")
    )


def stack_normalized(
    marks_df: DataFrame,
    mark_count: int,
    position_keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Add `share`, `stack_start` and `stack_end`, normalized by the stack's sum of absolute values.

    All three are null in a stack whose values are all 0.
    """
    size = F.coalesce(F.abs("value"), F.lit(0))
    end = F.col("__end")
    window_aggs = {"__end": running_sum(size), "__total": group_total(size)}
    shares = {
        name: F.try_divide(numerator.cast("double"), F.col("__total").cast("double"))
        for name, numerator in {
            "share": size,
            "stack_start": end - size,
            "stack_end": end,
        }.items()
    }
    return (
        with_running_columns(marks_df, position_keys, order_by, window_aggs, mark_count)
        .withColumns(shares)
        .drop(*window_aggs)
    )


def side_by_side(
    marks_df: DataFrame,
    mark_count: int,
    position_keys: Sequence[str],
    series: Series,
    axis_descending: bool,
) -> DataFrame:
    """Add `x_position` and, for color groups, `group_offset`: the color's rank at that position."""
    marks_df = with_value_ranks(
        marks_df, [], "x", "x_position", axis_descending, mark_count
    )
    if not series.color_is_group:
        return marks_df
    return with_value_ranks(
        marks_df,
        position_keys,
        "color",
        "group_offset",
        series.color.descending,
        mark_count,
    )


def with_labels(marks_df: DataFrame) -> DataFrame:
    """Add `label`, the value formatted like `12,345.0`, and `label_position` at the midpoint."""
    value = endpoint_sum = F.col("value")
    if "stack_end" in marks_df.columns:
        endpoint_sum = F.col("stack_start") + F.col("stack_end")
    is_float = isinstance(marks_df.schema["value"].dataType, FLOAT_TYPES)
    label = (format_double if is_float else format_exact)(value, 1, thousands=True)
    return marks_df.withColumns(
        {"label_position": endpoint_sum.cast("double") / 2, "label": label}
    )
