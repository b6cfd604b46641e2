"""Evaluate single-value (KPI) cells: a formatted number and an optional comparison."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions.columns import (
    column,
    prevent_inlining,
    null_if_non_finite,
    first_match,
    null_if_empty,
)
from gridspark.functions.json_text import parse_object
from gridspark.functions.numbers import format_double, format_exact, parse_number
from gridspark.functions.templates import NULL_TEXT
from gridspark.settings import Settings

SAME_VARIABLE = "same_variable"
NOT_FOUND = "not_found"
PROBLEM_MESSAGES = {
    SAME_VARIABLE: "Variable '{name}' cannot be compared with itself",
    NOT_FOUND: "Comparison variable '{name}' not found",
}

COMPARE_VALUE = "compare_value"
ABSOLUTE_CHANGE = "absolute_change"
COMPARE_PERCENT = "compare_percent"


def change_direction(change: Column) -> Column:
    """Return `up`, `down` or `none` based on the sign of `change`, or null if it is null."""
    return first_match(
        [(change > 0, "up"), (change < 0, "down"), (change == 0, "none")]
    )


def format_total(total: Column) -> Column:
    """Format an integer or decimal with thousands separators and two decimals (none if whole)."""
    integer_text, decimal_text = (
        format_exact(total, places, thousands=True) for places in (0, 2)
    )
    return F.when(total % 1 == 0, integer_text).otherwise(decimal_text)


def with_previous_month(
    df: DataFrame,
    keys: Sequence[str],
    month_column: str,
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the previous calendar month's `value_column`, or null if that month has no row.

    `df` must have one row per group and month, so window size is bounded by the number of months.
    """
    window = Window.partitionBy(*map(column, keys)).orderBy(column(month_column))
    is_consecutive = F.lag(column(month_column)).over(window) == F.add_months(
        column(month_column), -1
    )
    return df.withColumn(
        output_column, F.when(is_consecutive, F.lag(column(value_column)).over(window))
    )


def evaluate_values(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each cell's `formatted_value` and `error` from its JSON `settings` and `variables`.

    `valueVariable` selects the value. `format` is `number` (thousands separators), `percent` or
    anything else for plain text. Values that are not finite numbers always stay plain text.
    Without `fixedDecimals`, whole numbers get no decimal places and other numbers get two.
    """
    settings = F.col("settings")
    variable_name = F.col("name")
    text = F.col("text")
    number_format = settings["format"]
    display_value = F.col("shown")
    scale_factor = first_match(
        [(number_format == "number", 1.0), (number_format == "percent", 100.0)]
    )
    staged_df = (
        _parse_cells(cells_df, keys)
        .withColumn("shown", _parse_finite_number(text) * scale_factor)
        .withColumn("places", _places(display_value, F.lit(2)))
        .withColumn(
            "digits", format_double(display_value, F.col("places"), thousands=True)
        )
    )
    number_text = F.col("digits")
    formatted_value = first_match(
        [
            (~F.col("is_known"), ""),
            (number_text.isNull(), F.coalesce(text, F.lit(NULL_TEXT))),
            (
                number_format == "percent",
                F.concat(F.replace(number_text, F.lit(",")), F.lit("%")),
            ),
        ],
        number_text,
    )
    error = first_match(
        [
            (settings.isNull(), "Invalid JSON configuration"),
            (
                ~F.col("is_known"),
                F.concat(F.lit("Variable '"), variable_name, F.lit("' not found")),
            ),
        ]
    )
    return staged_df.select(
        *keys, formatted_value.alias("formatted_value"), error.alias("error")
    )


def evaluate_comparisons(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the comparison for each cell that has a value and enables `showComparison`.

    `compareType` selects the baseline value, the absolute change or the relative change. The result
    has `value`, `formatted_value` (unsigned), `direction` and `label`, or an error code in
    `problem` if `compareVariable` is invalid.
    """
    settings = F.col("settings")
    baseline_name = F.col("settings")["compareVariable"]
    current = F.col("main")
    baseline = F.col("other")
    value = F.col("value")
    compare_type = F.coalesce(settings["compareType"], F.lit(COMPARE_VALUE))
    is_percent = compare_type == COMPARE_PERCENT
    value_cases = [
        (compare_type == COMPARE_VALUE, baseline),
        (compare_type == ABSOLUTE_CHANGE, current - baseline),
        (is_percent, F.try_divide(current - baseline, baseline)),
    ]
    error_cases = [
        (baseline_name == F.col("name"), SAME_VARIABLE),
        (~_has_variable(baseline_name), NOT_FOUND),
    ]
    fallback_cases = [
        (current.isNull() | baseline.isNull(), "Error"),
        (value.isNull(), F.when(is_percent, "N/A").otherwise("0")),
    ]
    staged_df = (
        _parse_cells(cells_df, keys)
        .filter(F.col("is_known") & (settings["showComparison"] == "true"))
        .withColumns(
            {
                "main": _parse_finite_number(F.col("text")),
                "other": _parse_finite_number(_get_variable(baseline_name)),
            }
        )
        .withColumns(
            {"value": first_match(value_cases), "problem": first_match(error_cases)}
        )
        .withColumn("shown", F.abs(value) * F.when(is_percent, 100).otherwise(1))
        .withColumn(
            "places", _places(F.col("shown"), F.when(is_percent, 1).otherwise(2))
        )
        .withColumn("fixed_text", first_match(fallback_cases))
    )
    unit = F.when(is_percent, "%").otherwise("")
    formatted_value = F.concat(format_double(F.col("shown"), F.col("places")), unit)
    is_computed = F.col("fixed_text").isNull()
    output_exprs = {
        "value": F.when(is_computed, value).otherwise(0.0),
        "formatted_value": F.coalesce(F.col("fixed_text"), formatted_value),
        "direction": F.when(
            is_computed, change_direction(current - baseline)
        ).otherwise("none"),
        "label": F.coalesce(settings["compareLabel"], F.lit("")),
    }
    is_valid = F.col("problem").isNull()
    return staged_df.select(
        *keys,
        "problem",
        *(F.when(is_valid, expr).alias(name) for name, expr in output_exprs.items()),
    )


def evaluate_cell(
    spark: SparkSession, settings: Settings, variables: Mapping[str, Any]
) -> dict[str, Any]:
    """Return one cell's `formatted_value`, `comparison` and `error` using the batch evaluators."""
    string_variables = {
        name: None if value is None else str(value) for name, value in variables.items()
    }
    settings_json = settings if isinstance(settings, str) else json.dumps(settings)
    columns = {
        "settings": F.lit(settings_json),
        "variables": F.lit(json.dumps(string_variables)),
    }
    cell_df = spark.range(1, numPartitions=1).withColumns(columns)

    result = {**evaluate_values(cell_df, []).first().asDict(), "comparison": None}
    if comparison_row := evaluate_comparisons(cell_df, []).first():
        comparison = comparison_row.asDict()
        if error_code := comparison.pop("problem"):
            baseline_name = json.loads(settings_json).get("compareVariable")
            result["error"] = PROBLEM_MESSAGES[error_code].format(name=baseline_name)
        else:
            result["comparison"] = comparison
    return result


def _parse_cells(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Parse each cell's JSON columns and add the `name` and `text` of its value variable."""
    name = null_if_empty(F.col("settings")["valueVariable"])
    return (
        cells_df.select(*keys, "settings", "variables")
        .withColumn("settings", prevent_inlining(parse_object(F.col("settings"))))
        .withColumn("variables", prevent_inlining(parse_object(F.col("variables"))))
        .withColumns(
            {"name": name, "text": _get_variable(name), "is_known": _has_variable(name)}
        )
    )


def _get_variable(name: Column) -> Column:
    return F.try_element_at("variables", name)


def _has_variable(name: Column) -> Column:
    return F.coalesce(F.array_contains(F.map_keys("variables"), name), F.lit(False))


def _parse_finite_number(text: Column) -> Column:
    return null_if_non_finite(parse_number(text))


def _places(display_value: Column, default_places: Column) -> Column:
    fixed_places = F.col("settings")["fixedDecimals"].try_cast("int")
    return first_match(
        [(fixed_places >= 0, fixed_places), (display_value % 1 == 0, 0)], default_places
    )
