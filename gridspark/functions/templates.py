"""Template rendering with `{{ name }}` placeholders.

Null variables always render as `None` and undefined variables as an empty string. Values are
inserted literally, without escaping or recursive substitution.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from gridspark.functions.columns import TIMESTAMP_TYPES, column
from gridspark.functions.dates import as_utc_time, format_timestamp
from gridspark.functions.json_text import as_text

PLACEHOLDER_PATTERN = r"\{\{ *([A-Za-z0-9_]+) *\}\}"
NULL_TEXT = "None"


def render(template: str, variables: Mapping[str, Any]) -> str:
    """Render a template with Python values."""
    return re.sub(
        PLACEHOLDER_PATTERN, lambda match: str(variables.get(match[1], "")), template
    )


def render_row(template: str, schema: StructType) -> Column:
    """Render a template for each row, using the row's columns as variables."""
    first, *rest = re.split(PLACEHOLDER_PATTERN, template)
    parts = [F.lit(first)]
    for name, literal in zip(rest[::2], rest[1::2]):
        if name in schema.names:
            parts.append(F.coalesce(_format_variable(schema[name]), F.lit(NULL_TEXT)))
        parts.append(F.lit(literal))
    return F.concat(*parts)


def render_template_column(template: Column, variables: Column) -> Column:
    """Render a column of templates using each row's nullable map of string variables."""

    def append_value(literal: Column, name: Column) -> Column:
        value = F.coalesce(F.try_element_at(variables, name), F.lit(NULL_TEXT))
        is_defined = F.array_contains(F.map_keys(variables), name)
        return F.when(is_defined, F.concat(literal, value)).otherwise(literal)

    names = F.regexp_extract_all(template, F.lit(PLACEHOLDER_PATTERN), 1)
    return F.array_join(
        F.zip_with(F.split(template, PLACEHOLDER_PATTERN), names, append_value), ""
    )


def _format_variable(field: StructField) -> Column:
    """Format a column the way `render` formats the equivalent Python values."""
    value = column(field.name)
    if isinstance(field.dataType, BooleanType):
        return F.initcap(value.cast("string"))
    if isinstance(field.dataType, TIMESTAMP_TYPES):
        return format_timestamp(as_utc_time(value, field.dataType), separator=" ")
    return as_text(value, field.dataType)
