"""Render text and prompt cells; serialize DataFrames to JSON for templates, pages and canvases."""

from __future__ import annotations

import base64
import json
import math
from collections.abc import Mapping, Sequence
from datetime import date, time
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspark.errors import CellError
from gridspark.functions.columns import column, prevent_inlining, first_match
from gridspark.functions.json_text import parse_object, row_as_json
from gridspark.functions.templates import render_template_column, render_row

# Settings fields that contain templates, keyed by cell kind.
TEMPLATE_FIELDS = {"text": ["html"], "prompt": ["system", "user"]}

# Default row limit for collecting a DataFrame into a single template variable.
MAX_VARIABLE_ROWS = 50_000


def render_cells(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per template `field` of each text and prompt cell, with its `rendered` text.

    `cells_df` must have `cell_kind` and the JSON string columns `settings` and `variables`. Cells
    whose settings are not a JSON object are dropped.
    """
    cell_kind = F.col("cell_kind")
    fields = first_match(
        (cell_kind == kind, F.lit(field_names))
        for kind, field_names in TEMPLATE_FIELDS.items()
    )
    template = F.try_element_at("settings", F.col("field"))
    return (
        cells_df.withColumn(
            "settings", prevent_inlining(parse_object(F.col("settings")))
        )
        .filter(F.col("settings").isNotNull())
        .withColumn("variables", parse_object(F.col("variables")))
        .withColumn("field", F.explode(fields))
        .select(
            *keys,
            "field",
            render_template_column(template, F.col("variables")).alias("rendered"),
        )
    )


def with_rendered_templates(df: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """Add one column per template, rendered with each row's column values."""
    return df.withColumns(
        {name: render_row(template, df.schema) for name, template in templates.items()}
    )


def frames_as_json(
    summary_df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Return each group's `row_count` and its rows as a compact JSON array in `frame_json`.

    Each group is serialized to a single string, so pass aggregates of bounded size, such as one
    row per month, rather than raw rows.
    """
    payload_schema = StructType(
        [field for field in summary_df.schema if field.name not in keys]
    )
    sorted_rows = F.sort_array(
        F.collect_list(
            F.struct(column(order_by), row_as_json(payload_schema).alias("__json"))
        )
    )
    return summary_df.groupBy(*map(column, keys)).agg(
        F.count("*").alias("row_count"),
        F.concat(
            F.lit("["), F.array_join(sorted_rows["__json"], ","), F.lit("]")
        ).alias("frame_json"),
    )


def collect_as_json(df: DataFrame, max_rows: int = MAX_VARIABLE_ROWS) -> str:
    """Collect `df` as a JSON array. Raise `CellError` above `max_rows` rather than truncating."""
    rows = df.select(row_as_json(df.schema)).take(max_rows + 1)
    if len(rows) > max_rows:
        raise CellError(
            f"The frame has more than {max_rows:,} rows; summarise or export it instead"
        )
    return "[" + ",".join(row_json for (row_json,) in rows) + "]"


def to_json_compatible(value: Any, max_rows: int = MAX_VARIABLE_ROWS) -> Any:
    """Convert a Python value to JSON-serializable types using the same rules as DataFrame values."""
    if isinstance(value, DataFrame):
        return json.loads(collect_as_json(value, max_rows))
    if isinstance(value, Mapping):
        return {
            str(key): to_json_compatible(item, max_rows) for key, item in value.items()
        }
    if isinstance(value, (list, tuple, set, frozenset)):
        return [to_json_compatible(item, max_rows) for item in value]
    if isinstance(value, float):
        return value if math.isfinite(value) else None
    if isinstance(value, (date, time)):
        return value.isoformat()
    if isinstance(value, bytes):
        return base64.b64encode(value).decode()
    return value if value is None or isinstance(value, (int, str)) else str(value)
