"""Validate save requests against the catalog in bulk before writing any data."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import first_match, lookup, union_all
from gridspark.operators.joins import join_lookup
from gridspark.sinks.column_types import COLUMN_TYPES, column_type_of
from gridspark.sinks.save import WRITE_MODES
from gridspark.sinks.schedule import RUN_CONTEXTS, UNKNOWN_CONTEXT

_TARGET_KEYS = ["connector_id", "table_schema", "table_name"]


def check_requests(
    requests_df: DataFrame, tables_df: DataFrame, columns_df: DataFrame
) -> DataFrame:
    """Return the expected `outcome` of each request, evaluated independently.

    Outcomes in order of precedence: `skipped` (the run context is not allowed), `bad_mode`,
    `create` or `no_table` (the target does not exist), `missing_columns` (listed in `missing`),
    `nothing_to_write`, and otherwise the request's write mode.
    """
    empty_array = F.array().cast("array<string>")
    source_columns = F.coalesce(F.col("frame_columns.name"), empty_array)
    is_table_missing = F.col("target_columns").isNull()
    row_count = F.coalesce("row_count", F.lit(0))
    is_allowed = F.coalesce(
        F.array_contains("run_settings", F.col("context")), F.lit(False)
    )
    no_common_columns = F.size(F.array_intersect("target_columns", source_columns)) == 0
    outcome_expr = first_match(
        [
            (~is_allowed, "skipped"),
            (
                ~F.coalesce(F.col("write_mode").isin(*WRITE_MODES), F.lit(False)),
                "bad_mode",
            ),
            (
                is_table_missing & F.col("table_is_new") & (F.size(source_columns) > 0),
                "create",
            ),
            (is_table_missing, "no_table"),
            (F.size("lacking") > 0, "missing_columns"),
            ((row_count == 0) | no_common_columns, "nothing_to_write"),
        ],
        F.col("write_mode"),
    )
    context = F.coalesce(
        lookup(F.col("run_context"), RUN_CONTEXTS), F.lit(UNKNOWN_CONTEXT)
    )
    outcome_col = F.col("outcome")
    return (
        join_lookup(
            requests_df, _get_target_tables(tables_df, columns_df), _TARGET_KEYS
        )
        .withColumns(
            {
                "context": context,
                "lacking": F.array_except("required_columns", source_columns),
            }
        )
        .withColumn("outcome", outcome_expr)
        .select(
            "request_id",
            "context",
            "outcome",
            F.when(outcome_col == "missing_columns", F.col("lacking"))
            .otherwise(empty_array)
            .alias("missing"),
            F.when(outcome_col.isin("create", *WRITE_MODES), row_count)
            .otherwise(0)
            .alias("rows_to_write"),
        )
    )


def new_table_columns(
    requests_df: DataFrame,
    connectors_df: DataFrame,
    engines: Collection[str] = tuple(COLUMN_TYPES),
) -> DataFrame:
    """Return the target `column_type` of each source column in requests that may create a table."""
    supported_connectors_df = connectors_df.filter(
        F.col("engine").isin(*engines)
    ).select("connector_id", "engine")
    return (
        requests_df.filter("table_is_new")
        .join(supported_connectors_df, "connector_id")
        .select(
            "request_id",
            "engine",
            F.posexplode("frame_columns").alias("position", "column"),
        )
        .select(
            "request_id",
            "position",
            "engine",
            F.col("column.name").alias("column_name"),
            column_type_of(F.col("engine"), F.col("column.dtype")).alias("column_type"),
        )
    )


def _get_target_tables(tables_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Collect column names per catalog table. The engine's column limit bounds the array sizes."""
    required_column = F.when(
        ~F.col("is_nullable"), F.struct("ordinal_position", "column_name")
    )
    catalog_dfs = [
        tables_df.select(*_TARGET_KEYS, F.lit(True).alias("is_listed")),
        columns_df.select(
            *_TARGET_KEYS, "column_name", required_column.alias("required")
        ),
    ]
    return (
        union_all(catalog_dfs)
        .groupBy(*_TARGET_KEYS)
        .agg(
            F.bool_or("is_listed").alias("is_listed"),
            F.collect_set("column_name").alias("target_columns"),
            F.sort_array(F.collect_set("required"))["column_name"].alias(
                "required_columns"
            ),
        )
        .filter("is_listed")
    )
