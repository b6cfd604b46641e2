"""Table cells over the billing entries in `frame_rows` and the pasted text in `sheet_rows`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.columns import union_all
from gridspark.operators.inference import filter_types, profile_columns
from gridspark.operators.table import POSITION, STYLES, TableView
from gridspark.plans.inputs import ENTRIES, ROW_ORDER, load, open_notebook


def table_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 3 of web and API entries by descending amount, with styles and footer totals."""
    settings = {
        "filters": [
            _build_condition("channel", "eq", "web", "OR"),
            _build_condition("channel", "eq", "api"),
            _build_condition("quantity", "gte", "2"),
            _build_condition("amount", "notNull"),
        ],
        "styles": [
            {
                "id": "high",
                "color": "#FFD8A8",
                "conditions": [_build_condition("score", "gt", "75")],
            }
        ],
        "sort": {"column": "amount", "direction": "desc"},
        "calculations": [
            {"id": "sum", "column": "amount", "calculation_type": "Sum"},
            {
                "id": "accounts",
                "column": "account_id",
                "calculation_type": "Count unique values",
            },
        ],
    }
    cell = open_notebook(spark, data_dir, "frame_rows").table(
        ENTRIES, settings, limit=10, offset=20
    )
    return cell.page.select(
        F.col(POSITION).alias("position"),
        "row_id",
        "category",
        "amount",
        F.get(STYLES, 0)["color"].alias("style_color"),
        F.lit(cell.total_rows).cast("bigint").alias("total_rows"),
        F.lit(cell.calculations["sum"]["value"])
        .cast("decimal(22,2)")
        .alias("amount_sum"),
        F.lit(cell.calculations["accounts"]["value"])
        .cast("bigint")
        .alias("unique_accounts"),
    )


def table_cell_deep_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the middle and last pages sorted by category, and the middle page in source order."""
    notebook = open_notebook(spark, data_dir, "frame_rows")
    unsorted_settings = {"filters": [_build_condition("amount", "notNull")]}
    sorted_settings = unsorted_settings | {
        "sort": {"column": "category", "direction": "desc"}
    }
    total_rows = notebook.table(ENTRIES, unsorted_settings).total_rows
    page_requests = {
        "middle": (sorted_settings, total_rows // 2),
        "last": (sorted_settings, max(total_rows - 4, 0)),
        "unsorted": (unsorted_settings, total_rows // 2),
    }
    return union_all(
        notebook.table(ENTRIES, settings, limit=10, offset=offset).page.select(
            F.lit(name).alias("page"),
            F.col(POSITION).alias("position"),
            "row_id",
            "category",
            "amount",
            F.lit(total_rows).cast("bigint").alias("total_rows"),
        )
        for name, (settings, offset) in page_requests.items()
    )


def filter_null_empty_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries matching each null, empty and boolean filter."""
    filters = {
        "score_null": _build_condition("score", "null"),
        "digest_not_null": _build_condition("digest", "notNull"),
        "category_empty": _build_condition("category", "empty"),
        "note_not_empty": _build_condition("note", "notEmpty"),
        "active_true": _build_condition("is_active", "true"),
        "active_false": _build_condition("is_active", "false"),
        "active_eq": _build_condition("is_active", "eq", "on"),
    }
    return _match_rows_per_filter(load(spark, data_dir, "frame_rows"), filters)


def filter_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries matching each of the five numeric comparisons."""
    filters = {
        "eq": _build_condition("amount", "eq", "19.99"),
        "gt": _build_condition("score", "gt", "1e2"),
        "lt": _build_condition("amount", "lt", "-100"),
        "gte": _build_condition("quantity", "gte", "12.5"),
        "lte": _build_condition("ratio", "lte", "0"),
    }
    return _match_rows_per_filter(load(spark, data_dir, "frame_rows"), filters)


def filter_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries matching each text filter. The invalid regex matches no rows."""
    filters = {
        "eq": _build_condition("label", "eq", "amber kiln"),
        "contains": _build_condition("label", "contains", "(kiln|loom) [AK]-1"),
        "starts_with": _build_condition("label", "startsWith", "größer"),
        "ends_with": _build_condition("note", "endsWith", "50%"),
        "bad_pattern": _build_condition("note", "contains", "("),
    }
    return _match_rows_per_filter(load(spark, data_dir, "frame_rows"), filters)


def filter_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries matching each date filter at day granularity, in several date formats."""
    filters = {
        "before": _build_condition("happened_at", "before", "2024-01-01 18:00:00"),
        "after": _build_condition("happened_at", "after", "December 31, 2024"),
        "eq_month_first": _build_condition("happened_at", "eq", "03/01/2024"),
        "eq_day_first": _build_condition("due_date", "eq", "31/07/2024"),
    }
    return _match_rows_per_filter(load(spark, data_dir, "frame_rows"), filters)


def filter_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter entries by eight conditions combined left to right, three of which are skipped."""
    filters = [
        _build_condition("category", "eq", "travel", "OR"),
        _build_condition("margin", "gt", "1"),
        _build_condition("channel", "eq", "store"),
        _build_condition("amount", "gt", "lots", "OR"),
        _build_condition("quantity", "gte", "5", "OR"),
        _build_condition("score", "lt", "20"),
        _build_condition("label", "gt", "m", "OR"),
        _build_condition("due_date", "notNull"),
    ]
    view = TableView(
        load(spark, data_dir, "frame_rows"), {"filters": filters}, ROW_ORDER
    )
    return view.rows.select("row_id", "category", "channel", "quantity", "due_date")


def filter_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active entries with a unique `entry_id` whose label is also unique among them."""
    filters = [
        _build_condition("entry_id", "unique"),
        _build_condition("is_active", "true"),
        _build_condition("label", "unique"),
    ]
    view = TableView(
        load(spark, data_dir, "frame_rows"), {"filters": filters}, ROW_ORDER
    )
    return view.rows.select("row_id", "entry_id", "label")


def style_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs and colors of the style rules that each entry matches, in rule order."""
    extreme_conditions = [
        _build_condition(None, "gt", "90", "OR"),
        _build_condition(None, "lt", "10"),
        _build_condition("is_active", "true"),
    ]
    styles = [
        {
            "id": "loss",
            "color": "#FF8787",
            "conditions": [_build_condition("amount", "lt", "0")],
        },
        {
            "id": "extreme",
            "color": "#FFE066",
            "column": "score",
            "conditions": extreme_conditions,
        },
        {"id": "blank", "conditions": [_build_condition("category", "empty")]},
        {"id": "idle", "conditions": []},
        {"id": "broken", "conditions": [_build_condition("margin", "gt", "1")]},
    ]
    view = TableView(load(spark, data_dir, "frame_rows"), {"styles": styles}, ROW_ORDER)
    matched_styles = view.styles
    return view.rows.select(
        "row_id",
        matched_styles["rule_id"].alias("rule_ids"),
        matched_styles["color"].alias("colors"),
    )


def sort_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entry's position by score descending and by label ascending, for pagination."""
    df = load(spark, data_dir, "frame_rows").select("row_id", "score", "label")
    for name, direction in (("label", "asc"), ("score", "desc")):
        view = TableView(
            df, {"sort": {"column": name, "direction": direction}}, ROW_ORDER
        )
        df = view.numbered(f"{name}_position").drop(name)
    return df.select("row_id", "score_position", "label_position")


def calc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute footer counts and percentages for eight columns of the entries."""
    calc_types = {
        "count_all": "Count all",
        "count_values": "Count values",
        "count_unique": "Count unique values",
        "count_empty": "Count empty",
        "percent_empty": "Percent empty",
        "percent_not_empty": "Percent not empty",
    }
    columns = [
        "account_id",
        "category",
        "label",
        "amount",
        "ratio",
        "is_active",
        "due_date",
        "note",
    ]
    return _footer_by_column(load(spark, data_dir, "frame_rows"), columns, calc_types)


def calc_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The footer's date calculations, among them one that fails and one of an unknown column."""
    calc_specs = [
        ("c1", "Earliest date", "happened_at"),
        ("c2", "Latest date", "happened_at"),
        ("c3", "Date range", "due_date"),
        ("c4", "None", "loaded_at"),
        ("c5", "Earliest date", "tags"),
        ("c6", "Latest date", "closed_at"),
    ]
    calculations = [
        dict(id=calc_id, calculation_type=calc_type, column=name)
        for calc_id, calc_type, name in calc_specs
    ]
    footer = TableView(
        load(spark, data_dir, "frame_rows"), {"calculations": calculations}
    ).footer()
    return footer.entries().select(
        F.col("id").alias("calc_id"),
        F.col("type").alias("calculation_type"),
        "value",
        F.col("error").isNotNull().alias("failed"),
        "error",
    )


def calc_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute footer summary statistics for numeric columns and numeric strings."""
    calc_types = {
        f"{calc_type.lower()}_value": calc_type
        for calc_type in ("Sum", "Mean", "Median", "Mode", "Min", "Max", "Range")
    }
    columns_by_table = {
        "frame_rows": ["amount", "quantity", "score"],
        "sheet_rows": ["amount_text", "blank_text"],
    }
    return union_all(
        _footer_by_column(load(spark, data_dir, table), columns, calc_types)
        for table, columns in columns_by_table.items()
    )


def infer_filter_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which family of filter operators applies to each column of both tables."""
    return union_all(
        filter_types(load(spark, data_dir, table), ROW_ORDER).select(
            F.lit(table).alias("source"), "*"
        )
        for table in ("frame_rows", "sheet_rows")
    )


def infer_semantic_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each pasted text column holds numbers, dates or neither, using a full scan."""
    sheet_df = load(spark, data_dir, "sheet_rows", spread=True)
    string_columns = [name for name, dtype in sheet_df.dtypes if dtype == "string"]
    return profile_columns(sheet_df.select(*string_columns)).drop("position")


def _build_condition(
    column: str | None, operator: str, value: str = "", conjunction: str = "AND"
) -> dict[str, Any]:
    return {
        "column": column,
        "operator": operator,
        "value": value,
        "conjunction": conjunction,
    }


def _match_rows_per_filter(
    df: DataFrame, filters: Mapping[str, Mapping[str, Any]]
) -> DataFrame:
    """Return one (filter_id, row_id) row per match, evaluating all filters in a single scan."""
    match_exprs = [
        F.when(TableView(df, {"filters": [condition]}, ROW_ORDER).row_filter, filter_id)
        for filter_id, condition in filters.items()
    ]
    return df.select(
        F.explode(F.array(*match_exprs)).alias("filter_id"), "row_id"
    ).dropna(subset="filter_id")


def _footer_by_column(
    df: DataFrame, columns: Sequence[str], calc_types: Mapping[str, str]
) -> DataFrame:
    """Run every calculation type on every column in one footer and return a row per column."""
    calculations = [
        {"id": f"{name} {alias}", "column": name, "calculation_type": calc_type}
        for name in columns
        for alias, calc_type in calc_types.items()
    ]
    results = F.col("results")
    row_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *(results[f"{name} {alias}"].alias(alias) for alias in calc_types),
        )
        for name in columns
    ]
    footer = TableView(df, {"calculations": calculations}).footer()
    return footer.values().select(F.inline(F.array(*row_structs)))
