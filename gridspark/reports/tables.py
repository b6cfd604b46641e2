"""Refresh a report's saved table cells over one large DataFrame using shared scans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import column, union_all
from gridspark.operators.table import TableView
from gridspark.reports.stored import settings_by_scan


def refresh_tables(df: DataFrame, cells_df: DataFrame, sum_col: str) -> DataFrame:
    """Return each table cell's `skipped` condition count, `row_count` and `total` of `sum_col`.

    Cells with invalid settings are treated as unfiltered. Only cells with a unique filter scan
    the DataFrame separately, because that filter needs its own aggregation.
    """
    totals_dfs = []
    for settings_by_cell in settings_by_scan(cells_df):
        shared_scan_views = {}
        for cell_id, settings in settings_by_cell.items():
            view = TableView(
                df, {"filters": settings.get("filters")}, promote_dates=False
            )
            if view.unique_columns:
                totals_dfs.append(
                    _aggregate_totals(view.rows, {cell_id: view}, sum_col)
                )
            else:
                shared_scan_views[cell_id] = view
        if shared_scan_views:
            totals_dfs.append(_aggregate_totals(df, shared_scan_views, sum_col))
    return (
        union_all(totals_dfs)
        if totals_dfs
        else _aggregate_totals(df, {0: TableView(df)}, sum_col).limit(0)
    )


def _aggregate_totals(
    df: DataFrame, views: Mapping[int, TableView], sum_col: str
) -> DataFrame:
    """Compute a conditional count and sum for each cell in a single aggregation."""
    filter_flags, agg_exprs = [], []
    for index, (cell_id, view) in enumerate(views.items()):
        filter_flags.append(view.row_filter.alias(f"kept_{index}"))
        agg_exprs.append(
            f"""struct({cell_id}L AS cell_id, {len(view.skipped)} AS skipped,
                       count_if(kept_{index}) AS row_count,
                       coalesce(sum(if(kept_{index}, summed, NULL)), 0) AS total)"""
        )
    return (
        df.select(column(sum_col).alias("summed"), *filter_flags)
        .selectExpr(f"array({', '.join(agg_exprs)}) AS cells")
        .select(F.inline("cells"))
    )
