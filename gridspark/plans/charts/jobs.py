"""Jobs that build chart cells from their settings over the billing entries."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.charts.base import Chart
from gridspark.charts.build import build_chart
from gridspark.charts.interactions import KEEP, REMOVE, PointSelection
from gridspark.charts.zoom import count_by_time_units
from gridspark.functions.columns import prevent_inlining, union_all
from gridspark.functions.dates import DAY, MONTH, QUARTER, parse_date_text
from gridspark.plans.inputs import ENTRIES, ROW_ORDER, load, open_notebook
from gridspark.settings import Settings

_ONLY_2024 = {"filters": [{"action": KEEP, "range": ["2024-01-01", "2024-12-31"]}]}


def chart_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart monthly amounts for 2024 as columns stacked by category, with credits below zero."""
    amount_series = _series(
        "amount", mark="stacked_column", color_by={"field": "category"}
    )
    chart = _build_chart(
        spark,
        data_dir,
        _vertical_chart_settings(_time_axis("happened_at", MONTH), amount_series),
        _ONLY_2024,
    )
    return chart.layers[0].marks.select(
        _x_as_date("month"),
        "color",
        *map(_as_money, ["value", "stack_start", "stack_end"]),
        "palette_index",
    )


def chart_cell_horizontal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart each channel's amounts by category as a 100% stacked bar."""
    axes = {
        "yAxis": {"field": "channel", "type": "nominal", "mark": "full_stacked_bar"},
        "xAxis": {
            "field": "amount",
            "aggregate": "sum",
            "color_by": {"field": "category"},
        },
    }
    chart = _build_chart(
        spark, data_dir, {"chartType": "swapped_main", "swappedChartSettings": axes}
    )
    return chart.layers[0].marks.select(
        F.col("x").alias("channel"),
        "color",
        _as_money("value"),
        "share",
        "stack_start",
        "stack_end",
    )


def chart_cell_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of scores with about ten bins and a rounded bin width."""
    histogram_settings = {"field": "score", "binBy": {"type": "max_bins", "value": 10}}
    chart = _build_chart(
        spark,
        data_dir,
        {"chartType": "histogram", "histogramSettings": histogram_settings},
    )
    return chart.bins().select("bin_start", "bin_end", "bin_label", "row_count")


def histogram_step_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a relative frequency histogram of amounts with a bin width of 50."""
    histogram_settings = {
        "field": "amount",
        "format": "percentage",
        "binBy": {"type": "step_size", "value": 50},
    }
    chart = _build_chart(
        spark,
        data_dir,
        {"chartType": "histogram", "histogramSettings": histogram_settings},
    )
    bin_edges = (
        F.col(name).cast("bigint").alias(name) for name in ("bin_start", "bin_end")
    )
    return chart.bins().select(*bin_edges, "row_count", "share")


def chart_cell_pie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of entries and units sold, with its pie slice angles."""
    pie_settings = {
        "color_by": {"field": "category"},
        "size_by": {"field": "quantity", "aggregate": "sum"},
    }
    chart = _build_chart(
        spark, data_dir, {"chartType": "pie", "pieSettings": pie_settings}
    )
    return chart.layers[0].marks.drop("color_hex")


def chart_schema_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries' column metadata for the chart editor."""
    return open_notebook(spark, data_dir, "frame_rows").chart_schema(ENTRIES)


def chart_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries per time bucket, with axis labels, at each granularity from years to seconds."""
    return count_by_time_units(load(spark, data_dir, "frame_rows"), "happened_at")


def chart_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every supported series aggregate over each account's scores."""
    aggregates = {
        "row_count": "count",
        "valid_count": "valid",
        "missing_count": "missing",
        "distinct_count": "distinct",
        "sum_value": "sum",
        "product": "product",
        "mean_value": "mean",
        "min_value": "min",
        "max_value": "max",
        "q1": "q1",
        "median": "median",
        "q3": "q3",
        "variance_sample": "variance",
        "variance_population": "variancep",
        "stdev_sample": "stdev",
        "stdev_population": "stdevp",
        "stderr": "stderr",
    }
    settings = _vertical_chart_settings(
        {"field": "account_id"},
        *(_series("score", aggregate) for aggregate in aggregates.values()),
    )
    return (
        _build_chart(spark, data_dir, settings)
        .side_by_side()
        .toDF("account_id", *aggregates)
    )


def chart_multi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart three series by due date, coloring the first by distinct account count."""
    settings = _vertical_chart_settings(
        _time_axis("due_date", DAY),
        _series("amount", color_by={"field": "account_id", "aggregate": "distinct"}),
        _series("quantity", "mean"),
        _series("score", "max"),
    )
    return (
        _build_chart(spark, data_dir, settings)
        .side_by_side()
        .select(
            _x_as_date("day"),
            F.col("value_0").alias("amount_sum"),
            F.col("value_1").alias("quantity_mean"),
            F.col("value_2").alias("score_max"),
            F.col("color_value_0").alias("color_value"),
        )
    )


def chart_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart quarterly entry counts and amounts, faceted by channel and score bin."""
    settings = _vertical_chart_settings(
        _time_axis("happened_at", QUARTER),
        _series("row_id", "count"),
        _series("amount"),
    )
    settings["subplots"] = {
        "horizontal": {"field": "channel"},
        "vertical": {"field": "score", "bin": True, "bin_count": 5},
    }
    facets_df = _build_chart(spark, data_dir, settings).side_by_side()
    score_bin = F.col("facet_row")
    return facets_df.filter(score_bin["bin_no"].isNotNull()).select(
        F.col("facet_column").alias("channel"),
        score_bin["bin_no"].cast("int").alias("bin_no"),
        _x_as_date("quarter"),
        "facet_row.bin_start",
        "facet_row.bin_end",
        F.col("value_0").alias("row_count"),
        F.col("value_1").alias("value"),
    )


def chart_line_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily amounts by channel for a line chart tooltip."""
    settings = _vertical_chart_settings(
        _time_axis("happened_at", DAY), _series("amount", color_by={"field": "channel"})
    )
    pivot_cols = {
        "web": "web",
        "api": "api",
        "partner": "partner",
        "store": "store",
        "unnamed": "",
    }
    return (
        _build_chart(spark, data_dir, settings)
        .pivot(colors=pivot_cols)
        .select(_x_as_date("day"), *pivot_cols)
    )


def chart_grouped_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart mean quantities as grouped columns in descending order, with one color override."""
    color_by = {"field": "category", "sort": "descending"}
    settings = _vertical_chart_settings(
        {"field": "channel", "type": "nominal", "sort": "descending"},
        _series(
            "quantity", "mean", mark="grouped_column", name="units", color_by=color_by
        ),
    )
    color_overrides = {"mode": "all_fields", "hex": {"hosting": "#112233"}}
    settings["styleSettings"] = {"markSettings": {"units": {"color": color_overrides}}}
    return (
        _build_chart(spark, data_dir, settings)
        .layers[0]
        .marks.select(
            F.col("x").alias("channel"),
            "color",
            "value",
            "x_position",
            "group_offset",
            "color_hex",
        )
    )


def chart_data_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute centered per-segment and per-column labels for quarterly units stacked by channel."""
    quantity_series = _series(
        "quantity", mark="stacked_column", color_by={"field": "channel"}
    )
    labels_df = _build_chart(
        spark,
        data_dir,
        _vertical_chart_settings(_time_axis("due_date", QUARTER), quantity_series),
    ).labels()
    return labels_df.select(
        "label_mode", _x_as_date("quarter"), "color", "value", "label_position", "label"
    )


def chart_brush_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter entries by sequences of brush selections on numeric, temporal and categorical axes."""
    time_chart_settings = {
        "chartType": "swapped_main",
        "swappedChartSettings": {"yAxis": {"field": "happened_at"}},
    }
    chart_configs = {
        "number": (
            _vertical_chart_settings({"field": "score"}),
            [(KEEP, [20, 50]), (REMOVE, [[30, 40]]), (KEEP, [45])],
        ),
        "time": (
            time_chart_settings,
            [
                (KEEP, [1709294400000, 1719748800000]),
                (REMOVE, ["April 10, 2024", "2024-04-20"]),
            ],
        ),
        "text": (
            _vertical_chart_settings({"field": "category"}),
            [(REMOVE, ["support", "hosting", "marketing"])],
        ),
    }
    notebook = open_notebook(spark, data_dir, "frame_rows")

    def apply_brush_filters(name: str) -> DataFrame:
        settings, brushes = chart_configs[name]
        filters = [
            {"action": action, "range": brush_range} for action, brush_range in brushes
        ]
        chart = notebook.chart(settings, ENTRIES, {"filters": filters})
        return chart.selection.select(F.lit(name).alias("chart_id"), "row_id")

    return union_all(map(apply_brush_filters, chart_configs))


def chart_point_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter entries by single-point clicks and recompute their positions in time order."""
    clicks_by_chart = {
        "remove": [(REMOVE, 5), (REMOVE, 5), (KEEP, -1), (REMOVE, 700), (KEEP, 10**15)],
        "keep": [(REMOVE, 0), (KEEP, 123)],
    }
    sort_cols = ["happened_at", "row_id"]
    selection = PointSelection.of(
        load(spark, data_dir, "frame_rows").select(*sort_cols), sort_cols
    )
    return union_all(
        selection.after(
            [{"action": action, "row_index": index} for action, index in clicks]
        )
        .rows("position")
        .select(F.lit(name).alias("chart_id"), "row_id", "position")
        for name, clicks in clicks_by_chart.items()
    )


def chart_scatter_overload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score vs. amount points up to the browser rendering limit, with the total count."""
    entries_df = load(spark, data_dir, "frame_rows").select(
        "row_id", "score", "amount", "channel", "quantity", "due_date"
    )
    amount_series = _series(
        "amount", "none", mark="point", color_by={"field": "channel"}
    )
    chart = build_chart(
        entries_df,
        _vertical_chart_settings({"field": "score"}, amount_series),
        row_order=ROW_ORDER,
    )
    [scatter_layer] = chart.layers
    return scatter_layer.drawn().select(
        "row_id",
        "x",
        F.col("value").alias("y"),
        "color",
        "quantity",
        "due_date",
        F.lit(chart.status).alias("status"),
        F.lit(scatter_layer.count).cast("bigint").alias("total_points"),
    )


def chart_text_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse two pasted columns of mixed-format date strings and aggregate each by day for 2024."""
    unpivoted_df = load(spark, data_dir, "sheet_rows").unpivot(
        [], ["day_text", "stamp_text"], "column_name", "text"
    )
    parsed_df = unpivoted_df.select(
        "column_name", prevent_inlining(parse_date_text(F.col("text"))).alias("time")
    )
    settings = _vertical_chart_settings(
        _time_axis("time", DAY),
        *(_series("time", aggregate) for aggregate in ("count", "min", "max")),
    )
    settings["subplots"] = {"horizontal": {"field": "column_name"}}
    return (
        build_chart(parsed_df, settings, _ONLY_2024)
        .side_by_side()
        .select(
            F.col("facet_column").alias("column_name"),
            _x_as_date("day"),
            F.col("value_0").alias("row_count"),
            F.col("value_1").alias("first_time"),
            F.col("value_2").alias("last_time"),
        )
    )


def _build_chart(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    interactions: Settings = None,
) -> Chart:
    return open_notebook(spark, data_dir, "frame_rows").chart(
        settings, ENTRIES, interactions
    )


def _vertical_chart_settings(
    x_axis: dict[str, Any], *series: dict[str, Any]
) -> dict[str, Any]:
    return {
        "chartType": "main",
        "chartSettings": {"xAxis": x_axis, "yAxis": {"primary": series}},
    }


def _time_axis(field: str, unit: str) -> dict[str, Any]:
    return {"field": field, "type": "temporal", "temporalFormat": unit}


def _series(field: str, aggregate: str = "sum", **options: Any) -> dict[str, Any]:
    return {"field": field, "aggregate": aggregate, "mark": "line", **options}


def _x_as_date(name: str) -> Column:
    return F.col("x").cast("date").alias(name)


def _as_money(name: str) -> Column:
    return F.col(name).cast("decimal(22,2)").alias(name)
