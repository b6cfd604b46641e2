"""Tests for chart data built from small, edge-case DataFrames."""

import json
import random
from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from support import INF, NAN, assert_rows, values

from gridspark import CellError, frame_source
from gridspark.charts.bins import Bins
from gridspark.charts.build import build_chart
from gridspark.charts.interactions import apply_interactions
from gridspark.charts.measures import AGGREGATES, QUANTILES, build_measure


def make_vertical_chart_settings(x_axis, *series):
    return {
        "chartType": "main",
        "chartSettings": {"xAxis": x_axis, "yAxis": {"primary": list(series)}},
    }


@pytest.fixture
def sales(spark):
    rows = [
        ("a", "red", 3.0),
        ("a", "blue", -2.0),
        ("a", None, 1.0),
        ("a", "", NAN),
        ("a", "green", -4.0),
    ]
    return spark.createDataFrame(
        [*rows, ("b", "red", None), (None, "red", 9.0)],
        "shop string, hue string, gain double",
    )


@pytest.mark.parametrize(
    "settings",
    [
        {},
        make_vertical_chart_settings({}),
        {"chartType": "swapped_main", "swappedChartSettings": None},
        {"chartType": "histogram", "histogramSettings": {}},
        {"chartType": "pie", "pieSettings": {"color_by": {"field": "hue"}}},
    ],
)
def test_chart_missing_required_fields_is_empty(sales, settings):
    assert build_chart(sales, settings).status == "EMPTY"


@pytest.mark.parametrize(
    "settings, message",
    [
        ({"chartType": "radar"}, "chartType"),
        (make_vertical_chart_settings({"field": "absent"}), "no column 'absent'"),
        (
            make_vertical_chart_settings({"field": "gain", "temporalFormat": "decade"}),
            "temporalFormat",
        ),
        (
            make_vertical_chart_settings(
                {"field": "gain"}, {"field": "gain", "aggregate": "magic"}
            ),
            "aggregate",
        ),
        ("{", "Invalid JSON"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(sales, settings, message):
    with pytest.raises(CellError, match=message):
        build_chart(sales, settings).response()


def test_stacks_diverge_from_zero(sales):
    series = {"field": "gain", "mark": "stacked_area", "color_by": {"field": "hue"}}
    [layer] = build_chart(
        sales, make_vertical_chart_settings({"field": "shop"}, series)
    ).layers
    assert_rows(
        layer.marks.select("x", "color", "stack_start", "stack_end", "palette_index"),
        [
            ("a", "Unnamed", 0.0, 1.0, 0),
            ("a", "blue", 0.0, -2.0, 1),
            ("a", "green", -2.0, -6.0, 2),
            ("a", "red", 1.0, 4.0, 3),
            ("b", "red", 0.0, 0.0, 3),
        ],
    )


def test_full_stacks_normalize_absolute_values(sales):
    series = {
        "field": "gain",
        "mark": "full_stacked_column",
        "color_by": {"field": "hue", "sort": "descending"},
    }
    [layer] = build_chart(
        sales, make_vertical_chart_settings({"field": "shop"}, series)
    ).layers
    expected = [
        ("a", "red", 0.3),
        ("a", "green", 0.7),
        ("a", "blue", 0.9),
        ("a", "Unnamed", 1.0),
        ("b", "red", None),
    ]
    assert_rows(layer.drawn().select("x", "color", "stack_end"), expected, ordered=True)


def test_response_has_status_schema_and_default_measure(spark, notebook):
    rows = [(1, "3 Mar 2024", "1_0"), (2, "2024-03-04", "2.5")]
    notebook.bind(
        "pasted", spark.createDataFrame(rows, "id int, day string, cost string"), ["id"]
    )
    response = notebook.chart(
        json.dumps(make_vertical_chart_settings({"field": "day"})),
        frame_source("pasted"),
    ).response()
    assert response["status"] == "SUCCESS"
    assert response["schema"] == {"id": "NUMBER", "day": "DATE", "cost": "NUMBER"}
    assert [(mark["x_label"], mark["value"]) for mark in response["layers"][0]] == [
        ("Mar 03, 2024", 10),
        ("Mar 04, 2024", 2.5),
    ]


def test_overloaded_chart_retains_all_marks_and_truncates_rendering(spark, monkeypatch):
    monkeypatch.setattr("gridspark.charts.base.MAX_CELLS", 20)
    chart = build_chart(
        spark.range(30),
        make_vertical_chart_settings({"field": "id"}, {"field": "id", "mark": "line"}),
    )
    [layer] = chart.layers
    assert (chart.status, layer.count, layer.marks.count()) == ("OVERLOADED", 30, 30)
    # Of a mark's four columns, only the data columns (x and value) count toward the cell limit.
    assert values(layer.drawn(), "x") == list(range(10))


def test_supports_temporal_measures_and_complex_type_facets(spark):
    dates_df = spark.range(3).selectExpr(
        "date_from_unix_date(id) AS day", "map('k', 1) AS about"
    )
    series = ({"field": "day", "aggregate": agg} for agg in ("max", "mean"))
    settings = make_vertical_chart_settings({"field": "about"}, *series) | {
        "subplots": {"vertical": {"field": "about"}}
    }
    expected = [('{"k":1}', '{"k":1}', datetime(1970, 1, 3), 86_400_000.0)]
    assert_rows(build_chart(dates_df, settings).side_by_side(), expected)


@pytest.mark.parametrize("dtype", ["double", "float", "int", "decimal(12,2)"])
def test_compact_measures_match_standard_measures_exactly(spark, dtype):
    rng = random.Random(5)
    rows = [(rng.randrange(40), round(rng.gauss(3, 4), 1)) for _ in range(600)]
    rows += [(40, None), (41, 2.5), (42, -(2.0**31))]
    df = spark.createDataFrame(rows, "shop int, gain double")
    non_quantile_aggs = [agg for agg in AGGREGATES if agg not in QUANTILES]
    measure_structs = (
        F.struct(*(build_measure(agg, "gain", is_compact) for agg in non_quantile_aggs))
        for is_compact in (False, True)
    )
    result_df = (
        df.withColumn("gain", F.col("gain").cast(dtype))
        .groupBy("shop")
        .agg(*measure_structs)
    )
    for _, standard, compact in result_df.collect():
        assert list(map(repr, compact)) == list(map(repr, standard))


def test_distinct_count_does_not_affect_other_series_on_edge_cases(spark):
    gains_by_shop = {
        "nulls": [None, None],
        "invalid": [None, NAN, NAN],
        "single": [2.5, None, NAN],
        "equal": [0.1] * 3,
        "zeros": [0.0, -0.0, 3.0, 3.0],
        "infinite": [INF, 1.0, -2.0],
        "both infinities": [INF, -INF, 0.0],
        None: [1.0],
    }
    rows = [(shop, gain) for shop, gains in gains_by_shop.items() for gain in gains]
    df = spark.createDataFrame(rows, "shop string, gain double")

    def aggregate_by_shop(source_df, aggregates):
        series = ({"field": "gain", "aggregate": agg} for agg in aggregates)
        chart = build_chart(
            source_df,
            make_vertical_chart_settings({"field": "shop", "type": "nominal"}, *series),
        )
        return chart.side_by_side().toDF("shop", *aggregates)

    baseline_df = aggregate_by_shop(
        df, [agg for agg in AGGREGATES if agg != "distinct"]
    )
    result_df = aggregate_by_shop(df, AGGREGATES).drop("distinct")
    assert result_df.dtypes == baseline_df.dtypes
    assert_rows(result_df, baseline_df.collect())
    assert aggregate_by_shop(df.limit(0), AGGREGATES).collect() == []


def test_pivot_infers_columns(sales):
    chart = build_chart(
        sales,
        make_vertical_chart_settings(
            {"field": "shop"}, {"field": "gain", "color_by": {"field": "hue"}}
        ),
    )
    assert chart.pivot().columns == ["x", "Unnamed", "blue", "green", "red"]
    assert_rows(
        chart.pivot(), [("a", 1.0, -2.0, -4.0, 3.0), ("b", None, None, None, 0.0)]
    )


def test_total_label_for_mean_averages_all_rows(sales):
    series = {"field": "gain", "aggregate": "mean", "color_by": {"field": "hue"}}
    labels_df = build_chart(
        sales, make_vertical_chart_settings({"field": "shop"}, series)
    ).labels()
    assert_rows(
        labels_df.filter("label_mode = 'total'").select("x", "label"),
        [("a", "-0.5"), ("b", None)],
    )


def test_series_use_successive_palette_colors_unless_overridden(sales):
    settings = make_vertical_chart_settings(
        {"field": "gain"}, *({"field": "gain", "mark": "line"} for _ in range(3))
    )
    settings["styleSettings"] = {
        "markSettings": {"line layer 3": {"color": {"hex": {"default": "#000000"}}}}
    }
    colors = [
        layer.marks.first().color_hex for layer in build_chart(sales, settings).layers
    ]
    assert colors == ["#713E5A", "#D57A66", "#000000"]


@pytest.mark.parametrize(
    "low, high, most, step, first, count",
    [
        (-23.7, 120.0, 10, 20, -2, 8),
        (0.0, 100.0, 10, 10, 0, 10),
        (0.1, 0.7, 10, Fraction(1, 10), 1, 6),
        (-23.7, 120.0, 5, 50, -1, 4),
        (5.0, 5.0, 10, Fraction(1, 2), 10, 1),
        (0.0, 0.0, 10, Fraction(1, 10), 0, 1),
    ],
)
def test_bin_widths(low, high, most, step, first, count):
    assert Bins.at_most(low, high, most) == Bins(step, first, count)


@pytest.mark.parametrize("format_name", ["percent", "percentage"])
def test_bins_are_left_closed_and_last_bin_includes_upper_edge(spark, format_name):
    df = spark.createDataFrame(
        [(x,) for x in (0.1, 0.3, 0.6, 0.7, NAN, INF, None)], "x double"
    )
    chart = build_chart(
        df,
        {
            "chartType": "histogram",
            "histogramSettings": {"field": "x", "format": format_name},
        },
    )
    expected = [("[0.1, 0.2)", 0.25), ("[0.3, 0.4)", 0.25), ("[0.6, 0.7)", 0.5)]
    assert_rows(
        chart.layers[0].drawn().select("bin_label", "share"), expected, ordered=True
    )


def test_histogram_without_values_has_no_bins(sales):
    chart = build_chart(
        sales.limit(0),
        {"chartType": "histogram", "histogramSettings": {"field": "gain"}},
    )
    assert chart.bins().isEmpty()


def test_pie_with_zero_total_has_null_angles(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", -1), ("b", None)], "name string, size int"
    )
    pie_settings = {"color_by": {"field": "name"}, "size_by": {"field": "size"}}
    [layer] = build_chart(df, {"chartType": "pie", "pieSettings": pie_settings}).layers
    assert_rows(
        layer.marks.select("slice", "count_share", "end_angle"),
        [("a", 1 / 3, None), ("b", 2 / 3, None)],
    )


@pytest.mark.parametrize("seed", range(3))
def test_click_and_brush_filters_match_list_based_reference(spark, at_scale, seed):
    rng, expected, filters = random.Random(seed), list(range(40)), []
    for step in range(14):
        index, action = rng.randrange(-2, 36), (
            "keep" if step == 11 and seed else "remove"
        )
        if step == 6:
            filters.append({"action": "remove", "range": [index, index + 4]})
            expected = [value for value in expected if not index <= value <= index + 4]
            continue
        filters.append({"action": action, "row_index": index})
        if 0 <= index < len(expected):
            expected = (
                [expected[index]]
                if action == "keep"
                else expected[:index] + expected[index + 1 :]
            )
    result_df = apply_interactions(
        spark.range(40).repartition(3), "id", {"filters": filters}, ["id"]
    )
    assert sorted(values(result_df)) == expected
    assert (
        values(apply_interactions(spark.range(40), "id", {"filters": filters}))
        == expected
    )


def test_invalid_brushes_are_ignored(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 1, 1),), (None,)], "at timestamp_ntz"
    ).withColumn("n", F.lit(1))
    brushes = [
        {"action": "keep", "range": bounds}
        for bounds in ([], [1], ["soon", "later"], [None, 2], 7)
    ]
    brushes.append({"action": "zoom", "range": [5, 6]})
    assert [
        apply_interactions(df, axis, {"filters": brushes}).count()
        for axis in ("at", "n")
    ] == [2, 2]
