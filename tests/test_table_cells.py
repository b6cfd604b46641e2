"""Test edge cases in filters, styles, sorting, pagination, footers and type inference."""

import itertools
import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from support import INF, NAN, assert_rows, get_executed_plan, values

from gridspark import CellError, frame_source
from gridspark.operators import inference
from gridspark.operators.table import POSITION, STYLES, TableView


def condition(column, operator, value=None, conjunction=None):
    return {
        "column": column,
        "operator": operator,
        "value": value,
        "conjunction": conjunction,
    }


@pytest.fixture
def kept(spark):
    """Apply a single filter to a list of values and return the matching indices."""

    def apply_filter(dtype, inputs, operator, value=None):
        df = spark.createDataFrame(
            list(enumerate(inputs)), f"id int, `the.value` {dtype}"
        )
        view = TableView(
            df, {"filters": [condition("the.value", operator, value)]}, ["id"]
        )
        assert not view.skipped
        return values(view.sorted())

    return apply_filter


@pytest.mark.parametrize(
    "dtype, given, operator, value, expected",
    [
        ("int", [12, 13, None], "gte", "12.5", [1]),
        ("int", [12, 13], "lte", "12.5", [0]),
        ("int", [12, 13], "eq", "12.5", []),
        ("tinyint", [127, -128], "lt", "1e9", [0, 1]),
        ("bigint", [2**53, 2**53 + 1], "eq", str(2**53 + 1), [1]),
        ("decimal(4,2)", [Decimal("-0.01"), Decimal("0.00")], "gt", "-0.005", [1]),
        ("decimal(4,2)", [Decimal("99.99")], "lt", "inf", [0]),
        ("double", [NAN, INF, -0.0, None], "gt", "0", [0, 1]),
        ("double", [-0.0, 0.0, 1.0], "eq", 0, [0, 1]),
        ("string", ["", " ", None], "empty", None, [0, 2]),
        ("binary", [b"", b"x", None], "notEmpty", None, [1]),
        ("array<int>", [[], None], "empty", None, [1]),
        ("string", ["50%", "500", None], "endsWith", "0%", [0]),
        ("string", ["(", "a"], "contains", "(", []),
        ("boolean", [True, False, None], "eq", "YES", [0]),
        ("boolean", [True, False, None], "false", None, [1]),
        (
            "string",
            ["2024-03-05", "March 06, 2024", "soon"],
            "after",
            "03/05/2024",
            [1],
        ),
        (
            "timestamp",
            [datetime(2024, 3, day, 1, tzinfo=UTC) for day in (4, 5)],
            "eq",
            "2024-03-05",
            [1],
        ),
    ],
)
def test_filter_conditions(kept, dtype, given, operator, value, expected):
    assert kept(dtype, given, operator, value) == expected


def test_conditions_combine_left_to_right_with_three_valued_logic(spark):
    rows = list(itertools.product([True, False, None], repeat=3))
    filters = [
        condition("absent", "true", conjunction="OR"),
        condition("a", "true", conjunction="or"),
        condition("b", "gt", "1"),
        condition("b", "true"),
        condition("c", "true"),
    ]
    view = TableView(
        spark.createDataFrame(rows, "a boolean, b boolean, c boolean"),
        {"filters": filters},
    )
    assert_rows(view.rows, [(a, b, c) for a, b, c in rows if (a or b) and c])
    assert [item.reason for item in view.skipped] == [
        "unknown column",
        "'gt' does not apply to boolean",
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir, configure):
    filters = [
        condition("quantity", "gte", "12.5"),
        condition("due_date", "before", "1 Mar 2024"),
    ]
    view = TableView(
        spark.read.parquet(f"{data_dir}/frame_rows.parquet"), {"filters": filters}
    )
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(view.rows.select("row_id"))
    assert "GreaterThanOrEqual(quantity,13), LessThan(due_date,2024-03-01)" in plan
    assert "ReadSchema: struct<row_id:bigint,quantity:int,due_date:date>" in plan


def test_unique_filters_apply_last_and_in_sequence(spark):
    rows = [
        (1, "x", True),
        (1, "y", False),
        (2, "y", True),
        (2, "z", True),
        (3, "y", True),
        (None, "w", True),
    ]
    filters = [
        condition("a", "unique"),
        condition("keep", "true"),
        condition("b", "unique"),
    ]
    df = spark.createDataFrame(rows, "a int, b string, keep boolean")
    assert_rows(
        TableView(df, {"filters": filters}).rows, [(1, "x", True), (3, "y", True)]
    )


@pytest.mark.parametrize(
    "sort, expected",
    [
        ({"column": "score", "direction": "DESC"}, [2, 3, 4, 0, 1]),
        ({"column": "score"}, [2, 0, 1, 4, 3]),
        ({"column": "absent", "direction": "desc"}, [0, 1, 2, 3, 4]),
    ],
)
def test_sort_puts_nulls_first(spark, sort, expected):
    df = spark.createDataFrame(
        list(enumerate([0.0, -0.0, None, NAN, INF]))[::-1], "id int, score double"
    )
    assert values(TableView(df, {"sort": sort}, ["id"]).sorted()) == expected


@pytest.mark.parametrize("row_order", [[], ["id"]])
@pytest.mark.parametrize("offset", [0, 990, 2995, 4000])
def test_pagination_order_is_consistent_across_offsets(
    spark, at_scale, offset, row_order
):
    df = (
        spark.range(3000)
        .selectExpr("id", "id % 7 AS tied", "map(1, 2) AS unsortable")
        .repartition(5)
    )
    page_df = TableView(df, {"sort": {"column": "tied"}}, row_order).page(10, offset)
    assert page_df.columns == [*df.columns, POSITION, STYLES]
    sorted_rows = list(enumerate(sorted(range(3000), key=lambda row_id: row_id % 7)))
    assert_rows(
        page_df.select(POSITION, "id"), sorted_rows[offset : offset + 10], ordered=True
    )


def footer(df, *specs):
    calculations = [
        {"id": str(i), "column": column, "calculation_type": calc_type}
        for i, (column, calc_type) in enumerate(specs)
    ]
    return (
        TableView(df, {"calculations": calculations})
        .footer()
        .values()
        .select("results.*")
    )


def test_footer_handles_numeric_edge_cases(spark):
    rows = [
        (0.0, " 2.675 "),
        (-0.0, "n/a"),
        (NAN, "1_0"),
        (NAN, None),
        (None, "nan"),
        (4.0, ""),
    ]
    df = spark.createDataFrame(rows, "x double, text string")
    calc_types = [
        "Count unique values",
        "Sum",
        "Median",
        "Mode",
        "Min",
        "Max",
        "Range",
        "Percent empty",
    ]
    footer_df = footer(
        df,
        *(("x", calc_type) for calc_type in calc_types),
        ("text", "Mean"),
        ("text", "Count unique values"),
    )
    assert_rows(footer_df, [(4, NAN, 4.0, 0.0, 0.0, 4.0, 4.0, "16.67%", 2.67, 6)])


def test_footer_handles_empty_dataframe(spark):
    calc_types = [
        "Count all",
        "Count unique values",
        "Percent not empty",
        "Sum",
        "Mean",
        "Median",
        "Date range",
    ]
    footer_df = footer(
        spark.createDataFrame([], "x string"),
        *(("x", calc_type) for calc_type in calc_types),
    )
    assert_rows(footer_df, [(0, 0, "0.00%", 0.0, None, None, None)])


def test_response_reports_page_settings_and_failures(spark, notebook):
    rows = [(n, Decimal(n), [n]) for n in range(5)]
    notebook.bind(
        "sales",
        spark.createDataFrame(rows, "id int, price decimal(5,2), tags array<int>"),
        ["id"],
    )
    settings = {
        "filters": [
            condition("id", "gt", "0"),
            {**condition("id", "gt", "lots"), "id": "f1"},
        ],
        "styles": [
            {"id": "two", "column": "id", "conditions": [condition(None, "eq", "2")]}
        ],
        "calculations": [
            {"column": "price", "calculation_type": "Sum"},
            {"column": "tags", "calculation_type": "Mean"},
            {"column": "absent", "calculation_type": "Sum"},
        ],
    }
    response = notebook.table(
        frame_source("sales"), json.dumps(settings), limit=1, offset=1
    ).response()
    assert json.loads(json.dumps(response, allow_nan=False)) == {
        "rows": [
            {
                "id": 2,
                "price": "2.00",
                "tags": [2],
                POSITION: 1,
                STYLES: [{"rule_id": "two", "color": "#FFFFFF"}],
            }
        ],
        "limit": 1,
        "offset": 1,
        "total_rows": 4,
        "cache": {"key": "", "status": "miss"},
        "applied_settings": settings,
        "set_aside": 0,
        "skipped": [
            {"id": "f1", "column": "id", "reason": "the value is not a number"}
        ],
        "calculations": {
            "price": {"type": "Sum", "value": "10.00"},
            "tags": {
                "type": "Mean",
                "value": None,
                "error": "Mean does not apply to array<int>",
            },
        },
    }


def test_page_rejects_negative_offset(spark):
    with pytest.raises(CellError, match="negative"):
        TableView(spark.range(1)).page(10, -1)


def test_semantic_type_falls_back_to_string_on_single_mismatch(spark):
    rows = [("1_000", "2024-01-31", "7", "", None, True)] * 50 + [
        (" nan ", "5 Mar 2024", "7a", None, None, None)
    ]
    df = spark.createDataFrame(
        rows, "n string, d string, code string, blank string, void int, flag boolean"
    )
    assert list(inference.semantic_schema(df).values()) == [
        "NUMBER",
        "DATE",
        "STRING",
        "STRING",
        "STRING",
        "BOOLEAN",
    ]
    assert set(inference.semantic_schema(df.limit(0)).values()) == {"STRING"}


def test_filter_type_is_inferred_from_first_five_non_null_values(spark):
    date_fifth = ["", None, "b", "c", "d", "9/99/2024 or so", "e"]
    date_sixth = ["", "a", "b", "c", "d", "2024-01-01", "e"]
    df = spark.createDataFrame(
        list(zip(range(7), date_fifth, date_sixth))[::-1],
        "id int, fifth string, sixth string",
    )
    assert_rows(
        inference.filter_types(df, ["id"]),
        [("id", "number"), ("fifth", "date"), ("sixth", "string")],
    )


def test_table_view_reports_filter_type_per_column(spark):
    df = spark.createDataFrame(
        [("2024-01-01", True, [1])], "day string, on boolean, l array<int>"
    )
    assert TableView(df).filter_types() == {
        "day": "date",
        "on": "boolean",
        "l": "string",
    }


def test_default_measure_avoids_ids():
    assert (
        inference.default_measure({"userID": "NUMBER", "at": "DATE", "name": "STRING"})
        == "name"
    )
    assert (
        inference.default_measure({"flag": "BOOLEAN", "uuid": "STRING", "id": "NUMBER"})
        == "id"
    )
    assert inference.default_measure({"flag": "BOOLEAN"}) is None
