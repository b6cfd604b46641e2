"""Test KPI and text cells, cell pipelines, and refreshing stored cells with edge-case settings."""

import json
from datetime import date
from decimal import Decimal

import pytest
from support import assert_rows

from gridspark import CellError, FolderDatabase, Notebook
from gridspark.operators.text import collect_as_json
from gridspark.reports.cells import (
    MonthlyKpiCell,
    SaveCell,
    SqlCell,
    TableCell,
    TextCell,
    run_report,
)


@pytest.mark.parametrize(
    "settings, shown, error",
    [
        ({"valueVariable": "big", "format": "number"}, "-1,234,567.89", None),
        (
            {"valueVariable": "small", "format": "percent", "fixedDecimals": 0},
            "12%",
            None,
        ),
        ({"valueVariable": "word", "format": "number"}, "inf", None),
        ({"valueVariable": "nothing", "format": "number"}, "None", None),
        ({"valueVariable": ""}, "", None),
        ({"valueVariable": "absent"}, "", "Variable 'absent' not found"),
        (
            {"valueVariable": "word", "showComparison": True, "compareVariable": "x"},
            "inf",
            "Comparison variable 'x' not found",
        ),
        ("[]", "", "Invalid JSON configuration"),
    ],
)
def test_kpi_formats_value_and_reports_errors(notebook, settings, shown, error):
    variables = {"big": -1234567.891, "small": 0.125, "word": "inf", "nothing": None}
    assert notebook.kpi(settings, variables) == {
        "formatted_value": shown,
        "error": error,
        "comparison": None,
    }


@pytest.mark.parametrize(
    "before, expected",
    [
        (-8, (-1.625, "162.5%", "up")),
        (0, (0.0, "N/A", "none")),
        ("?", (0.0, "Error", "none")),
    ],
)
def test_kpi_computes_percent_change(notebook, before, expected):
    settings = {
        "valueVariable": "now",
        "showComparison": True,
        "compareVariable": "before",
        "compareType": "compare_percent",
    }
    assert tuple(
        notebook.kpi(settings, {"now": 5, "before": before})["comparison"].values()
    ) == (*expected, "")


def test_templates_render_dataframes_as_json(spark, notebook):
    notebook.bind("ids", spark.range(2))
    assert notebook.prompt("Be {{ tone }}.", "{{ids}}", {"tone": "brief"}) == {
        "system": "Be brief.",
        "user": '[{"id":0},{"id":1}]',
    }
    with pytest.raises(CellError, match="more than 5 rows"):
        collect_as_json(spark.range(6), max_rows=5)


def test_canvas_variables_are_json_serializable(spark, notebook):
    variables = {
        "ids": spark.range(1),
        "more": (float("nan"), date(2024, 1, 2), b"\xff", Decimal("1.50"), True),
    }
    assert notebook.canvas(variables) == {
        "ids": [{"id": 0}],
        "more": [None, "2024-01-02", "/w==", "1.50", True],
    }


def test_report_saves_only_on_scheduled_runs_and_is_idempotent(spark, tmp_path):
    save_config = {
        "database_id": "lake",
        "table_name": "news",
        "table_is_new": True,
        "write_mode": "overwrite",
    }
    cells = [
        SqlCell(
            "totals",
            ["sales"],
            "SELECT shop, month, sum(n) AS n FROM sales GROUP BY ALL",
        ),
        TableCell(
            "busy",
            "totals",
            {"filters": [{"column": "n", "operator": "gt", "value": "1"}]},
        ),
        MonthlyKpiCell("trend", "busy", ["shop"], "month", "n"),
        TextCell("line", "trend", "{{ month }} {{ direction }}"),
        SaveCell(
            "receipt",
            "line",
            {**save_config, "run_settings": ["scheduled_runs"]},
            ["line"],
        ),
    ]
    sales = [
        ("a", date(2024, month, 1), n) for month, n in enumerate([5, 4, 1, 9], start=1)
    ]
    for run_context in ("logic", "scheduled", "scheduled"):
        notebook = Notebook(
            spark, {"lake": FolderDatabase(str(tmp_path))}, run_context=run_context
        )
        notebook.bind(
            "sales", spark.createDataFrame(sales, "shop string, month date, n int")
        )
        run_report(notebook, cells)
        assert notebook.connectors.table("lake", None, "news").exists() == (
            run_context == "scheduled"
        )
    assert_rows(
        notebook.connectors.table("lake", None, "news").read(),
        [("2024-01-01 None",), ("2024-02-01 down",), ("2024-04-01 None",)],
    )


def test_missing_dependency_error_includes_its_name(notebook):
    with pytest.raises(CellError, match="'totals' is not available"):
        run_report(notebook, [TableCell("busy", "totals", {})])


@pytest.fixture
def entries(spark):
    return spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 4), (None, 8)], "name string, n int"
    )


def stored(spark, *settings):
    rows = [
        (i, conf if isinstance(conf, str) else json.dumps(conf))
        for i, conf in enumerate(settings)
    ]
    return spark.createDataFrame(rows, "cell_id long, settings string")


def test_variable_row_limit_is_configurable(spark):
    with pytest.raises(CellError, match="more than 2 rows"):
        Notebook(spark, variable_rows=2).canvas({"rows": [spark.range(3)]})
    assert (
        Notebook(spark, variable_rows=1).text("{{ n }}", {"n": spark.range(1)})
        == '[{"id":0}]'
    )
