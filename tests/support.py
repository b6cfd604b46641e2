"""Test helpers for comparing Spark results against DuckDB and pure Python references."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from decimal import Decimal
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

NAN, INF = float("nan"), float("inf")


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def read_table_rows(data_dir: str, table: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def values(df: DataFrame, column_name: str | None = None) -> list[Any]:
    """Collect a column's values in row order, defaulting to the first column."""
    return [row[column_name or 0] for row in df.collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_rows(df: DataFrame) -> int:
    """Return the total number of shuffle records written when `df` was executed."""
    return _sum_shuffle_metric(df, "shuffleRecordsWritten")


def shuffled_bytes(df: DataFrame) -> int:
    """Return the total uncompressed shuffle size in bytes from executing `df`."""
    return _sum_shuffle_metric(df, "dataSize")


def _sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    def sum_subtree(node: Any) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        children = node.children()
        total = sum(sum_subtree(children.apply(i)) for i in range(children.size()))
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
        return total

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = database(data_dir).sql(sql)
    assert df.columns == expected.columns, (df.columns, expected.columns)
    assert_rows(df, expected.fetchall())


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    """Assert rows match, ignoring order unless `ordered`. Floats use a 1e-9 relative tolerance."""
    actual_rows = list(
        map(
            _normalize_value,
            actual.collect() if isinstance(actual, DataFrame) else actual,
        )
    )
    expected_rows = list(map(_normalize_value, expected))
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    """Build a sort key with exact values first so floating-point error cannot reorder rows."""
    exact_values = [
        str(value) for value in row if not isinstance(value, (float, Decimal))
    ]
    return (
        exact_values,
        [
            f"{float(value) + 0.0:.6g}"
            for value in row
            if isinstance(value, (float, Decimal))
        ],
    )


def _values_match(one: Any, other: Any) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
