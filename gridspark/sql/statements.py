"""Execute the statements in a SQL cell."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gridspark.errors import CellError
from gridspark.sources.files import read_file
from gridspark.sql.fragments import Fragments
from gridspark.sql.queries import select
from gridspark.sql.scope import DUCKDB, SPARK, FileOpener, Scope
from gridspark.sql.session_tables import SessionTables
from gridspark.sql.spelling import respell


def run_sql(
    spark: SparkSession,
    sql: str,
    frames: Mapping[str, DataFrame] | None = None,
    dialect: str = DUCKDB,
    open_file: FileOpener | None = None,
    tables: SessionTables | None = None,
) -> DataFrame:
    """Execute `sql` and return the result of its last statement.

    Queries can reference `frames` and files as tables.

    `dialect` selects the expression syntax. Both dialects support QUALIFY, ASOF JOIN, PIVOT and
    UNPIVOT statements, `* EXCLUDE`, `* REPLACE` and COLUMNS, DISTINCT ON, UNION BY NAME, USING
    SAMPLE, DESCRIBE and SUMMARIZE, FROM-first queries, and `running_window`. CREATE, INSERT,
    UPDATE, DELETE, ALTER and DROP operate on `tables`, which shadow DataFrames of the same name.
    """
    if dialect not in (DUCKDB, SPARK):
        raise CellError(f"Unknown dialect '{dialect}'; use {DUCKDB} or {SPARK}")
    open_file = open_file or (lambda *args: read_file(spark, *args).rows)
    tables = SessionTables() if tables is None else tables
    scope = Scope(
        spark, dialect, Fragments(), ChainMap({}, tables, frames or {}), open_file
    )
    result = None
    folded_sql = scope.parts.fold(respell(sql) if dialect == DUCKDB else sql)
    for statement in filter(str.strip, folded_sql.split(";")):
        if (result := tables.run(statement, scope)) is None:
            result = select(statement, scope)
    if result is None:
        raise CellError("The cell has no SQL")
    return result
