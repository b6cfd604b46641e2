"""Entry points for all notebook cell types."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import cache, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gridspark.catalog.browse import CatalogBrowser
from gridspark.charts.base import Chart
from gridspark.charts.build import build_chart, describe_source
from gridspark.connectors import Connector, Connectors
from gridspark.errors import CellError, redacted_errors
from gridspark.functions.templates import PLACEHOLDER_PATTERN, render
from gridspark.operators.inference import semantic_schema
from gridspark.operators.kpi import evaluate_cell
from gridspark.operators.table import TableView
from gridspark.operators.text import (
    MAX_VARIABLE_ROWS,
    collect_as_json,
    to_json_compatible,
)
from gridspark.results import TableResult
from gridspark.settings import Settings, parse_settings
from gridspark.sinks.export import CSV, Export, export
from gridspark.sinks.save import SaveResult, save
from gridspark.sinks.schedule import is_save_allowed
from gridspark.sources.cache import CacheInfo, ResultCache, cache_key
from gridspark.sources.datasource import (
    DATABASE,
    DATABASE_TABLE,
    FILE,
    FRAME,
    Datasource,
)
from gridspark.sources.statement_text import is_query
from gridspark.sql.session_tables import SessionTables
from gridspark.sql.statements import DUCKDB, run_sql
from gridspark.storage import checkpoint, get_shared_folder


class Notebook:
    """Holds the DataFrames and connectors shared by a report's cells.

    Datasources and settings are JSON strings or mappings that reference `connectors` by ID.
    Relative file paths are resolved against `files`. `run_context` identifies the run's trigger:
    `logic` (the editor), `scheduled` or `webhook`. `inventory` lists the object stores' contents;
    see `CatalogBrowser`. DataFrames used as text or canvas variables must fit in driver memory,
    so those with more than `variable_rows` rows are rejected, never truncated.

    Failures are raised as `CellError`, with secrets redacted from the message.
    """

    def __init__(
        self,
        spark: SparkSession,
        connectors: Mapping[str, Connector] | None = None,
        files: str = "",
        cache: ResultCache | None = None,
        run_context: str = "logic",
        inventory: DataFrame | None = None,
        variable_rows: int = MAX_VARIABLE_ROWS,
    ):
        self.spark = spark
        self.connectors = Connectors(spark, connectors or {}, files)
        self.cache = cache
        self.run_context = run_context
        self.inventory = inventory
        self.variable_rows = variable_rows
        self._tables = SessionTables()
        self._frames: dict[str, DataFrame] = {}
        self._schemas: dict[DataFrame, Callable[[], dict[str, str]]] = {}
        self._row_orders: dict[str, Sequence[str]] = {}

    def bind(self, name: str, df: DataFrame, row_order: Sequence[str] = ()) -> None:
        """Register a DataFrame for use in cells. The `row_order` columns sort and identify rows."""
        self._schemas.pop(self._frames.get(name), None)
        self._schemas[df] = cache(partial(semantic_schema, df))
        self._frames[name] = df
        self._row_orders[name] = row_order

    def require(self, *names: str) -> None:
        """Raise `CellError` unless each name is a bound DataFrame or a SQL cell's table or view."""
        for name in names:
            if name not in self._frames and name.lower() not in list(self._tables):
                raise CellError(
                    f"'{name}' is not available; run the cell that defines it first"
                )

    def __getitem__(self, name: str) -> DataFrame:
        self.require(name)
        return (
            self._frames[name] if name in self._frames else self._tables[name.lower()]
        )

    @redacted_errors()
    def sql(
        self,
        query: str,
        datasource: Settings,
        variables: Mapping[str, Any] | None = None,
        settings: Settings = None,
        limit: int = 10,
        offset: int = 0,
        *,
        name: str | None = None,
        materialise: bool = False,
        use_cache: bool = True,
        dialect: str = DUCKDB,
        split_on: str | None = None,
    ) -> TableResult:
        """Substitute `variables`, run the SQL, and apply table `settings` to the result.

        Warehouses execute the SQL directly; see `Warehouse.run`. Otherwise Spark runs it against
        bound DataFrames, tables from earlier SQL cells, and files; see `run_sql`. The full result
        is bound to `name` for later cells. It is lazy, so every use reruns the query unless it is
        cached or checkpointed with `materialise`. Statements with side effects are never cached.
        """
        source = Datasource.parse(datasource)
        sql_text = self.text(query, variables)
        is_warehouse = source.kind in (DATABASE, DATABASE_TABLE)
        quarantined_dfs = []
        if is_warehouse:
            compute = partial(
                self.connectors.warehouse(source).run, self.spark, sql_text, split_on
            )
            use_cache = use_cache and is_query(sql_text)
        else:
            open_file = partial(self._open_file, source, quarantined_dfs)
            compute = partial(
                run_sql,
                self.spark,
                sql_text,
                self._frames,
                dialect,
                open_file,
                self._tables,
            )
            use_cache = use_cache and not self._tables.concerns(sql_text)
        df, cache_info = self._cached(source, sql_text, compute, use_cache)
        view = TableView(checkpoint(df) if materialise else df, settings)
        result = TableResult(
            view, limit, offset, cache_info, is_warehouse, quarantined_dfs
        )
        if name:
            self.bind(name, result.frame)
        return result

    @redacted_errors()
    def table(
        self,
        datasource: Settings,
        settings: Settings = None,
        limit: int = 10,
        offset: int = 0,
        *,
        use_cache: bool = True,
    ) -> TableResult:
        """Read a DataFrame, file or table and apply filters, styles, sorting and calculations."""
        source = Datasource.parse(datasource)
        df, cache_info = self._read(source, use_cache, quarantined_dfs := [])
        view = TableView(df, settings, self._row_order(source))
        return TableResult(
            view,
            limit,
            offset,
            cache_info,
            source.kind == DATABASE_TABLE,
            quarantined_dfs,
        )

    @redacted_errors()
    def chart(
        self,
        settings: Settings,
        datasource: Settings,
        interactions: Settings = None,
        *,
        use_cache: bool = True,
    ) -> Chart:
        """Build a chart's data, along with its status and the semantic schema of its source."""
        source = Datasource.parse(datasource)
        df, _ = self._read(source, use_cache, [])
        chart = build_chart(df, settings, interactions, self._row_order(source))
        chart.find_schema = self._schemas.get(df, chart.find_schema)
        return chart

    @redacted_errors()
    def chart_schema(self, datasource: Settings) -> DataFrame:
        """Return each column's semantic type and scale, and which column is plotted by default."""
        df, _ = self._read(Datasource.parse(datasource), use_cache=False, set_aside=[])
        return describe_source(df)

    @redacted_errors()
    def browse(
        self,
        path: str | Sequence[str] = "",
        source_type: str | None = None,
        connector_id: str | None = None,
    ) -> DataFrame:
        """List the direct children of one or more folders, for one connector or all of them.

        `source_type` is `s3bucket`, `runtime` (the notebook's files) or `database`. If both it and
        `path` are omitted, all roots are listed. Unknown connectors and folders have no entries.
        """
        browser = CatalogBrowser(
            self.spark, self.connectors, self.inventory, connector_id
        )
        if source_type is None and not path:
            return browser.roots()
        return browser.children([path] if isinstance(path, str) else path, source_type)

    @redacted_errors()
    def search(
        self,
        text: str,
        source_type: str | None = None,
        connector_id: str | None = None,
        max_results: int = 50,
    ) -> DataFrame:
        """Find objects, files and tables whose name contains `text`; see `search_nodes`."""
        browser = CatalogBrowser(
            self.spark, self.connectors, self.inventory, connector_id
        )
        return browser.search(text, source_type, max_results)

    @redacted_errors()
    def kpi(self, settings: Settings, variables: Mapping[str, Any]) -> dict[str, Any]:
        """Evaluate a single-value cell, returning `formatted_value`, `comparison` and `error`."""
        return evaluate_cell(self.spark, settings, variables)

    @redacted_errors()
    def text(self, template: str, variables: Mapping[str, Any] | None = None) -> str:
        """Render `{{ name }}` placeholders from `variables` and bound DataFrames (as JSON)."""
        context = {**self._frames, **(variables or {})}
        referenced = {
            name: context[name]
            for name in re.findall(PLACEHOLDER_PATTERN, template)
            if name in context
        }
        serialized_dfs = {
            name: collect_as_json(value, self.variable_rows)
            for name, value in referenced.items()
            if isinstance(value, DataFrame)
        }
        return render(template, referenced | serialized_dfs)

    def prompt(
        self, system: str, user: str, variables: Mapping[str, Any] | None = None
    ) -> dict[str, str]:
        """Render the system and user messages of a prompt cell."""
        return {
            "system": self.text(system, variables),
            "user": self.text(user, variables),
        }

    @redacted_errors()
    def canvas(self, variables: Mapping[str, Any]) -> dict[str, Any]:
        """Convert a canvas cell's variables to JSON values; DataFrames become lists of rows."""
        return to_json_compatible(variables, self.variable_rows)

    @redacted_errors()
    def export(
        self,
        datasource: Settings,
        settings: Settings = None,
        title: str | None = None,
        extension: str = CSV,
        folder: str | None = None,
    ) -> Export:
        """Write all filtered rows in order as `csv` or `xlsx`, by default to the shared folder."""
        folder = folder or f"{get_shared_folder(self.spark)}/exports"
        return export(self.table(datasource, settings).frame, folder, title, extension)

    @redacted_errors()
    def save(
        self,
        df: DataFrame,
        settings: Settings,
        *,
        strict: bool = False,
        token: str | None = None,
        now: datetime | None = None,
    ) -> SaveResult | None:
        """Save a DataFrame, or return None if `run_settings` does not list this run's context.

        The other settings are `database_id`, `schema_name`, `table_name`, `write_mode`,
        `table_is_new` and `allow_empty`. See `sinks.save.save` for `allow_empty` and the keyword
        arguments.
        """
        config = parse_settings(settings, "save settings")
        if not is_save_allowed(self.run_context, config.get("run_settings")):
            return None
        if not config.get("table_name"):
            raise CellError("The save settings name no table")
        target = map(config.get, ("database_id", "schema_name", "table_name"))
        table = self.connectors.table(*target)
        mode = config.get("write_mode")
        create = bool(config.get("table_is_new"))
        allow_empty = bool(config.get("allow_empty"))
        options = {"create": create, "allow_empty": allow_empty, "strict": strict}
        return save(df, table, mode, token=token, now=now, **options)

    def _row_order(self, source: Datasource) -> Sequence[str]:
        if source.kind != FRAME:
            return ()
        return self._row_orders.get(source.need("dataframe_info", "df_name"), ())

    def _read(
        self, source: Datasource, use_cache: bool, set_aside: list[DataFrame]
    ) -> tuple[DataFrame, CacheInfo]:
        """Read all rows of a datasource. Only sources that are slow to scan are cached."""
        if source.kind == FRAME:
            return self[source.need("dataframe_info", "df_name")], CacheInfo()
        if source.kind == FILE:
            read = partial(self._open_file, source, set_aside)
        else:
            read = partial(self.connectors.read_table, source)
        return self._cached(
            source, "", read, use_cache and not self.connectors.is_parquet(source)
        )

    def _open_file(
        self, source: Datasource, set_aside: list[DataFrame], *file_args: Any
    ) -> DataFrame:
        """Read a file via `Connectors.open_file`, adding unreadable data to `set_aside`."""
        read_result = self.connectors.open_file(source, *file_args)
        if read_result.set_aside is not None:
            set_aside.append(read_result.set_aside)
        return read_result.rows

    def _cached(
        self,
        source: Datasource,
        query: str,
        compute: Callable[[], DataFrame],
        use_cache: bool,
    ) -> tuple[DataFrame, CacheInfo]:
        """Return a cached result or compute it.

        DataFrame sources are never cached, because their name does not identify their contents.
        """
        if self.cache is None or source.kind == FRAME:
            return compute(), CacheInfo()
        key = cache_key(query, source.text)
        return (
            self.cache.get_or_compute(key, compute)
            if use_cache
            else (compute(), CacheInfo(key))
        )
