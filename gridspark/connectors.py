"""Connectors that a notebook's datasources and sinks reference by ID."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gridspark.errors import CellError
from gridspark.sinks.tables import FolderDatabase, Table
from gridspark.sinks.warehouse import WarehouseTable
from gridspark.sources.datasource import FILE, Datasource
from gridspark.sources.files import FileOptions, FileTable, read_file
from gridspark.sources.object_store import ObjectStore
from gridspark.sources.warehouse import Warehouse

Connector = Warehouse | FolderDatabase | ObjectStore


class Connectors:
    """Databases and object stores by connector ID, plus the base directory for relative paths."""

    def __init__(
        self, spark: SparkSession, connectors: Mapping[str, Connector], files: str
    ):
        self._spark = spark
        self._by_id = dict(connectors)
        self.files = files

    def of_kind[C: Connector](
        self, connector_type: type[C], connector_id: str | None = None
    ) -> dict[str, C]:
        """Return connectors of the given type by ID, optionally filtered to `connector_id`."""
        return {
            key: connector
            for key, connector in self._by_id.items()
            if isinstance(connector, connector_type) and connector_id in (None, key)
        }

    def warehouse(self, source: Datasource) -> Warehouse:
        return self._find(source.database_id, Warehouse)

    def table(
        self, connector_id: str | None, schema_name: str | None, table_name: str
    ) -> Table:
        """Return a handle to a database table, which may not exist yet."""
        database = self._find(connector_id, Warehouse, FolderDatabase)
        if isinstance(database, Warehouse):
            return WarehouseTable(self._spark, database, schema_name, table_name)
        return database.table(self._spark, schema_name, table_name)

    def is_parquet(self, source: Datasource) -> bool:
        """Return whether the source is Parquet, which Spark scans as fast as a cached copy."""
        if source.kind == FILE:
            return (source.file_path or "").lower().endswith(".parquet")
        return isinstance(self._by_id.get(source.database_id), FolderDatabase)

    def read_table(self, source: Datasource) -> DataFrame:
        """Read all rows of a database table."""
        schema_name = source.get("database_table_info", "schema_name")
        table_name = source.need("database_table_info", "table_name")
        if self.is_parquet(source):
            return self.table(source.database_id, schema_name, table_name).read()
        warehouse = self.warehouse(source)
        database = (
            source.get("database_table_info", "catalog_name")
            or warehouse.database
            or source.get("database_info", "database_name")
        )
        full_name = warehouse.full_name(schema_name, table_name, database=database)
        return warehouse.read_table(self._spark, full_name, for_cell=True)

    def open_file(
        self,
        source: Datasource,
        path: str | None = None,
        options: FileOptions = FileOptions(),
    ) -> FileTable:
        """Open a file in the datasource's store.

        `path` defaults to the datasource's own file, which can also be referenced by its basename.
        """
        source_path = source.file_path
        if (
            path is None
            or source_path
            and path in (source_path, posixpath.basename(source_path))
        ):
            path = source_path or source.need("file_info", "file_id")
            options = replace(
                options, sheet=options.sheet or source.get("file_info", "layer_name")
            )
        store = None
        if source.get("file_info", "connector_info", "connector_type") == "s3bucket":
            store_id = source.get("file_info", "connector_info", "connector_id")
            store = self._find(store_id, ObjectStore)
            path = store.address(path)
        elif "://" not in path:
            path = posixpath.join(self.files, path)
        return read_file(self._spark, path, options, store)

    def _find(self, connector_id: str | None, *connector_types: type) -> Connector:
        connector = self._by_id.get(connector_id)
        if not isinstance(connector, connector_types):
            expected = " or ".join(
                connector_type.__name__ for connector_type in connector_types
            )
            raise CellError(
                f"There is no {expected} with the connector id '{connector_id}'"
            )
        return connector
