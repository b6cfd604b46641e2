"""Search a notebook's data sources and browse them one level at a time."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.catalog.buckets import DIRECTORY, FILE
from gridspark.catalog.fetch import fetch_catalog
from gridspark.catalog.folders import UNLIMITED_DEPTH, walk_folder
from gridspark.catalog.search import (
    OBJECT_STORES,
    UPLOAD_SEGMENTS,
    UPLOADS,
    WAREHOUSES,
    search_nodes,
)
from gridspark.connectors import Connectors
from gridspark.errors import CellError
from gridspark.functions import paths
from gridspark.functions.columns import lookup, union_all
from gridspark.sources.files import resolve_filesystem
from gridspark.sources.object_store import ObjectStore
from gridspark.sources.warehouse import Warehouse

SOURCE_TYPES = (OBJECT_STORES, UPLOADS, WAREHOUSES)

_OBJECTS_SCHEMA = "connector_id string, object_key string, size_bytes bigint, modified_at timestamp_ntz"
_TABLES_SCHEMA = "connector_id string, table_schema string, table_name string"
_NODES_SCHEMA = """source string, connector_id string, folder string, name string, node_type string,
    path string, size_bytes bigint, modified_at timestamp_ntz"""


def list_folder_children(
    entries_df: DataFrame, folders: Sequence[str], leaf_type: str = FILE
) -> DataFrame:
    """Return the direct children of each folder, given a flat listing with paths in `key`.

    Keys with a trailing slash are folder markers, and empty segments are ignored. A child that is
    both a leaf and a directory appears twice. Descendant keys are aggregated before the shuffle.
    """
    relative_path = F.col("inside")
    folder = F.col("folder")
    prefix = F.when(folder == "", "").otherwise(F.concat(folder, F.lit("/")))
    is_leaf = ~relative_path.contains("/") & ~F.col("key").endswith("/")
    name = F.substring_index(relative_path, "/", 1)
    metadata_aggs = (
        F.max(F.when(is_leaf, F.col(c))).alias(c) for c in ("size_bytes", "modified_at")
    )
    return (
        entries_df.withColumn("inside", paths.remove_empty_segments(F.col("key")))
        .withColumn(
            "folder", F.explode(F.lit(sorted(set(map(_normalize_path, folders)))))
        )
        .filter(relative_path.startswith(prefix) & (relative_path != ""))
        .withColumn("inside", paths.remove_prefix(relative_path, prefix))
        .groupBy(
            "connector_id",
            folder,
            name.alias("name"),
            F.when(is_leaf, leaf_type).otherwise(DIRECTORY).alias("node_type"),
            F.concat(prefix, name).alias("path"),
        )
        .agg(*metadata_aggs)
    )


class CatalogBrowser:
    """Lists a notebook's object stores, files and warehouses, optionally for a single connector.

    `inventory` holds the `connector_id`, `object_key` (including the bucket), `size_bytes` and
    `modified_at` of every object. If omitted, executors list each store using its credentials.
    """

    def __init__(
        self,
        spark: SparkSession,
        connectors: Connectors,
        inventory: DataFrame | None = None,
        connector_id: str | None = None,
    ):
        self._spark = spark
        self._inventory = inventory
        self._files = None if connector_id else connectors.files
        self._stores = connectors.of_kind(ObjectStore, connector_id)
        self._warehouses = connectors.of_kind(Warehouse, connector_id)

    def roots(self) -> DataFrame:
        """Return a root node per object store and warehouse, plus the top-level uploads."""
        root_nodes = [
            (OBJECT_STORES, key, store.bucket_name)
            for key, store in self._stores.items()
        ]
        root_nodes += [
            (WAREHOUSES, key, warehouse.database or key)
            for key, warehouse in self._warehouses.items()
        ]
        rows = [
            {
                "source": source,
                "connector_id": key,
                "name": name,
                "node_type": "root",
                "path": "",
            }
            for source, key, name in root_nodes
        ]
        return self._constant(rows, _NODES_SCHEMA).union(self.children([""], UPLOADS))

    def children(self, folders: Sequence[str], source_type: str) -> DataFrame:
        """Return the direct children of `folders`. Warehouse schemas are treated as folders."""
        if source_type not in SOURCE_TYPES:
            supported_types = ", ".join(SOURCE_TYPES)
            raise CellError(
                f"Unknown source type '{source_type}'; use one of {supported_types}"
            )
        folders = list(map(_normalize_path, folders))
        if source_type == WAREHOUSES:
            key = F.concat_ws("/", "table_schema", "table_name")
            entries_df = union_all(
                [self._constant([], _OBJECTS_SCHEMA), self._tables()]
            )
        elif source_type == UPLOADS:
            key = F.col("object_key")
            entries_df = self._uploads(folders, depth=0)
        else:
            key = self._below_root(F.col("object_key"))
            entries_df = self._objects(folders, depth=0)
        leaf_type = "table" if source_type == WAREHOUSES else FILE
        nodes_df = list_folder_children(
            entries_df.withColumn("key", key), folders, leaf_type
        )
        return nodes_df.select(F.lit(source_type).alias("source"), "*")

    def search(self, text: str, source_type: str | None, max_results: int) -> DataFrame:
        """Search by name, listing only the requested sources. See `search_nodes`."""
        empty_df = self._constant([], _OBJECTS_SCHEMA)
        requested_types = SOURCE_TYPES if source_type is None else [source_type]
        objects_df = (
            self._objects([""], UNLIMITED_DEPTH)
            if OBJECT_STORES in requested_types
            else empty_df
        )
        uploads_df = (
            self._uploads([""], UPLOAD_SEGMENTS)
            if UPLOADS in requested_types
            else empty_df
        )
        tables_df = (
            self._tables()
            if WAREHOUSES in requested_types
            else self._constant([], _TABLES_SCHEMA)
        )
        uploads_df = uploads_df.select(F.col("object_key").alias("file_path"))
        return search_nodes(
            text, objects_df, uploads_df, tables_df, source_type, max_results
        )

    def _below_root(self, key: Column) -> Column:
        """Strip the store's bucket and prefix from `key` by whole segments; null if no match."""
        roots = {
            name: _normalize_path(store.root) + "/"
            for name, store in self._stores.items()
        }
        root = lookup(F.col("connector_id"), roots)
        normalized_key = F.ltrim(F.regexp_replace(key, "//+", "/"), F.lit("/"))
        return F.when(
            normalized_key.startswith(root), paths.remove_prefix(normalized_key, root)
        )

    def _objects(self, folders: Sequence[str], depth: int) -> DataFrame:
        if self._inventory is not None:
            return self._inventory.filter(
                F.col("connector_id").isin(list(self._stores))
            )
        listings = [
            self._listing(
                store.address(folder),
                store,
                f"{store.root}/{folder}",
                depth,
                connector_id,
            )
            for connector_id, store in self._stores.items()
            for folder in folders
        ]
        return union_all([self._constant([], _OBJECTS_SCHEMA), *listings])

    def _uploads(self, folders: Sequence[str], depth: int) -> DataFrame:
        if any(".." in folder.split("/") for folder in folders):
            raise CellError("A folder must lie within the notebook's files")
        listings = [
            self._listing(f"{self._files}/{folder}", None, folder, depth, None)
            for folder in (folders if self._files else ())
        ]
        return union_all([self._constant([], _OBJECTS_SCHEMA), *listings])

    def _listing(
        self,
        uri: str,
        store: ObjectStore | None,
        key_prefix: str,
        depth: int,
        connector_id: str | None,
    ) -> DataFrame:
        """List the entries at `uri` in the inventory schema, prepending `key_prefix` to each key."""
        dir_suffix = F.when(F.col("size_bytes").isNull(), "/").otherwise("")
        path = paths.remove_empty_segments(F.concat(F.lit(key_prefix), "path"))
        return walk_folder(
            self._spark, *resolve_filesystem(self._spark, uri, store), depth
        ).select(
            F.lit(connector_id).cast("string").alias("connector_id"),
            F.concat(path, dir_suffix).alias("object_key"),
            "size_bytes",
            "modified_at",
        )

    def _tables(self) -> DataFrame:
        catalogs = (
            fetch_catalog(self._spark, warehouse, key)
            for key, warehouse in self._warehouses.items()
        )
        return union_all(
            [
                self._constant([], _TABLES_SCHEMA),
                *(tables_df for tables_df, _ in catalogs),
            ]
        )

    def _constant(self, rows: Sequence[Mapping[str, str]], schema: str) -> DataFrame:
        rows_array = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
        return self._spark.range(1, numPartitions=1).select(F.inline(rows_array))


def _normalize_path(path: str) -> str:
    return "/".join(filter(None, path.split("/")))
