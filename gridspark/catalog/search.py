"""Search objects, uploaded files and warehouse tables by name."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.catalog.buckets import DIRECTORY, FILE
from gridspark.errors import CellError
from gridspark.functions import paths
from gridspark.functions.columns import union_all
from gridspark.operators.table import TOP_K_ROWS
from gridspark.operators.windows import running_count, with_running_columns

OBJECT_STORES = "s3bucket"
UPLOADS = "runtime"
WAREHOUSES = "database"
WILDCARD = "*"

# Maximum search depth, in path segments, for uploaded files and their folders.
UPLOAD_SEGMENTS = 4


def name_matches(text: str) -> Column:
    """Check whether a node's `name` contains `text`, ignoring ASCII case. A lone `*` matches all.

    The predicate also works on the output of `list_folder`, `build_bucket_tree` and
    `build_catalog_tree`.
    """
    if not text or not text.strip():
        raise CellError("The search text is blank")
    if text.strip() == WILDCARD:
        return F.lit(True)
    return F.col("name").rlike(f"(?i){re.escape(text)}")


def search_nodes(
    text: str,
    objects: DataFrame,
    uploads: DataFrame,
    tables: DataFrame,
    source_type: str | None = None,
    max_results: int = 50,
) -> DataFrame:
    """Search the raw object, upload and table listings by entry name. See `name_matches`.

    `source_type` restricts the search to one source. Each object store is limited to its first
    `max_results` matches, ordered by path.
    """
    is_match = name_matches(text)

    def filter_matches(nodes_df: DataFrame) -> DataFrame:
        return nodes_df.filter(is_match).distinct()

    searches = {
        OBJECT_STORES: lambda: _limit_per_store(
            filter_matches(_objects(objects)), max_results
        ),
        UPLOADS: lambda: filter_matches(_uploads(uploads)),
        WAREHOUSES: lambda: filter_matches(_tables(tables)),
    }
    if source_type not in (None, *searches):
        raise CellError(
            f"Unknown source type '{source_type}'; use one of {', '.join(searches)}"
        )
    return union_all(
        search().select(
            F.lit(source).alias("source"), "connector_id", "node_type", "name", "path"
        )
        for source, search in searches.items()
        if source_type in (None, source)
    )


def _select_node_columns(
    df: DataFrame, node_type: Column, name: Column, path: Column
) -> DataFrame:
    return df.select(
        "connector_id",
        node_type.alias("node_type"),
        name.alias("name"),
        path.alias("path"),
    )


def _objects(objects: DataFrame) -> DataFrame:
    key = F.col("object_key")
    return _select_node_columns(
        objects.filter(~key.endswith("/")), F.lit(FILE), paths.last_segment(key), key
    )


def _uploads(uploads: DataFrame) -> DataFrame:
    file_path = F.col("file_path")
    num_segments = F.col("segments")
    max_segments = F.least(paths.segment_count(file_path), F.lit(UPLOAD_SEGMENTS))
    prefixes_df = uploads.select(
        F.lit(None).cast("string").alias("connector_id"),
        file_path,
        F.explode(F.sequence(F.lit(1), max_segments)).alias("segments"),
    )
    path = paths.leading_segments(file_path, num_segments)
    node_type = F.when(path == file_path, FILE).otherwise(DIRECTORY)
    return _select_node_columns(
        prefixes_df, node_type, paths.last_segment(path), F.concat(F.lit("/"), path)
    )


def _tables(tables: DataFrame) -> DataFrame:
    path = F.concat_ws("/", "table_schema", "table_name")
    return _select_node_columns(tables, F.lit("table"), F.col("table_name"), path)


def _limit_per_store(nodes_df: DataFrame, limit: int) -> DataFrame:
    """Keep the first `limit` nodes per store, ordered by path.

    For small limits, Spark applies the window group limit in each task before the shuffle.
    """
    if limit <= TOP_K_ROWS:
        row_number = F.row_number().over(
            Window.partitionBy("connector_id").orderBy("path")
        )
        ranked_df = nodes_df.withColumn("place", row_number)
    else:
        ranked_df = with_running_columns(
            nodes_df, ["connector_id"], [F.col("path")], {"place": running_count()}
        )
    return ranked_df.filter(F.col("place") <= limit)
