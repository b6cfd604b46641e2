"""Build the tree of databases, schemas, tables, views and columns for all connected warehouses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import null_if_empty, union_all
from gridspark.functions.paths import uuid5

BROWSABLE_ENGINES = (
    "postgres",
    "snowflake",
    "bigquery",
    "clickhouse",
    "databricks",
    "motherduck",
)
SYSTEM_SCHEMAS = (
    "information_schema",
    "INFORMATION_SCHEMA",
    "pg_catalog",
    "pg_toast",
    "system",
)

# Engine-specific `table_type` values that identify a view.
VIEW_TYPES = ("VIEW", "MATERIALIZED VIEW", "View", "MaterializedView", "LiveView")

_TABLE_KEY = ["connector_id", "table_schema", "table_name"]
_NAME_COLUMNS = ["database_name", "table_schema", "table_name", "column_name"]
_NODE_SCHEMA = """struct<level int, node_type string, names array<string>,
                  data_type string, description string>"""
_NODE_NAMESPACE = "6f1d3c52-8a47-4f0b-9b63-2d5c7e90a1b4"


def build_catalog_tree(
    connectors_df: DataFrame, tables_df: DataFrame, columns_df: DataFrame
) -> DataFrame:
    """Return one row per catalog node, with its `level`, `path`, `node_id` and `parent_id`.

    System schemas are excluded. So are tables without columns, except in BigQuery, which lists
    tables even when the user cannot access their columns. Ids are hashes of the qualified name,
    so they are stable across refreshes and `parent_id` can be computed without a join.
    """
    databases_df = connectors_df.filter(
        F.col("engine").isin(*BROWSABLE_ENGINES)
    ).select(
        "connector_id",
        "engine",
        F.coalesce("database_name", F.lit("")).alias("database_name"),
    )
    user_tables_df = (
        tables_df.filter(~F.col("table_schema").isin(*SYSTEM_SCHEMAS))
        .select(
            *_TABLE_KEY, "table_type", F.col("description").alias("table_description")
        )
        .distinct()
        .join(databases_df, "connector_id")
    )
    fields_df = columns_df.select(
        *_TABLE_KEY, "column_name", "data_type", "description"
    )
    table_type = F.when(F.col("table_type").isin(*VIEW_TYPES), "VIEW").otherwise(
        "TABLE"
    )
    branch = F.array(
        _build_node(1, F.lit("SCHEMA")),
        _build_node(2, table_type, description="table_description"),
        _build_node(3, F.lit("COLUMN"), "data_type", "description"),
    )
    visible_df = union_all(
        [
            fields_df.join(user_tables_df, _TABLE_KEY),
            user_tables_df.filter(F.col("engine") == "bigquery"),
        ]
    )
    # Each column also emits its table and schema nodes, which are deduplicated before the shuffle.
    has_column = F.col("column_name").isNotNull()
    nodes = F.inline(F.slice(branch, 1, F.when(has_column, 3).otherwise(2)))
    descendants_df = visible_df.select("connector_id", nodes).distinct()
    roots_df = databases_df.select(
        "connector_id", F.inline(F.array(_build_node(0, F.lit("DATABASE"))))
    )
    name_parts = F.col("names")
    parent_parts = F.when(F.col("level") > 0, F.slice(name_parts, 1, F.col("level")))
    return descendants_df.union(roots_df).select(
        "connector_id",
        "level",
        "node_type",
        F.get(name_parts, F.col("level")).alias("name"),
        F.array_join(name_parts, "/").alias("path"),
        F.array_join(parent_parts, "/").alias("parent_path"),
        null_if_empty(F.col("data_type")).alias("data_type"),
        null_if_empty(F.col("description")).alias("description"),
        _build_node_id(name_parts).alias("node_id"),
        _build_node_id(parent_parts).alias("parent_id"),
    )


def _build_node(
    level: int,
    node_type: Column,
    data_type: str | None = None,
    description: str | None = None,
) -> Column:
    metadata_cols = (name or F.lit(None) for name in (data_type, description))
    return F.struct(
        F.lit(level), node_type, F.array(*_NAME_COLUMNS[: level + 1]), *metadata_cols
    ).cast(_NODE_SCHEMA)


def _build_node_id(name_parts: Column) -> Column:
    """Hash the name parts rather than the path, which can collide when names contain slashes."""
    return uuid5(
        F.lit(_NODE_NAMESPACE), F.concat(F.to_json(name_parts), "connector_id")
    )
