"""Jobs for browsing and searching connected warehouses and object stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.catalog import buckets, search, tree, types
from gridspark.notebook import Notebook
from gridspark.operators.inference import DATE, NUMBER, STRING
from gridspark.plans.inputs import load
from gridspark.sources.object_store import ObjectStore


def catalog_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single tree of databases, schemas, tables, views and columns."""
    return tree.build_catalog_tree(
        *_tables(spark, data_dir, "connectors", "catalog_tables", "catalog_columns")
    )


def catalog_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each warehouse column as NUMBER, DATE, BOOLEAN or STRING."""
    return types.with_semantic_types(
        *_tables(spark, data_dir, "catalog_columns", "connectors")
    )


def catalog_chartable_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric, date and string columns available for charting in each warehouse table."""
    columns_df = types.with_result_types(
        *_tables(spark, data_dir, "catalog_columns", "connectors")
    )
    count_exprs = [
        F.count_if(F.col("result_type") == result_type).alias(
            f"{result_type.lower()}_columns"
        )
        for result_type in (NUMBER, DATE, STRING)
    ]
    join_keys = ["connector_id", "table_schema", "table_name"]
    tables_df = load(spark, data_dir, "catalog_tables").select(*join_keys).distinct()
    return tables_df.join(
        columns_df.groupBy(*join_keys).agg(*count_exprs), join_keys, "left"
    ).fillna(0)


def catalog_read_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each Postgres and Databricks column to the data type it is read as."""
    return types.with_read_types(
        *_tables(spark, data_dir, "catalog_columns", "connectors")
    )


def bucket_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the directories and files in every object store."""
    return buckets.build_bucket_tree(
        *_tables(spark, data_dir, "bucket_objects", "connectors")
    )


def bucket_mime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file counts and total bytes by object store and media type."""
    return buckets.summarize_media_types(load(spark, data_dir, "bucket_objects"))


def node_search(spark: SparkSession, data_dir: str, text: str = "report") -> DataFrame:
    """Find objects, uploads and tables whose names contain `text`."""
    return search.search_nodes(
        text, *_tables(spark, data_dir, "bucket_objects", "uploads", "catalog_tables")
    )


def store_browse(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the immediate children of `/`, `/raw` and `/raw/invoices` in every object store."""
    connectors_df, objects_df = _tables(spark, data_dir, "connectors", "bucket_objects")
    stores = {
        row.connector_id: ObjectStore(
            row.bucket_name,
            row.path_prefix,
            row.endpoint_url,
            None,
            bool(row.virtual_hosted),
        )
        for row in connectors_df.dropna(subset="bucket_name").toLocalIterator()
    }
    notebook = Notebook(spark, stores, inventory=objects_df)
    return notebook.browse(["/", "raw", "/raw/invoices/"], search.OBJECT_STORES).drop(
        "source"
    )


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in names]
