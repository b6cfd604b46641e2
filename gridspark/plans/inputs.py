"""Helpers for loading input tables from a data directory."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gridspark.notebook import Notebook
from gridspark.sources.datasource import frame_source
from gridspark.storage import estimate_size_bytes

ENTRIES = frame_source("frame_rows")

# Sort key for tables that have a defined row order.
ROW_ORDER = ["row_id"]
_ORDERED_TABLES = ("frame_rows", "sheet_rows")

# Parquet files up to this size usually have a single row group, which Spark cannot split.
_SMALL_TABLE_BYTES = 128 << 20


def load(
    spark: SparkSession, data_dir: str, table: str, spread: bool = False
) -> DataFrame:
    """Load a Parquet table. Set `spread` for jobs with expensive per-row processing.

    With `spread`, a table made up of a few small files is hash-partitioned by its first column
    to avoid leaving most cores idle. A table that already has enough splits is never shuffled.
    """
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    if (
        spread
        and estimate_size_bytes(df) <= _SMALL_TABLE_BYTES
        and len(df.inputFiles()) <= parallelism // 2
    ):
        return df.repartition(parallelism, df.columns[0])
    return df


def open_notebook(
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    spread: bool = False,
    **options: Any,
) -> Notebook:
    """Create a notebook with the given tables bound as DataFrames."""
    notebook = Notebook(spark, files=data_dir, **options)
    for table in tables:
        row_order = ROW_ORDER if table in _ORDERED_TABLES else ()
        notebook.bind(table, load(spark, data_dir, table, spread), row_order)
    return notebook
