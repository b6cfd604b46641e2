"""Jobs that read uploaded expense files in each supported format."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from gridspark.functions.columns import union_all
from gridspark.functions.paths import extension
from gridspark.notebook import Notebook
from gridspark.plans.inputs import load
from gridspark.sources.datasource import frame_source
from gridspark.sources.uploads import records
from gridspark.sources.uploads.columns import (
    profile_files,
    read_records_for_sql,
    apply_schema,
)
from gridspark.sources.uploads.parquet import read_parquet_columns
from gridspark.sources.uploads.unknown import DelimitedUploads
from gridspark.sql.statements import SPARK

EXPENSE_SCHEMA = (
    StructType()
    .add("record_id", LongType())
    .add("booked_on", DateType())
    .add("team", StringType())
    .add("amount", DoubleType())
    .add("approved", BooleanType())
    .add("memo", StringType())
)

FILE_SUMMARY_SQL = r"""
    WITH amounts AS (
        SELECT file_id, status, record_no,
               coalesce(amount, regexp_substr(fields['amount'],
                                              '\\A[+-]?(\\d+\\.?\\d*|\\.\\d+)\\z')::DOUBLE)
                   AS amount
        FROM records
    )
    SELECT file_id, status,
           if(status = 'ok', count_if(record_no > 0), NULL) AS record_count,
           if(status = 'ok', coalesce(sum(amount), 0), NULL) AS total_amount
    FROM amounts
    GROUP BY file_id, status
"""


def file_sql_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each upload with a SQL cell, reporting only the status for unreadable files."""
    uploads_df = _uploads(spark, data_dir)
    notebook = Notebook(spark)
    notebook.bind(
        "records",
        read_records_for_sql(uploads_df, StructType([EXPENSE_SCHEMA["amount"]])),
    )
    summary_df = notebook.sql(
        FILE_SUMMARY_SQL, frame_source("records"), dialect=SPARK
    ).frame
    extensions_df = uploads_df.select(
        "file_id", extension(F.col("file_path")).alias("extension")
    )
    return extensions_df.join(summary_df, "file_id")


def read_delimited_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read expenses from all CSV and TSV files, including gzipped ones."""
    return _read_expenses(spark, data_dir, records.DELIMITED_FORMATS).drop("record_no")


def read_json_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read expenses from all JSON array and JSON Lines files."""
    return _read_expenses(spark, data_dir, records.JSON).drop("record_no")


def read_parquet_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read expenses from all Parquet files, handling schema drift."""
    is_parquet = records.detect_file_format(F.col("file_path")).isin(*records.PARQUET)
    expenses_df = read_parquet_columns(
        _uploads(spark, data_dir).filter(is_parquet), EXPENSE_SCHEMA
    )
    return expenses_df.filter(F.col("problem").isNull()).drop("problem")


def read_workbook_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read expenses and their row numbers from the selected sheet of each workbook."""
    return _read_expenses(spark, data_dir, records.WORKBOOK_FORMATS).withColumnRenamed(
        "record_no", "sheet_row"
    )


def read_unknown_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from all delimited text uploads, auto-detecting each file's layout.

    The result also includes all other files and ragged records, with the reason in `problem`.
    """
    uploads = DelimitedUploads(_uploads(spark, data_dir))
    return union_all([uploads.records(), uploads.set_aside()])


def upload_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the semantic type of each column in every delimited upload."""
    records_df = records.read_records(
        _uploads(spark, data_dir), records.DELIMITED_FORMATS
    )
    return profile_files(records_df).drop("number_count", "date_count")


def upload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreadable files and malformed records with their rejection reasons."""
    return records.set_aside(records.read_records(_uploads(spark, data_dir)))


def workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable sheets in each uploaded workbook."""
    return records.list_sheets(_uploads(spark, data_dir))


def _uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "uploads", spread=True)


def _read_expenses(
    spark: SparkSession, data_dir: str, formats: Collection[str]
) -> DataFrame:
    return apply_schema(
        records.read_records(_uploads(spark, data_dir), formats), EXPENSE_SCHEMA
    )
