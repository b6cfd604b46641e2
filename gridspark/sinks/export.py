"""Export a full table as CSV files or Excel workbooks."""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NullType, StringType, StructField, StructType

from gridspark.errors import CellError
from gridspark.functions.columns import NESTED_TYPES, column
from gridspark.functions.json_text import as_text
from gridspark.sinks.workbooks import read_workbooks, write_workbooks

CSV, XLSX = "csv", "xlsx"
MAX_NAME_CHARACTERS = 100

# RFC 4180 quoting without trimming. Null is written as an empty field and the empty string as "".
_CSV = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TYPES_READ_AS_TEXT = (*NESTED_TYPES, BinaryType, NullType)


@dataclass(frozen=True)
class Export:
    """A directory of part files, each with a header. Row order follows file name order."""

    path: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the export back with its original types; nested and binary columns stay strings."""
        if self.path.endswith(XLSX):
            raw_df = read_workbooks(spark, self.path, self.schema)
            return raw_df.select(*map(_restore_column_type, self.schema))
        string_schema = StructType(
            [StructField(name, StringType()) for name in self.schema.names]
        )
        # Use a sentinel nullValue; otherwise Spark also reads "" as null.
        reader = spark.read.options(**_CSV, multiLine=True, nullValue=uuid.uuid4().hex)
        return (
            reader.schema(string_schema)
            .csv(self.path)
            .select(*map(_restore_column_type, self.schema))
        )


def sanitize_export_name(title: str | None) -> str:
    """Keep only the title's word characters, spaces and hyphens; fall back to a UUID if empty."""
    sanitized = re.sub(r"[^\w -]", "", title or "").strip()
    return sanitized[:MAX_NAME_CHARACTERS] or str(uuid.uuid4())


def export(
    df: DataFrame, folder: str, title: str | None = None, extension: str = CSV
) -> Export:
    """Write all rows in parallel to a new subdirectory of `folder`, preserving row order."""
    writers = {CSV: write_csv, XLSX: write_workbooks}
    if extension not in writers:
        raise CellError(f"Unknown export format '{extension}'; use {CSV} or {XLSX}")
    path = f"{folder}/{uuid.uuid4().hex}/{sanitize_export_name(title)}.{extension}"
    writers[extension](df, path)
    return Export(path, df.schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with nested values as JSON, binary as base64 and times as microsecond ISO 8601."""
    string_cols = [as_text(column(field.name), field.dataType) for field in df.schema]
    if len(string_cols) == 1:
        # A null in a single-column file would be a blank line, which is not read as a record.
        string_cols = [F.coalesce(string_cols[0], F.lit(""))]
    df.select(*string_cols).toDF(*df.columns).write.options(**_CSV).csv(path)


def _restore_column_type(field: StructField) -> Column:
    raw_value = column(field.name)
    value = (
        raw_value
        if isinstance(field.dataType, _TYPES_READ_AS_TEXT)
        else raw_value.try_cast(field.dataType)
    )
    return value.alias(field.name)
