"""Convert records to typed columns using a schema, or infer column types from their values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
)

from gridspark.errors import CellError
from gridspark.functions.columns import first_match, null_if_empty, union_all
from gridspark.functions.dates import parse_iso_date, parse_iso_time, parse_excel_serial
from gridspark.functions.numbers import PLAIN_DECIMAL_PATTERN
from gridspark.operators.inference import profile_text
from gridspark.sources.uploads import cells
from gridspark.sources.uploads.records import (
    UNSUPPORTED_EXTENSION_ERROR,
    filter_valid_records,
    detect_file_format,
    read_records,
)


def apply_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Return `file_id`, `record_no` and the columns of `schema` for each valid record.

    Columns are matched by exact name in each file. Missing columns and cells that cannot be cast
    become null; the rest of the record is preserved.
    """
    return filter_valid_records(records).select(
        "file_id", "record_no", *build_typed_columns(schema)
    )


def build_typed_columns(schema: StructType) -> list[Column]:
    """Build the typed column expressions that `apply_schema` selects from records."""
    typed_columns = []
    for field in schema:
        index = _place(F.lit(field.name))
        value = _cast_cell(F.get("cells", index), F.get("kinds", index), field.dataType)
        typed_columns.append(value.alias(field.name))
    return typed_columns


def read_records_for_sql(files: DataFrame, schema: StructType) -> DataFrame:
    """Read all files into a single table for a SQL cell.

    Each valid record has the columns from `apply_schema`, plus a `fields` map with all of its
    source file's columns as strings. Each file also has a row with `record_no` 0 and no values.
    `status` is `ok`, `unreadable` or `unsupported`, and `problem` gives the reason.
    """
    names = F.array_distinct("header")
    is_record = F.col("record_no") > 0
    values = F.transform(names, lambda name: F.get("cells", _place(name)))
    supported_df = (
        read_records(files)
        .filter(~is_record | F.col("problem").isNull())
        .select(
            "file_id",
            "record_no",
            F.when(F.col("problem").isNull(), "ok")
            .otherwise("unreadable")
            .alias("status"),
            "problem",
            F.when(is_record, F.map_from_arrays(names, values)).alias("fields"),
            *build_typed_columns(schema),
        )
    )
    unsupported_df = files.filter(detect_file_format(F.col("file_path")) == "").select(
        "file_id",
        F.lit(0).alias("record_no"),
        F.lit("unsupported").alias("status"),
        F.lit(UNSUPPORTED_EXTENSION_ERROR).alias("problem"),
    )
    return union_all([supported_df, unsupported_df])


def profile_files(records: DataFrame) -> DataFrame:
    """Infer the semantic type of each column in each readable file, using all of its values."""
    valid_records = records.filter(F.col("problem").isNull())
    exploded = valid_records.select(
        "file_id", "cells", F.posexplode("header").alias("position", "column_name")
    )
    values = exploded.withColumn("text", F.get("cells", F.col("position")))
    return profile_text(values, ["file_id", "position", "column_name"], F.col("text"))


def infer_sheet_schema(records: DataFrame) -> StructType:
    """Infer a schema for workbook records from the most common cell kind in each column."""
    if error_row := records.filter(F.col("problem").isNotNull()).first():
        raise CellError(f"Cannot read {error_row.file_id}: {error_row.problem}")
    kind = F.get("kinds", F.col("place"))
    number = F.get("cells", F.col("place")).try_cast("double")
    column_stats = (
        records.select("cells", "kinds", F.posexplode("header").alias("place", "name"))
        .groupBy("name")
        .agg(F.min("place"), F.mode(kind, True), F.bool_or(number % 1 != 0))
        .collect()
    )
    schema = StructType()
    for name, _, most_common_kind, has_fractions in sorted(
        column_stats, key=lambda row: (row[1], row[0])
    ):
        dtype_by_kind = {
            cells.SHEET_NUMBER: DoubleType(),
            cells.SHEET_DATE: TimestampNTZType() if has_fractions else DateType(),
            cells.TIMESTAMP: TimestampNTZType(),
            cells.BOOLEAN: BooleanType(),
        }
        schema.add(name, dtype_by_kind.get(most_common_kind, StringType()))
    return schema


def _place(name: Column) -> Column:
    """Return a column's 0-based index in the record's header, or -1 if it is missing."""
    return F.array_position("header", name).cast("int") - 1


def _cast_cell(text: Column, kind: Column, dtype: DataType) -> Column:
    is_untyped = kind.isNull()
    is_sheet_number = kind.isin(cells.SHEET_NUMBER, cells.SHEET_DATE)
    number = text.try_cast("double")
    if isinstance(dtype, StringType):
        cases = [
            (is_untyped, null_if_empty(text)),
            (kind.isin(cells.STRING, cells.SHEET_STRING), text),
        ]
    elif isinstance(dtype, BooleanType):
        is_boolean = (is_untyped | (kind == cells.BOOLEAN)) & text.rlike(
            r"(?i)\A(?:true|false)\z"
        )
        cases = [(is_boolean, text.try_cast(dtype))]
    elif isinstance(dtype, IntegralType):
        is_integer = is_untyped & text.rlike(r"\A[+-]?[0-9]+\z") | (
            kind == cells.INTEGER
        )
        integer_value = F.when(
            number % 1 == 0, text.try_cast("decimal(38,0)").try_cast(dtype)
        )
        cases = [(is_integer, text.try_cast(dtype)), (is_sheet_number, integer_value)]
    elif isinstance(dtype, NumericType):
        is_number = is_sheet_number | kind.isin(cells.INTEGER, cells.FRACTION)
        cases = [
            (
                is_number | is_untyped & text.rlike(PLAIN_DECIMAL_PATTERN),
                text.try_cast(dtype),
            )
        ]
    elif isinstance(dtype, (DateType, TimestampNTZType)):
        parsed_iso = (
            parse_iso_date(text)
            if isinstance(dtype, DateType)
            else parse_iso_time(text)
        )
        is_iso_candidate = is_untyped | kind.isin(
            cells.STRING, cells.DATE, cells.TIMESTAMP
        )
        cases = [
            (is_iso_candidate, parsed_iso),
            (is_sheet_number, parse_excel_serial(text).cast(dtype)),
        ]
    else:
        raise CellError(f"Uploaded files cannot be read as {dtype.simpleString()}")
    return first_match(cases)
