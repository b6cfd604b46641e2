"""Read a file, or a directory or glob of same-format files, as a table."""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import NamedTuple

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.errors import CellError, NoReadableFileError
from gridspark.functions.columns import with_unique_names
from gridspark.sources.object_store import ObjectStore
from gridspark.sources.stored.delimited import read_delimited_chunks
from gridspark.sources.stored.json_objects import JsonObjects
from gridspark.sources.stored.listing import FileListing
from gridspark.sources.uploads.columns import infer_sheet_schema, build_typed_columns
from gridspark.sources.uploads.delimited import QUOTES, SEPARATORS
from gridspark.sources.uploads.records import (
    UNSUPPORTED_EXTENSION_ERROR,
    WORKBOOK_FORMATS,
    filter_valid_records,
    map_files,
    read_records,
)
from gridspark.sources.uploads.unknown import DelimitedText
from gridspark.storage import Folder, checkpoint, get_task_file_system

_FILE_COLUMN = "__file"


@dataclass(frozen=True)
class FileOptions:
    """File reader options. Anything unspecified is auto-detected.

    `format` overrides the file extension; `json_objects` returns each JSON object as a string.
    For delimited files, `as_text` disables type inference and `null_text` is read as null.
    `with_filename` adds a `filename` column. `sheet` selects a workbook sheet.
    """

    format: str | None = None
    separator: str | None = None
    quote: str | None = None
    has_header: bool | None = None
    null_text: str = ""
    as_text: bool = False
    with_filename: bool = False
    sheet: str | None = None


class FileTable(NamedTuple):
    """Parsed rows, plus the `path`, `problem` and `cells` of rejected records and files."""

    rows: DataFrame
    set_aside: DataFrame | None = None


def read_file(
    spark: SparkSession,
    path: str,
    options: FileOptions = FileOptions(),
    store: ObjectStore | None = None,
) -> FileTable:
    """Read the files at `path` with `store`'s credentials, inferring the format from the extension.

    Each delimited or JSON file has its own layout, and columns are matched by name. Layouts and
    types are inferred from all values. Ragged records and corrupt files are returned in
    `set_aside`; an error is raised if no readable file remains.
    """
    match = re.search(
        r"\.(?:(csv|tsv|json)(?:\.gz)?|(gz|parquet|xlsx))/?\Z", path.lower()
    )
    if not (file_format := options.format or match and (match[1] or match[2])):
        raise CellError(f"Cannot read '{path}': {UNSUPPORTED_EXTENSION_ERROR}")
    if file_format == "parquet":
        df = _read_parquet(spark, path, store)
        rejected_df = None
    elif file_format == "xlsx":
        records = checkpoint(read_workbook_records(spark, path, options.sheet, store))
        columns = build_typed_columns(infer_sheet_schema(records))
        df = filter_valid_records(records).select(
            *columns, F.col("file_id").alias(_FILE_COLUMN)
        )
        rejected_df = None
    else:
        files = FileListing.find(spark, *resolve_filesystem(spark, path, store))
        df, rejected_df = _read_text(files, file_format, options)
    df = (
        df.withColumnRenamed(_FILE_COLUMN, "filename")
        if options.with_filename
        else df.drop(_FILE_COLUMN)
    )
    return FileTable(with_unique_names(df), rejected_df)


def resolve_filesystem(
    spark: SparkSession, path: str, store: ObjectStore | None
) -> tuple[FileSystem, str]:
    """Return the filesystem that tasks use to access `path`, and the path within it."""
    if store and path.startswith("s3a://"):
        return store.file_system(), path.removeprefix("s3a://")
    return get_task_file_system(Folder(spark, path).address)


def read_workbook_records(
    spark: SparkSession,
    path: str,
    sheet: str | None = None,
    store: ObjectStore | None = None,
) -> DataFrame:
    """Read one sheet from each workbook at `path`, in the format described in `uploads.records`."""
    files = FileListing.find(
        spark, *resolve_filesystem(spark, path, store), splittable=False
    )
    reader = files.reader
    contents = map_files(
        files.whole,
        lambda file: [(reader.open(file["file_id"]).read(),)],
        "content binary",
        1,
    )
    metadata_columns = {
        "file_path": F.lit(".xlsx"),
        "sheet_name": F.lit(sheet or None).cast("string"),
    }
    return read_records(contents.withColumns(metadata_columns), WORKBOOK_FORMATS)


def _read_parquet(
    spark: SparkSession, path: str, store: ObjectStore | None
) -> DataFrame:
    if re.search(r"[\[{]", path):
        fs, fs_path = resolve_filesystem(spark, path, store)
        if fs.get_file_info(fs_path).type != FileType.NotFound:
            path = re.sub(r"[\[\]{}*?]", r"\\\g<0>", path)
    df = spark.read.options(**(store.reader_options() if store else {})).parquet(path)
    return df.withColumn(_FILE_COLUMN, df.metadataColumn("_metadata")["file_path"])


def _read_text(files: FileListing, file_format: str, options: FileOptions) -> FileTable:
    if file_format.startswith("json"):
        reader = JsonObjects(files)
        raw_json_df = reader.texts().select(
            "json", F.col("file_id").alias(_FILE_COLUMN)
        )
        df = reader.table(_FILE_COLUMN) if file_format == "json" else raw_json_df
    else:
        if any(
            char is not None and len(char) != 1
            for char in (options.separator, options.quote)
        ):
            raise CellError("A separator or quote must be a single character")
        separators = options.separator or ("\t" if file_format == "tsv" else SEPARATORS)
        chunks = read_delimited_chunks(files, separators, options.quote or QUOTES)
        reader = DelimitedText(chunks, options.has_header, options.null_text)
        df = reader.table(_FILE_COLUMN, options.as_text)
    rejected_df = reader.set_aside().select(
        F.col("file_id").alias("path"), "problem", "cells"
    )
    if df.columns == [_FILE_COLUMN] and (first_rejected := rejected_df.first()):
        raise NoReadableFileError(
            f"Cannot read '{first_rejected.path}': {first_rejected.problem}"
        )
    return FileTable(df, rejected_df)
