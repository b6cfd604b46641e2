"""Read uploaded files of any supported format into a common record schema.

`files` has `file_id`, `file_path`, `content` and optionally `sheet_name`. The output columns are:

- `file_id` and `record_no`. Every file has a row 0 that holds file-level information.
- `header`: the file's column names, or the JSON object's field names.
- `cells` and `kinds`: the values as strings and their source types; see the `cells` module.
- `problem`: the reason the file (row 0) or record was rejected, or null if it is valid.

Only byte-level decoding runs in Python, on the executors. JSON is parsed in the JVM.
"""

from __future__ import annotations

import gzip
import io
from collections import deque
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial
from itertools import accumulate, batched, chain, starmap
from typing import Any
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gridspark.functions.columns import prevent_inlining, first_match, union_all
from gridspark.functions.json_text import parse_nested_object, parse_json
from gridspark.sources.uploads import cells
from gridspark.sources.uploads.delimited import CORRUPT_FILE_ERRORS, decode_delimited
from gridspark.sources.uploads.parquet import decode_parquet
from gridspark.sources.uploads.workbook import decode_workbook, get_sheet_paths

DELIMITED_FORMATS = ("csv", "tsv", "csv.gz", "tsv.gz")
JSON = ("json", "json.gz")
PARQUET = ("parquet",)
WORKBOOK_FORMATS = ("xlsx",)
SUPPORTED_FORMATS = (*DELIMITED_FORMATS, "gz", *JSON, *PARQUET, *WORKBOOK_FORMATS)

UNSUPPORTED_EXTENSION_ERROR = (
    "unsupported extension; supported are .csv, .tsv, .gz, .json, .parquet and .xlsx"
)
EMPTY_FILE_ERROR = "the file is empty"
NOT_JSON_OBJECT_ERROR = "not a JSON object"

CHUNK_RECORDS = 256
_CHUNKS_PER_BATCH = 128
_BATCH_BYTES = 8 << 20
_BUFFERED_BYTES = 256 << 20

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_CHUNK_SCHEMA = """header array<string>, problem string,
    records array<struct<record_no int, cells array<string>, kinds array<string>>>"""


def detect_file_format(path: Column) -> Column:
    """Match the path's extension to `SUPPORTED_FORMATS`, ignoring case; return "" if unsupported."""
    extension_pattern = "|".join(SUPPORTED_FORMATS).replace(".", r"\.")
    return F.lower(F.regexp_extract(path, rf"(?i)\.({extension_pattern})\z", 1))


def read_records(
    files: DataFrame, formats: Collection[str] = SUPPORTED_FORMATS
) -> DataFrame:
    """Read records from files in the given formats. Each file yields all of its records or none."""
    if "sheet_name" not in files.columns:
        files = files.withColumn("sheet_name", F.lit(None).cast("string"))
    files = files.withColumn("format", detect_file_format(F.col("file_path")))
    record_dfs = []
    if non_json_formats := [fmt for fmt in formats if fmt not in JSON]:
        record_dfs.append(
            _decode_records(files.where(F.col("format").isin(non_json_formats)))
        )
    if json_formats := [fmt for fmt in formats if fmt in JSON]:
        record_dfs.append(
            _read_json_records(files.where(F.col("format").isin(json_formats)))
        )
    return union_all(record_dfs).select(
        "file_id", "record_no", "header", "cells", "kinds", "problem"
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the well-formed records, excluding file-level rows."""
    return records.where((F.col("record_no") > 0) & F.col("problem").isNull())


def set_aside(records: DataFrame) -> DataFrame:
    """Return unreadable files (`record_no` 0) and malformed records with the rejection reason."""
    return records.where(F.col("problem").isNotNull()).select(
        "file_id", "record_no", "problem", "cells"
    )


def list_sheets(files: DataFrame) -> DataFrame:
    """Return the `position` and `sheet_name` of each sheet in every readable workbook."""
    workbooks_df = files.where(
        detect_file_format(F.col("file_path")).isin(*WORKBOOK_FORMATS)
    )
    sheet_schema = "position int, sheet_name string"
    return map_files(
        workbooks_df.select("file_id", "content"), _read_sheet_names, sheet_schema
    )


def map_files(
    files: DataFrame,
    read_rows: Callable[[dict[str, Any]], Iterable[tuple]],
    schema_ddl: str,
    batch_size: int = _CHUNKS_PER_BATCH,
) -> DataFrame:
    """Apply `read_rows` to each file and stream its rows, with `file_id`, in Arrow batches."""
    schema = StructType([files.schema["file_id"], *StructType.fromDDL(schema_ddl)])
    row_type = pa.struct(to_arrow_schema(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file["file_id"], *row)
            for file in _iter_files(batches)
            for row in read_rows(file)
        )
        for batch in batched(rows, batch_size):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))

    return files.mapInArrow(map_batches, schema)


def _iter_files(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield each row as a dict, copying only one file's content at a time."""
    for batch in batches:
        names = batch.schema.names
        for row in zip(*batch.columns):
            yield {name: value.as_py() for name, value in zip(names, row)}


def _decode_records(files: DataFrame) -> DataFrame:
    input_df = files.select("file_id", "format", "sheet_name", "content")
    actual = F.array_size("cells")
    expected = F.array_size("header")
    count_error = F.when(
        actual != expected, F.format_string("%d fields instead of %d", actual, expected)
    )
    schema = StructType([files.schema["file_id"], *StructType.fromDDL(_CHUNK_SCHEMA)])
    return (
        input_df.mapInArrow(partial(_decode_batches, to_arrow_schema(schema)), schema)
        .select("file_id", "header", "problem", F.inline("records"))
        .withColumn("problem", F.coalesce("problem", count_error))
    )


def _decode_batches(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode files into batches limited by byte size and chunk count.

    The count limit is needed because even an empty chunk uses kilobytes of memory.
    """
    pending, pending_bytes = [], 0
    for file in _iter_files(batches):
        for header, problem, chunk in _chunks(file):
            pending.append((file["file_id"], header, problem, chunk))
            pending_bytes += chunk.get_total_buffer_size()
            if pending_bytes >= _BATCH_BYTES or len(pending) >= _CHUNKS_PER_BATCH:
                yield _build_chunk_batch(pending, schema)
                pending, pending_bytes = [], 0
    if pending:
        yield _build_chunk_batch(pending, schema)


def _build_chunk_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    *metadata_columns, chunks = zip(*rows)
    offsets = list(accumulate(map(len, chunks), initial=0))
    records = pa.ListArray.from_arrays(offsets, pa.concat_arrays(chunks))
    return pa.record_batch(
        [*map(pa.array, metadata_columns, schema.types), records], schema=schema
    )


def _chunks(file: dict[str, Any]) -> Iterator[tuple]:
    """Yield a file's records in chunks to avoid serializing the header with every record."""
    try:
        (header, chunks), problem = _decode_file(file), None
    except MemoryError:
        raise
    except Exception as error:
        header, chunks, problem = None, [], str(error) or type(error).__name__
    for chunk in chain([pa.array([(0, None, None)], cells.RECORD_TYPE)], chunks):
        yield header, problem, chunk


def _decode_file(file: dict[str, Any]) -> tuple[list[str], Iterable[pa.StructArray]]:
    """Decode the whole file up front so that corruption raises before any record is emitted.

    Files that exceed the buffer limit are decoded twice. Chunks of large files are buffered in
    compressed form, so even a full sheet rarely needs the second pass.
    """
    (header, chunks), uncompressed, compressed, buffered_bytes = (
        _decode(file),
        [],
        [],
        0,
    )
    for chunk in chunks:
        if buffered_bytes < _BATCH_BYTES:
            uncompressed.append(chunk)
            buffered_bytes += chunk.get_total_buffer_size()
        else:
            serialized = pa.RecordBatch.from_struct_array(chunk).serialize()
            compressed_chunk = pa.compress(serialized, "zstd", asbytes=True)
            compressed.append((compressed_chunk, serialized.size))
            buffered_bytes += len(compressed_chunk)
        if buffered_bytes > _BUFFERED_BYTES:
            deque(chunks, maxlen=0)
            return _decode(file)
    return header, chain(uncompressed, starmap(_decompress_chunk, compressed))


def _decompress_chunk(compressed_chunk: bytes, size: int) -> pa.StructArray:
    serialized = pa.decompress(compressed_chunk, size, "zstd")
    return pa.ipc.read_record_batch(
        serialized, pa.schema(cells.RECORD_TYPE)
    ).to_struct_array()


def _decode(file: dict[str, Any]) -> tuple[list[str], Iterator[pa.StructArray]]:
    content = file["content"]
    file_format = file["format"]
    if not content:
        raise ValueError(EMPTY_FILE_ERROR)
    if file_format in PARQUET:
        return decode_parquet(content)
    if file_format in WORKBOOK_FORMATS:
        header, records = decode_workbook(content, file["sheet_name"])
    else:
        separator = "\t" if file_format.startswith("tsv") else ","
        header, records = decode_delimited(
            content, separator, file_format.endswith("gz")
        )
    return header, (
        pa.array(chunk, cells.RECORD_TYPE) for chunk in batched(records, CHUNK_RECORDS)
    )


def _read_sheet_names(file: dict[str, Any]) -> Iterable[tuple[int, str]]:
    try:
        return enumerate(get_sheet_paths(ZipFile(io.BytesIO(file["content"]))))
    except MemoryError:
        raise
    except Exception:
        return []


def _read_json_records(files: DataFrame) -> DataFrame:
    """Parse each file as a single JSON array or as JSON Lines, skipping blank lines."""
    text = F.col("text")
    values = F.col("values")
    value = F.col("value")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    parsed_arrays = F.when(
        text.rlike(r"\A\s*+\["), F.array(_parse_json_array(text))
    ).otherwise(F.transform(lines, _parse_json_line))
    file_problem = first_match(
        [(F.col("is_empty"), EMPTY_FILE_ERROR), (values.isNull(), "invalid JSON")]
    )
    with_file_row = F.concat(F.array(F.lit(None)), F.coalesce(values, F.array()))
    is_object = F.coalesce(value["outline"].startswith("{"), F.lit(False))
    record_problem = F.when(
        (F.col("record_no") > 0) & ~is_object, NOT_JSON_OBJECT_ERROR
    )
    fields, outlines = (
        F.when(is_object, parse_nested_object(value[key]))
        for key in ("text", "outline")
    )

    is_gzipped = F.col("format").endswith("gz")
    decompressed = F.arrow_udf(_gunzip, "binary")(F.when(is_gzipped, F.col("content")))
    content = F.when(is_gzipped, decompressed).otherwise(F.col("content"))
    return (
        files.withColumn("is_empty", F.length("content") == 0)
        .withColumn(
            "text", prevent_inlining(F.try_validate_utf8(content.cast("string")))
        )
        .withColumn("text", F.ltrim(text, F.lit("\ufeff")))
        .select(
            "file_id",
            "is_empty",
            prevent_inlining(F.flatten(parsed_arrays)).alias("values"),
        )
        .withColumn("problem", file_problem)
        .select(
            "file_id",
            "problem",
            F.posexplode(with_file_row).alias("record_no", "value"),
        )
        .withColumn("fields", fields)
        .select(
            "file_id",
            "record_no",
            F.map_keys("fields").alias("header"),
            F.map_values("fields").alias("cells"),
            F.transform(F.map_values(outlines), _infer_json_kind).alias("kinds"),
            F.coalesce("problem", record_problem).alias("problem"),
        )
    )


def _gunzip(contents: pa.Array) -> pa.Array:
    """Decompress gzipped values, returning null for null or corrupt input."""

    def try_decompress(content: bytes | None) -> bytes | None:
        try:
            return content and gzip.decompress(content)
        except CORRUPT_FILE_ERRORS:
            return None

    return pa.array(map(try_decompress, contents.to_pylist()), pa.binary())


def _parse_json_array(array_text: Column) -> Column:
    """Return the `text` and `outline` of each JSON array element, or null for invalid JSON.

    `text` cannot distinguish the string "5" from the number 5, so `outline` replaces every string
    with `s` for type inference.
    """
    outlines = F.from_json(
        F.regexp_replace(array_text, _JSON_STRING_PATTERN, '"s"'), "array<string>"
    )
    texts = parse_json(array_text, "array<string>")
    return F.arrays_zip(texts, outlines).cast(
        "array<struct<text string, outline string>>"
    )


def _parse_json_line(line: Column) -> Column:
    """Parse a line with `_parse_json_array`, returning null unless it holds exactly one value."""
    parsed = F.array(_parse_json_array(F.concat(F.lit("["), line, F.lit("]"))))
    return F.get(F.filter(parsed, lambda values: F.size(values) == 1), 0)


def _infer_json_kind(outline: Column) -> Column:
    return first_match(
        [
            (outline == "s", cells.STRING),
            (outline.isin("true", "false"), cells.BOOLEAN),
            (outline.rlike(r"\A-?\d+\z"), cells.INTEGER),
            (outline.rlike(r"\A-?\d"), cells.FRACTION),
        ],
        cells.NESTED,
    )
