"""Decode in-memory Parquet files column by column."""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from gridspark.sources.uploads import cells

_ARROW_TYPE_KINDS = (
    (pa.types.is_integer, cells.INTEGER),
    (pa.types.is_floating, cells.FRACTION),
    (pa.types.is_decimal, cells.FRACTION),
    (pa.types.is_boolean, cells.BOOLEAN),
    (pa.types.is_date, cells.DATE),
    (pa.types.is_timestamp, cells.TIMESTAMP),
    (pa.types.is_string, cells.STRING),
    (pa.types.is_large_string, cells.STRING),
    (pa.types.is_string_view, cells.STRING),
)

# Maps a stored kind to the wider kind it can be promoted to on read.
_KIND_PROMOTIONS = {cells.INTEGER: cells.FRACTION, cells.DATE: cells.TIMESTAMP}

_BATCH_ROWS = 10_000


def read_parquet_columns(files: DataFrame, schema: StructType) -> DataFrame:
    """Read each file's `content` into rows of `file_id`, `problem` and the columns of `schema`.

    Only the requested columns are decoded. Columns that are missing or have an incompatible type
    are null. An unreadable file, or one with numeric overflow, yields one row with its `problem`.
    """
    fields = [files.schema["file_id"], StructField("problem", StringType()), *schema]
    output_schema = StructType(fields).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, num_rows = [], 0
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                tables.append(
                    _read_typed_table(file_id, content.as_buffer(), arrow_schema)
                )
                if (num_rows := num_rows + len(tables[-1])) >= _BATCH_ROWS:
                    yield from pa.concat_tables(tables).combine_chunks().to_batches(
                        _BATCH_ROWS
                    )
                    tables, num_rows = [], 0
        if tables:
            yield from pa.concat_tables(tables).combine_chunks().to_batches()

    return files.select("file_id", "content").mapInArrow(read_batches, output_schema)


def decode_parquet(content: bytes) -> tuple[list[str], Iterator[pa.StructArray]]:
    """Return the header and chunks of `cells.RECORD_TYPE` records, with all values as strings."""
    file = pq.ParquetFile(pa.BufferReader(content))
    kinds = [_get_cell_kind(dtype) for dtype in file.schema_arrow.types]

    def iter_chunks() -> Iterator[pa.StructArray]:
        row_offset = 0
        for batch in file.iter_batches(_BATCH_ROWS, use_threads=False):
            num_rows, num_columns = batch.shape
            column_major = pa.concat_arrays(list(map(_texts, batch.columns, kinds)))
            row_major = column_major.take(
                np.arange(num_rows * num_columns)
                .reshape(num_columns, num_rows)
                .T.ravel()
            )
            fields = [
                pa.array(row_offset + 1 + np.arange(num_rows), pa.int32()),
                pa.ListArray.from_arrays(
                    np.arange(num_rows + 1) * num_columns, row_major
                ),
                pa.repeat(pa.scalar(kinds), num_rows),
            ]
            yield pa.StructArray.from_arrays(fields, fields=list(cells.RECORD_TYPE))
            row_offset += num_rows

    return file.schema_arrow.names, iter_chunks()


def _read_typed_table(
    file_id: pa.Scalar, content: pa.Buffer, arrow_schema: pa.Schema
) -> pa.Table:
    try:
        file = pq.ParquetFile(pa.BufferReader(content))
        source_kinds = {
            field.name: _get_cell_kind(field.type) for field in file.schema_arrow
        }
        target_types = {
            field.name: field.type
            for field in list(arrow_schema)[2:]
            if _get_cell_kind(field.type)
            in (kind := source_kinds.get(field.name), _KIND_PROMOTIONS.get(kind))
        }
        table, num_rows = (
            file.read(list(target_types), use_threads=False),
            file.metadata.num_rows,
        )
        arrays_by_name = {
            name: _cast_array(table[name], dtype)
            for name, dtype in target_types.items()
        }
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError, KeyError) as error:
        arrays_by_name, num_rows = {"problem": pa.array([str(error)])}, 1
    arrays_by_name["file_id"] = pa.repeat(file_id, num_rows)
    columns = [
        arrays_by_name.get(field.name, pa.nulls(num_rows, field.type))
        for field in arrow_schema
    ]
    return pa.table(columns, schema=arrow_schema)


def _cast_array(values: pa.ChunkedArray, dtype: pa.DataType) -> pa.ChunkedArray:
    # Cast integers and decimals via string so that they round to the nearest float.
    if pa.types.is_floating(dtype) and not pa.types.is_floating(values.type):
        values = values.cast(pa.string())
    return values.cast(dtype, safe=not pa.types.is_timestamp(dtype))


def _get_cell_kind(dtype: pa.DataType) -> str:
    if pa.types.is_dictionary(dtype):
        return _get_cell_kind(dtype.value_type)
    return next(
        (kind for predicate, kind in _ARROW_TYPE_KINDS if predicate(dtype)),
        cells.NESTED,
    )


def _texts(values: pa.Array, kind: str) -> pa.Array:
    """Convert values to strings, serializing nested values as JSON.

    Arrow formats numbers with enough digits to round-trip exactly.
    """
    if kind != cells.NESTED:
        return values.cast(pa.string())
    json_strings = [json.dumps(item, default=str) for item in values.to_pylist()]
    return pa.array(json_strings, pa.string(), mask=values.is_null())
