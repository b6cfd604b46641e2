"""Read delimited text with an unknown dialect and schema, regardless of file name.

The separator and quote character are detected per file from all of its lines. Column types and the
presence of a header are then inferred by aggregating over all cells.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import batched
from typing import Any, TextIO

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gridspark.errors import CellError
from gridspark.functions.columns import first_match, null_if_empty, union_all
from gridspark.functions.dates import parse_iso_date, parse_iso_time
from gridspark.functions.numbers import SCIENTIFIC_PATTERN, parse_integer
from gridspark.operators.joins import join_lookup
from gridspark.sources.uploads.delimited import (
    CORRUPT_FILE_ERRORS,
    GZIP_MAGIC,
    QUOTES,
    SEPARATORS,
    detect_dialect,
    parse_records,
    text_lines,
)
from gridspark.sources.uploads.records import CHUNK_RECORDS, EMPTY_FILE_ERROR, map_files
from gridspark.storage import checkpoint, materialize_as_parquet

# Maximum number of distinct column names allowed when combining files into one table.
MAX_COLUMNS = 16_384

CHUNK_SCHEMA = """separator string, quote string, width int, problem string,
    records array<struct<line bigint, cells array<string>>>"""

# One bit flag per candidate type, narrowest first. Values that match none are strings.
_TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4, "date": 8, "timestamp_ntz": 16}

# File signatures of workbooks (ZIP) and Parquet files.
_BINARY_MAGIC_BYTES = (b"PK\x03\x04", b"PAR1")


class DelimitedText:
    """Delimited files split into `chunks` with `CHUNK_SCHEMA`; line 0 is a file's first record.

    A file with a `problem` in any chunk yields no records. `has_header` overrides header detection.
    """

    def __init__(
        self, chunks: DataFrame, has_header: bool | None = None, null_text: str = ""
    ):
        observation = Observation()
        chunks_df = materialize_as_parquet(
            chunks.observe(observation, F.count("problem").alias("bad")), "delimited"
        )
        problems_by_file = chunks_df.dropna(subset="problem").groupBy("file_id")
        self._unreadable = problems_by_file.agg(F.min("problem").alias("problem"))
        self._chunks = chunks_df.drop("problem")
        if observation.get.get("bad"):
            self._chunks = self._chunks.join(self._unreadable, "file_id", "left_anti")
        self._has_header = has_header
        self._null_text = null_text

    def layouts(self) -> DataFrame:
        """Return each file's `separator`, `quote`, `has_header`, `column_names` and `column_types`.

        Each column gets the narrowest type compatible with all its values. The first line is a
        header if it mismatches the type of at least half of the non-string columns. If there are no
        such columns, it is a header if all its cells are non-null strings.
        """
        column_types = F.transform("type_bits", _narrowest_type)
        return self._layouts.withColumn("column_types", column_types).drop("type_bits")

    def records(self) -> DataFrame:
        """Return the `record_no` and `cells` of each well-formed record with its file's layout."""
        layouts_df = self.layouts()
        lines_df = _filter_well_formed(self._lines_with(layouts_df))
        cells = F.transform("cells", self._value).alias("cells")
        return lines_df.select(*layouts_df.columns, "record_no", cells)

    def set_aside(self) -> DataFrame:
        """Return unreadable files (`record_no` 0) and malformed records with their `problem`."""
        actual, expected = F.size("cells"), F.col("width")
        problem = F.format_string("%d fields instead of %d", actual, expected).alias(
            "problem"
        )
        lines_df = self._lines_with(self._layouts.select("file_id", "has_header"))
        malformed_df = lines_df.filter(actual != expected).select(
            "file_id", "record_no", "cells", problem
        )
        return union_all(
            [malformed_df, self._unreadable.withColumn("record_no", F.lit(0))]
        )

    def table(self, file_column: str, as_text: bool = False) -> DataFrame:
        """Union all files by column name, inferring each column's type from all its values."""
        exploded = F.posexplode(F.arrays_zip("column_names", "type_bits")).alias(
            "place", "column"
        )
        columns = (
            self._layouts.select(exploded)
            .groupBy(F.col("column.column_names").alias("name"))
            .agg(
                _narrowest_type(F.bit_and("column.type_bits")),
                F.min("place").alias("place"),
            )
            .orderBy("place", "name")
            .take(MAX_COLUMNS + 1)
        )
        if len(columns) > MAX_COLUMNS:
            raise CellError(
                f"The files have more than {MAX_COLUMNS:,} different columns"
            )

        def extract_column(name: str, dtype: str) -> Column:
            text = F.get(
                "cells", F.array_position("column_names", name).cast("int") - 1
            )
            return (
                parse_iso_time(text) if dtype == "timestamp_ntz" else text.cast(dtype)
            )

        values = [
            extract_column(name, "string" if as_text else dtype)
            for name, dtype, _ in columns
        ]
        names = [name for name, _, _ in columns]
        return self.records().select(*values, "file_id").toDF(*names, file_column)

    def _value(self, cell: Column) -> Column:
        return F.when(~cell.isin("", self._null_text), cell)

    def _lines_with(self, layouts_df: DataFrame) -> DataFrame:
        chunks_df = join_lookup(
            self._chunks.drop("separator", "quote"), layouts_df, ["file_id"]
        )
        record_no = F.col("line") + F.when(F.col("has_header"), 0).otherwise(1)
        lines_df = chunks_df.select("*", F.inline("records")).withColumn(
            "record_no", record_no
        )
        return lines_df.filter(F.col("record_no") > 0)

    @cached_property
    def _layouts(self) -> DataFrame:
        is_first_line = F.col("line") == 0
        type_mask = F.col("fits")
        first_mask = F.col("top_fits")
        body_mask = F.col("below_fits")
        file_keys = ["file_id", "separator", "quote"]
        lines_df = _filter_well_formed(self._chunks.select("*", F.inline("records")))
        column_masks_df = (
            lines_df.select(
                *file_keys, "line", F.posexplode("cells").alias("position", "text")
            )
            .withColumn("fits", _compatible_type_mask(self._value(F.col("text"))))
            .groupBy(*file_keys, "position")
            .agg(
                F.max(F.when(is_first_line, type_mask)).alias("top_fits"),
                F.bit_and(F.when(~is_first_line, type_mask)).alias("below_fits"),
                F.bit_and(type_mask).alias("all_fits"),
            )
        )
        header_vote = F.when(
            (body_mask > 0) & first_mask.isNotNull(),
            F.when(first_mask.bitwiseAND(body_mask) == 0, 1).otherwise(-1),
        )
        header_detected = F.coalesce(
            F.sum(header_vote) >= 0, F.bool_and(first_mask.eqNullSafe(0))
        )
        inferred_df = column_masks_df.groupBy(*file_keys).agg(
            F.coalesce(F.lit(self._has_header), header_detected).alias("has_header"),
            F.sort_array(
                F.collect_list(F.struct("position", body_mask, "all_fits"))
            ).alias("columns"),
        )

        def resolve_column_name(col: Column) -> Column:
            name = F.when(
                F.col("has_header"), null_if_empty(F.get("cells", col.position))
            )
            is_duplicate = F.array_position("cells", name) <= col.position
            deduplicated = F.when(
                is_duplicate, F.concat_ws("_", name, col.position)
            ).otherwise(name)
            return F.coalesce(deduplicated, F.format_string("column%d", col.position))

        def resolve_type_mask(col: Column) -> Column:
            return F.when(F.col("has_header"), col.below_fits).otherwise(col.all_fits)

        first_lines_df = lines_df.filter(is_first_line).select("file_id", "cells")
        return checkpoint(
            inferred_df.join(first_lines_df, "file_id", "left").select(
                *file_keys,
                "has_header",
                F.transform("columns", resolve_column_name).alias("column_names"),
                F.transform("columns", resolve_type_mask).alias("type_bits"),
            )
        )


class DelimitedUploads(DelimitedText):
    """Plain or gzipped delimited text read from uploaded `files`. Other formats are rejected."""

    def __init__(self, files: DataFrame):
        super().__init__(
            map_files(
                files.select("file_id", "content"), _read_upload_chunks, CHUNK_SCHEMA
            )
        )


def read_text_chunks(
    open_text: Callable[[], TextIO],
    separators: Sequence[str] = SEPARATORS,
    quotes: Sequence[str] = QUOTES,
) -> Iterator[tuple]:
    """Detect a file's dialect and yield all its records as `CHUNK_SCHEMA` rows."""
    try:
        if not any(line.strip("\r\n") for line in open_text()):
            yield make_error_chunk(EMPTY_FILE_ERROR)
            return
        separator, quote, _ = dialect = detect_dialect(open_text, separators, quotes)
        yield from chunk_records(
            dialect, enumerate(parse_records(open_text(), separator, quote))
        )
    except CORRUPT_FILE_ERRORS as error:
        yield make_error_chunk(error)


def chunk_records(
    dialect: Sequence, records: Iterable[tuple[int, list[str]]]
) -> Iterator[tuple]:
    """Group numbered records into `CHUNK_SCHEMA` rows."""
    return ((*dialect, None, chunk) for chunk in batched(records, CHUNK_RECORDS))


def make_error_chunk(problem: Exception | str) -> tuple:
    """Build a `CHUNK_SCHEMA` row that marks a file as rejected."""
    return None, None, None, str(problem), None


def _filter_well_formed(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.size("cells") == F.col("width"))


def _narrowest_type(bits: Column) -> Column:
    return first_match(
        [(bits.bitwiseAND(bit) > 0, dtype) for dtype, bit in _TYPE_BITS.items()],
        "string",
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types compatible with a cell, or null for a null cell.

    Values with leading zeros, such as `007`, are not treated as numbers.
    """
    return first_match(
        [
            (text.isNull(), None),
            (text.rlike(r"(?i)\A(?:true|false)\z"), _TYPE_BITS["boolean"]),
            (text.rlike(r"\A0[0-9]"), 0),
            (
                parse_integer(text).isNotNull(),
                _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
            ),
            (text.rlike(SCIENTIFIC_PATTERN), _TYPE_BITS["double"]),
            (
                parse_iso_date(text).isNotNull(),
                _TYPE_BITS["date"] | _TYPE_BITS["timestamp_ntz"],
            ),
            (parse_iso_time(text).isNotNull(), _TYPE_BITS["timestamp_ntz"]),
        ],
        0,
    )


def _read_upload_chunks(file: dict[str, Any]) -> Iterable[tuple]:
    content = file["content"] or b""
    open_text = partial(text_lines, content, content.startswith(GZIP_MAGIC))
    if content.startswith(_BINARY_MAGIC_BYTES) and b"\0" in content:
        return [make_error_chunk("not delimited text but a workbook or Parquet file")]
    if _is_json(open_text):
        return [make_error_chunk("not delimited text but JSON")]
    return read_text_chunks(open_text)


def _is_json(open_text: Callable[[], TextIO]) -> bool:
    """Return whether the text is a JSON array or starts with a possibly malformed JSON object."""
    try:
        stream = open_text()
        prefix = stream.read(1024)
        if re.match(r'\s*(?:\[\s*)?\{\s*(?:"[^"]*"\s*:|})', prefix):
            return True
        return (
            prefix.lstrip().startswith("[")
            and json.loads(prefix + stream.read()) is not None
        )
    except (ValueError, *CORRUPT_FILE_ERRORS):
        return False
