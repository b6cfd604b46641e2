"""Read stored CSV and TSV files, detecting each file's separator and quote from all its lines.

Large files are read in two passes over their blocks. The first parses each block twice per
dialect, assuming it starts outside and then inside a quoted field, and records the final quote
state. Propagating these states across blocks determines which parse is correct and where each
block's records start in the second pass.
"""

from __future__ import annotations

import io
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice, product
from typing import Any, TextIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspark.sources.stored.listing import FileReader, FileListing
from gridspark.sources.uploads.delimited import (
    CORRUPT_FILE_ERRORS,
    parse_records,
    evaluate_dialects,
)
from gridspark.sources.uploads.records import map_files
from gridspark.sources.uploads.unknown import (
    CHUNK_SCHEMA,
    chunk_records,
    make_error_chunk,
    read_text_chunks,
)
from gridspark.storage import checkpoint_with_count

_DIALECT_KEYS = ["file_id", "separator", "quote"]
_TRIAL_SCHEMA = """start bigint, end bigint, preference int, separator string, quote string,
    readings array<struct<
        first_width int, widths map<int,bigint>, quoted_fields bigint, ends_in_field boolean>>"""


def read_delimited_chunks(
    files: FileListing, separators: Sequence[str], quotes: Sequence[str]
) -> DataFrame:
    """Parse each file into chunks for `DelimitedText`, using its best separator and quote."""
    reader = files.reader

    def read_whole_file(file: dict[str, Any]) -> Iterator[tuple]:
        return read_text_chunks(
            partial(reader.text, file["file_id"]), separators, quotes
        )

    chunks = map_files(files.whole, read_whole_file, CHUNK_SCHEMA)
    if files.blocks is None:
        return chunks
    evaluate_block = partial(_evaluate_block_dialects, reader, separators, quotes)
    evaluated_blocks = map_files(files.blocks, evaluate_block, _TRIAL_SCHEMA)
    candidates, num_candidates = checkpoint_with_count(
        _resolve_block_quote_states(evaluated_blocks)
    )
    block_ranges = candidates.select(*_DIALECT_KEYS, "start", "end", "starts_in_field")
    blocks = block_ranges.join(_select_best_dialects(candidates), _DIALECT_KEYS)
    repartitioned = blocks.repartition(
        num_candidates // (len(separators) * len(quotes))
    )
    return chunks.union(
        map_files(repartitioned, partial(_read_block, reader), CHUNK_SCHEMA)
    )


def _evaluate_block_dialects(
    reader: FileReader,
    separators: Sequence[str],
    quotes: Sequence[str],
    block: dict[str, Any],
) -> Iterator[tuple]:
    dialects = list(product(separators, quotes))

    def parse_all_dialects(data: bytes) -> list[list[tuple]]:
        data += b"" if data.endswith(b"\n") else b"\n"
        return [
            [
                _trial_parse_block(data, *candidate, in_field)
                for in_field in (False, True)
            ]
            for candidate in dialects
        ]

    try:
        parse_results = parse_all_dialects(
            reader.block(block["file_id"], block["start"], block["end"])[0]
        )
    except CORRUPT_FILE_ERRORS:
        # The second pass hits the same error and reports it.
        parse_results = parse_all_dialects(b"")
    for index, dialect in enumerate(dialects):
        yield block["start"], block["end"], -index, *dialect, parse_results[index]


def _trial_parse_block(
    data: bytes, separator: str, quote: str, starts_in_field: bool
) -> tuple:
    """Return `DialectCandidate` statistics for a block and whether it ends in a quoted field.

    The statistics cover only records that are fully contained in the block.
    """
    field_tail_pattern, record_pattern = _build_dialect_patterns(
        separator.encode(), quote.encode()
    )
    match = re.match(
        b"%b(%b*+)"
        % ((field_tail_pattern + record_pattern) * starts_in_field, record_pattern),
        data,
    )
    start, end = match.span(1) if match else (0, 0)
    (candidate,) = evaluate_dialects(
        partial(_open_text_stream, data[start:end]), separator, quote
    )
    return (
        candidate.first_width,
        list(candidate.widths.items()),
        candidate.quoted_fields,
        end < len(data),
    )


def _build_dialect_patterns(separator: bytes, quote: bytes) -> tuple[bytes, bytes]:
    """Build regexes for the rest of a field after its opening quote, and for a full record.

    A quote is an opening quote only at the start of a field. A non-ASCII quote shares its UTF-8
    lead byte with other characters.
    """
    quote_pattern = re.escape(quote)
    lead_byte = re.escape(quote[:1])
    non_quote_lead = b"(?!%b)%b" % (quote_pattern, lead_byte)
    field_tail_pattern = b"(?:[^%b]++|%b|%b)*+%b" % (
        lead_byte,
        quote_pattern * 2,
        non_quote_lead,
        quote_pattern,
    )
    literal_quote = rb"(?<=[^\r\n])(?<!%b)%b" % (re.escape(separator), quote_pattern)
    record_pattern = rb"(?:(?:[^%b\n]++|%b|%b|%b)*+\n)" % (
        lead_byte,
        literal_quote,
        quote_pattern + field_tail_pattern,
        non_quote_lead,
    )
    return field_tail_pattern, record_pattern


def _open_text_stream(data: bytes) -> TextIO:
    return io.TextIOWrapper(io.BytesIO(data), encoding="utf-8", newline="")


def _select_best_dialects(candidates: DataFrame) -> DataFrame:
    """Select each file's dialect and `width` across all blocks, ranked as in `detect_dialect`."""
    is_first_block = F.col("start") == 0
    file_stats = candidates.groupBy(*_DIALECT_KEYS, "preference").agg(
        F.max(F.when(is_first_block, F.col("first_width"))).alias("first_width"),
        F.sum("quoted_fields").alias("quoted_fields"),
        F.max_by("ends_in_field", "start").cast("int").alias("unclosed"),
    )
    most_common = F.max(F.struct("records", "width"))
    width_stats = (
        candidates.select(*_DIALECT_KEYS, F.explode("widths").alias("width", "records"))
        .groupBy(*_DIALECT_KEYS, "width")
        .agg(F.sum("records").alias("records"))
        .groupBy(*_DIALECT_KEYS)
        .agg(
            most_common["width"].alias("usual_width"),
            most_common["records"].alias("agreeing"),
            F.sum("records").alias("total"),
        )
    )
    first_width = F.col("first_width")
    modal_width = F.col("usual_width")
    width = (
        F.when(first_width > 1, first_width)
        .otherwise(F.greatest(modal_width, F.lit(1)))
        .alias("width")
    )
    consistency = F.try_divide("agreeing", F.col("total") + F.col("unclosed"))
    score = F.struct(
        first_width > 1,
        modal_width > 1,
        consistency,
        "quoted_fields",
        modal_width,
        "preference",
    )
    return (
        file_stats.join(width_stats, _DIALECT_KEYS)
        .groupBy("file_id")
        .agg(F.max_by(F.struct("separator", "quote", width), score).alias("best"))
        .select("file_id", "best.*")
    )


def _resolve_block_quote_states(blocks: DataFrame) -> DataFrame:
    """Compute `starts_in_field` for each block and flatten the matching parse result.

    Most blocks end in the same quote state regardless of their initial state. The rest either
    preserve or toggle it.
    """
    end_state_from_outside, end_state_from_inside = (
        F.col("readings")[index]["ends_in_field"] for index in (0, 1)
    )
    block_window = Window.partitionBy(*_DIALECT_KEYS).orderBy("start")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)

    def apply_flip_parity(state: Column) -> Column:
        return state != (F.col("flips") % 2 == 1)

    known_state = F.when(
        end_state_from_outside == end_state_from_inside,
        apply_flip_parity(end_state_from_outside),
    )
    last_known_state = F.coalesce(
        F.last(known_state, ignorenulls=True).over(preceding_window), F.lit(False)
    )
    return (
        blocks.withColumn(
            "flips",
            F.count_if(end_state_from_outside & ~end_state_from_inside).over(
                preceding_window
            ),
        )
        .withColumn("starts_in_field", apply_flip_parity(last_known_state))
        .withColumn("reading", F.col("readings")[F.col("starts_in_field").cast("int")])
        .select(
            *_DIALECT_KEYS, "preference", "start", "end", "starts_in_field", "reading.*"
        )
    )


def _read_block(reader: FileReader, block: dict[str, Any]) -> Iterator[tuple]:
    """Yield chunks of the records that start in a block, numbered from the block's byte offset."""
    dialect = separator, quote, _ = block["separator"], block["quote"], block["width"]
    starts_in_field = block["starts_in_field"]

    def iter_block_lines(data: bytes) -> Iterator[str]:
        nonlocal remaining_bytes
        for line in _open_text_stream(data):
            remaining_bytes -= len(line.encode())
            yield line

    try:
        data, following_lines = reader.block(
            block["file_id"], block["start"], block["end"]
        )
        data = quote.encode() * starts_in_field + data
        remaining_bytes = len(data.rstrip(b"\r\n"))
        parser = parse_records(
            chain(iter_block_lines(data), following_lines), separator, quote
        )
        records = iter(
            lambda: next(parser, None) if remaining_bytes > 0 else None, None
        )
        yield from chunk_records(
            dialect, enumerate(islice(records, starts_in_field, None), block["start"])
        )
    except CORRUPT_FILE_ERRORS as error:
        yield make_error_chunk(error)
