"""Parse delimited text and detect its dialect."""

from __future__ import annotations

import csv
import gzip
import io
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import product
from typing import NamedTuple, TextIO

from gridspark.sources.uploads.cells import DecodedFile

SEPARATORS = (",", "\t", ";", "|")
QUOTES = ('"', "'")
GZIP_MAGIC = b"\x1f\x8b"

# Errors raised when reading a corrupt file. Storage failures are left to Spark's task retries.
CORRUPT_FILE_ERRORS = (
    EOFError,
    UnicodeDecodeError,
    gzip.BadGzipFile,
    zlib.error,
    csv.Error,
)

_MAX_FIELD_CHARACTERS = 2**31 - 1
_SCAN_CHARACTERS = 64 << 10


class Dialect(NamedTuple):
    separator: str
    quote: str
    width: int


class DialectCandidate(NamedTuple):
    """Statistics from parsing text with one dialect.

    `widths` maps field count to number of records. Records with invalid quoting have width 0.
    """

    separator: str
    quote: str
    first_width: int
    widths: Counter[int]
    quoted_fields: int


def text_lines(content: bytes, compressed: bool) -> TextIO:
    """Open UTF-8 content as a text stream that decompresses and decodes lazily."""
    stream = gzip.open(io.BytesIO(content)) if compressed else io.BytesIO(content)
    return io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")


def parse_records(
    lines: Iterable[str], separator: str, quote: str = '"'
) -> Iterator[list[str]]:
    """Parse `lines` into records, skipping blank lines."""
    csv.field_size_limit(_MAX_FIELD_CHARACTERS)
    return filter(None, csv.reader(lines, delimiter=separator, quotechar=quote))


def decode_delimited(content: bytes, separator: str, compressed: bool) -> DecodedFile:
    records = parse_records(text_lines(content, compressed), separator)
    header = next(records, [])
    return header, (
        (record_no, cells, None) for record_no, cells in enumerate(records, start=1)
    )


def detect_dialect(
    open_lines: Callable[[], TextIO],
    separators: Sequence[str] = SEPARATORS,
    quotes: Sequence[str] = QUOTES,
) -> Dialect:
    """Return the dialect that best fits the text.

    Prefer dialects that split the first record and most others into multiple fields, then the most
    consistent record width. Break ties by number of quoted fields, then by width. The returned
    width is that of the first record, unless it is a single field such as a title.
    """

    def score_candidate(candidate: DialectCandidate) -> tuple:
        modal_count, modal_width = max(
            (count, width) for width, count in candidate.widths.items()
        )
        consistency = modal_count / max(1, candidate.widths.total())
        return (
            candidate.first_width > 1,
            modal_width > 1,
            consistency,
            candidate.quoted_fields,
            modal_width,
        )

    best = max(evaluate_dialects(open_lines, separators, quotes), key=score_candidate)
    width = (
        best.first_width if best.first_width > 1 else max(score_candidate(best)[-1], 1)
    )
    return Dialect(best.separator, best.quote, width)


def evaluate_dialects(
    open_lines: Callable[[], TextIO], separators: Sequence[str], quotes: Sequence[str]
) -> Iterator[DialectCandidate]:
    """Parse all lines with each dialect and yield its statistics.

    Dialects that differ only in unused separators or quotes share a single pass.
    """
    dialects = list(product(separators, quotes))
    seen_separators, quoted_counts = set(), Counter()
    lines = open_lines()
    while chunk := lines.read(_SCAN_CHARACTERS):
        text = "\n" + chunk + lines.readline()
        seen_separators.update(
            separator for separator in separators if separator in text
        )
        for separator, quote in dialects:
            quoted_counts[separator, quote] += text.count(
                separator + quote
            ) + text.count("\n" + quote)

    @cache
    def get_width_stats(
        separator: str | None, quote: str | None
    ) -> tuple[int, Counter[int]]:
        counts = _count_record_widths(
            open_lines(), separator or (set(separators) - seen_separators).pop(), quote
        )
        return next(iter(counts), 1), counts or Counter({1: 0})

    for dialect in dialects:
        separator, quote = dialect
        effective_dialect = separator if separator in seen_separators else None, (
            quote if quoted_counts[dialect] else None
        )
        yield DialectCandidate(
            separator,
            quote,
            *get_width_stats(*effective_dialect),
            quoted_counts[dialect],
        )


def _count_record_widths(
    lines: Iterable[str], separator: str, quote: str | None
) -> Counter[int]:
    """Count records by width, in order of first appearance."""
    csv.field_size_limit(_MAX_FIELD_CHARACTERS)
    records = csv.reader(lines, delimiter=separator, quotechar=quote, strict=True)
    counts: Counter[int] = Counter()
    while True:
        try:
            counts.update(map(len, filter(None, records)))
            return counts
        except csv.Error:
            counts[0] += 1
