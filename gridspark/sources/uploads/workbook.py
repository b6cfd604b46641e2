"""Decode a single sheet of an Office Open XML workbook (ECMA-376)."""

from __future__ import annotations

import io
import posixpath
import re
from collections.abc import Iterator
from functools import cache, reduce
from itertools import chain
from typing import IO, NamedTuple
from xml.etree import ElementTree
from zipfile import ZipFile

from gridspark.sources.uploads import cells

# IDs of the built-in number formats that display a date.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}

_READ_BYTES = 16 << 10
_ESCAPED_CHAR_PATTERN = re.compile(r"_x((?!D[89A-F])[0-9A-F]{4})_")

Cell = tuple[str | None, str | None]
ValuesByColumn = dict[int, str | None]
_EMPTY_CELL: Cell = (None, None)


class _QualifiedTags(NamedTuple):
    """Namespace-qualified tag names, which are much faster to look up than wildcards."""

    cell: str
    value: str
    inline: str
    run: str
    text: str


def get_sheet_paths(archive: ZipFile) -> dict[str, str]:
    """Map each sheet name to its path in the archive, in workbook order."""
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {rel.get("Id"): posixpath.join("/xl", rel.get("Target")) for rel in rels}
    return {
        sheet.get("name"): posixpath.normpath(targets[rel_id]).lstrip("/")
        for sheet in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
            ".//{*}sheet"
        )
        for key, rel_id in sheet.items()
        if key.endswith("}id")
    }


def decode_workbook(content: bytes, sheet_name: str | None) -> cells.DecodedFile:
    """Decode the named sheet, or the first sheet if `sheet_name` is None.

    Row 1 is the header, and records keep their original row numbers.
    """
    archive = ZipFile(io.BytesIO(content))
    sheet_paths = get_sheet_paths(archive)
    selected_sheet = next(iter(sheet_paths), None) if sheet_name is None else sheet_name
    if selected_sheet not in sheet_paths:
        raise ValueError(f"the workbook has no sheet '{selected_sheet}'")

    rows = _rows(archive, sheet_paths[selected_sheet])
    row_no, header_cells, _ = first_row = next(rows, (1, {}, {}))
    if row_no != 1:
        rows, header_cells = chain([first_row], rows), {}
    header = {col_no: text for col_no, text in header_cells.items() if text}
    records = (
        (row_no, list(map(values.get, header)), list(map(kinds.get, header)))
        for row_no, values, kinds in rows
    )
    return list(header.values()), records


def _rows(
    archive: ZipFile, sheet_path: str
) -> Iterator[tuple[int, ValuesByColumn, ValuesByColumn]]:
    """Yield each row's number with its values and kinds, keyed by column number.

    Omitted row and column numbers are inferred from the preceding row or cell.
    """
    get_tags = cache(_get_qualified_tags)
    get_col_no = cache(_column_number)
    shared_strings_xml = _read_optional_part(archive, "xl/sharedStrings.xml")
    shared_strings = [
        _parse_string(item, get_tags(item.tag)) for item in shared_strings_xml
    ]
    shared_strings_xml.clear()
    date_styles = _find_date_styles(_read_optional_part(archive, "xl/styles.xml"))
    row_no = 0
    for element in _iter_sheet_rows(archive.open(sheet_path)):
        if not element.tag.endswith("}row"):
            continue
        tags = get_tags(element.tag)
        row_no = int(element.get("r", row_no + 1))
        col_no = 0
        values = {}
        kinds = {}
        for cell in element.findall(tags.cell):
            address = cell.get("r")
            col_no = address and get_col_no(address.rstrip("0123456789")) or col_no + 1
            values[col_no], kinds[col_no] = _parse_cell(
                cell, tags, shared_strings, date_styles
            )
        yield row_no, values, kinds


def _iter_sheet_rows(sheet: IO[bytes]) -> Iterator[ElementTree.Element]:
    """Stream the children of `sheetData`, removing fully parsed elements from the tree."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    rows = None
    parser = ElementTree.XMLParser(target=builder)
    while chunk := sheet.read(_READ_BYTES):
        parser.feed(chunk)
        if rows is not None or (rows := document.find("*/{*}sheetData")) is not None:
            yield from rows[:-1]
            del rows[:-1]
    parser.close()
    yield from document.iterfind("*/{*}sheetData/*")


def _get_qualified_tags(tag: str) -> _QualifiedTags:
    namespace = tag[: tag.find("}") + 1]
    return _QualifiedTags(*(namespace + name for name in ("c", "v", "is", "r", "t")))


def _column_number(letters: str) -> int:
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - 64, letters, 0)


def _parse_cell(
    cell: ElementTree.Element,
    tags: _QualifiedTags,
    shared_strings: list[str],
    date_styles: set[str],
) -> Cell:
    """Return a cell's value and kind. Formulas use their cached result; error cells are empty."""
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        parts = [_parse_string(item, tags) for item in cell.findall(tags.inline)]
        return "".join(parts), cells.SHEET_STRING
    raw_value = cell.findtext(tags.value)
    if cell_type == "str":
        return raw_value, cells.SHEET_STRING
    if cell_type == "e" or not raw_value:
        return _EMPTY_CELL
    if cell_type == "s":
        return shared_strings[int(raw_value)], cells.SHEET_STRING
    if cell_type == "b":
        return str(raw_value in ("1", "true")).lower(), cells.BOOLEAN
    if cell_type == "d":
        return raw_value, cells.TIMESTAMP
    return raw_value, (
        cells.SHEET_DATE if cell.get("s") in date_styles else cells.SHEET_NUMBER
    )


def _parse_string(item: ElementTree.Element, tags: _QualifiedTags) -> str:
    """Extract plain or rich text, decoding `_x000D_`-style escapes for XML-unsafe characters."""
    runs = item, *item.findall(tags.run)
    text = "".join([part.text or "" for run in runs for part in run.findall(tags.text)])
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indices of the cell styles that use a date format."""
    date_format_ids = _DATE_FORMAT_IDS | {
        num_fmt.get("numFmtId")
        for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "(?i)[dy]",
            re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", num_fmt.get("formatCode", "")),
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in date_format_ids
    }


def _read_optional_part(archive: ZipFile, path: str) -> ElementTree.Element:
    return ElementTree.fromstring(
        archive.read(path) if path in archive.namelist() else "<absent/>"
    )
