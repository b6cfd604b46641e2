"""Unoptimized reference parsers for expense files, and builders for small test files."""

from __future__ import annotations

import csv
import gzip
import html
import io
import json
import re
import zipfile
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

FIELDS = ("record_id", "booked_on", "team", "amount", "approved", "memo")
DELIMITED_EXTENSIONS = (".csv", ".tsv", ".csv.gz", ".tsv.gz")
CORRUPT_FILE_ERRORS = (ValueError, EOFError, OSError, KeyError, zipfile.BadZipFile)


def parse_delimited_table(upload) -> tuple[list[str], list[list[str]], int]:
    """Return the header, the well-formed records and the malformed record count."""
    path = upload["file_path"].lower()
    content = upload["content"]
    text = (gzip.decompress(content) if path.endswith(".gz") else content).decode(
        "utf-8-sig"
    )
    separator = "\t" if ".tsv" in path else ","
    header, *rows = filter(
        None, csv.reader(io.StringIO(text, newline=""), delimiter=separator)
    )
    records = [row for row in rows if len(row) == len(header)]
    return header, records, len(rows) - len(records)


def parse_expenses(upload) -> list[tuple] | None:
    """Return typed records prefixed with their row number, or None if the file is unreadable."""
    extension = upload["file_path"].lower().rpartition(".")[2]
    parser = {
        "json": _parse_json,
        "parquet": _parse_parquet,
        "xlsx": _parse_workbook,
    }.get(extension, _parse_delimited)
    try:
        return list(parser(upload)) if upload["content"] else None
    except CORRUPT_FILE_ERRORS:
        return None


def make_workbook_bytes(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Style index 1 is a date format."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    sheets_xml = "".join(f'<sheet name="{name}" r:id="link{name}"/>' for name in sheets)
    rels_xml = "".join(
        f'<Relationship Id="link{name}" Target="/xl/{name}.xml"/>' for name in sheets
    )
    styles_xml = '<xf/><xf numFmtId="14"/>'
    parts = {
        "xl/workbook.xml": f"<workbook {main_ns} {rels_ns}><sheets>{sheets_xml}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "xl/sharedStrings.xml": f"<sst {main_ns}>{shared_strings}</sst>",
        "xl/styles.xml": f"<styleSheet {main_ns}><cellXfs>{styles_xml}</cellXfs></styleSheet>",
    }
    for name, rows_xml in sheets.items():
        parts[f"xl/{name}.xml"] = (
            f"<worksheet {main_ns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_parquet_bytes(**columns) -> bytes:
    pq.write_table(pa.table(columns), buffer := io.BytesIO())
    return buffer.getvalue()


def _parse_date(text):
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except (TypeError, ValueError):
        return None


def _coerce_or_none(value, *allowed_types):
    return allowed_types[0](value) if type(value) in allowed_types else None


def _parse_delimited(upload):
    header, records, _ = parse_delimited_table(upload)
    for row_number, record in enumerate(records, 1):
        record_id, booked_on, team, amount, approved, memo = (
            dict(zip(header, record)).get(name, "") for name in FIELDS
        )
        yield (
            row_number,
            int(record_id) if re.fullmatch(r"-?\d+", record_id) else None,
            _parse_date(booked_on),
            team or None,
            float(amount) if re.fullmatch(r"-?\d+(\.\d+)?", amount) else None,
            {"true": True, "false": False}.get(approved.lower()),
            memo or None,
        )


def _parse_json(upload):
    text = upload["content"].decode().strip()
    records = (
        json.loads(text)
        if text[0] == "["
        else map(json.loads, filter(str.strip, text.split("\n")))
    )
    for row_number, record in enumerate(records, 1):
        record_id, booked_on, team, amount, approved, memo = map(record.get, FIELDS)
        yield row_number, _coerce_or_none(record_id, int), _parse_date(
            booked_on
        ), team, _coerce_or_none(amount, float, int), _coerce_or_none(
            approved, bool
        ), memo


def _parse_parquet(upload):
    for row_number, record in enumerate(
        pq.ParquetFile(io.BytesIO(upload["content"])).read().to_pylist(), 1
    ):
        record_id, booked_on, team, amount, approved, memo = map(record.get, FIELDS)
        yield row_number, record_id, booked_on, team, (
            None if amount is None else float(amount)
        ), approved, memo


def _parse_workbook(upload):
    archive = zipfile.ZipFile(io.BytesIO(upload["content"]))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    sheets = re.findall(r'<sheet name="(.*?)".*?r:id="(.*?)"', parts["xl/workbook.xml"])
    rel_ids = {html.unescape(name): rel_id for name, rel_id in sheets} | {
        None: sheets[0][1]
    }
    rel_targets = dict(
        re.findall(r'Id="(.*?)".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"])
    )
    shared_strings = re.findall(
        r"(?s)<t\b[^>]*>(.*?)</t>", parts.get("xl/sharedStrings.xml", "")
    )

    def parse_cell(attributes, inner_xml):
        raw_value = re.search(r"(?s)<[vt]\b[^>]*>(.*?)</[vt]>", inner_xml)[1]
        if 't="s"' in attributes or "inlineStr" in attributes:
            return html.unescape(
                raw_value
                if "inlineStr" in attributes
                else shared_strings[int(raw_value)]
            )
        if 't="b"' in attributes:
            return raw_value == "1"
        return None if 't="e"' in attributes else float(raw_value)

    sheet_xml, header = parts["xl/" + rel_targets[rel_ids[upload["sheet_name"]]]], {}
    for row_number, row_xml in re.findall(r'(?s)<row r="(\d+)">(.*?)</row>', sheet_xml):
        cells = {
            column_ref: parse_cell(*cell_parts)
            for column_ref, *cell_parts in re.findall(
                r'(?s)<c r="(\D+)\d+"(.*?)>(.*?)</c>', row_xml
            )
        }
        if row_number == "1":
            header = {name: column_ref for column_ref, name in cells.items()}
            continue
        record_id, booked_on, team, amount, approved, memo = (
            cells.get(header.get(name)) for name in FIELDS
        )
        booked_on = (
            date(1899, 12, 30) + timedelta(booked_on)
            if isinstance(booked_on, float)
            else None
        )
        typed_values = (
            _coerce_or_none(team, str),
            _coerce_or_none(amount, float),
            _coerce_or_none(approved, bool),
            _coerce_or_none(memo, str),
        )
        yield int(row_number), _coerce_or_none(
            record_id, int, float
        ), booked_on, *typed_values
