"""Export a full table as Office Open XML workbooks (ECMA-376).

A sheet holds about a million rows, so a large table is split into multiple workbooks, which tasks
write in parallel. Spark renders the rows as XML and Python only zips them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, islice
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from gridspark.functions.columns import (
    FLOAT_TYPES,
    TEMPORAL_TYPES,
    column,
    null_if_non_finite,
    null_if_empty,
)
from gridspark.functions.dates import (
    as_instant,
    as_utc_time,
    format_excel_serial,
    parse_excel_serial,
)
from gridspark.functions.json_text import as_text
from gridspark.sources.files import read_workbook_records
from gridspark.sources.uploads.records import filter_valid_records
from gridspark.storage import Folder, get_task_file_system

# Excel limits: data rows per sheet, UTF-16 code units per cell, and significant digits per number.
SHEET_ROWS = 1_048_575
MAX_CELL_UTF16_UNITS = 32_767
MAX_NUMBER_DIGITS = 15

_CONTINUATION_SUFFIX = " (continued)"
_ROWS_PER_WRITE = 256

_OOXML_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_XMLNS = f'xmlns="{_OOXML_BASE_URL}/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URL}/officeDocument/2006/relationships"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Static parts of a single-sheet workbook. Style 1 formats dates and style 2 formats timestamps.
_FIXED_PARTS = {
    "[Content_Types].xml": f"""<Types xmlns="{_OOXML_BASE_URL}/package/2006/content-types">
        <Default Extension="rels"
                 ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
        <Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}.sheet.main+xml"/>
        <Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE_PREFIX}.worksheet+xml"/>
        <Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE_PREFIX}.styles+xml"/></Types>""",
    "_rels/.rels": f"""<Relationships xmlns="{_OOXML_BASE_URL}/package/2006/relationships">
        <Relationship Id="book" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>
        </Relationships>""",
    "xl/workbook.xml": f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">
        <sheets><sheet name="Sheet1" sheetId="1" r:id="sheet"/></sheets></workbook>""",
    "xl/_rels/workbook.xml.rels": f"""<Relationships xmlns="{_OOXML_BASE_URL}/package/2006/relationships">
        <Relationship Id="sheet" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
        <Relationship Id="styles" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>""",
    "xl/styles.xml": f"""<styleSheet {_MAIN_XMLNS}>
        <fonts><font/></fonts><fills><fill><patternFill patternType="none"/></fill></fills>
        <borders><border/></borders>
        <cellXfs><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/>
                 <xf numFmtId="22" applyNumberFormat="1"/></cellXfs></styleSheet>""",
}
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

# Matches control characters, and underscores that would be misread as starting an escape sequence.
# Starting the pattern with a single character class is much faster than using alternation.
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b-\x1f\ufffe\uffff_](?:(?<!_)|(?=x[0-9A-Fa-f]{4}))"
)


def write_workbooks(df: DataFrame, path: str) -> None:
    """Write `df` as workbooks in a new directory. File name order preserves row order.

    Every workbook starts with the header. Nested values are written as JSON, timestamps as UTC, and
    NaN and infinities as empty cells. Integers and decimals beyond Excel's precision become text.
    Strings over the cell limit overflow into continuation columns, counted in an initial scan.
    """
    spark, names, cells = df.sparkSession, [], []
    for field, column_count in zip(df.schema, _count_required_columns(df)):
        value, dtype = column(field.name), field.dataType
        names += [field.name, *[field.name + _CONTINUATION_SUFFIX] * (column_count - 1)]
        cells += (
            [_cell_xml(value, dtype)]
            if column_count == 1
            else _split_text_cells(as_text(value, dtype), column_count)
        )
    header_df = spark.range(1, numPartitions=1).select(
        _row_xml(_text_cell_xml(F.lit(n)) for n in names)
    )
    folder = Folder(spark, path).address
    write_partition = partial(
        _write_partition, folder, header_df.first()[0], SHEET_ROWS
    )
    xml_df = df.select(_row_xml(cells))
    if xml_df.mapInArrow(write_partition, "name string").count() == 0:
        _write_workbook(folder, "part-0000000-0000.xlsx", header_df.first())


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_workbooks` output. Temporal fields in `schema` are parsed; others stay strings."""

    def restore_column(field: StructField) -> Column:
        text = _concat_continuation_cells(field.name)
        if isinstance(field.dataType, TimestampType):
            return as_instant(parse_excel_serial(text))
        return (
            parse_excel_serial(text)
            if isinstance(field.dataType, TEMPORAL_TYPES)
            else text
        )

    records = filter_valid_records(read_workbook_records(spark, path))
    return records.select(*map(restore_column, schema)).toDF(*schema.names)


def _concat_continuation_cells(name: str) -> Column:
    """Concatenate a record's cell in column `name` with its continuation cells."""
    first = F.get("cells", F.array_position("header", name).cast("int") - 1)
    start = F.array_position("header", name + _CONTINUATION_SUFFIX).cast("int")
    count = F.size("header") - F.size(
        F.array_remove("header", name + _CONTINUATION_SUFFIX)
    )
    rest = F.array_join(F.slice("cells", start, count), "")
    return F.when(start > 0, F.concat(first, rest)).otherwise(first)


def _count_required_columns(df: DataFrame) -> list[int]:
    def count_columns(field: StructField) -> Column:
        if isinstance(field.dataType, (BooleanType, NumericType, *TEMPORAL_TYPES)):
            return F.max(F.lit(1))
        text = as_text(column(field.name), field.dataType)
        return F.max(F.ceil(F.length(text) / _max_cell_characters(text)))

    return [count or 1 for count in df.agg(*map(count_columns, df.schema)).first()]


def _max_cell_characters(text: Column) -> Column:
    """Return a safe per-cell character limit. Code points above U+FFFF take two UTF-16 units."""
    may_overflow = (F.octet_length(text) > MAX_CELL_UTF16_UNITS) & text.rlike(
        r"[\x{10000}-\x{10FFFF}]"
    )
    return F.when(may_overflow, MAX_CELL_UTF16_UNITS // 2).otherwise(
        MAX_CELL_UTF16_UNITS
    )


def _row_xml(cells: Iterable[Column]) -> Column:
    return F.concat(F.lit("<row>"), *cells, F.lit("</row>")).alias("xml")


def _cell_xml(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, BooleanType):
        return _render_cell_template('<c t="b"><v>{}</v></c>', value.cast("int"))
    if isinstance(dtype, FLOAT_TYPES):
        return _render_cell_template("<c><v>{}</v></c>", null_if_non_finite(value))
    if isinstance(dtype, TEMPORAL_TYPES):
        style = 1 if isinstance(dtype, DateType) else 2
        return _render_cell_template(
            f'<c s="{style}"><v>{{}}</v></c>',
            format_excel_serial(as_utc_time(value, dtype)),
        )
    text = as_text(value, dtype)
    if not isinstance(dtype, NumericType):
        return _text_cell_xml(text)
    exceeds_precision = (
        F.length(F.replace(F.btrim(text, F.lit("-0.")), F.lit("."))) > MAX_NUMBER_DIGITS
    )
    return F.when(exceeds_precision, _text_cell_xml(text)).otherwise(
        _render_cell_template("<c><v>{}</v></c>", text)
    )


def _split_text_cells(text: Column, cell_count: int) -> list[Column]:
    chunk_size = _max_cell_characters(text)
    first, *rest = (
        F.substr(text, chunk_size * i + 1, chunk_size) for i in range(cell_count)
    )
    return [
        _text_cell_xml(first),
        *(_text_cell_xml(null_if_empty(chunk)) for chunk in rest),
    ]


def _text_cell_xml(text: Column) -> Column:
    for character, escape in _XML_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return _render_cell_template(
        '<c t="inlineStr"><is><t xml:space="preserve">{}</t></is></c>', text
    )


def _render_cell_template(template: str, content: Column) -> Column:
    prefix, suffix = map(F.lit, template.split("{}"))
    return F.coalesce(F.concat(prefix, content.cast("string"), suffix), F.lit("<c/>"))


def _write_partition(
    folder: str, header: str, sheet_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (xml for batch in batches for xml in batch["xml"].to_pylist())
    for file_index, first_row in enumerate(rows):
        name = f"part-{TaskContext.get().partitionId():07d}-{file_index:04d}.xlsx"
        _write_workbook(
            folder, name, chain([header, first_row], islice(rows, sheet_rows - 1))
        )
        yield pa.record_batch({"name": [name]})


def _write_workbook(folder: str, name: str, rows: Iterable[str]) -> None:
    """Write to a temporary file and rename it, so a retried task leaves one complete workbook."""
    fs, base_path = get_task_file_system(folder)
    fs.create_dir(base_path)
    temp_path = f"{base_path}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream, ZipFile(
        stream, "w", ZIP_DEFLATED
    ) as workbook:
        for part, xml in _FIXED_PARTS.items():
            workbook.writestr(part, xml)
        with workbook.open("xl/worksheets/sheet1.xml", "w", force_zip64=True) as sheet:
            fragments = chain(
                [f"<worksheet {_MAIN_XMLNS}><sheetData>"],
                rows,
                ["</sheetData></worksheet>"],
            )
            for xml in map("".join, batched(fragments, _ROWS_PER_WRITE)):
                sheet.write(
                    _NEEDS_ESCAPE.sub(
                        lambda match: f"_x{ord(match[0]):04X}_", xml
                    ).encode()
                )
    fs.move(temp_path, f"{base_path}/{name}")
