"""Tests for reading uploaded files. All files are synthetic, and some are deliberately corrupt."""

import gzip
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from plain_uploads import make_parquet_bytes, make_workbook_bytes
from pyspark.sql.types import StructType
from support import INF, NAN, assert_rows, values

from gridspark import CellError, file_source
from gridspark.sources.uploads import records
from gridspark.sources.uploads.columns import (
    profile_files,
    read_records_for_sql,
    apply_schema,
)
from gridspark.sources.uploads.parquet import read_parquet_columns
from gridspark.sources.uploads.unknown import DelimitedUploads

SHEET_XML = """
    <row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c>
        <c r="AA1" t="str"><v>day</v></c></row>
    <row r="2"><c><f>1+1</f><v>2</v></c><c t="s"><v>2</v></c><c r="AA2" s="1"><v>45356</v></c></row>
    <row r="5"><c r="A5" t="e"><v>#DIV/0!</v></c>
        <c r="AA5" t="inlineStr"><is><t>2024-01-01</t></is></c></row>
    <row><c r="A6"><v>2.5</v></c><c r="B6" t="s"><v>0</v></c><c r="AA6" s="1"><v>1</v></c></row>
"""
SHARED_STRINGS_XML = (
    "<si><t>n</t></si><si><t>text</t></si>"
    "<si><r><t> rich</t></r><r><t>_x000D_</t></r><rPh><t>no</t></rPh></si>"
)
WORKBOOK = make_workbook_bytes({"Empty": "", "Costs": SHEET_XML}, SHARED_STRINGS_XML)


@pytest.fixture
def files(spark):
    def make_files_df(*uploads):
        rows = [(file_id, *upload, None)[:4] for file_id, upload in enumerate(uploads)]
        return spark.createDataFrame(
            rows, "file_id int, file_path string, content binary, sheet_name string"
        )

    return make_files_df


def read(files_df, schema_ddl):
    """Return the typed DataFrame and the sorted (file_id, record_no) pairs of rejected records."""
    records_df = records.read_records(files_df)
    rejected = sorted(
        (row.file_id, row.record_no) for row in records.set_aside(records_df).collect()
    )
    return apply_schema(records_df, StructType.fromDDL(schema_ddl)), rejected


def test_delimited_files_use_per_file_headers(files):
    typed_df, rejected = read(
        files(
            (
                "a.CSV",
                '\ufeff"n",text\r\n1,"a,""b""\r\n\\"\r\n\r\n2\r\nx,""\r\n'.encode(),
            ),
            ("b.tsv.gz", gzip.compress(b"text\tN\ttext\n first \t5\tsecond\n")),
            ("cut.csv.gz", gzip.compress(b"n\n1\n" * 50)[:-9]),
            ("empty.csv", b""),
            ("latin.csv", b"text\n\xe9\n"),
            ("ignored.csv.bak", b"n\n1\n"),
        ),
        "n bigint, text string",
    )
    assert_rows(
        typed_df,
        [(0, 1, 1, 'a,"b"\r\n\\'), (0, 3, None, None), (1, 1, None, " first ")],
    )
    assert rejected == [(0, 2), (2, 0), (3, 0), (4, 0)]


def test_large_file_is_fully_read_or_fully_rejected(files):
    compressed = gzip.compress(
        b"n\n" + b"\n".join(b"%d" % number for number in range(70_000))
    )
    typed_df, rejected = read(
        files(("whole.csv.gz", compressed), ("cut.csv.gz", compressed[:-20])),
        "n bigint",
    )
    assert_rows(typed_df.groupBy("file_id").sum("n"), [(0, sum(range(70_000)))])
    assert rejected == [(1, 0)]


def test_json_values_must_match_column_type(files):
    valid_json = b'{"n": 1, "x": 2, "ok": true, "text": ""}'
    mistyped_json = b'{"n": "1", "x": "2", "ok": "true", "text": 5}'
    typed_df, rejected = read(
        files(
            ("a.json", b" [%s,\n %s]" % (valid_json, mistyped_json)),
            ("b.json", b'{"n": 1.0, "x": 1e2, "more": {"n": 3}}\r\n\r\n7\n{}'),
            ("trailing.json", b'{"n": 1}\n{"n": 2} x'),
            ("cut.json", b'[{"n": 1}, {"n"'),
            ("empty.json", b""),
            ("none.json", b"[]"),
            (
                "repeated key.json",
                b'{"n": 4, "text": "a", "text": "a", "z": {"k": 1, "k": 2}}',
            ),
            ("cut.json.gz", gzip.compress(valid_json)[:-9]),
            ("whole.json.gz", gzip.compress(valid_json)),
        ),
        "n bigint, x double, ok boolean, text string",
    )
    all_nulls = (None,) * 4
    expected = [
        (0, 1, 1, 2.0, True, ""),
        (0, 2, *all_nulls),
        (1, 1, None, 100.0, None, None),
        (1, 3, *all_nulls),
    ]
    assert_rows(
        typed_df, [*expected, (6, 1, 4, None, None, "a"), (8, 1, 1, 2.0, True, "")]
    )
    assert rejected == [(1, 2), (2, 0), (3, 0), (4, 0), (7, 0)]


def test_parquet_readers_handle_schema_drift(files):
    double_parquet = make_parquet_bytes(
        x=[0.1 + 0.2, NAN, -INF, None], text=["", None, "é", "a"], tags=[[1]] * 4
    )
    decimal_parquet = make_parquet_bytes(day=[date(2024, 3, 5)], x=[Decimal("19.99")])
    files_df = files(
        ("a.parquet", double_parquet),
        ("b.PARQUET", decimal_parquet),
        ("cut.parquet", double_parquet[:-5]),
    )
    typed_df, rejected = read(files_df, schema_ddl := "x double, text string, day date")
    columnar_df = read_parquet_columns(files_df, StructType.fromDDL(schema_ddl))
    valid_df = columnar_df.filter("problem IS NULL").drop("problem")
    assert_rows(valid_df, typed_df.drop("record_no").collect())
    assert values(columnar_df.filter("problem IS NOT NULL")) == [2]
    expected = [
        (0.1 + 0.2, "", None),
        (NAN, None, None),
        (-INF, "é", None),
        (None, "a", None),
    ]
    assert_rows(
        typed_df.drop("file_id", "record_no"),
        [*expected, (19.99, None, date(2024, 3, 5))],
    )
    assert 0.1 + 0.2 in values(typed_df, "x") and rejected == [(2, 0)]


def test_reads_workbook_cells(files):
    files_df = files(
        ("a.xlsx", WORKBOOK, "Costs"),
        ("b.xlsx", WORKBOOK),
        ("c.xlsx", WORKBOOK, "costs"),
        ("d.xlsx", WORKBOOK[:99]),
    )
    typed_df, rejected = read(files_df, "n bigint, text string, day date")
    assert_rows(
        typed_df,
        [
            (0, 2, 2, " rich\r", date(2024, 3, 5)),
            (0, 5, None, None, None),
            (0, 6, None, "n", date(1899, 12, 31)),
        ],
    )
    assert rejected == [(2, 0), (3, 0)]
    assert_rows(
        records.list_sheets(files_df).filter("file_id > 1"),
        [(2, 0, "Empty"), (2, 1, "Costs")],
    )


def test_sql_records_expose_per_file_columns_and_errors(files):
    files_df = files(
        ("a.csv", b"k,k,v\n1,2,3\n"),
        ("b.json", b'{"z": [1]}'),
        ("c.md", b"#"),
        ("d.xlsx", WORKBOOK, "Q9"),
    )
    rows = read_records_for_sql(files_df, StructType()).collect()
    assert sorted(sorted(row.fields.items()) for row in rows if row.fields) == [
        [("k", "1"), ("v", "3")],
        [("z", "[1]")],
    ]
    errors_by_status = {row.status: row.problem for row in rows}
    assert errors_by_status == {
        "ok": None,
        "unsupported": records.UNSUPPORTED_EXTENSION_ERROR,
        "unreadable": "the workbook has no sheet 'Q9'",
    }


def test_profile_includes_columns_of_header_only_file(files):
    profile_df = profile_files(
        records.read_records(files(("a.csv", b"a,b\n"), ("b.csv", b'n\n1_0\n""\n')))
    )
    expected = [(0, "a", 0, "STRING"), (0, "b", 0, "STRING"), (1, "n", 1, "NUMBER")]
    assert_rows(
        profile_df.select("file_id", "column_name", "value_count", "semantic_type"),
        expected,
    )


def test_unknown_layouts_are_detected(files):
    uploads = DelimitedUploads(
        files(
            (
                "semicolons",
                b"id;price;at\n1;1,5;2024-01-01\n2;2,5;2024-01-02 10:00:00\nbroken\n",
            ),
            ("no header.dat", gzip.compress(b"1|'a|b'|true\n2.5|'c'|FALSE\n")),
            ("one column.txt", b"zip\n01234\n99999\n"),
            ("a.json", b'\n[{"a": 1, "b": 2}]'),
            ("picture.csv", b"\x89PNG\r\n"),
            ("brackets.csv", b"[id],amount\n1,2\n"),
        )
    )
    expected = [
        (
            0,
            ";",
            '"',
            True,
            ["id", "price", "at"],
            ["bigint", "string", "timestamp_ntz"],
        ),
        (
            1,
            "|",
            "'",
            False,
            ["column0", "column1", "column2"],
            ["double", "string", "boolean"],
        ),
        (2, ",", '"', True, ["zip"], ["string"]),
        (5, ",", '"', True, ["[id]", "amount"], ["bigint", "bigint"]),
    ]
    assert_rows(uploads.layouts(), expected)
    assert_rows(
        uploads.set_aside().select("file_id", "record_no"), [(0, 3), (3, 0), (4, 0)]
    )
    headerless_df = uploads.records().filter("file_id = 1").select("record_no", "cells")
    assert_rows(headerless_df, [(1, ["1", "a|b", "true"]), (2, ["2.5", "c", "FALSE"])])


@pytest.mark.parametrize(
    "name, content",
    [
        ("plain.csv", b'n,text\n1,"a""b"\n2,\n'),
        ("team's costs.CSV", b'n;text\r\n1;"a""b"\r\n2;\r\n'),
        ("tabs.tsv.gz", gzip.compress(b'n\ttext\n1\t"a""b"\n2\t\n')),
        ("lines.json", b'{"n": 1, "text": "a\\"b"}\n{"n": 2}\n'),
        ("array.json", b'[\n{"n": 1, "text": "a\\"b"},\n{"n": 2}]'),
        ("table.parquet", make_parquet_bytes(n=[1, 2], text=['a"b', None])),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_notebook_cells_read_from_file_source(notebook, tmp_path, name, content):
    (tmp_path / name).write_bytes(content)
    assert_rows(notebook.table(file_source(name)).frame, [(1, 'a"b'), (2, None)])
    query = "SELECT sum(n) FROM '{}'".format(name.replace("'", "''"))
    assert values(notebook.sql(query, file_source(name)).frame) == [3]


def test_reads_multiline_fields_late_in_file(notebook, tmp_path):
    (tmp_path / "late.csv").write_text("n,text\n" + "1,a\n" * 2000 + '2,"b\nc"\n')
    assert_rows(
        notebook.sql(
            "SELECT DISTINCT * FROM 'late.csv'", file_source("late.csv")
        ).frame,
        [(1, "a"), (2, "b\nc")],
    )


def test_notebook_cells_read_from_workbook_sheet(notebook, tmp_path):
    (tmp_path / "book.xlsx").write_bytes(
        make_workbook_bytes(
            {"Empty": "", "Costs": SHEET_XML.replace("45356", "45356.75")},
            SHARED_STRINGS_XML,
        )
    )
    sheet_df = notebook.table(file_source("book.xlsx", "Costs")).frame
    assert sheet_df.dtypes == [
        ("n", "double"),
        ("text", "string"),
        ("day", "timestamp_ntz"),
    ]
    max_day_result = notebook.sql(
        "SELECT max(day) FROM read_xlsx('book.xlsx', sheet='Costs', ignore_errors=true)",
        file_source("book.xlsx"),
    )
    assert values(max_day_result.frame) == [datetime(2024, 3, 5, 18)]
    with pytest.raises(CellError, match="no sheet 'Q9'"):
        notebook.table(file_source("book.xlsx", "Q9"))


def test_unsupported_extensions_are_rejected(notebook):
    with pytest.raises(
        CellError, match=r"\.csv, \.tsv, \.gz, \.json, \.parquet and \.xlsx"
    ):
        notebook.table(file_source("notes.md"))


def test_batch_size_is_bounded_for_many_small_files(files, monkeypatch):
    files_df, captured_funcs = files(), []
    original_map_in_arrow = type(files_df).mapInArrow
    monkeypatch.setattr(
        type(files_df),
        "mapInArrow",
        lambda *args: captured_funcs.append(args[1]) or original_map_in_arrow(*args),
    )
    records.read_records(files_df, records.DELIMITED_FORMATS)
    (decode_partition,) = captured_funcs
    upload = {"format": "csv", "sheet_name": None, "content": b"n\n1\n"}
    input_batch = pa.RecordBatch.from_pylist(
        [{"file_id": n, **upload} for n in range(2000)]
    )
    output_batches = list(decode_partition(iter([input_batch])))
    assert max(map(len, output_batches)) <= 128
    chunks = pa.Table.from_batches(output_batches).to_pylist()
    actual = [
        (chunk["file_id"], row["cells"]) for chunk in chunks for row in chunk["records"]
    ]
    assert actual == [(n, cells) for n in range(2000) for cells in (None, ["1"])]
