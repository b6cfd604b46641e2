"""Test reading files by path. All files are synthetic, and some are intentionally corrupt."""

import csv
import gzip
import io
import json
import random
import tracemalloc
from functools import partial

import pytest
from plain_uploads import make_parquet_bytes
from pyarrow.fs import LocalFileSystem
from support import assert_rows, values

from gridspark import CellError, file_source
from gridspark.sources.files import FileOptions, read_file
from gridspark.sources.stored import delimited, json_objects
from gridspark.sources.stored.listing import FileReader


@pytest.fixture
def store(tmp_path):
    def write_files(files):
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name).write_bytes(
                content.encode() if isinstance(content, str) else content
            )

    return write_files


def set_aside(cell):
    rows = cell.set_aside.collect()
    return sorted((row.path.rpartition("/")[2], row.cells or []) for row in rows)


def test_glob_handles_headers_and_rejects_per_file(notebook, store):
    store(
        {
            "cs/a.csv": "id,amount\n1,100\n2,200\n7\n8,9,10\n",
            "cs/deep/_b.csv": "amount;note;id\n300.5;x;3\n",
            "cs/empty.csv": "",
            "cs/latin.csv": b"id,amount\n4,5\n\xe9,6\n",
            "cs/other.txt": "id\n9\n",
        }
    )
    cell = notebook.sql("FROM 'cs/**/*.csv'", file_source("cs/**/*.csv"))
    df = cell.frame.select("id", "amount", "note")
    assert_rows(df, [(1, 100.0, None), (2, 200.0, None), (3, 300.5, "x")])
    ragged_rows = [("a.csv", ["7"]), ("a.csv", ["8", "9", "10"])]
    assert set_aside(cell) == [*ragged_rows, ("empty.csv", []), ("latin.csv", [])]


def test_csv_dialect_detection_includes_rows_at_end_of_file(notebook, store):
    store(
        {
            "r [1].csv": "id,name,n\n1,'x',1\n"
            + "2,y,2\n" * 1500
            + '9999,"Smith, J",100\n'
        }
    )
    df = notebook.table(file_source("r [1].csv")).frame.filter("id <> 2")
    assert_rows(df, [(1, "'x'", 1), (9999, "Smith, J", 100)])


def test_missing_header_is_detected_and_options_take_precedence(notebook, store):
    store({"_u.csv": "1,'tis,5\n2,b,NA\n3,it's,6\n"})
    inferred_df = notebook.table(file_source("_u.csv")).frame
    assert inferred_df.columns == ["column0", "column1", "column2"]
    assert_rows(inferred_df, [(1, "'tis", "5"), (2, "b", "NA"), (3, "it's", "6")])
    query = "SELECT sum(column2) FROM read_csv('_u.csv', nullstr = 'NA', ignore_errors = true)"
    assert values(notebook.sql(query, file_source("_u.csv")).frame) == [11]


@pytest.mark.parametrize(
    "separator, quote, line_end", [(",", '"', "\n"), ("|", "'", "\r\n")]
)
def test_fields_can_span_block_boundaries(
    notebook, store, monkeypatch, separator, quote, line_end
):
    monkeypatch.setattr("gridspark.sources.stored.listing.BLOCK_BYTES", 400)
    rng, buffer = random.Random(1), io.StringIO()
    fragments = ["a", "é", ",", "|", '"', "'", "\n", "\r\n", "\n\n", "1,x\n"]
    notes = [
        "".join(rng.choices(fragments, k=rng.choice([1, 5, 40]))) for _ in range(70)
    ]
    rows = list(enumerate([*notes, "long\n" * 250, "x" * 900, "end\n"]))
    writer = csv.writer(
        buffer, delimiter=separator, quotechar=quote, lineterminator=line_end
    )
    writer.writerows([("n", "note"), *rows])
    store({"big.csv": f"\ufeff{buffer.getvalue()}{line_end}99{separator}5{quote} nail"})
    cell = notebook.table(file_source("big.csv"))
    assert_rows(cell.frame.select("n", "note"), [*rows, (99, f"5{quote} nail")])
    assert set_aside(cell) == []


def test_multibyte_quote_is_not_matched_by_leading_byte_alone(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("gridspark.sources.stored.listing.BLOCK_BYTES", 400)
    rows = [(n, "»§\n«°" * n) for n in range(1, 15)]
    path = tmp_path / "marks.csv"
    with path.open("w", encoding="utf-8", newline="") as csv_file:
        csv.writer(csv_file, delimiter="§", quotechar="«").writerows(
            [("n", "note"), *rows]
        )
    assert_rows(
        read_file(spark, str(path), FileOptions(separator="§", quote="«")).rows, rows
    )


@pytest.mark.parametrize("step", ["dialects", "records", "objects"])
def test_block_read_has_bounded_peak_memory(tmp_path, step):
    size = (path := tmp_path / "notes").write_bytes(
        f'{{"a": "🙂{"x" * 400}"}}\n'.encode() * 10_000
    )
    reader = FileReader(LocalFileSystem())
    read_block = {
        "dialects": partial(delimited._evaluate_block_dialects, reader, ",", "'"),
        "records": partial(delimited._read_block, reader),
        "objects": partial(json_objects._read_block_chunks, reader),
    }[step]
    dialect = {"separator": ",", "quote": "'", "width": 1, "starts_in_field": False}
    tracemalloc.start()
    try:
        count = sum(
            1
            for _ in read_block(
                {"file_id": str(path), "start": 0, "end": size, **dialect}
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert count == (1 if step == "dialects" else 40)
    assert peak_bytes < 3 * size


@pytest.mark.parametrize("block_bytes", [1 << 20, 500], ids=["whole", "in blocks"])
def test_json_layout_is_detected_per_file(notebook, store, monkeypatch, block_bytes):
    monkeypatch.setattr("gridspark.sources.stored.listing.BLOCK_BYTES", block_bytes)
    monkeypatch.setattr("gridspark.sources.stored.json_objects._READ_CHARACTERS", 7)
    store(
        {
            "a.json": json.dumps(
                [{"n": n} for n in range(100)] + [12345.678], indent=1
            ),
            "b.json": "".join(
                f'{{"n": {n}, "more": {{"tag": "é"}}}}\r\n\n' for n in range(40)
            ),
            "cut.json": '{"n": 1}\n' * 80 + '{"n"',
            "trailing.json": '[{"n": 1}] x',
            "words.json": '{"n": NaN}',
        }
    )
    query = "SELECT count(*), sum(n), count(more.tag) FROM '*.json'"
    cell = notebook.sql(query, file_source("*.json"))
    assert_rows(cell.frame, [(140, sum(range(100)) + sum(range(40)), 40)])
    corrupt_files = [(name, []) for name in ("cut.json", "trailing.json", "words.json")]
    assert set_aside(cell) == [("a.json", ["12345.678"]), *corrupt_files]


def test_path_without_readable_files_raises_error(notebook, store):
    store({"cut.csv.gz": gzip.compress(b"n\n1\n" * 50)[:-9]})
    errors = {
        "cut.csv.gz": "ended before",
        "absent.csv": "no file",
        "*.tsv": "No file matches",
    }
    for path, message in errors.items():
        with pytest.raises(CellError, match=message):
            notebook.table(file_source(path))


def test_file_pagination_returns_each_row_once(notebook, store):
    numbers = random.Random(2).sample(range(1500), 1500)
    store(
        {
            f"t [1].parquet/{part}.parquet": make_parquet_bytes(n=numbers[part::5])
            for part in range(5)
        }
    )
    pages = (
        notebook.table(file_source("t [1].parquet"), None, 450, n * 450)
        for n in range(5)
    )
    assert [number for cell in pages for number in values(cell.page)] == list(
        range(1500)
    )
