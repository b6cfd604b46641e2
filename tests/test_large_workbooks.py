"""Test large sheets and many workbooks. All are synthetic; some are intentionally corrupt."""

import tracemalloc

import pytest
from plain_uploads import make_workbook_bytes
from pyspark.sql import functions as F
from support import values

from gridspark.sources.files import read_workbook_records
from gridspark.sources.uploads import records
from gridspark.sources.uploads.workbook import decode_workbook

ROW_COUNT = 20_000
TEXT = "the same words " * 10


def make_large_workbook(trailing_xml=""):
    text_cell = f'<c t="inlineStr"><is><t>{TEXT}</t></is></c>'
    rows = "".join(
        f"<row><c><v>{n}</v></c>{text_cell}</row>" for n in range(ROW_COUNT + 1)
    )
    return make_workbook_bytes({"Long": rows + trailing_xml}, "")


def test_workbooks_are_evenly_distributed_across_partitions(spark, tmp_path):
    num_partitions = spark.sparkContext.defaultParallelism
    for i in range(num_partitions * 10):
        (tmp_path / f"{i}.xlsx").write_bytes(make_workbook_bytes({"Empty": ""}, ""))
    counts_df = (
        read_workbook_records(spark, str(tmp_path))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert values(counts_df.select("count")) == [10] * num_partitions


def test_decode_workbook_streams_rows_with_bounded_memory():
    content = make_large_workbook()
    tracemalloc.start()
    try:
        count = sum(1 for _ in decode_workbook(content, None)[1])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert count == ROW_COUNT and peak_bytes < 1 << 20


@pytest.mark.parametrize(
    "buffered_bytes, expected_passes", [(1 << 20, 1), (1 << 10, 2)]
)
def test_large_sheet_yields_all_rows_or_none(
    monkeypatch, buffered_bytes, expected_passes
):
    decode_calls, decode = [], records._decode
    monkeypatch.setattr(
        records, "_decode", lambda file: decode_calls.append(1) or decode(file)
    )
    monkeypatch.setattr(records, "_BATCH_BYTES", 1 << 10)
    monkeypatch.setattr(records, "_BUFFERED_BYTES", buffered_bytes)

    def read_rows(content):
        chunks = records._chunks(
            {"content": content, "format": "xlsx", "sheet_name": None}
        )
        return [
            (error, *row.values())
            for _, error, rows in chunks
            for row in rows.to_pylist()
        ]

    cell_types = ["sheet_number", "sheet_string"]
    expected = [
        (None, n + 1, [str(n), TEXT], cell_types) for n in range(1, ROW_COUNT + 1)
    ]
    assert read_rows(make_large_workbook()) == [(None, 0, None, None), *expected]
    assert len(decode_calls) == expected_passes
    ((error, *file_row),) = read_rows(make_large_workbook("<row>"))
    assert "mismatched tag" in error and file_row == [0, None, None]
