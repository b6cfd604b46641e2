"""Test saves to folder tables and an embedded warehouse, and file exports."""

import csv
import random
import uuid
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from support import assert_rows, values

from gridspark import FolderDatabase, frame_source
from gridspark.sinks.alignment import align_to_schema, enum_field, uuid_field
from gridspark.sinks.export import export, sanitize_export_name
from gridspark.sinks.save import save, upsert
from gridspark.sinks.schedule import (
    LAST_SCHEDULED_RUN,
    IncrementalSave,
    ReportVariables,
)
from gridspark.sinks.tables import SNAPSHOT_INTERVAL, FolderTable
from gridspark.sources.uploads.workbook import decode_workbook
from gridspark.storage import Folder

NOW = datetime(2025, 2, 1, 12)


def texts(spark, *rows):
    return spark.createDataFrame(list(rows), "amount string, id string")


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "a table"))
    save(
        spark.range(0, 100, numPartitions=4).withColumn("version", F.lit(1)),
        table,
        create=True,
    )
    original_files = set(table.read().inputFiles())
    updates_df = spark.range(99, 101).withColumn("version", F.lit(2))
    result = upsert(updates_df, table, ["id"], ["version"])
    assert (
        result.rows_written == 26
        and len(original_files & set(table.read().inputFiles())) == 3
    )
    assert_rows(table.read(), [(n, 1 + (n >= 99)) for n in range(101)])


def test_opening_table_reads_bounded_number_of_commit_files(
    spark, tmp_path, monkeypatch
):
    table = FolderTable(spark, str(tmp_path))
    table.create(spark.range(1).schema)
    staged = table.stage(spark.range(1))
    for i in range(70):
        table.publish(staged, overwrite=i == 60, token=f"save {i}")

    reads, read_text = [], Folder.read_text
    monkeypatch.setattr(
        Folder, "read_text", lambda *args: reads.append(args) or read_text(*args)
    )
    reopened = FolderTable(spark, str(tmp_path))
    assert reopened.read().count() == 10
    assert [reopened.has_token(f"save {n}") for n in (0, 15, 62, 63, 69, 70)] == [
        True
    ] * 5 + [False]
    assert len(reads) <= SNAPSHOT_INTERVAL


def test_align_to_schema_fills_required_columns_and_is_idempotent(spark):
    schema_ddl = "n decimal(4,1), ok boolean, s string, b binary, d date, t timestamp_ntz, tags array<int>"
    schema = StructType(
        [
            StructField(field.name, field.dataType, False)
            for field in StructType.fromDDL(schema_ddl)
        ]
    )
    schema.add(enum_field("kind", ["x", "y"], nullable=False)).add(
        uuid_field("key", nullable=False)
    )
    aligned_df = align_to_schema(
        spark.createDataFrame([("Y", [1]), ("y", None)], "kind string, d array<int>"),
        schema,
        NOW,
    )
    defaults = Decimal(0), False, "", b"", NOW.date(), NOW, []
    assert_rows(aligned_df.drop("key"), [(*defaults, "x"), (*defaults, "y")])
    assert len({uuid.UUID(key) for key in values(aligned_df, "key")}) == 2
    assert_rows(align_to_schema(aligned_df, schema), aligned_df.collect())


def test_table_names_do_not_allow_path_traversal(spark, tmp_path):
    table = FolderDatabase(str(tmp_path / "lake")).table(spark, "..", "../outside")
    save(spark.range(1), table, create=True)
    assert [path.name for path in tmp_path.iterdir()] == ["lake"] and values(
        table.read()
    ) == [0]


def test_incremental_save_recovers_from_interrupted_run(spark, tmp_path):
    def make_incremental_save():
        variables = ReportVariables(spark, str(tmp_path / "variables"))
        return IncrementalSave(
            FolderTable(spark, str(tmp_path / "table")), variables, "day"
        )

    source_df = spark.createDataFrame(
        [(date(2024, 1, day),) for day in range(1, 10)], "day date"
    )
    FolderTable(spark, str(tmp_path / "table")).create(source_df.schema)
    assert make_incremental_save().run(source_df, datetime(2024, 1, 3)) == 2
    assert make_incremental_save().run(source_df, datetime(2024, 1, 4), "logic") is None
    assert make_incremental_save().write(source_df, datetime(2024, 1, 6)) == 3
    assert make_incremental_save().run(source_df, datetime(2024, 1, 8)) == 2
    assert make_incremental_save().run(source_df, datetime(2024, 1, 7)) == 0
    assert_rows(FolderTable(spark, str(tmp_path / "table")).read(), source_df.take(7))


def test_variables_persist_and_last_scheduled_run_cannot_be_removed(spark, tmp_path):
    variables = ReportVariables(spark, str(tmp_path))
    for name in ("a", "b", LAST_SCHEDULED_RUN):
        variables.set(name, "größe")
    variables.unset("a", LAST_SCHEDULED_RUN)
    assert ReportVariables(spark, str(tmp_path)).all() == {
        "b": "größe",
        LAST_SCHEDULED_RUN: "größe",
    }
    variables.clear()
    assert list(variables.all()) == [LAST_SCHEDULED_RUN]


@pytest.mark.parametrize("extension", ["csv", "xlsx"])
def test_export_round_trips_arbitrary_strings(spark, tmp_path, extension):
    rng, fragments = (
        random.Random(7),
        ['"', ",", "\\", "\n", "\r\n", "\r", "\t", " ", "#", "NULL", "é🙂"],
    )
    fragments += ["<&>", "\x01", "_x0041_"]
    inputs = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(1500)),
        "x" * 70_000,
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 120)
    rows = [(first, last, timestamp) for first, last in zip(inputs, reversed(inputs))]
    df = spark.createDataFrame(rows, "`a,b` string, c string, at timestamp_ntz").select(
        "`a,b`", "at", "c"
    )
    assert_rows(
        export(df, str(tmp_path), "_odd text", extension).read(spark), df.collect()
    )


def read_exported_lines(export_result):
    """Return the parsed CSV rows of each part file, ordered by file name."""
    return [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(Path(export_result.path).glob("part-*"))
    ]


def test_export_is_complete_and_sorted_across_files(
    spark, notebook, tmp_path, at_scale
):
    notebook.bind(
        "numbers",
        spark.range(500).selectExpr("id", "array(id) AS list", "NULL AS void"),
    )
    result = notebook.export(
        frame_source("numbers"),
        {"sort": {"column": "id", "direction": "desc"}},
        folder=str(tmp_path),
    )
    files = read_exported_lines(result)
    assert len(files) > 1 and {tuple(lines[0]) for lines in files} == {
        ("id", "list", "void")
    }
    assert [line for lines in files for line in lines[1:]] == [
        [str(n), f"[{n}]", ""] for n in reversed(range(500))
    ]


def test_empty_export_includes_header(spark, tmp_path):
    assert read_exported_lines(export(spark.range(0), str(tmp_path))) == [[["id"]]]


def test_single_column_export_preserves_null_rows(spark, tmp_path):
    assert_rows(
        export(spark.createDataFrame([(None,), (1,)], "n int"), str(tmp_path)).read(
            spark
        ),
        [(None,), (1,)],
    )


def test_xlsx_export_splits_workbooks_at_sheet_row_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gridspark.sinks.workbooks.SHEET_ROWS", 4)
    result = export(
        spark.range(0, 18, numPartitions=2), str(tmp_path), extension="xlsx"
    )
    workbooks = [
        decode_workbook(path.read_bytes(), None)
        for path in sorted(Path(result.path).iterdir())
    ]
    assert [header for header, _ in workbooks] == [["id"]] * 6
    assert [cells for _, rows in workbooks for _, cells, _ in rows] == [
        [str(n)] for n in range(18)
    ]
    assert export(spark.range(0), str(tmp_path), extension="xlsx").read(spark).isEmpty()


def test_xlsx_export_preserves_values_exceeding_cell_limits(spark, tmp_path):
    rows = [
        (2**53 + 1, Decimal("12345678901234567.89"), datetime.max, "🙂" * 40_000),
        (-7, Decimal("0.10"), datetime(1890, 1, 1, 5), "x" * 32_767),
    ]
    df = spark.createDataFrame(
        rows, "n bigint, d decimal(20,2), at timestamp_ntz, text string"
    )
    result = export(df.coalesce(1), str(tmp_path), extension="xlsx")
    assert_rows(result.read(spark), rows)
    (path,) = Path(result.path).iterdir()
    (_, large, large_types), (_, normal, normal_types) = decode_workbook(
        path.read_bytes(), None
    )[1]
    assert (
        max(len(cell.encode("utf-16-le")) // 2 for cell in large + normal if cell)
        == 32_767
    )
    assert (large_types[:2], normal_types[:2]) == (
        ["sheet_string"] * 2,
        ["sheet_number"] * 2,
    )


def test_xlsx_export_preserves_sort_order_across_workbooks(spark, tmp_path, at_scale):
    result = export(
        spark.range(200).orderBy(F.desc("id")), str(tmp_path), extension="xlsx"
    )
    paths = sorted(Path(result.path).iterdir())
    records = [
        record
        for path in paths
        for record in decode_workbook(path.read_bytes(), None)[1]
    ]
    assert len(paths) > 1 and [int(cells[0]) for _, cells, _ in records] == [
        *reversed(range(200))
    ]


def test_sanitize_export_name():
    assert sanitize_export_name(" ../Größe: Q1-2024! ") == "Größe Q1-2024"
    assert sanitize_export_name("x" * 200) == "x" * 100
    assert uuid.UUID(sanitize_export_name("?!")) != uuid.UUID(
        sanitize_export_name(None)
    )
