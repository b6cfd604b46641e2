"""Tests for warehouse, bucket and folder catalog trees, and for catalog search."""

import uuid

import pytest
from pyspark.sql import functions as F
from support import assert_rows, values

from gridspark import CellError, Notebook, ObjectStore
from gridspark.catalog import folders, types
from gridspark.catalog.buckets import build_bucket_tree
from gridspark.catalog.search import search_nodes
from gridspark.catalog.tree import build_catalog_tree

TABLE_KEY_SCHEMA = "connector_id string, table_schema string, table_name string"


def test_nodes_with_same_path_have_distinct_ids(spark):
    connectors = [
        ("pg", "postgres", None),
        ("bq", "bigquery", "p"),
        ("my", "mysql", "m"),
    ]
    tables = [
        ("pg", "a/b", "c"),
        ("pg", "a", "b/c"),
        ("pg", "pg_toast", "t"),
        ("my", "s", "t"),
    ]
    tables_without_columns = [("pg", "only bare", "t"), ("bq", "s", "bare")]
    tree = build_catalog_tree(
        spark.createDataFrame(
            connectors, "connector_id string, engine string, database_name string"
        ),
        spark.createDataFrame(
            (tables + tables_without_columns) * 2, TABLE_KEY_SCHEMA
        ).selectExpr("*", "'View' AS table_type", "'' AS description"),
        spark.createDataFrame(tables * 2, TABLE_KEY_SCHEMA).selectExpr(
            "*", "'id' AS column_name", "'' AS data_type", "'' AS description"
        ),
    ).collect()
    assert sorted(node.path for node in tree) == [
        "",
        "/a",
        "/a/b",
        *["/a/b/c"] * 2,
        *["/a/b/c/id"] * 2,
        "p",
        "p/s",
        "p/s/bare",
    ]
    paths_by_id = {node.node_id: node.path for node in tree}
    assert len(paths_by_id) == len(tree) and all(
        paths_by_id.get(node.parent_id) == node.parent_path for node in tree
    )


@pytest.mark.parametrize(
    "label, cases",
    [
        (
            types.semantic_type,
            [
                ("postgres", "INTERVAL", "NUMBER"),
                ("snowflake", "number(38,0)", "STRING"),
                ("clickhouse", "LowCardinality(Nullable(UInt8))", "NUMBER"),
                ("clickhouse", "Decimal(9, 2)", "STRING"),
                ("bigquery", "", None),
            ],
        ),
        (
            types.read_type,
            [
                ("postgres", "_int4", None),
                ("postgres", "int4[]", "bigint"),
                ("databricks", "DECIMAL(10 , 0)", "decimal(10,0)"),
                ("databricks", "numeric(5,1)", "decimal(38,18)"),
                ("databricks", None, "string"),
            ],
        ),
    ],
)
def test_type_name_mapping(spark, label, cases):
    df = spark.createDataFrame(
        [case[:2] for case in cases], "engine string, name string"
    )
    assert_rows(df.select("*", label(F.col("engine"), F.col("name"))), cases)


def test_builds_bucket_tree_from_object_keys(spark):
    connector_id = uuid.uuid4()
    sizes_by_key = {
        "b/lake/": 0,
        "b/lake/x//y.csv": 1,
        "b/lake/x/y.csv": 2,
        "b/lake/x": 3,
        "b/lake/empty/": 0,
        "stray": 4,
    }
    objects_df = spark.createDataFrame(
        [(str(connector_id), key, size, None) for key, size in sizes_by_key.items()],
        "connector_id string, object_key string, size_bytes long, modified_at timestamp_ntz",
    )
    stores_df = spark.createDataFrame(
        [(str(connector_id), "b", "lake//")],
        "connector_id string, bucket_name string, path_prefix string",
    )
    expected = [
        ("x", "directory", None, None),
        ("x", "file", 3, None),
        ("empty", "directory", None, None),
    ]
    expected += [
        ("x/y.csv", "file", 2, str(uuid.uuid5(connector_id, "x"))),
        ("stray", "file", 4, None),
    ]
    assert_rows(
        build_bucket_tree(objects_df, stores_df).select(
            "path", "node_type", "size_bytes", "parent_id"
        ),
        expected,
    )


def test_list_folder_returns_all_entries_up_to_max_depth(spark, tmp_path):
    root = tmp_path / "100% größe"
    for name in (
        "empty folder",
        "a/b/c/d",
        *(f"wide/{i}" for i in range(folders.FOLLOWED_DIRECTORIES + 20)),
    ):
        (root / name).mkdir(parents=True)
    for folder in (root, root / "a/b/c", *(root / "wide").iterdir()):
        (folder / "_zero.csv").touch()
    listing_df = folders.list_folder(spark, str(root), max_depth=2)
    expected = [
        (
            f"/{path.relative_to(root)}",
            0 if path.is_file() else None,
            "text/csv" if path.is_file() else None,
        )
        for path in root.rglob("*")
        if len(path.relative_to(root).parts) <= 3
    ]
    assert_rows(listing_df.select("path", "size_bytes", "mime_type"), expected)
    assert folders.list_folder(spark, str(root / "empty folder")).isEmpty()


@pytest.mark.parametrize("name", ["absent", "file"])
def test_list_folder_rejects_non_directory_paths(spark, tmp_path, name):
    (tmp_path / "file").touch()
    with pytest.raises(CellError, match="not a directory"):
        folders.list_folder(spark, str(tmp_path / name))


@pytest.fixture
def search(spark):
    keys = [
        "b/k (1).csv",
        "b/k (1).csv",
        "b/K (2).csv",
        "b/\u212a (3).csv",
        "b/k (folder)/",
        "b/k (folder)/other",
    ]
    objects_df = spark.createDataFrame(
        [("s", key) for key in keys], "connector_id string, object_key string"
    )
    uploads_df = spark.createDataFrame(
        [("a/b/c/k (/k (deep).csv",)], "file_path string"
    )
    tables_df = spark.createDataFrame(
        [("w", "k (", "t"), ("w", "s", "bank (old)")], TABLE_KEY_SCHEMA
    )
    return lambda query, **options: sorted(
        values(
            search_nodes(query, objects_df, uploads_df, tables_df, **options), "path"
        )
    )


def test_search_matches_node_names_literally(search):
    assert search("K (") == ["/a/b/c/k (", "b/K (2).csv", "b/k (1).csv", "s/bank (old)"]


def test_search_options(search):
    assert search("*", source_type="s3bucket", max_results=2) == [
        "b/K (2).csv",
        "b/k (1).csv",
    ]
    assert len(search("*", source_type="s3bucket", max_results=5000)) == 4
    with pytest.raises(CellError, match="blank"):
        search("  ")


def test_result_type_maps_parameterized_types_to_chart_types(spark):
    expected = [
        ("clickhouse", "Nullable(Decimal(18, 2))", "NUMBER"),
        ("clickhouse", "FixedString(16)", "STRING"),
        ("clickhouse", "Bool", "NUMBER"),
        ("bigquery", "NUMERIC(12, 2)", "NUMBER"),
        ("bigquery", "BOOL", "STRING"),
        ("snowflake", "TIMESTAMP_NTZ(9)", "DATE"),
        ("mysql", "decimal(9,2)", "NUMBER"),
    ]
    columns_df = spark.createDataFrame(
        expected, "engine string, name string, label string"
    )
    result_type_col = types.result_type(F.col("engine"), F.col("name"))
    assert_rows(columns_df.withColumn("label", result_type_col), expected)


def test_notebook_browses_and_searches_object_stores_and_files(
    spark, tmp_path, monkeypatch
):
    for path in (
        "store/raw/2024/report.csv",
        "store/raw/a.csv",
        "files/docs/report.md",
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("x")
    monkeypatch.setattr(
        ObjectStore, "address", lambda store, path: f"{tmp_path}/store/{path}"
    )
    notebook = Notebook(
        spark, {"s3": ObjectStore("lake", "team/")}, files=f"{tmp_path}/files"
    )

    roots_df = notebook.browse().select("source", "name", "node_type")
    assert_rows(
        roots_df, [("s3bucket", "lake", "root"), ("runtime", "docs", "directory")]
    )
    children_df = notebook.browse("/raw/", "s3bucket", "s3").select(
        "path", "node_type", "size_bytes"
    )
    assert_rows(
        children_df, [("raw/2024", "directory", None), ("raw/a.csv", "file", 1)]
    )
    assert notebook.browse("raw", "s3bucket", "unknown").isEmpty()
    assert notebook.browse("absent", "runtime").isEmpty()
    matched_paths = values(notebook.search("REPORT"), "path")
    assert sorted(matched_paths) == ["/docs/report.md", "lake/team/raw/2024/report.csv"]
