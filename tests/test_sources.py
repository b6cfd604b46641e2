"""Tests for warehouses, object stores and the result cache. All credentials are dummy values."""

import json
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    NullType,
    TimestampNTZType,
)
from support import INF, NAN, assert_rows, values

from gridspark import Notebook, ObjectStore, ResultCache
from gridspark.sinks.column_types import column_type
from gridspark.sinks.save import save
from gridspark.sources.datasource import file_source, frame_source
from gridspark.sources.engines import ENGINES
from gridspark.sources.statement_text import is_query, parse_sort_keys
from gridspark.sources.warehouse import ResultColumn

SECRET = "made-up-secret"
CONNECTION_DETAILS = {
    "host": "db.example",
    "port": 5432,
    "database": "sales",
    "user_name": "me",
    "password": SECRET,
}
ROWS = [
    (
        n or None,
        f"it's \\ {n}\n",
        [0.5, NAN, INF][n % 3],
        datetime(2024, 3, 10, 2, 30, 0, n),
    )
    for n in range(250)
]


@pytest.mark.parametrize(
    "sql, keys",
    [
        (
            'SELECT * FROM t ORDER BY 2 DESC NULLS LAST, "A" LIMIT 5',
            ['"b" DESC NULLS LAST', '"a"'],
        ),
        ("SELECT a, rank() OVER (ORDER BY a) AS b FROM t WHERE c = 'ORDER BY a'", None),
        ("SELECT a, b FROM t ORDER BY a, abs(b)", []),
    ],
)
def test_parses_top_level_sort_keys(sql, keys):
    assert (
        is_query(sql) and parse_sort_keys(sql, ["a", "b"], ENGINES["postgres"]) == keys
    )
    assert not is_query(f"WITH gone AS (DELETE FROM t RETURNING *) {sql}")


@pytest.mark.parametrize(
    "type_name, code, precision, as_text",
    [
        ("jsonb", 1111, 0, True),
        ("UUID", 12, 36, True),
        ("NULL", 0, 0, True),
        ("BIGNUMERIC", 2, 76, True),
        ("NUMERIC", 2, 38, False),
    ],
)
def test_reads_unsupported_types_as_text(type_name, code, precision, as_text):
    assert (
        ResultColumn("c", type_name, code, precision, True).is_read_as_text == as_text
    )


def test_maps_spark_types_to_warehouse_column_types():
    dtypes = [DecimalType(9, 2), TimestampNTZType(), ArrayType(LongType()), NullType()]
    assert [column_type("postgres", dtype) for dtype in dtypes] == [
        "DECIMAL(9,2)",
        "TIMESTAMP WITH TIME ZONE",
        "JSONB",
        "TEXT",
    ]
    assert [column_type("clickhouse", dtype) for dtype in dtypes] == [
        "String",
        "DateTime",
        "String",
        "String",
    ]


def test_object_store_builds_s3a_uri_and_hides_secret():
    store = ObjectStore(
        "lake",
        "team data/",
        "https://objects.example",
        virtual_hosted=False,
        secret_key=SECRET,
    )
    assert store.address("/2024/a.csv") == "s3a://lake/team data/2024/a.csv"
    assert store.reader_options()["fs.s3a.bucket.lake.path.style.access"] == "true"
    assert SECRET not in repr(store)


def test_cells_read_from_an_object_store(spark, tmp_path, monkeypatch):
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "a.csv").write_text("n\n1\n2\n")
    monkeypatch.setattr(
        ObjectStore, "address", lambda store, path: str(tmp_path / path)
    )
    cell = Notebook(spark, {"s3": ObjectStore("lake")}).sql(
        "SELECT sum(n) FROM 'a.csv'", file_source("2024/a.csv", store="s3")
    )
    assert values(cell.frame) == [3]


def test_cache_entries_expire_and_can_be_invalidated(spark, tmp_path):
    def request(now, key="k", rows=1):
        cache = ResultCache(spark, str(tmp_path), clock=lambda: now)
        df, cache_info = cache.get_or_compute(key, lambda: spark.range(now, now + rows))
        return cache_info.status, *values(df)

    assert [request(now) for now in (0, 3600, 3601, 3602)] == [
        ("miss", 0),
        ("hit", 0),
        ("miss", 3601),
        ("hit", 3601),
    ]
    assert [request(1, "empty", rows=0), request(2, "empty"), request(3, "empty")] == [
        ("miss",),
        ("miss", 2),
        ("hit", 2),
    ]
    ResultCache(spark, str(tmp_path)).drop("k")
    assert [request(3603), request(4, "empty")] == [("miss", 3603), ("hit", 2)]
    ResultCache(spark, str(tmp_path)).clear()
    assert [request(3604), request(5, "empty")] == [("miss", 3604), ("miss", 5)]


def test_cached_result_preserves_row_order(spark, tmp_path, at_scale):
    padded_df = (
        spark.range(300).selectExpr("id", "sequence(0, id) AS padding").repartition(5)
    )
    cache = ResultCache(spark, str(tmp_path))
    cached_df, _ = cache.get_or_compute("k", lambda: padded_df.orderBy("id"))
    assert values(cached_df) == list(range(300))


def test_cache_hit_skips_source_read_and_dataframe_sources_bypass_cache(
    spark, tmp_path
):
    notebook = Notebook(
        spark, files=str(tmp_path), cache=ResultCache(spark, str(tmp_path / "cache"))
    )
    (tmp_path / "a.json").write_text('{"n": 1}')
    notebook.sql("SELECT n, n, NULL AS void FROM 'a.json'", file_source("a.json"))
    (tmp_path / "a.json").write_text("broken on purpose")
    cached_result = notebook.sql(
        "SELECT n, n, NULL AS void FROM 'a.json'", file_source("a.json")
    )
    assert cached_result.cache.status == "hit"
    assert_rows(cached_result.frame, [(1, 1, None)])

    notebook.bind("numbers", spark.range(2))
    assert [
        notebook.sql("FROM numbers", frame_source("numbers")).cache for _ in range(2)
    ] == [("", "miss")] * 2
