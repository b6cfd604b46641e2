"""Test that session tables and views persist across cells and follow DuckDB DDL/DML semantics."""

import duckdb
import pytest
from support import assert_rows, values

from gridspark import CellError, Notebook, ResultCache, file_source, frame_source

STATEMENTS = [
    'CREATE TABLE stock (id INTEGER NOT NULL, "Item Name" VARCHAR, price DECIMAL(6,2))',
    "INSERT INTO stock VALUES (1, 'nail', 0.125), (2, NULL, 3), (3, 'saw', NULL)",
    "CREATE VIEW v (n, total) AS SELECT count(*), sum(price) FROM (FROM stock) v",
    "CREATE TABLE IF NOT EXISTS Frozen AS FROM v; CREATE TABLE IF NOT EXISTS frozen AS SELECT 1",
    "INSERT INTO stock (price, id) SELECT total, n + 0.5 FROM v",
    "INSERT INTO STOCK BY NAME SELECT 'axe' AS \"item name\", 5 AS id",
    """UPDATE stock s SET id = id * 10, price = s.id / 2
       WHERE price > (SELECT min(price) FROM stock)""",
    "DELETE FROM stock WHERE price < 1",
    "DELETE FROM stock WHERE false",
]


@pytest.fixture
def run(spark, tmp_path):
    """Run a SQL cell whose result would be cached if it were a regular query over files."""
    notebook = Notebook(spark, cache=ResultCache(spark, str(tmp_path)))
    return lambda sql: notebook.sql(sql, file_source("any.csv")).frame


def test_ddl_and_dml_match_duckdb(run):
    conn = duckdb.connect()
    for statement in STATEMENTS:
        result_df = run(statement)
        expected_counts = conn.execute(statement).fetchall()
        if not statement.startswith("CREATE"):
            assert_rows(result_df, expected_counts)
            assert_rows(run("FROM stock"), conn.sql("FROM stock").fetchall())
    for query in ("FROM v", "FROM frozen", "DROP VIEW v; TRUNCATE frozen; FROM frozen"):
        assert_rows(run(query), conn.execute(query).fetchall())
    assert values(run("SHOW TABLES")) == ["frozen", "stock"]


def test_alter_table_matches_duckdb(run):
    conn = duckdb.connect()
    alter_ops = [
        "ADD COLUMN due DATE",
        'RENAME COLUMN "Item Name" TO item',
        "ALTER price TYPE INTEGER",
        "ALTER COLUMN id SET DATA TYPE VARCHAR",
        "DROP item",
        "RENAME TO goods; ALTER TABLE goods RENAME TO stock",
    ]
    for statement in [
        "; ".join(STATEMENTS[:2]),
        *(f"ALTER TABLE stock {op}" for op in alter_ops),
    ]:
        actual = run(f"{statement}; FROM stock")
        expected = conn.sql(f"{statement}; FROM stock")
        assert actual.columns == expected.columns
        assert_rows(actual, expected.fetchall())


def test_failed_statement_leaves_table_unchanged(run):
    run("CREATE TABLE t (n INTEGER NOT NULL); INSERT INTO t VALUES (1), (2)")
    expected_errors = {
        "UPDATE t SET n = if(n = 2, 'two', '7')": "two",
        "INSERT INTO t VALUES (3), (NULL)": "cannot hold null",
        "INSERT INTO t VALUES (3, 4)": "do not fit",
        "CREATE OR REPLACE TABLE t AS SELECT absent FROM t": "absent",
        "CREATE TABLE t AS SELECT 1": "exists already",
        "DROP VIEW t": "no view",
        "ALTER TABLE t ALTER n SET DEFAULT 1": "not supported",
        "ALTER TABLE t ADD COLUMN m INTEGER DEFAULT 1": "not supported",
        "ALTER TABLE t ADD COLUMN m INTEGER NOT NULL": "cannot hold null",
        "ALTER TABLE t ADD N INTEGER": "different name",
        "ALTER TABLE t DROP n": "at least one column",
        "ALTER TABLE t RENAME m TO k": "no column",
        "DELETE FROM other": "cannot be changed",
    }
    for statement, message in expected_errors.items():
        with pytest.raises(CellError, match=message):
            run(statement)
    assert sorted(values(run("FROM t"))) == [1, 2]


def test_tables_are_notebook_scoped_and_visible_to_other_cells(spark, notebook):
    source = frame_source("keep")
    original_df = notebook.sql("CREATE TABLE keep AS SELECT 1 AS n", source).frame
    notebook.sql("CREATE OR REPLACE TABLE keep AS SELECT n + 1 AS n FROM keep", source)
    assert (values(original_df), values(notebook.table(source).page)) == ([1], [2])
    with pytest.raises(CellError, match="keep"):
        Notebook(spark).sql("FROM keep", source)
