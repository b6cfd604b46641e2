"""Test that SQL cells written in the DuckDB dialect return the same rows on Spark as on DuckDB."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    database,
    get_executed_plan,
    values,
)

from gridspark import CellError, file_source, frame_source
from gridspark.plans.sql_cells import jobs
from gridspark.sql.statements import SPARK, run_sql

TABLES = {
    "trades": {
        "id": [1, 2, 3, 4, 5, 6],
        "sym": ["a", "a", "b", None, "b", "c"],
        "ts": [datetime(2024, 1, day, 12) for day in (1, 3, 2, 4, 7)] + [None],
        "Unit Price": [1.5, None, 3.0, 4.0, 5.0, 6.0],
        "note": [
            r"it's a\b",
            "x-1 y-22",
            "qualify; from",
            None,
            "",
            '{"k": {"n": [7, 8]}}',
        ],
    },
    "quotes": {
        "sym": ["a", "a", "b", None],
        "ts": [datetime(2024, 1, day, 12) for day in (1, 2, 5, 1)],
        "bid": [10, 20, 30, 40],
    },
}

UNORDERED_QUERIES = [
    "FROM trades",
    "FROM trades WHERE id > 2",
    "FROM trades SELECT id, sym WHERE id > 2;",
    'SELECT "Unit Price" AS "a ""b""", FROM trades -- QUALIFY it\'s (',
    r"SELECT id FROM trades /* ) */ WHERE note IN ('it''s a\b', 'qualify; from')",
    "SELECT * EXCLUDE note FROM trades",
    "SELECT t.* EXCLUDE (note, ts) FROM trades t",
    "SELECT * EXCLUDE (note) REPLACE (id * 2 AS id, upper(sym) AS sym), 1 AS one FROM trades",
    "SELECT id FROM trades QUALIFY row_number() OVER (PARTITION BY sym ORDER BY ts) = 1",
    "SELECT id, rank() OVER w AS r FROM trades WINDOW w AS (ORDER BY sym) QUALIFY r < 4",
    """SELECT sym, sum(id) AS total FROM trades GROUP BY sym
       QUALIFY rank() OVER (ORDER BY total DESC) < 3""",
    "SELECT DISTINCT sym FROM trades QUALIFY count(*) OVER (PARTITION BY sym) > 1",
    """SELECT id FROM trades
       WHERE id IN (SELECT id FROM trades QUALIFY lag(sym) OVER (ORDER BY id) = 'a')""",
    "SELECT DISTINCT ON (sym) sym, id FROM trades ORDER BY sym, id DESC",
    "SELECT id, bid FROM trades t ASOF JOIN quotes q ON t.sym = q.sym AND t.ts >= q.ts",
    """SELECT id, q.* FROM trades
       ASOF LEFT JOIN quotes AS q ON (q.ts > trades.ts AND q.sym = trades.sym)""",
    "SELECT * EXCLUDE (note) FROM trades ASOF LEFT JOIN quotes USING (sym, ts) WHERE id > 1",
    """SELECT t.id, q.bid, n.bid AS next_bid, o.id AS other FROM trades t
       ASOF LEFT JOIN quotes q ON t.sym = q.sym AND t.ts > q.ts
       ASOF LEFT JOIN quotes n ON t.sym = n.sym AND t.ts <= n.ts
       JOIN trades o ON o.id = t.id + 1""",
    "PIVOT (SELECT sym, id, id % 2 AS odd FROM trades) ON sym USING sum(id)",
    "PIVOT trades ON sym IN ('b', 'z') USING count(*) AS n, max(id) AS top GROUP BY note",
    "UNPIVOT (SELECT id, sym, note FROM trades) ON sym, note INTO NAME field VALUE text",
    "SELECT id, sym FROM trades UNION ALL BY NAME SELECT bid, sym FROM quotes",
    "FROM quotes SELECT sym UNION BY NAME FROM trades SELECT sym",
    "FROM trades SELECT sym EXCEPT SELECT * EXCLUDE (ts, bid) FROM quotes",
    "WITH a AS MATERIALIZED (FROM trades), b(n) AS (SELECT max(id) FROM a) FROM b",
    "WITH RECURSIVE up(n) AS (SELECT 1 UNION ALL SELECT n + 1 FROM up WHERE n < 4) FROM up",
    "CREATE OR REPLACE TEMP TABLE big AS FROM trades WHERE id > 4; SELECT count() AS n FROM big",
    "SELECT id FROM trades WHERE sym IS DISTINCT FROM 'a' AND extract(day FROM ts) > 1",
    "SELECT count(*) AS n FROM (FROM trades USING SAMPLE 4 ROWS)",
    "SELECT count(*) AS n FROM trades USING SAMPLE 100%",
    """SELECT id // 2 AS a, id / 2 AS b, id::VARCHAR AS c, CAST(id AS TEXT) AS d, log(id) AS e
       FROM trades""",
    "SELECT [id, 7][1] AS a, [id][5] AS b, {'x': id, y: [1]} AS c, unnest([1, 2]) AS d FROM trades",
    "SELECT list_transform([id], lambda x: x + 1) AS a, list_contains([1, 3], id) AS b FROM trades",
    """SELECT string_split(note, '-')[2] AS a, concat(sym, note) AS b, strpos(note, 'y') AS c
       FROM trades""",
    r"""SELECT regexp_extract(note, '\d+') AS a, regexp_replace(note, '(\w)-', '\1$') AS b,
               regexp_replace(note, 'Y|X', '', 'gi') AS c, regexp_full_match(note, 'x|x.*') AS d
        FROM trades""",
    "SELECT (note->'k'->>'n') IS NULL AS a, note->>'$.k.n[1]' AS b FROM trades WHERE id = 6",
    """SELECT strftime(ts, '%d %b %YT%H:%M') AS a, dayofweek(ts) AS b, date_trunc('month', ts) AS c,
              date_diff('day', TIMESTAMP '2023-12-31 23:00:00', ts) AS d, epoch(ts) AS e,
              strptime('05/03/2024', '%d/%m/%Y') AS f FROM trades""",
    """SELECT arg_max(sym, id) AS a, string_agg(sym, '|' ORDER BY id DESC) AS b,
              quantile_cont(id, 0.3) AS c, list_sort(list(id)) AS d FROM trades""",
    """SELECT isnan("Unit Price") AS a, id ^ 2 + 2 ** -id AS b, trim(note, 'xi2') AS c,
              rtrim(note, '2') AS d FROM trades""",
    """SELECT weekday(ts) AS a, extract(dow FROM ts) AS b, date_part('epoch', ts) AS c,
              date_part('year', ts) AS d, date_add(ts, INTERVAL 1 MONTH) AS e FROM trades""",
    "SELECT id, last_value(sym IGNORE NULLS) OVER (ORDER BY id) AS a FROM trades",
    "SELECT count(*) FILTER (id > 2) AS a, quantile_disc(id, 0.4) AS b FROM trades",
    "SELECT id, part FROM trades, unnest(string_split(note, ' ')) t(part)",
    "SELECT n FROM generate_series(2, 4) t(n)",
    "SELECT id::DOUBLE ^ 2 AS a, note::JSON ->> '$.k.n[0]' AS b FROM trades WHERE id = 6",
    """SELECT (id / 3)::INT AS a, CAST(-id / 3 AS BIGINT) AS b, try_cast(note AS INT) AS c,
              (id > 2)::INT AS d FROM trades""",
    """SELECT first(id ORDER BY ts DESC) AS a, last(id ORDER BY ts) AS b,
              list(sym ORDER BY "Unit Price" DESC) AS c FROM trades""",
    "SELECT id * 2 AS twice, id AS sym FROM trades WHERE (twice > 2) AND sym = 'a'",
    "SELECT id AS day, try_strptime(note, '%Y') AS a FROM trades WHERE extract(day FROM ts) > day",
    "SELECT DISTINCT ON (1) sym, id AS n FROM trades ORDER BY 1, 2 DESC",
    "SELECT DISTINCT ON (sym) sym, id FROM trades ORDER BY ALL DESC",
    "SELECT sym FROM trades INTERSECT SELECT sym FROM quotes",
    "SELECT sym FROM trades EXCEPT ALL SELECT sym FROM quotes",
    "SELECT id FROM trades t WHERE NOT EXISTS (SELECT 1 FROM quotes q WHERE q.sym = t.sym)",
    "SELECT id FROM trades t ANTI JOIN quotes q ON q.sym = t.sym",
    """SELECT id FROM trades t
       WHERE id > (SELECT avg(id - len(note)) FROM trades o WHERE o.sym = t.sym) - id / 4""",
    """SELECT id, bid FROM trades t JOIN quotes q
       ON t.sym = q.sym AND q.ts BETWEEN t.ts - INTERVAL 2 DAY AND t.ts""",
    """SELECT arg_max(ts, id) AS a, min_by(sym, abs(id - 4) + id / 9) AS b, skewness(id * id) AS c,
              kurtosis(id * id) AS d, list_sort(list(sym)) AS e, list(id) FILTER (id > 9) AS f,
              list_sort(array_agg(DISTINCT sym)) AS g, kurtosis(id) FILTER (WHERE id < 4) AS h
       FROM trades""",
    "SELECT id, list(sym) OVER (ORDER BY id) AS a, id / sum(id) OVER () AS b FROM trades",
    """SELECT generate_series(3, id) AS a, range(id) AS b, generate_series(id, 2, -2) AS c,
              concat([id], NULL, [2]) AS d, array_position([1, 2], id) AS e, concat(id, ts) AS f,
              list_contains([1, NULL], id) AS g FROM trades""",
    """SELECT 7.5 // 2 AS a, (id + 0.5)::DOUBLE::INT AS b, (id + 0.5)::INT AS c, -id // 4 AS d,
              100 * id / 7 % 3 - id - -id AS e, CASE WHEN id > 2 THEN id END / 4 / 2 AS f,
              1.00 / 3 AS g, -id - id * 2 AS h, ts + INTERVAL (id) DAY / 2 AS i FROM trades""",
    """SELECT left(note, 2 - id) AS a, right(note, 2 - id) AS b, substr('hello', id - 3, 3) AS c,
              substring('hello', 2 * id - 9, id - 3) AS d, note[2:id] AS e, note[-id] AS f,
              substr('hello', -7, id) AS g FROM trades""",
    r"""SELECT note LIKE '%a\b' AS a, 'a_b' LIKE 'a\_b' AS b, 'a_b' LIKE 'a!_b' ESCAPE '!' AS c,
               sym ~ 'a|b' AS d, note !~ 'x.*' AS e, note NOT SIMILAR TO 'x' || '.*' AS f,
               sym ~~* 'A%' AS g FROM trades""",
    """SELECT ts::DATE - DATE '2023-12-01' AS a, ts - TIMESTAMP '2024-01-01' AS b,
              epoch_ms(ts) AS c,
              extract(second FROM ts + INTERVAL '5.5' SECOND) AS d, epoch_ms(id * 1500) AS e,
              epoch(ts - TIMESTAMP '2024-01-01') AS f, strftime(ts, '%G-%V-%u %W/%U/%w') AS g
       FROM trades WHERE ts::DATE - DATE '2024-01-01' > 1 OR ts IS NULL""",
    """SELECT time_bucket(INTERVAL '2 days', ts) AS a, time_bucket(INTERVAL 1 WEEK, ts::DATE) AS b,
              time_bucket(INTERVAL 5 MONTH, ts) AS c, time_bucket(INTERVAL 7 MONTH, ts::DATE) AS d,
              time_bucket(INTERVAL 5 HOUR, ts, TIMESTAMP '2024-06-01 00:30:00') AS e FROM trades""",
    """SELECT len(note) AS a, length(range(id)) AS b, range(5)[id:] AS c, range(5)[-id:3] AS d,
              range(5)[:id - 3] AS e, [1, 2][id - 1] AS f,
              list_transform([note], lambda x: len(x)) AS g FROM trades""",
    """SELECT json_extract(j, '$.s') AS a, j -> 'n' AS b, j -> 'k' -> 1 AS c, j -> 'absent' AS d,
              json_type(j, '$.k[0]') AS e, json_type(j) AS f, json_array_length(j, 'k') AS g,
              j -> '$.k' AS h, json_valid(j) AS i, json_valid(j || ',1') AS k, j -> '$.k[2]' AS l
       FROM (SELECT '{"s": "é", "n": null, "k": [-1, {"x": 1, "x": 2}, "s"]}' AS j)""",
    "SELECT format('{}: {:.2f} {:,} {:03d}', sym, id / 3, id * 1000, id) AS a FROM trades",
    """SELECT floor(id / -4) AS a, ceil(id * 0.3) AS b, floor('nan'::DOUBLE) AS c,
              chr(id::INT * 999) AS d, flatten([[id], NULL]) AS e, map([id], [sym])[id] AS f,
              datepart('dow', ts) AS g,
              try_strptime('5/3/2024 7', '%d/%m/%Y %H') AS h, strptime('20240305', '%Y%m%d') AS i
       FROM trades""",
    """SELECT avg(id::DECIMAL(3,1)) FILTER (id IN (1, 2, 4)) AS a, mean(DISTINCT id % 4) AS b,
              length(listagg(sym)) AS c, group_concat(sym, '' ORDER BY id) AS d FROM trades""",
    """SELECT ts::DATE + INTERVAL 1 DAY AS a, round(80.85 / id, 2) AS b, round(id * 0.125, 2) AS c,
              (-1.5 * power(1000, 2 * id - 5))::VARCHAR AS d, power(10, id * 4 - 8)::VARCHAR AS e,
              date_diff('week', DATE '2023-12-30', ts) AS f, extract('year' FROM ts) AS g,
              ts - '2 hours'::INTERVAL AS h, printf('%s-%d', sym, id) AS i, trunc(id / -4) AS j
       FROM trades""",
    """SELECT regexp_matches(note, 'IT', 'i') AS a, list_sort([id, NULL, 3], 'DESC') AS b,
              list_transform([7, 8], lambda x, i: x * i) AS c, struct_pack(n := id) AS d,
              [x * 2 FOR x IN range(id) IF x > 1] AS e, 'inf'::DOUBLE::VARCHAR AS f FROM trades""",
    "SELECT range, generate_series FROM range(3), generate_series(1, range)",
    "SELECT COLUMNS('^s|d$'), COLUMNS('Price') * 2 FROM trades",
    "SELECT max(COLUMNS(* EXCLUDE (note))) FROM trades",
    "SELECT sym, sum(id), len(sym) FROM trades GROUP BY sym, len(sym)",
    """SELECT sum(big) AS a, sum(sym = 'a') FILTER (id > 1) AS b, sum(DISTINCT big) AS c
       FROM (SELECT *, "Unit Price" > 2 AS big FROM trades)""",
    "SELECT sum(COLUMNS('id|Price')) FROM trades",
    "DESCRIBE trades",
    "DESCRIBE SELECT [id] AS a, {'x': ts::DATE} AS b, id::DECIMAL(9,2) AS c FROM trades",
    "SELECT * EXCLUDE (avg, std, q25, q50, q75, approx_unique) FROM (SUMMARIZE trades)",
    "SELECT avg, approx_unique, q50 FROM (SUMMARIZE SELECT id FROM trades WHERE id < 6)",
]
ORDERED_QUERIES = [
    "SELECT sym, count(*) AS rows FROM trades GROUP BY sym ORDER BY sym IS NULL, rows DESC, sym",
    "SELECT id FROM trades ORDER BY sym, ts DESC LIMIT 5 OFFSET 1",
    "SELECT sym, id FROM trades ORDER BY ALL",
    """SELECT id FROM trades t
       QUALIFY row_number() OVER (ORDER BY id) > 1 ORDER BY t.ts DESC LIMIT 3""",
    "SELECT id FROM trades UNION SELECT bid FROM quotes ORDER BY id DESC LIMIT 5",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("market")
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def frames(spark, folder):
    return {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in TABLES}


@pytest.mark.parametrize("sql", UNORDERED_QUERIES)
def test_rows_match_duckdb(spark, folder, frames, sql):
    assert_matches_sql(run_sql(spark, sql, frames), sql, folder)


@pytest.mark.parametrize("sql", ORDERED_QUERIES)
def test_row_order_matches_duckdb(spark, folder, frames, sql):
    assert_rows(
        run_sql(spark, sql, frames), database(folder).sql(sql).fetchall(), ordered=True
    )


def test_division_by_zero_follows_ieee_754(spark):
    assert_rows(
        run_sql(spark, "SELECT 1 / 0, -1.5 / 0, 0 / 0, NULL / 0"),
        [(INF, -INF, NAN, None)],
    )


def test_tilde_and_arrow_operators_match_duckdb_v1(spark):
    sql = "SELECT 'ab' ~ 'a', 'ab' !~ 'a', ~1, list_filter([1, 3], x -> 2 < x)"
    assert_rows(run_sql(spark, sql), [(False, True, -2, [3])])


@pytest.mark.parametrize("size", ["10% (bernoulli, {})", "50 ROWS REPEATABLE ({})"])
def test_sampling_is_deterministic_per_seed(spark, size):
    def sample(seed):
        sql = f"FROM numbers USING SAMPLE {size.format(seed)}"
        return sorted(values(run_sql(spark, sql, {"numbers": spark.range(5000)})))

    assert sample(42) == sample(42) != sample(43)


def test_files_can_be_queried_as_tables(spark, folder):
    sql = f"""SELECT id, bid FROM '{folder}/trades.parquet'
              JOIN read_parquet('{folder}/quotes.parquet') USING (sym)"""
    assert_matches_sql(run_sql(spark, sql), sql, folder)


def test_stale_cells_report_matches_duckdb(spark, data_dir):
    sql = jobs.STALE_CELLS_SQL.replace("'cell_runs.parquet'", "cell_runs")
    assert_matches_sql(jobs.sql_source_dialect(spark, data_dir), sql, data_dir)


def test_json_report_matches_duckdb(spark, data_dir):
    assert_matches_sql(
        jobs.sql_json_extract(spark, data_dir), jobs.JSON_PROPERTIES_SQL, data_dir
    )


def test_json_allows_duplicate_nested_keys(spark):
    props = '{"plan": "pro", "more": {"a": 1, "a": 2}}'
    frames = {
        "frame_rows": spark.createDataFrame([(1, props)], "row_id int, props string")
    }
    assert run_sql(spark, jobs.JSON_PROPERTIES_SQL, frames).first()[:3] == (
        1,
        True,
        "pro",
    )


def test_column_profile_is_within_error_bounds(spark, data_dir):
    profile = {
        row.column_name: row
        for row in jobs.sql_column_profile(spark, data_dir).collect()
    }
    source_table = database(data_dir).table("frame_rows")
    assert list(profile) == source_table.columns
    for name, row in profile.items():
        exact_aggs = f"count(*), round(100 - 100 * count({name}) / count(*), 2), count(DISTINCT {name})"
        row_count, null_pct, distinct_count = source_table.aggregate(
            exact_aggs
        ).fetchall()[0]
        assert (row.row_count, float(row.null_percentage)) == (row_count, null_pct)
        assert abs(row.approx_unique - distinct_count) <= max(2, 0.05 * distinct_count)
    for name in ("amount", "quantity", "score", "ratio"):
        row, non_null_rows = profile[name], source_table.filter(
            f"{name} IS NOT NULL"
        ).order(name)
        numbers = non_null_rows.select(f"{name}::DOUBLE AS number").fetchnumpy()[
            "number"
        ]
        with np.errstate(invalid="ignore"):
            expected = numbers[0], numbers[-1], numbers.mean(), numbers.std(ddof=1)
        actual = (
            float(row.min_value),
            float(row.max_value),
            row.mean_value,
            row.std_value,
        )
        assert_rows([actual], [expected])
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.q25, row.q50, row.q75)):
            low, high = np.quantile(
                numbers[np.isfinite(numbers)], [quantile - 0.002, quantile + 0.002]
            )
            assert low <= estimate <= high


def test_spark_dialect_is_not_translated(spark, frames):
    sql = r"""SELECT array(id)[0], "a\tb", `Unit Price` FROM trades |> WHERE `Unit Price` = 3"""
    assert_rows(run_sql(spark, sql, frames, SPARK), [(3, "a\tb", 3.0)])


def test_running_window_accepts_duckdb_expressions(spark, folder, frames):
    window = "PARTITION BY sym ORDER BY len(note) - id, id"
    sum_expr = "sum(id - len(sym))"
    sql = f"SELECT id, n FROM running_window(trades, ({window}), {sum_expr} AS n)"
    reference_sql = f"SELECT id, {sum_expr} OVER ({window}) AS n FROM trades"
    assert_matches_sql(run_sql(spark, sql, frames), reference_sql, folder)


def test_qualify_applies_group_limit_before_shuffle(spark, data_dir):
    assert "row_number(), 3, Partial" in get_executed_plan(
        jobs.sql_top_per_group(spark, data_dir)
    )


def test_asof_join_avoids_nested_loop_and_cartesian_joins(spark, data_dir):
    plan = get_executed_plan(jobs.sql_asof_join(spark, data_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "sql, message",
    [
        (" ; ", "no SQL"),
        ("SELECT (1", "unmatched"),
        ("FROM trades t ASOF JOIN quotes q ON t.sym = q.sym", "exactly one inequality"),
        (
            "FROM running_window(trades, (ORDER BY id), median(id) AS m)",
            "running_window takes",
        ),
        ("FROM 'notes.txt'", r"supported are \.csv"),
        ("FROM read_csv('a.csv', skip = 2)", "does not take skip"),
        (
            "FROM read_csv('a.csv', ignore_errors = false)",
            "does not take ignore_errors",
        ),
        ("SELECT DISTINCT ON (sym) * FROM trades ORDER BY 2", "name the column"),
        ("SELECT hash(id) FROM trades", "hash is not supported"),
        ("SELECT strftime(ts, sym) FROM trades", "must be a constant"),
        ("SELECT format('{:^9}', id) FROM trades", "is not supported"),
        ("SELECT note -> '$..k' FROM trades", "is not supported"),
    ],
)
def test_invalid_sql_raises_descriptive_error(spark, frames, sql, message):
    with pytest.raises(CellError, match=message):
        run_sql(spark, sql, frames)


@pytest.mark.parametrize(
    "datasource, message",
    [
        ("{}", "No datasource"),
        ("", "No datasource"),
        ('{"file_info": null}', "source_type"),
        ("[1]", "JSON object"),
    ],
)
def test_cell_requires_valid_datasource(notebook, datasource, message):
    with pytest.raises(CellError, match=message):
        notebook.sql("SELECT 1", datasource)


def test_downstream_cells_read_unpaginated_result(spark, notebook):
    notebook.bind("numbers", spark.range(100))
    upstream_cell = notebook.sql(
        "FROM numbers WHERE id >= {{ least }} ORDER BY id",
        frame_source("numbers"),
        {"least": 40},
        limit=2,
        name="upper",
    )
    assert (
        upstream_cell.json_rows()
        == '[{"id":40,"_position":0,"_styles":[]},{"id":41,"_position":1,"_styles":[]}]'
    )
    assert (
        values(notebook.sql("SELECT count(*) FROM upper", frame_source("upper")).frame)
        == [upstream_cell.total_rows]
        == [60]
    )


def test_cell_leaves_no_temp_views_and_preserves_cache(spark, notebook):
    cached_df = spark.range(3).cache()
    notebook.bind("numbers", cached_df)
    notebook.sql("FROM numbers", frame_source("numbers"))
    assert not spark.catalog.listTables() and cached_df.storageLevel.useMemory
    cached_df.unpersist()


def test_errors_redact_credentials(notebook):
    # The password is a dummy value.
    with pytest.raises(CellError) as exc_info:
        notebook.sql('SELECT "postgres://me:made-up@host"', file_source("any.csv"))
    assert "***:***@host" in str(exc_info.value) and "made-up" not in str(
        exc_info.value
    )
    assert exc_info.value.__cause__ is None and exc_info.value.__suppress_context__
