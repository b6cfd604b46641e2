"""Test shuffle volume and edge-case correctness of jobs designed to minimize shuffles."""

from decimal import Decimal
from itertools import product

import pytest
from support import INF, NAN, assert_matches_sql, shuffled_bytes, shuffled_rows

from gridspark.plans.charts.jobs import chart_aggregates
from gridspark.plans.registry import load_expected_sql
from gridspark.plans.sql_cells.jobs import sql_correlated_subquery, sql_cube
from gridspark.storage import checkpoint

CUBE_INPUT_SCHEMA = "channel string, category string, is_active boolean, account_id long, amount decimal(12,2)"
LINEITEM_SCHEMA = "l_partkey long, l_quantity double"
PART_SCHEMA = "p_partkey long, p_brand string, p_size int"


@pytest.fixture
def run_job(spark, tmp_path):
    """Run a job on tables given as (rows, schema) and check it against its reference SQL."""

    def run(job, **tables):
        for name, (rows, schema) in tables.items():
            input_df = spark.createDataFrame(rows, schema).coalesce(1)
            input_df.write.parquet(str(tmp_path / f"{name}.parquet"))
        result = job(spark, str(tmp_path))
        assert_matches_sql(result, load_expected_sql(job), str(tmp_path))
        return result

    return run


def test_cube_does_not_shuffle_accounts_once_per_grouping_set(run_job):
    rows = list(product(["web", "shop"], ["books"], [True], range(2000), [Decimal(1)]))
    assert (
        0
        < shuffled_rows(run_job(sql_cube, frame_rows=(rows, CUBE_INPUT_SCHEMA)))
        < 2.1 * len(rows)
    )


def test_cube_preaggregates_skewed_account_before_shuffle(run_job):
    rows = [("web", "books", True, 7, Decimal(amount)) for amount in range(5000)]
    assert (
        0 < shuffled_rows(run_job(sql_cube, frame_rows=(rows, CUBE_INPUT_SCHEMA))) < 100
    )


def test_cube_distinguishes_nulls_from_subtotals_and_keeps_groups_without_accounts(
    run_job,
):
    labels = ["web", "Web", "", None]
    account_ids = [None, -(2**63), 0, 7]
    rows = list(
        product(
            labels, labels, [True, False, None], account_ids, [None, Decimal("-1.25")]
        )
    )
    rows = [*rows[::5], *rows[::7], ("post", None, None, None, None)]
    result = run_job(sql_cube, frame_rows=(rows, CUBE_INPUT_SCHEMA))
    assert (3, "post", None, None, 1, 0, None) in result.collect()


def test_cube_returns_no_rows_for_empty_input(spark, tmp_path):
    spark.createDataFrame([], CUBE_INPUT_SCHEMA).write.parquet(
        str(tmp_path / "frame_rows.parquet")
    )
    assert sql_cube(spark, str(tmp_path)).collect() == []


def test_chart_aggregates_do_not_shuffle_a_total_once_per_series(run_job):
    rows = list(product(range(10), [n / 64 for n in range(1, 201)]))
    result = run_job(
        chart_aggregates, frame_rows=(rows, "account_id long, score double")
    )
    assert 0 < shuffled_bytes(result) < 220 * len(rows)


def test_correlated_subquery_preaggregates_large_quantities_per_part(
    run_job, monkeypatch
):
    checkpointed_dfs = []

    def record_checkpoint(df):
        checkpointed_dfs.append(df)
        return checkpoint(df)

    monkeypatch.setattr("gridspark.sql.queries.checkpoint", record_checkpoint)
    line_items = list(product(range(100), map(float, [1, *range(30, 60)])))
    parts = [(key, "plain", 5) for key in range(100)]
    result = run_job(
        sql_correlated_subquery,
        lineitem=(line_items, LINEITEM_SCHEMA),
        part=(parts, PART_SCHEMA),
    )
    assert (
        100 < sum(map(shuffled_rows, [*checkpointed_dfs, result])) < len(line_items) / 4
    )


@pytest.mark.parametrize(
    "quantities",
    [
        [1.0, 1.0, 0.0, -0.0, 2.5, 40.0, 40.0, 50.0, None, NAN, INF, -INF],
        [1.0, 9.0],
        [9.75, *[50.0] * 60],
        [-1.0, -1.0, -2.0, -90.0],
        [None, NAN],
        [],
    ],
    ids=[
        "odd",
        "exactly a fifth",
        "just below a fifth",
        "negative",
        "none finite",
        "empty",
    ],
)
def test_correlated_subquery_handles_nulls_duplicates_and_unmatched_parts(
    run_job, quantities
):
    line_items = list(product([1, 2, 3, 4, 5, 6, None], quantities))
    parts = [
        (1, "a", 25),
        (1, "a", 25),
        (2, None, 1),
        (3, "a", 26),
        (4, "b", None),
        (5, "", 3),
    ]
    run_job(
        sql_correlated_subquery,
        lineitem=(line_items, LINEITEM_SCHEMA),
        part=(parts, PART_SCHEMA),
    )
