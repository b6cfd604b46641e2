"""Test sliced windows, quantiles, as-of joins and hierarchies against reference implementations."""

import operator
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from support import NAN, assert_rows, get_executed_plan, values

from gridspark import CellError
from gridspark.operators import windows
from gridspark.operators.aggregation import Mode, Quantile, aggregate
from gridspark.operators.asof import asof_join
from gridspark.operators.hierarchy import roll_up
from gridspark.plans.sql_cells.jobs import sql_window_frames


def make_skewed_rows(count, seed):
    """Generate (id, key, time, value) rows with a hot key, many ties, and nulls in all but id."""
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", None]
    numbers = [None, None, *range(-3, 9)]
    return [
        (n, rng.choice(keys), rng.choice(numbers), rng.choice(numbers))
        for n in range(count)
    ]


SCHEMA = "id int, key string, time int, value int"


@pytest.mark.parametrize(
    "count, keys", [(300, ["key"]), (300, []), (9, ["key"]), (0, ["key"])]
)
def test_sliced_windows_match_native_windows(spark, at_scale, count, keys):
    df = spark.createDataFrame(make_skewed_rows(count, seed=count), SCHEMA)
    value_col = F.col("value")
    order_by = [F.desc("time"), F.col("id")]
    native_window = Window.partitionBy(*keys).orderBy(*order_by)
    expr_pairs = {
        "place": (windows.running_count(), F.row_number().over(native_window)),
        "filled": (
            windows.running_count(value_col),
            F.count(value_col).over(native_window),
        ),
        "sum": (windows.running_sum(value_col), F.sum(value_col).over(native_window)),
        "least": (windows.running_min(value_col), F.min(value_col).over(native_window)),
        "most": (windows.running_max(value_col), F.max(value_col).over(native_window)),
        "known": (
            windows.last_known(value_col),
            F.last(value_col, ignorenulls=True).over(native_window),
        ),
        "total": (
            windows.group_total(value_col),
            F.sum(value_col).over(Window.partitionBy(*keys)),
        ),
        "one_back": (windows.previous(value_col), F.lag(value_col).over(native_window)),
        "three_back": (
            windows.previous(value_col, 3),
            F.lag(value_col, 3).over(native_window),
        ),
    }
    sliced_df = windows.with_running_columns(
        df, keys, order_by, {name: pair[0] for name, pair in expr_pairs.items()}
    )
    assert_rows(
        sliced_df,
        df.withColumns({name: pair[1] for name, pair in expr_pairs.items()}).collect(),
    )


def test_skewed_group_is_split_across_partitions(spark, at_scale):
    df = spark.range(9000).withColumn("key", F.lit("hot"))
    running_sum_df = windows.with_running_columns(
        df, ["key"], [F.col("id")], {"sum": windows.running_sum(F.col("id"))}
    )
    partition_sizes = values(
        running_sum_df.groupBy(F.spark_partition_id()).agg(
            F.count("sum").alias("rows")
        ),
        "rows",
    )
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 4500


def test_only_skewed_groups_are_sliced(spark, at_scale, monkeypatch):
    monkeypatch.setattr(windows, "HOT_GROUP_ROWS", 1000)
    df = spark.range(9000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 50)
    )
    assert values(windows.find_skewed_keys(df, ["key"])) == [None]
    running_columns = {"place": windows.running_count()}
    plan = get_executed_plan(
        windows.with_running_columns(
            df.dropna(), ["key"], [F.col("id")], running_columns
        )
    )
    assert plan.count("Exchange") == 1 and "ExistingRDD" not in plan


def test_window_frames_use_one_shuffle_for_unskewed_accounts(spark, data_dir):
    assert get_executed_plan(sql_window_frames(spark, data_dir)).count("Exchange") == 1


def test_with_positions_assigns_consecutive_row_indices(spark, at_scale):
    rows = make_skewed_rows(500, seed=3)
    indexed_df, row_count = windows.with_positions(
        spark.createDataFrame(rows, SCHEMA), [F.col("time"), F.col("id")], "place"
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2] is not None, row[2], row[0]))
    assert row_count == 500
    assert_rows(
        indexed_df, [(*row, position) for position, row in enumerate(sorted_rows)]
    )


def test_quantiles_and_modes_are_exact(spark, at_scale):
    rows = [
        *make_skewed_rows(400, seed=4),
        (400, "empty", 0, None),
        (401, "single", 0, 5),
    ]
    probabilities = (0.0, 0.25, 0.5, 0.9, 1.0)
    measures = {
        f"at {probability}": Quantile("value", probability)
        for probability in probabilities
    } | {"mode": Mode("value")}
    expected = []
    for key in {row[1] for row in rows}:
        group_values = [row[3] for row in rows if row[1] == key and row[3] is not None]
        stats = (
            [
                *np.quantile(group_values, probabilities),
                min(statistics.multimode(group_values)),
            ]
            if group_values
            else []
        )
        expected.append((key, *(map(float, stats) if group_values else [None] * 6)))
    assert_rows(
        aggregate(spark.createDataFrame(rows, SCHEMA), ["key"], measures), expected
    )


def test_median_sorts_nan_last(spark):
    df = spark.createDataFrame([(NAN,), (1.0,), (2.0,), (None,)], "value double")
    assert values(aggregate(df, [], {"median": Quantile("value", 0.5)})) == [2.0]


@pytest.mark.parametrize(
    "comparison, holds",
    [(">=", operator.ge), (">", operator.gt), ("<=", operator.le), ("<", operator.lt)],
)
def test_asof_join_finds_the_nearest_row(spark, at_scale, comparison, holds):
    left_rows = make_skewed_rows(120, seed=5) * 2
    right_rows = make_skewed_rows(40, seed=6)

    def find_nearest_match(key, time):
        if key is None or time is None:
            return None
        candidates = [
            row
            for row in right_rows
            if row[1] == key and row[2] is not None and holds(time, row[2])
        ]
        nearest = max(
            candidates, key=lambda row: (-abs(row[2] - time), row[0]), default=None
        )
        return nearest and (nearest[0], nearest[3])

    input_dfs = (
        spark.createDataFrame(rows, SCHEMA) for rows in (left_rows, right_rows)
    )
    assert_rows(
        asof_join(*input_dfs, ["key"], "time", comparison),
        [(*row, find_nearest_match(*row[1:3])) for row in left_rows],
    )


def test_asof_join_rejects_unsupported_comparisons(spark):
    with pytest.raises(CellError, match="compares times"):
        asof_join(spark.range(1), spark.range(1), [], "id", "=")


@pytest.mark.parametrize("chain_length", [1, 8, 37])
def test_roll_up_handles_deep_chains_cycles_and_missing_parents(spark, chain_length):
    parents = {node: node - 1 if node else None for node in range(chain_length)}
    parents |= {100: 100, 101: 102, 102: 103, 103: 101, 104: 103, 200: 999}
    parents |= {node: 200 for node in range(201, 230)}

    def get_path_to_root(node):
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return []
            path.append(parents[path[-1]])
        return path

    expected = [
        (
            (
                node,
                path[-1],
                len(path) - 1,
                sum(other for other in parents if node in get_path_to_root(other)),
            )
            if (path := get_path_to_root(node))
            else (node, None, None, None)
        )
        for node in parents
    ]
    nodes_df = spark.createDataFrame(
        [(node, parent, node) for node, parent in parents.items()],
        "id int, up int, size int",
    )
    assert_rows(roll_up(nodes_df, "id", "up", ["size"]), expected)
