"""Skew-aware row positions and running window functions.

A Spark window processes each group in a single task, which is a bottleneck for skewed groups.
Their rows are instead range-partitioned into evenly sized slices, regardless of group boundaries.
Each slice computes its window locally and combines it with a carry, a small partial aggregate
from the group's other slices. A segment is the set of one group's rows within one slice.

The slices are checkpointed. Spark samples to choose range boundaries, so they can differ between
evaluations of the same sort, and carries are only valid for the slices they were computed from.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridspark.functions.columns import column, column_types
from gridspark.storage import checkpoint, checkpoint_with_count, estimate_size_bytes

# A DataFrame with a known row count up to this limit is processed as a single slice.
SINGLE_SLICE_ROWS = 50_000

# Groups above HOT_GROUP_ROWS are skewed. Inputs up to SMALL_INPUT_BYTES skip skew detection.
HOT_GROUP_ROWS = 1_000_000
SMALL_INPUT_BYTES = 16 << 20

# Expected number of sampled rows for a group at the skew threshold.
_SAMPLED_ROWS = 200

_SLICE = "__slice"
_ROW_POSITION = "__place"
_SEGMENT_KEY = "__part"
_CARRY = "__carry"
_ROWS = "__rows"


@dataclass(frozen=True)
class RunningFunction:
    """A window function decomposed so that one group can be processed across multiple slices.

    `own` evaluates the window within a segment, `summary` aggregates the segment to one value,
    and `carry` merges the summaries across the group's segments. `result` combines a row's local
    value with its segment's carry, which is None if there is only one slice.
    """

    own: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    result: Callable[[Column, Column | None], Column]


def running_sum(value: Column) -> RunningFunction:
    """Compute the cumulative sum through each row; null until the first non-null value."""
    return _cumulative_aggregate(
        value, F.sum, F.sum(value), lambda a, b: F.coalesce(a + b, a, b)
    )


def running_count(value: Column | None = None) -> RunningFunction:
    """Compute the cumulative count of rows, or of non-null values if `value` is given."""
    return running_sum(F.lit(1) if value is None else value.isNotNull().cast("int"))


def running_min(value: Column) -> RunningFunction:
    return _cumulative_aggregate(value, F.min, F.min(value), F.least)


def running_max(value: Column) -> RunningFunction:
    return _cumulative_aggregate(value, F.max, F.max(value), F.greatest)


def last_known(value: Column) -> RunningFunction:
    """Forward-fill with the last non-null value, up to and including the current row."""
    last_non_null = F.max_by(value, F.when(value.isNotNull(), F.col(_ROW_POSITION)))
    return _cumulative_aggregate(
        value, lambda col: F.last(col, ignorenulls=True), last_non_null, F.coalesce
    )


def group_total(value: Column) -> RunningFunction:
    """Compute the sum over each row's entire group."""
    return RunningFunction(
        own=lambda row_window: F.sum(value).over(_unbounded_window(row_window)),
        summary=F.sum(value),
        carry=lambda summary, summary_window: F.sum(summary).over(
            _unbounded_window(summary_window)
        ),
        result=lambda local, carry: (
            local if carry is None else F.coalesce(carry, local)
        ),
    )


def previous(value: Column, offset: int = 1) -> RunningFunction:
    """Lag `value` by `offset` rows within the group; null if there is no such row."""

    def collect_local_values(row_window: WindowSpec) -> Column:
        recent_values = F.array(
            value, *(F.lag(value, i + 1).over(row_window) for i in range(offset))
        )
        return F.slice(recent_values, 1, F.row_number().over(row_window))

    def compute_carry(summary: Column, summary_window: WindowSpec) -> Column:
        lagged_summaries = [
            F.lag(summary, i + 1).over(summary_window) for i in range(offset)
        ]
        return F.flatten(F.array_compact(F.array(*lagged_summaries)))

    def get_lagged_value(recent_values: Column, carry: Column | None) -> Column:
        if carry is not None:
            recent_values = F.coalesce(F.concat(recent_values, carry), recent_values)
        return F.get(recent_values, offset)

    # Positions are consecutive, so the maximum for each remainder gives the last `offset` rows.
    position = F.col(_ROW_POSITION)
    last_rows = [
        F.max(
            F.when(
                position % offset == remainder, F.struct(position, value.alias("value"))
            )
        )
        for remainder in range(offset)
    ]
    latest_first = F.sort_array(F.array_compact(F.array(*last_rows)), asc=False)
    return RunningFunction(
        collect_local_values, latest_first["value"], compute_carry, get_lagged_value
    )


def with_running_columns(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    functions: Mapping[str, RunningFunction],
    row_count: int | None = None,
) -> DataFrame:
    """Add a column for each entry in `functions`, windowed by `partition_by` and `order_by`.

    Rows with equal sort keys stay in one slice, so `order_by` should end with a tiebreaker. All
    columns of `df` may be checkpointed; select the required ones first. Pass `row_count` when
    it is already known to avoid a shuffle for small DataFrames.
    """
    if not partition_by or _fits_one_slice(row_count):
        return _apply_sliced_windows(df, partition_by, order_by, functions, row_count)

    def apply_standard_windows(rows: DataFrame) -> DataFrame:
        window = Window.partitionBy(*map(column, partition_by)).orderBy(*order_by)
        windowed_df = rows.select(
            "*", *(fn.own(window).alias(name) for name, fn in functions.items())
        )
        return windowed_df.withColumns(_results_without_carry(functions))

    # The input may be evaluated three times, which is only cheap for a plain scan.
    if (
        not _is_small(df)
        and "Exchange" in df._jdf.queryExecution().executedPlan().toString()
    ):
        df = checkpoint(df)
    if (skewed_keys_df := find_skewed_keys(df, partition_by)) is None:
        return apply_standard_windows(df)
    join_key = F.struct(*map(column, partition_by))
    lookup_df = F.broadcast(skewed_keys_df.select(join_key.alias(_SEGMENT_KEY)))
    non_skewed_df, skewed_df = (
        df.join(lookup_df, join_key == F.col(_SEGMENT_KEY), how)
        for how in ("anti", "semi")
    )
    return apply_standard_windows(non_skewed_df).union(
        _apply_sliced_windows(skewed_df, partition_by, order_by, functions)
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys of groups too large for a single task, or None if there are none.

    The result is capped at the shuffle partition count, since any further group is smaller than
    an average partition. Sizes are estimated by sampling, which only affects execution strategy.
    """
    if _is_small(df):
        return None
    fraction = min(1.0, _SAMPLED_ROWS / HOT_GROUP_ROWS)
    sample_df = df.select(*map(column, keys)).sample(fraction, seed=0)
    skewed_keys_df, key_count = checkpoint_with_count(
        sample_df.groupBy(*map(column, keys))
        .agg(F.count("*").alias(_ROWS))
        .filter(F.col(_ROWS) > fraction * HOT_GROUP_ROWS)
        .orderBy(F.desc(_ROWS))
        .limit(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .drop(_ROWS)
    )
    return skewed_keys_df if key_count else None


def with_positions(
    df: DataFrame, order_by: Sequence[Column], name: str
) -> tuple[DataFrame, int]:
    """Add a global 0-based row position and return the DataFrame with its row count."""
    sliced_df = _range_partition_and_sort(df, order_by)
    slice_stats = (
        sliced_df.groupBy(_SLICE).agg(F.min(_ROW_POSITION), F.count("*")).collect()
    )
    offsets = [0] * (max((slice_id for slice_id, _, _ in slice_stats), default=0) + 1)
    total_rows = 0
    for slice_id, first_position, slice_size in sorted(slice_stats):
        offsets[slice_id] = total_rows - first_position
        total_rows += slice_size
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col(_SLICE)]
    return (
        sliced_df.withColumn(name, F.col(_ROW_POSITION) + offset).drop(
            _SLICE, _ROW_POSITION
        ),
        total_rows,
    )


def with_value_ranks(
    df: DataFrame,
    partition_by: Sequence[str],
    value_col: str,
    name: str,
    descending: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Add the 0-based dense rank of `value_col` within each group."""
    sort_order = column(value_col).desc() if descending else column(value_col).asc()
    keys = [column(key) for key in partition_by]
    if _fits_one_slice(row_count):
        rank = F.dense_rank().over(
            Window.partitionBy(_SLICE, *keys).orderBy(sort_order)
        )
        return _coalesce_to_single_slice(df).withColumn(name, rank - 1).drop(_SLICE)

    join_key = F.struct(*keys, column(value_col))
    distinct_df = df.select(*keys, column(value_col)).distinct()
    ranks_df = with_running_columns(
        distinct_df, partition_by, [sort_order], {name: running_count()}
    ).select(join_key.alias(_SEGMENT_KEY), (column(name) - 1).cast("int").alias(name))
    return df.join(ranks_df, join_key == F.col(_SEGMENT_KEY)).drop(_SEGMENT_KEY)


def _apply_sliced_windows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    functions: Mapping[str, RunningFunction],
    row_count: int | None = None,
) -> DataFrame:
    keys = [column(name) for name in partition_by]

    def apply_local_windows(
        sliced_df: DataFrame, sort_cols: Sequence[Column]
    ) -> DataFrame:
        row_window = Window.partitionBy(_SLICE, *keys).orderBy(*sort_cols)
        return sliced_df.select(
            "*", *(fn.own(row_window).alias(name) for name, fn in functions.items())
        )

    local_results = _results_without_carry(functions)
    if _fits_one_slice(row_count):
        return (
            apply_local_windows(_coalesce_to_single_slice(df), order_by)
            .withColumns(local_results)
            .drop(_SLICE)
        )

    sliced_df = _range_partition_and_sort(df, [*keys, *order_by])
    if (slice_count := sliced_df.rdd.getNumPartitions()) <= 1:
        windowed_df = apply_local_windows(
            _coalesce_to_single_slice(sliced_df), [F.col(_ROW_POSITION)]
        )
        return windowed_df.withColumns(local_results).drop(_SLICE, _ROW_POSITION)

    # Partition by slice ID, since the window's hash partitioning can put several slices in one task.
    windowed_df = apply_local_windows(
        sliced_df.repartitionById(slice_count, _SLICE), [F.col(_ROW_POSITION)]
    )
    result_types = column_types(windowed_df.withColumns(local_results))
    merged_results = {
        name: fn.result(column(name), F.col(_CARRY)[name]).cast(result_types[name])
        for name, fn in functions.items()
    }
    # Only a slice's first and last groups can cross a boundary, so it has at most two carries.
    carries_df = F.broadcast(_compute_carries(sliced_df, keys, functions))
    return (
        windowed_df.join(
            carries_df, F.struct(_SLICE, *keys) == F.col(_SEGMENT_KEY), "left"
        )
        .withColumns(merged_results)
        .drop(_SLICE, _ROW_POSITION, _SEGMENT_KEY, _CARRY)
    )


def _cumulative_aggregate(
    value: Column,
    aggregate: Callable[[Column], Column],
    summary: Column,
    combine: Callable[[Column, Column], Column],
) -> RunningFunction:
    start = Window.unboundedPreceding
    return RunningFunction(
        own=lambda row_window: aggregate(value).over(
            row_window.rowsBetween(start, Window.currentRow)
        ),
        summary=summary,
        carry=lambda summaries, summary_window: aggregate(summaries).over(
            summary_window.rowsBetween(start, -1)
        ),
        result=lambda local, carry: local if carry is None else combine(local, carry),
    )


def _results_without_carry(
    functions: Mapping[str, RunningFunction],
) -> dict[str, Column]:
    return {name: fn.result(column(name), None) for name, fn in functions.items()}


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= SMALL_INPUT_BYTES


def _fits_one_slice(row_count: int | None) -> bool:
    return row_count is not None and row_count <= SINGLE_SLICE_ROWS


def _coalesce_to_single_slice(df: DataFrame) -> DataFrame:
    return df.coalesce(1).withColumn(_SLICE, F.spark_partition_id())


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Sort and checkpoint; `_ROW_POSITION` follows the sort order and is consecutive per slice."""
    sorted_df = df.orderBy(*order_by) if order_by else df
    position_cols = {
        _SLICE: F.spark_partition_id(),
        _ROW_POSITION: F.monotonically_increasing_id(),
    }
    return checkpoint(sorted_df.withColumns(position_cols))


def _compute_carries(
    rows: DataFrame, keys: Sequence[Column], functions: Mapping[str, RunningFunction]
) -> DataFrame:
    """Return one carry row per segment for groups that span multiple slices."""
    summaries_df = rows.groupBy(_SLICE, *keys).agg(
        *(fn.summary.alias(name) for name, fn in functions.items())
    )
    summary_window = Window.partitionBy(*keys).orderBy(_SLICE)
    carry_cols = [
        fn.carry(column(name), summary_window).alias(name)
        for name, fn in functions.items()
    ]
    return (
        summaries_df.select(
            F.struct(_SLICE, *keys).alias(_SEGMENT_KEY),
            F.struct(*carry_cols).alias(_CARRY),
            F.count("*").over(_unbounded_window(summary_window)).alias("parts"),
        )
        .filter(F.col("parts") > 1)
        .drop("parts")
    )
