"""Compute roots, depths and subtree totals for a parent-child hierarchy of any depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridspark.functions.columns import column, union_all
from gridspark.storage import materialize_as_parquet


def roll_up(
    nodes_df: DataFrame, key: str, parent_key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Return each node's `root`, `depth` and subtree totals of `value_columns`.

    `key` must be unique and non-null. A node whose parent is null or unknown is a root. Nodes in or
    below a cycle have no root, so all of their computed columns are null.

    Uses pointer jumping. At jump distance r, each node stores its ancestor r levels up (or its root,
    if closer) and the sums over descendants fewer than r levels down. Each iteration doubles r with
    one join and one aggregation, so it takes O(log depth) iterations, and the state always has one
    row per node rather than one per ancestor-descendant pair.
    """
    sum_columns = [f"sum_{index}" for index in range(len(value_columns))]
    state_df = materialize_as_parquet(
        _init_traversal_state(
            nodes_df, key, parent_key, dict(zip(sum_columns, value_columns))
        ),
        "hierarchy",
    )
    jump_distance = 1
    while True:
        observation = Observation()
        max_depth = F.max(F.when(F.col("rooted"), F.col("depth"))).alias("deepest")
        state_df = materialize_as_parquet(
            _pointer_jumping_step(state_df, sum_columns).observe(
                observation, max_depth
            ),
            "hierarchy",
        )
        jump_distance *= 2
        # Depths are contiguous, so if no node is at the maximum reachable depth, only cycles remain.
        if observation.get.get("deepest") != jump_distance - 1:
            break

    output_names = {
        "top": "root",
        "depth": "depth",
        **dict(zip(sum_columns, value_columns)),
    }
    return state_df.select(
        F.col("node").alias(key),
        *(
            F.when(F.col("rooted"), F.col(source)).alias(name)
            for source, name in output_names.items()
        ),
    )


def _init_traversal_state(
    nodes_df: DataFrame, key: str, parent_key: str, sum_sources: dict[str, str]
) -> DataFrame:
    projected_df = nodes_df.select(
        column(key).alias("node"),
        column(parent_key).alias("parent"),
        *(column(source).alias(name) for name, source in sum_sources.items()),
    )
    node_keys_df = nodes_df.select(column(key).alias("known"))
    # Join parentless nodes on their own key to avoid skew from null keys landing in one partition.
    joined_df = projected_df.join(
        node_keys_df, F.coalesce("parent", "node") == F.col("known"), "left"
    )
    is_root = F.col("parent").isNull() | F.col("known").isNull()
    return joined_df.select(
        "node",
        F.coalesce("known", "node").alias("top"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("rooted"),
        *sum_sources,
    )


def _pointer_jumping_step(state_df: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    unresolved_df = state_df.filter(~F.col("rooted"))
    ancestors_df = state_df.select(
        F.col("node").alias("top"), F.struct("top", "depth", "rooted").alias("up")
    )
    advanced_df = unresolved_df.join(ancestors_df, "top").select(
        "node",
        "up.top",
        (F.col("depth") + F.col("up.depth")).alias("depth"),
        "up.rooted",
        *sum_columns,
    )
    propagated_sums_df = unresolved_df.select(F.col("top").alias("node"), *sum_columns)
    # Sums accumulate repeatedly within a cycle and may overflow; those totals are discarded later.
    return (
        union_all([state_df.filter("rooted"), advanced_df, propagated_sums_df])
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("top", "depth", "rooted")),
            *(F.try_sum(name).alias(name) for name in sum_columns),
        )
    )
