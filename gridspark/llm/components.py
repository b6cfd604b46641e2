"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.storage import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for every node in the bigint edge list `edges(a, b)`.

    Each component is identified by one of its nodes. In each round, every node is assigned the
    leader with the smallest hash among itself and its neighbours. The graph shrinks by a constant
    factor, so even a long chain converges in O(log n) rounds. Each round is materialized to
    shared storage.
    """
    leaders_by_round: list[DataFrame] = []
    edges = materialize_as_parquet(edges.select("a", "b"), "links")
    while not leaders_by_round or not edges.isEmpty():
        leaders = materialize_as_parquet(
            _elect_leaders(edges, seed=len(leaders_by_round)), "leaders"
        )
        edges = materialize_as_parquet(_contract_edges(edges, leaders), "links")
        leaders_by_round.append(leaders)

    # Join the rounds in reverse order so that only the final join is large.
    components = leaders_by_round.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leaders_by_round):
        components = leaders.join(
            components.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = F.explode(F.array("a", "b"))
    neighbours = edges.withColumn("node", endpoints).withColumn("neighbour", endpoints)
    leader = F.min_by("neighbour", F.xxhash64(F.lit(seed), "neighbour"))
    return neighbours.groupBy("node").agg(leader.alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    leader_edges = edges.join(leaders.toDF("a", "one"), "a").join(
        leaders.toDF("b", "other"), "b"
    )
    return (
        leader_edges.filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
        .distinct()
    )
