"""Joins that stay parallel when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import column

_KEY = "__lookup_key"


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join `lookup_df`, which must have one row per key. Null keys match each other.

    Adaptive query execution splits skewed partitions only if both sides of a join come directly
    from a shuffle. A table just aggregated by the join keys needs no further shuffle, so a plain
    join with it is never split. Joining on a struct of the keys forces a new shuffle.
    """
    join_key = F.struct(*map(column, keys))
    keyed_lookup_df = lookup_df.withColumn(_KEY, join_key).drop(*keys)
    return df.withColumn(_KEY, join_key).join(keyed_lookup_df, _KEY, "left").drop(_KEY)
