"""Grouped aggregation with exact quantiles and modes for groups of any size.

Spark's `percentile`, `median` and `mode` buffer all distinct values of a group in one task's
memory. This module counts the values first, then ranks them with a running sum over sorted ranges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import column, union_all
from gridspark.operators.windows import group_total, running_sum, with_running_columns

_INPUT = "__input"
_VALUE = "__value"
_FREQUENCY = "__copies"
_CUMULATIVE_COUNT = "__up_to"
_TOTAL = "__total"


@dataclass(frozen=True)
class Quantile:
    """The interpolated value at rank `share * (n - 1)` of a numeric column; NaN sorts last."""

    source: str
    share: float

    def pick(self) -> Column:
        """Return the aggregate expression for the quantile of one column's ranked value counts."""
        rank = (F.col(_TOTAL) - 1) * self.share
        cumulative_count = F.col(_CUMULATIVE_COUNT)
        lower = F.min(F.when(cumulative_count > F.floor(rank), F.col(_VALUE)))
        upper = F.min(F.when(cumulative_count > F.ceil(rank), F.col(_VALUE)))
        weight = F.max(rank % 1)
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )


@dataclass(frozen=True)
class Mode:
    """The most frequent value of a numeric column; ties resolve to the lowest value."""

    source: str

    def pick(self) -> Column:
        """Return the aggregate expression for the mode of one column's value counts."""
        return F.min_by(_VALUE, F.struct(-F.col(_FREQUENCY), _VALUE))


Measure = Column | Quantile | Mode


def aggregate(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute `groupBy(keys).agg(measures)`, with support for `Quantile` and `Mode` measures."""
    group_cols = [column(key) for key in keys]
    native_aggs = [
        measure.alias(name)
        for name, measure in measures.items()
        if isinstance(measure, Column)
    ]
    stats = [
        measure for measure in measures.values() if not isinstance(measure, Column)
    ]
    if not stats:
        return df.groupBy(*group_cols).agg(*native_aggs)

    # Compute every distinct statistic for every source column, using one expression per statistic.
    source_cols = list(dict.fromkeys(stat.source for stat in stats))
    distinct_stats = list(dict.fromkeys(replace(stat, source="") for stat in stats))
    counts_df = _value_counts(
        df,
        keys,
        source_cols,
        any(isinstance(stat, Quantile) for stat in distinct_stats),
    )
    stat_aggs = [
        stat.pick().alias(f"__pick_{index}")
        for index, stat in enumerate(distinct_stats)
    ]
    partial_dfs = [counts_df.groupBy(*group_cols, _INPUT).agg(*stat_aggs)]
    if native_aggs:
        partial_dfs.append(df.groupBy(*group_cols).agg(*native_aggs))

    def get_measure_column(name: str, measure: Measure) -> Column:
        if isinstance(measure, Column):
            return column(name)
        stat_col = F.col(f"__pick_{distinct_stats.index(replace(measure, source=''))}")
        return F.when(F.col(_INPUT) == source_cols.index(measure.source), stat_col)

    final_aggs = [
        F.max(get_measure_column(name, measure)).alias(name)
        for name, measure in measures.items()
    ]
    return union_all(partial_dfs).groupBy(*group_cols).agg(*final_aggs)


def _value_counts(
    df: DataFrame, keys: Sequence[str], source_cols: Sequence[str], with_ranks: bool
) -> DataFrame:
    """Count each value per group and source column. Nulls count as 0, preserving all-null groups."""
    group_cols = [column(key) for key in keys]
    values = F.array(*(column(source_col).cast("double") for source_col in source_cols))
    counts_df = (
        df.select(*group_cols, F.posexplode(values).alias(_INPUT, _VALUE))
        .groupBy(*group_cols, _INPUT, _VALUE)
        .agg(F.count(_VALUE).alias(_FREQUENCY))
    )
    if not with_ranks:
        return counts_df
    rank_cols = {
        _CUMULATIVE_COUNT: running_sum(F.col(_FREQUENCY)),
        _TOTAL: group_total(F.col(_FREQUENCY)),
    }
    return with_running_columns(counts_df, [*keys, _INPUT], [F.col(_VALUE)], rank_cols)
