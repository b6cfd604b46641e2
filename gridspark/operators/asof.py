"""As-of join: match each row to the row of another DataFrame that is nearest in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.errors import CellError
from gridspark.functions.columns import column, sortable_columns, union_all
from gridspark.operators.windows import last_known, with_running_columns

COMPARISONS = (">=", ">", "<=", "<")

_CANDIDATE = "__offer"
_SPREAD = "__spread"


def asof_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    comparison: str = ">=",
    output_col: str = "match",
) -> DataFrame:
    """Return every left row, with the nearest right row's other columns as the struct `output_col`.

    Both DataFrames must contain `join_keys` and `time_col`. A match requires equal keys and
    `left time <comparison> right time`. Nulls never match, and unmatched rows get a null struct.
    Ties on time resolve to the greatest right row, comparing columns in order.

    Instead of generating candidate pairs, both sides are unioned and sorted by time, and right rows
    are forward-filled. The cost is that of a sort, regardless of key skew.
    """
    if comparison not in COMPARISONS:
        raise CellError(
            f"An as-of join compares times with one of {', '.join(COMPARISONS)}"
        )
    join_cols = [*join_keys, time_col]
    payload_df = right.drop(*join_keys, time_col)
    candidates_df = right.select(
        *map(column, join_cols),
        F.struct(*map(column, payload_df.columns)).alias(_CANDIDATE),
    )
    for key in join_cols:
        candidates_df = candidates_df.filter(column(key).isNotNull())
    # Salt left rows with a hash so that rows with the same key and time can span partitions.
    salted_left_df = left.withColumn(
        _SPREAD, F.xxhash64(*map(column, sortable_columns(left)))
    )

    is_left_row = F.col(_SPREAD).isNotNull()
    sort_order = [
        (
            column(time_col).asc_nulls_first()
            if ">" in comparison
            else column(time_col).desc_nulls_first()
        ),
        is_left_row.asc() if "=" in comparison else is_left_row.desc(),
        F.col(_SPREAD),
        *(F.col(_CANDIDATE)[field] for field in sortable_columns(payload_df)),
    ]
    filled_df = with_running_columns(
        union_all([salted_left_df, candidates_df]),
        join_keys,
        sort_order,
        {output_col: last_known(F.col(_CANDIDATE))},
    )
    return filled_df.filter(is_left_row).drop(_SPREAD, _CANDIDATE)
