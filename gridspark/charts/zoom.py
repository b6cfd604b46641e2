"""Row counts for every zoom level of a time axis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import column, first_match
from gridspark.functions.dates import (
    SECOND,
    TIME_UNITS,
    as_utc_time,
    bucket_label,
    time_bucket,
)


def count_by_time_units(df: DataFrame, field: str) -> DataFrame:
    """Return `row_count` and `label` per `unit` and `bucket_start` for all `TIME_UNITS`.

    The input is scanned once to count rows per second. Coarser units roll up those counts.
    """
    timestamp = as_utc_time(column(field), df.schema[field].dataType)
    per_second_df = (
        df.filter(timestamp.isNotNull())
        .groupBy(time_bucket(timestamp, SECOND).alias("second"))
        .agg(F.count("*").alias("rows"))
    )
    bucket_starts = [
        time_bucket(F.col("second"), unit).alias(unit) for unit in TIME_UNITS
    ]
    label = first_match(
        (F.col("unit") == unit, bucket_label(F.col("bucket_start"), unit))
        for unit in TIME_UNITS
    )
    return (
        per_second_df.unpivot("rows", bucket_starts, "unit", "bucket_start")
        .groupBy("unit", "bucket_start")
        .agg(label.alias("label"), F.sum("rows").alias("row_count"))
    )
