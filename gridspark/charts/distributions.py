"""Distribution charts: histograms and pie charts."""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.charts.base import Chart, Layer
from gridspark.charts.bins import Bins
from gridspark.charts.measures import as_quantity, group_key, palette_color
from gridspark.charts.settings import HistogramSettings, PieSettings
from gridspark.functions.columns import null_if_non_finite
from gridspark.functions.numbers import format_short
from gridspark.operators.windows import (
    group_total,
    running_count,
    running_sum,
    with_running_columns,
)
from gridspark.storage import checkpoint_with_count


class Histogram(Chart):
    """Histogram of a column's finite values. Scans once for the range and once for bin counts."""

    def __init__(self, source: DataFrame, settings: HistogramSettings):
        super().__init__(source)
        self.settings = settings

    @cached_property
    def layers(self) -> list[Layer]:
        return [
            Layer(
                *checkpoint_with_count(self.bins()), fields=3, order=[F.col("bin_no")]
            )
        ]

    def bins(self) -> DataFrame:
        """Return the non-empty bins with their edges, label, `row_count` and optional `share`."""
        value_col = null_if_non_finite(
            as_quantity(*self._field(self.settings.field)).cast("double")
        )
        values_df = self.source.select(value_col.alias("number")).dropna()
        low, high, total_count = values_df.agg(
            F.min("number"), F.max("number"), F.count("*")
        ).first()
        if self.settings.step is None:
            bins = Bins.at_most(low or 0.0, high or 0.0, self.settings.max_bins)
        else:
            bins = Bins.of_width(low or 0.0, high or 0.0, self.settings.step)

        edges = format_short(F.col("bin_start")), format_short(F.col("bin_end"))
        counts_df = (
            values_df.groupBy(bins.number(F.col("number")).alias("bin_no"))
            .agg(F.count("*").alias("row_count"))
            .select(bins.describe(F.col("bin_no")).alias("bin"), "row_count")
            .select("bin.*", "row_count")
            .withColumn("bin_label", F.format_string("[%s, %s)", *edges))
        )
        if self.settings.as_share:
            return counts_df.withColumn(
                "share", F.try_divide("row_count", F.lit(total_count))
            )
        return counts_df


class Pie(Chart):
    """Pie chart with slices sized by row count or by the sum of a column."""

    def __init__(self, source: DataFrame, settings: PieSettings):
        super().__init__(source)
        self.settings = settings

    @cached_property
    def layers(self) -> list[Layer]:
        """A single layer with one row per `slice`: its value, shares of the totals and angles."""
        by_count = self.settings.by_count
        size_field = self._field(self.settings.size_field)
        size_expr = F.sum(F.lit(1) if by_count else as_quantity(*size_field))
        slice_key = group_key(*self._field(self.settings.color_field))
        slices_df, slice_count = checkpoint_with_count(
            self.source.groupBy(slice_key.alias("slice")).agg(
                F.count("*").alias("row_count"),
                F.coalesce(size_expr, F.lit(0)).alias("value"),
            )
        )
        value, order_by = F.col("value"), [F.col("slice")]
        window_aggs = {
            "place": running_count(),
            "so_far": running_sum(value),
            "total": group_total(value),
            "all_rows": group_total(F.col("row_count")),
        }
        total = F.col("total").cast("double")
        marks_df = with_running_columns(
            slices_df, [], order_by, window_aggs, slice_count
        ).select(
            "slice",
            "row_count",
            (F.col("row_count") / F.col("all_rows")).alias("count_share"),
            value,
            F.try_divide(value, total).alias("share"),
            (F.try_divide(F.col("so_far") - value, total) * math.tau).alias(
                "start_angle"
            ),
            (F.try_divide("so_far", total) * math.tau).alias("end_angle"),
            palette_color(F.col("place") - 1).alias("color_hex"),
        )
        return [Layer(marks_df, slice_count, fields=2, order=order_by)]
