"""Build a chart from a chart cell's settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.charts.base import Chart
from gridspark.charts.distributions import Histogram, Pie
from gridspark.charts.series import SeriesChart
from gridspark.charts.settings import (
    NOMINAL,
    SCALE_TYPES,
    HistogramSettings,
    PieSettings,
    parse_chart,
)
from gridspark.functions.columns import lookup
from gridspark.operators.inference import default_measure, profile_columns
from gridspark.settings import Settings
from gridspark.storage import checkpoint


def build_chart(
    df: DataFrame,
    settings: Settings,
    interactions: Settings = None,
    row_order: Sequence[str] = (),
) -> Chart:
    """Build the chart described by `settings`. `interactions` apply only to charts with an axis."""
    parsed_settings = parse_chart(settings)
    if parsed_settings is None:
        return Chart(df)
    if isinstance(parsed_settings, HistogramSettings):
        return Histogram(df, parsed_settings)
    if isinstance(parsed_settings, PieSettings):
        return Pie(df, parsed_settings)
    return SeriesChart(df, parsed_settings, interactions, row_order)


def describe_source(df: DataFrame) -> DataFrame:
    """Return each column's semantic type, scale and default measure flag for the chart editor."""
    profile_df = checkpoint(
        profile_columns(df).select("column_name", "position", "semantic_type")
    )
    types_by_column = {
        name: semantic_type for name, _, semantic_type in profile_df.collect()
    }
    measure_name = default_measure({name: types_by_column[name] for name in df.columns})
    return profile_df.withColumns(
        {
            "scale_type": F.coalesce(
                lookup(F.col("semantic_type"), SCALE_TYPES), F.lit(NOMINAL)
            ),
            "is_default_measure": F.col("column_name").eqNullSafe(measure_name),
        }
    )
