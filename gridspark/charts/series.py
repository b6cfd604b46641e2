"""Line, area, column, bar and scatter charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from gridspark.charts import layout
from gridspark.charts.base import Chart, Layer
from gridspark.charts.bins import Bins
from gridspark.charts.interactions import apply_interactions
from gridspark.charts.measures import (
    as_quantity,
    group_key,
    group_name,
    build_measure,
    get_preprocessor,
)
from gridspark.charts.scales import infer_scales, apply_scale
from gridspark.charts.settings import (
    NO_AGGREGATE,
    NOMINAL,
    TEMPORAL,
    Encoding,
    Series,
    SeriesSettings,
)
from gridspark.errors import CellError
from gridspark.functions.columns import (
    column,
    null_if_non_finite,
    union_all,
    without_nan,
)
from gridspark.functions.dates import bucket_label
from gridspark.functions.json_text import as_text
from gridspark.operators.aggregation import aggregate
from gridspark.operators.inference import default_measure
from gridspark.settings import Settings
from gridspark.storage import checkpoint_with_count

# All other aggregates produce a numeric series regardless of the field's type.
_SCALE_PRESERVING_AGGREGATES = (NO_AGGREGATE, "min", "max")


class SeriesChart(Chart):
    """Chart of series sharing a category axis. Methods take a 0-based series index.

    In all results the axis is `x`, even in a horizontal chart, and the measure is `value`.
    `facet_column` and `facet_row` exist if the chart has subplots, `color` if the series is grouped
    by color, and `color_value` if its color is a measure.
    """

    def __init__(
        self,
        source: DataFrame,
        settings: SeriesSettings,
        interactions: Settings = None,
        row_order: Sequence[str] = (),
    ):
        super().__init__(source)
        self._field(settings.axis.field)
        self.settings = settings
        self._interactions = interactions
        self._row_order = list(row_order)
        self._panel_keys = [*(facet.column for facet in settings.facets), "x"]

    @cached_property
    def selection(self) -> DataFrame:
        """The source rows after applying the user's brush and click filters."""
        axis = self.settings.axis.field
        return apply_interactions(
            self.source, axis, self._interactions, self._row_order
        )

    @cached_property
    def layers(self) -> list[Layer]:
        """Each series' `values`, laid out for its mark type. Raw points skip layout."""
        return [self._layer(index) for index in range(len(self.settings.series))]

    def values(self, index: int = 0) -> DataFrame:
        """Return one row per facet, x and color, or per source row for an unaggregated series.

        Raw points retain the other source columns for tooltips.
        """
        series = self._series(index)
        color_key = self._color_key(series)
        if series.value.aggregate == NO_AGGREGATE:
            return self._points(series, color_key)
        encodings = {"value": series.value}
        if series.color and not series.color_is_group:
            encodings["color_value"] = series.color
        return self._summarise(color_key, encodings)

    def side_by_side(self) -> DataFrame:
        """Aggregate all series in one pass as `value_0`, `value_1`, ... by the first series' keys."""
        encodings = {}
        for index, series in enumerate(self.settings.series):
            encodings[f"value_{index}"] = self._series(index).value
            if series.color and not series.color_is_group:
                encodings[f"color_value_{index}"] = series.color
        return self._summarise(self._color_key(self.settings.series[0]), encodings)

    def pivot(
        self, index: int = 0, colors: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Pivot to one row per facet and x with a column per color, for line chart tooltips.

        `colors` maps column names to exact values; an empty string also matches null. If omitted,
        Spark first collects the distinct groups and fails above `spark.sql.pivotMaxValues`.
        """
        series = self._series(index)
        if not series.color_is_group:
            raise CellError("Only a series that is split by color can be pivoted")
        field = self._field(series.color.field)
        color = F.coalesce(as_text(*field), F.lit("")) if colors else group_name(*field)
        grouped = self._summarise({"color": color}, {"value": series.value}).groupBy(
            *self._panel_keys
        )
        if not colors:
            return grouped.pivot("color").agg(F.max("value"))
        pivot_cols = {
            name: F.when(F.col("color") == pivot_value, F.col("value"))
            for name, pivot_value in colors.items()
        }
        return grouped.agg(
            *(F.max(expr).alias(name) for name, expr in pivot_cols.items())
        )

    def labels(self, index: int = 0) -> DataFrame:
        """Return data labels by `label_mode`: `per_color` for each mark and `total` for each x."""
        series = self._series(index)
        marks_df = self.layers[index].marks
        if series.value.aggregate in ("sum", "count", NO_AGGREGATE):
            totals_df = marks_df.groupBy(*self._panel_keys).agg(
                F.sum("value").alias("value")
            )
        else:
            totals_df = self._summarise({}, {"value": series.value})
        output_cols = [*self._panel_keys, "color", "value", "label_position", "label"]
        labels_df = union_all(
            layout.with_labels(df).withColumn("label_mode", F.lit(mode))
            for mode, df in (("per_color", marks_df), ("total", totals_df))
        )
        return labels_df.select(
            "label_mode", *(name for name in output_cols if name in labels_df.columns)
        )

    def _series(self, index: int) -> Series:
        series = self.settings.series[index]
        if series.value.field:
            return series
        if (field := default_measure(self.schema)) is None:
            raise CellError("The chart's source has no column to plot")
        return replace(series, value=replace(series.value, field=field))

    def _color_key(self, series: Series) -> dict[str, Column]:
        if not series.color_is_group:
            return {}
        return {"color": group_key(*self._field(series.color.field))}

    @cached_property
    def _default_scales(self) -> dict[str, str]:
        """Inferred scales. Scans only the string columns whose scale is needed but not set."""
        value_encodings = [
            self._series(index).value for index in range(len(self.settings.series))
        ]
        encodings = [
            self.settings.axis,
            *(
                enc
                for enc in value_encodings
                if enc.aggregate in _SCALE_PRESERVING_AGGREGATES
            ),
        ]
        return infer_scales(
            self.source, {enc.field for enc in encodings if not enc.scale}
        )

    def _scale(self, encoding: Encoding) -> str:
        return encoding.scale or self._default_scales[encoding.field]

    def _encoded(self, encoding: Encoding) -> tuple[Column, DataType]:
        return apply_scale(
            *self._field(encoding.field), self._scale(encoding), encoding.time_unit
        )

    @cached_property
    def _x(self) -> Column:
        return without_nan(*self._encoded(self.settings.axis))

    @cached_property
    def _rows(self) -> DataFrame:
        return self.selection.filter(self._x.isNotNull())

    @cached_property
    def _facet_bins(self) -> dict[str, tuple[Bins, Column]]:
        """The bins and numeric input column of each binned facet. All panels share the bins."""
        facet_bins = {}
        for facet in self.settings.facets:
            if facet.max_bins:
                value_col = null_if_non_finite(
                    as_quantity(*self._field(facet.field)).cast("double")
                )
                low, high = self._rows.agg(F.min(value_col), F.max(value_col)).first()
                facet_bins[facet.column] = (
                    Bins.at_most(low or 0.0, high or 0.0, facet.max_bins),
                    value_col,
                )
        return facet_bins

    def _project(self, columns: Mapping[str, Column]) -> DataFrame:
        facet_cols = {
            facet.column: self._encoded(Encoding(facet.field, NOMINAL))[0]
            for facet in self.settings.facets
        }
        facet_cols |= {
            name: bins.number(value) for name, (bins, value) in self._facet_bins.items()
        }
        output_cols = {**facet_cols, "x": self._x, **columns}
        return self._rows.select(
            *(expr.alias(name) for name, expr in output_cols.items())
        )

    def _described(self, marks_df: DataFrame) -> DataFrame:
        """Add bin edges and axis labels, which are cheaper to derive per mark than per row."""
        derived_cols = {
            name: bins.describe(F.col(name))
            for name, (bins, _) in self._facet_bins.items()
        }
        axis = self.settings.axis
        if axis.time_unit and self._scale(axis) == TEMPORAL:
            derived_cols["x_label"] = bucket_label(F.col("x"), axis.time_unit)
        return marks_df.withColumns(derived_cols)

    def _summarise(
        self, keys: Mapping[str, Column], encodings: Mapping[str, Encoding]
    ) -> DataFrame:
        # Streaming queries have no distinct counts, so their state schema is unaffected.
        compact = any(
            encoding.aggregate == "distinct" for encoding in encodings.values()
        )
        inputs, measures = {}, {}
        for name, encoding in encodings.items():
            agg_name = (
                "sum" if encoding.aggregate == NO_AGGREGATE else encoding.aggregate
            )
            dtype = self._encoded(encoding)[1] if compact else None
            # Deduplicate input columns so that multiple quantiles of a field share one ranking.
            input_key = get_preprocessor(agg_name, dtype), replace(
                encoding, aggregate=NO_AGGREGATE
            )
            input_col = inputs.setdefault(input_key, f"input_{len(inputs)}")
            measures[name] = build_measure(agg_name, input_col, compact)
        input_exprs = {
            name: preprocess(*self._encoded(enc))
            for (preprocess, enc), name in inputs.items()
        }
        input_df = self._project({**keys, **input_exprs})
        return self._described(
            aggregate(input_df, [*self._panel_keys, *keys], measures)
        )

    def _points(self, series: Series, color_key: Mapping[str, Column]) -> DataFrame:
        encoded_fields = {
            self.settings.axis.field,
            series.value.field,
            series.color and series.color.field,
        }
        output_cols = {"value": self._encoded(series.value)[0], **color_key}
        for name in self.source.columns:
            if (
                name not in encoded_fields or name in self._row_order
            ) and name not in self._panel_keys:
                output_cols.setdefault(name, column(name))
        return self._described(self._project(output_cols))

    def _layer(self, index: int) -> Layer:
        series = self._series(index)
        values_df = self.values(index)
        is_raw = series.value.aggregate == NO_AGGREGATE
        row_order = [column(name) for name in self._row_order] if is_raw else []
        field_count = len(set(values_df.columns) - {"x_label"})
        if is_raw and series.mark in ("point", "line"):
            return Layer(values_df, values_df.count(), field_count, row_order)

        marks_df, mark_count = checkpoint_with_count(values_df)
        order_by = row_order or [F.col("value")]
        if series.color_is_group:
            order_by = [
                F.desc("color") if series.color.descending else F.asc("color"),
                *row_order,
            ]
        axis_descending = self.settings.axis.descending
        marks_df = layout.with_colors(marks_df, mark_count, series, index)
        if series.mark.startswith("full_stacked"):
            marks_df = layout.stack_normalized(
                marks_df, mark_count, self._panel_keys, order_by
            )
        elif series.mark.startswith("stacked"):
            marks_df = layout.stack_from_zero(
                marks_df, mark_count, self._panel_keys, order_by
            )
        elif series.mark.startswith("grouped"):
            marks_df = layout.side_by_side(
                marks_df, mark_count, self._panel_keys, series, axis_descending
            )
        axis_order = F.desc("x") if axis_descending else F.asc("x")
        drawing_order = row_order or [axis_order, *self._panel_keys[:-1], *order_by]
        return Layer(marks_df, mark_count, field_count, drawing_order)
