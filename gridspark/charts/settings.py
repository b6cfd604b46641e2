"""Parse a chart cell's JSON settings, keeping only the options that affect its data.

A horizontal chart is a vertical chart with its axes swapped, so both are normalized to a
category `axis` and a list of `series`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from gridspark.errors import CellError
from gridspark.functions.dates import DAY, TIME_UNITS
from gridspark.settings import Settings, entries, parse_settings, get_section

NO_AGGREGATE = "none"
NOMINAL = "nominal"
QUANTITATIVE = "quantitative"
TEMPORAL = "temporal"
SCALE_TYPES = {"NUMBER": QUANTITATIVE, "DATE": TEMPORAL}

# Color override key for an ungrouped series.
DEFAULT_GROUP = "default"

DEFAULT_MAX_BINS = 10
DEFAULT_FACET_BINS = 5

# Maps each subplot direction to its output column name.
FACET_COLUMNS = {"horizontal": "facet_column", "vertical": "facet_row"}


@dataclass(frozen=True)
class Encoding:
    """Mapping of a column to a chart axis.

    `scale` is inferred when unset. `time_unit` applies only to temporal scales.
    """

    field: str | None
    scale: str | None = None
    time_unit: str | None = None
    descending: bool = False
    aggregate: str = NO_AGGREGATE

    @classmethod
    def parse(
        cls,
        config: Mapping[str, Any],
        time_unit: str | None = None,
        aggregate: str = NO_AGGREGATE,
    ) -> Encoding:
        unit = _parse_optional_choice(config.get("temporalFormat") or time_unit)
        if unit not in (None, *TIME_UNITS):
            raise CellError(
                f"Unknown temporalFormat '{unit}'; use one of {', '.join(TIME_UNITS)}"
            )
        return cls(
            field=_parse_optional_choice(config.get("field")),
            scale=SCALE_TYPES.get(config.get("type"), config.get("type") or None),
            time_unit=unit,
            descending=config.get("sort") == "descending",
            aggregate=config.get("aggregate") or aggregate,
        )


@dataclass(frozen=True)
class Series:
    """A single chart layer, grouped by `color` unless that encoding is aggregated."""

    value: Encoding
    mark: str
    color: Encoding | None
    color_overrides: Mapping[str, str]

    @property
    def color_is_group(self) -> bool:
        return self.color is not None and self.color.aggregate == NO_AGGREGATE


@dataclass(frozen=True)
class Facet:
    column: str
    field: str
    max_bins: int | None


@dataclass(frozen=True)
class SeriesSettings:
    axis: Encoding
    series: tuple[Series, ...]
    facets: tuple[Facet, ...]


@dataclass(frozen=True)
class HistogramSettings:
    field: str
    max_bins: int
    step: float | None
    as_share: bool


@dataclass(frozen=True)
class PieSettings:
    color_field: str
    size_field: str
    by_count: bool


ChartSettings = SeriesSettings | HistogramSettings | PieSettings


def parse_chart(settings: Settings) -> ChartSettings | None:
    """Parse chart settings, returning None if a required field is unset.

    Saved cells may contain only the axes, without the `chartType` and `chartSettings` wrapper.
    """
    source = parse_settings(settings, "chart settings")
    if "xAxis" in source:
        source = {**source, "chartType": "main", "chartSettings": source}
    chart_type = source.get("chartType")
    if not chart_type:
        return None
    if chart_type not in _PARSERS:
        raise CellError(
            f"Unknown chartType '{chart_type}'; use one of {', '.join(_PARSERS)}"
        )
    return _PARSERS[chart_type](source)


def _parse_optional_choice(value: Any) -> str | None:
    """Return the selected string, or None if unset (sent by the editor as 'none' or '')."""
    return value if isinstance(value, str) and value not in ("", "none") else None


def _parse_vertical(source: Mapping[str, Any]) -> SeriesSettings | None:
    layers = entries(get_section(source, "chartSettings", "yAxis"), "primary")
    return _parse_series_settings(
        source, get_section(source, "chartSettings", "xAxis"), layers, "grouped_column"
    )


def _parse_horizontal(source: Mapping[str, Any]) -> SeriesSettings | None:
    axis_config = get_section(source, "swappedChartSettings", "yAxis")
    layer = get_section(source, "swappedChartSettings", "xAxis")
    mark = axis_config.get("mark") or layer.get("mark") or "grouped_bar"
    return _parse_series_settings(source, axis_config, [{**layer, "mark": mark}], mark)


def _parse_series_settings(
    source: Mapping[str, Any],
    axis_config: Mapping[str, Any],
    layers: list[Mapping[str, Any]],
    default_mark: str,
) -> SeriesSettings | None:
    axis = Encoding.parse(axis_config, time_unit=DAY)
    if axis.field is None:
        return None
    if not any(layer.get("field") for layer in layers):
        layers = [{"aggregate": NO_AGGREGATE}]
    series = []
    for layer_number, layer in enumerate(layers, start=1):
        mark = layer.get("mark") or default_mark
        name = layer.get("name") or f"{mark} layer {layer_number}"
        color = Encoding.parse(get_section(layer, "color_by"))
        color_config = get_section(
            source, "styleSettings", "markSettings", name, "color"
        )
        use_overrides = color.field is None or color_config.get("mode") == "all_fields"
        overrides = get_section(color_config, "hex") if use_overrides else {}
        value = Encoding.parse(layer, aggregate="sum")
        series.append(Series(value, mark, color if color.field else None, overrides))

    facets = []
    for direction, name in FACET_COLUMNS.items():
        config = get_section(source, "subplots", direction)
        max_bins = (
            int(config.get("bin_count") or DEFAULT_FACET_BINS)
            if config.get("bin")
            else None
        )
        if _parse_optional_choice(config.get("field")):
            facets.append(Facet(name, config["field"], max_bins))
    return SeriesSettings(axis, tuple(series), tuple(facets))


def _parse_histogram(source: Mapping[str, Any]) -> HistogramSettings | None:
    config = get_section(source, "histogramSettings")
    if not config.get("field"):
        return None
    bin_mode = get_section(config, "binBy").get("type") or "max_bins"
    bin_value = get_section(config, "binBy").get("value")
    bin_value = DEFAULT_MAX_BINS if bin_value is None else bin_value
    return HistogramSettings(
        field=config["field"],
        max_bins=int(bin_value) if bin_mode == "max_bins" else DEFAULT_MAX_BINS,
        step=float(bin_value) if bin_mode == "step_size" else None,
        as_share=config.get("format") in ("percent", "percentage"),
    )


def _parse_pie(source: Mapping[str, Any]) -> PieSettings | None:
    color, size = (
        get_section(source, "pieSettings", key) for key in ("color_by", "size_by")
    )
    if not color.get("field") or not size.get("field"):
        return None
    return PieSettings(
        color["field"], size["field"], by_count=size.get("aggregate") == "count"
    )


_PARSERS = {
    "main": _parse_vertical,
    "swapped_main": _parse_horizontal,
    "histogram": _parse_histogram,
    "pie": _parse_pie,
}
