"""Base chart classes, statuses and rendering limits."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType

from gridspark.errors import CellError, redacted_errors
from gridspark.functions.columns import column
from gridspark.operators.inference import semantic_schema
from gridspark.operators.text import collect_as_json

SUCCESS = "SUCCESS"
EMPTY = "EMPTY"
OVERLOADED = "OVERLOADED"

# Maximum number of cells (marks * data fields) sent to the browser per layer.
MAX_CELLS = 50_000


def is_overloaded[N: (int, Column)](num_marks: N, num_fields: N) -> bool | Column:
    return num_marks * num_fields > MAX_CELLS


@dataclass(frozen=True)
class Layer:
    """All `count` marks of one series. `order` determines which are kept on truncation.

    `fields` is the number of data fields per mark, excluding derived labels, colors and positions.
    """

    marks: DataFrame
    count: int
    fields: int
    order: Sequence[Column] = ()

    @property
    def is_overloaded(self) -> bool:
        return is_overloaded(self.count, self.fields)

    def drawn(self) -> DataFrame:
        """Return the marks to render, sorted by `order` and truncated to fit `MAX_CELLS`."""
        sorted_df = self.marks.orderBy(*self.order) if self.order else self.marks
        return sorted_df.limit(max(1, MAX_CELLS // self.fields))


class Chart:
    """Base class for charts over `source`. Used directly when no fields have been selected.

    Aggregations cover all rows and `layers` hold all marks; only `Layer.drawn` truncates.
    Properties are computed lazily. `find_schema` requires a scan, so charts with the same source
    can share it.
    """

    def __init__(self, source: DataFrame):
        self.source = source
        self.find_schema: Callable[[], dict[str, str]] = partial(
            semantic_schema, source
        )

    @cached_property
    def schema(self) -> dict[str, str]:
        """The semantic type of each source column."""
        return self.find_schema()

    @cached_property
    def layers(self) -> list[Layer]:
        return []

    @property
    def status(self) -> str:
        if not self.layers:
            return EMPTY
        return (
            OVERLOADED if any(layer.is_overloaded for layer in self.layers) else SUCCESS
        )

    @redacted_errors()
    def response(self) -> dict[str, Any]:
        """Return the JSON-serializable payload the client needs to render the chart."""
        layers = [
            json.loads(collect_as_json(layer.drawn(), MAX_CELLS))
            for layer in self.layers
        ]
        return {"status": self.status, "schema": self.schema, "layers": layers}

    def _field(self, name: str) -> tuple[Column, DataType]:
        if name not in self.source.columns:
            raise CellError(f"The chart's source has no column '{name}'")
        return column(name), self.source.schema[name].dataType
