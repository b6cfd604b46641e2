"""Result type for SQL and table cells."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, Row

from gridspark.errors import redacted_errors
from gridspark.functions.columns import union_all
from gridspark.operators.inference import semantic_schema, to_semantic_type
from gridspark.operators.table import TableView
from gridspark.operators.text import collect_as_json, to_json_compatible
from gridspark.sources.cache import CacheInfo


class TableResult:
    """A cell's full result and the requested page. Each part is computed lazily on first use.

    `typed_source` indicates that the source (e.g. a warehouse) declares its schema, so string
    columns need no type inference. `set_aside` holds the rejected files and records for each path.
    """

    def __init__(
        self,
        view: TableView,
        limit: int,
        offset: int,
        cache: CacheInfo,
        typed_source: bool = False,
        set_aside: Sequence[DataFrame] = (),
    ):
        self.view = view
        self.limit = limit
        self.offset = offset
        self.cache = cache
        self._typed_source = typed_source
        self._set_aside = list(set_aside)

    @property
    def set_aside(self) -> DataFrame | None:
        """Unreadable files and malformed records, with `path`, `problem` and `cells` columns.

        None unless this run of the cell read delimited or JSON files.
        """
        return union_all(self._set_aside) if self._set_aside else None

    @property
    def frame(self) -> DataFrame:
        """The full filtered and sorted DataFrame."""
        return self.view.sorted()

    @cached_property
    def page(self) -> DataFrame:
        with redacted_errors():
            return self.view.page(self.limit, self.offset)

    @property
    def total_rows(self) -> int:
        return self._footer.total_rows

    @property
    def calculations(self) -> dict[str, dict[str, Any]]:
        """Mapping of calculation ID to its `type`, `value` and, on failure, `error`."""
        footer = self.view.footer()
        return {
            key: {"type": calculation.kind, "value": self._footer.results[key]}
            | ({"error": footer.errors[key]} if key in footer.errors else {})
            for key, calculation in footer.calculations.items()
        }

    @cached_property
    def schema(self) -> dict[str, str]:
        """The semantic type of each column."""
        if self._typed_source:
            return {
                field.name: to_semantic_type(field.dataType)
                for field in self.view.rows.schema
            }
        with redacted_errors():
            return semantic_schema(self.view.rows)

    def json_rows(self) -> str:
        """Serialize the page as a JSON array."""
        with redacted_errors():
            return collect_as_json(self.page, self.limit)

    def response(self) -> dict[str, Any]:
        """Return the page and its metadata as a JSON-serializable dict."""
        return {
            "rows": json.loads(self.json_rows()),
            "limit": self.limit,
            "offset": self.offset,
            "total_rows": self.total_rows,
            "cache": self.cache._asdict(),
            "applied_settings": self.view.settings.source,
            "skipped": [
                {
                    "id": item.condition.id,
                    "column": item.condition.column,
                    "reason": item.reason,
                }
                for item in self.view.skipped
            ],
            "calculations": to_json_compatible(self.calculations),
            "set_aside": sum(rejected_df.count() for rejected_df in self._set_aside),
        }

    @cached_property
    def _footer(self) -> Row:
        with redacted_errors():
            return self.view.footer().values().collect()[0]
