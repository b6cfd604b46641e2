"""Define a report as a list of cells that reference upstream results by name.

Results stay lazy, so Catalyst plans the whole chain as one query when the save cell writes it.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame

from gridspark.functions.columns import column
from gridspark.notebook import Notebook
from gridspark.operators.kpi import change_direction, with_previous_month
from gridspark.operators.text import with_rendered_templates
from gridspark.settings import Settings
from gridspark.sources.datasource import frame_source
from gridspark.sql.statements import DUCKDB


class Cell(Protocol):
    name: str

    def run(self, notebook: Notebook) -> DataFrame | None:
        """Return the cell's result, which downstream cells reference by `name`."""


@dataclass(frozen=True)
class SqlCell:
    """Runs SQL over the DataFrames and upstream cells listed in `reads`."""

    name: str
    reads: Sequence[str]
    query: str
    dialect: str = DUCKDB

    def run(self, notebook: Notebook) -> DataFrame:
        notebook.require(*self.reads)
        return notebook.sql(
            self.query, frame_source(self.reads[0]), dialect=self.dialect
        ).frame


@dataclass(frozen=True)
class TableCell:
    name: str
    reads: str
    settings: Settings

    def run(self, notebook: Notebook) -> DataFrame:
        return notebook.table(frame_source(self.reads), self.settings).frame


@dataclass(frozen=True)
class MonthlyKpiCell:
    """Adds `previous` (the group's `value` in the prior calendar month) and change `direction`."""

    name: str
    reads: str
    keys: Sequence[str]
    month: str
    value: str

    def run(self, notebook: Notebook) -> DataFrame:
        df = with_previous_month(
            notebook[self.reads], self.keys, self.month, self.value, "previous"
        )
        return df.withColumn(
            "direction", change_direction(column(self.value) - column("previous"))
        )


@dataclass(frozen=True)
class TextCell:
    """Renders the template into column `name`, using each row's values and derived `variables`."""

    name: str
    reads: str
    template: str
    variables: Mapping[str, Column] = field(default_factory=dict)

    def run(self, notebook: Notebook) -> DataFrame:
        df = notebook[self.reads].withColumns(dict(self.variables))
        return with_rendered_templates(df, {self.name: self.template}).drop(
            *self.variables
        )


@dataclass(frozen=True)
class SaveCell:
    """Saves `columns` (default: all) and returns a preview, or None if the run disallows saving."""

    name: str
    reads: str
    settings: Settings
    columns: Sequence[str] = ()

    def run(self, notebook: Notebook) -> DataFrame | None:
        df = notebook[self.reads]
        save_result = notebook.save(
            df.select(*map(column, self.columns or df.columns)), self.settings
        )
        return save_result and save_result.preview()


def run_report(notebook: Notebook, cells: Iterable[Cell]) -> None:
    """Run cells in the given order, raising `CellError` if a cell references a missing result."""
    for cell in cells:
        if (result := cell.run(notebook)) is not None:
            notebook.bind(cell.name, result)
