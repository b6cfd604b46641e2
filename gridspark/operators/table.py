"""Apply a table cell's filters, styles, sorting, footer and pagination to a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.errors import CellError
from gridspark.functions.columns import (
    column,
    column_types,
    is_sortable,
    sortable_columns,
)
from gridspark.operators.calculations import Calculation, Footer
from gridspark.operators.conditions import UNIQUE, Condition, SkippedCondition, fold
from gridspark.operators.inference import find_date_text_columns, filter_types
from gridspark.operators.windows import with_positions
from gridspark.settings import Settings, entries, parse_settings, get_section

POSITION = "_position"
STYLES = "_styles"
DEFAULT_STYLE_COLOR = "#FFFFFF"

# Pages that end within this many rows use a top-k scan; deeper pages require a full sort.
TOP_K_ROWS = 1_000

# Logical plan nodes that preserve row order, and leaf nodes with a deterministic row order.
_ORDER_PRESERVING_NODES = {
    "Project",
    "Filter",
    "Generate",
    "GlobalLimit",
    "LocalLimit",
    "Offset",
    "WithCTE",
}
_IN_MEMORY_SOURCE_NODES = {"LogicalRDD", "LocalRelation", "Range", "OneRowRelation"}


@dataclass(frozen=True)
class StyleRule:
    id: str | None
    color: str
    conditions: tuple[Condition, ...]

    @classmethod
    def parse(cls, entry: Mapping[str, Any]) -> StyleRule:
        conditions = entries(entry, "conditions")
        return cls(
            id=entry.get("id"),
            color=entry.get("color") or DEFAULT_STYLE_COLOR,
            conditions=tuple(
                Condition.parse(item, entry.get("column")) for item in conditions
            ),
        )


@dataclass(frozen=True)
class TableSettings:
    """Parsed `filters`, `styles`, `sort` and `calculations`. `source` holds the raw settings."""

    source: Mapping[str, Any]
    filters: tuple[Condition, ...]
    styles: tuple[StyleRule, ...]
    sort_column: str | None
    descending: bool
    calculations: tuple[Calculation, ...]

    @classmethod
    def parse(cls, settings: Settings) -> TableSettings:
        source = parse_settings(settings, "table settings")
        sort = get_section(source, "sort")
        return cls(
            source=source,
            filters=tuple(map(Condition.parse, entries(source, "filters"))),
            styles=tuple(map(StyleRule.parse, entries(source, "styles"))),
            sort_column=sort.get("column"),
            descending=str(sort.get("direction")).lower() == "desc",
            calculations=tuple(map(Calculation.parse, entries(source, "calculations"))),
        )


def keep_unique(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose value in column `key` is non-null and occurs exactly once.

    Partial aggregation combines duplicates before the shuffle, which avoids skew. A window or a
    join back to the counts would send all rows for a hot key to one task.
    """
    first_values = [
        F.first(column(name)).alias(name) for name in df.columns if name != key
    ]
    return (
        df.filter(column(key).isNotNull())
        .groupBy(column(key))
        .agg(F.count("*").alias("__copies"), *first_values)
        .filter(F.col("__copies") == 1)
        .select(*map(column, df.columns))
    )


class TableView:
    """A DataFrame with table settings applied: filters first, then styles, sort and calculations.

    `row_order` lists the columns that define the source order and uniquely identify each row. They
    break ties in a sort; if omitted, all other columns do, so that pages never overlap. Unordered
    DataFrames, such as file or table scans, are also sorted by all columns for pagination.
    Date-like string columns accept date filters unless `promote_dates` is False.

    `rows` holds the filtered rows, unsorted. `skipped` lists conditions that could not be applied.
    `row_filter` combines all filters except uniqueness filters, which are in `unique_columns`.
    """

    def __init__(
        self,
        df: DataFrame,
        settings: Settings = None,
        row_order: Sequence[str] = (),
        promote_dates: bool = True,
    ):
        self.settings = TableSettings.parse(settings)
        self._row_order = list(row_order)
        dtypes = column_types(df)

        style_conditions = [
            condition for rule in self.settings.styles for condition in rule.conditions
        ]
        date_candidates = [
            item.column
            for item in (*self.settings.filters, *style_conditions)
            if item.names_a_day
        ]
        date_text_columns = (
            find_date_text_columns(df, row_order, date_candidates)
            if promote_dates
            else set()
        )

        unique_filters = [
            item
            for item in self.settings.filters
            if item.operator == UNIQUE
            and item.column in dtypes
            and is_sortable(dtypes[item.column])
        ]
        row_filters = [
            item for item in self.settings.filters if item not in unique_filters
        ]
        predicate, skipped = fold(row_filters, dtypes, date_text_columns)
        self.skipped: list[SkippedCondition] = skipped
        self.row_filter = F.lit(True) if predicate is None else predicate
        self.unique_columns = [item.column for item in unique_filters]

        self.rows = df.filter(self.row_filter)
        for name in self.unique_columns:
            self.rows = keep_unique(self.rows, name)

        self._style_tags = []
        for rule in self.settings.styles:
            rule_predicate, skipped = fold(rule.conditions, dtypes, date_text_columns)
            self.skipped += skipped
            if rule_predicate is not None:
                tag = F.struct(F.lit(rule.id).cast("string"), F.lit(rule.color))
                self._style_tags.append(
                    F.when(rule_predicate, F.array(tag)).otherwise(F.array())
                )

    @property
    def styles(self) -> Column:
        """The `rule_id` and `color` of each style rule that a row matches, in rule order."""
        return F.concat(F.array(), *self._style_tags).cast(
            "array<struct<rule_id string, color string>>"
        )

    @property
    def order(self) -> list[Column]:
        """The sort expressions, including tiebreakers. Nulls sort first in both directions."""
        sort_column = self.settings.sort_column
        sortable = sortable_columns(self.rows)
        if sort_column not in sortable:
            return [column(key) for key in self._row_order]
        sort_fn = F.desc_nulls_first if self.settings.descending else F.asc_nulls_first
        return [
            sort_fn(column(sort_column)),
            *(column(key) for key in self._row_order or sortable),
        ]

    def sorted(self) -> DataFrame:
        order = self.order
        return self.rows.orderBy(*order) if order else self.rows

    def numbered(self, output_column: str = POSITION) -> DataFrame:
        """Return all rows with their 0-based position in the sort order."""
        return with_positions(self.rows, self._paging_order, output_column)[0]

    def page(self, limit: int, offset: int = 0) -> DataFrame:
        """Return up to `limit` sorted rows starting at `offset`, with `POSITION` and `STYLES`."""
        if limit < 0 or offset < 0:
            raise CellError("A page's limit and offset cannot be negative")
        if offset + limit <= TOP_K_ROWS:
            order = self._paging_order
            page_df = (
                (self.rows.orderBy(*order) if order else self.rows)
                .offset(offset)
                .limit(limit)
            )
            page_df = page_df.withColumn(
                POSITION, F.monotonically_increasing_id() + offset
            )
        else:
            page_df = self._deep_page(limit, offset).orderBy(POSITION)
        return page_df.withColumn(STYLES, self.styles)

    def filter_types(self) -> dict[str, str]:
        """Return each column's filter type: number, date, boolean or string."""
        return dict(filter_types(self.rows, self._row_order).collect())

    def footer(self) -> Footer:
        return Footer(self.rows, self.settings.calculations)

    @cached_property
    def _paging_order(self) -> list[Column]:
        """A deterministic sort order for pagination; empty if the DataFrame is already sorted."""
        if order := self.order:
            return order
        node = self.rows._jdf.queryExecution().optimizedPlan()
        while node.nodeName() in _ORDER_PRESERVING_NODES:
            node = node.children().last()
        if node.nodeName() in _IN_MEMORY_SOURCE_NODES:
            return [F.monotonically_increasing_id()]
        return (
            []
            if node.nodeName() == "Sort"
            else list(map(column, sortable_columns(self.rows)))
        )

    def _deep_page(self, limit: int, offset: int) -> DataFrame:
        """Fetch a deep page. If possible, sort only the keys and read full rows in a second scan."""
        is_on_page = F.col(POSITION).between(offset, offset + limit - 1)
        if not self._row_order or limit > TOP_K_ROWS:
            return self.numbered().filter(is_on_page)
        sort_keys = {self.settings.sort_column, *self._row_order}
        keys_df = self.rows.select(
            *(column(name) for name in self.rows.columns if name in sort_keys)
        )
        numbered_df, _ = with_positions(keys_df, self.order, POSITION)
        join_key = F.struct(*map(column, self._row_order)).alias("__key")
        page_keys_df = F.broadcast(
            numbered_df.filter(is_on_page).select(join_key, POSITION)
        )
        return self.rows.select("*", join_key).join(page_keys_df, "__key").drop("__key")
