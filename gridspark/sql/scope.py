"""Name resolution within a SQL statement, and conversion between SQL text and DataFrames."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, MutableMapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.functions.columns import quote
from gridspark.sql.fragments import Fragments
from gridspark.sql.overloads import plan

DUCKDB, SPARK = "duckdb", "spark"

# Takes a path and optionally `FileOptions`.
FileOpener = Callable[..., DataFrame]


@dataclass(frozen=True)
class Scope:
    """The bound DataFrames and enclosing WITH clauses (outermost first) visible to a query."""

    spark: SparkSession
    dialect: str
    parts: Fragments
    frames: MutableMapping[str, DataFrame]
    open_file: FileOpener
    with_clauses: tuple[str, ...] = ()

    def inside(self, with_clause: str) -> Scope:
        return replace(self, with_clauses=(*self.with_clauses, with_clause))

    def bind(self, df: DataFrame) -> str:
        """Register `df` under a unique table name and return that name."""
        name = f"__frame_{uuid.uuid4().hex}"
        self.frames[name] = df
        return name

    def frame(self, query: str) -> DataFrame:
        """Return a lazy DataFrame for `query`.

        Bound DataFrames are exposed as CTEs over uniquely named temp views, so cells that share
        a session cannot run into name collisions.
        """
        for with_clause in reversed(self.with_clauses):
            query = f"{with_clause} ({query})"
        sql = self.parts.unfold(query)
        views = {
            name: f"__view_{uuid.uuid4().hex}"
            for name in {name.lower(): name for name in self.frames}.values()
            if re.search(rf"(?i)(?<!\w){re.escape(name)}(?!\w)", sql)
        }
        ctes = [
            f"{quote(name)} AS (SELECT * FROM {view})" for name, view in views.items()
        ]
        try:
            for name, view in views.items():
                # Dropping a view uncaches its plan. The no-op filter gives the view a different
                # plan, so the user's DataFrame stays cached.
                self.frames[name].filter(F.lit(True)).createTempView(view)
            return plan(self.spark, f"WITH {', '.join(ctes)} ({sql})" if ctes else sql)
        finally:
            for view in views.values():
                self.spark.catalog.dropTempView(view)
