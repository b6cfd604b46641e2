"""Discovery of jobs and the reference SQL for their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gridspark.plans.catalogs import jobs as catalogs
from gridspark.plans.cells import jobs as cells
from gridspark.plans.charts import jobs as charts
from gridspark.plans.sql_cells import jobs as sql_cells
from gridspark.plans.tables import jobs as tables
from gridspark.plans.uploads import jobs as uploads

Job = Callable[[SparkSession, str], DataFrame]


def load_expected_sql(job: Job) -> str | None:
    """Read the DuckDB reference query from the job's directory, or return None if it has none.

    The query expects views with the same names as the input tables.
    """
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
