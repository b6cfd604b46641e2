"""Convert a query to a DataFrame, rewriting clauses that Spark does not support.

All SQL in this module is folded (see `Fragments.fold`).
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from gridspark.functions.columns import with_unique_names
from gridspark.operators.profile import describe, summarize
from gridspark.sql import reshaping
from gridspark.sql.fragments import PLACEHOLDER, IDENTIFIER
from gridspark.sql.scope import DUCKDB, Scope
from gridspark.sql.table_functions import bind_sample, bind_tables
from gridspark.storage import checkpoint

_FLAGS = re.IGNORECASE | re.DOTALL
_PROFILE_PATTERN = re.compile(
    r"\s*(DESC(?:RIBE)?|SUMMARIZE)\b(?:\s+TABLE\b)?(\s*(SELECT\b|FROM\b|WITH\b)?.+)",
    _FLAGS,
)
_WITH_PATTERN = re.compile(r"\s*WITH\b(\s+RECURSIVE\b)?", _FLAGS)
_CTE_PATTERN = re.compile(
    rf"\s*({IDENTIFIER}(?:\s*\({PLACEHOLDER}\))?)\s*AS\s*"
    rf"(?:(MATERIALIZED)|NOT\s+MATERIALIZED)?\s*\(({PLACEHOLDER})\)\s*,?",
    _FLAGS,
)
_SET_OPERATOR_PATTERN = re.compile(
    r"(?<![*\s])\s*\b((?:UNION|INTERSECT|EXCEPT)(?:\s+(?:ALL|DISTINCT))?(?:\s+BY\s+NAME)?)\b",
    _FLAGS,
)
_TRAILING_CLAUSES_PATTERN = re.compile(
    r"(.*?)((?:\b(?:ORDER\s+BY|LIMIT|OFFSET)\s.*)?)", _FLAGS
)
