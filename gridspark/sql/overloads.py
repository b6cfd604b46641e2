"""Resolve DuckDB expressions whose semantics depend on their argument types.

Dialect translation has no type information, so it only emits a marker for these expressions. Each
has a list of overloads, all but the last of which accept a single kind of argument. Spark's
analyzer is used to find the first overload that type-checks.
"""

from __future__ import annotations

import re
from collections import Counter
from logging import LogRecord

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from gridspark.sql.fragments import PLACEHOLDER, Fragments, split_list
from gridspark.sql.vocabulary import OVERLOADS

_OVERLOAD_PREFIX = "__overloaded_"
_TYPE_MISMATCH_ERROR = "DATATYPE_MISMATCH"
_BRACKET_PATTERN = re.compile(
    rf"(?:{_OVERLOAD_PREFIX}(\w+))?([(\[])({PLACEHOLDER})([)\]])"
)
_MARKER_BOUNDARY_PATTERN = re.compile(r"/\* (begin|end) (\d+) \*/")


def make_overload_marker(name: str, *arguments: str) -> str:
    """Return a marker, in function call syntax, for an entry in `OVERLOADS`."""
    return f"{_OVERLOAD_PREFIX}{name}({', '.join(arguments)})"


def plan(spark: SparkSession, sql: str) -> DataFrame:
    """Call `spark.sql`, resolving each marker to the first overload that accepts its arguments."""
    if _OVERLOAD_PREFIX not in sql:
        return spark.sql(sql)
    fragments = Fragments()
    folded_sql = fragments.fold(sql)
    attempts = Counter()
    overload_names = {}

    def expand_marker(match: re.Match) -> str:
        name, opener, inner, closer = match.groups()
        if not name:
            return (
                opener + _BRACKET_PATTERN.sub(expand_marker, fragments[inner]) + closer
            )
        overload_names[marker_id := inner[1:]] = name
        arguments = (
            _BRACKET_PATTERN.sub(expand_marker, arg)
            for arg in split_list(fragments[inner])
        )
        expr = OVERLOADS[name][attempts[marker_id]].format(*arguments)
        return f"/* begin {marker_id} */ {expr} /* end {marker_id} */"

    while True:
        expanded_sql = fragments.unfold(_BRACKET_PATTERN.sub(expand_marker, folded_sql))
        try:
            return _analyze_without_logging(spark, expanded_sql)
        except AnalysisException as error:
            marker_id = _find_mismatched_marker(error, expanded_sql)
            if marker_id is None or attempts[marker_id] + 1 == len(
                OVERLOADS[overload_names[marker_id]]
            ):
                raise
            attempts[marker_id] += 1


def _analyze_without_logging(spark: SparkSession, sql: str) -> DataFrame:
    """Analyze `sql` without logging type mismatches, which are expected while trying overloads."""

    def is_unexpected(record: LogRecord) -> bool:
        return _TYPE_MISMATCH_ERROR not in record.getMessage()

    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    logger.addFilter(is_unexpected)
    try:
        return spark.sql(sql)
    finally:
        logger.removeFilter(is_unexpected)


def _find_mismatched_marker(error: AnalysisException, sql: str) -> str | None:
    """Return the ID of the innermost marker enclosing a type mismatch, if any."""
    contexts = error.getQueryContext()
    if not contexts or not (error.getCondition() or "").startswith(
        _TYPE_MISMATCH_ERROR
    ):
        return None
    start = contexts[0].startIndex()
    stop = contexts[0].stopIndex()
    open_markers = set()
    for boundary in _MARKER_BOUNDARY_PATTERN.finditer(sql):
        if boundary[1] == "begin" and boundary.start() < start:
            open_markers.add(boundary[2])
        elif boundary[1] == "end" and boundary[2] in open_markers:
            if boundary.start() > stop:
                return boundary[2]
            open_markers.remove(boundary[2])
    return None
