"""Rewrite PIVOT and UNPIVOT statements, `* REPLACE` and COLUMNS as Spark SQL.

All SQL in this module is folded (see `Fragments.fold`).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.errors import CellError
from gridspark.functions.columns import quote
from gridspark.sql.clauses import Clauses, join_clauses, with_except
from gridspark.sql.fragments import PLACEHOLDER, IDENTIFIER, split_list, string_literal
from gridspark.sql.scope import Scope
from gridspark.sql.table_functions import bind_tables

_FLAGS = re.IGNORECASE | re.DOTALL | re.VERBOSE
_PIVOT_PATTERN = rf"""\s* PIVOT\b (?P<table>.*?) \bON\b (?P<key>.*?) (?:\s+IN\s*\((?P<values>{PLACEHOLDER})\))?
              \s* (?:\bUSING\b (?P<measures>.*?))? (?:\bGROUP\s+BY\b (?P<groups>.*))?"""
_UNPIVOT_PATTERN = rf"""\s* UNPIVOT\b (?P<table>.*?) \bON\b (?P<columns>.*?)
                (?:\bINTO\s+NAME\s+(?P<name>{IDENTIFIER})\s+VALUES?\s+(?P<value>{IDENTIFIER}))? \s*"""
_STAR_REPLACE_PATTERN = (
    rf"(?i)(\*\s*(?:EXCEPT\s*\({PLACEHOLDER}\)\s*)?)REPLACE\s*\(({PLACEHOLDER})\)"
)
_COLUMNS_PATTERN = r"(?i)\bCOLUMNS\s*\(\s*(?:(?P<pattern>'[^']*')|(?P<star>\*[^()]*(?:\([^()]*\))?))\s*\)"
_ALIASED_EXPR_PATTERN = rf"(?is)(.*?)(?:\s+AS\s+({IDENTIFIER}))?"


def pivot(statement: str, scope: Scope) -> str | None:
    """Rewrite PIVOT as a grouped SELECT with filtered aggregates; return None for other SQL."""
    if not (match := re.fullmatch(_PIVOT_PATTERN, statement, _FLAGS)):
        return None
    fragments = scope.parts
    table = bind_tables(match["table"], scope)
    pivot_key = f"CAST({match['key']} AS STRING)"
    measures = match["measures"] or "count(*)"
    if match["values"]:
        pivot_values = [
            fragments.string(value) for value in split_list(fragments[match["values"]])
        ]
    else:
        pivot_values = _distinct_labels(scope.frame(f"SELECT {pivot_key} FROM {table}"))
    if not (group_keys := split_list(match["groups"] or "")):
        referenced = re.findall(
            r"`[^`]+`|\w+", fragments.unfold(f"{match['key']} {measures}").lower()
        )
        columns = scope.frame(f"SELECT * FROM {table}").columns
        group_keys = [
            quote(name)
            for name in columns
            if name.lower() not in map(fragments.name, referenced)
        ]

    aggregates = [
        re.fullmatch(_ALIASED_EXPR_PATTERN, item).groups()
        for item in split_list(measures)
    ]
    pivot_exprs = []
    for value in pivot_values:
        for agg, alias in aggregates:
            name = (
                f"{value}_{fragments.name(alias or agg)}"
                if alias or len(aggregates) > 1
                else value
            )
            pivot_exprs.append(
                f"{agg} FILTER (WHERE {pivot_key} = {string_literal(value)}) AS {quote(name)}"
            )
    group_by_clause = f"GROUP BY {', '.join(group_keys)}" if group_keys else ""
    return (
        f"SELECT {', '.join(group_keys + pivot_exprs)} FROM {table} {group_by_clause}"
    )


def unpivot(statement: str, scope: Scope) -> str | None:
    """Rewrite an UNPIVOT statement using Spark's UNPIVOT clause; return None for other SQL."""
    if not (match := re.fullmatch(_UNPIVOT_PATTERN, statement, _FLAGS)):
        return None
    unpivot_spec = f"{match['value'] or 'value'} FOR {match['name'] or 'name'} IN ({match['columns']})"
    return (
        f"SELECT * FROM {bind_tables(match['table'], scope)} UNPIVOT ({unpivot_spec})"
    )


def rewrite_star_replace(clauses: Clauses, scope: Scope) -> str | None:
    """Rewrite a SELECT that uses `* REPLACE (value AS name, ...)`; return None otherwise.

    The replacements are selected as temporary columns, which then overwrite the originals.
    """
    match = re.search(_STAR_REPLACE_PATTERN, clauses["SELECT"])
    items = split_list(scope.parts[match[2]]) if match else []
    replacements = [
        re.fullmatch(_ALIASED_EXPR_PATTERN, item).groups() for item in items
    ]
    if not replacements or not all(name for _, name in replacements):
        return None
    select_list = re.sub(_STAR_REPLACE_PATTERN, r"\1", clauses["SELECT"], count=1)
    temp_cols = {}
    for expr, name in replacements:
        temp_cols[name] = f"__replacement_{len(temp_cols)}"
        select_list += f", {expr} AS {temp_cols[name]}"
    df = scope.frame(join_clauses({**clauses, "SELECT": select_list}, scope.parts))
    overrides = {
        scope.parts.name(name): F.col(temp_col) for name, temp_col in temp_cols.items()
    }
    return f"SELECT * FROM {scope.bind(df.withColumns(overrides).drop(*temp_cols.values()))}"


def expand_columns(clauses: Clauses, scope: Scope) -> None:
    """Expand `COLUMNS('pattern')` and `COLUMNS(*)` into one select item per matching column."""
    fragments = scope.parts
    if not re.search(_COLUMNS_PATTERN, fragments.unfold(clauses["SELECT"])):
        return
    distinct, select_list = re.fullmatch(
        r"(?is)(\s*DISTINCT\b|)(.*)", clauses["SELECT"]
    ).groups()
    items = []
    for item in map(fragments.unfold, split_list(select_list)):
        if not (match := re.search(_COLUMNS_PATTERN, item)):
            items.append(item)
            continue
        star = with_except(fragments.fold(match["star"] or "*"))
        pattern = fragments.string(fragments.fold(match["pattern"] or ""))
        columns = scope.frame(f"SELECT {star} FROM {clauses['FROM']}").columns
        if not (
            matched_cols := [
                quote(name) for name in columns if re.search(pattern, name)
            ]
        ):
            raise CellError(f"No column matches {match[0]}")
        items += [f"{item.replace(match[0], name)} AS {name}" for name in matched_cols]
    clauses["SELECT"] = fragments.fold(f"{distinct} {', '.join(items)} ")


def _distinct_labels(keys_df: DataFrame) -> list[str]:
    max_values = int(keys_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = keys_df.dropna().distinct().take(max_values + 1)
    if len(rows) > max_values:
        raise CellError(f"PIVOT would make more than {max_values:,} columns")
    return sorted(value for (value,) in rows)
