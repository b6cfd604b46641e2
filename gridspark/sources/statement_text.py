"""Inspect SQL before sending it to a warehouse: detect read-only queries and parse sort keys."""

from __future__ import annotations

import re
from collections.abc import Sequence

from gridspark.sources.engines import Engine

_QUOTED_OR_COMMENT_PATTERN = r"""(?s)("[^"]*"|`[^`]*`)|'[^']*'|--[^\n]*|/\*.*?\*/"""
_IDENTIFIER_PATTERN = r"""\w+|"[^"]*"|`[^`]*`"""
_SORT_KEY_PATTERN = rf"(?i)\s*({_IDENTIFIER_PATTERN})((?:\s+(?:ASC|DESC))?(?:\s+NULLS\s+(?:FIRST|LAST))?)\s*"


def is_query(sql: str) -> bool:
    """Return whether a statement is read-only and can be used as a subquery."""
    stripped_sql = _strip_literals_and_comments(sql)
    may_write = re.search(
        r"(?i)(?:\A|[()])\s*(?:INSERT|UPDATE|DELETE|MERGE)\s|;\s*\S", stripped_sql
    )
    return (
        bool(re.match(r"(?i)[\s(]*(?:SELECT|WITH|VALUES|TABLE|FROM)\b", stripped_sql))
        and not may_write
    )


def parse_sort_keys(
    sql: str, columns: Sequence[str], engine: Engine
) -> list[str] | None:
    """Resolve a query's top-level ORDER BY keys against its result `columns`.

    Return None if there is no ORDER BY, or an empty list if any key is not a simple reference to
    one of those columns.
    """
    top_level_sql = _strip_literals_and_comments(sql)
    num_replaced = 1
    while num_replaced:
        top_level_sql, num_replaced = re.subn(r"\([^()]*\)", " … ", top_level_sql)
    clause = re.search(
        r"(?is)\bORDER\s+BY\b(.*?)(?:\b(?:LIMIT|OFFSET|FETCH)\b|;|\Z)", top_level_sql
    )
    if not clause:
        return None
    column_lookup = {name.lower(): name for name in columns}
    column_lookup |= {
        str(ordinal): name for ordinal, name in enumerate(columns, start=1)
    }
    keys = [re.fullmatch(_SORT_KEY_PATTERN, item) for item in clause[1].split(",")]
    names = [key and column_lookup.get(key[1].strip('"`').lower()) for key in keys]
    return (
        [engine.quoted(name) + key[2] for name, key in zip(names, keys)]
        if all(names)
        else []
    )


def _strip_literals_and_comments(sql: str) -> str:
    return re.sub(_QUOTED_OR_COMMENT_PATTERN, lambda match: match[1] or " ", sql)
