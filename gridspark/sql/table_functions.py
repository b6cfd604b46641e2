"""FROM clause sources other than tables: files, samples, and windows over skewed keys."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.errors import CellError
from gridspark.operators import windows
from gridspark.sources.files import FileOptions
from gridspark.sql.clauses import Clauses
from gridspark.sql.fragments import PLACEHOLDER, IDENTIFIER, Fragments, split_list
from gridspark.sql.scope import Scope

# Named arguments of the read_* table functions, mapped to `FileOptions` fields.
_STRING_OPTIONS = {
    "delim": "separator",
    "sep": "separator",
    "quote": "quote",
    "nullstr": "null_text",
    "sheet": "sheet",
}
_BOOLEAN_OPTIONS = {
    "header": "has_header",
    "all_varchar": "as_text",
    "filename": "with_filename",
}
_ALWAYS_ENABLED_OPTIONS = ("auto_detect", "ignore_errors", "union_by_name")

RUNNING_FUNCTIONS = {
    "row_number": windows.running_count,
    "count": windows.running_count,
    "sum": windows.running_sum,
    "min": windows.running_min,
    "max": windows.running_max,
    "last_known": windows.last_known,
    "total": windows.group_total,
    "lag": windows.previous,
}
_RUNNING_USAGE = (
    "running_window takes a table, (PARTITION BY ... ORDER BY ...) and calls like "
    f"sum(x) AS name, out of {', '.join(RUNNING_FUNCTIONS)}"
)

_TABLE_SOURCE_PATTERN = re.compile(
    rf"""(?P<before> \A | , | \bJOIN ) \s*
         (?: (?P<path> '{PLACEHOLDER}' )
           | (?: read_(?P<format> csv|json|json_objects|parquet|xlsx )(?:_auto)?
               | running_window )
             \s* \( (?P<arguments> {PLACEHOLDER} ) \) )""",
    re.IGNORECASE | re.VERBOSE,
)
_WINDOW_SPEC_PATTERN = (
    r"(?is)\s*(?:PARTITION\s+BY\b(?P<keys>.*?))?\bORDER\s+BY\b(?P<order>.*)"
)
_SORT_ITEM_PATTERN = r"(?is)(.*?)(?:\s+(ASC|DESC))?(?:\s+NULLS\s+(FIRST|LAST))?"


def bind_tables(from_clause: str, scope: Scope) -> str:
    """Replace file paths, `read_*(...)` and `running_window(...)` with bound table names."""

    def bind_source(match: re.Match) -> str:
        if match["path"]:
            df = scope.open_file(scope.parts.string(match["path"]))
        elif match["format"]:
            df = _read_file(
                match["format"].lower(), scope.parts[match["arguments"]], scope
            )
        else:
            df = _apply_running_window(scope.parts[match["arguments"]], scope)
        return f"{match['before']} {scope.bind(df)}"

    is_values_clause = re.match(r"(?i)\s*VALUES\b", from_clause)
    return (
        from_clause
        if is_values_clause
        else _TABLE_SOURCE_PATTERN.sub(bind_source, from_clause)
    )


def bind_sample(clauses: Clauses, scope: Scope) -> None:
    """Rewrite USING SAMPLE as a Bernoulli sample (percentage) or an exact-size sample (row count).

    With a seed, the sample is deterministic for a given table.
    """
    if not (sample := scope.parts.unfold(clauses.pop("USING SAMPLE", ""))):
        return
    if not (numbers := re.findall(r"[\d.]+", sample)):
        raise CellError("USING SAMPLE needs a share or a number of rows")
    size = numbers[0]
    rand_expr = f"rand({''.join(numbers[1:2])})"
    if re.search(r"(?i)%|PERCENT", sample):
        predicate = f"{rand_expr} * 100 < {size} AND ({clauses.get('WHERE', 'true')})"
        clauses["WHERE"] = scope.parts.fold(predicate)
        return
    df = scope.frame(f"SELECT * FROM {clauses['FROM']}").withColumn(
        "__lot", F.expr(rand_expr)
    )
    # Pre-filter to keep the sort small. Enough rows almost certainly fall below this threshold.
    threshold = (1.1 * int(size) + 1000) / max(df.count(), 1)
    ranked_df, _ = windows.with_positions(
        df.filter(F.col("__lot") < threshold), [F.col("__lot")], "__lot"
    )
    alias = re.search(rf"({IDENTIFIER})?\s*\Z", clauses["FROM"])[1] or ""
    clauses["FROM"] = (
        f"{scope.bind(ranked_df.filter(F.col('__lot') < int(size)).drop('__lot'))} {alias}"
    )


def _read_file(file_format: str, arguments: str, scope: Scope) -> DataFrame:
    path, _, named_args = arguments.partition(",")
    options = {}
    for item in split_list(named_args):
        key, _, raw_value = item.partition("=")
        key = key.strip(" :").lower()
        value = scope.parts.string(raw_value.lstrip(">"))
        is_enabled = value.lower() in ("true", "1")
        if key in _STRING_OPTIONS:
            options[_STRING_OPTIONS[key]] = value.replace(r"\t", "\t")
        elif key in _BOOLEAN_OPTIONS:
            options[_BOOLEAN_OPTIONS[key]] = is_enabled
        elif key not in _ALWAYS_ENABLED_OPTIONS or not is_enabled:
            raise CellError(f"read_{file_format} does not take {key} = {value}")
    return scope.open_file(
        scope.parts.string(path), FileOptions(file_format, **options)
    )


def _apply_running_window(arguments: str, scope: Scope) -> DataFrame:
    """Apply `running_window(table, (PARTITION BY ... ORDER BY ...), sum(x) AS name, ...)`."""
    fragments = scope.parts
    match = re.fullmatch(rf"(?s)([^,]+),\s*\(({PLACEHOLDER})\)\s*,(.+)", arguments)
    window_spec = match and re.fullmatch(_WINDOW_SPEC_PATTERN, fragments[match[2]])
    if not window_spec:
        raise CellError(_RUNNING_USAGE)
    temp_cols: dict[str, str] = {}

    def to_column(expr: str) -> Column:
        if re.fullmatch(IDENTIFIER, expr):
            return F.expr(fragments.unfold(expr))
        return F.col(temp_cols.setdefault(expr, f"__input_{len(temp_cols)}"))

    partition_by = [
        fragments.name(key) for key in split_list(window_spec["keys"] or "")
    ]
    order_by = [
        _parse_sort_order(item, to_column) for item in split_list(window_spec["order"])
    ]
    functions = dict(
        _parse_running_function(call, fragments, to_column)
        for call in split_list(match[3])
    )
    select_list = ", ".join(
        ["*", *(f"{expr} AS {name}" for expr, name in temp_cols.items())]
    )
    df = scope.frame(f"SELECT {select_list} FROM {bind_tables(match[1], scope)}")
    return windows.with_running_columns(df, partition_by, order_by, functions).drop(
        *temp_cols.values()
    )


def _parse_running_function(
    call: str, fragments: Fragments, to_column: Callable[[str], Column]
) -> tuple[str, windows.RunningFunction]:
    match = re.fullmatch(
        rf"(?i)(\w+)\s*\(({PLACEHOLDER})\)\s+AS\s+({IDENTIFIER})", call
    )
    if not match or match[1].lower() not in RUNNING_FUNCTIONS:
        raise CellError(_RUNNING_USAGE)
    arguments = [item for item in split_list(fragments[match[2]]) if item != "*"]
    input_cols = map(to_column, arguments[:1])
    offsets = map(int, arguments[1:])
    return fragments.name(match[3]), RUNNING_FUNCTIONS[match[1].lower()](
        *input_cols, *offsets
    )


def _parse_sort_order(item: str, to_column: Callable[[str], Column]) -> Column:
    expr, direction, null_order = re.fullmatch(_SORT_ITEM_PATTERN, item).groups(
        default=""
    )
    if direction.upper() == "DESC":
        return (F.desc_nulls_first if null_order.upper() == "FIRST" else F.desc)(
            to_column(expr)
        )
    return (F.asc_nulls_last if null_order.upper() == "LAST" else F.asc)(
        to_column(expr)
    )
