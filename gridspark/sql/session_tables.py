"""Notebook-scoped tables and views that SQL cells create and modify.

Each table is a `FolderTable` in the shared folder, so statements are atomic and previously
returned results keep their snapshot of the data. A view is replanned every time it is used.
All SQL in this module is folded (see `Fragments.fold`).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from itertools import starmap

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from gridspark.errors import CellError
from gridspark.functions.columns import quote
from gridspark.sinks.save import to_storable_schema
from gridspark.sinks.tables import FILE_COLUMN, FolderTable
from gridspark.sql.fragments import PLACEHOLDER, IDENTIFIER, split_list, string_literal
from gridspark.sql.queries import select
from gridspark.sql.scope import Scope
from gridspark.sql.spelling import cast, spark_type
from gridspark.storage import new_scratch_path

_FLAGS = re.IGNORECASE | re.DOTALL | re.VERBOSE
_DDL_DML_PATTERN = r"(?:CREATE|INSERT|UPDATE|DELETE|TRUNCATE|DROP|ALTER|MERGE|COPY)\b"
_TARGET_TABLE_PATTERN = rf"(?P<name>{IDENTIFIER}) (?:\s+ (?:AS\s+)? (?!SET\b|WHERE\b) (?P<alias>{IDENTIFIER}))?"
_WHERE_PATTERN = r"(?:\s* \bWHERE\b (?P<condition>.*))?"
_ALTER_TABLE_PATTERN = rf"ALTER\s+TABLE\s+ (?P<name>{IDENTIFIER}) \s+"
_COLUMN_PATTERN = rf"\s+ (?:COLUMN\s+)? (?P<column>{IDENTIFIER})"
_QUERY_START_PATTERN = r"(?i)\s*(?:SELECT|FROM|WITH|VALUES)\b"
_MATCHES_COLUMN = "__matches"


class SessionTables(Mapping[str, DataFrame]):
    """A catalog that maps lowercase table and view names to their current DataFrames."""

    def __init__(self):
        self._entries: dict[str, FolderTable | Callable[[], DataFrame]] = {}
        self._in_use: set[str] = set()
        self._statements = {
            rf"""CREATE\s+ (?P<replaces>OR\s+REPLACE\s+)? (?:TEMP(?:ORARY)?\s+)?
                 (?P<kind>TABLE|VIEW)\s+ (?P<if_absent>IF\s+NOT\s+EXISTS\s+)? (?P<name>{IDENTIFIER})
                 \s* (?:\((?P<columns>{PLACEHOLDER})\))? \s* (?:\bAS\b (?P<query>.*))?""": self._create,
            rf"""INSERT\s+INTO\s+ (?P<name>{IDENTIFIER}) (?P<by_name>\s+BY\s+NAME\b)?
                 (?P<query>(?:(?!\bON\s+CONFLICT\b|\bRETURNING\b).)*)""": self._insert,
            rf"""UPDATE\s+ {_TARGET_TABLE_PATTERN} \s+SET\b
                 (?P<assignments>(?:(?!\bFROM\b).)*?) {_WHERE_PATTERN}""": self._change,
            rf"(?:DELETE\s+FROM|TRUNCATE(?:\s+TABLE)?)\s+ {_TARGET_TABLE_PATTERN} {_WHERE_PATTERN}": self._change,
            rf"""DROP\s+ (?P<kind>TABLE|VIEW)\s+ (?P<if_present>IF\s+EXISTS\s+)?
                 (?P<name>{IDENTIFIER})""": self._drop,
            rf"{_ALTER_TABLE_PATTERN} RENAME\s+TO\s+ (?P<new_name>{IDENTIFIER})": self._rename,
            rf"{_ALTER_TABLE_PATTERN} ADD\s+ (?:COLUMN\s+)? (?P<definition>.+)": self._add_column,
            rf"{_ALTER_TABLE_PATTERN} RENAME {_COLUMN_PATTERN} \s+TO\s+ (?P<new_name>{IDENTIFIER})": self._alter_column,
            rf"{_ALTER_TABLE_PATTERN} ALTER {_COLUMN_PATTERN} \s+(?:SET\s+DATA\s+)?TYPE\b (?P<dtype>.+)": (
                self._alter_column
            ),
            rf"{_ALTER_TABLE_PATTERN} DROP {_COLUMN_PATTERN}": self._alter_column,
            r"SHOW\s+TABLES": self._list,
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._in_use:
            raise KeyError(name)
        if isinstance(entry := self._entries[name], FolderTable):
            return entry.read()
        self._in_use.add(name)
        try:
            return entry()
        finally:
            self._in_use.remove(name)

    def __iter__(self) -> Iterator[str]:
        """Iterate over names, skipping views being resolved so none can reference itself."""
        return (name for name in self._entries if name not in self._in_use)

    def __len__(self) -> int:
        return len(self._entries) - len(self._in_use)

    def concerns(self, sql: str) -> bool:
        """Return whether a cell may read or modify session tables, and so must not be cached."""
        pattern = "|".join([_DDL_DML_PATTERN, "SHOW", *map(re.escape, self)])
        return bool(re.search(rf"(?i)(?<!\w)(?:{pattern})(?!\w)", sql))

    def run(self, statement: str, scope: Scope) -> DataFrame | None:
        """Execute a DDL or DML statement, or return None if `statement` is a query.

        CREATE returns the new rows; DML returns the number of affected rows as `Count`.
        """
        for pattern, handler in self._statements.items():
            if match := re.fullmatch(pattern, statement.strip(), _FLAGS):
                kwargs = match.groupdict()
                if "name" in kwargs:
                    kwargs["name"] = scope.parts.name(kwargs["name"]).lower()
                return handler(scope, **kwargs)
        if re.match(rf"\s*{_DDL_DML_PATTERN}", statement, _FLAGS):
            raise CellError(
                f"This form of {statement.split()[0].upper()} is not supported"
            )
        return None

    def _create(
        self,
        scope: Scope,
        kind: str,
        name: str,
        columns: str | None,
        query: str | None,
        replaces: str | None,
        if_absent: str | None,
    ) -> DataFrame:
        if name in self._entries and not replaces:
            if if_absent:
                return self[name]
            raise CellError(f"A table or view named '{name}' exists already")
        column_defs = split_list(scope.parts[columns]) if columns else []

        def plan_query() -> DataFrame:
            # Planning mutates the folded SQL, so fold it again on every call.
            df = select(scope.parts.fold(query_sql), scope)
            return df.toDF(*map(scope.parts.name, column_defs)) if column_defs else df

        query_sql = scope.parts.unfold(query or "")
        if kind.upper() == "VIEW":
            initial_df = plan_query()
            self._entries[name] = plan_query
            return initial_df
        table = FolderTable(scope.spark, new_scratch_path(scope.spark, "session-table"))
        if query:
            table.create(to_storable_schema((initial_df := plan_query()).schema))
            table.publish(table.stage(initial_df.to(table.schema())))
        else:
            table.create(
                StructType(
                    [_parse_column_definition(item, scope) for item in column_defs]
                )
            )
        self._entries[name] = table
        return table.read()

    def _insert(
        self, scope: Scope, name: str, by_name: str | None, query: str
    ) -> DataFrame:
        table = self._table(name)
        schema = table.schema()
        match = re.match(rf"\s*\(({PLACEHOLDER})\)", query)
        column_names = schema.names
        if match and not re.match(_QUERY_START_PATTERN, scope.parts[match[1]]):
            column_names = [
                scope.parts.name(item) for item in split_list(scope.parts[match[1]])
            ]
            query = query[match.end() :]
        df = select(query, scope)
        target_cols = [
            column.lower() for column in (df.columns if by_name else column_names)
        ]
        if len(target_cols) != len(df.columns) or not set(target_cols) <= set(
            map(str.lower, schema.names)
        ):
            raise CellError(f"The rows do not fit the columns of '{name}'")
        column_map = dict(zip(target_cols, map(quote, df.columns)))
        exprs = (
            _cast_for_column(column_map.get(field.name.lower(), "NULL"), field)
            for field in schema
        )
        table.publish(staged := table.stage(df.selectExpr(*exprs)))
        return _count(scope, staged.row_count)

    def _change(
        self,
        scope: Scope,
        name: str,
        alias: str | None,
        condition: str | None,
        assignments: str | None = None,
    ) -> DataFrame:
        """Run UPDATE, or DELETE without `assignments`, rewriting only files with matching rows."""
        table = self._table(name)
        observation = Observation()
        schema = table.schema()
        predicate = f"({condition or 'true'}) IS TRUE"
        exprs = {field.name.lower(): quote(field.name) for field in schema}
        for assignment in split_list(assignments or ""):
            target, _, value = assignment.partition("=")
            if (key := scope.parts.name(target).lower()) not in exprs:
                raise CellError(f"Table '{name}' has no column '{key}'")
            field = schema[list(exprs).index(key)]
            update_expr = f"if({predicate}, {cast(value, field.dataType.simpleString())}, {exprs[key]})"
            exprs[key] = _cast_for_column(update_expr, field)

        def select_from(df: DataFrame, select_list: str) -> DataFrame:
            query = (
                f"SELECT {select_list} FROM {scope.bind(df)} AS {alias or quote(name)}"
            )
            return select(scope.parts.fold(scope.parts.unfold(query)), scope)

        def apply_changes(df: DataFrame) -> DataFrame:
            flagged_df = select_from(
                df, f"{', '.join(exprs.values())}, {predicate} AS {_MATCHES_COLUMN}"
            )
            flagged_df = flagged_df.observe(
                observation, F.count_if(_MATCHES_COLUMN).alias("rows")
            )
            return (
                flagged_df
                if assignments
                else flagged_df.filter(~F.col(_MATCHES_COLUMN))
            ).drop(_MATCHES_COLUMN)

        files_df = select_from(
            table.read_with_files(), f"{FILE_COLUMN}, {predicate} AS {_MATCHES_COLUMN}"
        )
        table.rewrite(files_df.filter(_MATCHES_COLUMN), apply_changes)
        return _count(scope, observation.get.get("rows", 0))

    def _drop(
        self, scope: Scope, kind: str, name: str, if_present: str | None
    ) -> DataFrame:
        is_table = isinstance(self._entries.get(name), FolderTable)
        if name in self._entries and is_table == (kind.upper() == "TABLE"):
            del self._entries[name]
        elif name in self._entries or not if_present:
            raise CellError(f"There is no {kind.lower()} named '{name}'")
        return _empty_success_result(scope)

    def _rename(self, scope: Scope, name: str, new_name: str) -> DataFrame:
        if (key := scope.parts.name(new_name).lower()) in self._entries:
            raise CellError(f"A table or view named '{key}' exists already")
        self._entries[key] = self._table(name)
        del self._entries[name]
        return _empty_success_result(scope)

    def _add_column(self, scope: Scope, name: str, definition: str) -> DataFrame:
        existing_cols = [
            (quote(field.name), field) for field in self._table(name).schema()
        ]
        return self._rebuild(
            scope,
            name,
            [*existing_cols, ("NULL", _parse_column_definition(definition, scope))],
        )

    def _alter_column(
        self, scope: Scope, name: str, column: str, new_name: str = "", dtype: str = ""
    ) -> DataFrame:
        """Rename a column or change its type; drop it if neither `new_name` nor `dtype` is set."""
        columns = {
            f.name.lower(): (quote(f.name), f) for f in self._table(name).schema()
        }
        if (key := scope.parts.name(column).lower()) not in columns:
            raise CellError(f"Table '{name}' has no column '{key}'")
        source_expr, old_field = columns[key]
        if new_name or dtype:
            new_type = _parse_column_type(dtype, scope) if dtype else old_field.dataType
            field = StructField(
                scope.parts.name(new_name) or old_field.name,
                new_type,
                old_field.nullable,
            )
            columns[key] = source_expr, field
        else:
            del columns[key]
        return self._rebuild(scope, name, list(columns.values()))

    def _rebuild(
        self, scope: Scope, name: str, columns: list[tuple[str, StructField]]
    ) -> DataFrame:
        """Replace a table with a copy built from (source expression, target field) pairs."""
        if not columns or len({field.name.lower() for _, field in columns}) < len(
            columns
        ):
            raise CellError(
                "A table needs at least one column, and a different name for each"
            )
        df = self._table(name).read().selectExpr(*starmap(_cast_for_column, columns))
        table = FolderTable(scope.spark, new_scratch_path(scope.spark, "session-table"))
        table.create(StructType([field for _, field in columns]))
        table.publish(table.stage(df))
        self._entries[name] = table
        return _empty_success_result(scope)

    def _list(self, scope: Scope) -> DataFrame:
        names = F.explode(F.lit(sorted(self)).cast("array<string>"))
        return scope.spark.range(1, numPartitions=1).select(names.alias("name"))

    def _table(self, name: str) -> FolderTable:
        if not isinstance(table := self._entries.get(name), FolderTable):
            raise CellError(
                f"'{name}' cannot be changed: no cell has created such a table"
            )
        return table


def _parse_column_definition(definition: str, scope: Scope) -> StructField:
    match = re.fullmatch(
        rf"({IDENTIFIER}) \s+ (.*?) (\s+NOT\s+NULL)?", definition, _FLAGS
    )
    if not match:
        raise CellError("Every column of a new table needs a name and a type")
    dtype = _parse_column_type(match[2], scope)
    return StructField(scope.parts.name(match[1]), dtype, nullable=not match[3])


def _parse_column_type(type_sql: str, scope: Scope) -> DataType:
    return DataType.fromDDL(spark_type(scope.parts.unfold(type_sql)))


def _cast_for_column(value: str, field: StructField) -> str:
    """Build SQL that casts `value` for `field`, failing on a bad cast or NOT NULL violation."""
    cast_expr = cast(value, field.dataType.simpleString())
    if not field.nullable:
        error_message = string_literal(f"Column '{field.name}' cannot hold null")
        cast_expr = f"coalesce({cast_expr}, raise_error({error_message}))"
    return f"{cast_expr} AS {quote(field.name)}"


def _count(scope: Scope, row_count: int) -> DataFrame:
    return scope.spark.sql(f"SELECT {row_count}L AS Count")


def _empty_success_result(scope: Scope) -> DataFrame:
    return scope.spark.sql("SELECT true AS Success LIMIT 0")
