"""SQL dialects of the supported warehouse engines."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Engine:
    """An engine's identifier quote character, type names and statement templates.

    `names_database` indicates whether a fully qualified table name starts with the database.
    `create_schema` is None if creating a table implicitly creates its schema. `reads_like` names
    another engine whose type mappings apply on read.
    """

    quote: str = '"'
    names_database: bool = True
    text_type: str = "VARCHAR"
    key_type: str = "VARCHAR(64) PRIMARY KEY"
    column_definition: str = "{type}"
    required_definition: str = "{type} NOT NULL"
    table_options: str = ""
    create_schema: str | None = "CREATE SCHEMA IF NOT EXISTS {schema}"
    empty_copy: str = "CREATE TABLE {copy} AS SELECT * FROM {table} WHERE 1 = 0"
    reads_like: str | None = None
    orders_windows: bool = True

    def quoted(self, name: str) -> str:
        return self.quote + name.replace(self.quote, self.quote * 2) + self.quote


ENGINES = {
    "postgres": Engine(names_database=False, text_type="TEXT"),
    "bigquery": Engine(
        quote="`", names_database=False, text_type="STRING", key_type="STRING"
    ),
    "snowflake": Engine(),
    "clickhouse": Engine(
        names_database=False,
        text_type="Nullable(String)",
        key_type="String",
        column_definition="Nullable({type})",
        required_definition="{type}",
        table_options="ENGINE = MergeTree ORDER BY tuple()",
        empty_copy="CREATE TABLE {copy} AS {table}",
    ),
    "databricks": Engine(quote="`", text_type="STRING", key_type="STRING"),
    "motherduck": Engine(),
    "mysql": Engine(quote="`", names_database=False, text_type="CHAR"),
    "redshift": Engine(text_type="VARCHAR(MAX)"),
    "derby": Engine(
        names_database=False,
        text_type="VARCHAR(32672)",
        create_schema=None,
        empty_copy="CREATE TABLE {copy} AS SELECT * FROM {table} WITH NO DATA",
        reads_like="postgres",
        orders_windows=False,
    ),
}
