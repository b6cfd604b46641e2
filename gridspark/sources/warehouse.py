"""Read from a warehouse over JDBC. The engine's JDBC driver JAR must be on Spark's classpath."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import islice, pairwise
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from gridspark.catalog.types import get_jdbc_read_type
from gridspark.errors import CellError, redacted_errors
from gridspark.functions.columns import column
from gridspark.sources.engines import ENGINES, Engine
from gridspark.sources.statement_text import is_query, parse_sort_keys
from gridspark.storage import materialize_as_parquet

FETCH_SIZE = 10_000
MAX_DECIMAL_PRECISION = 38

# Row limit for SHOW, RETURNING and similar, which are collected on the driver. Exceeding it raises.
STATEMENT_ROWS = 50_000

_ROW_NUMBER_COLUMN = "cell_row_number"

# Type codes from java.sql.Types.
_JDBC_INTEGER_TYPES = {-6, 5, 4, -5}
_JDBC_DECIMAL_TYPES = {2, 3}
_JDBC_GENERIC_TYPES = {0, 1111, 2000}

_CAST_TARGET_TYPES = (
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
)

_PUBLIC_PROPERTIES = {"user", "driver", "db", "warehouse", "stringtype"}


class ResultColumn(NamedTuple):
    """Column metadata reported by the warehouse."""

    name: str
    type_name: str
    type_code: int
    precision: int
    nullable: bool

    @property
    def is_read_as_text(self) -> bool:
        """True for JSON, UUID and untyped columns, and decimals above Spark's maximum precision."""
        if self.type_code in _JDBC_DECIMAL_TYPES:
            return self.precision > MAX_DECIMAL_PRECISION
        is_json_or_uuid = any(
            keyword in self.type_name.lower() for keyword in ("json", "uuid")
        )
        return is_json_or_uuid or self.type_code in _JDBC_GENERIC_TYPES


@dataclass(frozen=True)
class Warehouse:
    """A JDBC warehouse client, built by `connections.connect` from a connector's settings.

    Each read or write runs at most `max_connections` concurrent tasks.
    """

    engine_name: str
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    database: str | None = None
    max_connections: int = 8

    @property
    def engine(self) -> Engine:
        return ENGINES[self.engine_name]

    def full_name(self, *names: str | None, database: str | None = None) -> str:
        """Return the quoted, fully qualified name of a schema or table."""
        catalog = database or self.database if self.engine.names_database else None
        return ".".join(self.engine.quoted(name) for name in (catalog, *names) if name)

    def run(
        self, spark: SparkSession, sql: str, partition_col: str | None = None
    ) -> DataFrame:
        """Run a cell's statement and return its rows cast to the engine's read types.

        Queries are lazy; see `read_query`. With an ORDER BY, the warehouse assigns row numbers and
        the result is materialized once, preserving that order. Other statements run immediately in
        a single transaction and return an empty DataFrame unless they produce rows.
        """
        if not is_query(sql):
            return self._execute(spark, sql)
        subquery = _as_subquery(sql)
        columns = self.describe(spark, subquery)
        sort_keys = parse_sort_keys(sql, [col.name for col in columns], self.engine)
        if sort_keys is None:
            return self._in_read_types(
                self._read(spark, subquery, columns, partition_col), columns
            )

        # If the sort keys are not result columns, an empty window follows the subquery's order.
        order_by = (
            f"ORDER BY {', '.join(sort_keys)}"
            if sort_keys and self.engine.orders_windows
            else ""
        )
        row_number = f"ROW_NUMBER() OVER ({order_by}) AS {self.engine.quoted(_ROW_NUMBER_COLUMN)}"
        numbered_query = (
            f"(SELECT {row_number}, cell_result.* FROM {subquery}) numbered"
        )
        df = self._read(
            spark, numbered_query, self.describe(spark, numbered_query), None
        )
        materialized_df = materialize_as_parquet(
            self._in_read_types(df, columns), "ordered-result"
        )
        return materialized_df.orderBy(_ROW_NUMBER_COLUMN).drop(_ROW_NUMBER_COLUMN)

    def read_query(
        self, spark: SparkSession, sql: str, partition_col: str | None = None
    ) -> DataFrame:
        """Read the full result of running `sql` in the warehouse. Later filters are pushed down.

        If `partition_col` names an integer result column, the read is range-partitioned on it.
        Each partition reruns the query, so the query must be deterministic.
        """
        subquery = _as_subquery(sql)
        return self._read(
            spark, subquery, self.describe(spark, subquery), partition_col
        )

    def read_table(
        self, spark: SparkSession, full_name: str, for_cell: bool = False
    ) -> DataFrame:
        """Read a whole table, range-partitioned on its least skewed integer column.

        Columns keep their exact types unless `for_cell` is set, which applies the engine's read types.
        """
        columns = self.describe(spark, full_name)
        df = self._read(
            spark, full_name, columns, self._most_even(spark, full_name, columns)
        )
        return self._in_read_types(df, columns) if for_cell else df

    def describe(self, spark: SparkSession, relation: str) -> list[ResultColumn]:
        """Return column metadata for a table or aliased subquery without reading any rows."""
        with self.connection(spark) as connection:
            result_set = connection.createStatement().executeQuery(
                f"SELECT * FROM {relation} WHERE 1 = 0"
            )
            return _get_result_columns(result_set)

    def fetch(
        self, spark: SparkSession, sql: str, *parameters: str
    ) -> list[list[str | None]]:
        """Run a metadata query with a small result and return its rows as lists of strings."""
        with self.connection(spark) as connection:
            statement = connection.prepareStatement(sql)
            for index, parameter in enumerate(parameters, start=1):
                statement.setString(index, parameter)
            return list(_iter_string_rows(statement.executeQuery()))

    @contextmanager
    def connection(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC connection, wrapped in a single transaction if the engine supports it."""
        with self.hidden_credentials():
            properties = spark._jvm.java.util.Properties()
            properties.update(self.properties)
            connection = spark._jvm.java.sql.DriverManager.getConnection(
                self.url, properties
            )
            transactional = connection.getMetaData().supportsTransactions()
            try:
                if transactional:
                    connection.setAutoCommit(False)
                yield connection
                if transactional:
                    connection.commit()
            finally:
                if transactional:
                    connection.rollback()
                connection.close()

    def hidden_credentials(self):
        """Return a context manager that redacts this connection's secrets from errors."""
        secrets = [
            value
            for key, value in self.properties.items()
            if key not in _PUBLIC_PROPERTIES
        ]
        return redacted_errors(*secrets)

    def _execute(self, spark: SparkSession, sql: str) -> DataFrame:
        with self.connection(spark) as connection:
            statement = connection.createStatement()
            if not statement.execute(sql.strip().rstrip(";")):
                return spark.range(0).drop("id")
            columns = _get_result_columns(result_set := statement.getResultSet())
            rows = list(islice(_iter_string_rows(result_set), STATEMENT_ROWS + 1))
            if len(rows) > STATEMENT_ROWS:
                raise CellError(
                    f"Only a SELECT can return more than {STATEMENT_ROWS:,} rows"
                )
        string_schema = StructType(
            [StructField(col.name, StringType()) for col in columns]
        )
        return self._in_read_types(spark.createDataFrame(rows, string_schema), columns)

    def _in_read_types(self, df: DataFrame, columns: list[ResultColumn]) -> DataFrame:
        """Cast numeric and boolean columns by source type name; defer to JDBC for other types."""
        engine = self.engine.reads_like or self.engine_name
        read_types = {
            col.name: get_jdbc_read_type(engine, col.type_name) for col in columns
        }
        return df.withColumns(
            {
                name: column(name).cast(dtype)
                for name, dtype in read_types.items()
                if dtype in _CAST_TARGET_TYPES
            }
        )

    def _most_even(
        self, spark: SparkSession, relation: str, columns: list[ResultColumn]
    ) -> str | None:
        """Pick the integer column that minimizes the largest partition's row count, in two scans."""
        candidates = [
            col.name for col in columns if col.type_code in _JDBC_INTEGER_TYPES
        ]
        if len(candidates) < 2:
            return next(iter(candidates), None)
        keys = list(map(self.engine.quoted, candidates))
        num_partitions = self.max_connections
        min_max = ", ".join(f"MIN({key}), MAX({key})" for key in keys)
        bounds = [
            int(bound or 0)
            for bound in self.fetch(spark, f"SELECT {min_max} FROM {relation}")[0]
        ]
        cumulative_count_exprs = [
            f"COUNT(CASE WHEN {key} >= {lower + (upper - lower) * i // num_partitions} THEN 1 END)"
            for key, lower, upper in zip(keys, bounds[::2], bounds[1::2])
            for i in range(1, num_partitions)
        ]
        count_query = (
            f"SELECT {', '.join(['COUNT(*)', *cumulative_count_exprs])} FROM {relation}"
        )
        total, *counts = map(int, self.fetch(spark, count_query)[0])

        def get_max_partition_size(index: int) -> int:
            column_counts = counts[
                index * (num_partitions - 1) : (index + 1) * (num_partitions - 1)
            ]
            return max(
                count - next_count
                for count, next_count in pairwise([total, *column_counts, 0])
            )

        return candidates[min(range(len(candidates)), key=get_max_partition_size)]

    def _read(
        self,
        spark: SparkSession,
        relation: str,
        columns: list[ResultColumn],
        partition_col: str | None,
    ) -> DataFrame:
        options = {"fetchsize": FETCH_SIZE, "preferTimestampNTZ": True}
        if partition_col:
            options |= self._ranges(spark, relation, columns, partition_col)
        if any(col.is_read_as_text for col in columns):
            relation = f"(SELECT {', '.join(map(self._readable, columns))} FROM {relation}) readable"
        with self.hidden_credentials():
            reader = spark.read.format("jdbc").options(**self.properties, **options)
            return reader.load(url=self.url, dbtable=relation)

    def _readable(self, col: ResultColumn) -> str:
        name = self.engine.quoted(col.name)
        return (
            f"CAST({name} AS {self.engine.text_type}) AS {name}"
            if col.is_read_as_text
            else name
        )

    def _ranges(
        self,
        spark: SparkSession,
        relation: str,
        columns: list[ResultColumn],
        partition_col: str,
    ) -> dict[str, Any]:
        if not any(
            col.name == partition_col and col.type_code in _JDBC_INTEGER_TYPES
            for col in columns
        ):
            raise CellError(
                f"The result has no integer column '{partition_col}' to split on"
            )
        key = self.engine.quoted(partition_col)
        [[lower, upper]] = self.fetch(
            spark, f"SELECT MIN({key}), MAX({key}) FROM {relation}"
        )
        if lower == upper:
            return {}
        num_partitions = min(self.max_connections, int(upper) - int(lower))
        return dict(
            partitionColumn=partition_col,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=num_partitions,
        )


def _as_subquery(sql: str) -> str:
    return f"({sql.strip().rstrip(';')}\n) cell_result"


def _get_result_columns(result_set: Any) -> list[ResultColumn]:
    metadata = result_set.getMetaData()
    return [
        ResultColumn(
            metadata.getColumnLabel(index),
            metadata.getColumnTypeName(index),
            metadata.getColumnType(index),
            metadata.getPrecision(index),
            metadata.isNullable(index) != 0,
        )
        for index in range(1, metadata.getColumnCount() + 1)
    ]


def _iter_string_rows(result_set: Any) -> Iterator[list[str | None]]:
    indices = range(1, result_set.getMetaData().getColumnCount() + 1)
    return (
        [result_set.getString(index) for index in indices]
        for _ in iter(result_set.next, False)
    )
