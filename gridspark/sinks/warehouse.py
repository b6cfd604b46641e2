"""JDBC sink for warehouse tables."""

from __future__ import annotations

import hashlib
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from gridspark.errors import SaveRefused
from gridspark.functions.columns import FLOAT_TYPES, column, null_if_non_finite
from gridspark.sinks.alignment import enum_field, uuid_field
from gridspark.sinks.column_types import column_type
from gridspark.sinks.tables import StagedWrite
from gridspark.sources.warehouse import ResultColumn, Warehouse

DEFAULT_BATCH_ROWS = 100
TOKEN_TABLE = "gridspark_saves"

_STAGING_ATTEMPTS = 3
_POSTGRES_ENUM_LABELS_SQL = "SELECT enumlabel FROM pg_enum WHERE enumtypid = to_regtype(?) ORDER BY enumsortorder"


class WarehouseTable:
    """Implements `tables.Table` over JDBC.

    Tasks insert into a staging table in parallel, in batches of `batch_size` rows. Values are bound
    as parameters, so they need no escaping. A single transaction then moves the rows and records
    the idempotency token. That last step is not atomic on engines without transactions.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Warehouse,
        schema_name: str | None,
        table_name: str,
        batch_size: int = DEFAULT_BATCH_ROWS,
    ):
        self.name = warehouse.full_name(schema_name, table_name)
        self._spark = spark
        self._warehouse = warehouse
        self._schema_name = schema_name
        self._table_name = table_name
        self._batch_rows = batch_size
        self._tokens = warehouse.full_name(schema_name, TOKEN_TABLE)

    def exists(self) -> bool:
        return self._has_table(self._table_name)

    def create(self, schema: StructType) -> None:
        engine = self._warehouse.engine
        columns = []
        for field in schema:
            template = (
                engine.column_definition
                if field.nullable
                else engine.required_definition
            )
            sql_type = column_type(self._warehouse.engine_name, field.dataType)
            columns.append(
                f"{engine.quoted(field.name)} {template.format(type=sql_type)}"
            )
        if self._schema_name and engine.create_schema and not self._has_schema():
            schema_name = self._warehouse.full_name(self._schema_name)
            self._execute(engine.create_schema.format(schema=schema_name))
        self._execute(
            f"CREATE TABLE {self.name} ({', '.join(columns)}) {engine.table_options}"
        )

    def schema(self) -> StructType:
        spark_schema = self._warehouse.read_query(
            self._spark, f"SELECT * FROM {self.name}"
        ).schema
        jdbc_columns = self._warehouse.describe(self._spark, self.name)
        return StructType(
            [self._field(col, spark_schema[col.name].dataType) for col in jdbc_columns]
        )

    def read(self) -> DataFrame:
        return self._warehouse.read_table(self._spark, self.name)

    def has_token(self, token: str) -> bool:
        query = (
            f"SELECT 1 FROM {self._tokens} WHERE save_key = '{self._save_key(token)}'"
        )
        return self._has_table(TOKEN_TABLE) and bool(
            self._warehouse.fetch(self._spark, query)
        )

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write `df` to a staging table. NaN and infinities become null, as most engines lack them.

        If an executor is lost just after a task commits, the retried task inserts duplicate rows.
        The staging table then has more rows than were sent, and is replaced by a new one.
        """
        df = df.select(*map(_to_storable_column, df.schema))
        for _ in range(_STAGING_ATTEMPTS):
            staged = self._insert_into_copy(df)
            count_query = f"SELECT COUNT(*) FROM {staged.location}"
            [[actual_count]] = self._warehouse.fetch(self._spark, count_query)
            if int(actual_count) == staged.row_count:
                return staged
            self.discard(staged)
        raise SaveRefused(f"Rows for {self.name} were inserted twice in every attempt")

    def publish(
        self, staged: StagedWrite, overwrite: bool = False, token: str | None = None
    ) -> bool:
        statements = [f"DELETE FROM {self.name} WHERE 1 = 1"] if overwrite else []
        statements.append(f"INSERT INTO {self.name} SELECT * FROM {staged.location}")
        try:
            if token is not None:
                if self.has_token(token):
                    return False
                self._create_token_table()
                statements.append(
                    f"INSERT INTO {self._tokens} VALUES ('{self._save_key(token)}')"
                )
            self._execute(*statements)
            return True
        finally:
            self.discard(staged)

    def discard(self, staged: StagedWrite) -> None:
        self._execute(f"DROP TABLE {staged.location}")

    def _insert_into_copy(self, df: DataFrame) -> StagedWrite:
        warehouse = self._warehouse
        observation = Observation()
        staging_table = warehouse.full_name(
            self._schema_name, f"gridspark_stage_{uuid.uuid4().hex}"
        )
        self._execute(
            warehouse.engine.empty_copy.format(copy=staging_table, table=self.name)
        )
        # Unlike the JDBC writer's own coalesce, a shuffle preserves upstream parallelism.
        repartitioned_df = df.repartition(warehouse.max_connections)
        writer = repartitioned_df.observe(observation, F.count("*").alias("rows")).write
        properties = {**warehouse.properties, "batchsize": str(self._batch_rows)}
        try:
            with warehouse.hidden_credentials():
                writer.jdbc(warehouse.url, staging_table, "append", properties)
        except BaseException:
            self.discard(StagedWrite(staging_table, 0, df))
            raise
        return StagedWrite(staging_table, observation.get.get("rows", 0), df)

    def _field(self, jdbc_column: ResultColumn, dtype: DataType) -> StructField:
        if jdbc_column.type_name.lower() == "uuid":
            return uuid_field(jdbc_column.name, jdbc_column.nullable)
        if self._warehouse.engine_name == "postgres" and isinstance(dtype, StringType):
            if label_rows := self._warehouse.fetch(
                self._spark, _POSTGRES_ENUM_LABELS_SQL, jdbc_column.type_name
            ):
                return enum_field(
                    jdbc_column.name,
                    [label for (label,) in label_rows],
                    jdbc_column.nullable,
                )
        return StructField(jdbc_column.name, dtype, jdbc_column.nullable)

    def _create_token_table(self) -> None:
        engine = self._warehouse.engine
        if not self._has_table(TOKEN_TABLE):
            self._execute(
                f"CREATE TABLE {self._tokens} (save_key {engine.key_type}) {engine.table_options}"
            )

    def _save_key(self, token: str) -> str:
        return hashlib.sha256(f"{self.name} {token}".encode()).hexdigest()

    def _has_schema(self) -> bool:
        with self._warehouse.connection(self._spark) as connection:
            return [self._schema_name] in _rows(
                connection.getMetaData().getSchemas(), "TABLE_SCHEM"
            )

    def _has_table(self, name: str) -> bool:
        """Check for an exact name match, since JDBC lookups treat an underscore as a wildcard."""
        with self._warehouse.connection(self._spark) as connection:
            candidates = connection.getMetaData().getTables(
                None, self._schema_name or None, name, None
            )
            return any(
                table == name
                and (not schema or schema == (self._schema_name or schema))
                for schema, table in _rows(candidates, "TABLE_SCHEM", "TABLE_NAME")
            )

    def _execute(self, *statements: str) -> None:
        with self._warehouse.connection(self._spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)


def _to_storable_column(field: StructField) -> Column:
    value = column(field.name)
    return (
        null_if_non_finite(value).alias(field.name)
        if isinstance(field.dataType, FLOAT_TYPES)
        else value
    )


def _rows(result_set: Any, *labels: str) -> list[list[str | None]]:
    return [
        [result_set.getString(label) for label in labels]
        for _ in iter(result_set.next, False)
    ]
