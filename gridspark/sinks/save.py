"""Write path for save cells: validate, align, stage, publish, and report."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StringType, StructField, StructType

from gridspark.errors import SaveRefused
from gridspark.functions.columns import column, union_all
from gridspark.functions.json_text import as_text
from gridspark.operators.table import POSITION
from gridspark.sinks.alignment import (
    align_to_schema,
    first_invalid_column,
    find_missing_columns,
)
from gridspark.sinks.tables import FolderTable, Table
from gridspark.storage import checkpoint

APPEND, OVERWRITE = "append", "overwrite"
WRITE_MODES = (APPEND, OVERWRITE)

PREVIEW_ROWS = 19


@dataclass(frozen=True)
class SaveResult:
    """The result of a save. `rows` holds the input rows aligned to the table schema."""

    rows: DataFrame
    rows_written: int

    def preview(self, order_by: Sequence[str] = ()) -> DataFrame:
        """Return the column types at `POSITION` 0, then the first rows written, as strings."""
        fields = self.rows.schema.fields
        ordered_df = (
            self.rows.orderBy(*map(column, order_by)) if order_by else self.rows
        )
        head_df = ordered_df.limit(min(PREVIEW_ROWS, self.rows_written)).select(
            (F.monotonically_increasing_id() + 1).alias(POSITION),
            *(
                as_text(column(field.name), field.dataType).alias(field.name)
                for field in fields
            ),
        )
        types_df = self.rows.sparkSession.range(1, numPartitions=1).select(
            F.col("id").alias(POSITION),
            *(
                F.lit(field.dataType.simpleString()).alias(field.name)
                for field in fields
            ),
        )
        return types_df.union(head_df)


def save(
    df: DataFrame,
    table: Table,
    mode: str = APPEND,
    *,
    create: bool = False,
    strict: bool = False,
    allow_empty: bool = False,
    token: str | None = None,
    now: datetime | None = None,
) -> SaveResult:
    """Atomically append the DataFrame to the table, or overwrite the table's rows with it.

    If `create` is set, a missing table is created from the DataFrame's schema. Values that fail to
    convert become null, or fail the whole save if `strict` is set. `token` is an idempotency key:
    a save that reuses one writes nothing, so retries are safe. `now` is the default for required
    date and time columns. Saving an empty DataFrame is a no-op, unless `allow_empty` lets an
    overwrite truncate the table.
    """
    if mode not in WRITE_MODES:
        raise SaveRefused(f"Unknown write mode '{mode}'; use append or overwrite")
    target_schema = _resolve_target_schema(df, table, create)
    aligned_df = align_to_schema(df, target_schema, now)
    is_already_committed = token is not None and table.has_token(token)
    if is_already_committed or set(df.columns).isdisjoint(target_schema.names):
        return SaveResult(aligned_df, 0)

    if strict:
        observation = Observation()
        observed_df = df.observe(
            observation, F.min(first_invalid_column(df, target_schema)).alias("misfit")
        )
        staged = table.stage(align_to_schema(observed_df, target_schema, now))
        if invalid_column := observation.get.get("misfit"):
            table.discard(staged)
            raise SaveRefused(
                f"Column '{invalid_column}' has values that {table.name} cannot hold"
            )
    else:
        staged = table.stage(aligned_df)

    if staged.row_count == 0 and not (allow_empty and mode == OVERWRITE):
        table.discard(staged)
        return SaveResult(aligned_df, 0)
    is_published = table.publish(staged, mode == OVERWRITE, token)
    return SaveResult(staged.rows, staged.row_count if is_published else 0)


def save_valid_batches(df: DataFrame, table: Table, batch_col: str) -> DataFrame:
    """Append only fully valid batches, as if each `batch_col` value were a separate strict save.

    Uses two scans regardless of the number of batches. Returns one row per batch with
    `source_rows`, `bad_rows`, `status` (`written` or `failed`) and an `offending_column`.
    """
    target_schema = _resolve_target_schema(df, table, create=False)
    invalid_column = F.col("__misfit")
    report_df = checkpoint(
        df.withColumn("__misfit", first_invalid_column(df, target_schema))
        .groupBy(column(batch_col))
        .agg(
            F.count("*").alias("source_rows"),
            F.count(invalid_column).alias("bad_rows"),
            F.when(F.count(invalid_column) == 0, "written")
            .otherwise("failed")
            .alias("status"),
            F.min(invalid_column).alias("offending_column"),
        )
    )
    failed_batches_df = report_df.filter(F.col("bad_rows") > 0).select(
        column(batch_col).alias("__failed")
    )
    save(
        df.join(
            failed_batches_df,
            column(batch_col).eqNullSafe(F.col("__failed")),
            "left_anti",
        ),
        table,
    )
    return report_df


def get_latest_versions(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key_cols`, keeping the latest row as ordered by `version_cols`.

    Uses an aggregation so each task shuffles only one row per key, even for heavily skewed keys.
    """
    latest_row = F.max_by(
        F.struct(*map(column, df.columns)), F.struct(*map(column, version_cols))
    )
    return (
        df.groupBy(*map(column, key_cols))
        .agg(latest_row.alias("__row"))
        .select("__row.*")
    )


def upsert(
    df: DataFrame, table: Table, key_cols: Sequence[str], version_cols: Sequence[str]
) -> SaveResult:
    """Upsert rows into the table, keeping the latest version of each key. No keys are deleted.

    The merge is idempotent and independent of arrival order, and a failure leaves existing rows
    intact. For a `FolderTable`, only files that contain an incoming key are rewritten.
    """
    incoming_df = align_to_schema(df, _resolve_target_schema(df, table, create=False))

    def merge_incoming(existing_df: DataFrame) -> DataFrame:
        return get_latest_versions(
            union_all([existing_df, incoming_df]), key_cols, version_cols
        )

    if not isinstance(table, FolderTable):
        return save(merge_incoming(table.read()), table, OVERWRITE)
    merge_key = F.struct(*map(column, key_cols))
    incoming_keys_df = incoming_df.select(merge_key.alias("__key")).distinct()
    matched_df = table.read_with_files().join(
        incoming_keys_df, merge_key == F.col("__key"), "left_semi"
    )
    staged = table.rewrite(matched_df, merge_incoming)
    return SaveResult(staged.rows, staged.row_count)


def to_storable_schema(schema: StructType) -> StructType:
    """Return a table schema with all fields nullable and `NullType` fields stored as strings."""
    return StructType([_to_storable_field(field) for field in schema])


def _resolve_target_schema(df: DataFrame, table: Table, create: bool) -> StructType:
    if not table.exists():
        if not create or not df.columns:
            raise SaveRefused(f"Table {table.name} does not exist")
        table.create(to_storable_schema(df.schema))
    target_schema = table.schema()
    if missing_columns := find_missing_columns(df.columns, target_schema):
        raise SaveRefused(
            f"The frame lacks required columns: {', '.join(missing_columns)}"
        )
    return target_schema


def _to_storable_field(field: StructField) -> StructField:
    is_null_type = isinstance(field.dataType, NullType)
    return StructField(field.name, StringType() if is_null_type else field.dataType)
