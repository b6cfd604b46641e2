"""Streaming sinks for charts, filtered tables, redacted logs and upload ingestion."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from gridspark.charts.series import SeriesChart
from gridspark.charts.settings import SeriesSettings, parse_chart
from gridspark.errors import CellError
from gridspark.functions.columns import column
from gridspark.functions.redaction import redact
from gridspark.operators.table import TableView
from gridspark.settings import Settings
from gridspark.sinks.save import OVERWRITE, save
from gridspark.sinks.tables import Table
from gridspark.sources.uploads.columns import apply_schema
from gridspark.sources.uploads.records import SUPPORTED_FORMATS, read_records, set_aside
from gridspark.streaming.runner import for_each_batch

# Number of salt values per key in the first deduplication stage.
_DOWNSAMPLING_SHARDS = 32


def chart_table_sink(
    stream_df: DataFrame, settings: Settings, table: Table, checkpoint_dir: str
) -> DataStreamWriter:
    """Maintain the chart's series in `table`, in wide format, aggregated over all rows so far.

    There is no watermark, because a row must count in its bucket however late it arrives. The
    state holds one row per chart mark. Text fields need an explicit `type` in the settings.
    Quantiles and distinct counts cannot be updated incrementally this way.
    """
    chart_settings = parse_chart(settings)
    if not isinstance(chart_settings, SeriesSettings):
        raise CellError("Only a chart with an x field can follow a stream")
    series_df = SeriesChart(stream_df, chart_settings).side_by_side()

    def overwrite_table(batch_df: DataFrame, _: str) -> None:
        save(batch_df, table, OVERWRITE, create=True, allow_empty=True)

    return for_each_batch(series_df, checkpoint_dir, overwrite_table).outputMode(
        "complete"
    )


def filtered_table_sink(
    stream_df: DataFrame, settings: Settings, table: Table, checkpoint_dir: str
) -> DataStreamWriter:
    """Append rows passing a table cell's filters to `table` exactly once, aligned to its schema."""
    view = TableView(stream_df, settings, promote_dates=False)
    if view.unique_columns:
        raise CellError(
            "A unique filter needs all rows, so it cannot apply to a stream"
        )
    return for_each_batch(
        view.rows,
        checkpoint_dir,
        lambda batch_df, token: save(batch_df, table, token=token),
    )


def redacted_log_sink(
    stream_df: DataFrame,
    key_col: str,
    text_col: str,
    output_dir: str,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Deduplicate by `key_col` and append to Parquet, replacing `text_col` with `redacted`.

    Secrets are redacted before the shuffle, so they reach neither the state store nor the output.
    Duplicates can arrive at any time, so the state retains every key and should be stored on disk.
    """
    redacted_df = stream_df.withColumn(
        text_col, redact(column(text_col))
    ).withColumnRenamed(text_col, "redacted")
    # Streaming `dropDuplicates` has no map-side combine, so salt to spread hot keys across tasks.
    salted_df = redacted_df.withColumn(
        "__lane", F.spark_partition_id() % _DOWNSAMPLING_SHARDS
    )
    partially_deduped_df = salted_df.dropDuplicates([key_col, "__lane"]).drop("__lane")
    writer = partially_deduped_df.dropDuplicates([key_col]).writeStream.format(
        "parquet"
    )
    return writer.options(path=output_dir, checkpointLocation=checkpoint_dir)


@dataclass(frozen=True)
class RunningTotals:
    """A table of running sums grouped by `keys`, incremented by each batch's `summarise` output."""

    table: Table
    keys: Sequence[str]
    summarise: Callable[[DataFrame], DataFrame]

    def add(self, batch_df: DataFrame, token: str) -> None:
        totals_df = self.summarise(batch_df)
        if self.table.exists():
            sum_exprs = [
                F.sum(column(name)).alias(name)
                for name in totals_df.drop(*self.keys).columns
            ]
            totals_df = (
                totals_df.unionByName(self.table.read())
                .groupBy(*map(column, self.keys))
                .agg(*sum_exprs)
            )
        save(totals_df, self.table, OVERWRITE, create=True, token=token)


@dataclass(frozen=True)
class UploadIngest:
    """Ingests uploaded files into tables of typed records, rejects and running totals.

    Each of the three tables tracks idempotency tokens independently, so a failure between writes
    is recovered when the batch is replayed.
    """

    schema: StructType
    records: Table
    rejects: Table
    totals: RunningTotals
    formats: Sequence[str] = SUPPORTED_FORMATS

    def writer(self, files_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        return for_each_batch(files_df, checkpoint_dir, self._ingest)

    def _ingest(self, files_df: DataFrame, token: str) -> None:
        decoded_df = read_records(files_df, self.formats).persist()
        try:
            typed_df = apply_schema(decoded_df, self.schema)
            save(typed_df, self.records, create=True, token=token)
            save(set_aside(decoded_df), self.rejects, create=True, token=token)
            self.totals.add(typed_df, token)
        finally:
            decoded_df.unpersist()
