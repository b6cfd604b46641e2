"""Streaming pipelines that process all available input and return their cumulative output.

Output and checkpoints are stored under `folder`. Calling a pipeline again with the same folder
resumes from its last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspark.functions.dates import DAY, truncate_to_month
from gridspark.plans.uploads.jobs import EXPENSE_SCHEMA
from gridspark.sinks.tables import FolderTable
from gridspark.sources.uploads.records import DELIMITED_FORMATS
from gridspark.streaming.runner import run_available_now, state_partitions
from gridspark.streaming.sinks import (
    RunningTotals,
    UploadIngest,
    chart_table_sink,
    filtered_table_sink,
    redacted_log_sink,
)

# Required input schema for each pipeline.
ENTRY_SCHEMA = "channel string, amount decimal(12,2), happened_at timestamp_ntz, loaded_at timestamp_ntz"
EVENT_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double"
)
LOG_SCHEMA = "log_id bigint, logged_at timestamp_ntz, severity string, message string"
UPLOAD_SCHEMA = "file_id bigint, file_path string, content binary"


def daily_channel_chart(entries: DataFrame, folder: str) -> DataFrame:
    """Aggregate entry counts, total amounts and late-arrival counts by day and channel."""
    series = [
        {"field": "amount", "aggregate": "count", "color_by": {"field": "channel"}},
        {"field": "amount", "aggregate": "sum"},
        {"field": "is_late", "aggregate": "sum"},
    ]
    settings = {
        "xAxis": {"field": "happened_at", "temporalFormat": DAY},
        "yAxis": {"primary": series},
    }
    is_late = F.col("loaded_at") > F.col("happened_at") + F.expr("INTERVAL 24 HOURS")
    table = FolderTable(entries.sparkSession, f"{folder}/chart")
    flagged_df = entries.withColumn("is_late", is_late)
    with state_partitions(entries.sparkSession):
        run_available_now(
            chart_table_sink(flagged_df, settings, table, f"{folder}/progress")
        )
    chart_df = table.read().select(
        F.col("x").cast("date"), "color", "value_0", "value_1", "value_2"
    )
    return chart_df.toDF("day", "color", "row_count", "value", "late_count")


def notable_events(events: DataFrame, folder: str) -> DataFrame:
    """Write purchases and errors with `value` >= 50 to a table with a non-nullable `user_id`."""
    filters = [
        {
            "column": "event_type",
            "operator": "eq",
            "value": "purchase",
            "conjunction": "OR",
        },
        {"column": "event_type", "operator": "eq", "value": "error"},
        {"column": "value", "operator": "gte", "value": "50"},
    ]
    table = FolderTable(events.sparkSession, f"{folder}/events")
    if not table.exists():
        schema = StructType.fromDDL(EVENT_SCHEMA)
        schema["user_id"].nullable = False
        table.create(schema)
    run_available_now(
        filtered_table_sink(events, {"filters": filters}, table, f"{folder}/progress")
    )
    return table.read()


def published_warnings(logs: DataFrame, folder: str) -> DataFrame:
    """Publish deduplicated warning and error logs with secrets redacted."""
    filtered_logs = logs.filter(F.col("severity").isin("WARNING", "ERROR"))
    with state_partitions(logs.sparkSession, on_disk=True):
        run_available_now(
            redacted_log_sink(
                filtered_logs,
                "log_id",
                "message",
                f"{folder}/log",
                f"{folder}/progress",
            )
        )
    schema = filtered_logs.withColumnRenamed("message", "redacted").schema
    return logs.sparkSession.read.schema(schema).parquet(f"{folder}/log")


def team_expenses(uploads: DataFrame, folder: str) -> DataFrame:
    """Aggregate record counts, file counts and amounts by team and month for delimited uploads."""

    def aggregate_by_team_and_month(expenses: DataFrame) -> DataFrame:
        """Aggregate one batch. Distinct file counts are additive because no file spans batches."""
        return expenses.groupBy(
            "team", truncate_to_month(F.col("booked_on")).alias("month")
        ).agg(
            F.count("*").alias("record_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total_amount"),
        )

    records_table, rejects_table, totals_table = (
        FolderTable(uploads.sparkSession, f"{folder}/{name}")
        for name in ("records", "rejects", "totals")
    )
    running_totals = RunningTotals(
        totals_table, ["team", "month"], aggregate_by_team_and_month
    )
    ingest = UploadIngest(
        EXPENSE_SCHEMA, records_table, rejects_table, running_totals, DELIMITED_FORMATS
    )
    run_available_now(ingest.writer(uploads, f"{folder}/progress"))
    return totals_table.read()
