"""Test that streaming output matches batch output across micro-batch boundaries and restarts."""

import math
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from itertools import count

import plain_uploads
import pytest
from pyspark.errors import StreamingQueryException
from support import NAN, assert_rows, read_table_rows

from gridspark import CellError
from gridspark.plans.streams import pipelines
from gridspark.sinks.tables import FolderTable
from gridspark.streaming.runner import run_available_now, read_parquet_stream
from gridspark.streaming.sinks import filtered_table_sink


@pytest.fixture
def deliver(spark, tmp_path):
    """Write each list of rows to a Parquet file and run a pipeline, one micro-batch per file."""

    def run_pipeline(pipeline, schema, *batches):
        for rows in batches:
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
                str(tmp_path / "in"), mode="append"
            )
        return pipeline(
            read_parquet_stream(spark, str(tmp_path / "in"), schema, files_per_batch=1),
            str(tmp_path),
        )

    return run_pipeline


@pytest.fixture
def stop_after_second_publish(monkeypatch):
    """Inject a worst-case failure: rows are published, but Spark has not committed the batch."""
    original_publish = FolderTable.publish
    call_counter = count(1)

    def publish_then_fail(*args):
        result = original_publish(*args)
        if next(call_counter) == 2:
            raise RuntimeError("stopped for the test")
        return result

    monkeypatch.setattr(FolderTable, "publish", publish_then_fail)
    return pytest.raises(StreamingQueryException, match="stopped for the test")


def test_late_rows_are_counted_once_by_event_date(deliver, stop_after_second_publish):
    event_time = datetime(2024, 3, 9, 12)
    later_time = datetime(2024, 9, 1)
    first_batch = [
        ("web", Decimal(1), event_time, datetime(2024, 3, 10, 12)),
        ("web", Decimal(1), None, event_time),
    ]
    pipeline_args = pipelines.daily_channel_chart, pipelines.ENTRY_SCHEMA
    with stop_after_second_publish:
        deliver(*pipeline_args, first_batch, [("", None, later_time, later_time)])
    expected = [
        (date(2024, 3, 9), "web", 2, Decimal(3), 1),
        (date(2024, 9, 1), "Unnamed", 1, Decimal(0), 0),
    ]
    assert_rows(
        deliver(*pipeline_args, [("web", Decimal(2), event_time, later_time)]), expected
    )


def test_filtered_rows_are_appended_exactly_once(deliver, stop_after_second_publish):
    matching_row = (1, None, None, "error", NAN)
    pipeline_args = (pipelines.notable_events, pipelines.EVENT_SCHEMA)
    with stop_after_second_publish:
        deliver(
            *pipeline_args,
            [matching_row, (2, None, 5, "view", 99.0)],
            [matching_row],
            [(3, None, 5, "purchase", None)],
        )
    assert_rows(
        deliver(*pipeline_args, [(4, None, 5, "purchase", 50.0)]),
        [(1, None, 0, "error", NAN)] * 2 + [(4, None, 5, "purchase", 50.0)],
    )


def test_redelivered_message_is_deduplicated_after_restart(deliver, tmp_path):
    # The token is a dummy value.
    old_log = (1, datetime(2020, 1, 1), "ERROR", "token=made-up")
    pipeline_args = (pipelines.published_warnings, pipelines.LOG_SCHEMA)
    deliver(
        *pipeline_args,
        [old_log, old_log],
        [
            (2, datetime(2024, 1, 1), "WARNING", None),
            (3, datetime(2024, 1, 1), "INFO", ""),
        ],
    )
    assert_rows(
        deliver(*pipeline_args, [old_log]).select("log_id", "redacted"),
        [(1, "token=***"), (2, "")],
    )


def test_uploads_are_ingested_once(
    spark, deliver, stop_after_second_publish, data_dir, tmp_path
):
    uploads = read_table_rows(data_dir, "uploads")
    rows = [
        (upload["file_id"], upload["file_path"], upload["content"])
        for upload in uploads
    ]
    pipeline_args = pipelines.team_expenses, pipelines.UPLOAD_SCHEMA
    with stop_after_second_publish:
        deliver(*pipeline_args, rows[::2])
    totals_df = deliver(*pipeline_args, rows[1::2])

    groups = defaultdict(list)
    for upload in uploads:
        if upload["file_path"].lower().endswith(plain_uploads.DELIMITED_EXTENSIONS):
            for _, _, day, team, amount, *_ in (
                plain_uploads.parse_expenses(upload) or []
            ):
                groups[team, day and day.replace(day=1)].append(
                    (upload["file_id"], amount or 0)
                )
    expected = [
        (*key, len(group), len(dict(group)), math.fsum(amount for _, amount in group))
        for key, group in groups.items()
    ]
    assert_rows(totals_df, expected)
    records_df, rejects_df = (
        FolderTable(spark, str(tmp_path / name)).read()
        for name in ("records", "rejects")
    )
    assert records_df.count() == sum(map(len, groups.values()))
    assert (
        0
        < rejects_df.count()
        == rejects_df.select("file_id", "record_no").distinct().count()
    )


def test_new_stream_reusing_checkpoint_path_loses_no_rows(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path / "table"))
    checkpoint_dir = tmp_path / "progress"
    table.create(spark.range(0).schema)
    for run in range(2):
        spark.range(run, run + 1).write.parquet(
            input_dir := str(tmp_path / f"in {run}")
        )
        run_available_now(
            filtered_table_sink(
                read_parquet_stream(spark, input_dir, "id bigint"),
                {},
                table,
                str(checkpoint_dir),
            )
        )
        checkpoint_dir.rename(tmp_path / f"retired {run}")
    assert_rows(table.read(), [(0,), (1,)])


def test_streaming_rejects_unique_filters(spark, tmp_path):
    stream_df = read_parquet_stream(spark, str(tmp_path), "id int")
    with pytest.raises(CellError, match="unique"):
        filtered_table_sink(
            stream_df,
            {"filters": [{"column": "id", "operator": "unique"}]},
            FolderTable(spark, str(tmp_path)),
            str(tmp_path),
        )
