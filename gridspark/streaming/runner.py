"""Helpers for running streaming queries and passing their micro-batches to sinks."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from gridspark.session import session_settings
from gridspark.storage import Folder

_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving in `path` as a stream with the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_dir: str,
    handler: Callable[[DataFrame, str], object],
) -> DataStreamWriter:
    """Return a writer that calls `handler(batch_df, token)` for every micro-batch.

    Spark replays a batch that was in progress when the query stopped. The replay gets the same
    idempotency token, so a save using that token happens exactly once. Tokens include the query
    ID because a new query restarts batch IDs at 0, even in a previously used checkpoint location.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        metadata = Folder(batch_df.sparkSession, checkpoint_dir).read_text("metadata")
        handler(batch_df, f"stream {json.loads(metadata)['id']} batch {batch_id}")

    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(handle_batch)


def state_partitions(
    spark: SparkSession, num_partitions: int | None = None, on_disk: bool = False
) -> AbstractContextManager[None]:
    """Set the number of state partitions for queries first started in this context.

    Defaults to one per core. Spark would otherwise use `spark.sql.shuffle.partitions` without
    coalescing, and each partition writes several files per batch. Use `on_disk` to store
    unbounded state in RocksDB.
    """
    conf = {
        "spark.sql.shuffle.partitions": str(
            num_partitions or spark.sparkContext.defaultParallelism
        )
    }
    return session_settings(
        spark, conf | _ROCKSDB_STATE_STORE_CONFIG if on_disk else conf
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()
