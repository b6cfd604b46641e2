"""List a directory tree in parallel on the executors.

Spark's built-in file listing is unsuitable: it omits directories, empty files and names that start
with a dot or underscore, and it collects all entries in a single process.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from gridspark.catalog.buckets import DIRECTORY, FILE, infer_media_type
from gridspark.errors import CellError
from gridspark.functions import paths
from gridspark.functions.columns import union_all
from gridspark.storage import Folder, checkpoint, get_task_file_system

# UUID namespace for the node ids of entries in a notebook's folder.
FOLDER_NAMESPACE = "420dde7c-3102-5d8f-86bc-aaabd7920150"

# Maximum number of subdirectories a task descends into. The rest are deferred to the next pass.
FOLLOWED_DIRECTORIES = 128

UNLIMITED_DEPTH = 2**31 - 1

_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "depth": pa.int32(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us"),
        "is_pending": pa.bool_(),
    }
)


def list_folder(spark: SparkSession, root: str, max_depth: int = 5) -> DataFrame:
    """List the files and directories under `root`. Its direct children have `depth` 0.

    No files are opened. Paths start with a slash, and `node_id` depends only on the path.
    """
    folder = Folder(spark, root)
    if not folder.exists():
        raise CellError(f"'{root}' is missing or not a directory")
    relative_path = F.substr("path", F.lit(2))
    is_file = F.col("size_bytes").isNotNull()
    namespace = F.lit(FOLDER_NAMESPACE)
    return walk_folder(spark, *get_task_file_system(folder.address), max_depth).select(
        "path",
        paths.last_segment(relative_path).alias("name"),
        F.when(is_file, FILE).otherwise(DIRECTORY).alias("node_type"),
        "depth",
        "size_bytes",
        paths.uuid5(namespace, relative_path).alias("node_id"),
        paths.uuid5(namespace, paths.parent_path(relative_path)).alias("parent_id"),
        F.when(is_file, infer_media_type(relative_path)).alias("mime_type"),
        "modified_at",
    )


def walk_folder(
    spark: SparkSession, filesystem: FileSystem, base_path: str, max_depth: int
) -> DataFrame:
    """Return each entry's relative `path`, `depth`, `modified_at` and, for files, `size_bytes`.

    Each pass repartitions the pending directories to balance large subtrees across tasks. The
    result is empty if `base_path` does not exist.
    """

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directories = [path for batch in batches for path in batch["path"].to_pylist()]
        for chunk in batched(
            _entries(filesystem, base_path, max_depth, directories), _ENTRIES_PER_BATCH
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(_ENTRY_SCHEMA))
            )

    pending_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    pass_results = []
    while True:
        observation = Observation()
        entries_df = pending_df.mapInArrow(
            walk_partition, from_arrow_schema(_ENTRY_SCHEMA, prefer_timestamp_ntz=True)
        )
        pass_results.append(
            checkpoint(
                entries_df.observe(observation, F.count_if("is_pending").alias("left"))
            )
        )
        if not (pending_count := observation.get["left"]):
            return union_all(pass_results).drop("is_pending")
        num_partitions = min(pending_count, spark.sparkContext.defaultParallelism)
        pending_df = (
            pass_results[-1]
            .where("is_pending")
            .select("path")
            .repartition(num_partitions, "path")
        )


def _entries(
    filesystem: FileSystem, base_path: str, max_depth: int, directories: list[str]
) -> Iterator[tuple]:
    queue = deque(directories)
    remaining_quota = FOLLOWED_DIRECTORIES
    while queue:
        directory = queue.popleft()
        depth = directory.count("/")
        for entry in filesystem.get_file_info(
            FileSelector(base_path + directory, allow_not_found=True)
        ):
            path = f"{directory}/{entry.base_name}"
            is_pending = entry.type == FileType.Directory and depth < max_depth
            if is_pending and remaining_quota:
                queue.append(path)
                is_pending = False
                remaining_quota = remaining_quota - 1
            if entry.type in (FileType.File, FileType.Directory):
                yield path, depth, (
                    entry.size if entry.is_file else None
                ), entry.mtime, is_pending
