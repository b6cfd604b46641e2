"""Shared cluster storage for checkpoints, scratch tables and small metadata files.

Data stored here outlives the executor that produced it. Nothing in this module deletes data.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gridspark.errors import CellError
from gridspark.session import session_settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise CellError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="gridspark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count its rows in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(df.observe(observation, F.count("*").alias("rows")))
    return checkpointed_df, observation.get.get("rows", 0)


def write_parquet(df: DataFrame, path: str) -> int:
    """Write `df` as Parquet to `path`, which must not exist yet, and return the row count."""
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.parquet(path)
    return observation.get.get("rows", 0)


def materialize_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` as Parquet and read it back.

    Iterative algorithms use this instead of `checkpoint`: Spark knows the actual size of files,
    whereas a checkpoint inherits a size estimate that each subsequent self-join squares. The
    upstream shuffle files are no longer needed, so Spark cleans them up immediately.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    with session_settings(df.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` (the total file size for a file scan)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Folder.address` URI to a PyArrow file system and path for use in Python tasks.

    Authenticates with the executor's own identity, not with credentials in the Hadoop config.
    """
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


class Folder:
    """A folder on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.isDirectory(self._path)

    def has_file(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        path = self._new_path(self._path, name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a small file atomically by renaming a temp file. Return False if it exists."""
        path = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.exists(path) and self._files.rename(temp_path, path):
            return True
        if not self._files.exists(path):
            raise OSError(f"Could not create {name} in {self.address}")
        return False


class Journal:
    """An append-only log of completed work, stored as numbered JSON files in a folder.

    Entries are immutable, and finding the latest takes O(log n) existence checks. Concurrent
    writers are safe on file systems where rename does not overwrite, such as HDFS; elsewhere a
    journal should have one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._known = 0

    def length(self) -> int:
        """Return the current number of entries."""
        step = 1
        while self._exists(self._known + step - 1):
            self._known, step = self._known + step, step * 2
        while step := step // 2:
            self._known += step * self._exists(self._known + step - 1)
        return self._known

    def note(self, index: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_entry_filename(index)))

    def latest(self) -> dict[str, Any]:
        """Return the latest entry, or an empty dict if the journal is empty."""
        return self.note(length - 1) if (length := self.length()) else {}

    def write(self, index: int, entry: dict[str, Any]) -> bool:
        """Write `entry` at the zero-based `index`. Return False if another writer already has."""
        return self._folder.create_text(_entry_filename(index), json.dumps(entry))

    def append(self, entry: dict[str, Any]) -> None:
        while not self.write(self.length(), entry):
            continue

    def _exists(self, index: int) -> bool:
        return self._folder.has_file(_entry_filename(index))


def _entry_filename(index: int) -> str:
    return f"{index:010d}.json"
