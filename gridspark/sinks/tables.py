"""Target tables for cell writes.

Every write has two phases. Executors *stage* the rows in a location invisible to readers, and a
lightweight commit then *publishes* them. A write that fails or is cancelled in between leaves the
table unchanged.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple, Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from gridspark.errors import CellError, SaveRefused
from gridspark.storage import Folder, Journal, write_parquet

FILE_COLUMN = "__file"

# Every Nth journal entry is a snapshot that consolidates all earlier entries.
SNAPSHOT_INTERVAL = 16

_RELATIVE_FILE_PATTERN = r"parts/\w+/[^/]+$"


class StagedWrite(NamedTuple):
    """Rows that are written but not yet published. `rows` is the cheapest way to read them back."""

    location: str
    row_count: int
    rows: DataFrame


class Table(Protocol):
    """Interface that a write target must implement."""

    name: str

    def exists(self) -> bool: ...

    def create(self, schema: StructType) -> None:
        """Create an empty table, and its database schema if missing."""

    def schema(self) -> StructType:
        """Return the table schema, including nullability and enum labels."""

    def read(self) -> DataFrame: ...

    def has_token(self, token: str) -> bool:
        """Return whether a write with this idempotency token was ever published."""

    def stage(self, df: DataFrame) -> StagedWrite:
        """Write `df` to a staging location. Its columns must match the table's exactly."""

    def publish(
        self, staged: StagedWrite, overwrite: bool = False, token: str | None = None
    ) -> bool:
        """Commit staged rows atomically. Do nothing and return False for a duplicate token."""

    def discard(self, staged: StagedWrite) -> None:
        """Discard staged rows without publishing them."""


class FolderTable:
    """A table stored as one Parquet directory per write, plus a journal of the published ones.

    Files are never modified or deleted. A DataFrame from `read` is therefore isolated from later
    writes, and a table can be overwritten with data derived from itself. A cleanup job may delete
    anything under `parts` that is not in `published_paths`.

    Opening a table reads only the journal entries since the last snapshot. Idempotency tokens of
    older entries are stored as empty marker files under `tokens` and looked up individually.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.name = folder
        self._spark = spark
        self._journal = Journal(spark, f"{folder}/journal")
        self._old_tokens = Folder(spark, f"{folder}/tokens")
        self._notes: dict[int, dict[str, Any]] = {}

    def exists(self) -> bool:
        return self._journal.length() > 0

    def create(self, schema: StructType) -> None:
        if not self._journal.write(0, {"schema": schema.jsonValue(), "parts": []}):
            raise CellError(f"Table {self.name} exists already")

    def schema(self) -> StructType:
        entries = self._recent_notes()
        return StructType.fromJson(entries[min(entries)]["schema"])

    def published_paths(self) -> list[str]:
        """Return the directories and files that make up the current table version."""
        return [f"{self.name}/{part}" for part in _replay_journal(self._recent_notes())]

    def read(self) -> DataFrame:
        return self._read(self.published_paths())

    def read_with_files(self) -> DataFrame:
        """Read the table, adding each row's relative file path as `FILE_COLUMN`."""
        df = self.read()
        path = df.metadataColumn("_metadata")["file_path"]
        return df.withColumn(
            FILE_COLUMN, F.regexp_extract(path, _RELATIVE_FILE_PATTERN, 0)
        )

    def rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> StagedWrite:
        """Rewrite only the files listed in `affected_df`, applying `transform` to their rows.

        The table's file names are collected to the driver.
        """
        version = max(self._recent_notes())
        replaced_files = {
            name for (name,) in affected_df.select(FILE_COLUMN).distinct().collect()
        }
        current_files = {
            re.search(_RELATIVE_FILE_PATTERN, path)[0]
            for path in self.read().inputFiles()
        }
        staged = self.stage(
            transform(self._read([f"{self.name}/{name}" for name in replaced_files]))
        )
        entry = {
            "parts": [*sorted(current_files - replaced_files), staged.location],
            "overwrite": True,
        }
        entries = self._recent_notes()
        if (
            max(entries) != version
            or not replaced_files <= current_files
            or not self._write_note(entries, entry)
        ):
            raise SaveRefused(
                f"Table {self.name} was changed by another save meanwhile"
            )
        return staged

    def has_token(self, token: str) -> bool:
        is_recent = any(
            entry.get("token") == token for entry in self._recent_notes().values()
        )
        return is_recent or self._old_tokens.has_file(_token_filename(token))

    def stage(self, df: DataFrame) -> StagedWrite:
        part = f"parts/{uuid.uuid4().hex}"
        row_count = write_parquet(df, f"{self.name}/{part}")
        return StagedWrite(part, row_count, self._read([f"{self.name}/{part}"]))

    def publish(
        self, staged: StagedWrite, overwrite: bool = False, token: str | None = None
    ) -> bool:
        entry = {"parts": [staged.location], "overwrite": overwrite, "token": token}
        while True:
            prior_entries = self._recent_notes()
            if token is not None and self.has_token(token):
                return False
            if self._write_note(prior_entries, entry):
                return True

    def discard(self, staged: StagedWrite) -> None:
        """No-op: a directory that the journal does not reference is never read."""

    def _recent_notes(self) -> dict[int, dict[str, Any]]:
        """Return the latest snapshot and subsequent journal entries, keyed by version."""
        if not (length := self._journal.length()):
            raise CellError(f"Table {self.name} does not exist")
        versions = range(length - 1 - (length - 1) % SNAPSHOT_INTERVAL, length)
        self._notes = {v: self._notes.get(v) or self._journal.note(v) for v in versions}
        return self._notes

    def _write_note(
        self, prior_entries: dict[int, dict[str, Any]], entry: dict[str, Any]
    ) -> bool:
        version = max(prior_entries) + 1
        if version % SNAPSHOT_INTERVAL == 0:
            for token in {prior.get("token") for prior in prior_entries.values()} - {
                None
            }:
                self._old_tokens.create_text(_token_filename(token), "")
            parts = _replay_journal(prior_entries | {version: entry})
            entry = entry | {
                "parts": parts,
                "schema": prior_entries[min(prior_entries)]["schema"],
            }
        return self._journal.write(version, entry)

    def _read(self, paths: list[str]) -> DataFrame:
        read_schema = StructType(
            [StructField(field.name, field.dataType) for field in self.schema()]
        )
        return self._spark.read.schema(read_schema).parquet(*paths)


def _replay_journal(entries: dict[int, dict[str, Any]]) -> list[str]:
    parts = []
    for entry in entries.values():
        parts = entry["parts"] if entry.get("overwrite") else parts + entry["parts"]
    return parts


def _token_filename(token: str) -> str:
    return hashlib.sha256(token.encode()).hexdigest()


@dataclass(frozen=True)
class FolderDatabase:
    """`FolderTable`s grouped by schema under one root directory, for writing to a data lake."""

    folder: str

    def table(self, spark: SparkSession, schema: str | None, name: str) -> FolderTable:
        """Return the named table. Names are escaped to prevent path traversal."""
        segments = (
            quote(part, safe="").replace(".", "%2E")
            for part in (schema or "main", name)
        )
        return FolderTable(spark, "/".join([self.folder, *segments]))
