"""List the files matching a path and read them in line-aligned blocks."""

from __future__ import annotations

import codecs
import gzip
import io
import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import BinaryIO

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.catalog.folders import UNLIMITED_DEPTH, walk_folder
from gridspark.errors import NoReadableFileError

# Files are split into blocks of this size, unless they are gzipped.
BLOCK_BYTES = 32 << 20

_BUFFER_BYTES = 1 << 20
_WILDCARD = re.compile(r"\*\*/|\*\*|\*|\?|\[[^]/]+]|\{[^}/]*}")
_WILDCARD_TO_REGEX = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}

# Checksums, commit markers and temporary files that writers leave alongside the data.
_IGNORED_PATH_PATTERN = r"\.crc\z|/_SUCCESS\z|/_temporary/|/_draft-\w+\z"


@dataclass(frozen=True)
class FileReader:
    """Opens files inside Spark tasks."""

    file_system: FileSystem

    def open(self, path: str) -> BinaryIO:
        """Open a file as a binary stream, decompressing it if its name ends in `.gz`."""
        stream = io.BufferedReader(
            self.file_system.open_input_file(path), _BUFFER_BYTES
        )
        return gzip.open(stream) if path.lower().endswith(".gz") else stream

    def text(self, path: str) -> io.TextIOWrapper:
        return io.TextIOWrapper(self.open(path), encoding="utf-8-sig", newline="")

    def block(self, path: str, start: int, end: int) -> tuple[bytes, Iterator[str]]:
        """Return the lines starting in a byte range as UTF-8, plus an iterator over later lines.

        Decode the bytes line by line: in a single string, one emoji would quadruple memory usage.
        """
        stream = self.open(path)
        if start:
            stream.seek(start - 1)
            stream.readline()
        data = stream.read(max(end - stream.tell(), 0))
        if data and not data.endswith(b"\n"):
            data += stream.readline()
        following_lines = io.TextIOWrapper(stream, encoding="utf-8", newline="")
        return data if start else data.removeprefix(codecs.BOM_UTF8), following_lines


@dataclass(frozen=True)
class FileListing:
    """Input files, grouped by whether they are read whole or split into blocks.

    `whole` holds the `file_id` (path) of each file read by a single task. `blocks` holds
    `file_id`, `start` and `end` for each block of the other files, or is None if no file is split.
    """

    reader: FileReader
    whole: DataFrame
    blocks: DataFrame | None

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        file_system: FileSystem,
        path: str,
        splittable: bool = True,
    ) -> FileListing:
        """List files by resolving `path` as an exact file name, a folder or a glob, in that order.

        Globs support `*`, `?`, `[abc]`, `{a,b}` and the recursive wildcard `**`.
        """
        files = _list_matching_files(spark, file_system, path.rstrip("/"))
        size = F.col("size_bytes")
        should_split = (
            (size > BLOCK_BYTES) & ~F.lower("file_id").endswith(".gz") & splittable
        )
        num_files, total_bytes, has_splits = files.agg(
            F.count("*"), F.sum(size), F.bool_or(should_split)
        ).first()
        if not num_files:
            raise NoReadableFileError(f"No file matches '{path}'")
        num_partitions = max(
            min(num_files, spark.sparkContext.defaultParallelism),
            ceil(total_bytes / BLOCK_BYTES),
        )
        # Use round-robin partitioning, because hash partitioning a few large files causes skew.
        whole_files = (
            files.filter(~should_split).select("file_id").repartition(num_partitions)
        )
        start_offsets = F.explode(
            F.sequence(F.lit(0), size - 1, F.lit(BLOCK_BYTES))
        ).alias("start")
        blocks = (
            files.filter(should_split)
            .select("file_id", start_offsets)
            .repartition(num_partitions)
        )
        blocks = blocks.withColumn("end", F.col("start") + BLOCK_BYTES)
        return cls(FileReader(file_system), whole_files, blocks if has_splits else None)


def _list_matching_files(
    spark: SparkSession, file_system: FileSystem, path: str
) -> DataFrame:
    info = file_system.get_file_info(path)
    if info.is_file:
        size = F.lit(info.size).cast("bigint").alias("size_bytes")
        return spark.range(1, numPartitions=1).select(
            F.lit(path).alias("file_id"), size
        )

    if info.type == FileType.Directory:
        root, pattern = path, "/**"
    elif wildcard := _WILDCARD.search(path):
        root = path[: wildcard.start()].rpartition("/")[0]
        pattern = path.removeprefix(root)
    else:
        raise NoReadableFileError(f"There is no file '{path}'")
    depth = UNLIMITED_DEPTH if "**" in pattern else pattern.count("/") - 1
    relative_path = F.col("path")
    return (
        walk_folder(spark, file_system, root, depth)
        .filter(
            relative_path.rlike(_glob_to_regex(pattern))
            & ~relative_path.rlike(_IGNORED_PATH_PATTERN)
        )
        .select(F.concat(F.lit(root), relative_path).alias("file_id"), "size_bytes")
        .dropna()
    )


def _glob_to_regex(pattern: str) -> str:
    def translate(match: re.Match) -> str:
        token = match[0]
        if len(token) > 1 and token[0] == "[":
            return "[" + re.sub(r"\A!", "^", re.sub(r"[\\&\[]", r"\\\g<0>", token[1:]))
        if len(token) > 1 and token[0] == "{":
            return f"(?:{'|'.join(map(re.escape, token[1:-1].split(',')))})"
        return _WILDCARD_TO_REGEX.get(token, re.escape(token))

    return rf"(?s)\A{re.sub(f'(?s){_WILDCARD.pattern}|.', translate, pattern)}\z"
