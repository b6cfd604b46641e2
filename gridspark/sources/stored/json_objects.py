"""Read stored JSON files as one string per object, regardless of each file's layout."""

from __future__ import annotations

import io
import json
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import Any, TextIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import union_all
from gridspark.sources.stored.listing import FileReader, FileListing
from gridspark.sources.uploads.delimited import CORRUPT_FILE_ERRORS
from gridspark.sources.uploads.records import (
    CHUNK_RECORDS,
    EMPTY_FILE_ERROR,
    NOT_JSON_OBJECT_ERROR,
    map_files,
)
from gridspark.storage import checkpoint

_CHUNK_SCHEMA = "problem string, values array<string>"
_READ_CHARACTERS = 1 << 20
_WHITESPACE = re.compile(r"[ \t\r\n]*")


class JsonObjects:
    """Reader for files containing a single JSON array of objects, or concatenated objects.

    A file with any invalid JSON yields no objects. Large files are read block by block if they are
    entirely in JSON Lines format; otherwise a single task streams the file.
    """

    def __init__(self, files: FileListing):
        whole_files, block_dfs = files.whole, []
        if files.blocks is not None:
            read_json_lines = partial(_read_block_chunks, files.reader)
            block_chunks = checkpoint(
                map_files(files.blocks, read_json_lines, _CHUNK_SCHEMA)
            )
            fallback_files = (
                block_chunks.dropna(subset="problem").select("file_id").distinct()
            )
            block_dfs = [block_chunks.join(fallback_files, "file_id", "left_anti")]
            num_partitions = whole_files.sparkSession.sparkContext.defaultParallelism
            whole_files = whole_files.union(fallback_files.repartition(num_partitions))
        chunks = checkpoint(
            map_files(
                whole_files, partial(_read_file_chunks, files.reader), _CHUNK_SCHEMA
            )
        )
        self._unreadable = chunks.dropna(subset="problem").select("file_id", "problem")
        valid_chunks = chunks.join(self._unreadable, "file_id", "left_anti")
        self._values = union_all([valid_chunks, *block_dfs]).select(
            "file_id", F.explode("values").alias("json")
        )

    def texts(self) -> DataFrame:
        """Return the `file_id` and raw `json` string of each object."""
        return self._values.filter(F.col("json").startswith("{"))

    def table(self, file_column: str) -> DataFrame:
        """Parse the objects into columns, using the schema Spark infers from all of them."""
        json_df = self.texts()
        spark = json_df.sparkSession
        # Infer the schema in the JVM; PySpark would route the strings through Python.
        java_dataset = getattr(json_df.select("json")._jdf, "as")(
            spark._jvm.Encoders.STRING()
        )
        schema = DataFrame(spark._jsparkSession.read().json(java_dataset), spark).schema
        parsed_df = json_df.select(F.from_json("json", schema).alias("row"), "file_id")
        return parsed_df.select("row.*", F.col("file_id").alias(file_column))

    def set_aside(self) -> DataFrame:
        """Return the `file_id` and `problem` of unreadable files and non-object values."""
        non_objects = self._values.filter(~F.col("json").startswith("{")).select(
            "file_id",
            F.lit(NOT_JSON_OBJECT_ERROR).alias("problem"),
            F.array("json").alias("cells"),
        )
        return non_objects.unionByName(self._unreadable, allowMissingColumns=True)


def _read_file_chunks(reader: FileReader, file: dict[str, Any]) -> Iterator[tuple]:
    return _chunks(_ValueStream(reader.text(file["file_id"])).values())


def _read_block_chunks(reader: FileReader, block: dict[str, Any]) -> Iterator[tuple]:
    def iter_json_lines() -> Iterator[str]:
        data, _ = reader.block(block["file_id"], block["start"], block["end"])
        decoder = _strict_decoder()
        for line in filter(
            None, (line.decode().strip(" \t\r\n") for line in io.BytesIO(data))
        ):
            if not isinstance(decoder.decode(line), dict):
                raise ValueError(NOT_JSON_OBJECT_ERROR)
            yield line

    return _chunks(iter_json_lines())


def _chunks(values: Iterable[str]) -> Iterator[tuple]:
    try:
        for chunk in batched(values, CHUNK_RECORDS):
            yield None, chunk
    except (ValueError, *CORRUPT_FILE_ERRORS) as error:
        yield str(error), None


def _strict_decoder() -> json.JSONDecoder:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"invalid JSON: {constant}")

    return json.JSONDecoder(
        parse_constant=reject_constant, parse_int=str, parse_float=str
    )


class _ValueStream:
    """Streaming parser that finds JSON value boundaries, buffering about one value at a time."""

    def __init__(self, stream: TextIO):
        self._stream = stream
        self._decoder = _strict_decoder()
        self._text, self._place = "", 0

    def values(self) -> Iterator[str]:
        """Yield each element if the input is a single array, otherwise each top-level value."""
        if not self._peek():
            raise ValueError(EMPTY_FILE_ERROR)
        if not self._take("["):
            while self._peek():
                yield self._value()
            return
        if self._peek() != "]":
            yield self._value()
            while self._take(","):
                yield self._value()
        if not self._take("]") or self._peek():
            raise ValueError("invalid JSON: the array does not end with the file")

    def _value(self) -> str:
        self._peek()
        while True:
            try:
                _, end = self._decoder.raw_decode(self._text, self._place)
            except json.JSONDecodeError as error:
                is_truncated = (
                    "Unterminated" in error.msg or error.pos > len(self._text) - 16
                )
                if not (is_truncated and self._read_more()):
                    raise ValueError(f"invalid JSON: {error.msg}") from None
            else:
                # A number near the end of the buffer may continue in the next read.
                if end < len(self._text) - 2 or not self._read_more():
                    start, self._place = self._place, end
                    return self._text[start:end]

    def _take(self, token: str) -> bool:
        matched = self._peek() == token
        self._place += matched
        return matched

    def _peek(self) -> str:
        """Return the next non-whitespace character, or an empty string at EOF."""
        while True:
            self._place = _WHITESPACE.match(self._text, self._place).end()
            if self._place < len(self._text) or not self._read_more():
                return self._text[self._place : self._place + 1]

    def _read_more(self) -> bool:
        if new_text := self._stream.read(
            max(_READ_CHARACTERS, len(self._text) - self._place)
        ):
            self._text, self._place = self._text[self._place :] + new_text, 0
        return bool(new_text)
