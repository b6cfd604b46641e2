"""TTL cache for query results, stored as Parquet in a shared directory."""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridspark.storage import Journal, write_parquet

HIT, MISS = "hit", "miss"
DEFAULT_LIFETIME_SECONDS = 3600

_CACHED_POSITION = "__cached_place"


class CacheInfo(NamedTuple):
    key: str = ""
    status: str = MISS


def cache_key(query: str, datasource: str) -> str:
    """Return the SHA-256 of the query text concatenated with the datasource JSON."""
    return hashlib.sha256((query + datasource).encode()).hexdigest()


class ResultCache:
    """Cache for results of any size, shared by all sessions that use the same directory.

    An entry becomes visible only once its files are fully written. Files of expired and invalidated
    entries are not deleted, since a lazy DataFrame may still be reading them; configure a
    lifecycle rule on the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ttl_seconds: float = DEFAULT_LIFETIME_SECONDS,
        clock: Callable[[], float] = time.time,
    ):
        self._spark = spark
        self._folder = folder
        self._lifetime = ttl_seconds
        self._clock = clock
        self._clearings = Journal(spark, f"{folder}/cleared")

    def get_or_compute(
        self, key: str, compute: Callable[[], DataFrame]
    ) -> tuple[DataFrame, CacheInfo]:
        """Return the cached result if unexpired and non-empty; otherwise compute and cache it.

        A cache hit does not call `compute` and does not refresh the entry's TTL.
        """
        journal, now = self._journal(key), self._clock()
        entry = journal.latest()
        if entry.get("rows") and now - entry["stored_at"] <= self._lifetime:
            return self._read(entry), CacheInfo(key, HIT)
        entry = {**self._write(compute()), "stored_at": now}
        journal.append(entry)
        return self._read(entry), CacheInfo(key, MISS)

    def drop(self, key: str) -> None:
        """Invalidate the entry for `key`."""
        self._journal(key).append({"dropped_at": self._clock()})

    def clear(self) -> None:
        """Invalidate all entries."""
        self._clearings.append({"cleared_at": self._clock()})

    def _write(self, df: DataFrame) -> dict[str, Any]:
        indexed_df = df.withColumn(_CACHED_POSITION, F.monotonically_increasing_id())
        part = f"results/{uuid.uuid4().hex}"
        row_count = write_parquet(indexed_df, f"{self._folder}/{part}")
        return {
            "part": part,
            "rows": row_count,
            "schema": indexed_df.schema.jsonValue(),
        }

    def _read(self, entry: dict[str, Any]) -> DataFrame:
        """Read a cached result and restore its row order, since Spark reads files in size order."""
        reader = self._spark.read.schema(StructType.fromJson(entry["schema"]))
        return (
            reader.parquet(f"{self._folder}/{entry['part']}")
            .orderBy(_CACHED_POSITION)
            .drop(_CACHED_POSITION)
        )

    def _journal(self, key: str) -> Journal:
        generation = self._clearings.length()
        return Journal(self._spark, f"{self._folder}/entries/{generation}/{key}")
