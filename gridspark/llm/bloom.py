"""A pair of Bloom filters for detecting candidate duplicate hashes.

Each hash sets a few bits of one 64-bit word in the `once` filter, and bits that were already set
are recorded in the `twice` filter. Partial filters merge by the same rule, so each task builds its
own and the merge is sharded by word range. No process ever holds the entire `once` filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.batches import build_list_array, find_run_offsets
from gridspark.storage import materialize_as_parquet

# These settings give a false positive rate of about 1 in 300.
HASHES_PER_WORD = 3
BITS_PER_HASH = 4

# Broadcast threshold for `twice`, counted in words that can match a hash (about 100 MB).
BROADCAST_WORDS = 1_000_000

# Number of hashes per partial filter pair, and number of words a task merges at a time.
_HASHES_PER_BATCH = 1 << 20
_WORDS_PER_SHARD = 1 << 22

_LANE_BITS = 64 // BITS_PER_HASH
_PARTIAL_FILTER_SCHEMA = (
    "shard int, words array<bigint>, once array<bigint>, twice array<bigint>"
)


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """The `twice` filter of `size` words; `words(word, bits)` stores only those that can match."""

    words: DataFrame
    size: int
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame) -> DuplicateBloomFilter:
        """Build the filters over the bigint column `hash`."""
        hashes_df = materialize_as_parquet(df.select("hash"), "hashes")
        num_words = hashes_df.count() // HASHES_PER_WORD + 1
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        words_per_shard = min(math.ceil(num_words / num_partitions), _WORDS_PER_SHARD)

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                _build_partial_filters(table, words_per_shard)
                for table in _coalesce_batches(batches)
            )

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield _merge_partial_filters(batches, words_per_shard)

        merged_df = (
            hashes_df.select(_word(num_words).alias("word"), _bit_mask().alias("mask"))
            .mapInArrow(build, _PARTIAL_FILTER_SCHEMA)
            .repartitionById(num_partitions, "shard")
            .groupBy("shard")
            .applyInArrow(merge, "word bigint, bits bigint")
        )
        words_df = materialize_as_parquet(merged_df, "twice-seen")
        return cls(words_df, num_words, words_df.count() <= BROADCAST_WORDS)

    def suspects(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `hash` may be duplicated, with no false negatives."""
        words_df = F.broadcast(self.words) if self.fits_broadcast else self.words
        has_bits = F.col("bits").bitwiseAND(_bit_mask()) == _bit_mask()
        return df.join(
            words_df, (_word(self.size) == F.col("word")) & has_bits, "left_semi"
        )


def _word(num_words: int) -> Column:
    return F.pmod("hash", F.lit(num_words))


def _bit_mask() -> Column:
    """Build a mask with one bit set per lane, selected by the hash's high bits."""
    bits = (
        f"shiftleft(1L, {lane * _LANE_BITS} + int((hash >>> {60 - 4 * lane}) % {_LANE_BITS}))"
        for lane in range(BITS_PER_HASH)
    )
    return F.expr(" | ".join(bits))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _HASHES_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_partial_filters(table: pa.Table, words_per_shard: int) -> pa.RecordBatch:
    """Build sparse `once` and `twice` filters from `(word, mask)` pairs, one row per shard."""
    order = np.argsort(table["word"].to_numpy())
    words = table["word"].to_numpy()[order]
    masks = table["mask"].to_numpy()[order]
    run_starts = find_run_offsets(words)[:-1]
    once = np.bitwise_or.reduceat(masks, run_starts)
    twice = np.zeros_like(once)
    for bit in range(64):
        twice |= (np.add.reduceat(masks >> bit & 1, run_starts) > 1).astype(
            np.int64
        ) << bit

    shards = words[run_starts] // words_per_shard
    offsets = find_run_offsets(shards)
    return pa.record_batch(
        {
            "shard": shards[offsets[:-1]].astype(np.int32),
            "words": build_list_array(offsets, words[run_starts]),
            "once": build_list_array(offsets, once),
            "twice": build_list_array(offsets, twice),
        }
    )


def _merge_partial_filters(
    partials: Iterator[pa.RecordBatch], words_per_shard: int
) -> pa.RecordBatch:
    once, twice = np.zeros((2, words_per_shard), np.int64)
    shard_start = 0
    for batch in partials:
        shard_start = batch["shard"][0].as_py() * words_per_shard
        split_indices = np.cumsum(pc.list_value_length(batch["words"]).to_numpy())[:-1]
        columns = (
            batch[name].flatten().to_numpy() for name in ("words", "once", "twice")
        )
        for words, partial_once, partial_twice in zip(
            *(np.split(column, split_indices) for column in columns)
        ):
            indices = words - shard_start
            twice[indices] |= partial_twice | (once[indices] & partial_once)
            once[indices] |= partial_once
    # A word can only match a hash if every lane has a bit set.
    lanes = twice.view(f"u{_LANE_BITS // 8}").reshape(-1, BITS_PER_HASH)
    matchable = np.flatnonzero(lanes.all(axis=1))
    return pa.record_batch({"word": shard_start + matchable, "bits": twice[matchable]})
