"""Substring deduplication by counting Rabin-Karp hashes of sliding word windows.

Tasks hash the windows of their texts and partition them into buckets, packed into arrays at about
nine bytes per window. Each bucket counts its hashes, and the duplicates are joined back to their
source texts on `owner`, the text's hash. They are then located and merged into maximal intervals.

One rolling hash selects the bucket and a second, 64-bit hash is compared within it. Bucket size
stays constant as the corpus grows, and so does the collision probability per window: about 1e-13.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gridspark.llm.batches import (
    WordBatch,
    iter_chunk_slices,
    build_list_array,
    find_run_offsets,
    text_udf,
)
from gridspark.llm.documents import (
    WHITESPACE,
    get_unused_column_name,
    text_or_empty,
    with_struct_fields,
)
from gridspark.storage import materialize_as_parquet

# Target amount of input text per bucket.
BUCKET_TEXT_BYTES = 16 << 20

# Duplicates are pre-aggregated within chunks of this size before the shuffle.
PREAGGREGATION_TEXT_BYTES = 4 << 20

# The multipliers are odd so that they are invertible modulo 2^64.
_COMPARISON_HASH_BASE = 0x9E3779B97F4A7C15
_PARTITION_HASH_BASE = 0xD6E8FEB86659FD93

_BUCKETED_HASHES_SCHEMA = "bucket int, hashes array<bigint>, owners array<bigint>"
_REPEATED_HASHES_SCHEMA = "owner bigint, hashes array<bigint>"
_RESULT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    "removed array<struct<first_word:bigint,end_word:bigint>>"
)
_INTERVALS_ARROW_TYPE = pa.list_(
    pa.struct({"first_word": pa.int64(), "end_word": pa.int64()})
)
_WORD_WITH_SPACE_PATTERN = re.compile(f"([^{WHITESPACE}]+[{WHITESPACE}]*)")


def remove_repeated_passages(docs: DataFrame, window_words: int = 35) -> DataFrame:
    """Remove from `text` every word in a window that occurs more than once in the corpus.

    Duplicates are detected on the input, and all occurrences are removed. Each word is removed with
    its trailing whitespace; other whitespace is preserved. Adds `n_words` (before removal),
    `n_removed`, and `removed`, the maximal intervals from `first_word` to `end_word` (exclusive).

    A null text becomes empty, and a text shorter than a window is unchanged. Ids are not read, so
    windows in duplicate rows count as duplicates too.
    """
    if window_words < 1:
        raise ValueError("A window must hold at least one word")
    text_key = F.xxhash64(text_or_empty())
    texts = docs.select(text_key.alias("owner"), text_or_empty().alias("text"))
    temp_col = get_unused_column_name(docs)
    duplicates = _find_repeated_hashes(texts, window_words).select(
        F.struct("*").alias(temp_col)
    )
    joined = docs.join(
        duplicates.hint("shuffle_hash"), text_key == F.col(temp_col)["owner"], "left"
    )
    dedup_udf = text_udf(
        lambda texts, hashes: _remove_repeated_windows(texts, hashes, window_words),
        _RESULT_SCHEMA,
    )
    return with_struct_fields(
        joined, dedup_udf(text_or_empty(), F.col(temp_col)["hashes"])
    ).drop(temp_col)


def rolling_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Return `sum(values[i + j] * base**j for j in range(width))` mod 2^64 for every start `i`."""

    def powers(factor: int, count: int) -> np.ndarray:
        return np.cumprod(np.full(count, factor, np.uint64))

    prefix_sums = np.cumsum(np.insert(values * powers(base, len(values)), 0, 0))
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    return window_sums * powers(pow(base, -1, 1 << 64), len(window_sums))


def _find_repeated_hashes(texts: DataFrame, width: int) -> DataFrame:
    """Return the duplicate window `hashes` per `owner` (text hash), omitting texts with none."""
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil(text_bytes / BUCKET_TEXT_BYTES), n_partitions)

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], PREAGGREGATION_TEXT_BYTES):
                yield _partition_windows(batch[rows], width, n_buckets)

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        hashes, text_keys = _unpack_bucket(bucket)
        indices = _find_repeat_indices(hashes, text_keys)
        return pa.table(
            _pack_buckets(
                hashes[indices], text_keys[indices], text_keys[indices], n_buckets
            )
        )

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        return packed.repartitionById(n_partitions, "bucket").groupBy("bucket")

    # A window's bucket depends on its chunk, so sort to get the same chunks on task retries.
    bucketed = texts.sortWithinPartitions("owner").mapInArrow(
        partition_batches, _BUCKETED_HASHES_SCHEMA
    )
    duplicates = group_by_bucket(bucketed).applyInArrow(
        find_duplicates, _BUCKETED_HASHES_SCHEMA
    )
    return materialize_as_parquet(
        group_by_bucket(duplicates).applyInArrow(
            _aggregate_bucket_repeats, _REPEATED_HASHES_SCHEMA
        ),
        "repeated-windows",
    )


def _partition_windows(
    texts: pa.RecordBatch, width: int, buckets: int
) -> pa.RecordBatch:
    """Partition window hashes and their text keys into buckets, returning one row per bucket.

    Each distinct window in the batch is sent to its hash bucket only once. Windows that repeat
    within the batch are known duplicates, so they are also emitted twice per text, to register as
    duplicates, to a bucket salted by the text key. This avoids skew from very common passages.
    """
    words = WordBatch(texts["text"])
    starts = np.flatnonzero(words.remaining() >= width)
    word_hashes = words.hashes()
    hashes = rolling_hashes(word_hashes, width, _COMPARISON_HASH_BASE)[starts]
    partition_hashes = rolling_hashes(
        word_hashes.byteswap(), width, _PARTITION_HASH_BASE
    )[starts]
    text_keys = texts["owner"].to_numpy().view(np.uint64)[words.rows()[starts]]

    duplicate_idx = _find_repeat_indices(hashes, text_keys)
    is_first = np.zeros(len(hashes), bool)
    is_first[np.unique(hashes, return_index=True)[1]] = True
    salted_idx = np.repeat(duplicate_idx, 2)
    output_idx = np.concatenate([np.flatnonzero(is_first), salted_idx])
    partition_keys = np.concatenate(
        [
            partition_hashes[is_first],
            partition_hashes[salted_idx] ^ text_keys[salted_idx],
        ]
    )
    return _pack_buckets(
        hashes[output_idx], text_keys[output_idx], partition_keys, buckets
    )


def _pack_buckets(
    hashes: np.ndarray, text_keys: np.ndarray, partition_keys: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Bucket hashes and text keys by `partition_keys`, returning one row per non-empty bucket."""
    bucket = ((partition_keys >> np.uint64(24)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    # A stable sort keeps equal text keys in runs, which compress to almost nothing in the shuffle.
    order = np.argsort(bucket, kind="stable")
    bounds = find_run_offsets(bucket[order])
    return pa.record_batch(
        {
            "bucket": bucket[order[bounds[:-1]]].astype(np.int32),
            "hashes": build_list_array(bounds, hashes[order].view(np.int64)),
            "owners": build_list_array(bounds, text_keys[order].view(np.int64)),
        }
    )


def _unpack_bucket(bucket: pa.Table) -> list[np.ndarray]:
    columns = bucket["hashes"], bucket["owners"]
    return [pc.list_flatten(column).to_numpy().view(np.uint64) for column in columns]


def _aggregate_bucket_repeats(bucket: pa.Table) -> pa.Table:
    hashes, text_keys = (values.view(np.int64) for values in _unpack_bucket(bucket))
    order = np.argsort(text_keys, kind="stable")
    bounds = find_run_offsets(text_keys[order])
    return pa.table(
        {
            "owner": text_keys[order[bounds[:-1]]],
            "hashes": build_list_array(bounds, hashes[order]),
        }
    )


def _find_repeat_indices(hashes: np.ndarray, text_keys: np.ndarray) -> np.ndarray:
    """Return the indices of duplicate hashes, one per (hash, text key), ordered by text key."""
    order = np.argsort(hashes)
    counts = np.diff(find_run_offsets(hashes[order]))
    indices = order[np.repeat(counts > 1, counts)]
    indices = indices[np.argsort(text_keys[indices], kind="stable")]
    run_starts = np.union1d(
        find_run_offsets(text_keys[indices]), find_run_offsets(hashes[indices])
    )[:-1]
    return indices[run_starts]


def _remove_repeated_windows(
    texts: pa.Array, duplicate_hashes: pa.Array, width: int
) -> pa.Array:
    words = WordBatch(texts)
    affected_rows = np.flatnonzero(duplicate_hashes.is_valid())
    affected_words = WordBatch(texts.take(affected_rows))
    hashes = rolling_hashes(affected_words.hashes(), width, _COMPARISON_HASH_BASE).view(
        np.int64
    )

    output_texts = texts.to_pylist()
    removed: list[list[tuple[int, int]]] = [[] for _ in output_texts]
    for row, offset, count in zip(
        affected_rows, affected_words.bounds, affected_words.counts
    ):
        window_hashes = hashes[offset : offset + max(count - width + 1, 0)]
        starts = np.flatnonzero(
            np.isin(window_hashes, duplicate_hashes[row].values.to_numpy())
        )
        removed[row] = _merge_windows(starts, width)
        output_texts[row] = _remove_word_intervals(output_texts[row], removed[row])
    fields = {
        "text": pa.array(output_texts, pa.string()),
        "n_words": pa.array(words.counts),
        "n_removed": pa.array(
            [sum(b - a for a, b in spans) for spans in removed], pa.int64()
        ),
        "removed": pa.array(removed, _INTERVALS_ARROW_TYPE),
    }
    return pa.record_batch(fields).to_struct_array()


def _merge_windows(starts: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into intervals. `starts` must be in ascending order."""
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1)
    return [(int(run[0]), int(run[-1]) + width) for run in runs if len(run)]


def _remove_word_intervals(text: str, intervals: list[tuple[int, int]]) -> str:
    words = _WORD_WITH_SPACE_PATTERN.findall(text)
    indent = text[: len(text) - len(text.lstrip(WHITESPACE))]
    bounds = [0, *(bound for interval in intervals for bound in interval), len(words)]
    return indent + "".join(
        "".join(words[a:b]) for a, b in zip(bounds[::2], bounds[1::2])
    )
