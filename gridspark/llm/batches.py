"""Executor-side helpers for processing Arrow text batches in size-bounded chunks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20

# Each `MemoCache` lookup is linear in the cache size, so larger chunks amortize the cost.
MEMO_CHUNK_BYTES = 3 << 20
_NEW_STRING_BYTES = 1 << 13

# Matches the seed of Spark's `xxhash64`.
HASH_SEED = 42


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole rows, each holding at most `max_bytes` excluding its first row."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    split_indices = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to chunks of non-null texts and any extra columns."""

    def apply_in_chunks(texts: pa.Array, *args: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[chunk], *(arg[chunk] for arg in args))
                for chunk in iter_chunk_slices(texts, chunk_bytes)
            ]
        )

    return F.arrow_udf(apply_in_chunks, return_type)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object from this package without requiring the package on executors.

    Each Python worker deserializes it once and reuses it across tasks.
    """
    return spark.sparkContext.broadcast(_PickledWithCode(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _PickledWithCode:
    payload: bytes

    def __reduce__(self) -> tuple[Callable[[bytes], Any], tuple[bytes]]:
        return pickle.loads, (self.payload,)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def build_list_array(
    offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of a string or binary array and a zero-copy view of its data buffer."""
    _, offset_buffer, data = (array := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from offsets and data; the inverse of `get_binary_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(strings))


class WordBatch:
    """Flattened words of a batch of texts; text `i` maps to `values[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, texts: pa.Array):
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        self.values = parts.values.filter(is_word)
        self.bounds = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
        self.counts = np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Return the source row index of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the word count from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.values))

    def hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


class MemoCache:
    """Memoization cache for an expensive string function, limited to `max_bytes`."""

    def __init__(self, result_type: pa.DataType, max_bytes: int):
        self._strings = pa.array([], pa.binary())
        self._results = pa.array([], result_type)
        self._max_bytes = max_bytes

    def apply(
        self, func: Callable[[pa.Array], pa.Array], strings: pa.Array
    ) -> pa.DictionaryArray:
        """Return `func(strings)`, computing only cache misses. Equal strings share an index."""
        # Dictionary encoding uses first-occurrence order, so cached strings keep their indices.
        num_cached = len(self._strings)
        encoded = pa.concat_arrays(
            [self._strings, strings.cast(pa.binary())]
        ).dictionary_encode()
        misses = encoded.dictionary[num_cached:].cast(pa.string())
        computed = (
            func(misses[chunk])
            for chunk in iter_chunk_slices(misses, _NEW_STRING_BYTES)
        )
        self._strings = encoded.dictionary
        self._results = results = pa.concat_arrays([self._results, *computed])

        # Frequent strings tend to appear early, so evict the newest entries first.
        while self._strings.nbytes + self._results.nbytes > self._max_bytes:
            num_retained = len(self._strings) * 9 // 10
            self._strings, self._results = (
                self._strings[:num_retained],
                self._results[:num_retained],
            )
        return pa.DictionaryArray.from_arrays(
            encoded.indices[num_cached:], results, safe=False
        )


class InvertedIndex:
    """An inverted index over an array of integers below `key_count`."""

    def __init__(self, keys: np.ndarray, key_count: int):
        sizes = np.bincount(keys, minlength=key_count)
        self._present = sizes > 0
        self._bounds = sizes_to_offsets(sizes).astype(np.int32)
        self._places = np.argsort(keys, kind="stable").astype(np.int32)

    def matches(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions in `queries` and in the indexed array for every matching pair."""
        hits = np.flatnonzero(self._present[queries])
        starts = self._bounds[queries[hits]]
        sizes = self._bounds[queries[hits] + 1] - starts
        return np.repeat(hits, sizes), self._places[concat_ranges(starts, sizes)]
