"""64-bit SimHash fingerprints (Charikar 2002): a bit is set if over half the features set it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from gridspark.llm.batches import (
    InvertedIndex,
    WordBatch,
    hash_strings,
    concat_ranges,
    text_udf,
)

FINGERPRINT_BITS = 64


def text_fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the bigint SimHash of a text's space-joined word shingles, including duplicates.

    ASCII letters are lowercased first. A text with fewer than `shingle_words` words forms a single
    shingle, and a text with no words has fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = WordBatch(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        remaining = words.remaining()[starts]
        parts = [
            words.values.take(pa.array(starts + offset, mask=remaining <= offset))
            for offset in range(shingle_words)
        ]
        space = pa.scalar(" ", words.values.type)
        shingles = pc.binary_join_element_wise(*parts, space, null_handling="skip")
        return pa.array(
            compute_run_fingerprints(hash_strings(shingles), counts).view(np.int64)
        )

    return text_udf(compute_fingerprints, "bigint")(text)


def compute_run_fingerprints(features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the fingerprint of each consecutive run of feature hashes."""
    byte_bits = (
        np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).astype(np.float64)
    )
    bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(sizes) * 256).reshape(-1, 256)
        @ byte_bits
        for byte in features.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(2 * np.hstack(bit_counts) > sizes[:, None]).view(np.uint64)


def compute_window_fingerprints(
    features: np.ndarray, widths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield the fingerprints of all sliding windows of feature hashes, one array per width."""
    # Several bit counters are packed into one machine word. Prefix sums overflow into adjacent
    # counters, but this cancels on subtraction because a single window's counts always fit.
    count_dtype = np.min_scalar_type(max(widths))
    bits = np.unpackbits(np.insert(features, 0, 0).view(np.uint8)).astype(
        count_dtype, copy=False
    )
    prefix_sums = np.cumsum(bits.reshape(-1, FINGERPRINT_BITS).view(np.uint64), axis=0)
    for width in widths:
        bit_counts = (prefix_sums[width:] - prefix_sums[:-width]).view(count_dtype)
        yield np.packbits(bit_counts > width // 2).view(np.uint64)


class HammingIndex:
    """Finds all fingerprints within Hamming distance `radius` of a query (Norouzi et al. 2012).

    A matching pair differs by at most `radius // 4` bits in at least one of its four 16-bit blocks,
    so each fingerprint is indexed under all block values within that distance of its own.
    """

    _BLOCKS = 4
    _BLOCK_VALUES = 1 << 16

    def __init__(self, fingerprints: np.ndarray, radius: int):
        values = np.arange(self._BLOCK_VALUES)
        flip_masks = values[np.bitwise_count(values) <= radius // self._BLOCKS]
        keys = self._block_keys(fingerprints)[:, None] ^ flip_masks
        self._postings = InvertedIndex(keys.ravel(), self._BLOCKS * self._BLOCK_VALUES)
        self._keys_each = self._BLOCKS * len(flip_masks)
        self._fingerprints = fingerprints
        self._radius = radius

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and stored indices of pairs within the radius. Pairs may repeat."""
        query_hits, stored_hits = self._postings.matches(self._block_keys(queries))
        query_idx = query_hits // self._BLOCKS
        stored_idx = stored_hits // self._keys_each
        is_match = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[stored_idx])
            <= self._radius
        )
        return query_idx[is_match], stored_idx[is_match]

    def _block_keys(self, fingerprints: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(np.uint16).reshape(-1, self._BLOCKS)
        return (blocks + np.arange(self._BLOCKS) * self._BLOCK_VALUES).ravel()
