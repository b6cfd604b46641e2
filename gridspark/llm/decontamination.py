"""Detect benchmark contamination in documents.

Sliding windows of roughly the benchmark items' lengths scan each document with a one-word stride.
A multi-index of Hamming blocks returns every item whose SimHash is within a radius of a window's.
Each candidate is then verified by the exact weighted fraction of its shingles found at that
position. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import prevent_inlining, union_all
from gridspark.llm.batches import (
    WordBatch,
    build_list_array,
    concat_ranges,
    share,
    text_udf,
)
from gridspark.llm.documents import row_key, get_unused_column_name, text_or_empty
from gridspark.llm.simhash import (
    HammingIndex,
    compute_run_fingerprints,
    compute_window_fingerprints,
)
from gridspark.operators.joins import join_lookup
from gridspark.storage import materialize_as_parquet

# Approximate number of benchmark words per index (up to about 300 MB). Larger benchmarks are
# hash-partitioned into blocks, and the corpus is scanned against one block's index at a time.
BLOCK_WORDS = 250_000

# Number of windows fingerprinted per batch, regardless of text length.
_WINDOWS_PER_BATCH = 1 << 14

_LEAKS_SCHEMA = (
    "array<struct<item_id:bigint,first_word:bigint,end_word:bigint,similarity:double>>"
)
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "first_word": pa.int64(),
            "end_word": pa.int64(),
            "similarity": pa.float64(),
        }
    )
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and candidate search settings for leak detection.

    A passage leaks an item if it contains at least `min_similarity`, by weight, of the item's
    shingles of `shingle_words` words. Shingles shared by many items are down-weighted, so a common
    question template is not flagged. Candidates are within `radius` bits of the item's word-bigram
    SimHash. Items of similar length share one window size, shorter than any of them by at most the
    fraction `length_slack`, and are indexed by their first and last window. With a slack of 0, each
    length gets its own window size.

    A window is compared with about 1 in 60 indexed items of its size at a radius of 8 to 11, and 1
    in 500 at 4 to 7. For a very large benchmark, the smaller radius is faster but misses more edits.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 11
    length_slack: float = 0.2

    def __post_init__(self) -> None:
        if self.shingle_words < 2 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "Shingles need two words, and the similarity must lie in (0, 1]"
            )
        if not 0 <= self.radius <= 11 or not 0 <= self.length_slack <= 0.5:
            raise ValueError(
                "The radius must be 0 to 11, and the length slack 0 to 0.5"
            )


def mark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add the array column `output_col` with the `benchmark(item_id, text)` items in each text.

    Each entry has `item_id`, the best match's `first_word` and `end_word`, and its `similarity`.
    Words are lower-cased runs of letters and digits, so matching ignores case, punctuation and
    layout. Results depend only on each row's text. Null and empty texts have no matches, items
    shorter than a shingle never match, and duplicate benchmark rows count once.
    """
    scans = (
        _find_leaks(share(docs.sparkSession, index))
        for index in _build_item_indexes(benchmark, config)
    )
    leaks = next(scans, F.array().cast(_LEAKS_SCHEMA))
    extra_col = get_unused_column_name(docs, output_col)
    # Each additional block needs a separate corpus scan; only its matches are materialized.
    match_dfs = [
        materialize_as_parquet(
            docs.select(row_key().alias("row"), F.explode(scan).alias("leak")), "leaks"
        )
        for scan in scans
    ]
    if match_dfs:
        leaks_by_row = (
            union_all(match_dfs)
            .groupBy("row")
            .agg(F.collect_set("leak").alias("leaks"))
        )
        extra_leaks = materialize_as_parquet(leaks_by_row, "leaks").select(
            F.struct("*").alias(extra_col)
        )
        docs = docs.join(extra_leaks, row_key() == F.col(extra_col)["row"], "left")
        leaks = F.concat(leaks, F.coalesce(F.col(extra_col)["leaks"], F.array()))
    return docs.withColumn(output_col, prevent_inlining(F.sort_array(leaks))).drop(
        extra_col
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop rows in which `mark_leaks` finds a benchmark item, preserving all input columns."""
    leaks_col = get_unused_column_name(docs)
    return (
        mark_leaks(docs, benchmark, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _find_leaks(index: Broadcast) -> Column:
    return text_udf(lambda texts: index.value.leaks(texts), _LEAKS_SCHEMA)(
        text_or_empty()
    )


def _build_item_indexes(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[_ItemIndex]:
    """Yield one index per benchmark block, with shingle weights computed across all blocks."""
    shingle_size = config.shingle_words
    tokenize = text_udf(
        lambda texts: _to_word_lists(_normalize_and_tokenize(texts)), "array<string>"
    )
    tokenized = benchmark.select(
        F.col("item_id").cast("bigint"), tokenize(text_or_empty()).alias("words")
    )
    items = materialize_as_parquet(
        tokenized.distinct().filter(F.size("words") >= shingle_size), "benchmark"
    )
    n_items, n_words = items.agg(F.count("*"), F.sum(F.size("words"))).first()

    starts = F.sequence(F.lit(1), F.size("words") - shingle_size + 1)
    shingles = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, shingle_size), " ")
    )
    shingle = F.explode(F.array_distinct(shingles)).alias("shingle")
    shared_shingles = (
        items.select(shingle).groupBy("shingle").count().filter(F.col("count") > 1)
    )

    n_blocks = math.ceil((n_words or 0) / BLOCK_WORDS)
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "words"), F.lit(n_blocks)) == block_id
        )
        if rows := block.select("item_id", F.array_join("words", " ")).collect():
            shingle_freqs = join_lookup(
                block.select(shingle).distinct(), shared_shingles, ["shingle"]
            ).dropna()
            yield _ItemIndex(rows, dict(shingle_freqs.collect()), n_items, config)


class _ItemIndex:
    """A SimHash index over one block of `(item_id, normalized text)` pairs, keyed by window size.

    `shingle_freqs` maps each shingle to how many of the benchmark's `n_items` items contain it.
    Shingles that occur in only one item are omitted.
    """

    def __init__(
        self,
        items: Sequence[tuple[int, str]],
        shingle_freqs: Mapping[str, int],
        n_items: int,
        config: LeakSearchConfig,
    ):
        self._ids, self._texts = zip(*items)
        self._holders = shingle_freqs
        self._n_items = n_items
        self._search = config
        words = WordBatch(pa.array(self._texts))
        bigrams = _hash_bigrams(words)
        self._lengths = words.counts

        self._tables: dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]] = {}
        pending = np.arange(len(items))
        while len(pending):
            size = int(self._lengths[pending].min())
            in_bucket = self._lengths[pending] * (1 - config.length_slack) <= size
            bucket_items = pending[in_bucket]
            pending = pending[~in_bucket]
            longer_items = bucket_items[self._lengths[bucket_items] > size]
            item_indices = np.concatenate([bucket_items, longer_items])
            offsets = np.concatenate(
                [np.zeros_like(bucket_items), self._lengths[longer_items] - size]
            )
            widths = np.full(len(item_indices), size - 1)
            fingerprints = compute_run_fingerprints(
                bigrams[concat_ranges(words.bounds[item_indices] + offsets, widths)],
                widths,
            )
            self._tables[size] = (
                HammingIndex(fingerprints, config.radius),
                item_indices,
                offsets,
            )

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return the best match for every item found in each text, keeping the first on ties."""
        words = _normalize_and_tokenize(texts)
        best_matches: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for row, item, start in sorted(set(self._candidates(words))):
            best_similarity = (
                best_matches[row][item][-1] if item in best_matches[row] else 0
            )
            if best_similarity < 1:
                *span, similarity = self._verify(words, row, item, start)
                if (
                    similarity >= self._search.min_similarity
                    and similarity > best_similarity
                ):
                    best_matches[row][item] = (self._ids[item], *span, similarity)
        return pa.array(
            [list(matches.values()) for matches in best_matches], _LEAKS_ARROW_TYPE
        )

    def _candidates(self, words: WordBatch) -> Iterator[tuple[int, int, int]]:
        """Yield candidates as (row index, item index, word offset where the item would start)."""
        rows = words.rows()
        for size, starts, fingerprints in self._windows(words):
            index, item_indices, offsets = self._tables[size]
            window, entry = index.near(fingerprints)
            row = rows[starts[window]]
            item_starts = starts[window] - words.bounds[row] - offsets[entry]
            yield from zip(
                row.tolist(), item_indices[entry].tolist(), item_starts.tolist()
            )

    def _windows(
        self, words: WordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of sliding windows as (window size, start offsets, fingerprints)."""
        bigrams = _hash_bigrams(words)
        remaining = words.remaining()
        sizes = list(self._tables)
        for batch_start in range(0, len(bigrams), _WINDOWS_PER_BATCH):
            batch = bigrams[batch_start : batch_start + _WINDOWS_PER_BATCH + max(sizes)]
            for size, fingerprints in zip(
                sizes, compute_window_fingerprints(batch, [n - 1 for n in sizes])
            ):
                full_windows = np.flatnonzero(
                    remaining[batch_start : batch_start + _WINDOWS_PER_BATCH] >= size
                )
                yield size, batch_start + full_windows, fingerprints[full_windows]

        # A text shorter than the window may still contain most of an item.
        is_short = (words.counts >= self._search.shingle_words) & (
            words.counts < max(sizes)
        )
        starts = words.bounds[:-1][is_short]
        counts = words.counts[is_short]
        fingerprints = compute_run_fingerprints(
            bigrams[concat_ranges(starts, counts - 1)], counts - 1
        )
        for size in sizes:
            yield size, starts[counts < size], fingerprints[counts < size]

    def _verify(
        self, words: WordBatch, row: int, item: int, start: int
    ) -> tuple[int, int, float]:
        """Return the word span and weighted fraction of the item's shingles found near `start`."""
        shingle_size = self._search.shingle_words
        item_length = int(self._lengths[item])
        margin = math.ceil(item_length * (1 - self._search.min_similarity))
        search_start = max(start - margin, 0)
        doc_words = words.values[words.bounds[row] : words.bounds[row + 1]]
        passage_shingles = _build_shingles(
            doc_words[search_start : start + item_length + margin].to_pylist(),
            shingle_size,
        )
        item_shingles = Counter(
            _build_shingles(self._texts[item].split(" "), shingle_size)
        )
        positions = [
            search_start + pos
            for pos, shingle in enumerate(passage_shingles)
            if shingle in item_shingles
        ]
        if not positions:
            return search_start, search_start, 0.0
        overlap = item_shingles & Counter(passage_shingles)
        return (
            positions[0],
            positions[-1] + shingle_size,
            round(self._weight(overlap) / self._weight(item_shingles), 12),
        )

    def _weight(self, shingles: Counter[str]) -> float:
        return math.fsum(
            count * math.log1p(self._n_items / self._holders.get(shingle, 1))
            for shingle, count in shingles.items()
        )


def _normalize_and_tokenize(texts: pa.Array) -> WordBatch:
    return WordBatch(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )


def _to_word_lists(words: WordBatch) -> pa.Array:
    return build_list_array(words.bounds, words.values)


def _build_shingles(words: Sequence[str], size: int) -> list[str]:
    return [
        " ".join(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def _hash_bigrams(words: WordBatch) -> np.ndarray:
    """Hash each pair of adjacent words."""
    hashes = words.hashes()
    return hashes[:-1].byteswap() * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
