"""Detect near-duplicates with SimHash and pigeonhole blocking (Manku, Jain and Das Sarma 2007).

Two fingerprints that differ in at most `d` bits differ in at most `d` of the blocks they are split
into. Each combination of all but `d` blocks is a join key, and candidate pairs are verified by
Hamming distance. Fingerprints are deduplicated first, so exact duplicates add no comparisons.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.components import connected_components
from gridspark.llm.documents import row_key, get_unused_column_name, text_or_empty
from gridspark.llm.simhash import FINGERPRINT_BITS, text_fingerprint
from gridspark.operators.joins import join_lookup
from gridspark.storage import materialize_as_parquet

# Buckets with more fingerprints than this are connected without a pairwise self-join.
MAX_PAIRWISE_BUCKET_SIZE = 64

# Larger distances produce too many join keys and Hamming neighbours for a 64-bit fingerprint.
MAX_SUPPORTED_DISTANCE = 4


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, the bigint `fingerprint` and `component_id` for every row.

    Fingerprints within Hamming distance `max_distance` are connected. `component_id` is the
    smallest id in the connected component, and is null only if all its ids are null. Null, empty
    and blank texts all have fingerprint zero. Duplicate input rows are preserved.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    component_id = F.col("first.id.doc_id").alias("component_id")
    return grouped.select("key.id.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If several rows in the group share that id, exactly one is kept.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance)
    key_col = get_unused_column_name(docs)
    canonical_keys = grouped.filter(F.col("key") == F.col("first")).select(
        F.col("key").alias(key_col)
    )
    distinct_docs = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return distinct_docs.join(canonical_keys, key_col, "left_semi").drop(key_col)


def find_near_duplicate_edges(
    fingerprints: DataFrame, approx_count: int, max_distance: int
) -> DataFrame:
    """Return edges `(a, b)` between distinct fingerprints within `max_distance`.

    Every such pair is connected, directly or transitively. `approx_count` estimates the number of
    fingerprints and only affects how they are split into blocks.
    """
    masks = F.explode(
        _bigint_array_literal(build_block_masks(approx_count, max_distance))
    )
    bucketed = fingerprints.select("fingerprint", masks.alias("mask")).withColumn(
        "blocks", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    bucket_cols = ["mask", "blocks"]
    bucket_sizes = (
        bucketed.groupBy(*bucket_cols)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    candidates = materialize_as_parquet(
        join_lookup(bucketed, bucket_sizes, bucket_cols).dropna(subset="size"),
        "buckets",
    )

    small_buckets = candidates.filter(F.col("size") <= MAX_PAIRWISE_BUCKET_SIZE).select(
        *bucket_cols, "fingerprint"
    )
    a, b = F.col("a"), F.col("b")
    pairs = (
        small_buckets.toDF(*bucket_cols, "a")
        .join(small_buckets.toDF(*bucket_cols, "b"), bucket_cols)
        .filter((a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance))
    )
    skewed_fingerprints = (
        candidates.filter(F.col("size") > MAX_PAIRWISE_BUCKET_SIZE)
        .select("fingerprint")
        .distinct()
    )
    return (
        pairs.select(a, b)
        .union(_find_edges_by_midpoint(skewed_fingerprints, max_distance))
        .distinct()
    )


def build_block_masks(approx_count: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` match under at least one.

    Uses the fewest blocks whose keys are long enough to limit collisions among `approx_count`
    unrelated fingerprints. At distance 2, this gives three masks for up to a million fingerprints,
    six for up to a billion and ten for up to 10^11.
    """
    key_bits = min(approx_count.bit_length() + 1, 40)
    n_blocks = next(
        n
        for n in range(max_distance + 1, FINGERPRINT_BITS + 1)
        if FINGERPRINT_BITS * (n - max_distance) // n >= key_bits
    )
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `first` (the smallest key in its group)."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"Shingles need a word, and the distance must be 0 to {MAX_SUPPORTED_DISTANCE}"
        )
    fingerprint = text_fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    fingerprinted = materialize_as_parquet(
        docs.select(row_key().alias("key"), fingerprint), "fingerprints"
    )
    edges = find_near_duplicate_edges(
        fingerprinted.select("fingerprint").distinct(),
        fingerprinted.count(),
        max_distance,
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = materialize_as_parquet(
        join_lookup(fingerprinted, components, ["fingerprint"]).withColumn(
            "component", F.coalesce("component", "fingerprint")
        ),
        "components",
    )
    canonical_keys = labelled.groupBy("component").agg(F.min("key").alias("first"))
    return join_lookup(labelled, canonical_keys, ["component"])


def _find_edges_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect all pairs within `max_distance` in linear work, regardless of fingerprint density.

    Any such pair has a midpoint in Hamming space that is near both. Each fingerprint near a point
    gets an edge to the smallest fingerprint near that point, which is within `max_distance` of it.
    """

    def expand_hamming_ball(radius: int) -> DataFrame:
        flip_masks = [
            sum(1 << bit for bit in bits)
            for distance in range(radius + 1)
            for bits in combinations(range(FINGERPRINT_BITS), distance)
        ]
        exploded = fingerprints.withColumn(
            "flip", F.explode(_bigint_array_literal(flip_masks))
        )
        return exploded.withColumn(
            "point", F.col("fingerprint").bitwiseXOR(F.col("flip"))
        )

    representatives = (
        expand_hamming_ball(max_distance // 2)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("a"))
    )
    neighbours = expand_hamming_ball(
        max_distance - max_distance // 2
    ).withColumnRenamed("fingerprint", "b")
    return (
        representatives.join(neighbours, "point")
        .filter(F.col("a") != F.col("b"))
        .select("a", "b")
    )


def _bigint_array_literal(masks: list[int]) -> Column:
    """Convert unsigned 64-bit masks to a constant array of signed bigints."""
    signed = [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS) for mask in masks
    ]
    return F.from_json(F.lit(str(signed)), "array<bigint>")
