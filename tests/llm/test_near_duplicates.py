"""Test SimHash grouping against all-pairs comparison followed by connected components."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from support import assert_rows

from gridspark.llm.components import connected_components
from gridspark.llm.near_duplicates import (
    build_block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_near_duplicates,
)

from .corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    make_documents_df,
    id_order,
    lower_ascii,
    random_text,
    words,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    tokens = words(lower_ascii(text or ""))
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    ]


@pytest.fixture(scope="module")
def rows():
    """Successive one-word edits of a text that form near-duplicate chains, plus edge cases."""
    tokens = random_text(1, 1500).split()
    versions = []
    for doc_id in range(40, 0, -1):
        tokens[doc_id * 30] = f"edit{doc_id}"
        versions.append((doc_id, " ".join(tokens)))
    return [
        *versions,
        (50, "Two Words"),
        (51, "two\nWORDS"),
        (52, "É"),
        (53, "é"),
        *EDGE_CASE_ROWS,
    ]


@pytest.fixture(scope="module")
def expected(rows):
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(distinct, find_close_pairs(distinct, 2))
    assert any(
        hamming_distance(*pair) > 2
        for component in components.values()
        for pair in combinations(component, 2)
    )
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if other in components[fingerprint]
                ),
                key=id_order,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def test_groups_match_brute_force(spark, rows, expected):
    assert_rows(group_near_duplicates(make_documents_df(spark, rows)), expected)


def test_keeps_one_row_per_group(spark, rows, expected):
    deduped_df = drop_near_duplicates(make_documents_df(spark, rows))
    canonical_docs = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, canonical_id in expected
        if doc_id == canonical_id
    }
    assert_rows(
        [(row.doc_id, reference_simhash(row.text)) for row in deduped_df.collect()],
        canonical_docs,
    )
    assert_keeps_other_columns(deduped_df)


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_skewed_buckets_preserve_connectivity(spark, limit):
    rng = random.Random(limit)
    dense_cluster = {2**63 + 2**40 + rng.getrandbits(12) * 16 for _ in range(300)}
    strided_cluster = {
        sum(rng.getrandbits(1) << bit for bit in range(0, 44, limit + 1))
        for _ in range(99)
    }
    random_hashes = [rng.getrandbits(64) for _ in range(60)]
    perturbed_hashes = [
        base_hash ^ sum(1 << bit for bit in rng.sample(range(64), i % 5))
        for i, base_hash in enumerate(random_hashes)
    ]
    fingerprints = [
        to_signed_int64(bits)
        for bits in {
            *dense_cluster,
            *strided_cluster,
            *random_hashes,
            *perturbed_hashes,
        }
    ]
    df = spark.createDataFrame([(bits,) for bits in fingerprints], "fingerprint bigint")
    edges = find_near_duplicate_edges(df, len(fingerprints), limit).collect()
    assert all(hamming_distance(*edge) <= limit for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_close_pairs(fingerprints, limit)
    )


@pytest.mark.parametrize("count, tables", [(1000, 3), (10**9, 6), (10**11, 10)])
def test_any_two_bit_flips_preserve_a_blocking_key(count, tables):
    masks = build_block_masks(count, 2)
    assert len(masks) == tables
    for bit_a, bit_b in combinations(range(64), 2):
        assert any(mask & (1 << bit_a | 1 << bit_b) == 0 for mask in masks)


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(-1, -n) for n in range(2, 90)]
        + [(500, 500)]
    )
    assignments = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).collect()
    members = {
        component_id: {node for node, label in assignments if label == component_id}
        for _, component_id in assignments
    }
    assert sorted(map(sorted, members.values())) == [
        list(range(-89, 0)),
        list(range(201)),
        [500],
    ]


def test_empty_table(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []
