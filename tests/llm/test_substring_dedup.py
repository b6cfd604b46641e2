"""Test substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from support import assert_rows

from gridspark.llm import substring_dedup
from gridspark.llm.substring_dedup import remove_repeated_passages, rolling_hashes

from .corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    make_documents_df,
    random_text,
    words,
)


def reference_substring_dedup(rows, width):
    def get_ngrams(tokens):
        return [
            " ".join(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(words(text))
    )
    for doc_id, text in rows:
        tokens = words(text)
        removed_mask = [False] * len(tokens)
        for start, ngram in enumerate(get_ngrams(tokens)):
            if ngram_counts[ngram] > 1:
                removed_mask[start : start + width] = [True] * width
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for word, is_removed in zip(tokens, removed_mask) if not is_removed
        )
        yield doc_id, deduped_text, len(tokens), sum(removed_mask), [
            (run[0], run[-1] + 1) for run in removed_runs
        ]


@pytest.mark.parametrize("width", [4, 35])
def test_matches_brute_force(spark, at_scale, width):
    rng = random.Random(2)
    passages = [random_text(100 + size, size) for size in (3, 34, 35, 36, 80)]
    rows = [
        (
            doc_id,
            f"{random_text(doc_id, 9)}\n{rng.choice(passages)}\t {rng.choice(passages)}",
        )
        for doc_id in range(20)
    ]
    repeated_passage = random_text(30, 40)
    rows += [
        *EDGE_CASE_ROWS,
        (30, f"{repeated_passage} - {repeated_passage}"),
        (31, "la " * 36),
        (32, passages[-1].upper()),
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, rows), width)
    actual = [
        (row.doc_id, " ".join(words(row.text)), row.n_words, row.n_removed, row.removed)
        for row in result_df.collect()
    ]
    assert_rows(actual, reference_substring_dedup(rows, width))


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [(1, "  Title\n\na b\nc  End.\n"), (2, "a b c"), (3, "a b\tleft  alone")]
    result_df = remove_repeated_passages(make_documents_df(spark, rows), 3)
    assert_rows(
        result_df.select("doc_id", "text"), [(1, "  Title\n\nEnd.\n"), (2, ""), rows[2]]
    )
    assert_keeps_other_columns(result_df, "n_words", "n_removed", "removed")


def test_rolling_hash_matches_per_window_polynomial_hash():
    values = [2**63 + 5, 7, 0, 2**64 - 1, 12, 99]
    base = 0x9E3779B97F4A7C15
    expected = [
        sum(values[i + j] * base**j for j in range(3)) % 2**64 for i in range(4)
    ]
    assert rolling_hashes(np.array(values, np.uint64), 3, base).tolist() == expected
    assert rolling_hashes(np.array(values, np.uint64), 9, base).tolist() == []


def test_common_passage_does_not_skew_buckets():
    batch = pa.record_batch(
        {
            "owner": np.random.default_rng(0).integers(2**63, size=4000),
            "text": ["a b c"] * 4000,
        }
    )
    partitioned = substring_dedup._partition_windows(batch, width=3, buckets=20)
    bucket_sizes = partitioned["hashes"].value_lengths().to_numpy()
    assert len(bucket_sizes) == 20 and bucket_sizes.max() < 1.5 * bucket_sizes.mean()


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
