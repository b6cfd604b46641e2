"""Test benchmark leak detection across positions and formatting, without false positives."""

import math

import numpy as np
import pytest
from support import get_executed_plan

from gridspark.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    mark_leaks,
)
from gridspark.llm.simhash import (
    HammingIndex,
    compute_run_fingerprints,
    compute_window_fingerprints,
)

from .corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    make_documents_df,
    random_text,
)

BENCHMARK_ITEMS = {
    size: random_text(5000 + size, size) for size in (5, 14, 17, 30, 33, 59, 300)
}


def make_benchmark_df(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


def leaks_by_id(marked_df):
    return {
        row.doc_id: list(map(tuple, row.leaks))
        for row in marked_df.collect()
        if row.leaks
    }


@pytest.mark.parametrize(
    "slack, block_words",
    [(0.2, 10**6), (0, 10**6), (0.2, 200)],
    ids=["shared", "own", "blocks"],
)
def test_detects_exact_copies_without_flagging_edge_cases(
    spark, monkeypatch, slack, block_words
):
    monkeypatch.setattr("gridspark.llm.decontamination.BLOCK_WORDS", block_words)
    rows, expected = list(EDGE_CASE_ROWS), {}
    for size, item in BENCHMARK_ITEMS.items():
        for prefix_len, suffix_len in ((0, 0), (0, 20), (7, 0), (16_380, 30)):
            doc_id = len(rows)
            rows.append(
                (
                    doc_id,
                    f"{random_text(doc_id, prefix_len)} {item} {random_text(100 + doc_id, suffix_len)}",
                )
            )
            expected[doc_id] = [(size, prefix_len, prefix_len + size, 1.0)]
    edge_case_items = [(1, None), (2, ""), (3, "one"), (14, BENCHMARK_ITEMS[14])]
    benchmark_df = make_benchmark_df(
        spark, [*BENCHMARK_ITEMS.items(), *edge_case_items]
    )
    marked_df = mark_leaks(
        make_documents_df(spark, rows),
        benchmark_df,
        LeakSearchConfig(length_slack=slack),
    )
    assert leaks_by_id(marked_df) == expected


def test_detects_modified_and_partial_copies(spark):
    item_words = BENCHMARK_ITEMS[59].split()
    rows = [
        (1, "Quiz:" + BENCHMARK_ITEMS[30].upper().replace(" ", ",\n“") + "?"),
        (2, " ".join([*item_words[:30], "changed", *item_words[31:]])),
        (3, " ".join(["before", *item_words[:30], "inserted", *item_words[30:]])),
        (4, " ".join(item_words[:-2])),
        (5, " ".join(item_words[:30]) + " " + random_text(5, 50)),
        (6, " ".join(sorted(item_words))),
        (
            7,
            f"{BENCHMARK_ITEMS[17]} and {BENCHMARK_ITEMS[14]} and {BENCHMARK_ITEMS[17]}",
        ),
    ]
    marked_df = mark_leaks(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, BENCHMARK_ITEMS.items()),
    )
    assert leaks_by_id(marked_df) == {
        1: [(30, 1, 31, 1.0)],
        2: [(59, 0, 59, pytest.approx(50 / 55))],
        3: [(59, 1, 61, pytest.approx(51 / 55))],
        4: [(59, 0, 57, pytest.approx(53 / 55))],
        7: [(14, 18, 32, 1.0), (17, 0, 17, 1.0)],
    }
    assert_keeps_other_columns(marked_df, "leaks")


def test_downweights_shared_template(spark):
    template = random_text(1, 60)
    benchmark_df = make_benchmark_df(
        spark, ((n, f"{template} {random_text(700 + n, 6)}") for n in range(30))
    )
    docs_df = make_documents_df(
        spark, [(1, f"{template} and then something else follows here")]
    )
    expected_similarity = 56 * math.log(2) / (56 * math.log(2) + 6 * math.log(31))
    low_threshold_leaks = leaks_by_id(
        mark_leaks(docs_df, benchmark_df, LeakSearchConfig(min_similarity=0.5))
    )
    assert min(leak[-1] for leak in low_threshold_leaks[1]) == pytest.approx(
        expected_similarity
    )

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert_keeps_other_columns(clean_df)
    assert get_executed_plan(clean_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: n % 15]) for n in range(3000)
    ]
    queries = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).near(queries))) == set(
        map(tuple, expected)
    )


@pytest.mark.parametrize("widths", [[1, 2, 13, 255], [8, 256, 700]])
def test_sliding_fingerprints_match_per_window_fingerprints(widths):
    random_features = np.random.default_rng(1).integers(
        2**64, size=600, dtype=np.uint64
    )
    features = np.concatenate([np.full(300, 2**64 - 1, np.uint64), random_features])
    for width, actual in zip(widths, compute_window_fingerprints(features, widths)):
        windows = np.lib.stride_tricks.sliding_window_view(features, width)
        assert (
            actual
            == compute_run_fingerprints(windows.flatten(), np.full(len(windows), width))
        ).all()


def test_empty_tables(spark):
    assert (
        mark_leaks(
            make_documents_df(spark, []),
            make_benchmark_df(spark, BENCHMARK_ITEMS.items()),
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, EDGE_CASE_ROWS[:4]), make_benchmark_df(spark, [])
        ).count()
        == 4
    )
