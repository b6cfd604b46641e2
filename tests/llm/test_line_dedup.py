"""Test line deduplication against a brute-force reference and check Bloom filter accuracy."""

import random

import pytest
from pyspark.sql import functions as F
from support import assert_rows, values

from gridspark.llm.bloom import DuplicateBloomFilter
from gridspark.llm.line_dedup import remove_repeated_lines

from .corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    make_documents_df,
    id_order,
    lower_ascii,
    random_text,
)

SHARED_LINES = [
    "All rights reserved.",
    "  ALL RIGHTS reserved.\r",
    "\vall rights reserved.\f",
    "\xa0all rights reserved.",
    "nine char",
    "ten chars.",
    "😀" * 9,
    "😀" * 10,
    "ÉCOLE NORMALE",
    "école normale",
    "",
]


def reference_line_dedup(rows):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    first_doc_by_line = {}
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("broadcast_words", [10**6, -1], ids=["broadcast", "joined"])
def test_matches_brute_force(spark, monkeypatch, at_scale, broadcast_words):
    monkeypatch.setattr("gridspark.llm.bloom.BROADCAST_WORDS", broadcast_words)
    rng = random.Random(1)
    rows = [
        (doc_id, "\n".join(rng.choices([*SHARED_LINES, random_text(doc_id, 6)], k=5)))
        for doc_id in range(40)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (50, "only here, but twice\n" * 2),
        (51, "ten chars.\n" * 30_000),
    ]
    result_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_line_dedup(rows),
    )
    assert_keeps_other_columns(result_df, "n_lines", "n_dropped")


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    ids_df = spark.range(60_000, numPartitions=5).union(
        spark.range(500, numPartitions=2)
    )
    hashes_df = ids_df.select("id", F.xxhash64("id").alias("hash"))
    candidate_ids = set(
        values(DuplicateBloomFilter.of(hashes_df).suspects(hashes_df), "id")
    )
    assert candidate_ids >= set(range(500))
    assert len(candidate_ids) - 500 < 0.01 * 60_000


def test_empty_table(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []
