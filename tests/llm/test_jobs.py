"""Test the built-in jobs on full tables against SQL, Python references and held-out labels."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from support import assert_matches_sql, assert_rows, read_table_rows

from gridspark.llm import jobs
from gridspark.plans.registry import load_expected_sql

from .test_near_duplicates import (
    find_close_pairs,
    reference_simhash,
    reference_connected_components,
)
from .test_tokens import BYTES, WORDS, plain_ids


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(data_dir, "documents")
        )
    )


@pytest.fixture(scope="module")
def held_out(data_dir):
    labels = {row["doc_id"]: row for row in read_table_rows(data_dir, "labels")}
    return {
        doc_id: row
        for doc_id, row in labels.items()
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize("job", [jobs.line_dedup, jobs.substring_dedup])
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), load_expected_sql(job), data_dir)


def test_benchmark_leaks(spark, data_dir, texts):
    items = [row["text"] for row in read_table_rows(data_dir, "benchmark")]
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_rows(
        jobs.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"), expected
    )


def test_simhash_groups(spark, data_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    components = reference_connected_components(
        fingerprints.values(), find_close_pairs(fingerprints.values(), 2)
    )
    canonical_ids = {}
    expected = [
        (
            doc_id,
            f"{fingerprint % 2**64:016x}",
            canonical_ids.setdefault(components[fingerprint], doc_id),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows(jobs.simhash_groups(spark, data_dir), expected)


def test_toxicity_scores(spark, data_dir, texts, held_out):
    rows = {row.doc_id: row for row in jobs.toxicity_scores(spark, data_dir).collect()}
    assert rows.keys() == texts.keys() and all(
        rows[doc_id].held_out for doc_id in held_out
    )
    confusion = Counter(
        (label["toxic"], rows[doc_id].predicted) for doc_id, label in held_out.items()
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.85
    )


def test_packed_pieces(spark, data_dir, texts):
    tokens_by_doc = {
        doc_id: [*plain_ids(BYTES, text), 0] for doc_id, text in texts.items()
    }
    packed_counts, total_tokens = Counter(), 0
    for piece in (
        jobs.packed_pieces(spark, data_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(total_tokens, 1024)
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == checksum(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        total_tokens += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_token_length_histogram(spark, data_dir, texts):
    histogram_df = jobs.token_length_histogram(spark, data_dir).select(
        "n_tokens", "n_docs"
    )
    assert_rows(
        histogram_df,
        Counter(len(plain_ids(BYTES, text)) for text in texts.values()).items(),
    )


def test_orc_token_files(spark, data_dir, texts):
    ids = [[*plain_ids(WORDS, text), 1] for text in texts.values()]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert_rows(jobs.orc_token_files(spark, data_dir), expected)


def test_quality_verdicts(spark, data_dir, held_out):
    verdicts_df = jobs.quality_verdicts(spark, data_dir)
    base_counts_sql = (
        Path(jobs.__file__).with_name("quality_base_counts.sql").read_text()
    )
    assert_matches_sql(
        verdicts_df.drop("kept", "rejected_by"), base_counts_sql, data_dir
    )
    eval_rows = [
        row
        for row in verdicts_df.collect()
        if row.doc_id in held_out and not row.base_failed
    ]
    assert (
        np.mean([row.kept == held_out[row.doc_id]["quality"] for row in eval_rows])
        >= 0.97
    )
