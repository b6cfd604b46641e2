"""Tests that token counts, packed sequences and token files match full-text tokenization."""

import math
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from support import assert_rows, get_executed_plan
from tokenizers import Tokenizer, pre_tokenizers

from gridspark.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from gridspark.llm.packing import assemble_sequences, pack_documents
from gridspark.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncated_totals,
)
from gridspark.llm.token_files import (
    OrcLayout,
    ids_checksum,
    read_token_files,
    write_token_files,
)
from gridspark.llm.tokenization import Encoder, get_vocabulary_path

from .corpus import EDGE_CASE_ROWS, make_documents_df, id_order, random_text

BYTES = get_vocabulary_path(BYTE_VOCABULARY)
WORDS = get_vocabulary_path(WORD_VOCABULARY)
ROWS = [
    *((doc_id, random_text(doc_id, doc_id % 7 * 90)) for doc_id in range(30)),
    *EDGE_CASE_ROWS,
]
CHARACTERS = " \n\t.,'aZ1é<|#=\u0338Σ\xa0\u2003\u3000\x85\x1c\u0301"
FRAGMENTS = [*CHARACTERS, "  ", "'s", "the", "<|endoftext|>"]

tokenizer = cache(Tokenizer.from_file)
encoder = cache(Encoder)


@cache
def plain_ids(vocabulary, text):
    return tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def encode_texts(text_encoder, texts):
    offsets, ids = text_encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("vocabulary", [BYTES, WORDS], ids=["bytes", "words"])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(vocabulary, texts):
    assert encode_texts(encoder(vocabulary), texts) == [
        plain_ids(vocabulary, text) for text in texts
    ]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("gridspark.llm.tokenization.REMEMBERED_BYTES", 2000)
    small_cache_encoder = Encoder(BYTES)
    for text in ["x" * 5000, *(random_text(seed, 300) for seed in range(4))]:
        assert encode_texts(small_cache_encoder, [text]) == [plain_ids(BYTES, text)]


def test_prefix_space_tokenizer_encodes_text_without_chunking(tmp_path):
    prefix_tokenizer = Tokenizer.from_file(BYTES)
    prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    prefix_tokenizer.save(path := str(tmp_path / "marking.json"))
    assert encode_texts(Encoder(path), ["One, two."]) == [plain_ids(path, "One, two.")]


def test_packed_segments_cover_documents_and_sequences_contiguously(spark):
    packed_df = pack_documents(
        make_documents_df(spark, ROWS), BYTES, sequence_length=128, end_id=0
    )
    assert "Exchange" not in get_executed_plan(packed_df)
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )

    rebuilt_docs, token_stream = [], []
    for segment in segments:
        ids = np.frombuffer(segment.ids, "<u4").tolist()
        assert (segment.sequence_id, segment.offset) == divmod(len(token_stream), 128)
        assert 0 < segment.length == len(ids) <= 128 - segment.offset
        if segment.start == 0:
            rebuilt_docs.append((segment.doc_id, segment.doc_tokens, []))
        assert (segment.doc_id, segment.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(ids)
        token_stream.extend(ids)
    expected_docs = [(doc_id, [*plain_ids(BYTES, text), 0]) for doc_id, text in ROWS]
    assert_rows(
        rebuilt_docs, [(doc_id, len(ids), ids) for doc_id, ids in expected_docs]
    )

    sequences = (
        assemble_sequences(packed_df, 128, pad_id=7).orderBy("sequence_id").collect()
    )
    padding = (
        []
        if (len(token_stream) % 128).bit_count() <= 1
        else [7] * (-len(token_stream) % 128)
    )
    assert [token for row in sequences for token in row.ids] == token_stream + padding
    boundaries = [tuple(boundary) for row in sequences for boundary in row.boundaries]
    assert boundaries == [(s.offset, s.doc_id, s.start, s.length) for s in segments]


@pytest.mark.parametrize("count, lengths", [(8, [8]), (11, [8, 8]), (12, [8, 4])])
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, count, lengths):
    packed_df = pack_documents(
        make_documents_df(spark, [(1, None)] * count, 1), BYTES, sequence_length=8
    )
    assert [
        len(row.ids) for row in sorted(assemble_sequences(packed_df, 8).collect())
    ] == lengths


def test_histogram_statistics_match_raw_lengths(spark, at_scale):
    lengths = sorted(len(plain_ids(BYTES, text)) for _, text in ROWS)
    histogram_df = compute_length_histogram(make_documents_df(spark, ROWS), BYTES)

    def sum_truncated_lengths(limit):
        return sum(min(length, limit) for length in lengths)

    def build_expected_row(n_tokens, doc_count):
        tail_lengths = [length for length in lengths if length >= n_tokens]
        cumulative_fraction = sum(length <= n_tokens for length in lengths) / len(
            lengths
        )
        totals = len(lengths), sum(lengths)
        return (
            n_tokens,
            doc_count,
            len(tail_lengths),
            sum(tail_lengths),
            *totals,
            cumulative_fraction,
            sum_truncated_lengths(n_tokens),
        )

    assert_rows(
        histogram_df, [build_expected_row(*entry) for entry in Counter(lengths).items()]
    )
    limits = [0, 1, 100, lengths[20], 10**7]
    truncated_docs = [sum(length > limit for length in lengths) for limit in limits]
    dropped_tokens = [sum(lengths) - sum_truncated_lengths(limit) for limit in limits]
    assert_rows(
        compute_truncated_totals(histogram_df, limits),
        zip(limits, truncated_docs, dropped_tokens, map(sum_truncated_lengths, limits)),
    )
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert_rows(
        compute_length_quantiles(histogram_df, probabilities),
        [(p, lengths[max(math.ceil(p * len(lengths)), 1) - 1]) for p in probabilities],
    )


def test_token_files_round_trip_in_id_order(spark, tmp_path, at_scale):
    write_token_files(make_documents_df(spark, ROWS), str(tmp_path), WORDS, end_id=1)
    tokens_df = read_token_files(spark, str(tmp_path))
    actual = tokens_df.withColumn("crc", ids_checksum(F.col("ids"))).collect()
    actual.sort(key=lambda row: row.start)

    expected = [(doc_id, [*plain_ids(WORDS, text), 1]) for doc_id, text in ROWS]
    assert_rows([(row.doc_id, row.ids) for row in actual], expected)
    sorted_doc_ids = sorted((doc_id for doc_id, _ in ROWS), key=id_order)
    assert [row.doc_id for row in actual] == sorted_doc_ids
    assert [row.start + row.n_tokens for row in actual] == [
        *accumulate(len(r.ids) for r in actual)
    ]
    assert all(row.crc == zlib.crc32(np.array(row.ids, "<u4")) for row in actual)

    files = sorted(tmp_path.glob("ids/*.orc"))
    orc_table = pa.concat_tables(pyarrow.orc.read_table(path) for path in files)
    assert len(files) > 1 and orc_table["doc_id"].to_pylist() == sorted_doc_ids
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents_df(spark, ROWS[:1]), str(tmp_path), WORDS, end_id=1
        )


def test_stripes_are_read_in_parallel_and_lookups_are_pruned(
    spark, tmp_path, configure
):
    rows = [(2 * i, random_text(i, 30)) for i in range(6000)]
    layout = OrcLayout(stripe_bytes=1 << 16, index_rows=1000)
    write_token_files(
        make_documents_df(spark, rows, 1), str(tmp_path), WORDS, 1, layout
    )
    (path,) = tmp_path.glob("ids/*.orc")
    orc_file = pyarrow.orc.ORCFile(path)
    assert (orc_file.file_version, orc_file.row_index_stride) == (
        "0.12",
        1000,
    ) and orc_file.nstripes > 2

    def count_scanned_rows(doc_id):
        lookup_df = read_token_files(spark, str(tmp_path)).filter(
            F.col("doc_id") == doc_id
        )
        assert len(lookup_df.collect()) == 1 - doc_id % 2
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    # This ID is within a row group's min/max range, so only a Bloom filter can prune the group.
    assert count_scanned_rows(5001) == 0
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    partition_ids_df = (
        read_token_files(spark, str(tmp_path)).select(F.spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() > 2


def test_empty_table(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    assert assemble_sequences(pack_documents(empty_df, BYTES)).collect() == []
    assert compute_length_histogram(empty_df, BYTES).collect() == []
    write_token_files(empty_df, str(tmp_path), WORDS, end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
