"""Pack documents into fixed-length training sequences by concatenating and chunking them.

The first pass tokenizes each partition and stores its token ids with partition-local offsets.
Prefix sums over the partition totals make those offsets global, and the second pass splits each
document at sequence boundaries. No shuffle is needed, and only the last sequence can be incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.batches import (
    build_binary_array,
    sizes_to_offsets,
    get_binary_buffers,
    build_list_array,
    concat_ranges,
    text_udf,
)
from gridspark.llm.documents import text_or_empty
from gridspark.llm.token_stream import (
    encode_shards,
    count_shard_tokens,
    with_global_start,
)
from gridspark.llm.tokenization import ID_TYPE
from gridspark.storage import new_scratch_path

_PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Return one row per document chunk, with its position and its `ids` as 32-bit little-endian.

    Each document encodes to `doc_tokens` ids ending in `end_id`, so a null or empty text yields
    only that id. A chunk contains `length` ids beginning at `start`, and is placed at `offset` in
    `sequence_id`. Documents are packed in input order. Every row is packed, regardless of its id
    and including duplicates; other input columns are dropped.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    encoded = encode_shards(texts, tokenizer_file, end_id, as_bytes=True)
    scratch_dir = new_scratch_path(spark, "tokens")
    encoded.write.parquet(scratch_dir, compression="zstd")
    materialized = spark.read.schema(encoded.schema).parquet(scratch_dir)

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_cut_windows(batch, sequence_length) for batch in batches)

    with_offsets = with_global_start(materialized, count_shard_tokens(materialized))
    return with_offsets.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        split_into_chunks, _PIECES
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id`, with its `ids` array and ordered chunk `boundaries`.

    A short sequence is padded with `pad_id`, unless its length is a power of two.
    """
    boundary = F.struct("offset", "doc_id", "start", "length").alias("boundary")
    sequences = chunks.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct(boundary, "ids"))).alias("pieces"),
        F.sum("length").cast("int").alias("used"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    pad_length = F.when(F.bit_count("used") == 1, 0).otherwise(
        sequence_length - F.col("used")
    )
    padded = F.concat(
        text_udf(_id_lists, "array<int>")(ids),
        F.array_repeat(F.lit(pad_id), pad_length),
    )
    boundaries = F.col("pieces.boundary").alias("boundaries")
    return sequences.select("sequence_id", padded.alias("ids"), boundaries)


def _cut_windows(docs: pa.RecordBatch, sequence_length: int) -> pa.RecordBatch:
    doc_starts = docs["start"].to_numpy()
    doc_lengths = docs["n_tokens"].to_numpy()
    chunk_counts = (
        (doc_starts + doc_lengths - 1) // sequence_length
        - doc_starts // sequence_length
        + 1
    )
    doc_indices = np.repeat(np.arange(len(docs)), chunk_counts)
    sequence_ids = concat_ranges(doc_starts // sequence_length, chunk_counts)
    chunk_starts = np.maximum(doc_starts[doc_indices], sequence_ids * sequence_length)
    chunk_lengths = (
        np.minimum(
            (doc_starts + doc_lengths)[doc_indices],
            (sequence_ids + 1) * sequence_length,
        )
        - chunk_starts
    )
    _, id_bytes = get_binary_buffers(docs["ids"])
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": chunk_starts - doc_starts[doc_indices],
            "length": chunk_lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": chunk_starts % sequence_length,
            "ids": build_binary_array(
                sizes_to_offsets(chunk_lengths) * ID_TYPE.itemsize, id_bytes
            ),
        }
    )


def _id_lists(packed_ids: pa.Array) -> pa.Array:
    offsets, data = get_binary_buffers(packed_ids)
    return build_list_array(
        offsets // ID_TYPE.itemsize, data.view(ID_TYPE).astype(np.int32)
    )
