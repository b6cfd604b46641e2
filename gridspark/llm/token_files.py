"""Read and write token ids as ORC files in ascending order of `doc_id`.

`ids/` holds one file per `doc_id` range. ORC stores the tokens with integer run-length encoding, in
stripes that tasks read in parallel. Each stripe has a row index with min/max `doc_id` statistics
and a Bloom filter per row group, so lookups can skip most unrelated data.
`shards/` holds each file's token count, and is written last.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.documents import text_or_empty
from gridspark.llm.token_stream import (
    encode_shards,
    count_shard_tokens,
    with_global_start,
)
from gridspark.llm.tokenization import ID_TYPE


@dataclass(frozen=True)
class OrcLayout:
    """ORC stripe size, row index stride, Bloom filter false positive rate and compression codec."""

    stripe_bytes: int = 16 << 20
    index_rows: int = 1000
    false_positive_rate: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        return {
            "compression": self.compression,
            # This format version uses adaptive run-length encoding (RLE v2).
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            # Rows are large, so stripes would exceed their target size at the default interval.
            "orc.rows.between.memory.checks": "1",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_rows),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.false_positive_rate),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize every row, append `end_id`, and write to `path`, which must have no token files yet.

    A null or empty text encodes to just `end_id`. Rows with duplicate `doc_id`s are all kept, in
    deterministic order, and null ids sort last. Other columns are not stored. Empty input still
    produces readable files.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    # Sort before encoding: texts are smaller than their token ids, and the sort's range sampling
    # would otherwise run the encoder twice.
    sorted_texts = texts.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    encoded = encode_shards(sorted_texts, tokenizer_file, end_id)
    encoded.write.options(**layout.options()).orc(f"{path}/ids")
    count_shard_tokens(docs.sparkSession.read.orc(f"{path}/ids")).coalesce(1).write.orc(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (the global token offset), `n_tokens` and the `ids` array.

    Filters on `doc_id` are pushed down to the file statistics, row indexes and Bloom filters.
    """
    encoded = with_global_start(
        spark.read.orc(f"{path}/ids"), spark.read.orc(f"{path}/shards")
    )
    return encoded.select("doc_id", "start", "n_tokens", "ids")


def ids_checksum(ids: Column) -> Column:
    """Return the CRC-32 of an array of ids encoded as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype(ID_TYPE)
        spans = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in spans], pa.int64()
        )

    return compute_checksums(ids)
