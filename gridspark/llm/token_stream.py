"""Encode a corpus as one token stream, with offsets from prefix sums instead of a global window."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.batches import (
    MEMO_CHUNK_BYTES,
    build_binary_array,
    sizes_to_offsets,
    iter_chunk_slices,
    build_list_array,
)
from gridspark.llm.tokenization import ID_TYPE, broadcast_encoder


def encode_shards(
    texts: DataFrame, tokenizer_file: str, end_id: int, as_bytes: bool = False
) -> DataFrame:
    """Tokenize `texts(doc_id, text)`, producing one `shard` of the stream per partition.

    Each row has its token `ids` (ending in `end_id`), their count `n_tokens`, and `shard_offset`,
    its token offset within the shard. Materialize the result before reusing it, because offsets
    are only valid for the run that computed them.
    """
    encoder = broadcast_encoder(texts.sparkSession, tokenizer_file)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        shard_offset = 0
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], MEMO_CHUNK_BYTES):
                docs = batch[rows]
                bounds, ids = encoder.value.encode(docs["text"], end_id)
                yield pa.record_batch(
                    {
                        "doc_id": docs["doc_id"],
                        "shard": np.full(len(docs), shard, np.int32),
                        "shard_offset": shard_offset + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": (
                            build_binary_array(bounds * ID_TYPE.itemsize, ids)
                            if as_bytes
                            else build_list_array(bounds, ids.astype(np.int32))
                        ),
                    }
                )
                shard_offset += len(ids)

    id_type = "binary" if as_bytes else "array<int>"
    schema = (
        f"doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids {id_type}"
    )
    return texts.mapInArrow(encode_partition, schema)


def count_shard_tokens(encoded: DataFrame) -> DataFrame:
    """Return the token count `shard_tokens` per `shard`, without reading the `ids` column."""
    return encoded.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))


def with_global_start(encoded: DataFrame, shard_totals: DataFrame) -> DataFrame:
    """Add `start`, each document's token offset in the whole stream.

    Collects one token count per shard to the driver.
    """
    sizes = dict(shard_totals.select("shard", "shard_tokens").collect())
    starts = sizes_to_offsets(
        [sizes.get(shard, 0) for shard in range(max(sizes, default=0))]
    )
    shard_start = F.from_json(F.lit(str(starts.tolist())), "array<bigint>")[
        F.col("shard")
    ]
    return encoded.withColumn("start", shard_start + F.col("shard_offset"))
