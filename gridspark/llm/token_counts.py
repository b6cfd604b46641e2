"""Exact token statistics from a histogram of the documents' encoded lengths.

The corpus is encoded once and only counts per length are shuffled. Totals, quantiles and truncated
token counts for any context limit are then derived from suffix sums over that small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.batches import MEMO_CHUNK_BYTES, text_udf
from gridspark.llm.documents import text_or_empty
from gridspark.llm.tokenization import broadcast_encoder
from gridspark.operators.windows import group_total, running_sum, with_running_columns
from gridspark.storage import checkpoint_with_count


def compute_length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return one row per encoded length `n_tokens`, with its `n_docs` and these aggregates:

    - `docs_at_least`, `tokens_at_least`: counts over documents of at least that length.
    - `total_docs`, `total_tokens`: counts over the whole corpus.
    - `share_at_most`: the fraction of documents that fit into a context of that length.
    - `truncated_tokens`: the tokens remaining if every document is truncated to that length.

    No special tokens are added, so null and empty texts have length 0. Only `text` is read, and
    rows are not deduplicated. Empty input produces an empty histogram.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def count_tokens(texts: pa.Array) -> pa.Array:
        bounds, _ = encoder.value.encode(texts)
        return pa.array(np.diff(bounds))

    length = text_udf(count_tokens, "bigint", MEMO_CHUNK_BYTES)(text_or_empty())
    counts, n_lengths = checkpoint_with_count(
        docs.select(length.alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
    )
    n_tokens = F.col("n_tokens")
    n_docs = F.col("n_docs")
    sums = {
        "docs_at_least": running_sum(n_docs),
        "tokens_at_least": running_sum(n_docs * n_tokens),
        "total_docs": group_total(n_docs),
        "total_tokens": group_total(n_docs * n_tokens),
    }
    docs_at_least, tokens_at_least, total_docs, total_tokens = map(F.col, sums)
    return with_running_columns(
        counts, [], [n_tokens.desc()], sums, n_lengths
    ).withColumns(
        {
            "share_at_most": (total_docs - docs_at_least + n_docs) / total_docs,
            "truncated_tokens": total_tokens
            - tokens_at_least
            + n_tokens * docs_at_least,
        }
    )


def compute_truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `tokens_lost` and the remaining `truncated_tokens` per `context_limit`."""
    limit = F.col("context_limit")

    def total_above_limit(suffix_sum_col: str) -> Column:
        return F.max(
            F.when(F.col("n_tokens") > limit, F.col(suffix_sum_col)).otherwise(0)
        )

    tokens_lost = total_above_limit("tokens_at_least") - limit * total_above_limit(
        "docs_at_least"
    )
    exploded_limits = F.explode(F.lit(list(limits)).cast("array<bigint>"))
    return (
        histogram.withColumn("context_limit", exploded_limits)
        .groupBy(limit)
        .agg(
            total_above_limit("docs_at_least").alias("docs_cut"),
            tokens_lost.alias("tokens_lost"),
            (F.max("total_tokens") - tokens_lost).alias("truncated_tokens"),
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """For each `share`, return the smallest `n_tokens` that covers that fraction of documents."""
    exploded_probabilities = F.explode(
        F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
    )
    docs_at_most = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
    return (
        histogram.withColumn("share", exploded_probabilities)
        .filter(docs_at_most >= F.col("share") * F.col("total_docs"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
