"""Deduplicate lines across documents, such as menus, footers and licence notices.

Two Bloom filters identify candidate duplicate lines. Only the candidates are shuffled, to compare
their full text and find the first document that contains each one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import prevent_inlining
from gridspark.llm.bloom import DuplicateBloomFilter
from gridspark.llm.documents import (
    WHITESPACE,
    row_key,
    get_unused_column_name,
    text_or_empty,
)
from gridspark.operators.joins import join_lookup
from gridspark.storage import materialize_as_parquet


def remove_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove lines from `text` whose dedup key also occurs in a document with a smaller id.

    The key is the line with ASCII whitespace trimmed and A-Z lower-cased; keys shorter than
    `min_chars` are not deduplicated. The first document keeps all its lines with that key. Adds
    `n_lines` (before removal) and `n_dropped`. A null text becomes empty and counts as one line.

    Rows with the same id are treated as one document and are not deduplicated against each other.
    Rows with a null id are also treated as one document, which sorts last.
    """
    texts = docs.select(row_key().alias("row"), text_or_empty().alias("text"))
    dedup_key = F.translate(
        "line", string.ascii_uppercase, string.ascii_lowercase
    ).alias("key")
    candidates = materialize_as_parquet(
        _find_duplicate_candidates(texts, min_chars).select("row", "number", dedup_key),
        "suspects",
    )
    first_doc_ids = candidates.groupBy("key").agg(
        F.min("row.id.doc_id").alias("first_id")
    )
    lines_to_drop = (
        join_lookup(candidates, first_doc_ids, ["key"])
        .filter(~F.col("row.id.doc_id").eqNullSafe(F.col("first_id")))
        .groupBy("row")
        .agg(F.collect_set("number").alias("numbers"))
    )
    return _remove_lines(docs, materialize_as_parquet(lines_to_drop, "dropped-lines"))


def _find_duplicate_candidates(texts: DataFrame, min_chars: int) -> DataFrame:
    """Return `row`, `number` and the trimmed `line` for each candidate duplicate line."""
    lines = _extract_long_lines(texts, min_chars)
    bloom_filter = DuplicateBloomFilter.of(lines)
    if bloom_filter.fits_broadcast:
        return bloom_filter.suspects(lines)

    # The filter is too large to broadcast: shuffle the hashes, then join back for candidates' text.
    positions = bloom_filter.suspects(lines.select("row", "number", "hash"))
    positions_by_row = positions.groupBy("row").agg(
        F.collect_set("number").alias("numbers")
    )
    candidate_docs = texts.join(
        materialize_as_parquet(positions_by_row, "suspected-places").hint(
            "shuffle_hash"
        ),
        "row",
    )
    return candidate_docs.select(
        "row", "numbers", prevent_inlining(_split_lines()).alias("lines")
    ).select(
        "row",
        F.inline(
            F.transform(
                "numbers",
                lambda n: F.struct(
                    n.alias("number"),
                    _strip_whitespace(F.col("lines")[n]).alias("line"),
                ),
            )
        ),
    )


def _extract_long_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    lines = texts.select("row", F.posexplode(_split_lines()).alias("number", "line"))
    # Lower-casing all letters is faster than A-Z alone, and can only add false positives.
    return (
        lines.withColumn("line", _strip_whitespace(F.col("line")))
        .filter(
            F.substring("line", min_chars, 1) != "" if min_chars > 0 else F.lit(True)
        )
        .withColumn("hash", F.xxhash64(F.lower("line")))
    )


def _remove_lines(docs: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    removal_col = get_unused_column_name(docs)
    removals = lines_to_drop.select(F.struct("row", "numbers").alias(removal_col)).hint(
        "shuffle_hash"
    )
    joined = docs.join(removals, row_key() == F.col(removal_col)["row"], "left")
    lines_col = get_unused_column_name(joined)
    lines = F.col(lines_col)
    dropped_indices = F.coalesce(F.col(removal_col)["numbers"], F.array())
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
    )
    output_cols = {
        "text": F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        ),
        "n_lines": F.size(lines).cast("bigint"),
        "n_dropped": F.size(dropped_indices).cast("bigint"),
    }
    return (
        joined.withColumn(lines_col, prevent_inlining(_split_lines()))
        .withColumns(output_cols)
        .drop(removal_col, lines_col)
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _strip_whitespace(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))
