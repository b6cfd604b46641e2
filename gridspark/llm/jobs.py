"""Report jobs that run each corpus operator on a directory of Parquet tables.

The directory contains `documents` and, for some jobs, `labels` or `benchmark`. Reports use
checksums instead of texts and token ids, so that two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.decontamination import mark_leaks
from gridspark.llm.documents import split_words
from gridspark.llm.line_dedup import remove_repeated_lines
from gridspark.llm.near_duplicates import group_near_duplicates
from gridspark.llm.packing import pack_documents
from gridspark.llm.quality import apply_quality_rules, learn_quality_rules
from gridspark.llm.secret_scan import (
    RANDOM_TOKEN_PATTERN,
    SECRET_PATTERNS,
    find_secrets,
)
from gridspark.llm.string_kernel import KernelMachine
from gridspark.llm.substring_dedup import remove_repeated_passages
from gridspark.llm.token_counts import compute_length_histogram
from gridspark.llm.token_files import ids_checksum, read_token_files, write_token_files
from gridspark.llm.tokenization import get_vocabulary_path
from gridspark.llm.toxicity import score_toxicity, train_toxicity
from gridspark.plans.inputs import load
from gridspark.storage import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark matches and their highest similarity."""
    marked = mark_leaks(
        _load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        _format_spans(F.col("leaks"), "item_id", "first_word", "end_word").alias(
            "passages"
        ),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets detected in each document."""
    secrets = F.col("secrets")

    def count_secrets(kind: str) -> Column:
        spans = F.filter(secrets, lambda span: span["kind"] == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    known_format_spans = F.filter(
        secrets, lambda span: span["kind"] != RANDOM_TOKEN_PATTERN.kind
    )
    return find_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in SECRET_PATTERNS),
        F.sha2(_format_spans(known_format_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(secrets, "kind", "start", "end").alias("spans"),
        count_secrets(RANDOM_TOKEN_PATTERN.kind),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, and report line counts and output text checksums."""
    deduplicated = remove_repeated_lines(_load_documents(spark, data_dir), min_chars=10)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        _load_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scored = score_toxicity(
        _load_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and report each chunk's position."""
    vocabulary_path = get_vocabulary_path(BYTE_VOCABULARY)
    chunks = pack_documents(
        _load_documents(spark, data_dir),
        vocabulary_path,
        sequence_length=1024,
        end_id=0,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words, and report word counts and output checksums."""
    deduplicated = remove_repeated_passages(
        _load_documents(spark, data_dir), window_words=35
    )
    checksum = F.sha2(F.concat_ws(" ", split_words(F.col("text"))), 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", checksum)


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by encoded length, with totals, quantiles and truncated totals."""
    return compute_length_histogram(
        _load_documents(spark, data_dir), get_vocabulary_path(BYTE_VOCABULARY)
    )


def orc_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to ORC, then read them back and summarize each document."""
    output_dir = new_scratch_path(spark, "token-files")
    vocabulary_path = get_vocabulary_path(WORD_VOCABULARY)
    write_token_files(
        _load_documents(spark, data_dir), output_dir, vocabulary_path, end_id=1
    )
    checksum = ids_checksum(F.col("ids")).alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and rules learned from the training labels."""
    docs = _load_documents(spark, data_dir)
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, training_labels(spark, data_dir))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set, used only for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "labels").filter(~held_out())


def toxicity_model(spark: SparkSession, data_dir: str) -> KernelMachine:
    return train_toxicity(
        _load_documents(spark, data_dir), training_labels(spark, data_dir)
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "documents", spread=True)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(formatted, ",")
