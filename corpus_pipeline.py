"""Pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` Parquet tables. All stages except the last preserve their
input columns. See `gridspark.llm` and each stage's operator for edge-case handling. Empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.llm.decontamination import drop_contaminated
from gridspark.llm.jobs import BYTE_VOCABULARY, toxicity_model
from gridspark.llm.line_dedup import remove_repeated_lines
from gridspark.llm.near_duplicates import drop_near_duplicates
from gridspark.llm.packing import pack_documents
from gridspark.llm.tokenization import get_vocabulary_path
from gridspark.llm.toxicity import drop_toxic
from gridspark.plans.inputs import load
from gridspark.storage import materialize_as_parquet


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on `labels`. Rows with null text are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in an earlier document and recompute `n_chars`.

    Documents are kept even if all their lines are removed. Null text becomes an empty string.
    """
    wrapped_df = docs.select("doc_id", "text", F.struct("*").alias("given"))
    updated_row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", F.length("text").cast("bigint"))
    return (
        remove_repeated_lines(wrapped_df, min_chars=10)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id per SimHash cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from `benchmark`. Rows with null text are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of 1,024-token sequences. Null text yields only the end token."""
    chunks_df = pack_documents(
        docs, get_vocabulary_path(BYTE_VOCABULARY), sequence_length=1024, end_id=0
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing intermediate results to Parquet in shared storage."""
    docs = load(spark, sf_dir, "documents", spread=True)
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
