"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import prevent_inlining

# ASCII whitespace characters that delimit words: U+0020 and U+0009 to U+000D.
WHITESPACE = " \t\n\v\f\r"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, f"[{WHITESPACE}]+"), "")


def doc_id_sort_key() -> Column:
    """Return a non-null sort key that orders by `doc_id`, nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    return F.struct(doc_id.isNull().alias("missing"), doc_id.alias("doc_id"))


def row_key() -> Column:
    """Return a join key ordered by `doc_id_sort_key`, with a text hash to disambiguate duplicate ids."""
    return F.struct(
        doc_id_sort_key().alias("id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def get_unused_column_name(df: DataFrame, *reserved: str) -> str:
    """Return a column name that does not collide with the columns of `df` or with `reserved`."""
    used_names = {name.lower() for name in (*df.columns, *reserved)}
    return next(
        name for suffix in count() if (name := f"_spare{suffix}") not in used_names
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it only once regardless of downstream use."""
    temp_col = get_unused_column_name(df)
    with_struct = df.withColumn(temp_col, prevent_inlining(struct_expr))
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_per_label: int
) -> DataFrame:
    """Sample up to `max_per_label` document ids per class, returning `text` and a boolean `label`.

    `labels` has `doc_id` and the 0/1 column `label_col`; rows with a null in either are ignored.
    Sampling is deterministic, and texts are deduplicated within each class.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_col).cast("boolean").alias("label"))
        .dropna()
        .distinct()
    )
    positive, negative = (
        valid_labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_label)
        for value in (True, False)
    )
    sampled_labels = F.broadcast(positive.union(negative))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(sampled_labels, "doc_id").select("text", "label").distinct()
