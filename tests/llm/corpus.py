"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Names that collide with columns the operators create, and names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "_spare0 _spare1 row key hash hashes owner first line lines numbers words ids start shard "
    "label given fingerprint n_words n_lines score leaks secrets kept a.b"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate `num_words` random words. Texts from different seeds share no passage."""
    rng = random.Random(seed)
    syllables = "ka to mi ra en ul so be di an or es th in".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f \n"),
    (9004, "one"),
    (9005, "Ünï\xa0cödé 😀 İstanbul ΟΔΟΣ \x00 two\u2003words\x1c\x85 <|endoftext|>"),
    (9006, random_text(9006, 60)),
    (9006, random_text(9006, 60)),
    (9007, random_text(9007, 40)),
    (9007, random_text(9008, 45)),
    (None, random_text(9007, 40)),
    (None, random_text(9009, 55)),
    (None, None),
    (-5, "x" * 20_000),
    (2**62, random_text(9010, 200_000)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a (`doc_id`, `text`) DataFrame, adding `CONFLICTING_COLUMN_NAMES` as string columns."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    table = pa.Table.from_pylist(
        records, pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    )
    df = spark.createDataFrame(table).repartition(num_partitions)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def assert_keeps_other_columns(result_df: DataFrame, *output_cols: str) -> None:
    """Assert that the columns from `make_documents_df` are preserved, apart from `output_cols`."""
    assert sorted(result_df.columns) == sorted(
        {"doc_id", "text", *CONFLICTING_COLUMN_NAMES, *output_cols}
    )
    passthrough_cols = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in output_cols
    ]
    assert (
        list(result_df.select(*(f"`{name}`" for name in passthrough_cols)).first())
        == passthrough_cols
    )
