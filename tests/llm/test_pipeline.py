"""Test that each pipeline stage passes its output downstream and handles edge-case rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridspark.storage import materialize_as_parquet

from .corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    make_documents_df,
    random_text,
)
from .test_tokens import BYTES, plain_ids
from .test_toxicity import labels, text

ITEM = random_text(1, 30)
FOOTER = "Made-up footer of many pages"
ARTICLE = random_text(2, 4000)
# The toxic examples are synthetic test data.
LABELLED_ROWS = [(n, text(n, "idiot" if n % 3 == 0 else "")) for n in range(100, 400)]
SAMPLE_ROWS = [
    (1, f"{text(1, 'idiot')}\n{FOOTER}"),
    (2, f"{text(2)}\n{FOOTER}"),
    (3, f"{text(3)}\n{FOOTER}"),
    (4, ARTICLE),
    (5, f"{ARTICLE} more"),
    (6, f"{text(6)} {ITEM}"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs_df = make_documents_df(spark, LABELLED_ROWS + SAMPLE_ROWS).select(
        "doc_id", "text"
    )
    tables = {
        "documents": docs_df.withColumn("n_chars", F.length("text").cast("bigint")),
        "labels": labels(spark, [(n, int(n % 3 == 0)) for n, _ in LABELLED_ROWS]),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_packs_documents_that_pass_all_filters(spark, folder):
    tokens_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, folder).orderBy("doc_id", "start").collect()
    ):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected_docs = [
        SAMPLE_ROWS[1],
        (3, text(3)),
        SAMPLE_ROWS[3],
        *(row for row in LABELLED_ROWS if row[0] % 3),
    ]
    assert tokens_by_doc == {
        doc_id: [*plain_ids(BYTES, doc_text), 0] for doc_id, doc_text in expected_docs
    }


def test_line_dedup_updates_n_chars(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    deduped_df = corpus_pipeline.dedup_lines(spark, docs_df, folder)
    assert deduped_df.dtypes == docs_df.dtypes
    assert deduped_df.filter("doc_id = 3").collect() == [(3, text(3), len(text(3)))]


@pytest.mark.parametrize(
    "rows, counts",
    [(EDGE_CASE_ROWS, [14, 14, 9, 9]), ([], [0] * 4)],
    ids=["odd", "empty"],
)
def test_stages_handle_edge_cases(spark, folder, rows, counts):
    docs_df = make_documents_df(spark, rows)
    for (name, stage), expected_count in zip(corpus_pipeline.STAGES, counts):
        docs_df = materialize_as_parquet(stage(spark, docs_df, folder), name)
        assert docs_df.count() == expected_count, name
        if expected_count:
            assert_keeps_other_columns(docs_df)
    assert (
        corpus_pipeline.pack(spark, docs_df, folder).filter("start = 0").count()
        == counts[-1]
    )
