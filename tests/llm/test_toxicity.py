"""Tests for subsequence kernel correctness and detection of obfuscated or embedded insults."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridspark.llm.string_kernel import (
    KernelMachine,
    Landmarks,
    MarginScorer,
    SubsequenceKernel,
    fit_linear_svm,
)
from gridspark.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    fit_sentences,
    score_toxicity,
    train_toxicity,
)

from .corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    make_documents_df,
    random_text,
)

# The toxic examples are synthetic test data.
INSULTS = ["idiot", "moron", "stupid", "worthless"]
OBFUSCATED_INSULTS = [
    "IDIOT!",
    "i.d.i.o.t",
    "m o r o n",
    "stu-pid",
    "stuupid",
    "stuxpid",
    "worth1less",
]


def text(doc_id, insult=""):
    sentences = [random_text(100 * doc_id + i, 8) for i in range(6)]
    return f"{'. '.join(sentences[:3])} {insult} {'. '.join(sentences[3:])}."


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, toxic int")


def make_training_data():
    doc_rows = [
        (n, text(n, INSULTS[n // 3 % 4] if n % 3 == 0 else "")) for n in range(240)
    ]
    label_rows = [(n, int(n % 3 == 0)) for n in range(240)]
    return [*doc_rows, *EDGE_CASE_ROWS[:7]], [
        *label_rows,
        (9001, 1),
        (9002, 0),
        (9004, None),
        (None, 1),
        (777, 1),
    ]


@pytest.fixture(scope="module")
def model(spark):
    doc_rows, label_rows = make_training_data()
    return train_toxicity(make_documents_df(spark, doc_rows), labels(spark, label_rows))


def test_detects_plain_and_obfuscated_insults_in_unseen_documents(spark, model):
    toxic = [
        (1000 + n, text(1000 + n, insult))
        for n, insult in enumerate(INSULTS + OBFUSCATED_INSULTS)
    ]
    toxic += [(1100, "idiot"), (1101, f"{random_text(1, 30_000)} moron")]
    clean = [(2000 + n, text(2000 + n)) for n in range(200)] + EDGE_CASE_ROWS
    scored_df = score_toxicity(make_documents_df(spark, toxic + clean), model)
    actual = scored_df.collect()
    assert len(actual) == len(toxic + clean) and all(
        0 <= row.score <= 1 for row in actual
    )
    assert {row.doc_id for row in actual if row.score >= 0.5} == {
        doc_id for doc_id, _ in toxic
    }

    rows_by_id = {row.doc_id: row for row in actual}
    assert (
        "idiot" in rows_by_id[1000].worst_sentence
        and len(rows_by_id[1101].worst_sentence) <= 200
    )
    assert (
        rows_by_id[9001].worst_sentence is None
        and rows_by_id[9001].score == rows_by_id[9003].score
    )
    assert_keeps_other_columns(scored_df, "score", "worst_sentence")


def test_detects_split_insults_but_not_their_fragments(spark, model):
    split_insults = ["worth less", "w orthless", "stu pid", "id iot", "mo ron"]
    clean_phrases = [
        "worth",
        "less",
        "pid",
        "less worth",
        "worth. Less",
        "worth to less",
    ]
    docs_df = make_documents_df(
        spark,
        [
            (n, text(n, phrase))
            for n, phrase in enumerate(clean_phrases + split_insults)
        ],
    )
    assert sorted(row.doc_id for row in drop_toxic(docs_df, model).collect()) == list(
        range(6)
    )


def test_bigram_seen_in_clean_sentences_is_not_treated_as_obfuscation():
    toxic = [(f"{random_text(n, 6)} worthless", "worthless") for n in range(20)]
    clean = {random_text(n, 7) for n in range(20, 80)} | {"coins are worth less now"}
    scorer = MarginScorer(fit_sentences(toxic, clean, ToxicityTrainingConfig()))
    assert list(scorer.of(pa.array(["so worth less", "so wor thless"])) >= 0) == [
        False,
        True,
    ]


def test_drop_toxic_preserves_clean_rows(spark, model):
    clean_df = drop_toxic(
        make_documents_df(spark, [(1, "you idiot"), *EDGE_CASE_ROWS[:7]]), model
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS[:7]
    ]
    assert_keeps_other_columns(clean_df)


def test_training_does_not_depend_on_row_order(spark, model):
    doc_rows, label_rows = make_training_data()
    assert (
        train_toxicity(
            make_documents_df(spark, doc_rows[::-1], 2), labels(spark, label_rows[::-1])
        )
        == model
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    kernel = SubsequenceKernel(length=3, max_gap=2, decay=0.5, degree=2)

    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (gap := indices[-1] - indices[0] - 2) <= 2:
                weights["".join(padded[i] for i in indices)] += 0.5**gap
        return weights

    def dot_product(left, right):
        return sum(
            weight * extract_features(right)[subsequence]
            for subsequence, weight in extract_features(left).items()
        )

    def compute_reference_kernel(sentence, landmark):
        squares = (
            dot_product(word, landmark) ** 2 / dot_product(word, word)
            for word in set(sentence.split())
        )
        return sum(squares) / dot_product(landmark, landmark)

    sentences = ["the cart", "", "çà😀 cat cat", "banana"]
    landmarks = ("cat", "çà😀", "an")
    expected = np.array(
        [
            [compute_reference_kernel(sentence, landmark) for landmark in landmarks]
            for sentence in sentences
        ]
    )
    actual = Landmarks(kernel, landmarks).sentence_kernel(pa.array(sentences))
    assert actual == pytest.approx(expected)
    model = KernelMachine(kernel, landmarks, (1.0, -2.0, 0.5), bias=3.0)
    assert MarginScorer(model).of(pa.array(sentences)) == pytest.approx(
        expected @ (1, -2, 0.5) + 3
    )


def test_configured_bigrams_are_extracted_only_within_a_sentence():
    landmarks = Landmarks(SubsequenceKernel(), ["cart"], gapped=["ca rt", "c art"])
    row_indices, terms = landmarks.terms(pa.array(["ca", "rt ca rt", "", "ca art"]))
    assert len(terms) == 7 and (row_indices[-1], terms[-1].as_py()) == (1, "ca rt")
    assert len(landmarks.terms(pa.array([""]))[1]) == 0


def test_svm_maximizes_margin():
    points = np.array([[3.0, 0], [3, 5], [9, 1], [1, 0], [1, 5], [-7, 2]])
    weights, bias = fit_linear_svm(points, np.array([1.0, 1, 1, -1, -1, -1]), cost=1000)
    assert [*weights, bias] == pytest.approx([1, 0, -2], abs=0.01)


def test_model_trained_without_toxic_examples_drops_no_rows(spark):
    docs_df = make_documents_df(spark, [(1, "you idiot"), (2, "fine")])
    assert (
        drop_toxic(docs_df, train_toxicity(docs_df, labels(spark, [(2, 0)]))).count()
        == 2
    )


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        score_toxicity(empty_df, train_toxicity(empty_df, labels(spark, []))).collect()
        == []
    )
