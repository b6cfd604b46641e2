"""Test quality metrics against a Python reference and learned rules against ground truth."""

import random
import re
from collections import Counter

import numpy as np
from support import assert_rows, get_executed_plan

from gridspark.llm.decision_list import Condition, Rule, learn_rules
from gridspark.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    with_quality_counts,
)

from .corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_other_columns,
    make_documents_df,
    random_text,
    words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_metrics_match_python_reference(spark):
    rng = random.Random(4)
    fragments = ["a ", "b ", "A ", "😀\n", "a\n", " \n", "<#>\t", "a\r\n"]
    rows = [(n, "".join(rng.choices(fragments, k=n))) for n in range(80)]
    unique_words = [f"w{n}" for n in range(75)]
    rows += [
        (100, " ".join(unique_words + unique_words[:25])),
        (101, " ".join(unique_words[:74] + unique_words[:25])),
    ]
    rows += [(102, "a a a"), (103, "a a a a"), (104, "spam " * 50_000), *EDGE_CASE_ROWS]
    result_df = with_quality_counts(make_documents_df(spark, rows))
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text in rows]
    assert_rows(result_df.select("doc_id", *METRIC_COLUMNS), expected)
    assert_keeps_other_columns(
        result_df, *METRIC_COLUMNS, "n_text_lines", "n_upper", "n_digits", "n_stops"
    )


def test_recovers_ground_truth_rules_despite_label_noise():
    rng = np.random.default_rng(0)

    def generate_examples():
        features = dict(zip("abcd", rng.random((4, 6000))))
        a, b, c, _ = features.values()
        return features, (a > 0.9) | ((b <= 0.3) & (c > 0.6))

    train_features, train_labels = generate_examples()
    rules = learn_rules(train_features, train_labels ^ (rng.random(6000) < 0.03))
    test_features, test_labels = generate_examples()
    assert (
        np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
    ).mean() > 0.99
    assert len(rules) <= 4 and max(len(rule.conditions) for rule in rules) <= 4


def test_learned_rules_reject_unseen_low_quality_documents(spark):
    def make_text(doc_id):
        clean_text = random_text(doc_id, 60 + doc_id % 50)
        return [
            clean_text.upper(),
            clean_text.replace(" ", " | "),
            clean_text,
            clean_text,
        ][doc_id % 4]

    docs_df = make_documents_df(
        spark,
        [*((doc_id, make_text(doc_id)) for doc_id in range(160)), *EDGE_CASE_ROWS[:3]],
    )
    train_labels = [(doc_id, int(doc_id % 4 > 1)) for doc_id in range(100)]
    rules = learn_quality_rules(
        docs_df,
        labels(spark, [*train_labels, *train_labels[:9], (None, 0), (120, None)]),
    )
    result_df = apply_quality_rules(docs_df, rules)
    assert len(rules) == 2 and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(result_df)
    )
    assert_rows(
        result_df.where("kept").select("doc_id"),
        [(n,) for n in range(160) if n % 4 > 1],
    )


def test_reports_first_matching_rule(spark):
    over_60_rule, over_70_rule = (
        Rule((Condition("n_words", True, size),)) for size in (60, 70)
    )
    rows = [(size, random_text(size, size)) for size in (49, 60, 61, 71)]
    assert_rows(
        apply_quality_rules(
            make_documents_df(spark, rows), [over_70_rule, over_60_rule]
        ).select("doc_id", "rejected_by"),
        [(49, "base"), (60, None), (61, "n_words > 60"), (71, "n_words > 70")],
    )


def test_empty_tables(spark):
    assert (
        learn_quality_rules(
            make_documents_df(spark, EDGE_CASE_ROWS[:6]), labels(spark, [])
        )
        == []
    )
    assert apply_quality_rules(make_documents_df(spark, []), []).collect() == []
