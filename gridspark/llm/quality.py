"""Filter documents by quality using fixed base rules and a decision list learned from labels.

All statistics and rules are row-level built-in Spark expressions, with no Python UDFs or shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.functions.columns import let
from gridspark.llm.decision_list import Rule, first_matching_rule, learn_rules
from gridspark.llm.documents import (
    WHITESPACE,
    sample_labelled_documents,
    text_or_empty,
    with_struct_fields,
    split_words,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3


def with_quality_counts(docs: DataFrame) -> DataFrame:
    """Add `base_failed` and the counts used by quality rules; all counts are zero for null text.

    The counts are `n_words`, `word_chars`, `n_symbols` (`#*$%&|<>`), `n_upper`, `n_digits`,
    `n_stops` (`.!?`), `n_text_lines` (non-blank lines), `n_dup_lines` (non-blank lines that
    duplicate an earlier one) and `n_repeat_words` (words in repeated trigrams). A document fails
    the base rules if it has fewer than 50 words, or over half of them are in repeated trigrams.
    """
    text = text_or_empty()

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_characters(text, r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_text_lines": F.size(lines),
            "n_upper": _count_characters(text, r"\p{Lu}"),
            "n_digits": _count_characters(text, r"[0-9]"),
            "n_stops": _count_characters(text, r"[.!?]"),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]"))
    counts_struct = let(
        split_words(text),
        lambda words: let(lines, lambda bound_lines: build_counts(words, bound_lines)),
    )
    with_counts = with_struct_fields(docs, counts_struct)
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return with_counts.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def quality_statistics() -> dict[str, Column]:
    """Return the features available to rules, derived from the `with_quality_counts` columns."""

    def safe_divide(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "repeat_word_share": safe_divide("n_repeat_words", "n_words"),
        "dup_line_share": safe_divide("n_dup_lines", "n_text_lines"),
        "upper_share": safe_divide("n_upper", "word_chars"),
        "digit_share": safe_divide("n_digits", "word_chars"),
        "stops_per_word": safe_divide("n_stops", "n_words"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "words_per_line": safe_divide("n_words", "n_text_lines"),
        "n_words": F.col("n_words").cast("double"),
    }


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_documents: int = 10_000
) -> list[Rule]:
    """Learn rejection rules from `labels(doc_id, quality)`, where 0 means low quality.

    Collects statistics for at most `max_documents` documents, up to half that number per class.
    Documents that fail the base rules are uninformative and are excluded. Returns no rules if
    there are no low-quality examples.
    """
    statistics = quality_statistics()
    sample = sample_labelled_documents(docs, labels, "quality", max_documents // 2)
    examples = (
        with_quality_counts(sample)
        .filter(~F.col("base_failed"))
        .select(F.xxhash64("text").alias("order"), "label", *statistics.values())
        .orderBy("order", "label")
        .take(max_documents)
    )
    training_data = np.array([row[1:] for row in examples], float).reshape(
        -1, len(statistics) + 1
    )
    return learn_rules(
        dict(zip(statistics, training_data[:, 1:].T)), wanted=training_data[:, 0] == 0
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `with_quality_counts` columns, plus `rejected_by` and `kept`.

    `rejected_by` is `base`, the first matching rule as a string, or null if the document is kept.
    Results depend only on each row's text; null and empty texts fail the base rules.
    """
    reason = F.when(F.col("base_failed"), "base").otherwise(
        first_matching_rule(rules, quality_statistics())
    )
    evaluated = with_quality_counts(docs).withColumn("rejected_by", reason)
    return evaluated.withColumn("kept", F.col("rejected_by").isNull())


def _count_characters(text: Column, character_class: str) -> Column:
    return F.regexp_count(text, F.lit(character_class))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, found by sorting within the row.

    Sorting integers is far cheaper than sorting strings, so each n-gram's hash and start offset
    are first packed into one bigint. Only n-grams with a duplicate hash are then compared by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(REPEAT_WINDOW)]

    def pack_ngram(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("bigint"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    # The last two n-grams are truncated; their lengths are unique, so they never match another.
    candidates = _find_duplicates_by_key(
        F.transform(words, pack_ngram), lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _find_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    covered_positions = F.transform(
        duplicates["start"], lambda n: F.sequence(n, n + (REPEAT_WINDOW - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all elements with a duplicate key. Sorting `values` must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, index: (key(value) == key(F.get(sorted_values, index - 1)))
            | (key(value) == key(F.get(sorted_values, index + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
