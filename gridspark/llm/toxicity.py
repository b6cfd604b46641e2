"""Score toxicity with a sentence-level string-kernel support vector machine.

A document takes its maximum sentence score, so one insult is not diluted by a long text. Labels are
usually document-level. All sentences of a clean document are treated as clean; in a toxic one, the
sentences with the strongest toxic keywords are treated as toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence, Set
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions.columns import prevent_inlining
from gridspark.llm.batches import sizes_to_offsets, share
from gridspark.llm.documents import (
    sample_labelled_documents,
    get_unused_column_name,
    text_or_empty,
    split_words,
)
from gridspark.llm.string_kernel import (
    KernelMachine,
    Landmarks,
    MarginScorer,
    SubsequenceKernel,
)
from gridspark.operators.joins import join_lookup
from gridspark.storage import materialize_as_parquet

# The slope of the logistic function that maps margins to scores; a margin of 1 gives 0.95.
SCORE_SLOPE = 3.0

# Maximum number of training sentences taken from a toxic document.
_SENTENCES_PER_DOCUMENT = 3

# Minimum odds for a word to be a toxic keyword, and the maximum number of keywords to broadcast.
_MIN_TOXIC_ODDS = 5
_MAX_TOXIC_KEYWORDS = 20_000
_STEM_LENGTH = 4


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training parameters for the toxicity model.

    Training samples up to `max_documents` labelled documents, half per label, and collects a few
    sentences of up to 200 characters from each. Between the `rounds` fits, each clean document's
    top-scoring sentence is added as a hard negative. `cost` trades off errors against the margin.
    """

    max_documents: int = 6_000
    landmarks: int = 384
    rounds: int = 2
    cost: float = 40.0
    kernel: SubsequenceKernel = SubsequenceKernel()


def extract_normalized_sentences(text: Column) -> Column:
    """Split text into lowercase sentences, chunking long ones to at most 200 characters.

    Punctuation is removed and spaced-out letters are joined, which normalizes `i.d.i.o.t` and
    `i d i o t`. Inserted letters, digits and single spaces are handled by the kernel.
    """
    lines = F.regexp_replace(F.lower(text), r"[.!?]\s", "\n")
    normalized = F.regexp_replace(
        lines, r"[^\p{L}\p{N}\s]+| (?<=(?<!\S)\p{L} )(?=\p{L}(?!\p{L}))", ""
    )
    return F.regexp_extract_all(normalized, F.lit(r"\S[^\n]{0,159}\S{0,40}"), 0)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> KernelMachine:
    """Train a model on `labels(doc_id, toxic)`. Documents may also be single sentences.

    Null labels and labels without a document are ignored. If no word is clearly more common in
    toxic documents than in clean ones, the model flags nothing. Training is deterministic.
    """
    sample_df = sample_labelled_documents(
        docs, labels, "toxic", config.max_documents // 2
    )
    sentences_df = sample_df.select(
        F.xxhash64("text").alias("doc"),
        "label",
        extract_normalized_sentences(F.col("text")).alias("sentences"),
    )
    examples_df = materialize_as_parquet(sentences_df, "labelled-sentences").filter(
        F.size("sentences") > 0
    )
    clean_df = examples_df.filter(~F.col("label"))
    max_sentences = config.max_documents // 2 * _SENTENCES_PER_DOCUMENT

    def collect_sample(df: DataFrame) -> list:
        return (
            df.distinct()
            .orderBy(F.xxhash64("sentence"), *df.columns)
            .take(max_sentences)
        )

    toxic_examples = collect_sample(_select_toxic_sentences(examples_df))
    sampled_sentence = F.get(
        "sentences", F.pmod("doc", F.size("sentences")).cast("int")
    )
    negatives = {
        row.sentence
        for row in collect_sample(clean_df.select(sampled_sentence.alias("sentence")))
    }
    if not toxic_examples or not negatives:
        return KernelMachine(config.kernel, (), (), -1.0)

    model = fit_sentences(toxic_examples, negatives, config)
    for _ in range(config.rounds - 1):
        hard_negative = _find_most_toxic_sentence(
            docs.sparkSession, F.col("sentences"), model
        )["sentence"]
        negatives |= {
            row.sentence
            for row in collect_sample(clean_df.select(hard_negative.alias("sentence")))
        }
        model = fit_sentences(toxic_examples, negatives, config)
    return model


def fit_sentences(
    toxic_examples: Sequence[tuple[str, str]],
    clean_sentences: Set[str],
    config: ToxicityTrainingConfig,
) -> KernelMachine:
    """Fit a model to clean sentences and toxic `(sentence, keyword)` pairs.

    The landmarks are the keywords and similar non-toxic words. To avoid overfitting to the rest of
    a toxic sentence, the keyword and its obfuscations are added as positives, and the sentence
    without its keywords as a negative (Zaidan, Eisner and Piatko 2007). Bigrams that occur in a
    clean sentence, such as `worth less`, do not count as obfuscations.
    """
    toxic_counts = Counter(word for _, word in toxic_examples)
    keywords = _most_common(toxic_counts, config.landmarks // 2)
    clean_counts = Counter(
        word for s in clean_sentences for word in s.split() if word not in toxic_counts
    )
    hard_negatives = _find_hard_negatives(keywords, clean_counts, config)

    sentences = {s for s, _ in toxic_examples}
    sentence_by_word = {word: s for s, word in sorted(toxic_examples)}
    clean_bigrams = {
        " ".join(pair) for s in clean_sentences for pair in pairwise(s.split())
    }
    obfuscations = {
        variant: word
        for word, variant in _generate_obfuscations(
            keywords, hard_negatives, config.kernel
        )
        if variant not in clean_bigrams
    }
    obfuscated_texts = (
        text.replace(word, variant)
        for variant, word in obfuscations.items()
        for text in (word, sentence_by_word[word])
    )
    positives = sorted(sentences.union(keywords, obfuscated_texts))
    contrast_examples = {
        " ".join(word for word in s.split() if word not in toxic_counts)
        for s in sentences
    }
    examples = [
        *positives,
        *sorted(contrast_examples.union(clean_sentences, hard_negatives)),
    ]
    is_toxic = np.arange(len(examples)) < len(positives)
    landmarks = [*keywords, *hard_negatives]
    spaced_variants = [variant for variant in obfuscations if " " in variant]
    return KernelMachine.fit(
        config.kernel, landmarks, examples, is_toxic, config.cost, spaced_variants
    )


def score_toxicity(docs: DataFrame, model: KernelMachine) -> DataFrame:
    """Add the columns `score` (0 to 1, with 0.5 at the decision boundary) and `worst_sentence`.

    Each row is scored independently on its full text. A text without letters or digits, including
    a null or empty one, has no sentence and is scored from the model's bias.
    """
    temp_col = get_unused_column_name(docs)
    most_toxic = _find_most_toxic_sentence(
        docs.sparkSession, extract_normalized_sentences(text_or_empty()), model
    )
    results = {
        "score": _margin_to_score(F.col(temp_col)["margin"]),
        "worst_sentence": F.col(temp_col)["sentence"],
    }
    return (
        docs.withColumn(temp_col, prevent_inlining(most_toxic))
        .withColumns(results)
        .drop(temp_col)
    )


def drop_toxic(
    docs: DataFrame, model: KernelMachine, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    most_toxic = _find_most_toxic_sentence(
        docs.sparkSession, extract_normalized_sentences(text_or_empty()), model
    )
    return docs.filter(_margin_to_score(most_toxic["margin"]) < threshold)


def _margin_to_score(margin: Column) -> Column:
    return 1 / (1 + F.exp(-SCORE_SLOPE * margin))


def _find_most_toxic_sentence(
    spark: SparkSession, sentences: Column, model: KernelMachine
) -> Column:
    """Return a struct of the highest `margin` among the sentences and its first `sentence`."""
    broadcast_scorer = share(spark, MarginScorer(model))
    bias = model.bias

    @F.arrow_udf("margin double, sentence string")
    def find_max_margin(sentence_lists: pa.Array) -> pa.Array:
        flat_sentences = sentence_lists.flatten()
        margins = broadcast_scorer.value.of(flat_sentences)
        max_indices = [
            start + margins[start:end].argmax() if end > start else None
            for start, end in pairwise(
                sizes_to_offsets(sentence_lists.value_lengths().to_numpy())
            )
        ]
        index_array = pa.array(max_indices, pa.int64())
        fields = [
            pa.array(margins).take(index_array).fill_null(bias),
            flat_sentences.take(index_array),
        ]
        return pa.StructArray.from_arrays(fields, ["margin", "sentence"])

    return find_max_margin(sentences)


def _select_toxic_sentences(examples_df: DataFrame) -> DataFrame:
    """Select the sentences that best explain each toxic label, along with their toxic keywords.

    A word's odds compare its counts in toxic and clean documents, smoothed for rare words by the
    odds of words with the same prefix. A word is counted once per distinct preceding word, so that
    duplicates of a text do not turn its rare words into keywords.
    """
    sentences_df = examples_df.select(
        "doc", "label", F.explode("sentences").alias("sentence")
    )
    bigrams = F.inline(F.arrays_zip(F.array_prepend("words", ""), "words"))
    occurrences_df = (
        sentences_df.withColumn("words", split_words(F.col("sentence")))
        .select(*sentences_df.columns, bigrams.alias("before", "word"))
        .dropna(subset="word")
    )
    contexts_df = occurrences_df.select("word", "label", F.hash("before")).distinct()
    counts_df = contexts_df.groupBy(
        "word", F.left("word", F.lit(_STEM_LENGTH)).alias("stem")
    ).agg(
        F.count_if("label").alias("toxic"), F.count_if(~F.col("label")).alias("clean")
    )
    stem_odds_df = counts_df.groupBy("stem").agg(
        (F.sum("toxic") / (F.sum("clean") + 1)).alias("stem_odds")
    )
    keywords_df = (
        join_lookup(counts_df, stem_odds_df, ["stem"])
        .withColumn(
            "odds", (F.col("toxic") + F.col("stem_odds")) / (F.col("clean") + 1)
        )
        .filter((F.col("toxic") > 0) & (F.col("odds") >= _MIN_TOXIC_ODDS))
        .orderBy(F.desc("odds"), "word")
        .limit(_MAX_TOXIC_KEYWORDS)
    )

    odds_window = Window.partitionBy("doc").orderBy(
        F.desc("odds"), F.xxhash64("word", "sentence")
    )
    is_top_ranked = (F.dense_rank().over(odds_window) <= _SENTENCES_PER_DOCUMENT) & (
        2 * F.col("odds") >= F.first("odds").over(odds_window)
    )
    return (
        occurrences_df.filter("label")
        .join(F.broadcast(keywords_df), "word")
        .select("sentence", "word", is_top_ranked.alias("chosen"))
        .filter("chosen")
        .drop("chosen")
    )


def _find_hard_negatives(
    keywords: Sequence[str], clean_counts: Counter[str], config: ToxicityTrainingConfig
) -> list[str]:
    """Return the clean words most similar to the toxic keywords, favouring frequent ones."""
    words = list(clean_counts)
    similarity_model = KernelMachine(
        config.kernel, tuple(keywords), (1.0,) * len(keywords), 0.0
    )
    similarities = MarginScorer(similarity_model).of(pa.array(words, pa.string()))
    weights = {
        word: similarity * clean_counts[word] ** 0.25
        for word, similarity in zip(words, similarities)
    }
    return _most_common(Counter(weights), config.landmarks - len(keywords))


def _generate_obfuscations(
    keywords: Sequence[str], hard_negatives: Sequence[str], kernel: SubsequenceKernel
) -> Iterator[tuple[str, str]]:
    """Yield `(keyword, variant)` with `*` or a space inserted, unless a clean word is too similar."""
    landmarks = Landmarks(kernel, keywords)
    max_clean_similarity = landmarks.word_kernel(
        pa.array(hard_negatives, pa.string())
    ).max(0, initial=0)
    for index, word in enumerate(keywords):
        variants = [
            word[:pos] + char + word[pos:]
            for pos in range(1, len(word))
            for char in "* "
        ]
        similarities = landmarks.word_kernel(pa.array(variants, pa.string()))[:, index]
        for variant in compress(
            variants, similarities > 2 * max_clean_similarity[index]
        ):
            yield word, variant


def _most_common(weights: Counter[str], count: int) -> list[str]:
    return sorted(weights, key=lambda word: (-weights[word], word))[:count]
