"""A support vector machine on a subsequence string kernel, using the Nyström approximation.

The kernel (Lodhi et al. 2002) counts the subsequences that two words share, down-weighting each by
the number of characters it skips. This makes it robust to inserted characters. The kernel of two
sentences is the sum over all pairs of their distinct terms (Haussler 1999). Terms are words, plus
configured bigrams such as `id iot`, whose space is skipped like any other character.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridspark.llm.batches import (
    MEMO_CHUNK_BYTES,
    MemoCache,
    InvertedIndex,
    WordBatch,
    sizes_to_offsets,
    get_binary_buffers,
    iter_chunk_slices,
    find_run_offsets,
)

# Bit width of the subsequence hash codes.
_CODE_BITS = 20

_MAX_CACHE_BYTES = 16 << 20
_TRAINING_CHUNK_BYTES = 1 << 16


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares subsequences of `length` characters that skip at most `max_gap` characters in total.

    Every skipped character multiplies an occurrence's weight by `decay`, and both word boundaries
    count as characters. The value is normalised to 1 for identical words and raised to `degree`, so
    that weak similarities from many benign words do not accumulate.
    """

    length: int = 3
    max_gap: int = 3
    decay: float = 0.85
    degree: int = 5

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as arrays of word indices, subsequence codes and weights."""
        bounds, characters = _code_points(words)
        char_to_word = np.repeat(np.arange(len(words)), np.diff(bounds))
        remaining_chars = bounds[char_to_word + 1] - np.arange(len(char_to_word))
        position_hashes = []
        state = characters.astype(np.uint64)
        for _ in range(self.length):
            state = (state ^ state >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
            position_hashes.append((state >> np.uint64(64 - _CODE_BITS)).view(np.int64))

        n_gap_sizes, occurrences = self.max_gap + 1, []
        for offsets in combinations(
            range(1, self.length + self.max_gap), self.length - 1
        ):
            starts = np.flatnonzero(remaining_chars > offsets[-1])
            keys = char_to_word[starts] << _CODE_BITS
            for hashes, offset in zip(position_hashes, (0, *offsets)):
                keys ^= hashes[starts + offset]
            occurrences.append(keys * n_gap_sizes + (offsets[-1] + 1 - self.length))

        keys, gap_sizes = np.divmod(np.sort(np.concatenate(occurrences)), n_gap_sizes)
        run_starts = find_run_offsets(keys)[:-1]
        weights = np.add.reduceat(
            (self.decay ** np.arange(n_gap_sizes))[gap_sizes], run_starts
        )
        word_ids, codes = np.divmod(keys[run_starts], 1 << _CODE_BITS)
        return (
            word_ids,
            codes,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class Landmarks:
    """Landmark words indexed by subsequence, plus the `gapped` bigrams treated as single terms."""

    def __init__(
        self,
        kernel: SubsequenceKernel,
        words: Sequence[str],
        gapped: Sequence[str] = (),
    ):
        self._kernel, self._count = kernel, len(words)
        self._word, codes, self._weights = kernel.features(pa.array(words, pa.string()))
        self._postings = InvertedIndex(codes, 1 << _CODE_BITS)
        self._gapped = pa.array(gapped, pa.string())
        bigram_words = WordBatch(self._gapped).values.dictionary_encode()
        self._halves = bigram_words.dictionary
        self._pairs = pa.array(_encode_bigrams(bigram_words.indices)[::2])

    def terms(self, sentences: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each term's sentence index, and the terms: all words, then the gapped bigrams."""
        words = WordBatch(sentences)
        rows = words.rows()
        values = words.values.cast(pa.string())
        bigram_ids = pc.index_in(
            _encode_bigrams(pc.index_in(values, self._halves)), self._pairs
        )
        positions = np.flatnonzero(
            np.asarray(bigram_ids.is_valid()) & (rows[:-1] == rows[1:])
        )
        gapped = self._gapped.take(bigram_ids.take(positions))
        return np.concatenate([rows, rows[positions]]), pa.concat_arrays(
            [values, gapped]
        )

    def word_kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix between words (rows) and landmarks (columns)."""
        word_ids, codes, weights = self._kernel.features(words)
        query_hits, stored_hits = self._postings.matches(codes)
        cells = word_ids[query_hits] * self._count + self._word[stored_hits]
        cosines = np.bincount(
            cells,
            weights[query_hits] * self._weights[stored_hits],
            len(words) * self._count,
        )
        cosines = cosines.astype(np.float32).reshape(len(words), self._count)
        return reduce(np.multiply, [cosines] * self._kernel.degree)

    def sentence_kernel(self, sentences: pa.Array) -> np.ndarray:
        """Return the kernel matrix between sentences (rows) and landmarks (columns)."""
        matrix = np.empty((len(sentences), self._count), np.float32)
        for rows in iter_chunk_slices(sentences, _TRAINING_CHUNK_BYTES):
            sentence_ids, terms = self.terms(sentences[rows])
            encoded = terms.dictionary_encode()
            term_kernel = self.word_kernel(encoded.dictionary)
            sentence_ids, term_ids = _distinct_sentence_terms(sentence_ids, encoded)
            bounds = sizes_to_offsets(
                np.bincount(sentence_ids, minlength=len(matrix[rows]))
            )
            for row, (start, end) in zip(matrix[rows], pairwise(bounds)):
                term_kernel[term_ids[start:end]].sum(axis=0, out=row)
        return matrix


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM for classifying sentences.

    The margin is `bias` plus the dot product of `coefficients` and the kernel values at
    `landmarks`. `gapped` lists the space-joined bigrams that are also treated as single terms.
    """

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...]
    coefficients: tuple[float, ...]
    bias: float
    gapped: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        sentences: Sequence[str],
        is_positive: np.ndarray,
        cost: float,
        gapped: Sequence[str] = (),
    ) -> KernelMachine:
        """Train in the landmarks' span (Williams and Seeger 2001), with error penalty `cost`."""
        index = Landmarks(kernel, landmarks, gapped)
        eigvals, eigvecs = np.linalg.eigh(
            index.word_kernel(pa.array(landmarks)).astype(np.float64)
        )
        above_tolerance = eigvals > 1e-4
        whitening = eigvecs[:, above_tolerance] / np.sqrt(eigvals[above_tolerance])
        features = index.sentence_kernel(pa.array(sentences)) @ whitening.astype(
            np.float32
        )
        weights, bias = fit_linear_svm(features, np.where(is_positive, 1.0, -1.0), cost)
        coefficients = tuple((whitening @ weights).tolist())
        return cls(kernel, tuple(landmarks), coefficients, bias, tuple(gapped))


class MarginScorer:
    """Computes `KernelMachine` margins, caching each term's contribution."""

    def __init__(self, model: KernelMachine):
        self._landmarks = Landmarks(model.kernel, model.landmarks, model.gapped)
        self._coefficients = np.array(model.coefficients, np.float32)
        self._bias = model.bias
        self._known = MemoCache(pa.float32(), _MAX_CACHE_BYTES)

    def of(self, sentences: pa.Array) -> np.ndarray:
        margins = np.full(len(sentences), self._bias)
        for rows in iter_chunk_slices(sentences, MEMO_CHUNK_BYTES):
            sentence_ids, terms = self._landmarks.terms(sentences[rows])
            term_scores = self._known.apply(self._contributions, terms)
            sentence_ids, term_ids = _distinct_sentence_terms(sentence_ids, term_scores)
            contributions = term_scores.dictionary.to_numpy()[term_ids]
            margins[rows] += np.bincount(
                sentence_ids, contributions, len(margins[rows])
            )
        return margins

    def _contributions(self, words: pa.Array) -> pa.Array:
        # Unlike a matrix product, a row-wise sum rounds the same way regardless of batch contents.
        return pa.array(
            (self._landmarks.word_kernel(words) * self._coefficients).sum(axis=1)
        )


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise `|w|^2 + cost * sum(squared hinge losses)`.

    Uses Newton's method in the primal (Keerthi and DeCoste 2005), which converges in a few
    iterations. `labels` must be +1 or -1.
    """
    rows = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    penalty = np.append(np.ones(features.shape[1]), 1e-3)

    def hinge_losses(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (rows @ weights.astype(rows.dtype)), 0)

    def loss(weights: np.ndarray) -> float:
        return penalty @ weights**2 + cost * np.sum(hinge_losses(weights) ** 2)

    weights = np.zeros(len(penalty))
    for _ in range(50):
        is_support = hinge_losses(weights) > 0
        support = rows[is_support]
        hessian = np.diag(penalty) + cost * (support.T @ support)
        target = np.linalg.solve(
            hessian, cost * (labels[is_support].astype(rows.dtype) @ support)
        )
        prev_loss = loss(weights)
        trials = (
            weights + 0.5**halvings * (target - weights) for halvings in range(12)
        )
        new_weights = next(
            (trial for trial in trials if loss(trial) < prev_loss * (1 - 1e-4)), None
        )
        if new_weights is None:
            break
        weights = new_weights
    return weights[:-1], float(weights[-1])


def _encode_bigrams(word_ids: pa.Array) -> np.ndarray:
    """Pack each pair of adjacent word ids into an int64, which is negative if either is null."""
    values = word_ids.fill_null(-1).to_numpy().astype(np.int64)
    return values[:-1] << 32 | values[1:]


def _distinct_sentence_terms(
    sentence_ids: np.ndarray, terms: pa.DictionaryArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence id, term id) pairs as two arrays, ordered by sentence."""
    pairs = np.sort(sentence_ids << 32 | terms.indices.to_numpy())
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and code points of the strings, each padded with a space on both sides."""
    space = pa.scalar(" ", strings.type)
    separator = pa.scalar("", strings.type)
    padded = pc.binary_join_element_wise(space, strings, space, separator)
    characters = get_binary_buffers(padded)[1].tobytes().decode().encode("utf-32-le")
    return sizes_to_offsets(pc.utf8_length(padded).to_numpy()), np.frombuffer(
        characters, "<u4"
    )
