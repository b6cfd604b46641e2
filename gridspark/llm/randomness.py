"""Statistical tests for whether a token was drawn uniformly at random from its alphabet.

The tests follow Knuth, The Art of Computer Programming, section 3.3.2. Each returns a p-value under
the null hypothesis that the token is random, so words, names and counters get small p-values.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Alphabets commonly used to encode keys, smallest first.
ENCODINGS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}

# The more frequent half of the Latin alphabet in prose and identifiers.
_FREQUENT_LETTERS = frozenset("etaoinsrhldcu")


def infer_encoding(token: str) -> str | None:
    """Return the narrowest encoding that matches `token`, or None for a plain word or no match."""
    if token.isalpha() and (token[1:].islower() or token.isupper()):
        return None
    symbols = set(token)
    return next(
        (name for name, alphabet in ENCODINGS.items() if symbols.issubset(alphabet)),
        None,
    )


def randomness_p_value(token: str, alphabet: str) -> float:
    """Return the Bonferroni-corrected minimum p-value across all randomness tests."""
    p_values = [
        symbol_uniformity_p_value(token, alphabet),
        class_uniformity_p_value(token, alphabet),
        runs_p_value(token, alphabet),
        serial_correlation_p_value(token, alphabet),
    ]
    return min(1.0, len(p_values) * min(p_values))


def symbol_uniformity_p_value(token: str, alphabet: str) -> float:
    """Run a chi-squared test that all symbols are equally frequent."""
    expected = len(token) / len(alphabet)
    statistic = sum(
        observed**2 for observed in Counter(token).values()
    ) / expected - len(token)
    # Apply a half-step continuity correction, since the statistic is coarse for short tokens.
    return chi_squared_tail(statistic - 1 / expected, len(alphabet) - 1)


def class_uniformity_p_value(token: str, alphabet: str) -> float:
    """Run a chi-squared test on symbol classes, which has power even if each symbol is rare."""
    observed = Counter(map(_symbol_class, token))
    sizes = Counter(map(_symbol_class, alphabet))
    expected = {name: len(token) * size / len(alphabet) for name, size in sizes.items()}
    statistic = sum(
        (observed[name] - count) ** 2 / count for name, count in expected.items()
    )
    return chi_squared_tail(statistic, len(sizes) - 1)


def runs_p_value(token: str, alphabet: str) -> float:
    """Apply the Wald-Wolfowitz runs test, splitting the alphabet into lower and upper halves."""
    in_upper_half = [
        2 * rank >= len(alphabet) for rank in _symbol_ranks(token, alphabet)
    ]
    n_upper = sum(in_upper_half)
    mean = 2 * n_upper * (len(token) - n_upper) / len(token)
    variance = mean * (mean - 1) / (len(token) - 1)
    if variance <= 0:
        return 0.5 ** (len(token) - 1)
    transitions = sum(prev != curr for prev, curr in pairwise(in_upper_half))
    return _two_sided_normal_p_value(
        max(abs(transitions - mean) - 0.5, 0) / math.sqrt(variance)
    )


def serial_correlation_p_value(token: str, alphabet: str) -> float:
    """Test for circular lag-1 serial correlation between symbol ranks."""
    ranks = _symbol_ranks(token, alphabet)
    size = len(token)
    squared_sum = sum(ranks) ** 2
    denominator = size * math.sumprod(ranks, ranks) - squared_sum
    if denominator == 0:
        return 0.0
    correlation = (
        size * math.sumprod(ranks, [*ranks[1:], ranks[0]]) - squared_sum
    ) / denominator
    std_dev = math.sqrt(size * (size - 3) / (size + 1)) / (size - 1)
    return _two_sided_normal_p_value((correlation + 1 / (size - 1)) / std_dev)


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the chi-squared upper-tail probability of `statistic` for `dof` degrees of freedom."""
    if statistic <= 0 or dof == 0:
        return 1.0
    half = statistic / 2
    powers = (dof / 2 - step for step in range(1, dof // 2 + 1))
    tail = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return tail + dof % 2 * math.erfc(math.sqrt(half))


def _two_sided_normal_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))


def _symbol_ranks(token: str, alphabet: str) -> Sequence[int]:
    return list(map(alphabet.index, token))


def _symbol_class(symbol: str) -> str:
    if symbol.islower():
        return "frequent" if symbol in _FREQUENT_LETTERS else "rare"
    return "upper" if symbol.isupper() else "other"
