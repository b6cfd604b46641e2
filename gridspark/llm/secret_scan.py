"""Credential detection using known patterns, plus randomness tests for unknown formats.

Every long token is tested for randomness in its inferred encoding. Tokens that fail are rejected
as ordinary text, and the rest are reported. Rejection thresholds are computed over the whole corpus
with the Benjamini-Hochberg procedure, which bounds the expected fraction of real keys among the
rejected tokens. Test power grows with length, so thresholds are stratified by encoding and length.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.llm.batches import text_udf
from gridspark.llm.documents import text_or_empty, with_struct_fields
from gridspark.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret, whose value must be at least `min_chars` long.

    The value is the last capture group, or the whole match if there are no groups.
    """

    kind: str
    pattern: str
    min_chars: int


# Known credential patterns: assigned values, access key ids and hexadecimal keys.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}", 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 16),
)
RANDOM_TOKEN_PATTERN = SecretPattern("random", r"[A-Za-z0-9+/_-]{16,}", 16)

# P-values are binned on a log scale with this many steps per power of ten, down to 1e-30.
_STEPS_PER_DECADE = 20
_MAX_STEP = 30 * _STEPS_PER_DECADE

_SPANS_SCHEMA = """array<struct<
    kind string, start bigint, end bigint, value_start bigint, encoding string, p_value double>>"""
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "value_start": pa.int64(),
            "encoding": pa.string(),
            "p_value": pa.float64(),
        }
    )
)


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.02) -> DataFrame:
    """Add a `secrets` column of spans with `kind`, `start` and exclusive `end`, in code points.

    Spans are ordered by start, then by kind in `SECRET_PATTERNS` order, with `random` last. Spans
    of different kinds may overlap. An assignment's span includes the name, and the secret itself
    begins at `value_start`. Random spans also have an `encoding` and a `p_value`.

    Null and empty texts have no spans. Only `text` is read, and rows are not deduplicated.
    """
    thresholds = compute_rejection_thresholds(docs, false_discovery_rate)
    threshold_map = F.from_json(F.lit(json.dumps(thresholds)), "map<string,int>")

    def is_secret(span: Column) -> Column:
        is_rejected = _p_value_step(span) >= F.try_element_at(
            threshold_map, _stratum(span)
        )
        return ~F.coalesce(is_rejected, F.lit(False))

    spans = F.filter(
        _find_spans(text_or_empty(), (*SECRET_PATTERNS, RANDOM_TOKEN_PATTERN)),
        is_secret,
    )
    return with_struct_fields(docs, F.struct(spans.alias("secrets")))


def redact_secrets(text: Column, secrets: Column, marker: str = "[SECRET]") -> Column:
    """Replace secret values in `text` with `marker`, merging overlapping or adjacent values."""

    def redact_span(acc: Column, span: Column) -> Column:
        prefix = F.substring(text, acc["done"] + 1, span["start"] - acc["done"])
        needs_marker = (span["start"] > acc["done"]) | (acc["done"] == 0)
        segment = F.when(needs_marker, F.concat(prefix, F.lit(marker))).otherwise("")
        offset = F.greatest(acc["done"], span["end"])
        return F.struct(
            F.concat(acc["text"], segment).alias("text"), offset.alias("done")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["done"] + 1))

    initial_value = F.struct(F.lit("").alias("text"), F.lit(0).alias("done"))
    value_spans = F.transform(
        secrets, lambda span: F.struct(span["value_start"], span["end"])
    )
    sorted_spans = F.sort_array(value_spans.cast("array<struct<start int, end int>>"))
    return F.aggregate(sorted_spans, initial_value, redact_span, append_remainder)


def compute_rejection_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the lowest p-value step to reject for each encoding and length bucket.

    The histogram collected to the driver has at most 9 encodings, 27 length buckets and 601 steps.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError("The false discovery rate must lie between 0 and 1")
    tokens = docs.select(
        F.explode(_find_spans(text_or_empty(), (RANDOM_TOKEN_PATTERN,))).alias("span")
    )
    counts = tokens.groupBy(
        _stratum(F.col("span")), _p_value_step(F.col("span"))
    ).count()
    histograms: dict[str, Counter[int]] = defaultdict(Counter)
    for stratum, step, count in counts.collect():
        histograms[stratum][step] = count
    return {
        stratum: benjamini_hochberg(histogram, false_discovery_rate)
        for stratum, histogram in histograms.items()
    }


def benjamini_hochberg(
    histogram: Mapping[int, int], false_discovery_rate: float
) -> int:
    """Return the step of the largest p-value to reject, given the number of tests at each step."""
    n_tests = sum(histogram.values())
    rank = 0
    threshold = _MAX_STEP + 1
    for step in sorted(histogram, reverse=True):
        rank += histogram[step]
        if 10 ** (-step / _STEPS_PER_DECADE) <= false_discovery_rate * rank / n_tests:
            threshold = step
    return threshold


def _stratum(span: Column) -> Column:
    """Build a stratum key from a token's encoding and power-of-two length bucket."""
    length_bucket = F.length(F.bin(span["end"] - span["start"]))
    return F.concat(span["encoding"], F.lit(":"), length_bucket)


def _p_value_step(span: Column) -> Column:
    """Round a token's p-value up to a log-scale step. Higher steps mean smaller p-values."""
    return F.least(
        F.floor(-_STEPS_PER_DECADE * F.log10(span["p_value"])), F.lit(_MAX_STEP)
    )


def _find_spans(text: Column, rules: tuple[SecretPattern, ...]) -> Column:
    def scan_batch(texts: pa.Array) -> pa.Array:
        matches: list[list[tuple]] = [[] for _ in range(len(texts))]
        for rule in rules:
            # Prefilter with Arrow's regex engine, which rules out most texts much faster than `re`.
            for row in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
                matches[row].extend(_iter_matches(texts[row].as_py(), rule))
        return pa.array(
            [sorted(spans, key=lambda s: s[1]) for spans in matches], _SPANS_ARROW_TYPE
        )

    return text_udf(scan_batch, _SPANS_SCHEMA)(text)


def _iter_matches(text: str, rule: SecretPattern) -> Iterator[tuple]:
    for match in re.finditer(rule.pattern, text, re.ASCII):
        value_start = match.start(match.re.groups)
        if match.end() - value_start < rule.min_chars:
            continue
        span = rule.kind, *match.span(), value_start
        if rule.kind != RANDOM_TOKEN_PATTERN.kind:
            yield *span, None, None
        elif encoding := infer_encoding(match[0]):
            yield *span, encoding, randomness_p_value(match[0], ENCODINGS[encoding])
