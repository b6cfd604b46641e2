"""Credential redaction for logs and error messages."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# (pattern, replacement) pairs, applied in order: URL credentials, key=value pairs, JSON fields
# and PEM blocks. Matching is ASCII case-insensitive and may span lines.
# URLs are matched from the last letter of the scheme, and JSON keys with a lookahead,
# to avoid quadratic matching time on long runs of letters.
SECRET_RULES = (
    (r"([a-z][0-9+.-]*+://)[^:@/]++:[^@]++@", "$1***:***@"),
    (
        r"((?:^|[^a-z0-9_])(?:password|secret|token|api[_-]?key|private_key)\s*[=:]\s*)[^\s,;]+",
        "$1***",
    ),
    (
        r'("(?=[^"]*?(?:password|secret|token|private_key|apikey))[^"]*+"\s*:\s*")[^"]*+"',
        '$1***"',
    ),
    (
        r"-----BEGIN [^-]+-----[\s\S]+?-----END [^-]+-----",
        "-----REDACTED PRIVATE KEY-----",
    ),
)


def redact(text: Column) -> Column:
    """Redact secrets from a string column. Nulls become empty strings."""
    text = F.coalesce(text, F.lit(""))
    for pattern, replacement in SECRET_RULES:
        text = F.regexp_replace(text, f"(?i){pattern}", replacement)
    return text


def redact_message(message: str) -> str:
    """Redact secrets from a single message."""
    for pattern, replacement in SECRET_RULES:
        message = re.sub(f"(?ai){pattern}", replacement.replace("$1", r"\1"), message)
    return message
