"""Helpers for slash-separated paths and the deterministic IDs derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def last_segment(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def segment_count(path: Column) -> Column:
    return F.octet_length(path) - F.octet_length(F.replace(path, F.lit("/"))) + 1


def leading_segments(path: Column, count: Column) -> Column:
    return F.call_function("substring_index", path, F.lit("/"), count)


def parent_path(path: Column) -> Column:
    """Return the path without its last segment, or null for a single-segment path."""
    return F.when(path.contains("/"), leading_segments(path, segment_count(path) - 1))


def remove_empty_segments(path: Column) -> Column:
    return F.btrim(F.regexp_replace(path, "//+", "/"), F.lit("/"))


def strip_trailing_slashes(path: Column) -> Column:
    return F.rtrim(path, F.lit("/"))


def remove_prefix(text: Column, prefix: Column) -> Column:
    """Strip `prefix` from `text`, leaving it unchanged if the prefix is absent or null."""
    return F.when(
        text.startswith(prefix), F.substr(text, F.length(prefix) + 1)
    ).otherwise(text)


def extension(path: Column) -> Column:
    """Return the lowercase file extension, or null if the file name has no dot."""
    name = last_segment(path)
    return F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))


def uuid5(namespace: Column, name: Column) -> Column:
    """Compute an RFC 9562 version 5 UUID; null if `namespace` is not a valid UUID."""
    prefix = F.when(
        namespace.rlike(UUID_PATTERN), F.unhex(F.replace(namespace, F.lit("-")))
    )
    digest = F.sha1(F.concat(prefix, name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-5"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        variant,
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )
