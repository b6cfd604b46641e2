"""Translate DuckDB time formats, format strings and JSON paths to Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import count
from string import Formatter

from gridspark.errors import CellError
from gridspark.sql.fragments import string_literal
from gridspark.sql.vocabulary import (
    CAST_TO_STRING,
    COMPUTED_DIRECTIVES,
    JSON_VALID,
    TIME_DIRECTIVES,
)

_JSON_PATH_SEGMENT_PATTERN = r"""\.(?:"([^"'?]*)"|([^.\["'*?]+))|\[(\d+)]"""


def to_spark_time_pattern(time_format: str) -> str:
    """Convert a strftime format to a Spark datetime pattern, returned as a SQL string literal."""

    def convert_token(match: re.Match) -> str:
        if not match[0].startswith("%"):
            return "''" if match[0] == "'" else f"'{match[0]}'"
        if match[0] not in TIME_DIRECTIVES:
            raise CellError(f"The time format {match[0]} is not supported")
        return TIME_DIRECTIVES[match[0]]

    return string_literal(
        re.sub(r"%-?.|[A-Za-z\[\]{}#]+|'", convert_token, time_format)
    )


def to_spark_parsing_pattern(time_format: str) -> str:
    """Like `to_spark_time_pattern`, but for parsing: delimited numbers may omit the leading zero."""
    return to_spark_time_pattern(
        re.sub(r"(?<!%\w)%([dmHIMS])(?!%)", r"%-\1", time_format)
    )


def translate_strftime(timestamp: str, time_format: str) -> str:
    """Translate `strftime`. Week numbers are computed because Spark patterns do not support them."""
    parts = [
        (
            COMPUTED_DIRECTIVES[part].format(timestamp)
            if part in COMPUTED_DIRECTIVES
            else f"date_format({timestamp}, {to_spark_time_pattern(part)})"
        )
        for part in re.split(f"(?<!%)({'|'.join(COMPUTED_DIRECTIVES)})", time_format)
        if part
    ]
    return f"concat({', '.join(parts)})"


def translate_format(template: str, values: Sequence[str]) -> str:
    """Translate `format`, supporting `{}`, `{0}`, `{:,}`, `{:.2f}`, `{:,.2f}` and `{:05d}`."""
    parts, auto_index = [], count()
    for literal_text, field, format_spec, _ in Formatter().parse(template):
        parts.append(string_literal(literal_text))
        if field is None:
            continue
        index = int(field) if field.isdigit() else next(auto_index)
        if index >= len(values) or field and not field.isdigit():
            raise CellError(
                f"The template '{template}' names a value that is not given"
            )
        parts.append(_apply_format_spec(values[index], format_spec))
    return f"concat({', '.join(parts)})"


def parse_json_path(path: str) -> list[str | int]:
    """Split a JSON path such as `$.a[0]` into keys and indices. Text without `$` is a single key."""
    relative_path = path[1:] if path.startswith("$") else f'."{path}"'
    if path.startswith("/") or not re.fullmatch(
        f"(?:{_JSON_PATH_SEGMENT_PATTERN})*", relative_path
    ):
        raise CellError(f"The JSON path '{path}' is not supported")
    segments = re.findall(_JSON_PATH_SEGMENT_PATTERN, relative_path)
    return [
        int(index) if index else quoted or unquoted
        for quoted, unquoted, index in segments
    ]


def translate_json_extract_string(document: str, segments: Sequence[str | int]) -> str:
    """Translate `->>`, which returns strings unquoted and other values as JSON."""
    return f"get_json_object({document}, {_to_spark_json_path('$', segments)})"


def translate_json_extract(document: str, segments: Sequence[str | int]) -> str:
    """Translate `json_extract`, which returns JSON: strings stay quoted and JSON null is `null`."""
    if not segments:
        return (
            f"if({JSON_VALID.format(document)}, btrim({document}, ' \\t\\r\\n'), NULL)"
        )
    parent = (
        translate_json_extract_string(document, segments[:-1])
        if segments[1:]
        else document
    )
    leaf = segments[-1]
    if isinstance(leaf, int):
        exists = f"json_array_length({parent}) > {leaf}"
    else:
        exists = f"array_contains(json_object_keys({parent}), {string_literal(leaf)})"
    # Use a wildcard path because Spark preserves the quotes on strings it matches.
    extracted = f"get_json_object(concat('[', {document}, ']'), {_to_spark_json_path('$[*]', segments)})"
    return f"coalesce({extracted}, if({exists}, 'null', NULL))"


def _to_spark_json_path(root: str, segments: Sequence[str | int]) -> str:
    return string_literal(root + "".join(f"[{segment!r}]" for segment in segments))


def _apply_format_spec(value: str, format_spec: str) -> str:
    if not format_spec:
        return CAST_TO_STRING.format(value)
    if re.fullmatch(r"0?\d*d|,d?", format_spec):
        return f"if(isnull({value}), NULL, format_string('%{format_spec.removesuffix('d')}d', {value}))"
    if match := re.fullmatch(r"(,?)\.(\d+)f", format_spec):
        return f"replace(format_number({value}, {match[2]}), ',', '{match[1]}')"
    raise CellError(f"The format {{:{format_spec}}} is not supported")
