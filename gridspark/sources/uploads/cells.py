"""Decoder output types: a header, and records whose cells are strings tagged with a kind."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa

# Cell kinds preserve the source format's type information, so that the JSON string "5" is not
# treated as a number. Delimited text is untyped and has no kinds.
STRING = "string"
INTEGER = "integer"
FRACTION = "fraction"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp"
NESTED = "nested"
SHEET_STRING = "sheet_string"
SHEET_NUMBER = "sheet_number"
SHEET_DATE = "sheet_date"

# (record number, cell values, cell kinds)
Record = tuple[int, list[str | None], list[str | None] | None]
RECORD_TYPE = pa.struct(
    {
        "record_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "kinds": pa.list_(pa.string()),
    }
)
DecodedFile = tuple[list[str], Iterable[Record]]
