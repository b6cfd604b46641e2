"""Helpers for parsing JSON cell settings."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from gridspark.errors import CellError

Settings = str | Mapping[str, Any] | None


def parse_settings(settings: Settings, label: str = "settings") -> Mapping[str, Any]:
    """Parse settings from a JSON string or a mapping, treating None as empty."""
    if isinstance(settings, str):
        try:
            settings = json.loads(settings)
        except json.JSONDecodeError as error:
            raise CellError(f"Invalid JSON in {label}: {error.msg}") from None
    if settings is None:
        return {}
    if not isinstance(settings, Mapping):
        raise CellError(f"Expected a JSON object as {label}")
    return settings


def get_section(settings: Mapping[str, Any], *keys: str) -> Mapping[str, Any]:
    """Return the object nested under `keys`, or `{}` if the editor omitted it or sent null."""
    for key in keys:
        section = settings.get(key)
        settings = section if isinstance(section, Mapping) else {}
    return settings


def entries(settings: Mapping[str, Any], key: str) -> list[Mapping[str, Any]]:
    """Return the objects listed under `key`, or `[]` if the value is missing or not a list."""
    items = settings.get(key)
    if not isinstance(items, (list, tuple)):
        return []
    return [entry for entry in items if isinstance(entry, Mapping)]
