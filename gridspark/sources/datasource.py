"""Parse and build the datasource configuration of a cell."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from gridspark.errors import CellError
from gridspark.settings import Settings, parse_settings, get_section

FRAME = "dataframe"
FILE = "file"
DATABASE = "database"
DATABASE_TABLE = "database_table"
SOURCE_TYPES = (FRAME, FILE, DATABASE, DATABASE_TABLE)


@dataclass(frozen=True)
class Datasource:
    """A datasource of one of the `SOURCE_TYPES`. `text` holds the raw JSON as received."""

    kind: str
    details: Mapping[str, Any]
    text: str

    @classmethod
    def parse(cls, datasource: Settings) -> Datasource:
        details = parse_settings(datasource or None, "the datasource")
        if not details:
            raise CellError("No datasource is selected")
        source_type = details.get("source_type")
        if source_type is None:
            raise CellError("The datasource has no source_type")
        if source_type not in SOURCE_TYPES:
            raise CellError(
                f"Unknown source_type '{source_type}'; use one of {', '.join(SOURCE_TYPES)}"
            )
        is_raw_json = isinstance(datasource, str)
        return cls(
            source_type,
            details,
            datasource if is_raw_json else json.dumps(details, sort_keys=True),
        )

    @property
    def file_path(self) -> str | None:
        return self.get("file_info", "file_id") or self.get("file_info", "file_name")

    @property
    def database_id(self) -> str:
        return self.need("database_info", "database_connector_id")

    def get(self, *keys: str) -> Any:
        """Return a nested value, or None if it is missing."""
        return get_section(self.details, *keys[:-1]).get(keys[-1])

    def need(self, *keys: str) -> Any:
        """Return a required nested value, raising `CellError` if it is missing or empty."""
        if not (value := self.get(*keys)):
            raise CellError(f"The datasource lacks {'.'.join(keys)}")
        return value


def frame_source(name: str) -> dict[str, Any]:
    """Build the datasource for a DataFrame bound to `name` in a notebook."""
    return {"source_type": FRAME, "dataframe_info": {"df_name": name}}


def file_source(
    path: str, sheet: str | None = None, store: str | None = None
) -> dict[str, Any]:
    """Build the datasource for a file in the notebook's directory or the object store `store`."""
    connector = {
        "connector_id": store,
        "connector_type": "s3bucket" if store else "runtime",
    }
    file_info = {"file_id": path, "layer_name": sheet, "connector_info": connector}
    return {"source_type": FILE, "file_info": file_info}


def database_source(connector_id: str) -> dict[str, Any]:
    """Build the datasource for SQL queries run on a connected warehouse."""
    return {
        "source_type": DATABASE,
        "database_info": {"database_connector_id": connector_id},
    }


def table_source(connector_id: str, schema: str, table: str) -> dict[str, Any]:
    """Build the datasource for a table in a connected database."""
    table_info = {"schema_name": schema, "table_name": table}
    return {
        **database_source(connector_id),
        "source_type": DATABASE_TABLE,
        "database_table_info": table_info,
    }
