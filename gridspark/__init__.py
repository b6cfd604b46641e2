"""Spark backend for notebook cells: SQL, tables, charts, KPIs, text and saving results."""

import sys

from pyspark import cloudpickle

from gridspark.errors import CellError, SaveRefused
from gridspark.notebook import Notebook
from gridspark.session import build_session
from gridspark.sinks.tables import FolderDatabase
from gridspark.sources.cache import ResultCache
from gridspark.sources.datasource import (
    database_source,
    file_source,
    frame_source,
    table_source,
)
from gridspark.sources.object_store import ObjectStore

__all__ = [
    "CellError",
    "FolderDatabase",
    "Notebook",
    "ObjectStore",
    "ResultCache",
    "SaveRefused",
    "build_session",
    "database_source",
    "file_source",
    "frame_source",
    "table_source",
]

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
