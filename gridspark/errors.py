"""Errors that are safe to show to the author of a cell."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException

from gridspark.functions.redaction import redact_message


class CellError(ValueError):
    """Raised when a cell cannot run. Secrets are redacted from the message."""

    def __init__(self, message: str):
        super().__init__(redact_message(message))


class NoReadableFileError(CellError):
    """Raised when a path matches no files, or only empty or corrupt ones."""


class SaveRefused(CellError):
    """Raised when a save is rejected. The target is left unchanged."""


@contextmanager
def redacted_errors(*secrets: str) -> Iterator[None]:
    """Re-raise Spark and JDBC failures as a `CellError` with credentials redacted.

    `secrets` are known values to redact even if no pattern matches them. The original exception
    is not chained, because its message would leak the secrets into the traceback.
    """
    try:
        yield
    except (PySparkException, Py4JError) as error:
        message = str(getattr(error, "java_exception", error))
        for secret in filter(None, secrets):
            message = message.replace(secret, "***")
        raise CellError(message) from None
