"""Run context checks and scheduled incremental saves."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gridspark.functions.columns import column
from gridspark.functions.dates import as_utc_time, timestamp_literal
from gridspark.sinks.save import save
from gridspark.sinks.tables import Table
from gridspark.storage import Journal

EDIT_MODE = "edit_mode"
SCHEDULED_RUNS = "scheduled_runs"

# Maps each run trigger to the run_settings entry that enables a save cell for it.
RUN_CONTEXTS = {
    "logic": EDIT_MODE,
    "scheduled": SCHEDULED_RUNS,
    "webhook": "webhook_runs",
}
UNKNOWN_CONTEXT = "unknown_run_context"

LAST_SCHEDULED_RUN = "last_scheduled_run"
_STARTED_RUN = "started_scheduled_run"
_PROTECTED_VARIABLES = (LAST_SCHEDULED_RUN, _STARTED_RUN)


def is_save_allowed(
    run_context: str | None, run_settings: Collection[str] | None
) -> bool:
    """Return whether `run_settings` allow saving in a run triggered by `run_context`."""
    return RUN_CONTEXTS.get(run_context, UNKNOWN_CONTEXT) in (run_settings or ())


class ReportVariables:
    """JSON values persisted between report runs. Schedule state variables cannot be unset."""

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = Journal(spark, folder)

    def all(self) -> dict[str, Any]:
        return dict(self._journal.latest())

    def get(self, name: str) -> Any:
        return self.all().get(name)

    def set(self, name: str, value: Any) -> None:
        self._journal.append({**self.all(), name: value})

    def unset(self, *names: str) -> None:
        names_to_remove = [name for name in names if name not in _PROTECTED_VARIABLES]
        self._journal.append(
            {
                key: value
                for key, value in self.all().items()
                if key not in names_to_remove
            }
        )

    def clear(self) -> None:
        self.unset(*self.all())


class IncrementalSave:
    """Appends rows that arrived since the `last_scheduled_run` watermark, exactly once.

    Each run records its timestamp, writes its window with an idempotency token, and only then
    advances the watermark. If a run is interrupted, the next one first completes the same window,
    so the result does not depend on when the restart happens. Each incremental save needs its own
    `variables` store.
    """

    def __init__(
        self,
        table: Table,
        variables: ReportVariables,
        arrival_time_col: str,
        run_settings: Collection[str] = (SCHEDULED_RUNS,),
    ):
        self._table = table
        self._variables = variables
        self._arrived_at = arrival_time_col
        self._run_settings = run_settings

    def run(
        self, df: DataFrame, now: datetime, run_context: str = "scheduled"
    ) -> int | None:
        """Append new rows that arrived before `now`. Return their count, or None if skipped."""
        if not is_save_allowed(run_context, self._run_settings):
            return None
        rows_written = self.write(df, now)
        self.complete()
        return rows_written

    def write(self, df: DataFrame, now: datetime) -> int:
        """Run the write phase without advancing the `last_scheduled_run` watermark to `now`."""
        rows_written = self._write_started_window(df)
        self.complete()
        window_end = (
            (now.astimezone(UTC) if now.tzinfo else now)
            .replace(tzinfo=None)
            .isoformat()
        )
        if window_end > (self._variables.get(LAST_SCHEDULED_RUN) or ""):
            self._variables.set(_STARTED_RUN, window_end)
        return rows_written + self._write_started_window(df)

    def complete(self) -> None:
        """Complete the run by advancing the watermark to the end of the pending window."""
        if window := self._started_window():
            self._variables.set(LAST_SCHEDULED_RUN, window[1])

    def _started_window(self) -> tuple[str | None, str] | None:
        state = self._variables.all()
        window_start = state.get(LAST_SCHEDULED_RUN)
        window_end = state.get(_STARTED_RUN)
        return (
            (window_start, window_end)
            if (window_end or "") > (window_start or "")
            else None
        )

    def _write_started_window(self, df: DataFrame) -> int:
        if not (window := self._started_window()):
            return 0
        window_start, window_end = window
        arrival_time = as_utc_time(
            column(self._arrived_at), df.schema[self._arrived_at].dataType
        )
        window_df = df.filter(
            arrival_time < timestamp_literal(datetime.fromisoformat(window_end))
        )
        if window_start:
            window_df = window_df.filter(
                arrival_time >= timestamp_literal(datetime.fromisoformat(window_start))
            )
        return save(
            window_df, self._table, token=f"arrived before {window_end}"
        ).rows_written
