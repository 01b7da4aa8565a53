"""The log of load runs. Start and finish are separate entries, so crashes can be detected."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from brandtally.dates import DateRange
from brandtally.storage.files import Folder
from brandtally.storage.published import PublishedTable

RUNNING = "running"
SUCCESS = "success"
ERROR = "error"
MAX_RUN_DURATION = timedelta(minutes=15)
CRASH_MESSAGE = "the run never finished, and its source has been loaded again since"

RUN_SCHEMA = (
    "id bigint, source string, started_at timestamp_ntz, finished_at timestamp_ntz,"
    " date_from date, date_to date, rows_written bigint, status string, error_message string"
)
_ENTRY_SCHEMA = (
    f"{RUN_SCHEMA}, job string, reports array<string>, rows_rejected bigint, fact_release bigint,"
    " warnings array<string>"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, like all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """One load of one source. `fact_release` is the fact table's release number after the run."""

    id: int
    source: str
    job: str
    reports: tuple[str, ...]
    date_from: date
    date_to: date
    started_at: datetime
    finished_at: datetime | None = None
    status: str = RUNNING
    rows_written: int = 0
    rows_rejected: int = 0
    error_message: str | None = None
    fact_release: int | None = None
    warnings: tuple[str, ...] = ()

    @property
    def succeeded(self) -> bool:
        return self.status == SUCCESS

    @property
    def loaded(self) -> bool:
        """Whether the run restated any report, even if other reports were missing."""
        return self.succeeded or self.rows_written > 0


class RunLog:
    """An append-only log of runs, combined with any imported history."""

    def __init__(
        self, spark: SparkSession, path: str, clock: Callable[[], datetime] = utc_now
    ):
        self._spark = spark
        self._clock = clock
        self._entries = Folder(spark, f"{path}/entries")
        self._history = PublishedTable(spark, f"{path}/history", _ENTRY_SCHEMA)
        self._numbering = threading.Lock()
        self._last_id = 0

    def import_history(self, runs: DataFrame) -> None:
        """Import an existing run log, replacing any previously imported history."""
        self._history.overwrite(runs)

    def start(
        self, source: str, job: str, reports: Sequence[str], dates: DateRange
    ) -> Run:
        """Start a run, and mark timed-out runs of the same source as crashed."""
        run_id, now = self._next_id(), self._clock()
        self._close_crashed(source, now)
        return self._record(
            Run(run_id, source, job, tuple(reports), dates.start, dates.end, now)
        )

    def finish(self, run: Run, status: str, **updates) -> Run:
        """Finish a run; `updates` sets additional `Run` fields."""
        return self._record(
            replace(run, finished_at=self._clock(), status=status, **updates)
        )

    def read(self) -> DataFrame:
        """Return the latest entry for each run."""
        paths = [self._entries.path] if self._entries.exists() else []
        entries_df = self._spark.read.schema(_ENTRY_SCHEMA).json(paths)
        # If a slow run is marked as crashed but later finishes, its finish entry takes precedence.
        latest_entry = max_by(
            struct("*"), struct(col("status") != RUNNING, "finished_at")
        )
        all_entries_df = self._history.read().unionByName(entries_df)
        return (
            all_entries_df.groupBy("id").agg(latest_entry.alias("run")).select("run.*")
        )

    def _close_crashed(self, source: str, now: datetime) -> None:
        if not (self._entries.exists() or self._history.folders()):
            return
        cutoff = lit((now - MAX_RUN_DURATION).isoformat()).cast("timestamp_ntz")
        is_timed_out = (col("status") == RUNNING) & (col("started_at") < cutoff)
        crash_fields = {
            "status": ERROR,
            "finished_at": now,
            "error_message": CRASH_MESSAGE,
        }
        for row in (
            self.read()
            .filter((col("source") == source) & is_timed_out)
            .toLocalIterator()
        ):
            with suppress(FileExistsError):
                self._record(Run(**row.asDict() | crash_fields), "crashed")

    def _next_id(self) -> int:
        """Return an increasing id based on epoch microseconds, which avoids reading the log."""
        with self._numbering:
            self._last_id = max(self._last_id + 1, time.time_ns() // 1_000)
            return self._last_id

    def _record(self, run: Run, suffix: str | None = None) -> Run:
        entry_json = json.dumps(asdict(run), default=lambda value: value.isoformat())
        self._entries.create(f"{run.id}-{suffix or run.status}.json", entry_json)
        return run
