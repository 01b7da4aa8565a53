"""Backfill history outside the rolling window, committing one chunk at a time."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_except, col, count_if, lit, size

from brandtally.dates import DateRange, resolve_range
from brandtally.plans.loading import RunFailedError, resolve_reports, restate
from brandtally.sources.feeds import Feed
from brandtally.storage.run_log import SUCCESS, Run
from brandtally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

JOB = "backfill"
CHUNK_DAYS = 90


def backfill(
    warehouse: Warehouse,
    feed: Feed,
    source: str,
    date_from: date,
    date_to: date | None = None,
    *,
    today: date,
    reports: Sequence[str] | None = None,
    chunk_days: int = CHUNK_DAYS,
    resume: bool = False,
    strict: bool = False,
) -> list[Run]:
    """Load a date range in chunks, oldest first. `date_to` defaults to `today`.

    Each chunk is logged as a separate run and committed before the next begins. The backfill stops
    at the first failed chunk, which is the last run returned. With `resume`, chunks recorded as
    successful in the persisted run log are skipped.
    """
    chunks = resolve_range(today, date_from=date_from, date_to=date_to).chunks(
        chunk_days
    )
    requested_reports = resolve_reports(warehouse, source, reports)
    completed_chunks = (
        _finished_chunks(warehouse, source, requested_reports) if resume else set()
    )

    runs: list[Run] = []
    for chunk in chunks:
        if chunk in completed_chunks:
            continue
        options = {"job": JOB, "strict": strict, "if_lacking": "abort"}
        try:
            runs.append(
                restate(warehouse, feed, source, chunk, requested_reports, **options)
            )
        except RunFailedError as error:
            log.error("%s", error)
            runs.append(error.run)
        if not runs[-1].succeeded:
            break
    return runs


def backfill_log(warehouse: Warehouse) -> DataFrame:
    """Return logged backfill runs. A source's `attempt` increments after each unsuccessful run."""
    prior_runs_window = (
        Window.partitionBy("source")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    attempt = count_if(col("status") != SUCCESS).over(prior_runs_window) + 1
    runs = warehouse.runs.read().filter(col("job") == JOB)
    return runs.withColumn("attempt", attempt.cast("int"))


def _finished_chunks(
    warehouse: Warehouse, source: str, reports: Sequence[str]
) -> set[DateRange]:
    covers_reports = size(array_except(lit(list(reports)), "reports")) == 0
    completed_df = (
        warehouse.runs.read()
        .filter((col("job") == JOB) & (col("source") == source))
        .filter((col("status") == SUCCESS) & covers_reports)
        .select("date_from", "date_to")
    )
    return {DateRange(*chunk) for chunk in completed_df.collect()}
