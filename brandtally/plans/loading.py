"""Load validated rows into the warehouse. Shared by sync, backfill and streaming jobs."""

from __future__ import annotations

import logging
import operator
from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from brandtally.dates import DateRange
from brandtally.operators.validation import accepted
from brandtally.runtime import run_concurrently
from brandtally.sources.feeds import Feed
from brandtally.sources.staging import StagedRows
from brandtally.storage.fact_table import Slice
from brandtally.storage.quarantine import Quarantine
from brandtally.storage.run_log import ERROR, SUCCESS, Run
from brandtally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MissingDataPolicy = Literal["warn", "fail", "abort"]
"""How a run handles reports that are missing from the feed.

`warn` loads the available reports and logs a warning, `fail` loads them and marks the run as an
error, and `abort` loads nothing.
"""


class RejectedInputError(ValueError):
    """Raised when a strict load encounters invalid input."""


class RunFailedError(RuntimeError):
    """Raised when a run fails. The run is logged as an error and the fact table is unchanged."""

    def __init__(self, run: Run):
        super().__init__(f"loading {run.source} failed: {run.error_message}")
        self.run = run


def quarantine_rejected_rows(
    rows: StagedRows, quarantine: Quarantine, delivery_id: str, strict: bool = False
) -> None:
    """Quarantine rejected rows under `delivery_id`. In `strict` mode, raise if there are any."""
    if rows.rejected:
        quarantine.keep(delivery_id, rows.checked)
        if strict:
            reject_summary = f"{rows.rejected} of {rows.accepted + rows.rejected}"
            raise RejectedInputError(
                f"{reject_summary} records were refused, such as: {rows.example}"
            )


def load_slices(
    warehouse: Warehouse,
    slices: Sequence[Slice],
    rows: StagedRows,
    delivery_id: str,
    strict: bool = False,
    exclusions: DataFrame | None = None,
) -> int:
    """Quarantine rejected rows, replace `slices` with accepted rows and return the new release."""
    quarantine_rejected_rows(rows, warehouse.quarantine, delivery_id, strict)
    return warehouse.facts.replace(slices, accepted(rows.checked), exclusions)


def collect_warnings(
    check: Callable[[], Sequence[str]], subject: str
) -> tuple[str, ...]:
    """Return a check's warnings. Exceptions become warnings so they cannot fail a valid load."""
    try:
        return tuple(check())
    except Exception as error:
        return (f"{subject} could not be checked: {error}",)


def resolve_reports(
    warehouse: Warehouse, source: str, reports: Sequence[str] | None
) -> list[str]:
    """Return a source's requested report names, defaulting to all. Raise on unknown names."""
    source_spec = warehouse.catalog.source(source)
    return [
        source_spec.report(name).name
        for name in dict.fromkeys(reports or source_spec.report_names)
    ]


def restate(
    warehouse: Warehouse,
    feed: Feed,
    source: str,
    dates: DateRange,
    reports: Sequence[str] | None = None,
    *,
    job: str = "sync",
    strict: bool = False,
    if_lacking: MissingDataPolicy = "warn",
) -> Run:
    """Atomically replace `dates` across a source's reports in a single logged run.

    Existing rows are preserved for reports missing from the feed and for accounts whose request
    failed. The returned run has error status if a request failed, there is nothing to load, or the
    `if_lacking` policy requires it. Any other failure is logged and raised as `RunFailedError`.
    """
    requested_reports = resolve_reports(warehouse, source, reports)
    run = warehouse.runs.start(source, job, requested_reports, dates)

    def mark_failed(message: str) -> Run:
        current_release = warehouse.facts.release
        return warehouse.runs.finish(
            run, ERROR, error_message=message, fact_release=current_release
        )

    try:
        delivery = feed.deliver(source, requested_reports, dates)
        if delivery.extracts is not None:
            warehouse.extracts.keep(run.id, delivery.extracts)
        error = delivery.error
        if missing_reports := [
            report for report in requested_reports if report not in delivery.reports
        ]:
            missing_message = (
                f"no complete load of {source} {', '.join(missing_reports)} for {dates}"
            )
            log.warning(missing_message)
            if if_lacking != "warn" or not delivery.reports:
                error = error or missing_message
            if if_lacking == "abort" or not delivery.reports:
                return mark_failed(error)
        slices = [Slice(source, report, dates) for report in delivery.reports]
        failed_calls = (
            warehouse.extracts.failed_calls(run.id) if delivery.error else None
        )
        steps = (
            lambda: load_slices(
                warehouse, slices, delivery.rows, f"run-{run.id}", strict, failed_calls
            ),
            lambda: collect_warnings(delivery.warnings, f"{source}'s delivery"),
        )
        release, warnings = run_concurrently(warehouse.spark, operator.call, steps)
    except Exception as cause:
        raise RunFailedError(mark_failed(f"{type(cause).__name__}: {cause}")) from cause
    return warehouse.runs.finish(
        run,
        ERROR if error else SUCCESS,
        error_message=error,
        reports=delivery.reports,
        rows_written=delivery.rows.accepted,
        rows_rejected=delivery.rows.rejected,
        fact_release=release,
        warnings=warnings,
    )
