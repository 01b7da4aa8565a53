"""Daily sync. Platforms restate past days, so each run reloads a full trailing window."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from brandtally.dates import DateRange
from brandtally.operators.reconcile import reconcile
from brandtally.plans.loading import (
    MissingDataPolicy,
    RunFailedError,
    resolve_reports,
    restate,
    collect_warnings,
)
from brandtally.plans.saved_exports import ExportOutcome, SavedExport, refresh_exports
from brandtally.runtime import run_concurrently
from brandtally.sources.feeds import Feed
from brandtally.storage.run_log import Run
from brandtally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

WINDOW_DAYS = 30


@dataclass(frozen=True)
class SourceSync:
    """A source's logged run and any warnings about the loaded data."""

    run: Run
    warnings: tuple[str, ...] = ()


@dataclass(frozen=True)
class DailySync:
    """The outcome of each source sync and each refreshed export."""

    sources: Mapping[str, SourceSync]
    exports: Sequence[ExportOutcome]

    @property
    def failed_sources(self) -> list[str]:
        return [
            name for name, outcome in self.sources.items() if not outcome.run.succeeded
        ]


def sync_source(
    warehouse: Warehouse,
    feed: Feed,
    source: str,
    today: date,
    *,
    window_days: int = WINDOW_DAYS,
    reports: Sequence[str] | None = None,
    strict: bool = False,
    if_lacking: MissingDataPolicy = "warn",
) -> SourceSync:
    """Restate `today` and the preceding `window_days` days for all or selected reports of a source.

    Invalid input is quarantined, or fails the run if `strict`. The sync is idempotent, even after
    a crash. Over-counts and missing pages only produce warnings.
    """
    window = DateRange.trailing(today, window_days)
    run = restate(
        warehouse, feed, source, window, reports, strict=strict, if_lacking=if_lacking
    )
    if not run.loaded:
        return SourceSync(run)
    check_overcounts = partial(_overcount_warnings, warehouse, source, window)
    warnings = (
        collect_warnings(check_overcounts, f"{source}'s over-counts") + run.warnings
    )
    for warning in warnings:
        log.warning(warning)
    return SourceSync(run, warnings)


def sync_sources(
    warehouse: Warehouse,
    feeds: Mapping[str, Feed],
    today: date,
    *,
    windows: Mapping[str, int] | None = None,
    window_days: int | None = None,
    reports: Mapping[str, Sequence[str]] | None = None,
    strict: bool = False,
    if_lacking: MissingDataPolicy = "warn",
    exports: Sequence[SavedExport] = (),
) -> DailySync:
    """Sync all sources in `feeds` concurrently, then refresh the affected `exports`.

    `windows` sets the lookback in days per source, and `window_days` overrides it for all sources.
    A failed source is logged and reported without stopping the others.
    """
    reports_by_source = {
        name: resolve_reports(warehouse, name, (reports or {}).get(name))
        for name in feeds
    }

    def sync_one(source: str) -> SourceSync:
        days = (
            (windows or {}).get(source, WINDOW_DAYS)
            if window_days is None
            else window_days
        )
        options = {
            "reports": reports_by_source[source],
            "strict": strict,
            "if_lacking": if_lacking,
        }
        try:
            return sync_source(
                warehouse, feeds[source], source, today, window_days=days, **options
            )
        except RunFailedError as error:
            log.error("%s", error)
            return SourceSync(error.run)

    outcomes = dict(
        zip(feeds, run_concurrently(warehouse.spark, sync_one, feeds), strict=True)
    )
    loaded = [name for name, outcome in outcomes.items() if outcome.run.loaded]
    refreshed = refresh_exports(
        warehouse.facts.scan,
        warehouse.exports,
        exports,
        today,
        warehouse.catalog,
        loaded=loaded,
    )
    return DailySync(outcomes, refreshed)


def _overcount_warnings(
    warehouse: Warehouse, source: str, window: DateRange
) -> list[str]:
    """Return one warning for each report that exceeds the core totals."""
    if not any(
        report.reconcile_on for report in warehouse.catalog.source(source).reports
    ):
        return []
    overcounts = (
        reconcile(
            warehouse.facts.scan([source], dates=window),
            window,
            catalog=warehouse.catalog,
        )
        .filter("over_count")
        .groupBy("report")
        .agg(count("*"), F.max(struct("coverage", "account_id")))
        .collect()
    )
    return [
        f"{source} {report} exceeds the core total for {account_count} account(s) from {window};"
        f" the worst is {worst.account_id} at {worst.coverage:.1%} of core"
        for report, account_count, worst in sorted(overcounts)
    ]
