"""Feeds that supply a sync or backfill with rows for a source, its reports and a date range."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import takewhile
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from brandtally.dates import DateRange
from brandtally.operators.skew import join_lookup
from brandtally.operators.validation import validate_records
from brandtally.runtime import union_by_name
from brandtally.sources.connector_lines import validate_lines
from brandtally.sources.extraction import plan_loads, fetch_extracts
from brandtally.sources.layouts import LAYOUTS, PageLayout
from brandtally.sources.pages import COMPLETE, get_load_pages, stage_pages
from brandtally.sources.paging import EXTRACT_KEY, PageSupplier, find_last_pages
from brandtally.sources.staging import StagedRows

EXTRACT_DAYS = 8


@dataclass(frozen=True)
class FeedBatch:
    """Validated `rows` that fully restate `reports`, including reports with no rows.

    `warnings()` describes missing data that is not evident from the rows. Feeds that fetch per
    account also provide `extracts` for the `ExtractLog`. An account with a `failure` there is not
    restated in that report, and `error` summarizes those failures.
    """

    reports: tuple[str, ...]
    rows: StagedRows
    warnings: Callable[[], Sequence[str]] = tuple
    extracts: DataFrame | None = None
    error: str | None = None


class Feed(Protocol):
    def deliver(
        self, source: str, reports: Sequence[str], dates: DateRange
    ) -> FeedBatch:
        """Return the available data for a source's `reports` over the exact range `dates`."""


@dataclass(frozen=True)
class PageFeed(Feed):
    """Reads landed pages from each report's latest complete load for the exact date range.

    All landed pages are used; an account with missing pages only produces a warning. If
    `accept_retries` is false, a report whose first load for the range failed is skipped, even if a
    later load succeeded.
    """

    loads: DataFrame
    pages: DataFrame
    settings: DataFrame | None = None
    layouts: Mapping[str, PageLayout] = field(default_factory=lambda: LAYOUTS)
    accept_retries: bool = True

    def deliver(
        self, source: str, reports: Sequence[str], dates: DateRange
    ) -> FeedBatch:
        load_ids = get_latest_load_ids(
            self.loads, source, reports, dates, self.accept_retries
        )
        load_filter = col("load_id").isin(list(load_ids.values()))
        loads = self.loads.filter(load_filter)
        pages = get_load_pages(loads, self.pages.filter(load_filter))
        parsed = stage_pages(pages, self.layouts[source], self.settings)

        def get_warnings() -> list[str]:
            report_by_load_id = {
                load_id: report for report, load_id in load_ids.items()
            }
            return [
                f"{source} {report_by_load_id[load_id]} lacks a page of {count} account(s) in load"
                f" {load_id}, such as page {first.last_page} of {first.account_id}"
                for load_id, count, first in sorted(
                    self._breaks(loads, parsed.lengths).collect()
                )
            ]

        return FeedBatch(tuple(load_ids), parsed.rows, get_warnings)

    def _breaks(self, loads: DataFrame, lengths: DataFrame) -> DataFrame:
        """Return, per load, the number of accounts with a missing page and the first such gap.

        Every tracked account is expected to have at least page 0.
        """
        manifests = loads.select("load_id", "source", "page_size")
        lengths = join_lookup(
            lengths, manifests, ["load_id"], ["account_id", "page_no"], "inner"
        )
        if self.settings is not None:
            tracked = join_lookup(
                self.settings, manifests, ["source"], ["account_id"], "inner"
            )
            lengths = union_by_name(lengths, tracked.select(*EXTRACT_KEY))
        first_gap = F.min(struct("account_id", "last_page"))
        return (
            find_last_pages(lengths)
            .filter("NOT landed")
            .groupBy("load_id")
            .agg(F.count("*"), first_gap)
        )


@dataclass(frozen=True)
class ExtractFeed(Feed):
    """Fetches each tracked account's pages from `supplier`, preserving stored data on failure.

    An account with an incomplete extract loads no rows for that report and keeps its existing ones,
    while other accounts are restated. With `stop_at_failure`, a failed request instead leaves that
    entire report and all later reports unchanged. Either way, the run is logged as an error.

    Requests are split into chunks of `chunk_days`. If the supplier can only serve specific `loads`,
    each report's latest complete load for the exact date range is requested instead.
    """

    supplier: PageSupplier
    settings: DataFrame
    loads: DataFrame | None = None
    stop_at_failure: bool = False
    chunk_days: int = EXTRACT_DAYS
    layouts: Mapping[str, PageLayout] = field(default_factory=lambda: LAYOUTS)

    def deliver(
        self, source: str, reports: Sequence[str], dates: DateRange
    ) -> FeedBatch:
        spark = self.settings.sparkSession
        layout = self.layouts[source]
        if self.loads is None:
            loads = plan_loads(spark, layout, reports, dates, self.chunk_days)
        else:
            load_ids = get_latest_load_ids(self.loads, source, reports, dates)
            loads = self.loads.filter(col("load_id").isin(list(load_ids.values())))
            reports = list(load_ids)
        extracts = join_lookup(
            self.settings, loads, ["source"], ["account_id"], "inner"
        )
        result = fetch_extracts(extracts, self.supplier, layout, self.settings)

        failures = result.failures()
        if self.stop_at_failure:
            reports = list(takewhile(lambda report: report not in failures, reports))
        staged, log_entries = result.whole_accounts(reports)
        error = "; ".join(failures.values()) or None
        return FeedBatch(tuple(reports), staged, extracts=log_entries, error=error)


@dataclass(frozen=True)
class LineFeed(Feed):
    """Reads flat connector output. Lines dated outside the range are rejected."""

    lines: DataFrame

    def deliver(
        self, source: str, reports: Sequence[str], dates: DateRange
    ) -> FeedBatch:
        lines = self.lines.filter(
            (col("source") == source) & col("report").isin(list(reports))
        )
        return FeedBatch(tuple(reports), StagedRows.write(validate_lines(lines, dates)))


@dataclass(frozen=True)
class RecordFeed(Feed):
    """Wraps a custom `extract(report, dates)` that returns a DataFrame with a column per field."""

    extract: Callable[[str, DateRange], DataFrame]

    def deliver(
        self, source: str, reports: Sequence[str], dates: DateRange
    ) -> FeedBatch:
        validated_dfs = (
            validate_records(self.extract(report, dates), source, report, dates.holds())
            for report in reports
        )
        return FeedBatch(
            tuple(reports), StagedRows.write(union_by_name(*validated_dfs))
        )


def get_latest_load_ids(
    loads: DataFrame,
    source: str,
    reports: Sequence[str],
    dates: DateRange,
    accept_retries: bool = True,
) -> dict[str, int]:
    """Map each report to the ID of its latest complete load for exactly `dates`, if it has one.

    Only the manifests for this range, typically a few attempts, are collected to the driver.
    """
    attempts = (
        loads.filter((col("source") == source) & col("report").isin(list(reports)))
        .filter(f"date_from = DATE '{dates.start}' AND date_to = DATE '{dates.end}'")
        .select("loaded_at", "load_id", "report", "status")
    )
    load_ids, first_status = {}, {}
    for _, load_id, report, status in sorted(attempts.collect()):
        first_status.setdefault(report, status)
        if status == COMPLETE and (accept_retries or first_status[report] == COMPLETE):
            load_ids[report] = load_id
    return {report: load_ids[report] for report in reports if report in load_ids}
