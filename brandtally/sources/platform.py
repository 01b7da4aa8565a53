"""Expose a platform report as a table that fetches only the accounts and dates a query needs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, raise_error, when

from brandtally.dates import DateRange
from brandtally.facts import FACT_COLUMNS
from brandtally.functions.text import display_name
from brandtally.operators.validation import accepted
from brandtally.sources.calls import (
    RetryingPageClient,
    DailyPageReader,
    RecordDateLocator,
    PageFetcher,
)
from brandtally.sources.layouts import PageLayout
from brandtally.sources.pages import UNREADABLE_PAGE, validate_pages, explode_records
from brandtally.sources.staging import StagedRows

CHUNK_DAYS = 30
PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
SHARED_TABLE_ERROR = (
    "a live report is used twice in one query; get a table of its own for each use"
)


@dataclass(frozen=True)
class Platform:
    """One source's live reports, read through `fetch` for the accounts tracked in `settings`.

    Each account's date range is fetched in chunks of `chunk_days`, one task per chunk, in pages of
    `page_size` (default: the platform maximum). Filters on `account_id` and `date` are pushed down
    to the fetcher, so `PUSHDOWN_SETTING` is enabled on the session. A request that fails all
    `attempts` fails the query, so results are never partial. Use `ExtractFeed` for warehouse loads.

    Every action refetches from the platform. Spark keeps one set of pushed filters per Python data
    source table. A self-join or self-union therefore needs a separate table for each side, and
    fails with `SHARED_TABLE_ERROR` if one side's filters would drop rows that the other needs.
    """

    layout: PageLayout
    fetch: PageFetcher
    settings: DataFrame
    chunk_days: int = CHUNK_DAYS
    page_size: int | None = None
    attempts: int = 3
    pause: float = 2.0

    def accounts(self) -> DataFrame:
        """Return this source's account settings, with the `account_name` used in output rows."""
        source = self.layout.source
        account_id = col("account_id")
        name = display_name(source, account_id, col("label"), account_id)
        return self.settings.filter(col("source") == source.name).withColumn(
            "account_name", name
        )

    def records(
        self, report: str, date_range: DateRange, metrics: Sequence[str] | None = None
    ) -> DataFrame:
        """Return a report's records as unvalidated strings, optionally limited to `metrics`.

        `date` is typed, and is null if the record has no valid date within the requested range.
        """
        report_spec = self.layout.source.report(report)
        fields = self.layout.fields()
        field_names = (
            *report_spec.dimensions,
            *(metrics or (*report_spec.metrics, *report_spec.non_additive)),
        )
        # Referencing `record_no` stops the optimizer from moving this check before query filters.
        is_readable = expr("readable OR record_no IS NOT NULL")
        assert_readable = when(is_readable, True).otherwise(
            raise_error(UNREADABLE_PAGE)
        )
        pages_df = self._pages(report, [date_range], metrics)
        records_df = explode_records(pages_df, self.layout).filter(assert_readable)
        field_cols = (fields[name].alias(name) for name in field_names)
        return records_df.select("account_id", col("day").alias("date"), *field_cols)

    def facts(
        self, report: str, date_range: DateRange, metrics: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the report as the fact rows a sync would load, usable in any fact query."""
        return accepted(self._checked(report, [date_range], metrics)).select(
            *FACT_COLUMNS
        )

    def snapshot(
        self,
        report: str,
        periods: Sequence[DateRange],
        metrics: Sequence[str] | None = None,
    ) -> StagedRows:
        """Eagerly fetch each day in `periods` once and stage the validated rows for reuse."""
        return StagedRows.write(self._checked(report, periods, metrics))

    def _checked(
        self, report: str, periods: Sequence[DateRange], metrics: Sequence[str] | None
    ) -> DataFrame:
        pages_df = self._pages(report, periods, metrics)
        validated_df = validate_pages(
            pages_df, self.layout, self.settings, carry=["day"]
        )
        reason = col("reject_reason")
        reason_or_error = when(
            reason == UNREADABLE_PAGE, raise_error(reason)
        ).otherwise(reason)
        return validated_df.withColumns(
            {"date": col("day"), "reject_reason": reason_or_error}
        )

    def _pages(
        self, report: str, periods: Sequence[DateRange], metrics: Sequence[str] | None
    ) -> DataFrame:
        spark = self.settings.sparkSession
        layout = self.layout
        source = self.layout.source
        request = {
            "source": source.name,
            "report": report,
            "fields": source.native_fields(report, metrics),
            "page_size": self.page_size or layout.page_size,
        }
        # Collect the account IDs: they define the input partitions, which Spark plans centrally.
        account_ids_df = self.accounts().select("account_id")
        reader = DailyPageReader(
            RetryingPageClient(self.fetch, self.attempts, self.pause),
            RecordDateLocator(
                layout.date_path, layout.date_headers, source.native("date")
            ),
            request,
            accounts=sorted({account_id for (account_id,) in account_ids_df.collect()}),
            days=sorted({day.start for period in periods for day in period.chunks(1)}),
            chunk_days=self.chunk_days,
        )
        format_name = f"{source.name}_{report}_{uuid.uuid4().hex}"
        spark.conf.set(PUSHDOWN_SETTING, "true")
        spark.dataSource.register(reader.as_source(format_name))
        # Always push a filter so that a scan cannot inherit the previous scan's pushed filters.
        pages_df = spark.read.format(format_name).load().filter(isnotnull("account_id"))
        was_requested = isnotnull("page_no")
        payload = when(was_requested, col("payload")).otherwise(
            raise_error(SHARED_TABLE_ERROR)
        )
        return pages_df.withColumns(
            {"load_id": lit(0), "report": lit(report), "payload": payload}
        )
