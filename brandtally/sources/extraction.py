"""Fetch extracts from a page supplier, validate the responses and record failed requests."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from brandtally.dates import DateRange
from brandtally.operators.skew import join_lookup
from brandtally.operators.validation import accepted
from brandtally.runtime import local_table, union_by_name, stage_as_parquet
from brandtally.sources.layouts import PageLayout
from brandtally.sources.pages import COMPLETE, PAGE_KEY, UNREADABLE_PAGE, stage_pages
from brandtally.sources.paging import (
    EXTRACT_KEY,
    PageSupplier,
    find_last_pages,
    with_requested_fields,
)
from brandtally.sources.staging import LOADED_COLUMNS, StagedRows
from brandtally.sources.tables import SCHEMAS

MISSING_PAGE = "the platform sent no such page"
EXTRACT_COLUMNS = (
    *EXTRACT_KEY,
    "source",
    "report",
    "date_from",
    "date_to",
    "page_size",
)


def plan_loads(
    spark: SparkSession,
    layout: PageLayout,
    reports: Sequence[str],
    dates: DateRange,
    chunk_days: int,
) -> DataFrame:
    """Build one manifest per report and chunk of `dates`, for a platform that accepts any range.

    Chunks are paginated independently, so a large account is fetched by multiple tasks.
    """
    loads = [
        (
            load_id,
            layout.source.name,
            report,
            chunk.start,
            chunk.end,
            None,
            COMPLETE,
            layout.page_size,
        )
        for load_id, (report, chunk) in enumerate(
            product(reports, dates.chunks(chunk_days)), start=1
        )
    ]
    return local_table(spark, loads, SCHEMAS["report_loads"])


@dataclass(frozen=True)
class ExtractionResult:
    """Per-extract `outcomes` and the validated rows (`checked`) through each extract's last page.

    An outcome has `EXTRACT_COLUMNS`, the `last_page` requested and that page's `failure`, if any.
    In both DataFrames, `is_whole` is true if all of the account's extracts for the report finished.
    """

    outcomes: DataFrame
    checked: DataFrame

    @property
    def finished(self) -> DataFrame:
        return self.outcomes.filter(isnull("failure"))

    @property
    def failed(self) -> DataFrame:
        return self.outcomes.filter(isnotnull("failure"))

    def failures(self) -> dict[str, str]:
        """Map each report with failed requests to a message giving the count and first failure."""
        first_failure = F.min(struct("account_id", "last_page", "failure"))
        return {
            report: f"{count} call(s) for {report} failed, such as page {page} of {account}: {reason}"
            for report, count, (account, page, reason) in sorted(
                self.failed.groupBy("report").agg(F.count("*"), first_failure).collect()
            )
        }

    def whole_accounts(self, reports: Sequence[str]) -> tuple[StagedRows, DataFrame]:
        """Return the rows of fully extracted accounts in `reports`, and `ExtractLog` entries.

        All rejected rows are included too. This selects nearly every row, so the existing staged
        files are reused.
        """
        should_load = col("is_whole") & col("report").isin(list(reports))
        staged, counts = StagedRows.among(
            _filter_loaded_or_rejected(self.checked, should_load), EXTRACT_KEY
        )
        return staged, self._entries(counts)

    def on_days(self, days: DataFrame) -> tuple[StagedRows, DataFrame]:
        """Return the rows for `days` plus all rejected rows, and `ExtractLog` entries.

        `days` must be unique by extract and `date`. This selects a small subset, so it is staged
        separately and downstream steps do not scan the remaining rows.
        """
        requested_days = days.withColumn("is_wanted", lit(True))
        flagged = join_lookup(
            self.checked, requested_days, [*EXTRACT_KEY, "date"], ["page_no"]
        )
        selected = _filter_loaded_or_rejected(flagged, col("is_wanted"))
        staged = StagedRows.write(selected, [*LOADED_COLUMNS, "load_id"])
        counts = (
            accepted(staged.checked)
            .groupBy(*EXTRACT_KEY)
            .agg(F.count("*").alias("accepted"))
        )
        return staged, self._entries(counts)

    def _entries(self, counts: DataFrame) -> DataFrame:
        rows_written = counts.select(
            *EXTRACT_KEY, col("accepted").alias("rows_written")
        )
        return self.outcomes.join(rows_written, list(EXTRACT_KEY), "left").fillna(
            0, "rows_written"
        )


def fetch_extracts(
    extracts: DataFrame, supplier: PageSupplier, layout: PageLayout, settings: DataFrame
) -> ExtractionResult:
    """Fetch one source's `extracts`, parsing each page once for its records and record count.

    An extract ends at its first short page. A missing or unreadable page before that counts as a
    failed request. Later pages and unrequested pages are ignored.
    """
    requests = stage_as_parquet(extracts.select(*EXTRACT_COLUMNS), "extracts")
    responses = supplier(with_requested_fields(requests, {layout.source.name: layout}))
    pages = responses.select(*PAGE_KEY, "payload").filter("page_no >= 0")
    requested_pages = join_lookup(
        pages, requests.drop("source"), EXTRACT_KEY, ["page_no"], "inner"
    )
    parsed = stage_pages(requested_pages.distinct(), layout, settings)

    page_sizes = requests.select(*EXTRACT_KEY, "page_size")
    lengths = join_lookup(parsed.lengths, page_sizes, EXTRACT_KEY, ["page_no"], "inner")
    last_pages = requests.join(
        find_last_pages(union_by_name(lengths, page_sizes)), list(EXTRACT_KEY)
    )
    failure = when(~col("landed"), MISSING_PAGE).when(~col("readable"), UNREADABLE_PAGE)
    is_complete = (
        F.count("failure").over(Window.partitionBy("report", "account_id")) == 0
    )
    statuses = last_pages.select(
        *EXTRACT_COLUMNS, "last_page", failure.alias("failure")
    )
    outcomes = stage_as_parquet(statuses.withColumn("is_whole", is_complete), "ends")

    limits = outcomes.select(*EXTRACT_KEY, "last_page", "is_whole")
    joined = join_lookup(
        parsed.rows.checked, limits, EXTRACT_KEY, ["page_no", "date"], "inner"
    )
    return ExtractionResult(
        outcomes, joined.filter("page_no <= last_page").drop("last_page")
    )


def _filter_loaded_or_rejected(validated: DataFrame, should_load: Column) -> DataFrame:
    return validated.filter(should_load | isnotnull("reject_reason"))
