"""Parse raw landed API response pages into validated fact rows.

A *load* is a snapshot of one report over a date range. Its manifest records whether it is complete;
its pages hold the platform's responses for each account.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    posexplode_outer,
    to_json,
    when,
)

from brandtally.functions.text import display_name, is_branded
from brandtally.operators.search_reports import account_labels_and_terms
from brandtally.operators.skew import join_lookup
from brandtally.operators.validation import (
    validate_drafts,
    draft_columns,
    with_quarantine_metadata,
)
from brandtally.runtime import built_once, local_table
from brandtally.sources.layouts import PageLayout
from brandtally.sources.staging import LOADED_COLUMNS, StagedRows
from brandtally.storage.settings import SETTINGS_SCHEMA

COMPLETE = "complete"
PAGE_KEY = ("load_id", "account_id", "page_no")
UNREADABLE_PAGE = "page is not JSON of the platform's layout"

_HAS_CONTENT = "record_no IS NOT NULL OR NOT readable"


def complete_loads(loads: DataFrame, source: str | None = None) -> DataFrame:
    """Return the manifests of complete loads. Pages from failed loads are never used."""
    complete = loads.filter(col("status") == COMPLETE)
    return complete if source is None else complete.filter(col("source") == source)


def get_load_pages(loads: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the deduplicated pages of `loads` with their `report`, `date_from` and `date_to`.

    Pages with the same key are exact duplicates, so a hash aggregate removes them without a sort.
    Repartitioning first prevents a task from holding all the payloads of an input split, and also
    distributes a large account's pages evenly before parsing.
    """
    manifests = loads.select("load_id", "report", "date_from", "date_to")
    joined = join_lookup(
        pages, manifests, ["load_id"], ["account_id", "page_no"], "inner"
    )
    load_pages = joined.select(*PAGE_KEY, "payload", *manifests.columns[1:])
    return load_pages.repartition(*PAGE_KEY).distinct()


def explode_records(pages: DataFrame, layout: PageLayout) -> DataFrame:
    """Explode pages into one row per `record`, each with its page's `header`.

    A page that is not `readable` produces a single row, and only those rows retain `payload`.
    """
    return _page_rows(pages, layout).filter(_HAS_CONTENT)


def validate_pages(
    pages: DataFrame,
    layout: PageLayout,
    settings: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse the output of `get_load_pages` into validated rows.

    The result includes `load_id`, the raw `record` and the passthrough columns in `carry`.
    Invalid records and unreadable pages become rejected rows; overflow buckets are dropped.
    `settings` supply account labels and brand terms, and are joined per page, not per record.
    """
    records = explode_records(
        _with_settings(pages, settings, layout.source.name), layout
    )
    return _checked(records.filter(~layout.is_overflow()), layout, carry).drop(
        "page_no"
    )


@dataclass(frozen=True)
class StagedPages:
    """Validated `rows` and per-page record counts (`lengths`), both with the `PAGE_KEY` columns."""

    rows: StagedRows
    lengths: DataFrame


def stage_pages(
    pages: DataFrame, layout: PageLayout, settings: DataFrame | None = None
) -> StagedPages:
    """Stage the same rows as `validate_pages` plus each page's record count, parsing only once.

    The count is stored on the page's first row, which is retained even if it has no record to load.
    """
    flags = {
        "is_record": expr(_HAS_CONTENT) & ~layout.is_overflow(),
        "opens_page": expr("coalesce(record_no, 0) = 0"),
    }
    flagged = _page_rows(_with_settings(pages, settings, layout.source.name), layout)
    flagged = flagged.withColumns(flags).filter("is_record OR opens_page")
    validated = _checked(flagged, layout, [*flags, "length"])
    columns = [*LOADED_COLUMNS, *flags, "load_id", "page_no", "length"]
    staged = StagedRows.write(validated, columns, counting=col("is_record"))
    return StagedPages(
        replace(
            staged, checked=staged.checked.filter("is_record").drop(*flags, "length")
        ),
        staged.checked.filter("opens_page").select(*PAGE_KEY, "length"),
    )


def _page_rows(pages: DataFrame, layout: PageLayout) -> DataFrame:
    """Return one row per record, plus a row with null `record_no` for each page without records."""
    page, page_cols = _page_columns(layout)
    passthrough_cols = [name for name in pages.columns if name != "payload"]
    parsed = pages.withColumn("_page", page).select(*passthrough_cols, *page_cols)
    exploded = parsed.select(
        "*", posexplode_outer("_records").alias("record_no", "record")
    )
    return exploded.drop("_records")


@built_once
def _page_columns(layout: PageLayout) -> tuple[Column, list[Column]]:
    page = col("_page")
    return layout.parse(), [
        page.isNotNull().alias("readable"),
        layout.length(page).alias("length"),
        when(page.isNull(), col("payload")).alias("payload"),
        layout.header(page).alias("header"),
        layout.records(page).alias("_records"),
    ]


def _checked(records: DataFrame, layout: PageLayout, carry: Sequence[str]) -> DataFrame:
    temp_cols = ("date_from", "date_to", "payload")
    drafts = records.select(
        "report",
        "load_id",
        "page_no",
        *temp_cols,
        "record",
        *carry,
        *_draft_row_columns(layout),
    )
    validated = validate_drafts(drafts, expr("date BETWEEN date_from AND date_to"))
    origin = format_string("load %d, account %s, page %d", *PAGE_KEY)
    return with_quarantine_metadata(
        validated, origin, coalesce(to_json("record"), "payload")
    ).drop(*temp_cols)


@built_once
def _draft_row_columns(layout: PageLayout) -> list[Column]:
    source = layout.source
    account_id = col("account_id")
    fields = layout.fields() | {
        "account_id": account_id,
        "account_name": display_name(source, account_id, col("label"), account_id),
    }
    branded_reports = [
        report.name for report in source.reports if "branded" in report.tags
    ]
    if branded_reports:
        branded = is_branded(fields["query"], col("term_index"))
        fields["branded"] = when(col("report").isin(branded_reports), branded)
    return [
        lit(source.name).alias("source"),
        *draft_columns(fields),
        when(~col("readable"), UNREADABLE_PAGE).alias("reject_reason"),
    ]


def _with_settings(
    pages: DataFrame, settings: DataFrame | None, source: str
) -> DataFrame:
    if settings is None:
        settings = local_table(pages.sparkSession, [], SETTINGS_SCHEMA)
    account_settings = account_labels_and_terms(settings, source)
    return join_lookup(pages, account_settings, ["account_id"], ["load_id", "page_no"])
