"""Sync, backfill and slice overwrite jobs, each run on its own copy of the fact table."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from brandtally.catalog import GA4, GOOGLE_ADS, GSC, META_ADS, YOUTUBE, Source
from brandtally.dates import DateRange, resolve_range
from brandtally.facts import ACCOUNT_KEY, CORE, filter_core_rows, metric
from brandtally.operators import load_checks
from brandtally.operators.client_reports import AD_SOURCES
from brandtally.operators.coverage import coverage_changes
from brandtally.operators.metrics import explode_by_date_range
from brandtally.operators.report_rows import from_facts
from brandtally.operators.skew import join_lookup
from brandtally.operators.validation import accepted
from brandtally.plans.backfill import CHUNK_DAYS, backfill, backfill_log
from brandtally.plans.healing import heal_gaps
from brandtally.plans.loading import load_slices
from brandtally.plans.saved_exports import read_saved_exports
from brandtally.plans.sync import sync_source, sync_sources
from brandtally.queries.agency import (
    CATALOG,
    MAILER,
    NOW,
    SHORT_WINDOWS,
    TODAY,
    sync_window,
    copy_warehouse,
)
from brandtally.queries.search import SEARCH_VALUES
from brandtally.runtime import run_concurrently, local_table, union_by_name
from brandtally.sources.feeds import ExtractFeed, Feed, LineFeed, PageFeed
from brandtally.sources.layouts import LAYOUTS
from brandtally.sources.paging import PageSupplier, landed_pages
from brandtally.sources.tables import Tables
from brandtally.storage.fact_table import Slice
from brandtally.storage.run_log import CRASH_MESSAGE
from brandtally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

BACKFILL_RANGE = DateRange(date(2024, 4, 1), date(2024, 10, 15))
_NAMED_ROW_KEY = ("report", "date", "account_id", "account_name")


def _metric_sums(*names: str) -> list[Column]:
    return [F.sum(metric(name)).alias(name) for name in names]


def _page_feed(tables: Tables, **options) -> PageFeed:
    loads = tables["report_loads"]
    pages = tables["report_pages"]
    return PageFeed(loads, pages, tables["account_settings"], **options)


def _feed(tables: Tables, source: Source) -> Feed:
    return (
        _page_feed(tables)
        if source.name in LAYOUTS
        else LineFeed(tables["connector_rows"])
    )


def _sync_and_read_window(tables: Tables, today: date, source: Source) -> DataFrame:
    """Sync one source and read its sync window back from the fact table."""
    warehouse = copy_warehouse(tables)
    sync_source(warehouse, _feed(tables, source), source.name, today)
    return warehouse.facts.scan([source.name], dates=sync_window(today))


def _sync_and_read_core(tables: Tables, today: date, source: Source) -> DataFrame:
    report = source.report(CORE)
    metric_cols = (metric(name).alias(name) for name in report.metrics)
    core_df = filter_core_rows(_sync_and_read_window(tables, today, source))
    return core_df.select(
        "date", "account_id", "account_name", *report.dimensions, *metric_cols
    )


def daily_summary(facts: DataFrame) -> DataFrame:
    """Aggregate row counts, account counts and key metrics by source, report and date."""
    return facts.groupBy("source", "report", "date").agg(
        count("*").alias("row_count"),
        count_distinct("account_id").alias("accounts"),
        *_metric_sums("clicks", "sessions", "spend"),
    )


def sync_ga4(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Reload the sync window for all eight GA4 reports and return its rows."""
    double_metrics = (
        "conversions",
        "conversion_value",
        "engaged_sessions",
        "new_users",
        "pageviews",
        "engagement_seconds",
        "events",
    )
    column_types = {"sessions": "bigint", "users": "bigint"} | dict.fromkeys(
        double_metrics, "double"
    )
    synced_df = _sync_and_read_window(Tables(spark, folder), today, GA4)
    return from_facts(synced_df, GA4.reports, column_types, _NAMED_ROW_KEY)


def sync_gsc(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Reload the sync window for all five Search Console reports and return its rows."""
    synced_df = _sync_and_read_window(Tables(spark, folder), today, GSC)
    return from_facts(synced_df, GSC.reports, SEARCH_VALUES, _NAMED_ROW_KEY)


def sync_youtube(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Reload the sync window for YouTube channel metrics and return its rows."""
    return _sync_and_read_core(Tables(spark, folder), today, YOUTUBE)


def sync_google_ads(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Reload the sync window for Google Ads campaigns and return its rows."""
    return _sync_and_read_core(Tables(spark, folder), today, GOOGLE_ADS)


def sync_meta_ads(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Reload the sync window for Meta Ads campaigns and return its rows."""
    return _sync_and_read_core(Tables(spark, folder), today, META_ADS)


def sync_custom_source(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Sync the custom email source from connector rows and summarize the window per account."""
    synced_df = _sync_and_read_window(Tables(spark, folder), today, MAILER)
    return synced_df.groupBy("report", "account_id").agg(
        count("*").alias("row_count"),
        (sync_window(today).days - count_distinct("date")).alias("missing_days"),
        *_metric_sums(*MAILER.report(CORE).metrics),
    )


def sync_all_sources(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Run the full daily sync and exports; return per-report totals and rows written per run."""
    tables = Tables(spark, folder)
    warehouse = copy_warehouse(tables)
    warehouse.runs.import_history(tables["sync_runs"])
    feeds = {source.name: _feed(tables, source) for source in CATALOG if source.reports}
    sync_sources(
        warehouse, feeds, today, exports=read_saved_exports(tables["saved_exports"])
    )

    in_window = sync_window(today).holds()
    report_stats = (
        warehouse.facts.scan()
        .groupBy("source", "report")
        .agg(
            count("*").alias("row_count"),
            count_if(in_window).alias("window_rows"),
            count_distinct(when(in_window, col("date"))).alias("window_days"),
            *_metric_sums("clicks", "sessions", "spend"),
        )
    )
    todays_runs = warehouse.runs.read().filter(col("job") == "sync")
    run_row_counts = todays_runs.select("source", col("rows_written").alias("run_rows"))
    return report_stats.join(run_row_counts, "source", "left")


def run_configured_syncs(
    spark: SparkSession, folder: str, now: datetime = NOW
) -> DataFrame:
    """Sync each platform over its configured window; return the run log with crashed runs closed.

    Historical runs have `old_id`, plus `closed_at` if one of these syncs closed them on startup.
    New runs have `table_rows`, the source's row count in the final table, and are marked as
    errors if a report was missing.
    """
    tables = Tables(spark, folder)
    warehouse = copy_warehouse(tables, clock=lambda: now)
    warehouse.runs.import_history(tables["sync_runs"])
    feeds = dict.fromkeys(LAYOUTS, _page_feed(tables))
    sync_sources(warehouse, feeds, now.date(), windows=SHORT_WINDOWS, if_lacking="fail")

    row_counts = warehouse.facts.read(list(feeds)).groupBy("source").count()
    is_new = isnotnull("job")
    is_crashed = col("error_message") == CRASH_MESSAGE
    return (
        warehouse.runs.read()
        .join(broadcast(row_counts), "source", "left")
        .select(
            "source",
            when(~is_new, col("id")).alias("old_id"),
            "started_at",
            "date_from",
            "date_to",
            "status",
            "rows_written",
            when(is_crashed, col("finished_at")).alias("closed_at"),
            when(is_new, coalesce("count", lit(0))).alias("table_rows"),
        )
    )


def extract_and_sync(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    supplier: PageSupplier | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract and load the sync window for every tracked account; return each extract's status.

    Landed pages simulate the platform APIs unless a `supplier` is given. If a request fails, that
    account's existing rows are preserved. With `strict`, the whole report and all subsequent
    reports are left unchanged. Row counts and metric totals cover the account's sync window in
    the resulting fact table.
    """
    tables = Tables(spark, folder)
    warehouse = copy_warehouse(tables)
    supplier = supplier or landed_pages(tables["report_pages"])
    settings = tables["account_settings"]
    loads = tables["report_loads"]
    feed = ExtractFeed(supplier, settings, loads, stop_at_failure=strict)
    sync_sources(warehouse, dict.fromkeys(LAYOUTS, feed), today)

    join_keys = ["source", "report", "account_id"]
    metrics = ("clicks", "sessions", "spend")
    synced_df = warehouse.facts.scan(list(LAYOUTS), dates=sync_window(today))
    totals = synced_df.groupBy(join_keys).agg(
        count("*").alias("row_count"), *_metric_sums(*metrics)
    )
    runs = warehouse.runs.read().selectExpr("id AS run_id", "status AS run_status")
    return (
        join_lookup(warehouse.extracts.read(), runs, ["run_id"], join_keys)
        .join(totals, join_keys, "left")
        .withColumn("finished", isnull("failure"))
        .select(
            *join_keys, "finished", "rows_written", "row_count", *metrics, "run_status"
        )
        .fillna(0, "row_count")
    )


def heal_history_gaps(
    spark: SparkSession, folder: str, supplier: PageSupplier | None = None
) -> DataFrame:
    """Backfill only the gaps in each account's history and report what is still missing.

    Landed pages simulate the platform APIs unless a `supplier` is given.
    """
    tables = Tables(spark, folder)
    supplier = supplier or landed_pages(tables["report_pages"])
    settings = tables["account_settings"]
    loads = tables["report_loads"]
    result = heal_gaps(copy_warehouse(tables), supplier, settings, loads)
    return result.by_account(["clicks", "sessions", "spend"])


def sync_coverage_changes(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Sync every source and return the account-days added to or removed from each report.

    Both snapshots come from the coverage summary, so the comparison avoids a fact table scan.
    """
    tables = Tables(spark, folder)
    warehouse = copy_warehouse(tables)
    coverage_before = warehouse.facts.coverage()
    feeds = {source.name: _feed(tables, source) for source in CATALOG if source.reports}
    sync_sources(warehouse, feeds, today)
    return coverage_changes(coverage_before, warehouse.facts.coverage())


def _backfill_platforms(warehouse: Warehouse, feed: Feed, resume: bool = False) -> None:
    def backfill_core(source: str) -> None:
        options = {"today": TODAY, "reports": [CORE], "resume": resume}
        backfill(
            warehouse, feed, source, BACKFILL_RANGE.start, BACKFILL_RANGE.end, **options
        )

    run_concurrently(warehouse.spark, backfill_core, LAYOUTS)


def backfill_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill half a year of every platform's core report; return totals per account and chunk."""
    tables = Tables(spark, folder)
    warehouse = copy_warehouse(tables)
    _backfill_platforms(warehouse, _page_feed(tables))

    chunks = {str(chunk): chunk for chunk in BACKFILL_RANGE.chunks(CHUNK_DAYS)}
    chunked_df = explode_by_date_range(
        warehouse.facts.read(list(LAYOUTS), [CORE], BACKFILL_RANGE), chunks
    )
    return chunked_df.groupBy("source", "date_from", "date_to", "account_id").agg(
        count("*").alias("row_count"),
        count_distinct("date").alias("days_with_data"),
        *_metric_sums("clicks", "sessions", "spend", "conversions"),
    )


def backfill_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill until an extract's first attempt fails, resume with retries, and return the run log.

    `table_rows` is the source's row count within the backfill range after each run.
    """
    tables = Tables(spark, folder)
    initial_warehouse = copy_warehouse(tables)
    _backfill_platforms(initial_warehouse, _page_feed(tables, accept_retries=False))
    warehouse = Warehouse(spark, initial_warehouse.path, CATALOG)
    _backfill_platforms(warehouse, _page_feed(tables), resume=True)

    def count_rows_after_run(run: Row) -> tuple[int, int]:
        snapshot_df = warehouse.facts.read(
            [run.source], [CORE], BACKFILL_RANGE, run.fact_release
        )
        return run.id, snapshot_df.count()

    runs = backfill_log(warehouse)
    counts = run_concurrently(
        spark,
        count_rows_after_run,
        runs.select("id", "source", "fact_release").collect(),
    )
    return runs.join(
        local_table(spark, counts, "id bigint, table_rows bigint"), "id"
    ).select(
        "source",
        "attempt",
        "date_from",
        "date_to",
        "status",
        "rows_written",
        "table_rows",
    )


def replace_slice(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Overwrite the last 7 days of Google Ads from connector rows and clear them for Meta Ads."""
    tables = Tables(spark, folder)
    warehouse = copy_warehouse(tables)
    week = resolve_range(today, "last_7d")
    batch = (
        LineFeed(tables["connector_rows"]).deliver(GOOGLE_ADS.name, [CORE], week).rows
    )
    load_slices(warehouse, [Slice(GOOGLE_ADS.name, CORE, week)], batch, "lines")
    log.info("wrote %d search-ad rows and refused %d", batch.accepted, batch.rejected)
    warehouse.facts.clear(Slice(META_ADS.name, CORE, week))
    return daily_summary(warehouse.facts.scan())


def restatement_diff(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the daily ad campaign rows today's sync would insert, delete or update (dry run)."""
    tables = Tables(spark, folder)
    feed = PageFeed(tables["report_loads"], tables["report_pages"])
    window = sync_window(today)
    deliveries = run_concurrently(
        spark, lambda name: feed.deliver(name, [CORE], window), AD_SOURCES
    )
    pending_sources = [
        name
        for name, delivery in zip(AD_SOURCES, deliveries, strict=True)
        if delivery.reports
    ]

    existing_df = filter_core_rows(tables.facts).filter(
        col("source").isin(pending_sources) & window.holds()
    )
    incoming_df = union_by_name(
        *(accepted(delivery.rows.checked) for delivery in deliveries)
    )
    join_keys = [*ACCOUNT_KEY, "campaign_id", "date"]
    return load_checks.restatement_diff(
        existing_df, incoming_df, join_keys, ["clicks", "spend", "conversions"]
    )
