"""Fact table queries: field selection, date ranges, filters, brands and period comparisons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from brandtally.dates import COMPARISON_MODES, PRESETS, resolve_range
from brandtally.facts import ACCOUNT_KEY, filter_core_rows
from brandtally.operators.client_reports import AD_SOURCES
from brandtally.operators.metrics import (
    compare_shifts,
    explode_by_date_range,
    summarize,
    year_over_year,
)
from brandtally.queries.agency import FIRST_DAY, TODAY, ask
from brandtally.sources.tables import Tables

AD_METRICS = ("impressions", "clicks", "spend", "conversions")


def query_metrics(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Compare the last 7 days with the prior week for "cycles" brands, and flag completeness."""
    return ask(
        Tables(spark, folder),
        today,
        "source",
        "account_name",
        "sessions",
        "clicks",
        "ctr",
        date_preset="last_7d",
        brand="cycles",
        compare="prev_week",
    ).with_completeness()


def select_dimensions(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Select dimensions from recent landing page rows. With no metrics, rows are not aggregated."""
    fields = ("date", "account_name", "channel")
    return ask(
        Tables(spark, folder), today, *fields, report="landing_pages", sources="ga4"
    ).rows


def aggregate_metrics(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Aggregate both ad platforms by account name, campaign and date, numbered in default order."""
    fields = ("account_name", "campaign", "date", *AD_METRICS)
    result = ask(
        Tables(spark, folder), today, *fields, sources=AD_SOURCES, date_from=FIRST_DAY
    )
    return result.numbered()


def aggregate_totals(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return grand totals for all history and an earlier empty month, which still yields a row."""
    tables = Tables(spark, folder)
    metrics = (*AD_METRICS, "conversion_value", "sessions", "users", "views")
    history = ask(tables, today, *metrics, date_from=FIRST_DAY)
    empty_month = ask(
        tables, today, *metrics, date_from=date(2020, 1, 1), date_to=date(2020, 1, 31)
    )
    totals = history.with_range().unionByName(empty_month.with_range())
    return totals.select("date_from", "date_to", *metrics)


def date_range_totals(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return account totals for each date preset, an explicit range and an open-ended range."""
    ranges = {preset: resolve_range(today, preset) for preset in PRESETS} | {
        "explicit": resolve_range(
            today, date_from=date(2024, 2, 10), date_to=date(2024, 3, 10)
        ),
        "from_only": resolve_range(today, date_from=date(2024, 11, 15)),
    }
    return summarize(
        explode_by_date_range(filter_core_rows(Tables(spark, folder).facts), ranges),
        ["range_name", *ACCOUNT_KEY, "date_from", "date_to"],
        ["clicks", "sessions", "spend"],
    )


def filter_core_dimension(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return year-to-date daily metrics for Google Ads campaigns named exactly "spring_push"."""
    filters = {"source": "google_ads", "campaign": "spring_push"}
    fields = ("account_id", "date", *AD_METRICS)
    return ask(
        Tables(spark, folder), today, *fields, date_preset="ytd", filters=filters
    ).rows


def filter_extras_dimension(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return each account's form submissions in the last 30 days."""
    return ask(
        Tables(spark, folder),
        today,
        "account_id",
        "events",
        "conversions",
        "users",
        report="events",
        sources="ga4",
        filters={"event": "form_submit"},
    ).rows


def filter_brand(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return year-to-date sessions and engagement by channel for brands containing "cycles"."""
    fields = ("channel", "account_name", "sessions", "engagement_rate")
    tables = Tables(spark, folder)
    return ask(
        tables, today, *fields, report="channels", date_preset="ytd", brand="CYCLES"
    ).rows


def group_by_extras(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Aggregate year-to-date traffic by raw source and medium, computing rates from the sums."""
    return ask(
        Tables(spark, folder),
        today,
        "account_id",
        "traffic_source",
        "medium",
        "sessions",
        "conversions",
        "new_users",
        "engaged_sessions",
        "engagement_rate",
        "conversion_rate",
        report="sources",
        sources="ga4",
        date_preset="ytd",
    ).rows


def non_additive_fields(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Aggregate search metrics by device and position, a non-additive field used as a group key."""
    fields = ("account_id", "device", "position", "clicks", "impressions", "ctr")
    return ask(
        Tables(spark, folder), today, *fields, report="devices", sources="gsc"
    ).rows


def compare_periods(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Compare each campaign's last 30 days with the prior period. Comparisons drop `date`."""
    fields = ("date", *ACCOUNT_KEY, "campaign", "clicks", "sessions")
    return ask(Tables(spark, folder), today, *fields, compare="prev_period").rows


def compare_modes(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Compare each GA4 account's sessions this month using all five comparison modes."""
    ga4_df = filter_core_rows(Tables(spark, folder).facts, "ga4")
    this_month = resolve_range(today, "this_month")
    return compare_shifts(
        ga4_df, ["account_id"], ["sessions"], this_month, COMPARISON_MODES
    )


def channel_month_over_month(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Compare each channel's sessions and engagement last month with the month before."""
    return ask(
        Tables(spark, folder),
        today,
        "account_id",
        "channel",
        "sessions",
        "engagement_rate",
        report="channels",
        sources="ga4",
        date_preset="last_month",
        compare="prev_month",
    ).rows


def monthly_year_over_year(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Compare each account's monthly totals this year with the same dates last year."""
    core_df = filter_core_rows(Tables(spark, folder).facts)
    return year_over_year(
        core_df, ACCOUNT_KEY, ["sessions", "clicks"], resolve_range(today, "ytd")
    )


def blend_sources(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Combine all platforms into one daily time series, summing the metrics each provides."""
    video_metrics = ("views", "watch_minutes")
    metrics = (
        "impressions",
        "clicks",
        "spend",
        "sessions",
        "conversions",
        *video_metrics,
    )
    tables = Tables(spark, folder)
    by_source = ask(tables, today, "date", "source", *metrics, date_from=FIRST_DAY).rows
    sums = (F.sum(name).alias(name) for name in metrics)
    return by_source.groupBy("date").agg(count("*").alias("sources"), *sums)


def query_completeness(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Check last month's page metrics for completeness; flag the account missing the most days."""
    tables = Tables(spark, folder)
    result = ask(
        tables, today, "page", "pageviews", report="pages", date_preset="last_month"
    )
    completeness = result.verdict.select(struct("*")).scalar()
    account_struct = struct("days_with_data", *ACCOUNT_KEY)
    return result.accounts.withColumn("verdict", completeness).select(
        *ACCOUNT_KEY,
        "days_with_data",
        "account_complete",
        "verdict.incomplete_accounts",
        "verdict.complete",
        account_struct.eqNullSafe(col("verdict.worst")).alias("is_worst"),
    )
