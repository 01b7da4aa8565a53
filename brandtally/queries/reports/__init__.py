"""Client reports built from the daily fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brandtally.dates import resolve_range
from brandtally.operators import client_reports
from brandtally.operators.metrics import select_facts, top_values
from brandtally.queries.agency import TODAY, sync_window
from brandtally.sources.layouts import OVERFLOW_BUCKET
from brandtally.sources.tables import Tables


def top_landing_pages(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return each account's top 10 landing pages by sessions last month."""
    facts = select_facts(Tables(spark, folder).facts, "landing_pages", ["ga4"])
    metrics = ["sessions", "new_users", "conversion_rate"]
    last_month_df = facts.filter(resolve_range(today, "last_month").holds())
    return top_values(
        last_month_df, "landing_page", metrics, limit=10, ignore=[OVERFLOW_BUCKET]
    )


def top_pages(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return the top 100 pages by year-to-date pageviews across all accounts."""
    ytd_df = Tables(spark, folder).facts.filter(resolve_range(today, "ytd").holds())
    facts = select_facts(ytd_df, "pages", ["ga4"])
    metrics = ["pageviews", "avg_engagement_time"]
    return top_values(
        facts, "page", metrics, limit=100, per_account=False, ignore=[OVERFLOW_BUCKET]
    )


def top_nonbranded_queries(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return each site's top 10 queries tagged as non-branded, ranked by clicks this month."""
    facts = select_facts(
        Tables(spark, folder).facts, "queries", ["gsc"], {"branded": False}
    )
    metrics = ["clicks", "impressions", "ctr"]
    this_month_df = facts.filter(resolve_range(today, "this_month").holds())
    return top_values(this_month_df, "query", metrics, limit=10)


def branded_split(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return each site's monthly search clicks this year, split into branded and non-branded."""
    return client_reports.branded_split(
        Tables(spark, folder).facts, resolve_range(today, "ytd")
    )


def device_mix(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return each account's web or search traffic by device for the last 30 days."""
    return client_reports.device_mix(Tables(spark, folder).facts, sync_window(today))


def new_vs_returning_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's weekly sessions for new and returning visitors."""
    return client_reports.new_vs_returning(Tables(spark, folder).facts)


def search_position_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's weekly search position, weighted by impressions."""
    return client_reports.search_position_trend(Tables(spark, folder).facts)


def ad_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return lifetime spend and performance metrics for every campaign on both ad platforms."""
    return client_reports.campaign_performance(Tables(spark, folder).facts)


def brand_monthly_report(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return each brand's monthly web, organic, search and ad metrics for the year to date."""
    tables = Tables(spark, folder)
    settings = tables["account_settings"]
    return client_reports.brand_monthly_report(
        tables.facts, settings, resolve_range(today, "ytd")
    )


def organic_page_report(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return year-to-date search impressions, clicks and landing sessions by brand and page."""
    tables = Tables(spark, folder)
    settings = tables["account_settings"]
    return client_reports.organic_pages(
        tables.facts, settings, resolve_range(today, "ytd")
    )


def paid_traffic_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly ad spend with attributed sessions and revenue by brand and campaign."""
    tables = Tables(spark, folder)
    return client_reports.paid_traffic(tables.facts, tables["account_settings"])
