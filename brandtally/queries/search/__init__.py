"""Reports built from raw search impressions, and branded query tagging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brandtally.catalog import GSC
from brandtally.dates import resolve_range
from brandtally.operators import search_reports, sketches
from brandtally.operators.report_rows import from_facts
from brandtally.plans import adhoc
from brandtally.queries.agency import TODAY, new_warehouse
from brandtally.sources.tables import Tables

SEARCH_VALUES = {
    "branded": "boolean",
    "clicks": "bigint",
    "impressions": "bigint",
    "ctr": "double",
    "position": "double",
}


def build_search_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five daily search reports to a fact table and return them in one DataFrame."""
    tables = Tables(spark, folder)
    fact_table = new_warehouse(tables).facts
    fact_table.load(
        search_reports.search_reports(tables["search_log"], tables["account_settings"])
    )
    return from_facts(fact_table.scan(), GSC.reports, SEARCH_VALUES)


def adhoc_search_report(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return each site's top 1,000 date, page, country and appearance combinations this year."""
    dimensions = ["date", "page", "country", "search_appearance"]
    impressions = Tables(spark, folder)["search_log"]
    return adhoc.search_report(impressions, dimensions, resolve_range(today, "ytd"))


def query_page_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each site's search queries to their top-performing page."""
    return search_reports.query_page_map(Tables(spark, folder)["search_log"])


def retag_branded(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute stored queries' branded tags from current site terms and report affected rows."""
    tables = Tables(spark, folder)
    return search_reports.branded_tag_changes(tables.facts, tables["account_settings"])


def approx_position_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and 90th-percentile search position by site and device."""
    impressions = Tables(spark, folder)["search_log"]
    return sketches.position_percentiles(impressions, ["account_id", "device"])


def approx_top_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the queries that account for at least 1% of their site's impressions."""
    return sketches.frequent_queries(Tables(spark, folder)["search_log"])
