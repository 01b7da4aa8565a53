"""Discover, add, look up and rename accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from brandtally.dates import resolve_range
from brandtally.facts import ACCOUNT_KEY
from brandtally.operators import accounts
from brandtally.operators.coverage import aggregate_date_spans
from brandtally.operators.skew import join_lookup
from brandtally.plans import onboarding
from brandtally.queries.agency import (
    CATALOG,
    TODAY,
    new_warehouse,
    sync_window,
    copy_warehouse,
)
from brandtally.sources.directory import LISTED_SOURCES, listed_accounts
from brandtally.sources.tables import Tables
from brandtally.storage.warehouse import Warehouse

BRAND_WORDS = ("ZYXQUILLA", "cycles", "CAFÉ", ".example", "nonesuch")


def discover_accounts(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """List the accounts visible to each login, flagging tracked accounts and duplicate names."""
    tables = Tables(spark, folder)
    listed = listed_accounts(tables["directory_pages"])
    settings = tables["account_settings"]
    return accounts.discover_accounts(
        listed, settings, tables["web_events"], sync_window(today)
    )


def _apply_requests(warehouse: Warehouse, tables: Tables) -> DataFrame:
    warehouse.settings.load(tables["account_settings"])
    listed = listed_accounts(tables["directory_pages"])
    return onboarding.add_accounts(warehouse, tables["account_requests"], listed)


def add_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Add the requested accounts to a warehouse's settings and return the outcome per account ID."""
    tables = Tables(spark, folder)
    warehouse = new_warehouse(tables)
    decisions = _apply_requests(warehouse, tables)
    outcomes = join_lookup(
        decisions, warehouse.settings.read(), ACCOUNT_KEY, ["request_id"]
    )
    return outcomes.select("request_id", *ACCOUNT_KEY, "outcome", "label", "owner")


def onboard_accounts(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Add the requested accounts, backfill the year to date and summarize all accounts' reports."""
    tables = Tables(spark, folder)
    warehouse = copy_warehouse(tables)
    _apply_requests(warehouse, tables)
    ytd_range = resolve_range(today, "ytd")
    onboarding.load_new_accounts(
        warehouse, tables["web_events"], tables["search_log"], ytd_range
    )

    keys = [*ACCOUNT_KEY, "account_name", "report"]
    sums = (F.sum(name).alias(name) for name in ("sessions", "clicks", "conversions"))
    reports = aggregate_date_spans(warehouse.facts.scan(), keys, *sums)
    onboarded = isnotnull("history_loaded").alias("onboarded")
    joined = reports.join(warehouse.settings.read(), list(ACCOUNT_KEY), "left")
    return joined.select(*keys, onboarded, *reports.drop(*keys).columns)


def search_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the web and search accounts matching `BRAND_WORDS`, flagging unique matches."""
    settings = Tables(spark, folder)["account_settings"]
    return accounts.search_accounts(settings, BRAND_WORDS, LISTED_SOURCES)


def relabel_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored account name with the name it would have under the current labels."""
    tables = Tables(spark, folder)
    return accounts.preview_renames(tables.facts, tables["account_settings"], CATALOG)


def tracking_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find tracked accounts without data and untracked accounts with data."""
    tables = Tables(spark, folder)
    return accounts.find_tracking_mismatches(
        tables["account_settings"],
        tables.facts,
        tables["web_events"],
        tables["search_log"],
    )
