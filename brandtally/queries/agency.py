"""Agency configuration: reporting date, custom sources and funnels."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from brandtally.catalog import BUILT_IN, Report, Source
from brandtally.dates import DateRange
from brandtally.facts import CORE
from brandtally.operators.funnels import Step
from brandtally.plans.metric_query import MetricResult, query_metrics
from brandtally.plans.sync import WINDOW_DAYS
from brandtally.runtime import scratch_folder
from brandtally.sources.tables import Tables
from brandtally.storage.run_log import utc_now
from brandtally.storage.warehouse import Warehouse

# Default as-of timestamp for the jobs.
NOW = datetime(2025, 3, 30, 6, 20)
TODAY = NOW.date()
FIRST_DAY = date(2024, 1, 1)

MAILER = Source(
    "mailer",
    reports=(
        Report(
            CORE,
            "Daily sends and responses of mail campaigns.",
            dimensions=("campaign_id", "campaign"),
            metrics=("clicks", "conversions", "sends", "opens"),
            non_additive=("open_rate",),
        ),
        Report("links", "Clicks on each link in the mails.", ("link",), ("clicks",)),
    ),
)
AFFILIATES = Source("affiliates")
CATALOG = BUILT_IN.including(MAILER, AFFILIATES)
# Quick-sync lookback in days, for sources whose metrics are finalized early.
SHORT_WINDOWS = {"ga4": 3, "youtube": 2, "meta_ads": 7}

PURCHASE_FUNNEL = (
    Step("Product", "page_view", page="/products/"),
    Step("Cart", "add_to_cart"),
    Step("Checkout", "begin_checkout"),
    Step("Purchase", "purchase"),
)
LEAD_FUNNEL = (
    Step("Pricing", "page_view", page="/pricing"),
    Step("Form", "form_start"),
    Step("Lead", "form_submit"),
)


def sync_window(today: date) -> DateRange:
    """Return the date range restated by the daily sync."""
    return DateRange.trailing(today, WINDOW_DAYS)


def ask(tables: Tables, today: date, *fields: str, **options) -> MetricResult:
    """Run `query_metrics` on the stored facts using the agency's catalog."""
    return query_metrics(
        tables["daily_facts"], fields, today=today, catalog=CATALOG, **options
    )


def new_warehouse(tables: Tables, clock: Callable[[], datetime] = utc_now) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(
        tables.spark, scratch_folder(tables.spark, "warehouse"), CATALOG, clock
    )


def copy_warehouse(
    tables: Tables, clock: Callable[[], datetime] = utc_now
) -> Warehouse:
    """Create a scratch warehouse seeded with all stored facts."""
    warehouse = new_warehouse(tables, clock)
    warehouse.facts.load(tables["daily_facts"])
    return warehouse
