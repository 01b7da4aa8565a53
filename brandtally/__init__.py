"""Marketing analytics on Spark: ingest, validate and query platform reports."""

from brandtally.catalog import BUILT_IN, Catalog, Report, Source
from brandtally.choices import ChoiceNeeded
from brandtally.dates import DateRange, resolve_range
from brandtally.operators.funnels import Step, account_funnel, funnel
from brandtally.operators.sessions import WebRules, sessions
from brandtally.plans.backfill import backfill
from brandtally.plans.healing import heal_gaps
from brandtally.plans.metric_query import query_metrics
from brandtally.plans.onboarding import add_accounts, load_new_accounts
from brandtally.plans.repair import repair_facts
from brandtally.plans.saved_exports import SavedExport, refresh_exports
from brandtally.plans.sync import sync_source, sync_sources
from brandtally.sources.feeds import ExtractFeed, LineFeed, PageFeed, RecordFeed
from brandtally.sources.layouts import LAYOUTS
from brandtally.sources.paging import fetched_pages, landed_pages
from brandtally.sources.platform import Platform
from brandtally.sources.tables import Tables
from brandtally.storage.warehouse import Warehouse

__all__ = [
    "BUILT_IN",
    "Catalog",
    "ChoiceNeeded",
    "DateRange",
    "ExtractFeed",
    "LAYOUTS",
    "LineFeed",
    "PageFeed",
    "Platform",
    "RecordFeed",
    "Report",
    "SavedExport",
    "Source",
    "Step",
    "Tables",
    "Warehouse",
    "WebRules",
    "account_funnel",
    "add_accounts",
    "backfill",
    "fetched_pages",
    "funnel",
    "heal_gaps",
    "landed_pages",
    "load_new_accounts",
    "query_metrics",
    "refresh_exports",
    "repair_facts",
    "resolve_range",
    "sessions",
    "sync_source",
    "sync_sources",
]
