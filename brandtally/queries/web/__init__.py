"""Sessions, funnels and reports from raw web events."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from brandtally.choices import AmbiguousMatchError, ChoiceNeeded
from brandtally.dates import resolve_range
from brandtally.operators import funnels, sketches, web_reports
from brandtally.operators.report_rows import from_facts
from brandtally.operators.sessions import USER_KEY, sessions, user_events
from brandtally.operators.skew import HotKeys
from brandtally.plans import adhoc
from brandtally.queries.agency import LEAD_FUNNEL, PURCHASE_FUNNEL, TODAY, new_warehouse
from brandtally.runtime import (
    run_concurrently,
    local_table,
    scratch_folder,
    union_by_name,
)
from brandtally.sources.tables import Tables
from brandtally.storage.published import publish

log = logging.getLogger(__name__)

FUNNEL_REQUESTS = {
    1: {"account_id": "310000017", "brand": "ZYXQUILLA"},
    2: {"brand": "ZYXQUILLA"},
    3: {"brand": "cycles"},
    4: {"brand": "nonesuch"},
    5: {},
}


def web_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return every session with its entry attribution, engagement and conversions."""
    return sessions(Tables(spark, folder)["web_events"])


def build_session_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six session-scoped daily reports to a fact table; return them in one DataFrame."""
    tables = Tables(spark, folder)
    fact_table = new_warehouse(tables).facts
    events = tables["web_events"]
    hot_users = HotKeys.of(user_events(events), USER_KEY)
    fact_table.load(
        web_reports.session_reports(sessions(events, hot_users=hot_users), hot_users)
    )
    count_metrics = ("sessions", "users", "new_users", "engaged_sessions", "pageviews")
    double_metrics = ("conversions", "conversion_value")
    column_types = dict.fromkeys(count_metrics, "bigint") | dict.fromkeys(
        double_metrics, "double"
    )
    return from_facts(fact_table.scan(), web_reports.SESSION_REPORTS, column_types)


def build_event_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily page and event reports to a fact table and return them in one DataFrame."""
    tables = Tables(spark, folder)
    fact_table = new_warehouse(tables).facts
    fact_table.load(web_reports.event_reports(tables["web_events"]))
    count_metrics = ("events", "users", "pageviews")
    double_metrics = ("engagement_seconds", "conversions")
    column_types = dict.fromkeys(count_metrics, "bigint") | dict.fromkeys(
        double_metrics, "double"
    )
    return from_facts(fact_table.scan(), web_reports.EVENT_REPORTS, column_types)


def audit_web_tracking(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Reconcile each stored web report's year-to-date total against the raw events.

    Events are first written clustered by user, so all eight reports share a single shuffle.
    """
    tables = Tables(spark, folder)
    event_store = new_warehouse(tables).events
    event_store.append(tables["web_events"])
    return web_reports.reconcile_with_events(
        tables.facts, event_store.read(), resolve_range(today, "ytd")
    )


def adhoc_web_report(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return each account's top 1,000 date, event and page combinations by volume this year."""
    return adhoc.web_report(
        Tables(spark, folder)["web_events"],
        ["date", "event", "page"],
        ["events", "users", "sessions", "engagement_seconds", "revenue"],
        resolve_range(today, "ytd"),
    )


def event_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the event names and parameters used by each account."""
    return web_reports.event_catalog(Tables(spark, folder)["web_events"])


def user_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for user cohorts defined by first-seen week."""
    return web_reports.cohort_retention(Tables(spark, folder)["web_events"])


def funnel(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Compute each account's year-to-date purchase funnel."""
    events = Tables(spark, folder)["web_events"]
    return funnels.funnel(events, PURCHASE_FUNNEL, resolve_range(today, "ytd"))


def funnel_for_brand(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the purchase funnel for each request's account, or the candidates if unresolved."""
    tables = Tables(spark, folder)
    funnel_args = tables["web_events"], tables["account_settings"], PURCHASE_FUNNEL

    def run_request(request_no: int) -> DataFrame:
        try:
            account_filter = FUNNEL_REQUESTS[request_no]
            outcome = "resolved"
            df = funnels.account_funnel(
                *funnel_args, resolve_range(today, "ytd"), **account_filter
            )
        except ChoiceNeeded as exc:
            outcome = (
                "ambiguous" if isinstance(exc, AmbiguousMatchError) else "unmatched"
            )
            df = exc.choices.withColumnRenamed("label", "account_label")
            if not exc.total:
                df = local_table(spark, [[None]], "account_id string")
        return df.withColumns({"request_no": lit(request_no), "outcome": lit(outcome)})

    return union_by_name(*run_concurrently(spark, run_request, FUNNEL_REQUESTS)).select(
        "request_no",
        "outcome",
        "account_id",
        "account_label",
        "step_no",
        "active_users",
        "completion_rate",
        "abandonments",
        "abandonment_rate",
    )


def funnel_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's lead funnel by entry channel, with the median time to each step."""
    return funnels.funnel_by_segment(
        Tables(spark, folder)["web_events"], LEAD_FUNNEL, "channel"
    )


def run_saved_funnels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the steps of every valid saved funnel and log rejected definitions by reason."""
    tables = Tables(spark, folder)
    result = funnels.run_saved_funnels(tables["saved_funnels"], tables["web_events"])
    rejected_by_reason = result.refused.groupBy("reason").agg(
        F.count("*"), F.min("funnel_id")
    )
    for reason, count, first_id in rejected_by_reason.collect():
        log.warning(
            "refused %d saved funnel(s), the first being %d: %s",
            count,
            first_id,
            reason,
        )
    return result.steps


def approx_unique_users(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Write daily user sketches and merge them to estimate distinct users for three date ranges."""
    daily_sketches = sketches.daily_user_sketches(Tables(spark, folder)["web_events"])
    published_df = publish(daily_sketches, scratch_folder(spark, "user-sketches"))
    ranges = {
        name: resolve_range(today, name) for name in ("last_7d", "last_30d", "ytd")
    }
    return sketches.unique_users(published_df, ranges)
