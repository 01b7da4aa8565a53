"""Start tracking requested accounts and backfill their history from the raw logs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    format_string,
    lit,
    struct,
    to_json,
    when,
)

from brandtally.catalog import GA4, GSC, Source
from brandtally.dates import DateRange
from brandtally.operators.accounts import (
    get_added_accounts,
    evaluate_requests,
    relabel_accounts,
)
from brandtally.operators.search_reports import search_reports
from brandtally.operators.sessions import DEFAULT_RULES, USER_KEY, WebRules
from brandtally.operators.skew import HotKeys, join_lookup
from brandtally.operators.web_reports import web_reports
from brandtally.plans.loading import RunFailedError
from brandtally.runtime import checkpoint, stage_as_parquet
from brandtally.storage.run_log import ERROR, SUCCESS, Run
from brandtally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

JOB = "onboarding"
ACCOUNT_NOT_LISTED = "the request names an account that its login's listing lacks"


def add_accounts(
    warehouse: Warehouse, requests: DataFrame, listed_accounts: DataFrame
) -> DataFrame:
    """Add the accounts from valid requests to the settings and return the `evaluate_requests` rows.

    Rejected requests are quarantined. Reapplying the same requests is idempotent.
    """
    decisions = checkpoint(
        evaluate_requests(requests, listed_accounts, warehouse.settings.read())
    )
    is_rejected = col("outcome") == "rejected"
    added_count, rejected_count = decisions.agg(
        count_if(col("outcome") == "added"),
        count_distinct(when(is_rejected, col("request_id"))),
    ).first()
    if rejected_count:
        log.warning("refused %d request(s): %s", rejected_count, ACCOUNT_NOT_LISTED)
        quarantine_records = requests.join(
            decisions.filter(is_rejected), "request_id", "left_semi"
        ).select(
            "source",
            lit(None).cast("string").alias("report"),
            format_string("request %d", "request_id").alias("origin"),
            lit(ACCOUNT_NOT_LISTED).alias("reject_reason"),
            to_json(struct(*requests.columns)).alias("raw"),
        )
        warehouse.quarantine.keep("account-requests", quarantine_records)
    if added_count:
        warehouse.settings.add(get_added_accounts(decisions))
    return decisions


def load_new_accounts(
    warehouse: Warehouse,
    events: DataFrame,
    impressions: DataFrame,
    dates: DateRange,
    rules: WebRules = DEFAULT_RULES,
) -> list[Run]:
    """Backfill every report for added accounts whose history is not yet loaded, one run per source.

    The reports overwrite all of an account's rows in `dates` and use its stored label. A failed run
    is logged and raises `RunFailedError`; its accounts are retried on the next call.
    """

    def build_web_reports(accounts: DataFrame) -> DataFrame:
        account_events = join_lookup(
            events, accounts, ["account_id"], ["event_id"], "left_semi"
        )
        return web_reports(account_events, rules, HotKeys.of(account_events, USER_KEY))

    def build_search_reports(accounts: DataFrame) -> DataFrame:
        account_impressions = join_lookup(
            impressions, accounts, ["account_id"], ["date", "query"], "left_semi"
        )
        return search_reports(account_impressions, accounts)

    runs = (
        _load(warehouse, *spec, dates)
        for spec in ((GA4, build_web_reports), (GSC, build_search_reports))
    )
    return [run for run in runs if run]


def _load(
    warehouse: Warehouse,
    source: Source,
    build_reports: Callable[[DataFrame], DataFrame],
    dates: DateRange,
) -> Run | None:
    accounts = warehouse.settings.awaiting_history(source.name)
    if accounts.isEmpty():
        return None
    run = warehouse.runs.start(source.name, JOB, source.report_names, dates)
    try:
        rows = stage_as_parquet(build_reports(accounts).filter(dates.holds()), JOB)
        labelled = relabel_accounts(rows, accounts, warehouse.catalog)
        release = warehouse.facts.replace_accounts(
            source.name, accounts, dates, labelled
        )
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        raise RunFailedError(
            warehouse.runs.finish(run, ERROR, error_message=message)
        ) from error
    warehouse.settings.mark_history_loaded(accounts)
    return warehouse.runs.finish(
        run, SUCCESS, rows_written=rows.count(), fact_release=release
    )
