"""Dashboard views of sources, accounts and reports.

The `facts` argument accepts fact rows or the `FactTable.coverage()` summary, with the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, when

from brandtally.catalog import BUILT_IN, Catalog
from brandtally.facts import (
    ACCOUNT_KEY,
    CORE,
    CORE_DIMENSIONS,
    CORE_METRICS,
    filter_core_rows,
)
from brandtally.functions.days import days_behind, freshness, freshness_label
from brandtally.operators.accounts import DEFAULT_LOGIN
from brandtally.operators.coverage import (
    account_history,
    report_spans,
    aggregate_date_spans,
)
from brandtally.operators.runs import latest_runs
from brandtally.operators.skew import join_lookup
from brandtally.runtime import checkpoint, local_table


def _last_runs(runs: DataFrame, *columns: str) -> DataFrame:
    return latest_runs(runs).select(
        "source", *(col(c).alias(f"last_{c}") for c in columns)
    )


def source_status(
    facts: DataFrame,
    runs: DataFrame,
    settings: DataFrame,
    today: date,
    catalog: Catalog = BUILT_IN,
) -> DataFrame:
    """Return the status, freshness and latest run of each source in the catalog.

    Freshness is only reported for active sources, meaning those with a tracked account.
    """
    all_sources = local_table(
        facts.sparkSession, [[source.name] for source in catalog], "source string"
    )
    active_sources = settings.select("source", lit(True).alias("active")).distinct()
    is_active = col("active")
    lag_days = days_behind(col("source"), col("latest_date"), today, catalog)
    return (
        all_sources.join(active_sources, "source", "left")
        .join(
            aggregate_date_spans(filter_core_rows(facts), ["source"]), "source", "left"
        )
        .join(
            _last_runs(runs, "status", "started_at", "rows_written"), "source", "left"
        )
        .select(
            "source",
            when(is_active, "active").otherwise("inactive").alias("status"),
            coalesce("row_count", lit(0)).alias("row_count"),
            "latest_date",
            when(is_active, lag_days).alias("days_behind"),
            when(is_active, freshness(lag_days)).alias("freshness"),
            when(is_active, freshness_label(lag_days)).alias("freshness_label"),
            "last_status",
            "last_started_at",
            "last_rows_written",
        )
    )


def account_health(
    facts: DataFrame,
    runs: DataFrame,
    settings: DataFrame,
    today: date,
    catalog: Catalog = BUILT_IN,
) -> DataFrame:
    """Return the date span, gaps, freshness, owner and latest source run for each account name.

    A source with runs but no data gets one row, so sources that always fail are still visible.
    """
    owners = settings.select(*ACCOUNT_KEY, "owner")
    lag_days = days_behind(col("source"), col("latest_date"), today, catalog)
    history = checkpoint(account_history(facts))
    accounts = history.join(owners, list(ACCOUNT_KEY), "left").select(
        *ACCOUNT_KEY,
        "account_name",
        "row_count",
        "first_date",
        "latest_date",
        size("missing").cast("bigint").alias("gap_days"),
        lag_days.alias("days_behind"),
        freshness(lag_days).alias("freshness"),
        coalesce("owner", lit(DEFAULT_LOGIN)).alias("owner"),
    )
    last_runs = _last_runs(runs, "status", "started_at")
    sources_without_data = last_runs.join(
        history.select("source").distinct(), "source", "left_anti"
    )
    accounts_with_runs = join_lookup(
        accounts, last_runs, ["source"], ["account_id"], count_in=settings
    )
    return accounts_with_runs.unionByName(
        sources_without_data, allowMissingColumns=True
    )


def report_catalog(
    facts: DataFrame, sources: Sequence[str] = (), catalog: Catalog = BUILT_IN
) -> DataFrame:
    """List each declared report with its fields, loaded row count and date span."""
    report_definitions = local_table(
        facts.sparkSession,
        [
            (
                source.name,
                report.name,
                report.description,
                ",".join(("date", *report.dimensions, *report.tags)),
                ",".join((*report.metrics, *report.non_additive)),
            )
            for source, report in catalog.shapes(sources)
        ],
        "source string, report string, description string, dimensions string, metrics string",
    )
    return report_definitions.join(
        report_spans(facts), ["source", "report"], "left"
    ).fillna(0, "row_count")


def report_fields(
    spark: SparkSession, source: str, report: str = CORE, catalog: Catalog = BUILT_IN
) -> DataFrame:
    """List a report's fields with their native platform name, role and storage location."""
    source_definition = catalog.source(source)
    report_definition = source_definition.report(report)
    fields_by_role = {
        "dimension": ("date", *report_definition.dimensions),
        "tag": report_definition.tags,
        "metric": report_definition.metrics,
        "non_additive": report_definition.non_additive,
    }
    core_columns = {*CORE_DIMENSIONS, *CORE_METRICS}
    fields = [
        (
            name,
            source_definition.native(name),
            role,
            "column" if name in core_columns else "extras",
        )
        for role, names in fields_by_role.items()
        for name in names
    ]
    return local_table(
        spark, fields, "name string, native string, role string, stored_in string"
    )
