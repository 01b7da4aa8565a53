"""Data quality jobs: completeness, freshness and reconciliation checks."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from brandtally.dates import resolve_range
from brandtally.facts import report_name
from brandtally.functions.aggregates import sum_where, total
from brandtally.operators import coverage, health, reconcile, runs
from brandtally.plans.backfill import CHUNK_DAYS
from brandtally.plans.repair import OVERFLOW_ROW, DUPLICATE_ROW, repair_facts
from brandtally.queries.agency import CATALOG, NOW, TODAY, new_warehouse, sync_window
from brandtally.runtime import scratch_folder, union_by_name
from brandtally.sources.tables import Tables
from brandtally.storage.published import PublishedTable, publish


def account_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the core row count and date range for every account name in the data."""
    return coverage.account_spans(Tables(spark, folder)["daily_facts"])


def account_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with missing days between their earliest and latest dates."""
    return coverage.history_gaps(Tables(spark, folder)["daily_facts"])


def date_gaps(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Find this year's missing dates for each report, at both account and source level."""
    return coverage.date_gaps(
        Tables(spark, folder)["daily_facts"], resolve_range(today, "ytd")
    )


def plan_gap_backfills(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return the backfill ranges needed to fill all gaps in each account's history."""
    facts = Tables(spark, folder)["daily_facts"]
    return coverage.backfill_ranges(facts, CHUNK_DAYS, sync_window(today).start)


def reconcile_overcounts(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Reconcile each breakdown against its account's core total over the sync window."""
    return reconcile.reconcile(Tables(spark, folder).facts, sync_window(today))


def validate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Find breakdowns that exceed their account's core total over all stored history."""
    return reconcile.validate_history(Tables(spark, folder).facts).findings


def overcount_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date ranges in which a breakdown overcounts."""
    return reconcile.overcount_periods(Tables(spark, folder).facts)


def duplicate_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find reports and accounts with duplicate rows at the report's grain."""
    return reconcile.find_duplicate_grains(Tables(spark, folder).facts, CATALOG)


def repair_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Remove overflow and duplicate rows from a fact table copy; summarize changes per report."""
    tables = Tables(spark, folder)
    original_df = tables["daily_facts"]
    table_copy = PublishedTable(
        spark, scratch_folder(spark, "facts"), original_df.schema
    )
    table_copy.overwrite(original_df)
    result = repair_facts(table_copy, new_warehouse(tables).quarantine, "repair")

    parts = {
        "before": original_df,
        "removed": result.removed,
        "after": table_copy.read(),
        "over_before": reconcile.validate_history(tables.facts).findings,
        "over_after": result.check.findings,
    }
    tagged_df = union_by_name(
        *(df.withColumn("part", lit(name)) for name, df in parts.items())
    )
    in_part = {name: col("part") == name for name in parts}
    reason = col("reject_reason")
    copies = col("copies")
    return tagged_df.groupBy("source", report_name(), "account_id").agg(
        count_if(in_part["before"]).alias("rows_before"),
        total(when(reason == OVERFLOW_ROW, copies)).alias("bucket_rows"),
        total(when(reason == DUPLICATE_ROW, copies)).alias("repeated_rows"),
        count_if(in_part["after"]).alias("rows_after"),
        *(
            sum_where(in_part["after"], col(n)).alias(n)
            for n in ("sessions", "clicks", "spend")
        ),
        *(bool_or(in_part[name]).alias(name) for name in ("over_before", "over_after")),
    )


def source_status(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return each known source's active status, row count, freshness and latest run."""
    tables = Tables(spark, folder)
    facts = tables["daily_facts"]
    settings = tables["account_settings"]
    return health.source_status(facts, tables["sync_runs"], settings, today, CATALOG)


def account_health(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return each account's date range, gaps, freshness and owner, with its source's latest run."""
    tables = Tables(spark, folder)
    facts = tables["daily_facts"]
    settings = tables["account_settings"]
    return health.account_health(facts, tables["sync_runs"], settings, today, CATALOG)


def report_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List every report with its fields and a summary of its loaded data."""
    return health.report_catalog(Tables(spark, folder)["daily_facts"], catalog=CATALOG)


def sync_status(spark: SparkSession, folder: str, now: datetime = NOW) -> DataFrame:
    """Return each source's latest run and whether a load is in progress."""
    return runs.sync_status(Tables(spark, folder)["sync_runs"], now)


def classify_stale_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the run log with crashed runs closed and return each run's final status."""
    corrected_df = runs.close_crashed_runs(Tables(spark, folder)["sync_runs"])
    published_df = publish(corrected_df, scratch_folder(spark, "sync-runs"))
    return published_df.select(
        "id", "source", "started_at", "finished_at", "status", "crashed"
    )


def load_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize successful, failed and crashed loads by source and month."""
    return runs.monthly_reliability(Tables(spark, folder)["sync_runs"])


def unsynced_ranges(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return each source's date ranges not covered by any successful run."""
    return runs.unsynced_ranges(Tables(spark, folder)["sync_runs"], today)
