"""Jobs that ingest raw report pages and connector lines as fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, isnull, map_filter, map_keys, sort_array

from brandtally.facts import FACT_COLUMNS, extra, metric
from brandtally.operators import load_checks
from brandtally.operators.validation import accepted
from brandtally.plans.loading import quarantine_rejected_rows
from brandtally.queries.agency import new_warehouse
from brandtally.runtime import scratch_folder, union_by_name
from brandtally.sources import paging
from brandtally.sources.connector_lines import validate_lines
from brandtally.sources.layouts import LAYOUTS
from brandtally.sources.pages import validate_pages, complete_loads, get_load_pages
from brandtally.sources.staging import StagedRows
from brandtally.sources.tables import Tables
from brandtally.storage.quarantine import QUARANTINE_COLUMNS


def _complete_pages(tables: Tables, source: str) -> DataFrame:
    return get_load_pages(
        complete_loads(tables["report_loads"], source), tables["report_pages"]
    )


def paged_extract(
    spark: SparkSession, folder: str, records_folder: str | None = None
) -> DataFrame:
    """Write the records from each tracked account's pages and return the read progress per load."""
    tables = Tables(spark, folder)
    page_supplier = paging.landed_pages(tables["report_pages"])
    loads = tables["report_loads"]
    settings = tables["account_settings"]
    extracts = paging.read_extracts(loads, settings, page_supplier)
    extracts.deliver(records_folder or scratch_folder(spark, "records"))
    return extracts.progress


def normalize_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Convert valid connector lines to fact rows, with their extras keys and three extras columns."""
    rows = accepted(validate_lines(Tables(spark, folder)["connector_rows"]))
    populated_keys = map_keys(map_filter("extras", lambda _, value: value.isNotNull()))
    leading_columns = ("line_id", "source", "report")
    return rows.select(
        *leading_columns,
        *(name for name in FACT_COLUMNS if name not in (*leading_columns, "extras")),
        array_join(sort_array(populated_keys), ",").alias("extras_keys"),
        extra("query").alias("query"),
        extra("note").alias("note"),
        metric("position").alias("position"),
    )


def validate_rows(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Validate connector lines and quarantine invalid ones. If `strict`, fail on any invalid line."""
    tables = Tables(spark, folder)
    lines = validate_lines(tables["connector_rows"])
    staged = StagedRows.write(lines, ["line_id", *QUARANTINE_COLUMNS])
    quarantine_rejected_rows(
        staged, new_warehouse(tables).quarantine, "connector-rows", strict
    )
    is_valid = isnull("reject_reason").alias("valid")
    return staged.checked.select(
        "line_id", "source", "report", is_valid, "reject_reason"
    )


def sum_conversion_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each Meta Ads campaign's conversions for three sets of action types."""
    action_types = {
        "default_conversions": None,
        "purchases": ["purchase", "omni_purchase"],
        "link_clicks": ["link_click"],
    }
    return load_checks.action_totals(
        _complete_pages(Tables(spark, folder), "meta_ads"), action_types
    )


def other_bucket_loss(spark: SparkSession, folder: str) -> DataFrame:
    """What each web load loses when the platform's overflow bucket is dropped."""
    return load_checks.overflow_loss(_complete_pages(Tables(spark, folder), "ga4"))


def load_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run every complete load and count its records by reject reason (null if accepted)."""
    tables = Tables(spark, folder)
    keys = ["load_id", "source", "report"]
    validated = (
        validate_pages(_complete_pages(tables, source), layout).select(
            *keys, "reject_reason"
        )
        for source, layout in LAYOUTS.items()
    )
    return load_checks.rejection_summary(union_by_name(*validated), keys)
