"""Jobs that export query results to files and return the data read back from them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, coalesce, count, lit
from pyspark.sql.types import StructField, StructType

from brandtally.operators.client_reports import AD_SOURCES
from brandtally.plans import saved_exports
from brandtally.plans.saved_exports import ExportOutcome
from brandtally.queries.agency import CATALOG, TODAY, ask, new_warehouse
from brandtally.runtime import local_table, union_by_name
from brandtally.sources.tables import Tables


def export_csv(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Export year-to-date daily ad spend by campaign as CSV."""
    tables = Tables(spark, folder)
    fields = ("campaign", "spend", "date", "account_name", "clicks")
    rows = ask(tables, today, *fields, sources=AD_SOURCES, date_preset="ytd").rows
    return new_warehouse(tables).exports.write("ad_spend.csv", rows).read()


def export_json(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Export the last 90 days of landing page metrics as JSON records that include the date range."""
    tables = Tables(spark, folder)
    fields = ("date", "account_id", "landing_page", "sessions", "new_users")
    options = {"report": "landing_pages", "sources": "ga4", "date_preset": "last_90d"}
    result = ask(tables, today, *fields, **options)
    exports = new_warehouse(tables).exports
    return exports.write("landing_pages.json", result.with_range(), "json").read()


def refresh_exports(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Write every saved export and return its status with a summary of its output files."""
    tables = Tables(spark, folder)
    facts = tables["daily_facts"]
    target = new_warehouse(tables).exports
    exports = saved_exports.read_saved_exports(tables["saved_exports"])
    outcomes = saved_exports.refresh_exports(
        lambda *_: facts, target, exports, today, CATALOG
    )

    statuses = local_table(
        spark,
        map(_status, outcomes),
        "export_id bigint, ok boolean, file_name string, header string,"
        " row_count bigint, metric_total double",
    )
    summaries = (
        _summarize_export_files(outcome) for outcome in outcomes if outcome.written
    )
    per_export = union_by_name(statuses, *summaries).groupBy("export_id")
    return per_export.agg(
        *(F.max(name).alias(name) for name in ("ok", "file_name", "header")),
        *(F.sum(name).alias(name) for name in ("row_count", "metric_total")),
    )


def _status(outcome: ExportOutcome) -> tuple:
    export = outcome.export
    if outcome.written is None:
        return export.export_id, False, None, None, None, None
    return (
        export.export_id,
        True,
        export.file_name,
        ",".join(export.field_names),
        0,
        None,
    )


def _summarize_export_files(outcome: ExportOutcome) -> DataFrame:
    """Read an export's files and return the row count and the sum of all metric values.

    Columns are read by position, because a saved query may list a field twice.
    """
    fields = outcome.written.schema.fields
    metrics = outcome.export.metrics(CATALOG)
    positional_schema = StructType(
        [StructField(f"c{i}", f.dataType) for i, f in enumerate(fields)]
    )
    sums = [
        F.sum(f"c{i}").cast("double") for i, f in enumerate(fields) if f.name in metrics
    ]
    null_double = lit(None).cast("double")
    total = aggregate(
        array(null_double, *sums), null_double, lambda acc, x: coalesce(acc + x, acc, x)
    )
    return outcome.written.read(positional_schema).agg(
        lit(outcome.export.export_id).alias("export_id"),
        count("*").alias("row_count"),
        total.alias("metric_total"),
    )
