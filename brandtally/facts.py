"""The unified fact schema: fixed, typed core columns and an `extras` map for all other fields.

All reports from all sources share this schema. Each report has its own grain, so metrics must never
be aggregated across reports; the `core` report holds a source's exact totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, from_json, lit, when
from pyspark.sql.types import StringType

from brandtally.functions.parsing import parse_json_map_lossless, to_number
from brandtally.runtime import built_once

CORE = "core"

ACCOUNT_KEY = ("source", "account_id")
COMMON_DIMENSIONS = ("date", "source", "account_id", "account_name")
CORE_DIMENSIONS = (*COMMON_DIMENSIONS, "campaign_id", "campaign")
COUNT_METRICS = ("impressions", "clicks", "sessions", "users")
AMOUNT_METRICS = ("spend", "conversions", "conversion_value")
CORE_METRICS = (*COUNT_METRICS, *AMOUNT_METRICS)

FACT_TYPES = {
    "date": "date",
    "source": "string",
    "report": "string",
    "account_id": "string",
    "account_name": "string",
    "campaign_id": "string",
    "campaign": "string",
    "impressions": "bigint",
    "clicks": "bigint",
    "spend": "double",
    "conversions": "double",
    "conversion_value": "double",
    "sessions": "bigint",
    "users": "bigint",
    "extras": "map<string,string>",
}
FACT_COLUMNS = tuple(FACT_TYPES)
FACT_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in FACT_TYPES.items())


def parse_extras(facts_df: DataFrame, dimensions: Sequence[str] = ()) -> DataFrame:
    """Parse `extras` from a JSON string into a map. Queries that don't use it incur no parsing cost.

    Numbers in scientific notation are expanded so they can be summed. Values for keys listed in
    `dimensions` keep their original notation, because grouping and filtering use the stored string.
    """
    if not isinstance(facts_df.schema["extras"].dataType, StringType):
        return facts_df
    return facts_df.withColumn("extras", _parse_extras_column(*dimensions))


@built_once
def _parse_extras_column(*as_spelled: str) -> Column:
    extras_json = col("extras")
    parsed = parse_json_map_lossless(
        extras_json, lambda json: from_json(json, FACT_TYPES["extras"]), as_spelled
    )
    # Skip empty objects: most core rows have no extras, and parser setup costs more than parsing.
    return when(extras_json == "{}", create_map()).otherwise(parsed)


def report_name() -> Column:
    """Return the report name, defaulting to `core` for legacy rows that predate the report column."""
    return coalesce("report", lit(CORE)).alias("report")


@built_once
def in_report(report: str, source: str | None = None) -> Column:
    """Return a filter on report and optional source that supports predicate pushdown."""
    condition = col("report") == report
    if report == CORE:
        condition |= col("report").isNull()
    return condition if source is None else (col("source") == source) & condition


def filter_core_rows(facts_df: DataFrame, source: str | None = None) -> DataFrame:
    """Return the `core` report rows, which hold exact totals, optionally filtered by source."""
    return facts_df.filter(in_report(CORE, source))


@built_once
def extra(key: str) -> Column:
    """Return the string value for `key` in `extras`, or null if the key is missing."""
    return col("extras")[key]


def dimension(name: str) -> Column:
    """Resolve a dimension to its core column or `extras` entry."""
    return col(name) if name in CORE_DIMENSIONS else extra(name)


@built_once
def metric(name: str) -> Column:
    """Resolve a metric to its core column or `extras` entry. Non-numeric extras values become null."""
    return col(name) if name in CORE_METRICS else to_number(extra(name))
