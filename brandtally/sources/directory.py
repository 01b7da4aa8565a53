"""Parse listings of the accounts that each login can access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from brandtally.catalog import GA4, GSC
from brandtally.functions.parsing import parse_json

LISTED_SOURCES = (GA4.name, GSC.name)

_PROPERTY_TREE_SCHEMA = (
    "struct<accountSummaries: array<struct<displayName: string,"
    " propertySummaries: array<struct<property: string, displayName: string>>>>>"
)
_SITE_LIST_SCHEMA = (
    "struct<siteEntry: array<struct<siteUrl: string, permissionLevel: string>>>"
)


def listed_accounts(listings: DataFrame) -> DataFrame:
    """Parse raw listings into distinct `login`, `source`, `account_id`, `name` and `parent` rows.

    Malformed payloads and entries without an ID are skipped. A missing name or parent defaults to
    an empty string.
    """

    def explode_entries(source: str, schema: str, array_field: str) -> DataFrame:
        entries: Column = parse_json(col("payload"), schema, exact_numbers=False)[
            array_field
        ]
        source_listings = listings.filter(col("source") == source)
        return source_listings.select(
            "login", "source", explode(entries).alias("entry")
        )

    properties = (
        explode_entries(GA4.name, _PROPERTY_TREE_SCHEMA, "accountSummaries")
        .select(
            "login", "source", "entry.displayName", explode("entry.propertySummaries")
        )
        .selectExpr(
            "login",
            "source",
            "substring_index(col.property, '/', -1) AS account_id",
            "col.displayName AS name",
            "displayName AS parent",
        )
    )
    sites = explode_entries(GSC.name, _SITE_LIST_SCHEMA, "siteEntry").selectExpr(
        "login",
        "source",
        "entry.siteUrl AS account_id",
        "entry.siteUrl AS name",
        "entry.permissionLevel AS parent",
    )
    accounts = properties.unionByName(sites).filter(col("account_id") != "")
    return accounts.fillna("", ["name", "parent"]).distinct()
