"""Build search reports from raw impressions and maintain the branded tag on stored queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    grouping_id,
    isnotnull,
    lit,
    map_concat,
    map_filter,
    min_by,
    struct,
    try_divide,
    when,
)

from brandtally.catalog import GSC, Report
from brandtally.facts import extra, in_report
from brandtally.functions.aggregates import total
from brandtally.functions.text import is_branded, term_index
from brandtally.operators.report_rows import to_facts
from brandtally.operators.skew import join_lookup
from brandtally.runtime import built_once

QUERIES = "queries"


def search_totals(impressions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute clicks, impressions, CTR and mean position per group, without deduplicating."""
    return impressions.groupBy(*keys).agg(*_search_aggregates())


def _search_aggregates() -> tuple[Column, ...]:
    return (
        count_if("clicked").alias("clicks"),
        count("*").alias("impressions"),
        try_divide(count_if("clicked"), count("*")).alias("ctr"),
        avg("position").alias("position"),
    )


def account_labels_and_terms(settings: DataFrame, source: str) -> DataFrame:
    """Return the `label` and brand `term_index` for each of a source's tracked accounts."""
    return settings.filter(col("source") == source).select(
        "account_id", "label", _indexed_terms()
    )


@built_once
def _indexed_terms() -> Column:
    return term_index(col("brand_terms")).alias("term_index")


@built_once
def branded_by_site(query: str) -> Column:
    """Apply `is_branded` to the column named by `query`. Rows need their site's `term_index`."""
    return is_branded(col(query), col("term_index"))


def with_site_settings(
    df: DataFrame,
    settings: DataFrame,
    salt_columns: Sequence[str | Column],
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Add each site's `label` and `term_index` via `join_lookup`; null for untracked sites."""
    sites = account_labels_and_terms(settings, GSC.name)
    return join_lookup(df, sites, ["account_id"], salt_columns, count_in=count_in)


def search_reports(impressions: DataFrame, settings: DataFrame) -> DataFrame:
    """Build the five daily search reports as fact rows, using one scan and one aggregation.

    Anonymised queries count in every report except `queries`. Brand terms are matched after
    aggregation, so matching runs once per query and day instead of once per impression.
    """
    daily_keys = ["date", "account_id"]
    dimensions = GSC.dimensions

    def get_grouping_id(report: Report) -> int:
        """Return a bitmask of the omitted dimensions, with the last dimension as the lowest bit."""
        return int(
            "".join("0" if name in report.dimensions else "1" for name in dimensions), 2
        )

    grouping_sets = [[*daily_keys, *report.dimensions] for report in GSC.reports]
    report_cases = (
        when(grouping_id() == get_grouping_id(report), report.name)
        for report in GSC.reports
    )
    is_query = col("report") == QUERIES
    totals = (
        impressions.groupingSets(grouping_sets, *daily_keys, *dimensions)
        .agg(coalesce(*report_cases).alias("report"), *_search_aggregates())
        .withColumn("dim1", coalesce(*dimensions))
        .filter(~is_query | isnotnull("dim1"))
        .drop(*dimensions)
    )
    branded = when(is_query, branded_by_site("dim1"))
    with_terms = with_site_settings(
        totals, settings, ["date", "dim1"], count_in=impressions
    )
    return to_facts(with_terms.withColumn("branded", branded), GSC, GSC.reports)


def query_page_map(impressions: DataFrame) -> DataFrame:
    """Return the top page and the number of competing pages for each site and query."""
    valid_impressions = impressions.filter(isnotnull("query") & isnotnull("page"))
    sort_key = struct(-col("clicks"), -col("impressions"), "page")
    return (
        search_totals(valid_impressions, ["account_id", "query", "page"])
        .groupBy("account_id", "query")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum("impressions").alias("impressions"),
            count("*").alias("pages"),
            min_by(struct("page", "clicks", "impressions", "position"), sort_key).alias(
                "best"
            ),
        )
        .selectExpr(
            "account_id",
            "query",
            "clicks",
            "impressions",
            "pages",
            "best.page AS best_page",
            "best.clicks AS best_clicks",
            "best.impressions / impressions AS best_share",
            "best.position AS best_position",
        )
    )


def retag_branded(facts: DataFrame, settings: DataFrame) -> DataFrame:
    """Return stored search query rows with `branded` recomputed from each site's current terms."""
    query_rows = facts.filter(in_report(QUERIES, GSC.name))
    tag = branded_by_site("extras.query").cast("string")
    other_extras = map_filter("extras", lambda key, _: key != "branded")
    new_tag = map_filter(
        create_map(lit("branded"), tag), lambda _, value: value.isNotNull()
    )
    with_terms = with_site_settings(query_rows, settings, ["date", extra("query")])
    return with_terms.withColumn("extras", map_concat(other_extras, new_tag)).select(
        *facts.columns
    )


def branded_tag_changes(facts: DataFrame, settings: DataFrame) -> DataFrame:
    """Recompute `branded` from current terms per site and query, counting rows it would change."""
    query_rows = facts.filter(in_report(QUERIES, GSC.name))
    group_columns = extra("query").alias("query"), extra("branded").alias("old_tag")
    stored_totals = query_rows.groupBy("account_id", *group_columns).agg(
        count("*").alias("row_count"),
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
    )
    tag_changed = ~col("old_tag").eqNullSafe(col("branded").cast("string"))
    return (
        with_site_settings(stored_totals, settings, ["query"], count_in=query_rows)
        .withColumn("branded", branded_by_site("query"))
        .groupBy("account_id", "query", "branded")
        .agg(
            F.sum("row_count").alias("row_count"),
            total(when(tag_changed, col("row_count"))).alias("changed_rows"),
            F.sum("clicks").alias("clicks"),
            F.sum("impressions").alias("impressions"),
        )
    )
