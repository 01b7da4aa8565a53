"""Recurring agency client reports built from the stored daily facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    date_sub,
    expr,
    isnotnull,
    lag,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from brandtally.catalog import GA4, GOOGLE_ADS, GSC, META_ADS
from brandtally.dates import DateRange
from brandtally.facts import (
    ACCOUNT_KEY,
    CORE,
    filter_core_rows,
    extra,
    in_report,
    metric,
)
from brandtally.functions.aggregates import any_of, sum_where, total
from brandtally.functions.days import trunc_to_month, trunc_to_week
from brandtally.functions.rates import rate
from brandtally.functions.text import page_path
from brandtally.operators.skew import join_lookup
from brandtally.runtime import with_columns_no_pushdown
from brandtally.sources.layouts import OVERFLOW_BUCKET

AD_SOURCES = (GOOGLE_ADS.name, META_ADS.name)
ORGANIC_CHANNEL = "Organic Search"


def _is_tagged_branded() -> Column:
    return extra("branded") == "true"


def branded_split(facts: DataFrame, dates: DateRange) -> DataFrame:
    """Return each site's monthly search clicks, split into branded and non-branded.

    Query rows exclude anonymised searches, so non-branded clicks are the exact total minus the
    branded clicks rather than the sum of the rows tagged false.
    """
    is_total = in_report(CORE, GSC.name)
    is_query = in_report("queries", GSC.name)
    clicks = col("clicks")
    return (
        facts.filter(dates.holds() & (is_total | is_query))
        .groupBy("account_id", trunc_to_month("date").alias("month"))
        .agg(
            bool_or(is_total).alias("has_totals"),
            total(when(is_total, clicks)).alias("total_clicks"),
            total(when(is_query & _is_tagged_branded(), clicks)).alias(
                "branded_clicks"
            ),
        )
        .filter("has_totals")
        .drop("has_totals")
        .withColumns(
            {
                "non_branded_clicks": col("total_clicks") - col("branded_clicks"),
                "branded_share": try_divide("branded_clicks", "total_clicks"),
            }
        )
    )


def device_mix(facts: DataFrame, dates: DateRange) -> DataFrame:
    """Aggregate each account's web sessions or search clicks by lower-cased device name."""
    is_web = in_report("audience", GA4.name)
    traffic = when(is_web, col("sessions")).otherwise(col("clicks"))
    by_device = (
        facts.filter(dates.holds() & (is_web | in_report("devices", GSC.name)))
        .groupBy(*ACCOUNT_KEY, lower(extra("device")).alias("device"))
        .agg(total(traffic).alias("traffic"))
    )
    account_total = F.sum("traffic").over(Window.partitionBy(*ACCOUNT_KEY))
    return by_device.withColumn("share", try_divide("traffic", account_total))


def new_vs_returning(facts: DataFrame) -> DataFrame:
    """Return each account's weekly sessions for new, returning and unclassified visitors."""
    visitor_type = coalesce(extra("visitor_type"), lit(""))
    sessions = col("sessions")
    returning = total(when(visitor_type == "returning", sessions))
    return (
        facts.filter(in_report("visitors", GA4.name))
        .groupBy("account_id", trunc_to_week("date").alias("week"))
        .agg(
            total(when(visitor_type == "new", sessions)).alias("new_sessions"),
            returning.alias("returning_sessions"),
            total(when(~visitor_type.isin("new", "returning"), sessions)).alias(
                "other_sessions"
            ),
            try_divide(returning, F.sum(sessions)).alias("returning_share"),
            # Count distinct days with a weekday bitmap to avoid a second shuffle.
            expr("bit_count(bit_or(shiftleft(1, weekday(date))))").alias(
                "days_with_data"
            ),
        )
    )


def search_position_trend(facts: DataFrame) -> DataFrame:
    """Return each page's weekly search position along with the previous week's.

    Stored positions are non-additive daily means, so they are averaged, weighted by impressions.
    """
    weight = when(isnotnull("position") & (col("impressions") > 0), col("impressions"))
    pages = facts.filter(in_report("pages", GSC.name))
    weekly = (
        with_columns_no_pushdown(pages, page=extra("page"), position=metric("position"))
        .filter(isnotnull("page"))
        .groupBy("account_id", "page", trunc_to_week("date").alias("week"))
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum("impressions").alias("impressions"),
            try_divide(F.sum(col("position") * weight), F.sum(weight)).alias(
                "position"
            ),
        )
    )
    page_window = Window.partitionBy("account_id", "page").orderBy("week")
    is_consecutive = lag("week").over(page_window) == date_sub("week", 7)
    prev_position = when(is_consecutive, lag("position").over(page_window))
    return weekly.withColumn("position_prev", prev_position)


def campaign_performance(facts: DataFrame) -> DataFrame:
    """Return lifetime spend and performance metrics for each ad campaign, with its latest name."""
    campaign_key = [*ACCOUNT_KEY, "campaign_id"]
    output_metrics = ("impressions", "clicks", "spend", "conversions")
    sums = [F.sum(name).alias(name) for name in (*output_metrics, "conversion_value")]
    latest_name = F.max(when(isnotnull("campaign"), struct("latest_date", "campaign")))
    # Grouping by name first keeps the large aggregate on fixed-width values, so it needs no sort.
    return (
        filter_core_rows(facts)
        .filter(col("source").isin(*AD_SOURCES))
        .groupBy(*campaign_key, "campaign")
        .agg(
            F.min("date").alias("first_date"), F.max("date").alias("latest_date"), *sums
        )
        .groupBy(*campaign_key)
        .agg(
            latest_name["campaign"].alias("campaign"),
            F.min("first_date").alias("first_date"),
            F.max("latest_date").alias("latest_date"),
            *sums,
        )
        .select(
            *campaign_key,
            "campaign",
            "first_date",
            "latest_date",
            *output_metrics,
            rate(col("clicks"), col("impressions")).alias("ctr"),
            try_divide("spend", "conversions").alias("cost_per_conversion"),
            try_divide("conversion_value", "spend").alias("return_on_spend"),
        )
    )


def _account_brands(settings: DataFrame) -> DataFrame:
    return settings.filter(col("label") != "").select(
        *ACCOUNT_KEY, lower("label").alias("brand")
    )


def brand_monthly_report(
    facts: DataFrame, settings: DataFrame, dates: DateRange
) -> DataFrame:
    """Aggregate each brand's web, organic, search and ad metrics by month.

    A brand is the lower-cased label shared by its accounts. Each metric is summed from a single
    report, and all metrics are computed in one scan.
    """
    is_web = in_report(CORE, GA4.name)
    is_channel = in_report("channels", GA4.name)
    is_search = in_report(CORE, GSC.name)
    is_query = in_report("queries", GSC.name)
    is_ad = in_report(CORE) & col("source").isin(*AD_SOURCES)
    metrics = {
        "sessions": (is_web, "sessions"),
        "web_conversions": (is_web, "conversions"),
        "organic_sessions": (
            is_channel & (extra("channel") == ORGANIC_CHANNEL),
            "sessions",
        ),
        "search_clicks": (is_search, "clicks"),
        "branded_clicks": (is_query & _is_tagged_branded(), "clicks"),
        "ad_clicks": (is_ad, "clicks"),
        "ad_spend": (is_ad, "spend"),
    }
    by_account = (
        facts.filter(
            dates.holds() & any_of([is_web, is_channel, is_search, is_query, is_ad])
        )
        .groupBy(*ACCOUNT_KEY, trunc_to_month("date").alias("month"))
        .agg(
            bool_or(in_report(CORE)).alias("has_totals"),
            *(
                sum_where(condition, col(column)).alias(name)
                for name, (condition, column) in metrics.items()
            ),
        )
    )
    return (
        by_account.join(_account_brands(settings), list(ACCOUNT_KEY))
        .groupBy("brand", "month")
        .agg(
            bool_or("has_totals").alias("has_totals"),
            *(F.sum(n).alias(n) for n in metrics),
        )
        .filter("has_totals")
        .drop("has_totals")
    )


def organic_pages(facts: DataFrame, settings: DataFrame, dates: DateRange) -> DataFrame:
    """Combine each brand's search and organic landing page metrics by `path`.

    Each row has a page's search impressions and clicks, the organic sessions that landed on it and
    their conversions. A page in only one source has nulls for the other. Both are read in one scan.
    """
    is_search = in_report("pages", GSC.name)
    is_web = in_report("landing_pages", GA4.name)
    metrics = {
        "impressions": is_search,
        "clicks": is_search,
        "sessions": is_web,
        "conversions": is_web,
    }
    is_organic = extra("channel") == ORGANIC_CHANNEL
    filtered = facts.filter(dates.holds() & (is_search | is_web))
    url = when(is_search, extra("page")).when(is_organic, extra("landing_page"))
    by_account = (
        with_columns_no_pushdown(filtered, url=url)
        .filter(~col("url").isin("", OVERFLOW_BUCKET))
        .groupBy(*ACCOUNT_KEY, page_path(col("url")).alias("path"))
        .agg(
            *(
                sum_where(condition, col(name)).alias(name)
                for name, condition in metrics.items()
            )
        )
    )
    return (
        join_lookup(
            by_account,
            _account_brands(settings),
            ACCOUNT_KEY,
            ["path"],
            "inner",
            count_in=filtered,
        )
        .groupBy("brand", "path")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .withColumn("conversion_rate", rate(col("conversions"), col("sessions")))
    )


def paid_traffic(facts: DataFrame, settings: DataFrame) -> DataFrame:
    """Combine ad metrics with web sessions, conversions and revenue by brand, month and campaign.

    Ad and web rows are matched on the exact campaign name; unnamed campaigns match no sessions.
    Both are summed in one aggregate to avoid join fan-out, so a session counts once no matter how
    many ad accounts or platforms use the name.
    """
    is_ad = col("source").isin(*AD_SOURCES)
    is_web = (col("source") == GA4.name) & (col("campaign") != "")
    metrics = {
        "clicks": (is_ad, "clicks"),
        "spend": (is_ad, "spend"),
        "ad_conversions": (is_ad, "conversions"),
        "sessions": (is_web, "sessions"),
        "web_conversions": (is_web, "conversions"),
        "revenue": (is_web, "conversion_value"),
    }
    filtered = filter_core_rows(facts).filter(is_ad | is_web)
    by_account = filtered.groupBy(
        *ACCOUNT_KEY, trunc_to_month("date").alias("month"), "campaign"
    ).agg(
        *(
            sum_where(condition, col(column)).alias(name)
            for name, (condition, column) in metrics.items()
        )
    )
    group_keys = ["month", "campaign"]
    return (
        join_lookup(
            by_account,
            _account_brands(settings),
            ACCOUNT_KEY,
            group_keys,
            "inner",
            count_in=filtered,
        )
        .groupBy("brand", *group_keys)
        .agg(
            bool_or(is_ad).alias("has_ads"),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .filter("has_ads")
        .select(
            "brand",
            *group_keys,
            *metrics,
            try_divide("spend", "sessions").alias("cost_per_session"),
            try_divide("revenue", "spend").alias("return_on_spend"),
        )
    )
