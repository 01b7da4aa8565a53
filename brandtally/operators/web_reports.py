"""Web reports computed from raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    explode_outer,
    inline,
    isnotnull,
    to_date,
    try_divide,
    when,
)

from brandtally.catalog import GA4
from brandtally.dates import DateRange
from brandtally.facts import metric, report_name
from brandtally.functions.days import trunc_to_week
from brandtally.operators.report_rows import (
    dimension_slot_names,
    to_facts,
    explode_by_report,
)
from brandtally.operators.sessions import DEFAULT_RULES, USER_KEY, WebRules, sessions
from brandtally.operators.skew import (
    HOT_KEY_COLUMN,
    HotKeys,
    select_with_hot_flag,
    transform_by_key,
    repartition_by_key,
)
from brandtally.runtime import union_by_name

EVENT_REPORTS = (GA4.report("pages"), GA4.report("events"))
SESSION_REPORTS = tuple(report for report in GA4.reports if report not in EVENT_REPORTS)


def session_reports(
    sessions_df: DataFrame, hot_users: HotKeys | None = None
) -> DataFrame:
    """Build the six session-scoped daily reports as fact rows from the output of `sessions`.

    Each session is counted once per report, under its start date and entry attributes, so every
    breakdown sums to the core report. Pass the same `hot_users` that was passed to `sessions` to
    aggregate with the partition count used for sessionization.
    """
    is_first_session = col("session_no") == 1
    event_count = hot_users.table_rows if hot_users else 0
    # Partitioning by user avoids a separate shuffle for the distinct user count.
    enriched_df = repartition_by_key(sessions_df, USER_KEY, event_count).withColumns(
        {
            "date": to_date("started_at"),
            "visitor_type": when(is_first_session, "new").otherwise("returning"),
        }
    )
    report_df = (
        explode_by_report(enriched_df, SESSION_REPORTS)
        .groupBy("report", "date", "account_id", *dimension_slot_names(SESSION_REPORTS))
        .agg(
            count("*").alias("sessions"),
            count_distinct("user_id").alias("users"),
            count_if(is_first_session).alias("new_users"),
            count_if("engaged").alias("engaged_sessions"),
            F.sum("pageviews").alias("pageviews"),
            F.sum("conversions").alias("conversions"),
            F.sum("revenue").alias("conversion_value"),
        )
    )
    return to_facts(report_df, GA4, SESSION_REPORTS)


def event_reports(
    events: DataFrame, rules: WebRules = DEFAULT_RULES, hot_users: HotKeys | None = None
) -> DataFrame:
    """Build the daily page and event reports as fact rows, including events with no user ID."""
    group_cols = ["report", "date", "account_id", *dimension_slot_names(EVENT_REPORTS)]
    agg_exprs = rules.event_totals()
    metric_names = ("events", "pageviews", "conversions", "engagement_seconds")

    def aggregate_by_user(user_events: DataFrame) -> DataFrame:
        exploded_df = explode_by_report(user_events.distinct(), EVENT_REPORTS)
        return exploded_df.groupBy(*group_cols, "user_id").agg(
            *(agg_exprs[n].alias(n) for n in metric_names)
        )

    event_date = to_date("ts").alias("date")
    projected_df = select_with_hot_flag(
        events, "event_id", event_date, *USER_KEY, "event", "page", "engagement_seconds"
    )
    report_df = (
        transform_by_key(projected_df, USER_KEY, aggregate_by_user, hot=hot_users)
        .groupBy(*group_cols)
        .agg(
            count("user_id").alias("users"),
            *(F.sum(name).alias(name) for name in metric_names),
        )
    )
    return to_facts(report_df, GA4, EVENT_REPORTS)


def web_reports(
    events: DataFrame, rules: WebRules = DEFAULT_RULES, hot_users: HotKeys | None = None
) -> DataFrame:
    """Build all eight daily web reports as fact rows."""
    if HOT_KEY_COLUMN not in events.columns:
        hot_users = hot_users or HotKeys.of(events, USER_KEY)
    session_facts = session_reports(sessions(events, rules, hot_users), hot_users)
    return session_facts.unionByName(event_reports(events, rules, hot_users))


def reconcile_with_events(
    facts: DataFrame, events: DataFrame, dates: DateRange
) -> DataFrame:
    """Compare platform totals (`reported`) with raw event totals (`counted`) by account and report.

    The metric is sessions, or events for reports without sessions. A `ratio` far from that of other
    accounts suggests a tracking tag that is missing, blocked or firing twice on one side.
    """
    is_event_report = col("report").isin([report.name for report in EVENT_REPORTS])
    metric_value = when(is_event_report, metric("events")).otherwise(col("sessions"))
    facts_by_side = {
        "reported": facts.filter(col("source") == GA4.name),
        "counted": web_reports(events),
    }
    metric_dfs = (
        df.withColumn("report", report_name())
        .filter(dates.holds() & col("report").isin(GA4.report_names))
        .select("account_id", "report", metric_value.alias(side))
        for side, df in facts_by_side.items()
    )
    sum_exprs = (F.sum(side).alias(side) for side in facts_by_side)
    totals = union_by_name(*metric_dfs).groupBy("account_id", "report").agg(*sum_exprs)
    return totals.withColumn("ratio", try_divide(*facts_by_side))


def event_catalog(events: DataFrame) -> DataFrame:
    """Return usage and distinct value counts for each account, event name and parameter key.

    Events with no parameter keys are grouped under a null `param`. Values are counted separately
    from events to keep long parameter strings out of the shuffle that deduplicates events.
    """
    group_cols = ["account_id", "event", "param"]

    def aggregate_by_user(user_events: DataFrame) -> DataFrame:
        return (
            user_events.distinct()
            .withColumn("param", explode_outer("keys"))
            .groupBy(*group_cols, "user_id")
            .agg(
                count("*").alias("events"),
                F.min("ts").alias("from"),
                F.max("ts").alias("to"),
            )
        )

    param_keys = array_distinct(array_compact("params.key")).alias("keys")
    usage = transform_by_key(
        select_with_hot_flag(events, "event_id", "ts", *USER_KEY, "event", param_keys),
        USER_KEY,
        aggregate_by_user,
    )
    param_values = (
        events.select("account_id", "event", inline("params").alias("param", "value"))
        .filter(isnotnull("param"))
        .distinct()
    )
    return (
        usage.unionByName(param_values, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.sum("events").alias("events"),
            count("user_id").alias("users"),
            count("value").alias("distinct_values"),
            F.min("from").alias("first_seen"),
            F.max("to").alias("last_seen"),
        )
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users first seen in the same week."""
    cohort_activity = (
        events.filter(isnotnull("user_id"))
        .groupBy(*USER_KEY)
        .agg(collect_set(trunc_to_week("ts")).alias("weeks"))
        .select("account_id", array_min("weeks").alias("cohort_week"), "weeks")
        .select("account_id", "cohort_week", explode("weeks").alias("week"))
        .groupBy("account_id", "cohort_week", "week")
        .agg(count("*").alias("active_users"))
    )
    # Every user is active in their cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(
        Window.partitionBy("account_id", "cohort_week")
    )
    return cohort_activity.select(
        "account_id",
        "cohort_week",
        (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        cohort_size.alias("cohort_users"),
        "active_users",
        (col("active_users") / cohort_size).alias("retention"),
    )
