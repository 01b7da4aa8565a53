"""Sessionize web events without sorting all of a user's events in one task.

Events are bucketed into time slots as long as the session gap. A user's events within a slot always
belong to the same session, so they are first aggregated into one *partial session*. Only partial
sessions are sorted per user. At the default gap there are at most 48 per user per day, even for a
crawler that sends a third of all events. Users that are not hot keys need only a single shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
)

from brandtally.functions.aggregates import total
from brandtally.functions.days import time_bucket
from brandtally.operators.skew import HotKeys, select_with_hot_flag, transform_by_key

USER_KEY = ("account_id", "user_id")
ATTRIBUTES = ("campaign", "channel", "traffic_source", "medium", "device", "country")
TOTAL_COLUMNS = ("events", "pageviews", "conversions", "engagement_seconds", "revenue")
SESSION_INPUT_COLUMNS = (
    "event_id",
    "ts",
    *USER_KEY,
    "event",
    "page",
    *ATTRIBUTES,
    "engagement_seconds",
    "revenue",
)
_LABEL_COLUMNS = ("session_no", "engaged")


@dataclass(frozen=True)
class WebRules:
    """Session timeout, engagement thresholds, and the page view and conversion event names."""

    gap_seconds: int = 30 * 60
    engaged_seconds: float = 10
    engaged_pageviews: int = 2
    page_view: str = "page_view"
    conversion_events: tuple[str, ...] = ("purchase", "form_submit", "call_click")

    def __post_init__(self) -> None:
        if self.gap_seconds < 1:
            raise ValueError("the session gap must be at least one second")

    @property
    def gap(self) -> timedelta:
        return timedelta(seconds=self.gap_seconds)

    def slot(self) -> Column:
        return time_bucket("ts", self.gap_seconds).alias("slot")

    def is_conversion(self) -> Column:
        return col("event").isin(list(self.conversion_events))

    def event_totals(self) -> dict[str, Column]:
        """Return the aggregate expression over events for each column in `TOTAL_COLUMNS`."""
        return {
            "events": count("*"),
            "pageviews": count_if(col("event") == self.page_view),
            "conversions": count_if(self.is_conversion()),
            "engagement_seconds": total("engagement_seconds"),
            "revenue": total("revenue"),
        }

    def is_engaged(
        self, seconds: Column, conversions: Column, pageviews: Column
    ) -> Column:
        # Use a tolerance so floating-point summation order cannot affect borderline sessions.
        meets_min_duration = seconds >= self.engaged_seconds - 1e-9
        return (
            meets_min_duration
            | (conversions > 0)
            | (pageviews >= self.engaged_pageviews)
        )


DEFAULT_RULES = WebRules()


def user_events(events: DataFrame) -> DataFrame:
    """Select the sessionization input columns from events with a non-null `user_id`."""
    return select_with_hot_flag(
        events.filter(isnotnull("user_id")), *SESSION_INPUT_COLUMNS
    )


def _slot_totals(
    events: DataFrame, rules: WebRules, *extra_aggregates: Column
) -> DataFrame:
    return events.groupBy(*USER_KEY, rules.slot()).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        *extra_aggregates,
        *(aggregate.alias(name) for name, aggregate in rules.event_totals().items()),
    )


def build_partial_sessions(
    events: DataFrame, rules: WebRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate deduplicated `user_events` into one partial session per user and time slot.

    Each partial session has its start and end times, first event and totals.
    """
    entry_event = struct(
        "ts", "event_id", col("page").alias("landing_page"), *ATTRIBUTES
    )
    return _slot_totals(events, rules, F.min(entry_event).alias("entry"))


def assign_session_numbers(
    partial_sessions: DataFrame, rules: WebRules = DEFAULT_RULES
) -> DataFrame:
    """Assign a `session_no` to each partial session. Partial sessions may overlap in time."""
    user_window = Window.partitionBy(*USER_KEY).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        col("started_at") > max_previous_end + rules.gap, lit(True)
    )
    flagged = partial_sessions.withColumn("opens", is_new_session)
    return flagged.withColumn(
        "session_no", count_if("opens").over(user_window).cast("int")
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, rules: WebRules = DEFAULT_RULES
) -> DataFrame:
    """Merge partial sessions into sessions.

    Each output row is itself a valid partial session, so later events can be merged incrementally.
    """
    return (
        assign_session_numbers(partial_sessions, rules)
        .groupBy(*USER_KEY, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.min("entry").alias("entry"),
            *(F.sum(name).alias(name) for name in TOTAL_COLUMNS),
        )
    )


def add_session_attributes(
    merged_sessions: DataFrame, rules: WebRules = DEFAULT_RULES
) -> DataFrame:
    """Flatten each merged session's entry attributes into columns and add the `engaged` flag."""
    is_engaged = rules.is_engaged(
        *map(col, ("engagement_seconds", "conversions", "pageviews"))
    )
    return merged_sessions.select(
        *(
            name
            for name in merged_sessions.columns
            if name not in ("entry", *TOTAL_COLUMNS)
        ),
        *(f"entry.{name}" for name in ("landing_page", *ATTRIBUTES)),
        *TOTAL_COLUMNS,
        is_engaged.alias("engaged"),
    )


def sessions(
    events: DataFrame, rules: WebRules = DEFAULT_RULES, hot_users: HotKeys | None = None
) -> DataFrame:
    """Return one row per session, attributed to its first event by `ts` and then `event_id`.

    A gap of more than `rules.gap` starts a new session. Sessions are not split at midnight.
    """

    def sessionize(df: DataFrame) -> DataFrame:
        return merge_partial_sessions(
            build_partial_sessions(df.distinct(), rules), rules
        )

    return add_session_attributes(
        transform_by_key(user_events(events), USER_KEY, sessionize, hot=hot_users),
        rules,
    )


def label_events(events: DataFrame, rules: WebRules = DEFAULT_RULES) -> DataFrame:
    """Add `session_no` and `engaged` to deduplicated events. Both are null if `user_id` is null.

    This sorts each user's events in one task, so use `label_events_by_slot` for hot users.
    """
    partial_sessions = events.withColumns(
        {
            "started_at": col("ts"),
            "ended_at": col("ts"),
            "pageviews": (col("event") == rules.page_view).cast("int"),
            "conversions": rules.is_conversion().cast("int"),
        }
    )
    labels = (
        when(isnotnull("user_id"), col(name)).alias(name) for name in _LABEL_COLUMNS
    )
    return _label_partial_sessions(partial_sessions, rules).select(
        *events.columns, *labels
    )


def label_events_by_slot(
    events: DataFrame, rules: WebRules = DEFAULT_RULES
) -> DataFrame:
    """Label events like `label_events`, but sort only time slots and join their labels back."""
    slots = _label_partial_sessions(_slot_totals(events, rules), rules).select(
        *USER_KEY, "slot", *_LABEL_COLUMNS
    )
    return (
        events.select("*", rules.slot())
        .join(slots, [*USER_KEY, "slot"], "left")
        .drop("slot")
    )


def _label_partial_sessions(partial_sessions: DataFrame, rules: WebRules) -> DataFrame:
    session_window = Window.partitionBy(*USER_KEY, "session_no")
    session_totals = (
        coalesce(F.sum(name).over(session_window), lit(0))
        for name in ("engagement_seconds", "conversions", "pageviews")
    )
    return assign_session_numbers(partial_sessions, rules).withColumn(
        "engaged", rules.is_engaged(*session_totals)
    )
