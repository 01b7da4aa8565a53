"""Streaming sessionization, where late events can extend, re-attribute and merge sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandtally.dates import ONE_DAY, get_week_start
from brandtally.functions.days import trunc_to_week
from brandtally.operators.sessions import (
    ATTRIBUTES,
    DEFAULT_RULES,
    USER_KEY,
    WebRules,
    add_session_attributes,
    merge_partial_sessions,
    build_partial_sessions,
    user_events,
)
from brandtally.streaming.base import StreamJob
from brandtally.streaming.state import BatchKeys, EventJournal, UserRecords, user_key

_ATTRIBUTES_SCHEMA = ", ".join(f"{name} string" for name in ATTRIBUTES)
_EVENT_SCHEMA = (
    "event_id bigint, ts timestamp_ntz, account_id string, user_id string, event string,"
    f" page string, {_ATTRIBUTES_SCHEMA}, engagement_seconds double, revenue double"
)
_SESSION_SCHEMA = (
    "account_id string, user_id string, started_at timestamp_ntz, ended_at timestamp_ntz,"
    f" entry struct<ts timestamp_ntz, event_id bigint, landing_page string, {_ATTRIBUTES_SCHEMA}>,"
    " events bigint, pageviews bigint, conversions bigint, engagement_seconds double,"
    " revenue double"
)


class SessionStream(StreamJob):
    """Sessionize a stream incrementally, matching the batch result over all events seen so far.

    A stored session has enough state to merge in new events, so old events are never reprocessed.
    Each micro-batch reads only its own users' sessions from the weeks it can affect, and writes
    only the changed ones. Sessions are partitioned by the week in which they end.
    """

    def __init__(self, spark: SparkSession, path: str, rules: WebRules = DEFAULT_RULES):
        super().__init__(spark, path)
        self._rules = rules
        self._journal = EventJournal(
            spark, f"{path}/journal", _EVENT_SCHEMA, user_key()
        )
        # A session's event count only increases, so it serves as a version number.
        version_cols = [*USER_KEY, "started_at", "events"]
        self._sessions = UserRecords(
            spark,
            f"{path}/sessions",
            _SESSION_SCHEMA,
            version_cols,
            part=trunc_to_week("ended_at"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._sessions.has_applied(batch_id):
            return
        new_events = self._journal.admit(user_events(batch_df), batch_id)
        first_week = self._journal.first_week_of(batch_id)
        if first_week is None:
            return

        def merge_new_events(stored_sessions: DataFrame) -> DataFrame:
            partial_sessions = stored_sessions.unionByName(
                build_partial_sessions(new_events, self._rules).drop("slot")
            )
            return merge_partial_sessions(partial_sessions, self._rules).drop(
                "session_no"
            )

        min_week = get_week_start(first_week - self._rules.gap - ONE_DAY).isoformat()
        self._sessions.revise(
            BatchKeys(new_events),
            merge_new_events,
            batch_id,
            lambda week: week >= min_week,
        )

    def read(self) -> DataFrame:
        return add_session_attributes(self._sessions.read(), self._rules)
