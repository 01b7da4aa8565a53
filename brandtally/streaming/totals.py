"""Streaming daily totals, updated as late events and impressions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    to_date,
    try_divide,
    when,
)

from brandtally.functions.aggregates import total
from brandtally.operators.search_reports import branded_by_site, with_site_settings
from brandtally.operators.sessions import DEFAULT_RULES, WebRules
from brandtally.plans.sync import WINDOW_DAYS
from brandtally.streaming.base import StreamJob
from brandtally.streaming.state import DailyTotals, EventJournal


class EventReportStream(StreamJob):
    """Maintain daily event counts per account and event name.

    An event received more than `window_days` after its date no longer restates that day. It is
    counted in `too_late` instead of being dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_days: int = WINDOW_DAYS,
        rules: WebRules = DEFAULT_RULES,
    ):
        super().__init__(spark, path)
        self._window_days = window_days
        self._rules = rules
        self._journal = EventJournal(
            spark,
            f"{path}/journal",
            "event_id bigint, ts timestamp_ntz, received_at timestamp_ntz, account_id string,"
            " event string, revenue double",
            key=col("event_id"),
        )
        self._totals = DailyTotals(
            spark,
            f"{path}/report",
            "account_id string, date date, event string,"
            " events bigint, conversions bigint, revenue double, too_late bigint",
            keys=["account_id", "date", "event"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._totals.has_applied(batch_id):
            return
        events = batch_df.select(
            "event_id", "ts", "received_at", "account_id", "event", "revenue"
        )
        is_on_time = datediff("received_at", "ts") <= self._window_days
        increments = self._journal.admit(events, batch_id).select(
            "account_id",
            to_date("ts").alias("date"),
            "event",
            is_on_time.cast("bigint").alias("events"),
            (is_on_time & self._rules.is_conversion())
            .cast("bigint")
            .alias("conversions"),
            coalesce(when(is_on_time, col("revenue")), lit(0.0)).alias("revenue"),
            (~is_on_time).cast("bigint").alias("too_late"),
        )
        self._totals.add(increments, batch_id)

    def read(self) -> DataFrame:
        return self._totals.read()


class SearchTotalsStream(StreamJob):
    """Maintain each site's daily search totals and branded split, without deduplication."""

    def __init__(self, spark: SparkSession, path: str, settings: DataFrame):
        super().__init__(spark, path)
        self._settings = settings
        # Averages are not additive, so store position as a sum and a count.
        self._totals = DailyTotals(
            spark,
            f"{path}/totals",
            "account_id string, date date, impressions bigint, clicks bigint,"
            " position_sum double, positions bigint, branded_clicks bigint",
            keys=["account_id", "date"],
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._totals.has_applied(batch_id):
            return
        # Only clicks need the query, so other impressions aggregate to one row per site and day.
        clicked_query = when(col("clicked"), col("query")).alias("query")
        counts = batch_df.groupBy("account_id", "date", clicked_query).agg(
            count("*").alias("impressions"),
            count_if("clicked").alias("clicks"),
            total("position").alias("position_sum"),
            count("position").alias("positions"),
        )
        is_branded = branded_by_site("query")
        enriched_df = with_site_settings(
            counts, self._settings, ["date", "query"], count_in=batch_df
        )
        increments = enriched_df.select(
            *counts.drop("query").columns,
            when(is_branded, col("clicks")).otherwise(0).alias("branded_clicks"),
        )
        self._totals.add(increments, batch_id)

    def read(self) -> DataFrame:
        return self._totals.read().select(
            "account_id",
            "date",
            "impressions",
            "clicks",
            try_divide("position_sum", "positions").alias("position"),
            "branded_clicks",
            (col("clicks") - col("branded_clicks")).alias("non_branded_clicks"),
        )
