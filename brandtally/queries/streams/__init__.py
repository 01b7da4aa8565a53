"""Streaming jobs that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, make_dt_interval, to_date

from brandtally.queries.agency import PURCHASE_FUNNEL, copy_warehouse
from brandtally.queries.loading import daily_summary
from brandtally.runtime import scratch_folder
from brandtally.sources.tables import Tables
from brandtally.streaming.connector_lines import ConnectorLineStream
from brandtally.streaming.funnel import FunnelStream
from brandtally.streaming.restatements import RestatementStream
from brandtally.streaming.sessions import SessionStream
from brandtally.streaming.totals import EventReportStream, SearchTotalsStream


def stream_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Apply streamed loads to the fact table; return each covered date with its effective load."""
    tables = Tables(spark, folder)
    warehouse = copy_warehouse(tables)
    job = RestatementStream(
        warehouse, lambda: tables["report_pages"], tables["account_settings"]
    )
    job.catch_up(tables.stream("report_loads"))
    effective_loads = job.winners()
    join_keys = ["source", "report", "date"]
    summary_df = daily_summary(
        warehouse.facts.scan().join(effective_loads, join_keys, "left_semi")
    )
    return effective_loads.join(summary_df, join_keys, "left").fillna(
        0, ["row_count", "accounts"]
    )


def stream_connector_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Validate streamed connector rows; return hourly accepted and rejected counts and totals."""
    job = ConnectorLineStream(spark, scratch_folder(spark, "connector-lines"))
    job.catch_up(Tables(spark, folder).stream("connector_rows"))
    processed_df = job.accepted().unionByName(
        job.quarantine(), allowMissingColumns=True
    )
    # Avoid date_trunc, which would convert through the session time zone.
    midnight = to_date("received_at").cast("timestamp_ntz")
    hour = midnight + make_dt_interval(hours=F.hour("received_at"))
    return processed_df.groupBy("source", "report", hour.alias("received_hour")).agg(
        count_if(isnull("reject_reason")).alias("accepted"),
        count("reject_reason").alias("rejected"),
        *(F.sum(name).alias(name) for name in ("clicks", "sessions", "spend")),
    )


def stream_event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily counts from the event stream, counting late-arriving events separately."""
    job = EventReportStream(spark, scratch_folder(spark, "event-report"))
    job.catch_up(Tables(spark, folder).stream("web_events"))
    return job.read()


def stream_web_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the event stream and return the resulting sessions."""
    job = SessionStream(spark, scratch_folder(spark, "sessions"))
    job.catch_up(Tables(spark, folder).stream("web_events"))
    return job.read().select(
        "account_id",
        "user_id",
        "started_at",
        "ended_at",
        "landing_page",
        "channel",
        "events",
        "conversions",
    )


def stream_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Track each user's progress through the purchase funnel."""
    job = FunnelStream(spark, scratch_folder(spark, "funnel"), PURCHASE_FUNNEL)
    job.catch_up(Tables(spark, folder).stream("web_events"))
    return job.read()


def stream_search_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's daily search totals and branded split from the impression stream."""
    tables = Tables(spark, folder)
    job = SearchTotalsStream(
        spark, scratch_folder(spark, "search"), tables["account_settings"]
    )
    job.catch_up(tables.stream("search_log"))
    return job.read()
