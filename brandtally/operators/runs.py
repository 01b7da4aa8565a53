"""Queries over the run log: each source's latest run, crashed runs and loads in progress."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    desc_nulls_last,
    isnotnull,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
    when,
)

from brandtally.functions.aggregates import total
from brandtally.functions.days import trunc_to_month, seconds_between
from brandtally.storage.run_log import (
    CRASH_MESSAGE,
    ERROR,
    MAX_RUN_DURATION,
    RUNNING,
    SUCCESS,
)


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the latest run for each source by start time, breaking ties by id."""
    latest_run = max_by(struct(*runs.columns), struct("started_at", "id"))
    return runs.groupBy("source").agg(latest_run.alias("run")).select("run.*")


def sync_status(
    runs: DataFrame, now: datetime, max_duration: timedelta = MAX_RUN_DURATION
) -> DataFrame:
    """Return each source's latest run with `in_progress` and `any_in_progress` flags.

    A run is in progress if it is marked running and started less than `max_duration` before `now`.
    """
    earliest_start = lit((now - max_duration).isoformat()).cast("timestamp_ntz")
    in_progress = (col("status") == RUNNING) & (col("started_at") > earliest_start)
    latest = latest_runs(runs).select(
        "source",
        "id",
        "status",
        "started_at",
        "finished_at",
        "date_from",
        "date_to",
        "rows_written",
        "error_message",
        in_progress.alias("in_progress"),
    )
    return latest.withColumn(
        "any_in_progress", latest.agg(bool_or("in_progress")).scalar()
    )


def close_crashed_runs(
    runs: DataFrame, max_duration: timedelta = MAX_RUN_DURATION
) -> DataFrame:
    """Return the run log with crashed runs closed as errors and flagged in `crashed`.

    A run still marked as running has crashed if its source started another run more than
    `max_duration` later. The earliest such start time becomes its `finished_at`.
    """
    is_crashed = isnotnull("restarted_at")
    updated_runs = runs.join(
        _find_restarts(runs, max_duration), "id", "left"
    ).withColumns(
        {
            "crashed": is_crashed,
            "status": when(is_crashed, ERROR).otherwise(col("status")),
            "finished_at": coalesce("restarted_at", "finished_at"),
            "error_message": when(is_crashed, CRASH_MESSAGE).otherwise(
                col("error_message")
            ),
        }
    )
    return updated_runs.select(*runs.drop("crashed").columns, "crashed")


def _find_restarts(runs: DataFrame, max_duration: timedelta) -> DataFrame:
    """For each run marked as running, find its source's first start after the run's deadline.

    The search is partitioned by day so that no task sorts a source's entire log. It checks the day
    of the deadline, then falls back to the earliest start on a later day.
    """
    starts = runs.select("source", col("started_at").alias("at"), "started_at")
    deadlines = runs.filter(col("status") == RUNNING).select(
        "source", (col("started_at") + max_duration).alias("at"), "id"
    )
    timeline = starts.unionByName(deadlines, allowMissingColumns=True).withColumn(
        "day", to_date("at")
    )
    # Sort newest first, with deadlines before starts on ties, so only strictly later starts count.
    same_day_window = (
        Window.partitionBy("source", "day")
        .orderBy(desc("at"), desc_nulls_last("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_days_window = (
        Window.partitionBy("source")
        .orderBy(desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_day_starts = (
        timeline.groupBy("source", "day")
        .agg(F.min("started_at").alias("first_start"))
        .select(
            "source",
            "day",
            F.min("first_start").over(later_days_window).alias("later_day"),
        )
    )
    return (
        timeline.withColumn("same_day", F.min("started_at").over(same_day_window))
        .filter(isnotnull("id"))
        .join(later_day_starts, ["source", "day"])
        .select("id", coalesce("same_day", "later_day").alias("restarted_at"))
    )


def monthly_reliability(runs: DataFrame) -> DataFrame:
    """Summarize run outcomes and the mean duration of successful runs per source and month."""
    is_success = col("status") == SUCCESS
    duration = seconds_between(col("started_at"), col("finished_at")).cast("double")
    return (
        close_crashed_runs(runs)
        .groupBy("source", trunc_to_month("started_at").alias("month"))
        .agg(
            count("*").alias("runs"),
            count_if(is_success).alias("succeeded"),
            count_if(col("status") == ERROR).alias("failed"),
            count_if("crashed").alias("crashed"),
            total(when(is_success, col("rows_written"))).alias("rows_written"),
            avg(when(is_success, duration)).alias("mean_seconds"),
        )
    )


def unsynced_ranges(runs: DataFrame, today: date) -> DataFrame:
    """Find date ranges with no successful run, from each source's first attempted day to `today`.

    After an outage longer than the rolling window, these are the days that need a backfill.
    """
    attempts = runs.filter(col("date_from") <= today).select(
        "source",
        "date_from",
        when(col("status") == SUCCESS, col("date_to")).alias("reached"),
    )
    # The window sees one row per source and start date, however often the source was loaded.
    source_window = Window.partitionBy("source").orderBy("date_from")
    covered_to = coalesce(
        F.max("reached").over(source_window), date_sub("date_from", 1)
    )
    next_start = lead("date_from").over(source_window)
    return (
        attempts.groupBy("source", "date_from")
        .agg(F.max("reached").alias("reached"))
        .withColumn("is_first", row_number().over(source_window) == 1)
        .filter("is_first OR reached IS NOT NULL")
        .select(
            "source",
            date_add(covered_to, 1).alias("date_from"),
            coalesce(date_sub(next_start, 1), lit(today)).alias("date_to"),
        )
        .withColumn("days", datediff("date_to", "date_from") + 1)
        .filter("days > 0")
    )
