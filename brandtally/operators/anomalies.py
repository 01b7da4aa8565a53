"""Detect anomalies in loaded daily traffic, such as broken tracking or bot spikes.

Gap checks only find missing days, and reconciliation only compares reports with each other. This
module processes each account's days in order, comparing each with the level and weekly seasonality
estimated from earlier days. Flagged days do not update the model, so an outage never becomes the
baseline.

Each account's time series has one entry per day, so its size depends on the date range rather than
on traffic volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    datediff,
    expm1,
    get,
    greatest,
    inline,
    lit,
    log1p,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from brandtally.catalog import BUILT_IN, Catalog
from brandtally.facts import ACCOUNT_KEY, CORE, filter_core_rows, metric

DEFAULT_METRIC = "clicks"

# Log-scale variances: a new account's noise, the prior for an unobserved weekday's offset, and the
# level drift per day without a model update.
INITIAL_NOISE_VARIANCE = 0.2**2
WEEKDAY_PRIOR_VARIANCE = 0.5**2
DAILY_DRIFT_VARIANCE = 0.03**2
# Smoothing factors for updating the level, seasonality and noise from a normal day's residual.
LEVEL_GAIN = 0.2
RHYTHM_GAIN = 0.08
NOISE_GAIN = 0.03

_ANOMALIES_TYPE = (
    "array<struct<date: date, value: double, expected: double, score: double>>"
)
_STATE_TYPE = (
    "struct<level: double, noise: double, taught: int,"
    " weekdays: array<struct<offset: double, taught: int, latest: date>>,"
    f" flagged: {_ANOMALIES_TYPE}, suspect: {_ANOMALIES_TYPE}, missed: double>"
)


def daily_traffic(facts: DataFrame, catalog: Catalog = BUILT_IN) -> DataFrame:
    """Return each account's daily `value` of its source's primary core `metric`, or null if blank."""

    def metric_struct(name: str) -> Column:
        return struct(
            lit(name).alias("metric"), metric(name).cast("double").alias("value")
        )

    primary_metrics = (
        when(col("source") == source.name, metric_struct(report.metrics[0]))
        for source, report in catalog.shapes(report=CORE)
        if report.metrics
    )
    return (
        filter_core_rows(facts)
        .select(
            *ACCOUNT_KEY,
            "date",
            coalesce(*primary_metrics, metric_struct(DEFAULT_METRIC)).alias("reading"),
        )
        .groupBy(*ACCOUNT_KEY, "date", "reading.metric")
        .agg(F.sum("reading.value").alias("value"))
    )


def traffic_anomalies(
    facts: DataFrame, threshold: float = 4.5, catalog: Catalog = BUILT_IN
) -> DataFrame:
    """Return days that are `blank`, or a `spike` or `drop` of over `threshold` standard deviations.

    Every day of every account is scored. Variance is estimated per account, floored at the sampling
    noise for a count of that size, and inflated while the history is short. The initial baseline is
    the median of the first week. Variance also grows slowly while days are flagged, so a sustained
    doubling is accepted after some weeks, but a collapse in traffic is not.

    For a small account, one zero-traffic day is normal, but a long run is not. Such days do not
    update the model, and all become drops once their total expected traffic exceeds `threshold`
    squared.
    """
    days = sort_array(collect_list(struct("date", "value"))).alias("days")
    initial_state = _initial_state(col("days"))
    final_state = aggregate(
        "days", initial_state, lambda state, day: _update_state(state, day, threshold)
    )
    score = col("score")
    direction = when(score > 0, "spike").when(score < 0, "drop").otherwise("blank")
    return (
        daily_traffic(facts, catalog)
        .groupBy(*ACCOUNT_KEY, "metric")
        .agg(days)
        .select(*ACCOUNT_KEY, "metric", inline(final_state["flagged"]))
        .select(*ACCOUNT_KEY, "date", "metric", "value", "expected", "score")
        .withColumn("direction", direction)
    )


def _log_transform(value: Column) -> Column:
    return log1p(when(value < 0, 0.0).otherwise(value))


def _initial_state(days: Column) -> Column:
    first_week = sort_array(F.slice(array_compact(days["value"]), 1, 7))
    level = _log_transform(get(first_week, (size(first_week) / 2).cast("int")))
    weekdays = array_repeat(struct(lit(0.0), lit(0), lit(None)), 7)
    empty_anomaly_fields = array(), array(), lit(0.0)
    return struct(
        level, lit(INITIAL_NOISE_VARIANCE), lit(0), weekdays, *empty_anomaly_fields
    ).cast(_STATE_TYPE)


def _update_state(state: Column, day: Column, threshold: float) -> Column:
    """Flag the day or update the model, allocating its residual to components by uncertainty."""
    date, value = day["date"], day["value"]
    weekday = state["weekdays"][F.weekday(date)]
    predicted = state["level"] + weekday["offset"]
    residual = _log_transform(value) - predicted
    expected = when(predicted < 0, 0.0).otherwise(expm1(predicted))

    noise_var = greatest(
        state["noise"], 1 / (greatest(expected, value, lit(0.0)) / 2 + 1)
    )
    weekday_var = WEEKDAY_PRIOR_VARIANCE / F.pow(weekday["taught"] + 1, 2)
    drift_var = DAILY_DRIFT_VARIANCE * coalesce(
        datediff(date, weekday["latest"]) - 7, lit(0)
    )
    total_var = noise_var + weekday_var + drift_var
    score = residual / sqrt(total_var)

    offset = (
        weekday["offset"]
        + residual * (RHYTHM_GAIN * noise_var + weekday_var) / total_var
    )
    updated_weekday = struct(
        offset.alias("offset"),
        (weekday["taught"] + 1).alias("taught"),
        date.alias("latest"),
    )
    noise_gain = greatest(1 / (state["taught"] + 8), lit(NOISE_GAIN))
    updated_state = struct(
        state["level"] + residual * (LEVEL_GAIN * noise_var + drift_var) / total_var,
        state["noise"] + noise_gain * (score * score * noise_var - state["noise"]),
        state["taught"] + 1,
        transform(
            state["weekdays"],
            lambda previous, index: when(
                index == F.weekday(date), updated_weekday
            ).otherwise(previous),
        ),
        state["flagged"],
        array(),
        lit(0.0),
    )
    scored_day = struct(
        date.alias("date"),
        value.alias("value"),
        expected.alias("expected"),
        score.alias("score"),
    )
    is_suspect_zero = (value == 0) & ((expected >= 1) | (state["missed"] > 0))
    missed_traffic = when(is_suspect_zero, state["missed"] + expected).otherwise(0.0)
    suspect_days = concat(
        when(is_suspect_zero, state["suspect"]).otherwise(array()), array(scored_day)
    )
    pending_state = state.withField("missed", missed_traffic).withField(
        "suspect", suspect_days
    )
    flagged_state = pending_state.withField(
        "flagged", concat(state["flagged"], suspect_days)
    )
    is_normal = (F.abs(score) <= threshold) & (missed_traffic <= threshold**2)
    return (
        when(is_normal & is_suspect_zero, pending_state)
        .when(is_normal, updated_state.cast(_STATE_TYPE))
        .otherwise(flagged_state.withField("suspect", array().cast(_ANOMALIES_TYPE)))
    )
