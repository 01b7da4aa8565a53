"""Forecast each web account's daily sessions as a level with multiplicative weekly seasonality.

The fit is a few window aggregates over one row per account and day, so all accounts are fitted in
one pass and the cost per account is independent of its traffic.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    nullifzero,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from brandtally.catalog import GA4
from brandtally.facts import filter_core_rows
from brandtally.functions.aggregates import total


@dataclass(frozen=True)
class ForecastModel:
    """Exponential decay and outlier clipping parameters. The model uses the full history.

    A day's weight in the level halves every `half_life_days`, and in the weekly seasonality every
    `rhythm_half_life_weeks`. Deseasonalised values are clipped to within a factor of `outlier_factor`
    of the median of the last two weeks, so a single spike or a day loaded twice has little effect on
    the level.
    """

    half_life_days: float = 14
    rhythm_half_life_weeks: float = 52
    outlier_factor: float = 1.5


DEFAULT_MODEL = ForecastModel()


def forecast_sessions(
    facts: DataFrame,
    train_end: date,
    days: int = 14,
    model: ForecastModel = DEFAULT_MODEL,
) -> DataFrame:
    """Return the `forecast` for the `days` after `train_end`, trained only on data up to that date.

    Accounts need data on each of the last seven training days and a positive session total for that
    week. `baseline` repeats that week (seasonal naive), and `actual` is the day's stored total, if any.
    """
    daily = (
        filter_core_rows(facts, GA4.name)
        .filter(col("date") <= train_end + timedelta(days))
        .groupBy("account_id", "date")
        .agg(total("sessions").alias("sessions"))
    )
    training = daily.withColumn("age", datediff(lit(train_end), "date")).filter(
        "age >= 0"
    )
    horizon = col("ahead")
    same_weekday = col("last_week")[pmod(-horizon, lit(7))]
    forecasts = (
        _fit(training, model)
        .withColumn("ahead", explode(sequence(lit(1), lit(days))))
        .select(
            "account_id",
            date_add(lit(train_end), horizon).alias("date"),
            same_weekday["sessions"].alias("baseline"),
            greatest(col("level") * same_weekday["rhythm"], lit(0.0)).alias("forecast"),
        )
    )
    actuals = daily.filter(col("date") > train_end).withColumnRenamed(
        "sessions", "actual"
    )
    with_actuals = forecasts.join(actuals, ["account_id", "date"], "left")
    return with_actuals.select("account_id", "date", "actual", "baseline", "forecast")


def _fit(training: DataFrame, model: ForecastModel) -> DataFrame:
    """Return each account's `level` and its `last_week` of sessions and seasonal factors, latest first."""
    age = col("age")
    sessions = greatest("sessions", lit(0))
    account_window = Window.partitionBy("account_id")
    week_window = Window.partitionBy("account_id", floor(age / 7))
    weekday_window = Window.partitionBy("account_id", age % 7)

    is_full_week = count("*").over(week_window) == 7
    decay = F.pow(0.5, floor(age / 7) / model.rhythm_half_life_weeks)
    share_weight = when(isnotnull("share"), decay)
    # A prior of one flat week shrinks a short history's seasonal factors towards 1 and keeps them positive.
    seasonality = (F.sum(col("share") * decay).over(weekday_window) + 1) / (
        F.sum(share_weight).over(weekday_window) + 1
    )
    deseasonalised = sessions / col("rhythm")
    recent_median = col("typical")
    clipped = least(
        greatest(deseasonalised, recent_median / model.outlier_factor),
        recent_median * model.outlier_factor,
    )
    level_weight = F.pow(0.5, age / model.half_life_days)
    recent_day = when(age < 7, struct("age", "sessions", "rhythm"))
    return (
        training.repartition("account_id")
        .withColumn(
            "share",
            when(is_full_week, try_divide(sessions, avg(sessions).over(week_window))),
        )
        .withColumn("rhythm", seasonality)
        .withColumn(
            "typical",
            nullifzero(median(when(age < 14, deseasonalised)).over(account_window)),
        )
        .groupBy("account_id")
        .agg(
            (F.sum(clipped * level_weight) / F.sum(level_weight)).alias("level"),
            sort_array(collect_list(recent_day)).alias("last_week"),
            F.sum(recent_day["sessions"]).alias("last_week_total"),
        )
        .filter("size(last_week) = 7 AND last_week_total > 0")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Sum each account's held-out absolute forecast and baseline errors over days with an actual.

    Errors are scaled by the account's mean baseline, so they can be summed across accounts of any size.
    """
    scale = avg("baseline")
    return forecasts.groupBy("account_id").agg(
        count("actual").alias("days"),
        *(
            try_divide(total(F.abs(col(name) - col("actual"))), scale).alias(
                f"{name}_error"
            )
            for name in ("forecast", "baseline")
        ),
    )
