"""Date expressions for calendar periods, day bitmaps and data freshness."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    concat,
    create_map,
    datediff,
    expr,
    greatest,
    lit,
    sequence,
    to_date,
    trunc,
    when,
)

from brandtally.catalog import DEFAULT_LAG_DAYS, Catalog
from brandtally.dates import DateRange


def trunc_to_month(column: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(column), "month")


def trunc_to_week(column: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(to_date(column), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds between TIMESTAMP_NTZ values, regardless of session time zone."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(column: str, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a TIMESTAMP_NTZ value."""
    return expr(f"CAST({column} - TIMESTAMP_NTZ '0001-01-01' AS BIGINT) DIV {seconds}")


def day_bit(column: str) -> Column:
    """Encode a date as a bit in a monthly bitmap; the lowest bit is the first of the month."""
    return expr(f"shiftleft(1, day({column}) - 1)")


def date_range_bitmap(month_col: str, dates: DateRange) -> Column:
    """Return a bitmap of the days in a month that fall within `dates`."""

    def prefix_mask(num_days: str) -> str:
        return f"(shiftleft(1L, least(greatest({num_days}, 0), 31)) - 1)"

    start_idx, end_idx = (
        f"datediff(DATE '{d}', {month_col})" for d in (dates.start, dates.end)
    )
    return expr(f"{prefix_mask(f'{end_idx} + 1')} & ~{prefix_mask(start_idx)}")


def bitmap_to_dates(month_col: str, bitmap_col: str) -> Column:
    """Decode a monthly bitmap into an array of dates in ascending order."""
    offsets = f"filter(sequence(0, 30), n -> getbit({bitmap_col}, n) = 1)"
    return expr(f"transform({offsets}, n -> date_add({month_col}, n))")


def missing_days(start: Column, end: Column, present_dates: Column) -> Column:
    """Return the dates from `start` to `end` missing from `present_dates`, in ascending order."""
    return array_except(sequence(start, end), present_dates)


def format_date_list(dates: Column) -> Column:
    """Format a date array as a comma-separated string of ISO dates."""
    return array_join(dates.cast("array<string>"), ",")


def days_behind(
    source: Column, latest: Column, today: date, catalog: Catalog
) -> Column:
    """Return how many days the data is delayed beyond its source's expected reporting lag."""
    lags = create_map(*(lit(v) for s in catalog for v in (s.name, s.lag_days)))
    lag = coalesce(lags[source], lit(DEFAULT_LAG_DAYS))
    return when(
        latest.isNotNull(), greatest(datediff(lit(today), latest) - lag, lit(0))
    )


def freshness(days_late: Column) -> Column:
    """Classify a `days_behind` result as `current`, `stale` or `no_data`."""
    return (
        when(days_late == 0, "current")
        .when(days_late > 0, "stale")
        .otherwise("no_data")
    )


def freshness_label(days_late: Column) -> Column:
    """Return a human-readable freshness label for dashboards."""
    label = concat(days_late.cast("string"), lit(" day(s) behind expected"))
    return (
        when(days_late == 0, "current")
        .when(days_late > 0, label)
        .otherwise("no data yet")
    )
