"""Inclusive date ranges: presets, comparison periods and backfill chunks.

Ranges are resolved to plain dates before a plan is built, so they are pushed down as literals.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

ONE_DAY = timedelta(days=1)
DEFAULT_PRESET = "last_30d"


def add_months(day: date, months: int) -> date:
    """Add calendar months to a date, clamping to the last day of the target month."""
    years, month_index = divmod(day.month - 1 + months, 12)
    first = date(day.year + years, month_index + 1, 1)
    return first.replace(
        day=min(day.day, calendar.monthrange(first.year, first.month)[1])
    )


def get_week_start(day: date) -> date:
    """Return the Monday of the week containing `day`."""
    return day - timedelta(days=day.weekday())


@dataclass(frozen=True, order=True)
class DateRange:
    """A date range from `start` to `end`, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"reversed date range: {self.start} is after {self.end}")

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    @classmethod
    def trailing(cls, end: date, days: int) -> DateRange:
        """Return the range from `days` days before `end` through `end` (`days + 1` days)."""
        return cls(end - timedelta(days=days), end)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def holds(self, column: str = "date") -> Column:
        """Return a range predicate on a date column."""
        return expr(f"`{column}` BETWEEN DATE '{self.start}' AND DATE '{self.end}'")

    def holds_time(self, column: str = "ts") -> Column:
        """Return a range predicate on a timestamp column that can be pushed down to Parquet."""
        return expr(
            f"`{column}` >= TIMESTAMP_NTZ '{self.start}'"
            f" AND `{column}` < TIMESTAMP_NTZ '{self.end}' + INTERVAL 1 DAY"
        )

    def chunks(self, days: int) -> list[DateRange]:
        """Split into consecutive chunks of `days` days, oldest first; the last may be shorter."""
        if days < 1:
            raise ValueError("a chunk needs at least one day")
        starts = (
            self.start + timedelta(offset) for offset in range(0, self.days, days)
        )
        return [
            DateRange(start, min(self.end, start + timedelta(days - 1)))
            for start in starts
        ]

    def shifted(self, mode: str) -> DateRange:
        """Return the prior period for the given comparison mode."""
        if mode not in _SHIFTS:
            raise ValueError(
                f"unknown comparison mode {mode!r}; choose from {list(_SHIFTS)}"
            )
        shift = _SHIFTS[mode]
        return DateRange(shift(self.start, self.days), shift(self.end, self.days))


_SHIFTS = {
    "prev_period": lambda day, length: day - timedelta(days=length),
    "prev_day": lambda day, _: day - ONE_DAY,
    "prev_week": lambda day, _: day - timedelta(weeks=1),
    "prev_month": lambda day, _: add_months(day, -1),
    "prev_year": lambda day, _: add_months(day, -12),
}


def _month_to_date(day: date) -> DateRange:
    return DateRange(day.replace(day=1), day)


_PRESETS = {
    "last_7d": lambda today: DateRange.trailing(today, 7),
    "last_30d": lambda today: DateRange.trailing(today, 30),
    "last_90d": lambda today: DateRange.trailing(today, 90),
    "this_month": _month_to_date,
    "last_month": lambda today: _month_to_date(today - timedelta(days=today.day)),
    "ytd": lambda today: DateRange(date(today.year, 1, 1), today),
}

PRESETS = tuple(_PRESETS)
COMPARISON_MODES = tuple(_SHIFTS)


def resolve_range(
    today: date,
    preset: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DateRange:
    """Resolve a preset or explicit dates to a date range.

    Explicit dates take precedence over a preset, and `date_to` defaults to `today`. With no dates
    or preset, `last_30d` is used.
    """
    if date_from:
        return DateRange(date_from, date_to or today)
    if date_to:
        raise ValueError("an end date needs a start date")
    name = DEFAULT_PRESET if preset is None else preset
    if name not in _PRESETS:
        raise ValueError(f"unknown date preset {name!r}; choose from {list(_PRESETS)}")
    return _PRESETS[name](today)


def merge_days_into_ranges(days: Iterable[date]) -> list[DateRange]:
    """Merge dates into the fewest contiguous ranges that cover exactly those dates."""
    ranges: list[DateRange] = []
    for day in sorted(set(days)):
        start = (
            ranges.pop().start if ranges and ranges[-1].end + ONE_DAY == day else day
        )
        ranges.append(DateRange(start, day))
    return ranges
