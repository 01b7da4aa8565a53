"""Ratios and percentage changes, rounded half to even on their exact values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, rint, try_divide, try_mod, when

# Maps each derived rate to the additive metrics summed for its numerator and denominator.
RATES = {
    "ctr": ("clicks", "impressions"),
    "engagement_rate": ("engaged_sessions", "sessions"),
    "conversion_rate": ("conversions", "sessions"),
    "avg_engagement_time": ("engagement_seconds", "pageviews"),
}

_DECIMAL_TYPE = "decimal(28,8)"


def _round_ratio_half_even(
    numerator: Column, denominator: Column, factor: int
) -> Column:
    """Return `numerator * factor / denominator` rounded half to even.

    Floating-point error can hide a tie such as 0.35 / 1000 * 10000, so decimals detect ties.
    """
    quotient = try_divide(numerator * float(factor), denominator)
    divisor = denominator.try_cast(_DECIMAL_TYPE)
    remainder = try_mod(numerator.try_cast(_DECIMAL_TYPE) * factor, divisor)
    is_tie = F.abs(remainder) * 2 == F.abs(divisor)
    # Adding zero normalizes -0.0 to 0.0.
    return rint(when(is_tie, floor(quotient) + 0.5).otherwise(quotient)) + 0.0


def rate(numerator: Column, denominator: Column) -> Column:
    """Return the ratio to four decimals, or null for a null operand or a zero denominator."""
    return _round_ratio_half_even(numerator, denominator, 10_000) / 10_000


def change_pct(current: Column, previous: Column) -> Column:
    """Return the percent change to one decimal, or null for a null operand or a zero `previous`."""
    return _round_ratio_half_even(current - previous, previous, 1_000) / 10
