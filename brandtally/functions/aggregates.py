"""Aggregate expressions and predicates shared across reports."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over rows matching `condition`, returning null if none has a non-null value."""
    return F.sum(when(condition, value))


def total(value: Column | str) -> Column:
    """Sum `value`, returning 0 for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))
