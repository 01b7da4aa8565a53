"""Compute conversions from the action arrays in social ad records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, coalesce, lit, when

from brandtally.functions.parsing import to_number

# Action types counted as conversions by default.
CONVERSION_ACTIONS = ("purchase", "lead", "offsite_conversion.fb_pixel_purchase")


def sum_actions(actions: Column, action_types: Sequence[str] | None = None) -> Column:
    """Sum the numeric values of the given action types, returning 0 if there are none."""
    included_types = list(action_types or CONVERSION_ACTIONS)

    def add_action(acc: Column, action: Column) -> Column:
        value = when(
            action["action_type"].isin(included_types), to_number(action["value"])
        )
        return acc + coalesce(value, lit(0.0))

    return coalesce(aggregate(actions, lit(0.0), add_action), lit(0.0))
