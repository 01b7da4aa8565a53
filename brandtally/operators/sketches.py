"""Approximate aggregations using bounded-size sketches, for metrics that daily sums cannot provide.

Sketches are built map-side and only the sketches are shuffled, so a large account needs no more
memory than a small one.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    to_date,
    xxhash64,
)

from brandtally.dates import DateRange
from brandtally.operators.metrics import explode_by_date_range

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14
# A frequent-items sketch that tracks n items overstates a count by less than 3.5 / n of all rows.
_FREQUENT_ITEMS_ERROR = 3.5


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the exact user count and a HyperLogLog sketch of user ids per account and day."""
    daily_users = (
        events.filter(isnotnull("user_id"))
        .select("account_id", to_date("ts").alias("date"), "user_id")
        .distinct()
    )
    # Hash the id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("user_id"), _REGISTER_BITS)
    return daily_users.groupBy("account_id", "date").agg(
        count("*").alias("users"), sketch.alias("sketch")
    )


def unique_users(sketches: DataFrame, ranges: Mapping[str, DateRange]) -> DataFrame:
    """Estimate distinct users per account and named range, alongside the sum of daily users."""
    return (
        explode_by_date_range(sketches, ranges)
        .groupBy("account_id", "range_name")
        .agg(
            F.sum("users").alias("summed_daily_users"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("unique_users"),
        )
    )


def position_percentiles(
    impressions: DataFrame,
    keys: Sequence[str],
    percentiles: Sequence[int] = (50, 90),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate search position percentiles (`p50` and so on) per group, to within `rank_error`."""
    estimates = percentile_approx(
        "position",
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    return (
        impressions.filter(isnotnull("position"))
        .groupBy(*keys)
        .agg(
            count("*").alias("impressions"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def frequent_queries(impressions: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return queries with at least `min_percent` of their site's non-anonymised impressions.

    Counts are never underestimated, and are overestimated by at most a quarter of the threshold, so
    queries slightly below it may be included. The long tail of rare queries is never shuffled.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("the share must be above 0 and at most 100 percent")
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / (min_percent / 100 / 4))
    return (
        impressions.filter(isnotnull("query"))
        .groupBy("account_id")
        .agg(
            count("*").alias("site_impressions"),
            expr(
                f"approx_top_k(query, {max_items_tracked}, {max_items_tracked})"
            ).alias("top"),
        )
        .select(
            "account_id",
            inline("top").alias("query", "impressions"),
            "site_impressions",
        )
        .filter(col("impressions") * 100 >= col("site_impressions") * min_percent)
    )
