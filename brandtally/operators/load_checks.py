"""Data quality checks for landed loads, run before or after the loads are applied."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, isnotnull, lit, when

from brandtally.facts import metric
from brandtally.functions.actions import sum_actions
from brandtally.functions.aggregates import any_of, sum_where, total
from brandtally.functions.parsing import to_count
from brandtally.operators.validation import accepted
from brandtally.sources.layouts import SocialAdsLayout, WebLayout
from brandtally.sources.pages import validate_pages, explode_records

EQUALITY_TOLERANCE = 1e-7


def overflow_loss(web_pages: DataFrame) -> DataFrame:
    """Per load and account, the records and sessions kept and lost with the overflow bucket."""
    layout = WebLayout()
    is_overflow = layout.is_overflow()
    sessions = to_count(layout.fields()["sessions"])
    return (
        explode_records(web_pages, layout)
        .filter(isnotnull("record_no"))
        .groupBy("load_id", "account_id", "report")
        .agg(
            count_if(~is_overflow).alias("kept_records"),
            count_if(is_overflow).alias("dropped_records"),
            total(when(~is_overflow, sessions)).alias("kept_sessions"),
            total(when(is_overflow, sessions)).alias("dropped_sessions"),
        )
    )


def action_totals(
    social_pages: DataFrame, definitions: Mapping[str, Sequence[str] | None]
) -> DataFrame:
    """Sum each named set of action types per load and campaign.

    A definition with no action types uses the default conversion actions.
    """
    actions = col("record.actions")
    return (
        accepted(validate_pages(social_pages, SocialAdsLayout()))
        .groupBy("load_id", "account_id", "campaign_id")
        .agg(
            count("*").alias("records"),
            *(
                F.sum(sum_actions(actions, definitions[name])).alias(name)
                for name in definitions
            ),
        )
    )


def rejection_summary(validated_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count records by `keys` and rejection reason. A null reason means the record was accepted."""
    return validated_df.groupBy(*keys, "reject_reason").agg(count("*").alias("records"))


def restatement_diff(
    old_facts: DataFrame,
    new_facts: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Return the keys that replacing `old_facts` with `new_facts` would add, remove or restate.

    The inputs are unioned and aggregated once, so null keys match and no join is needed.
    """

    def select_with_flag(df: DataFrame, is_new: bool) -> DataFrame:
        metric_columns = (metric(name).alias(name) for name in metrics)
        return df.select(*keys, *metric_columns, lit(is_new).alias("is_new"))

    def has_changed(name: str) -> Column:
        before = col(f"{name}_old")
        after = col(f"{name}_new")
        return (before.isNull() != after.isNull()) | (
            F.abs(before - after) > EQUALITY_TOLERANCE
        )

    is_new = col("is_new")
    sums = {
        f"{name}_{suffix}": sum_where(condition, col(name))
        for name in metrics
        for suffix, condition in (("old", ~is_new), ("new", is_new))
    }
    change_type = (
        when(col("only_new"), "added")
        .when(col("only_old"), "removed")
        .when(any_of(map(has_changed, metrics)), "restated")
    )
    return (
        select_with_flag(old_facts, False)
        .unionByName(select_with_flag(new_facts, True))
        .groupBy(*keys)
        .agg(
            bool_and(is_new).alias("only_new"),
            bool_and(~is_new).alias("only_old"),
            *(value.alias(name) for name, value in sums.items()),
        )
        .select(*keys, change_type.alias("change"), *sums)
        .filter(isnotnull("change"))
    )
