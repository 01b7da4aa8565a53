"""Compute sums and derived rates at the grain defined by a list of dimensions.

Each operator uses one scan and one shuffle with partial aggregation, so large accounts and
campaigns are reduced map-side. Fields that are not input columns are looked up in `extras`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    inline,
    isnotnull,
    lit,
    month,
    struct,
)

from brandtally.dates import DateRange
from brandtally.facts import CORE, CORE_DIMENSIONS, dimension, in_report, metric
from brandtally.functions.aggregates import any_of, sum_where
from brandtally.functions.rates import RATES, change_pct, rate
from brandtally.operators.skew import top_n_rows
from brandtally.runtime import built_once, with_columns_no_pushdown

COMPARISON_SUFFIXES = ("", "_prev", "_change_pct")


def select_facts(
    facts: DataFrame,
    report: str = CORE,
    sources: Sequence[str] | None = None,
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Filter facts by report, sources (all if none are given) and dimension values.

    Filters are exact and case-sensitive. Rows missing a filtered dimension never match.
    """
    condition = in_report(report)
    if sources:
        condition &= col("source").isin(list(sources))
    for name, value in (filters or {}).items():
        condition &= dimension(name) == lit(value).cast(
            "date" if name == "date" else "string"
        )
    return facts.filter(condition)


def dimension_order(dimensions: Sequence[str]) -> list[Column]:
    """Return the standard sort order: core dimensions, then extras, ascending with nulls last."""
    core_first = sorted(dimensions, key=lambda name: name not in CORE_DIMENSIONS)
    return [asc_nulls_last(name) for name in core_first]


def project(
    facts: DataFrame, dimensions: Sequence[str], summed: Sequence[str]
) -> DataFrame:
    """Select `dimensions` and the additive metrics in `summed` as top-level columns."""
    existing_columns = set(facts.columns)
    return facts.select(
        *(
            name if name in existing_columns else dimension(name).alias(name)
            for name in dimensions
        ),
        *(
            name if name in existing_columns else metric(name).alias(name)
            for name in summed
        ),
    )


def summarize(
    facts: DataFrame, dimensions: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Group by `dimensions` and compute `metrics`, which are additive metrics or derived rates.

    Sums ignore nulls and are null when there are no values. With no dimensions, the result always
    has one row. With no metrics, rows are projected without aggregation.
    """
    additive_metrics = _additive_components(metrics)
    projected = project(facts, dimensions, additive_metrics)
    if not metrics:
        return projected
    sums = projected.groupBy(*dimensions).agg(
        *(F.sum(name).alias(name) for name in additive_metrics)
    )
    return sums.select(*dimensions, *map(_metric_from_sums, metrics))


def compare(
    facts: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    is_current: Column,
    is_previous: Column,
) -> DataFrame:
    """Compare two periods, returning `<m>`, `<m>_prev` and `<m>_change_pct` for each metric.

    Both periods are aggregated in one scan without a join, so null keys match, groups present in
    only one period are kept, and rows that meet both conditions count in both.
    """
    additive_metrics = _additive_components(metrics)
    flagged = facts.filter(is_current | is_previous).withColumns(
        {"_now": is_current, "_then": is_previous}
    )
    projected = project(flagged, [*dimensions, "_now", "_then"], additive_metrics)
    if not metrics:
        return projected.select(*dimensions).distinct()
    sums = projected.groupBy(*dimensions).agg(
        *(sum_where(col("_now"), col(name)).alias(name) for name in additive_metrics),
        *(
            sum_where(col("_then"), col(name)).alias(f"{name}_prev")
            for name in additive_metrics
        ),
    )
    metric_columns = (
        _metric_from_sums(name, suffix) for name in metrics for suffix in ("", "_prev")
    )
    period_metrics = sums.select(*dimensions, *metric_columns)
    output_columns = (
        column
        for name in metrics
        for column in (name, f"{name}_prev", _change_pct_column(name))
    )
    return period_metrics.select(*dimensions, *output_columns)


def explode_by_date_range(
    df: DataFrame, ranges: Mapping[str, DateRange], also: DateRange | None = None
) -> DataFrame:
    """Emit each row once for every named range that contains its date.

    Adds `range_name`, `date_from` and `date_to`. Rows dated within `also` appear in every range.
    """
    range_structs = array(
        *(
            struct(
                lit(name).alias("range_name"),
                lit(date_range.start).alias("date_from"),
                lit(date_range.end).alias("date_to"),
            )
            for name, date_range in ranges.items()
        )
    )
    always_include = lit(False) if also is None else also.holds()
    return (
        df.filter(
            any_of(date_range.holds() for date_range in ranges.values())
            | always_include
        )
        .select("*", inline(range_structs))
        .filter(expr("date BETWEEN date_from AND date_to") | always_include)
    )


def compare_shifts(
    facts: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    date_range: DateRange,
    modes: Sequence[str],
) -> DataFrame:
    """Run `compare` for several modes in one scan, adding `mode`, `prev_from` and `prev_to`."""
    exploded = explode_by_date_range(
        facts, {mode: date_range.shifted(mode) for mode in modes}, also=date_range
    )
    column_renames = {
        "range_name": "mode",
        "date_from": "prev_from",
        "date_to": "prev_to",
    }
    return compare(
        exploded.withColumnsRenamed(column_renames),
        ["mode", *dimensions, "prev_from", "prev_to"],
        metrics,
        date_range.holds(),
        expr("date BETWEEN prev_from AND prev_to"),
    )


def year_over_year(
    facts: DataFrame,
    dimensions: Sequence[str],
    metrics: Sequence[str],
    date_range: DateRange,
) -> DataFrame:
    """Compare `date_range` with the same dates a year earlier, grouped by `month_no`."""
    if date_range.start.year != date_range.end.year:
        raise ValueError("a comparison by month must lie within one calendar year")
    with_month = facts.withColumn("month_no", month("date"))
    last_year = date_range.shifted("prev_year")
    return compare(
        with_month,
        [*dimensions, "month_no"],
        metrics,
        date_range.holds(),
        last_year.holds(),
    )


def top_values(
    facts: DataFrame,
    name: str,
    metrics: Sequence[str],
    limit: int,
    per_account: bool = True,
    ignore: Sequence[str] = (),
) -> DataFrame:
    """Return the accounts' top values of a dimension, ranked by the first metric in `rank_no`.

    Rows where the dimension is missing or has a value in `ignore` are excluded.
    """
    columns = {name: dimension(name)} | {
        part: metric(part) for part in _additive_components(metrics)
    }
    is_eligible = isnotnull(name) & ~col(name).isin(list(ignore))
    totals = summarize(
        with_columns_no_pushdown(facts, **columns).filter(is_eligible),
        ["account_id", name],
        metrics,
    )
    sort_order = [desc_nulls_last(metrics[0]), asc("account_id"), asc(name)]
    ranked = top_n_rows(
        totals, sort_order, limit, per=["account_id"] if per_account else []
    )
    leading_columns = (
        ["account_id", "rank_no"] if per_account else ["rank_no", "account_id"]
    )
    return ranked.select(*leading_columns, name, *metrics)


def _additive_components(metrics: Sequence[str]) -> list[str]:
    """Return the distinct additive metrics needed to compute `metrics`."""
    return list(
        dict.fromkeys(part for name in metrics for part in RATES.get(name, [name]))
    )


@built_once
def _metric_from_sums(name: str, suffix: str = "") -> Column:
    """Compute a metric for one period from the sum columns ending in `suffix`."""
    sums = [col(part + suffix) for part in _additive_components([name])]
    return rate(*sums).alias(name + suffix) if name in RATES else sums[0]


@built_once
def _change_pct_column(name: str) -> Column:
    return change_pct(col(name), col(f"{name}_prev")).alias(f"{name}_change_pct")
