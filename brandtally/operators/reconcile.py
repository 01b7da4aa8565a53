"""Reconciliation checks that detect double-counted rows.

A breakdown may fall short of its source's core totals, because platforms omit data they cannot
attribute. It can only exceed them through double counting, so only over-counts are flagged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from brandtally.catalog import BUILT_IN, Catalog
from brandtally.dates import DateRange
from brandtally.facts import (
    ACCOUNT_KEY,
    CORE,
    filter_core_rows,
    dimension,
    in_report,
    metric,
    report_name,
)
from brandtally.functions.aggregates import any_of, total
from brandtally.functions.rates import change_pct
from brandtally.operators.skew import repartition_by_key

TOLERANCE = 0.01


def _compare_to_core(
    facts: DataFrame, keys: Sequence[str], tolerance: float, catalog: Catalog
) -> DataFrame:
    """Return core and report totals, `over_count` and `has_rows` per `keys` and reconciled report.

    All rules are evaluated in one scan, using conditional aggregation instead of a join.
    """
    if tolerance < 0:
        raise ValueError("the tolerance must not be negative")
    rules = [
        (s.name, r.name, r.reconcile_on) for s, r in catalog.shapes() if r.reconcile_on
    ]
    if not rules:
        raise ValueError("no report in the catalog is reconciled with core")
    metrics = list(dict.fromkeys(name for _, _, name in rules))
    source_reports = {
        (source, name) for source, report, _ in rules for name in (report, CORE)
    }

    sums = (
        facts.filter(
            any_of(
                in_report(report, source) for source, report in sorted(source_reports)
            )
        )
        .groupBy(*keys, report_name(), "account_name")
        .agg(
            F.max("date").alias("latest"),
            *(total(metric(name)).alias(name) for name in metrics),
        )
    )
    comparisons = ", ".join(f"""named_struct(
            'applies', source = '{source}',
            'report', '{report}',
            'metric', '{name}',
            'core_total', coalesce(sum({name}) FILTER (WHERE report = '{CORE}'), 0),
            'report_total', coalesce(sum({name}) FILTER (WHERE report = '{report}'), 0),
            'has_rows', bool_or(report = '{report}')
        )""" for source, report, name in rules)
    latest_name = F.max(when(col("report") == CORE, struct("latest", "account_name")))
    threshold = col("core_total") * lit(1 + Decimal(str(tolerance)))
    return (
        sums.groupBy(*keys)
        .agg(
            latest_name["account_name"].alias("account_name"),
            expr(f"array({comparisons})").alias("comparisons"),
        )
        .select(*keys, "account_name", inline("comparisons"))
        .filter("applies")
        .withColumn(
            "over_count", (col("core_total") != 0) & (col("report_total") > threshold)
        )
    )


def reconcile(
    facts: DataFrame,
    date_range: DateRange,
    tolerance: float = TOLERANCE,
    catalog: Catalog = BUILT_IN,
) -> DataFrame:
    """Compute each breakdown's coverage of the core total per account and flag over-counts."""
    compared = _compare_to_core(
        facts.filter(date_range.holds()), ACCOUNT_KEY, tolerance, catalog
    )
    return compared.filter("has_rows").select(
        *ACCOUNT_KEY,
        "report",
        "core_total",
        "report_total",
        try_divide("report_total", "core_total").alias("coverage"),
        "over_count",
    )


@dataclass(frozen=True)
class HistoryCheck:
    """Result of checking stored history for over-counts."""

    findings: DataFrame

    @property
    def passed(self) -> bool:
        return self.findings.isEmpty()


def validate_history(
    facts: DataFrame,
    source: str | None = None,
    tolerance: float = TOLERANCE,
    catalog: Catalog = BUILT_IN,
) -> HistoryCheck:
    """Reconcile one source, or all sources, over the full date range of the core rows."""
    min_date, max_date = (
        filter_core_rows(facts).agg(F.min("date"), F.max("date")).first()
    )
    in_scope: Column = (
        lit(False) if min_date is None else DateRange(min_date, max_date).holds()
    )
    if source is not None:
        in_scope &= col("source") == catalog.source(source).name
    compared = _compare_to_core(facts.filter(in_scope), ACCOUNT_KEY, tolerance, catalog)
    return HistoryCheck(
        compared.filter("has_rows AND over_count").select(
            *ACCOUNT_KEY,
            "report",
            "metric",
            "account_name",
            "core_total",
            "report_total",
            change_pct(col("report_total"), col("core_total")).alias("overcount_pct"),
        )
    )


def overcount_periods(
    facts: DataFrame, tolerance: float = TOLERANCE, catalog: Catalog = BUILT_IN
) -> DataFrame:
    """Return the ranges of consecutive days on which a breakdown over-counts and needs a reload."""
    overcount_days = _compare_to_core(
        facts, [*ACCOUNT_KEY, "date"], tolerance, catalog
    ).filter("over_count")
    # Gaps and islands: date minus row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy(*ACCOUNT_KEY, "report").orderBy("date")
    )
    return (
        overcount_days.withColumn("run", date_sub("date", row_number))
        .groupBy(*ACCOUNT_KEY, "report", "run")
        .agg(
            F.min("date").alias("date_from"),
            F.max("date").alias("date_to"),
            count("*").cast("int").alias("days"),
            F.sum("core_total").alias("core_total"),
            F.sum("report_total").alias("report_total"),
        )
        .drop("run")
    )


def find_duplicate_grains(facts: DataFrame, catalog: Catalog = BUILT_IN) -> DataFrame:
    """Count duplicate grain keys per report and account, ignoring metric values."""
    dimension_names = dict.fromkeys(
        name for source in catalog for name in source.dimensions
    )
    dimension_columns = [dimension(name).alias(name) for name in dimension_names]
    grain_keys = facts.select(
        "source", report_name(), "account_id", "date", *dimension_columns
    )
    # Repartition first: nearly every key is unique, so map-side aggregation would hold an entire
    # input split in memory.
    return (
        repartition_by_key(grain_keys, grain_keys.columns, facts.count())
        .groupBy(*grain_keys.columns)
        .count()
        .filter("count > 1")
        .groupBy("source", "report", "account_id")
        .agg(
            count("*").alias("repeated_grains"),
            F.sum(col("count") - 1).alias("surplus_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("latest_date"),
        )
    )
