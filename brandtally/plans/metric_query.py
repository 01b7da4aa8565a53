"""Query metrics by field, date range and brand, with optional period-over-period comparison."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit

from brandtally.catalog import BUILT_IN, Catalog
from brandtally.choices import NoMatchError
from brandtally.dates import DateRange, resolve_range
from brandtally.facts import (
    ACCOUNT_KEY,
    CORE,
    CORE_DIMENSIONS,
    CORE_METRICS,
    filter_core_rows,
    parse_extras,
)
from brandtally.functions.rates import RATES
from brandtally.functions.text import contains_ignore_case
from brandtally.operators import metrics as metric_operators
from brandtally.operators.coverage import (
    add_completeness,
    summarize_completeness,
    monthly_coverage,
)
from brandtally.operators.skew import add_global_row_number
from brandtally.operators.validation import accepted
from brandtally.runtime import union_by_name
from brandtally.sources.platform import Platform
from brandtally.storage.fact_table import FactTable

log = logging.getLogger(__name__)

_NAMED_ACCOUNT_KEY = (*ACCOUNT_KEY, "account_name")


@dataclass(frozen=True)
class MetricResult:
    """A query's result rows, resolved date ranges and data completeness.

    All DataFrames are lazy, so completeness is only computed when it is read.
    """

    rows: DataFrame
    dimensions: tuple[str, ...]
    report: str
    dates: DateRange
    previous_dates: DateRange | None
    coverage: DataFrame = field(repr=False)
    core_in_scope: DataFrame = field(repr=False)

    def ordered(self) -> DataFrame:
        """Return the rows sorted in the standard dimension order."""
        sort_columns = metric_operators.dimension_order(self.dimensions)
        return self.rows.orderBy(*sort_columns) if sort_columns else self.rows

    def numbered(self) -> DataFrame:
        """Add a `row_no` column that follows the standard dimension order."""
        if not self.dimensions:
            return self.rows.withColumn("row_no", lit(1).cast("bigint"))
        return add_global_row_number(
            self.rows, metric_operators.dimension_order(self.dimensions)
        )

    def with_range(self) -> DataFrame:
        """Add the resolved date range as `date_from` and `date_to` columns."""
        bounds = {"date_from": lit(self.dates.start), "date_to": lit(self.dates.end)}
        return self.rows.withColumns(bounds)

    @cached_property
    def accounts(self) -> DataFrame:
        """Every account in scope, with its covered and missing days in the current range."""
        return self._completeness(*ACCOUNT_KEY)

    @property
    def incomplete_accounts(self) -> DataFrame:
        """Accounts with missing days, which make the totals partial sums."""
        return self.accounts.filter(~col("account_complete"))

    @property
    def verdict(self) -> DataFrame:
        """A single-row completeness summary: `complete`, `incomplete_accounts` and `worst`."""
        return summarize_completeness(self.accounts)

    def warning(self) -> str | None:
        """Return a user-facing warning if any days are missing, otherwise None."""
        count, complete, worst = self.verdict.first()
        if complete:
            return None
        return (
            f"These are partial sums: {count} account(s) lack days. The worst, {worst.source}"
            f" {worst.account_id}, has {worst.days_with_data} of {self.dates.days} days."
        )

    def with_completeness(self) -> DataFrame:
        """Add a `complete` flag, true if no account that may contribute to the row is missing days."""
        keys = [name for name in _NAMED_ACCOUNT_KEY if name in self.dimensions]
        if not keys:
            return self.rows.withColumn(
                "complete", self.verdict.select("complete").scalar()
            )
        accounts = self._completeness(*dict.fromkeys((*ACCOUNT_KEY, *keys)))
        flags = accounts.groupBy(*keys).agg(
            bool_and("account_complete").alias("complete")
        )
        return self.rows.join(flags, keys, "left").select(
            *self.rows.columns, "complete"
        )

    def _completeness(self, *columns: str) -> DataFrame:
        accounts = self.core_in_scope.select(*columns).distinct()
        return add_completeness(accounts, self.coverage, self.report, self.dates)


def query_metrics(
    facts: DataFrame | FactTable | Platform,
    fields: Sequence[str],
    *,
    today: date,
    report: str = CORE,
    date_preset: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
    sources: str | Sequence[str] | None = None,
    filters: Mapping[str, object] | None = None,
    brand: str | None = None,
    compare: str | None = None,
    catalog: Catalog = BUILT_IN,
) -> MetricResult:
    """Run a metric query against one report of the fact table.

    `fields` sets the grain: dimensions are grouping keys, additive metrics are summed, and derived
    rates are computed from those sums. Non-additive stored values, such as search position, are
    grouped as strings. `filters` are exact matches on dimensions.

    `brand` filters account names by case-insensitive substring and adds `account_name` to the
    fields. `compare` selects a comparison mode and drops `date`, since individual days cannot be
    matched across periods.

    `facts` is a DataFrame of fact rows (extras may be JSON strings), a `FactTable` or a `Platform`.
    For a `FactTable`, only the columns behind the fields are read, and brands and completeness come
    from its coverage summary. A `Platform` is queried eagerly, for only the required accounts, days
    and metrics; its tracked accounts define the brands and the accounts in scope.

    Raises `ValueError` for a reversed date range or an unknown value, listing the valid choices.
    If `brand` matches nothing, the error is a `NoMatchError` that holds all known brands.
    """
    sources = [sources] if isinstance(sources, str) else list(sources or ())
    if isinstance(facts, Platform):
        platform_source = facts.layout.source
        sources = sources or [platform_source.name]
        catalog = catalog.including(platform_source)
    dates = resolve_range(today, date_preset, date_from, date_to)
    previous_dates = None if compare is None else dates.shifted(compare)
    roles = _FieldRoles.of(catalog, report, sources)
    fields = list(
        dict.fromkeys([*fields, "account_name"] if brand and fields else fields)
    )
    dimensions, metrics = roles.split(fields)
    roles.require_dimensions(filters or {})

    if isinstance(facts, FactTable):
        release = facts.release
        coverage = facts.coverage(reports=[CORE, report], release=release)
        scan_range = DateRange((previous_dates or dates).start, dates.end)
        facts = facts.scan(sources, [report], scan_range, release)
    elif isinstance(facts, Platform):
        tracked = _tracked_accounts(facts, sources, filters or {})
        base_metrics = (
            metric for name in metrics for metric in RATES.get(name, [name])
        )
        required_fields = {*dimensions, *(filters or ()), *base_metrics}
        periods = [dates, previous_dates or dates]
        facts = _live_facts(
            replace(facts, settings=tracked), report, periods, required_fields, brand
        )
        coverage = union_by_name(
            monthly_coverage(facts), tracked.select(*_NAMED_ACCOUNT_KEY, "report")
        )
    else:
        coverage = facts
        facts = parse_extras(facts, [*dimensions, *(filters or ())])
    filtered = metric_operators.select_facts(facts, report, sources, filters)
    in_scope = filter_core_rows(coverage)
    if sources or report != CORE:
        in_scope = in_scope.filter(col("source").isin(roles.sources))
    if brand:
        matches_brand = contains_ignore_case(col("account_name"), lit(brand))
        brand_names = _brand_names(coverage, brand)
        filtered = filtered.filter(matches_brand)
        in_scope = in_scope.filter(matches_brand)

    if previous_dates is None:
        rows = metric_operators.summarize(
            filtered.filter(dates.holds()), dimensions, metrics
        )
    else:
        dimensions = [name for name in dimensions if name != "date"]
        periods = dates.holds(), previous_dates.holds()
        rows = metric_operators.compare(filtered, dimensions, metrics, *periods)
    if brand and report != CORE:
        # Core rows define the brands, so exclude account names that only appear in a breakdown.
        rows = rows.join(brand_names, "account_name", "left_semi")
    suffixes = metric_operators.COMPARISON_SUFFIXES if previous_dates else [""]
    output_columns = (name + suffix for name in fields for suffix in suffixes)
    rows = rows.select(*(name for name in output_columns if name in rows.columns))
    return MetricResult(
        rows, tuple(dimensions), report, dates, previous_dates, coverage, in_scope
    )


@dataclass(frozen=True)
class _FieldRoles:
    """A report's queryable dimensions and metrics, and the sources that provide the report."""

    sources: list[str]
    dimensions: frozenset[str]
    metrics: frozenset[str]

    @classmethod
    def of(cls, catalog: Catalog, report: str, sources: Sequence[str]) -> _FieldRoles:
        specs = catalog.shapes(sources, report)
        if not specs:
            known = sorted({spec.name for _, spec in catalog.shapes(sources)})
            raise ValueError(f"unknown report {report!r}; choose from {known}")
        additive = {
            *CORE_METRICS,
            *(name for _, spec in specs for name in spec.metrics),
        }
        metrics = additive | {
            name for name, operands in RATES.items() if additive.issuperset(operands)
        }
        stored_fields = {
            *CORE_DIMENSIONS,
            *(name for _, spec in specs for name in spec.fields),
        }
        return cls(
            [s.name for s, _ in specs],
            frozenset(stored_fields - metrics),
            frozenset(metrics),
        )

    def split(self, fields: Sequence[str]) -> tuple[list[str], list[str]]:
        """Validate `fields` and split them into dimensions and metrics, preserving order."""
        known = self.dimensions | self.metrics
        if not fields:
            raise ValueError(f"ask for at least one field from {sorted(known)}")
        if unknown := [name for name in fields if name not in known]:
            raise ValueError(f"unknown fields {unknown}; choose from {sorted(known)}")
        return [n for n in fields if n in self.dimensions], [
            n for n in fields if n in self.metrics
        ]

    def require_dimensions(self, filters: Mapping[str, object]) -> None:
        if unknown := [name for name in filters if name not in self.dimensions]:
            raise ValueError(
                f"cannot filter on {unknown}; choose from {sorted(self.dimensions)}"
            )


def _tracked_accounts(
    platform: Platform, sources: Sequence[str], filters: Mapping[str, object]
) -> DataFrame:
    """Return the accounts matching the filters, tagged as core rows because those define brands."""
    account_filters = {
        name: value for name, value in filters.items() if name in _NAMED_ACCOUNT_KEY
    }
    accounts = platform.accounts().withColumn("report", lit(CORE))
    return metric_operators.select_facts(accounts, CORE, sources, account_filters)


def _live_facts(
    platform: Platform,
    report: str,
    periods: Sequence[DateRange],
    required_fields: set[str],
    brand: str | None,
) -> DataFrame:
    """Fetch a report's valid rows with only the required metrics, optionally filtered by brand."""
    source = platform.layout.source
    spec = source.report(report)
    metrics = [
        name for name in (*spec.metrics, *spec.non_additive) if name in required_fields
    ]
    if brand:
        matches_brand = contains_ignore_case(col("account_name"), lit(brand))
        platform = replace(platform, settings=platform.accounts().filter(matches_brand))
    snapshot = platform.snapshot(report, periods, metrics)
    if snapshot.rejected:
        log.warning(
            "%s sent %d bad records, such as: %s",
            source.name,
            snapshot.rejected,
            snapshot.example,
        )
    return accepted(snapshot.checked)


def _brand_names(facts: DataFrame, brand: str) -> DataFrame:
    """Return the distinct account names containing `brand`, or raise `NoMatchError` if none do."""
    names = filter_core_rows(facts).select("account_name")
    matching = names.filter(contains_ignore_case(col("account_name"), lit(brand)))
    if matching.isEmpty():
        raise NoMatchError(
            f"no brand matches {brand!r}", "known brands", names.distinct()
        )
    return matching.distinct()
