"""Date coverage and gap detection for each account.

Rows are aggregated map-side into a day bitmap and a row count per account, report and month. Every
function here accepts either fact rows or that summary, which a fact table keeps up to date: pass
`FactTable.coverage()` to avoid scanning fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    flatten,
    lead,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from brandtally.dates import DateRange
from brandtally.facts import ACCOUNT_KEY, filter_core_rows, in_report, report_name
from brandtally.functions.aggregates import total
from brandtally.functions.days import (
    date_range_bitmap,
    day_bit,
    format_date_list,
    bitmap_to_dates,
    missing_days,
    trunc_to_month,
)
from brandtally.runtime import built_once, union_by_name

COVERAGE_SCHEMA = (
    "source string, report string, account_id string, account_name string, month date,"
    " row_count bigint, first_date date, latest_date date, day_bits int"
)


def monthly_coverage(facts: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Build the `COVERAGE_SCHEMA` summary: date span and day bitmap per report, account name and month."""
    keys = ["source", report_name(), "account_id", "account_name", "month", *extra_keys]
    return aggregate_date_spans(facts, keys, bit_or("day_bits").alias("day_bits"))


def aggregate_date_spans(
    facts: DataFrame, keys: Sequence[str | Column], *extra_aggs: Column
) -> DataFrame:
    """Compute `row_count`, `first_date`, `latest_date` and any `extra_aggs` per group."""
    return (
        _as_summary(facts)
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("latest_date").alias("latest_date"),
            *extra_aggs,
        )
    )


def _as_summary(df: DataFrame) -> DataFrame:
    """Add per-row summary columns to fact rows; return an existing summary unchanged."""
    return df if "day_bits" in df.columns else df.withColumns(_row_summary_columns())


@built_once
def _row_summary_columns() -> dict[str, Column]:
    day = col("date")
    span = {"row_count": lit(1), "first_date": day, "latest_date": day}
    return span | {"month": trunc_to_month(day), "day_bits": day_bit("date")}


def overlaps(dates: DateRange) -> Column:
    """Return whether a summary row's date span overlaps `dates`."""
    return expr(
        f"latest_date >= DATE '{dates.start}' AND first_date <= DATE '{dates.end}'"
    )


def _collect_days() -> Column:
    """Collect the dates covered by a group of summary rows. Expects at most one row per month."""
    return flatten(collect_list(bitmap_to_dates("month", "day_bits")))


def _days_with_data(
    df: DataFrame, keys: Sequence[str], dates: DateRange | None = None
) -> DataFrame:
    """Return each group's `days` with data, optionally restricted to `dates`.

    `days_with_data` is counted from the bitmaps, so a query that needs only the count never expands them.
    """
    bitmap = bit_or("day_bits")
    if dates is not None:
        bitmap = bitmap.bitwiseAND(date_range_bitmap("month", dates))
    monthly = _as_summary(df).groupBy(*keys, "month").agg(bitmap.alias("day_bits"))
    day_count = expr("CAST(sum(bit_count(day_bits)) AS INT) AS days_with_data")
    return monthly.groupBy(*keys).agg(_collect_days().alias("days"), day_count)


def report_spans(facts: DataFrame) -> DataFrame:
    """Return the date span of every loaded report."""
    return aggregate_date_spans(facts, ["source", report_name()])


def account_spans(facts: DataFrame, source: str | None = None) -> DataFrame:
    """Return the date span of each account's core rows; a renamed account has one per name."""
    return aggregate_date_spans(
        filter_core_rows(facts, source), [*ACCOUNT_KEY, "account_name"]
    )


def account_history(facts: DataFrame, source: str | None = None) -> DataFrame:
    """Return `account_spans` plus `missing`, the dates in a span with no core row under any account name."""
    monthly = monthly_coverage(filter_core_rows(facts, source)).repartition(
        *ACCOUNT_KEY
    )
    spans = aggregate_date_spans(
        monthly, [*ACCOUNT_KEY, "account_name"], _collect_days().alias("days")
    )
    days = flatten(collect_set("days").over(Window.partitionBy(*ACCOUNT_KEY)))
    missing = missing_days(col("first_date"), col("latest_date"), days)
    return spans.withColumn("missing", missing).drop("days")


def missing_history(facts: DataFrame) -> DataFrame:
    """Return one row per account and missing `date` between its first and latest core rows."""
    days = col("days")
    missing = missing_days(array_min(days), array_max(days), days)
    return _days_with_data(filter_core_rows(facts), ACCOUNT_KEY).select(
        *ACCOUNT_KEY, explode(missing).alias("date")
    )


def history_gaps(
    facts: DataFrame, source: str | None = None, examples: int = 5
) -> DataFrame:
    """Return accounts with gaps in their history, with the number of missing days and the earliest ones."""
    history = account_history(facts, source).filter(size("missing") > 0)
    return history.select(
        *ACCOUNT_KEY,
        "account_name",
        "first_date",
        "latest_date",
        size("missing").cast("bigint").alias("missing_days"),
        format_date_list(F.slice("missing", 1, examples)).alias("first_missing"),
    )


def date_gaps(facts: DataFrame, dates: DateRange) -> DataFrame:
    """Return the missing days in `dates` for each report and account that has ever had data.

    A row with a null `account_id` is the rollup over all accounts of the report.
    """
    account_or_rollup = explode(array("account_id", lit(None)))
    with_rollup = facts.withColumn("report", report_name()).withColumn(
        "account_id", account_or_rollup
    )
    missing = missing_days(lit(dates.start), lit(dates.end), col("days"))
    return _days_with_data(
        with_rollup, ["source", "report", "account_id"], dates
    ).select(
        "source",
        "report",
        "account_id",
        lit(dates.days).alias("days_requested"),
        "days_with_data",
        format_date_list(missing).alias("missing_dates"),
    )


def coverage_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the reports and accounts that gained or lost days between two snapshots of the facts.

    A restatement clears every day that its load has no rows for, so a broken extract shows up here
    as `lost_dates` regardless of its run status.
    """
    keys = ["source", "report", "account_id"]
    snapshots = {"before": before, "after": after}
    summaries = (
        _as_summary(df).select(
            "source",
            report_name(),
            "account_id",
            "month",
            col("day_bits").alias(side),
            col("row_count").alias(f"rows_{side}"),
        )
        for side, df in snapshots.items()
    )
    row_counts = [total(f"rows_{side}").alias(f"rows_{side}") for side in snapshots]
    lost_dates = sort_array(
        flatten(collect_list(bitmap_to_dates("month", "before & ~after")))
    )
    return (
        union_by_name(*summaries)
        .groupBy(*keys, "month")
        .agg(
            *row_counts,
            *(coalesce(bit_or(side), lit(0)).alias(side) for side in snapshots),
        )
        .groupBy(keys)
        .agg(
            *row_counts,
            expr("sum(bit_count(after & ~before))").alias("days_gained"),
            size(lost_dates).cast("bigint").alias("days_lost"),
            format_date_list(lost_dates).alias("lost_dates"),
        )
        .filter("days_gained + days_lost > 0")
    )


def add_completeness(
    accounts: DataFrame, facts: DataFrame, report: str, dates: DateRange
) -> DataFrame:
    """Add `days_with_data`, `account_complete` and `missing_dates` to `accounts`.

    The check is per account because data from other accounts would otherwise mask a gap.
    """
    days = coalesce("days", array())
    day_count = expr("coalesce(days_with_data, 0)")
    in_range = _as_summary(facts).filter(in_report(report) & overlaps(dates))
    account_days = _days_with_data(in_range, ACCOUNT_KEY, dates)
    return (
        accounts.join(account_days, list(ACCOUNT_KEY), "left")
        .withColumns(
            {
                "days_with_data": day_count,
                "account_complete": day_count == dates.days,
                "missing_dates": missing_days(lit(dates.start), lit(dates.end), days),
            }
        )
        .drop("days")
    )


def summarize_completeness(accounts: DataFrame) -> DataFrame:
    """Aggregate `add_completeness` output into one row: `incomplete_accounts`, `complete` and `worst`."""
    is_incomplete = ~col("account_complete")
    return accounts.agg(
        count_if(is_incomplete).alias("incomplete_accounts"),
        (count_if(is_incomplete) == 0).alias("complete"),
        F.min(when(is_incomplete, struct("days_with_data", *ACCOUNT_KEY))).alias(
            "worst"
        ),
    )


def backfill_ranges(facts: DataFrame, chunk_days: int, window_start: date) -> DataFrame:
    """Split the gaps in each account's history into ranges of at most `chunk_days` days.

    `in_sync_window` flags ranges starting on or after `window_start`, which the daily sync reloads anyway.
    """
    account_window = Window.partitionBy(*ACCOUNT_KEY)
    gaps = (
        _days_with_data(filter_core_rows(facts), ACCOUNT_KEY)
        .select(*ACCOUNT_KEY, explode("days").alias("date"))
        .select(
            *ACCOUNT_KEY,
            date_add("date", 1).alias("first"),
            date_sub(lead("date").over(account_window.orderBy("date")), 1).alias(
                "last"
            ),
        )
        .filter("first <= last")
    )
    chunk_starts = expr(f"sequence(first, last, INTERVAL {chunk_days} DAYS)")
    date_to = least("last", date_add("date_from", chunk_days - 1))
    return gaps.withColumn("date_from", explode(chunk_starts)).select(
        *ACCOUNT_KEY,
        row_number().over(account_window.orderBy("date_from")).alias("chunk_no"),
        "date_from",
        date_to.alias("date_to"),
        (datediff(date_to, "date_from") + 1).alias("days"),
        (col("date_from") >= window_start).alias("in_sync_window"),
    )
