"""Fill date gaps in account histories without modifying existing rows."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from brandtally.dates import DateRange
from brandtally.facts import ACCOUNT_KEY, CORE
from brandtally.operators.coverage import missing_history
from brandtally.operators.skew import join_lookup
from brandtally.operators.validation import accepted
from brandtally.plans.loading import quarantine_rejected_rows
from brandtally.runtime import run_concurrently, union_by_name, stage_as_parquet
from brandtally.sources.extraction import (
    EXTRACT_COLUMNS,
    ExtractionResult,
    plan_loads,
    fetch_extracts,
)
from brandtally.sources.feeds import EXTRACT_DAYS
from brandtally.sources.layouts import LAYOUTS, PageLayout
from brandtally.sources.pages import complete_loads
from brandtally.sources.paging import EXTRACT_KEY, PageSupplier
from brandtally.storage.run_log import ERROR, SUCCESS, Run
from brandtally.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

JOB = "healing"


@dataclass(frozen=True)
class HealingResult:
    """The logged `runs`, the accounts' missing days `before` and `after`, and the rows `added`.

    `after` and `added` read the fact table as of the end of the runs.
    """

    runs: Sequence[Run]
    before: DataFrame
    after: DataFrame
    added: DataFrame

    def by_account(self, metrics: Sequence[str] = ()) -> DataFrame:
        """Summarize missing days before and after, and added data, for each account with gaps."""
        dfs_by_name = {"missing_before": self.before, "missing_after": self.after}
        dfs_by_name["rows_added"] = self.added.select(*ACCOUNT_KEY, *metrics)
        combined_df = union_by_name(
            *(df.withColumn("part", lit(name)) for name, df in dfs_by_name.items())
        )
        return combined_df.groupBy(*ACCOUNT_KEY).agg(
            *(count_if(col("part") == name).alias(name) for name in dfs_by_name),
            *(F.sum(name).alias(name) for name in metrics),
        )


def heal_gaps(
    warehouse: Warehouse,
    supplier: PageSupplier,
    settings: DataFrame,
    loads: DataFrame | None = None,
    *,
    sources: Sequence[str] = (),
    chunk_days: int = EXTRACT_DAYS,
    layouts: Mapping[str, PageLayout] = LAYOUTS,
) -> HealingResult:
    """Append core rows for days missing between each tracked account's first and latest dates.

    Gaps are read from the coverage summary. `supplier` is queried only for accounts with gaps, and
    only for the `chunk_days` chunks that contain them. If it is limited to specific `loads`, it is
    queried for the complete core loads that cover the gaps, and each day is taken from the latest
    load with a completed extract for that account.

    Each source with such gaps gets one logged run. A failed request marks the run as an error, but
    rows from successful requests are still appended. A source that raises an exception is left
    unchanged and does not stop the others. The same applies if another job writes to the source's
    months concurrently, since that job may have filled the same gaps. Existing rows never change,
    and the append neither reads nor rewrites the months' existing files. A rerun retries only the
    remaining gaps.
    """
    spark, facts = warehouse.spark, warehouse.facts
    release = facts.release
    gaps_before = stage_as_parquet(
        missing_history(facts.coverage(sources, [CORE], release)), "holes"
    )
    tracked_gaps = gaps_before.join(settings, list(ACCOUNT_KEY), "left_semi")

    def heal_source(gap_range: Row) -> Run:
        source = gap_range.source
        dates = DateRange(*gap_range[1:])
        run = warehouse.runs.start(source, JOB, [CORE], dates)
        try:
            available_loads = loads
            if available_loads is None:
                available_loads = plan_loads(
                    spark, layouts[source], [CORE], dates, chunk_days
                )
            candidate_loads = _match_gaps_to_loads(
                tracked_gaps, complete_loads(available_loads, source), dates
            )
            extracts = candidate_loads.select(*EXTRACT_COLUMNS).distinct()
            extraction = fetch_extracts(extracts, supplier, layouts[source], settings)
            return _fill_missing_days(
                warehouse, run, candidate_loads, extraction, release
            )
        except Exception as error:
            log.error("healing %s failed: %s", source, error)
            message = f"{type(error).__name__}: {error}"
            return warehouse.runs.finish(run, ERROR, error_message=message)

    fetchable_gaps = tracked_gaps.filter(col("source").isin(list(layouts)))
    gap_ranges = fetchable_gaps.groupBy("source").agg(F.min("date"), F.max("date"))
    runs = run_concurrently(spark, heal_source, sorted(gap_ranges.collect()))

    gaps_after = missing_history(facts.coverage(sources, [CORE]))
    join_keys = [*ACCOUNT_KEY, "date"]
    core_facts = facts.read(sources, [CORE])
    added_rows = join_lookup(
        core_facts, gaps_before, join_keys, ["campaign_id", "campaign"], "left_semi"
    )
    return HealingResult(runs, gaps_before, gaps_after, added_rows)


def _match_gaps_to_loads(
    gaps: DataFrame, loads: DataFrame, dates: DateRange
) -> DataFrame:
    """Return one row per account, missing day and core load that covers that day."""
    overlap_start = greatest("date_from", lit(dates.start))
    overlap_end = least("date_to", lit(dates.end))
    overlapping_loads = loads.filter(
        (col("report") == CORE) & (overlap_start <= overlap_end)
    )
    load_days = overlapping_loads.withColumn(
        "date", explode(sequence(overlap_start, overlap_end))
    )
    return stage_as_parquet(
        join_lookup(gaps, load_days, ["source", "date"], ["account_id"], "inner"),
        "claims",
    )


def _fill_missing_days(
    warehouse: Warehouse,
    run: Run,
    candidate_loads: DataFrame,
    extraction: ExtractionResult,
    release: int,
) -> Run:
    """Fill each day missing in `release` from its latest completed extract, then finish the run."""
    latest_loads = (
        candidate_loads.join(extraction.finished, list(EXTRACT_KEY), "left_semi")
        .groupBy("account_id", "date")
        .agg(F.max(struct("loaded_at", "load_id"))["load_id"].alias("load_id"))
    )
    staged_rows, extract_entries = extraction.on_days(latest_loads)
    error = extraction.failures().get(CORE)

    warehouse.extracts.keep(run.id, extract_entries)
    quarantine_rejected_rows(staged_rows, warehouse.quarantine, f"run-{run.id}")
    return warehouse.runs.finish(
        run,
        ERROR if error else SUCCESS,
        error_message=error,
        rows_written=staged_rows.accepted,
        rows_rejected=staged_rows.rejected,
        fact_release=warehouse.facts.add(
            accepted(staged_rows.checked), missing_in=release
        ),
    )
