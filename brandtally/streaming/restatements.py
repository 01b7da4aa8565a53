"""Keep the fact table up to date as load manifests arrive, in any order."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, sequence, struct

from brandtally.dates import merge_days_into_ranges
from brandtally.plans.loading import load_slices
from brandtally.runtime import run_concurrently, local_table, union_by_name
from brandtally.sources.layouts import LAYOUTS, PageLayout
from brandtally.sources.pages import validate_pages, complete_loads, get_load_pages
from brandtally.sources.staging import StagedRows
from brandtally.storage.fact_table import Slice
from brandtally.storage.published import PublishedTable
from brandtally.storage.warehouse import Warehouse
from brandtally.streaming.base import StreamJob

_REPORT_DAY_KEY = ("source", "report", "date")
_LOAD_COLUMNS = ("loaded_at", "load_id", "date_from", "date_to")
_LATEST_LOAD_SCHEMA = (
    "source string, report string, date date,"
    " loaded_at timestamp_ntz, load_id bigint, date_from date, date_to date"
)


class RestatementStream(StreamJob):
    """Overwrite the rows for each report and day with the latest complete load covering that day.

    The job streams manifests rather than pages: a manifest lands after its last page, so a batch
    never contains a partial load. A state table tracks the latest load per day, which prevents a
    late-arriving older load from overwriting a newer one. `read_pages` returns the pages that
    have landed by the time it is called.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        read_pages: Callable[[], DataFrame],
        settings: DataFrame | None = None,
        layouts: Mapping[str, PageLayout] = LAYOUTS,
    ):
        super().__init__(warehouse.spark, f"{warehouse.path}/restatements")
        self._warehouse = warehouse
        self._read_pages = read_pages
        self._settings = settings
        self._layouts = layouts
        self._winners = PublishedTable(
            self.spark, f"{self.path}/winners", _LATEST_LOAD_SCHEMA
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._winners.has_applied(batch_id):
            return
        candidate_loads = (
            complete_loads(batch_df)
            .filter("date_from <= date_to")
            .select(
                "source",
                "report",
                *_LOAD_COLUMNS,
                explode(sequence("date_from", "date_to")).alias("date"),
                lit(True).alias("is_new"),
            )
        )
        # One row per report and day, so size depends on the catalog and dates, not on data volume.
        latest_loads = (
            candidate_loads.unionByName(
                self._winners.read().withColumn("is_new", lit(False))
            )
            .groupBy(*_REPORT_DAY_KEY)
            .agg(F.max(struct(*_LOAD_COLUMNS, "is_new")).alias("load"))
            .select(*_REPORT_DAY_KEY, "load.*")
        )
        restated_days = latest_loads.filter("is_new").drop("is_new").collect()
        if restated_days:
            staged_rows = StagedRows.write(self._checked(restated_days))
            load_slices(
                self._warehouse,
                _build_slices(restated_days),
                staged_rows,
                f"batch-{batch_id}",
            )
            # Commit state last, so a retry after an earlier crash restates the same days again.
            self._winners.replace_partitions(
                latest_loads.drop("is_new"), batch_id=batch_id
            )

    def winners(self) -> DataFrame:
        """Return the current `load_id` for each loaded source, report and date."""
        return self._winners.read().select(*_REPORT_DAY_KEY, "load_id")

    def _checked(self, restated_days: Sequence[Row]) -> DataFrame:
        """Validate the selected loads and return their rows for the restated days, plus rejects."""
        days_df = local_table(self.spark, restated_days, _LATEST_LOAD_SCHEMA)
        pages = self._read_pages()

        def validate_source(source: str) -> DataFrame:
            source_days = (day for day in restated_days if day.source == source)
            loads = {
                (day.load_id, day.report, day.date_from, day.date_to)
                for day in source_days
            }
            manifests = local_table(
                self.spark,
                loads,
                "load_id bigint, report string, date_from date, date_to date",
            )
            source_pages = pages.filter(
                col("load_id").isin([load_id for load_id, *_ in loads])
            )
            layout = self._layouts[source]
            return validate_pages(
                get_load_pages(manifests, source_pages), layout, self._settings
            ).drop("record")

        validated_df = union_by_name(
            *run_concurrently(
                self.spark, validate_source, {day.source for day in restated_days}
            )
        )
        restated_flags = broadcast(
            days_df.select("load_id", "date", lit(True).alias("won"))
        )
        flagged_df = validated_df.join(restated_flags, ["load_id", "date"], "left")
        return flagged_df.filter("won OR reject_reason IS NOT NULL")


def _build_slices(restated_days: Sequence[Row]) -> list[Slice]:
    dates_by_report = defaultdict(list)
    for day in restated_days:
        dates_by_report[day.source, day.report].append(day.date)
    return [
        Slice(*key, date_range)
        for key, dates in dates_by_report.items()
        for date_range in merge_days_into_ranges(dates)
    ]
