"""Export saved queries on the fact table as CSV."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame

from brandtally.catalog import BUILT_IN, Catalog
from brandtally.dates import DEFAULT_PRESET, DateRange, resolve_range
from brandtally.facts import COMMON_DIMENSIONS, CORE, parse_extras
from brandtally.operators.metrics import project, select_facts, summarize
from brandtally.runtime import run_concurrently, stage_as_parquet
from brandtally.storage.exports import Exports, WrittenExport

log = logging.getLogger(__name__)

FactReader = Callable[[Sequence[str], Sequence[str], DateRange], DataFrame]
"""Reads facts by sources, reports and dates, like `FactTable.read`. May return a superset."""


@dataclass(frozen=True)
class SavedExport:
    """A saved query. `field_names` lists the columns in order; empty `sources` means all sources."""

    name: str
    field_names: tuple[str, ...]
    sources: tuple[str, ...] = ()
    report: str = CORE
    date_preset: str = DEFAULT_PRESET
    filename: str | None = None
    export_id: int | None = None

    @property
    def file_name(self) -> str:
        return self.filename or f"{self.name}.csv"

    def affected_by(self, source: str) -> bool:
        return not self.sources or source in self.sources

    def metrics(self, catalog: Catalog) -> list[str]:
        """Return the fields to sum. All other fields are grouped by their stored value."""
        additive = {name for _, report in catalog.shapes() for name in report.metrics}
        return [name for name in self.field_names if name in additive]

    def dimensions(self, catalog: Catalog) -> list[str]:
        return [name for name in self.field_names if name not in self.metrics(catalog)]

    def validate(self, today: date, catalog: Catalog) -> DateRange:
        """Return the export's date range, or raise `ValueError` if the definition is invalid."""
        known = {
            *COMMON_DIMENSIONS,
            *(name for _, r in catalog.shapes() for name in r.fields),
        }
        if not self.field_names:
            raise ValueError("an export needs at least one field")
        if unknown := [name for name in self.field_names if name not in known]:
            raise ValueError(f"unknown fields {unknown}; choose from {sorted(known)}")
        return resolve_range(today, self.date_preset)


@dataclass(frozen=True)
class _ScanRequirements:
    """The combined sources, dates and fields required by exports of the same report."""

    report: str
    sources: list[str]
    dates: DateRange
    dimensions: list[str]
    metrics: list[str]

    @classmethod
    def of(
        cls, exports: Sequence[SavedExport], today: date, catalog: Catalog
    ) -> _ScanRequirements:
        def merge_distinct(lists: Iterable[Sequence[str]]) -> list[str]:
            return list(dict.fromkeys(chain(*lists)))

        ranges = [export.validate(today, catalog) for export in exports]
        sources = [export.sources for export in exports]
        return cls(
            exports[0].report,
            merge_distinct(sources) if all(sources) else [],
            DateRange(
                min(dates.start for dates in ranges), max(dates.end for dates in ranges)
            ),
            merge_distinct(export.dimensions(catalog) for export in exports),
            merge_distinct(export.metrics(catalog) for export in exports),
        )

    def read(self, read_facts: FactReader) -> DataFrame:
        return parse_extras(
            read_facts(self.sources, [self.report], self.dates), self.dimensions
        )

    def among(self, facts: DataFrame) -> DataFrame:
        return select_facts(facts.filter(self.dates.holds()), self.report, self.sources)

    def answer_from(self, facts: DataFrame) -> DataFrame:
        return summarize(self.among(facts), self.dimensions, self.metrics)


@dataclass(frozen=True)
class ExportOutcome:
    """The result of an export: either the written files or an error message."""

    export: SavedExport
    written: WrittenExport | None = None
    error: str | None = None


def read_saved_exports(definitions: DataFrame) -> list[SavedExport]:
    """Collect the export definitions to the driver, since each one configures a job to launch."""
    return [
        SavedExport(
            row.name,
            tuple(row.field_names),
            tuple(row.sources or ()),
            row.report,
            row.date_preset,
            row.filename,
            row.export_id,
        )
        for row in sorted(definitions.collect(), key=lambda row: row.export_id)
    ]


def refresh_exports(
    read_facts: FactReader,
    target: Exports,
    exports: Sequence[SavedExport],
    today: date,
    catalog: Catalog = BUILT_IN,
    *,
    name: str | None = None,
    loaded: Sequence[str] | None = None,
) -> list[ExportOutcome]:
    """Rewrite all exports, only the one called `name`, or those affected by the `loaded` sources.

    Exports of the same report share a single scan of the facts. A failed export keeps its previous
    files and does not stop the others. Exports run concurrently, except that those sharing a file
    name run sequentially, so the last one listed overwrites the rest.
    """
    if name is not None and all(export.name != name for export in exports):
        raise ValueError(
            f"unknown export {name!r}; choose from {[e.name for e in exports]}"
        )
    by_file = defaultdict(list)
    by_report = defaultdict(list)
    for export in exports:
        if name in (None, export.name) and (
            loaded is None or any(map(export.affected_by, loaded))
        ):
            by_file[export.file_name].append(export)
            # Invalid definitions are reported later, by `write_export`.
            with suppress(ValueError):
                export.validate(today, catalog)
                by_report[export.report].append(export)

    def try_shared_scan(report: str) -> DataFrame | None:
        try:
            return _stage_shared_scan(read_facts, by_report[report], today, catalog)
        except Exception as error:
            log.warning("the exports of %s cannot share a scan: %s", report, error)
            return None

    def write_export(export: SavedExport) -> ExportOutcome:
        try:
            requirements = _ScanRequirements.of([export], today, catalog)
            facts = scans.get(export.report)
            rows = requirements.answer_from(
                requirements.read(read_facts) if facts is None else facts
            )
            written = target.write(export.file_name, rows.select(*export.field_names))
            return ExportOutcome(export, written)
        except Exception as error:
            log.error("export %s failed: %s", export.name, error)
            return ExportOutcome(export, error=str(error))

    shared_reports = [
        report
        for report, report_exports in by_report.items()
        if len(report_exports) > 1
    ]
    scans = dict(
        zip(
            shared_reports,
            run_concurrently(target.spark, try_shared_scan, shared_reports),
            strict=True,
        )
    )
    results = run_concurrently(
        target.spark, lambda group: [write_export(e) for e in group], by_file.values()
    )
    return [outcome for outcomes in results for outcome in outcomes]


def _stage_shared_scan(
    read_facts: FactReader,
    exports: Sequence[SavedExport],
    today: date,
    catalog: Catalog,
) -> DataFrame:
    """Stage the data required by several exports as Parquet, with extras as typed columns.

    Rows are pre-aggregated to the finest grain required, unless an export needs unaggregated rows.
    """
    requirements = _ScanRequirements.of(exports, today, catalog)
    grain = list(dict.fromkeys(("report", "source", "date", *requirements.dimensions)))
    transform = (
        summarize if all(export.metrics(catalog) for export in exports) else project
    )
    return stage_as_parquet(
        transform(
            requirements.among(requirements.read(read_facts)),
            grain,
            requirements.metrics,
        ),
        "exports",
    )
