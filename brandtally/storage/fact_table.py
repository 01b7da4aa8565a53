"""The persisted fact table, where platform restatements overwrite whole slices.

Each month of a report is one partition, keyed by its first day. Rows for only a few accounts or
days go to the month's *supplement*, a partition keyed by its last day, so that the write does not
rewrite other accounts' files. The next restatement of the month merges the supplement back in.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    last_day,
    lit,
    map_values,
    raise_error,
    struct,
    when,
)

from brandtally.catalog import BUILT_IN, IDENTIFIER, Catalog, validate_identifiers
from brandtally.dates import DateRange
from brandtally.facts import (
    FACT_COLUMNS,
    FACT_SCHEMA,
    FACT_TYPES,
    parse_extras,
    report_name,
)
from brandtally.functions.aggregates import any_of
from brandtally.functions.days import trunc_to_month
from brandtally.operators.coverage import COVERAGE_SCHEMA, monthly_coverage, overlaps
from brandtally.operators.skew import Transform, join_lookup
from brandtally.runtime import (
    CODEGEN_LIMIT_CONF,
    SMALL_PARTITION_CONF,
    built_once,
    default_settings,
    union_by_name,
)
from brandtally.storage.extras_columns import ExtrasColumns
from brandtally.storage.files import Folder
from brandtally.storage.published import (
    PartitionFilter,
    PublishedTable,
    every_partition,
    no_partition,
)
from brandtally.storage.summaries import Summaries

log = logging.getLogger(__name__)

_REPORT_KEY = ("source", "report")
_PARTITION_BY = (*_REPORT_KEY, "month")
_STORED_SCHEMA = (
    f"{FACT_SCHEMA}, month date, odd_shape struct<source string, report string>"
)
# Imported rows may have source or report names that are invalid as catalog identifiers and folder
# names. They share this fallback partition and keep their original names in `odd_shape`.
_FALLBACK_PARTITION = "-"
_COLUMNS_FILE = "_extras.json"


def _is_fallback_partition(source: str, *_: str) -> bool:
    return source == _FALLBACK_PARTITION


def _month_start(month: str) -> str:
    return f"{month[:-2]}01"


def _is_supplement(_source: str, _report: str, month: str) -> bool:
    return month != _month_start(month)


def _overlaps_month(dates: DateRange, month: str) -> bool:
    return (
        dates.start.replace(day=1).isoformat()
        <= _month_start(month)
        <= dates.end.isoformat()
    )


@dataclass(frozen=True)
class Slice:
    """The unit of replacement: one report of one source over a date range, for all accounts."""

    source: str
    report: str
    dates: DateRange

    def __post_init__(self) -> None:
        validate_identifiers(self.source, self.report)

    def holds(self) -> Column:
        return (
            expr(f"source = '{self.source}' AND report = '{self.report}'")
            & self.dates.holds()
        )

    def touches(self, source: str, report: str, month: str) -> bool:
        return (source, report) == (self.source, self.report) and _overlaps_month(
            self.dates, month
        )


class FactTable:
    """Fact rows in Parquet, partitioned by source, report and month and sorted by date.

    Extras declared in `catalog` when the table is first used are stored in dedicated columns.
    Those declared later stay in the map, with the same query results. Every write also stores a
    summary of the days it covers, which `coverage` reads.
    """

    def __init__(self, spark: SparkSession, path: str, catalog: Catalog = BUILT_IN):
        self._spark = spark
        self._path = path
        self._declared = catalog.extras

    @cached_property
    def files(self) -> PublishedTable:
        schema = ", ".join(
            (_STORED_SCHEMA, *(f"{name} string" for name in self._extras.names))
        )
        return PublishedTable(self._spark, self._path, schema, _PARTITION_BY)

    @property
    def release(self) -> int:
        """The current release number; every write increments it by one."""
        return self.files.release().number

    def read(
        self,
        sources: Sequence[str] = (),
        reports: Sequence[str] = (),
        dates: DateRange | None = None,
        release: int | None = None,
    ) -> DataFrame:
        """Return rows exactly as written, optionally filtered by source, report and date.

        Partitions are pruned before file listing. Pass `release` to read an earlier snapshot.
        """
        return self._as_written(self._stored(sources, reports, dates, release))

    def scan(
        self,
        sources: Sequence[str] = (),
        reports: Sequence[str] = (),
        dates: DateRange | None = None,
        release: int | None = None,
    ) -> DataFrame:
        """Like `read`, for queries: `extras` has exactly the declared keys, null where absent.

        This enables column pruning and Parquet predicate pushdown on those keys.
        """
        stored_df = self._stored(sources, reports, dates, release)
        extras = self._extras.map_of(self._declared).cast(FACT_TYPES["extras"])
        return stored_df.withColumn("extras", extras).selectExpr(*FACT_COLUMNS)

    def coverage(
        self,
        sources: Sequence[str] = (),
        reports: Sequence[str] = (),
        release: int | None = None,
    ) -> DataFrame:
        """Return `monthly_coverage` for the given sources and reports without scanning facts."""
        release = self.release if release is None else release
        is_requested = _build_partition_filter(sources, reports)

        def should_read(*partition: str) -> bool:
            return _is_fallback_partition(*partition) or is_requested(*partition)

        rows = _filter_by_source_and_report(
            self._coverage.read(should_read, release), sources, reports
        )
        has_supplement = self.files.folders(
            lambda *p: should_read(*p) and _is_supplement(*p), release
        )
        return monthly_coverage(rows) if has_supplement else rows

    def load(self, rows: DataFrame) -> int:
        """Overwrite the table with `rows` and return the new release number.

        Rows without a report default to the core report, and extras may be JSON strings.
        """
        normalized_df = rows.withColumn("report", report_name()).selectExpr(
            *FACT_COLUMNS
        )
        return self._place_and_publish(
            _with_month_partition(normalized_df), every_partition
        )

    def replace(
        self,
        slices: Sequence[Slice],
        rows: DataFrame,
        preserved_accounts: DataFrame | None = None,
    ) -> int:
        """Overwrite `slices` with `rows` and return the new release number.

        Days and accounts missing from `rows` are cleared, except for each `source`, `report` and
        `account_id` in `preserved_accounts`. Only months that overlap the slices are rewritten. A
        row outside the slices would be duplicated on every reload, so it fails the write. Like any
        failure, this leaves the table unchanged.
        """

        def should_rewrite(*partition: str) -> bool:
            return any(slice_.touches(*partition) for slice_ in slices)

        in_slices = any_of(slice_.holds() for slice_ in slices)
        out_of_slice_error = raise_error(
            lit("a new row lies outside the slices being replaced")
        )
        new_df = rows.selectExpr(*FACT_COLUMNS).withColumn(
            "date", when(in_slices, col("date")).otherwise(out_of_slice_error)
        )
        release = self.release
        existing_df = self.files.read(should_rewrite, release)
        if preserved_accounts is None:
            # The date-only predicate is pushed down to Parquet to skip the days being replaced.
            outside_dates = any_of(
                ~dates.holds() for dates in {slice_.dates for slice_ in slices}
            )
            retained_df = existing_df.filter(outside_dates & ~in_slices)
        else:
            flagged_df = self._marked(
                existing_df, preserved_accounts.select(*_REPORT_KEY, "account_id")
            )
            retained_df = flagged_df.filter(~in_slices | col("named")).drop("named")
        # Slice names are validated identifiers, so these rows do not need `_partition_columns`.
        return self._publish(
            _with_month_partition(union_by_name(retained_df, new_df)),
            should_rewrite,
            release,
        )

    def replace_accounts(
        self, source: str, accounts: DataFrame, dates: DateRange, rows: DataFrame
    ) -> int:
        """Replace the data of a source's `accounts` in `dates`, across all reports, with `rows`.

        `accounts` has one row per `account_id`. `rows` must belong to those accounts and fall
        within `dates`, and are written to supplement partitions. A month's main partition is
        rewritten only if its coverage includes one of the accounts.
        """
        release = self.release
        account_ids = accounts.select("account_id")

        def in_scope(stored_source: str, _report: str, month: str) -> bool:
            return stored_source in (source, _FALLBACK_PARTITION) and _overlaps_month(
                dates, month
            )

        coverage_df = self._coverage.read(
            lambda *p: in_scope(*p) and not _is_supplement(*p), release
        )
        overlapping_df = coverage_df.filter((col("source") == source) & overlaps(dates))
        has_accounts = _partition_filter_for_rows(
            overlapping_df.join(account_ids, "account_id", "left_semi")
        )

        def should_rewrite(*partition: str) -> bool:
            return in_scope(*partition) and (
                _is_supplement(*partition) or has_accounts(*partition)
            )

        flagged_df = self._marked(
            _restore_report_key(self.files.read(should_rewrite, release)), account_ids
        )
        is_replaced = col("named") & (col("source") == source) & dates.holds()
        retained_df = flagged_df.filter(~is_replaced).drop("named")
        output_df = union_by_name(retained_df, _with_supplement_partition(rows))
        return self._place_and_publish(output_df, should_rewrite, release, in_scope)

    def add(self, rows: DataFrame, missing_in: int | None = None) -> int:
        """Append `rows`, rewriting only supplement partitions. `rows` is evaluated twice.

        `missing_in` is the release in which the rows were found to be missing. If another job has
        since written to one of their months, the write fails to avoid possible duplicates.
        """
        is_target_month = _partition_filter_for_rows(_with_month_partition(rows))

        def should_rewrite(*partition: str) -> bool:
            return is_target_month(*partition) and _is_supplement(*partition)

        if is_target_month is no_partition:
            return self.release
        release = self.release if missing_in is None else missing_in
        existing_df = _restore_report_key(self.files.read(should_rewrite, release))
        output_df = union_by_name(existing_df, _with_supplement_partition(rows))
        return self._place_and_publish(
            output_df, should_rewrite, release, is_target_month
        )

    def rewrite(self, transform: Transform, affected: Transform | None = None) -> int:
        """Rewrite the table by applying `transform`. Fails on a conflicting concurrent write.

        `affected` returns each `source`, `report` and `date` whose rows may need to change. If it
        is given, only those months are transformed, and no row may move to another month.
        """
        release = self.release
        should_rewrite = every_partition
        if affected is not None:
            should_rewrite = _partition_filter_for_rows(
                _with_month_partition(affected(self.read(release=release)))
            )
        transformed_df = transform(
            self._as_written(
                _restore_report_key(self.files.read(should_rewrite, release))
            )
        )
        return self._place_and_publish(
            _with_month_partition(transformed_df.select(*FACT_COLUMNS)),
            should_rewrite,
            release,
        )

    def clear(self, slice_: Slice) -> int:
        """Remove all rows in a slice."""
        return self.replace([slice_], self.files.read(no_partition))

    @cached_property
    def _extras(self) -> ExtrasColumns:
        """The table's persisted extras columns, regardless of the catalog it is opened with."""
        folder = Folder(self._spark, self._path)
        if not folder.exists(_COLUMNS_FILE) and not folder.names():
            with suppress(FileExistsError):
                folder.create(_COLUMNS_FILE, json.dumps(self._declared))
        extras_keys = (
            json.loads(folder.read(_COLUMNS_FILE))
            if folder.exists(_COLUMNS_FILE)
            else []
        )
        return ExtrasColumns(tuple(extras_keys))

    @cached_property
    def _coverage(self) -> Summaries:
        def summarize(stored_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
            return monthly_coverage(_restore_report_key(stored_df), group_by)

        return Summaries(
            self.files, _PARTITION_BY, "_coverage", COVERAGE_SCHEMA, summarize
        )

    def _stored(
        self,
        sources: Sequence[str],
        reports: Sequence[str],
        dates: DateRange | None,
        release: int | None,
    ) -> DataFrame:
        release = self.release if release is None else release
        rows = self.files.read(
            _build_partition_filter(sources, reports, dates), release
        )
        if self.files.folders(_is_fallback_partition, release):
            fallback_df = _restore_report_key(
                self.files.read(_is_fallback_partition, release)
            )
            rows = rows.unionByName(
                _filter_by_source_and_report(fallback_df, sources, reports)
            )
        return rows if dates is None else rows.filter(dates.holds())

    def _as_written(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.withColumn("extras", self._extras.whole_map()).selectExpr(
            *FACT_COLUMNS
        )

    def _marked(self, stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Add a `named` flag for rows that match `keys_df`, joining on all of its columns."""
        lookup_df = keys_df.distinct().withColumn("named", lit(True))
        salt_columns = ["date", "campaign", *self._extras.names, map_values("extras")]
        return join_lookup(stored_df, lookup_df, keys_df.columns, salt_columns).fillna(
            False, "named"
        )

    def _place_and_publish(
        self,
        rows: DataFrame,
        should_rewrite: PartitionFilter,
        read_from: int | None = None,
        watched: PartitionFilter = no_partition,
    ) -> int:
        return self._publish(
            rows.withColumns(_partition_columns()), should_rewrite, read_from, watched
        )

    def _publish(
        self,
        rows: DataFrame,
        should_rewrite: PartitionFilter,
        read_from: int | None,
        watched: PartitionFilter = no_partition,
    ) -> int:
        """Publish `rows` as a few evenly sized files; rebalancing splits large partitions."""
        rebalanced_df = rows.hint("rebalance", *_PARTITION_BY)
        sorted_df = rebalanced_df.sortWithinPartitions(*_PARTITION_BY, "date")
        output_df = self._extras.split(parse_extras(sorted_df))
        conflict_options = {"read_from": read_from, "watched": watched}
        # Each month writes a file however few rows it has, so parallelize even small partitions.
        with default_settings(self._spark, SMALL_PARTITION_CONF | CODEGEN_LIMIT_CONF):
            release = self.files.replace_partitions(
                output_df, should_rewrite, **conflict_options
            ).number
        try:
            self._coverage.catch_up(should_rewrite, release)
        except Exception as error:
            log.warning(
                "release %d is stored; its coverage will be made later: %s",
                release,
                error,
            )
        return release


def _build_partition_filter(
    sources: Sequence[str], reports: Sequence[str], dates: DateRange | None = None
) -> PartitionFilter:
    return lambda source, report, month: (
        not _is_fallback_partition(source)
        and (not sources or source in sources)
        and (not reports or report in reports)
        and (dates is None or _overlaps_month(dates, month))
    )


def _partition_filter_for_rows(rows: DataFrame) -> PartitionFilter:
    """Match the main and supplement partitions of each `source`, `report` and `month` in `rows`."""
    partitions_df = rows.withColumns(_partition_columns()).select(
        *_REPORT_KEY, col("month").cast("string")
    )
    partition_keys = set(map(tuple, partitions_df.distinct().collect()))
    if not partition_keys:
        return no_partition
    return (
        lambda source, report, month: (source, report, _month_start(month))
        in partition_keys
    )


def _with_month_partition(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", trunc_to_month("date"))


def _with_supplement_partition(rows: DataFrame) -> DataFrame:
    return rows.select(*FACT_COLUMNS, last_day("date").alias("month"))


def _filter_by_source_and_report(
    rows: DataFrame, sources: Sequence[str], reports: Sequence[str]
) -> DataFrame:
    for column, names in zip(_REPORT_KEY, (sources, reports), strict=True):
        rows = rows.filter(col(column).isin(list(names))) if names else rows
    return rows


def _restore_report_key(stored_df: DataFrame) -> DataFrame:
    return stored_df.withColumns(
        {name: coalesce(f"odd_shape.{name}", name) for name in _REPORT_KEY}
    )


@built_once
def _partition_columns() -> dict[str, Column]:
    is_valid_key = concat_ws("/", *_REPORT_KEY).rlike(rf"\A{IDENTIFIER}/{IDENTIFIER}\z")
    return {
        **{
            name: when(is_valid_key, col(name)).otherwise(_FALLBACK_PARTITION)
            for name in _REPORT_KEY
        },
        "odd_shape": when(~is_valid_key, struct(*_REPORT_KEY)),
    }
