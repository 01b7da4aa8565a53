"""Log-structured streaming state tables, where each micro-batch appends only its changes.

Tables are partitioned by `part`, usually a week, and each batch adds a segment to the partitions
it touches. Rows are sorted by `key`, so a batch can skip unrelated users or events. Once a
partition has `SEGMENTS_PER_FOLD` segments at one level, they are compacted into a single segment at
the next. Older segments are left untouched, so write amplification is logarithmic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    format_string,
    lit,
    substring_index,
    to_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from brandtally.dates import get_week_start
from brandtally.functions.days import trunc_to_week
from brandtally.operators.skew import join_lookup
from brandtally.runtime import checkpoint
from brandtally.storage.published import PublishedTable, every_partition

SEGMENTS_PER_FOLD = 8
MOST_LISTED_KEYS = 1_000
MOST_BROADCAST_KEYS = 2_000_000

PartFilter = Callable[[str], bool]


def user_key() -> Column:
    """Return a user's hash `key`. Collisions only cause users to be processed together."""
    return xxhash64("account_id", "user_id")


class BatchKeys:
    """The distinct `key` values in a batch, used to filter a large table."""

    def __init__(self, batch_df: DataFrame):
        self._batch = batch_df

    def select(self, stored: DataFrame) -> DataFrame:
        """Filter to these keys by predicate pushdown, broadcast or shuffle, as key count grows."""
        if len(self._first) <= MOST_LISTED_KEYS:
            in_list = ", ".join(f"{key}L" for (key,) in self._first)
            return stored.filter(f"key IN ({in_list})" if in_list else "false")
        keys_df, key_count = self._all
        if key_count <= MOST_BROADCAST_KEYS:
            return stored.join(broadcast(keys_df), "key", "left_semi")
        return join_lookup(stored, keys_df, ["key"], stored.columns, "left_semi")

    @cached_property
    def _first(self) -> list:
        return self._batch.select("key").distinct().take(MOST_LISTED_KEYS + 1)

    @cached_property
    def _all(self) -> tuple[DataFrame, int]:
        keys_df = checkpoint(self._batch.select("key").distinct())
        return keys_df, keys_df.count()


class SegmentStore:
    """A table partitioned by `part` and `segment`, with segments named `<level>-<batch_id>`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order: Sequence[str]
    ):
        table_schema = f"{schema}, part string, segment string"
        self._table = PublishedTable(spark, path, table_schema, ["part", "segment"])
        self._order = ["part", "segment", *order]

    def has_applied(self, batch_id: int) -> bool:
        return self._table.has_applied(batch_id)

    def _combine(self, rows: DataFrame) -> DataFrame:
        """Merge rows into an equivalent compact form per target `segment`. No-op by default."""
        return rows

    def _has_rows(self, part_filter: PartFilter = every_partition) -> bool:
        return any(part_filter(part) for part, _ in self._table.partitions())

    def _current(
        self, part_filter: PartFilter = every_partition, keys: BatchKeys | None = None
    ) -> DataFrame:
        release = self._table.release().number
        df = self._table.read(lambda part, _: part_filter(part), release)
        df = keys.select(df) if keys else df
        segment_parts = [
            part for part, _ in self._table.partitions(release) if part_filter(part)
        ]
        if len(segment_parts) > len(set(segment_parts)):
            df = self._combine(df.withColumn("segment", lit("")))
        return df.drop("segment")

    def _append(self, rows: DataFrame, batch_id: int) -> None:
        self._fold(batch_id)
        segment_df = rows.withColumn("segment", lit(f"0-{batch_id}")).hint(
            "rebalance", "part"
        )
        self._table.replace_partitions(
            segment_df.sortWithinPartitions(self._order), batch_id=batch_id
        )

    def _fold(self, batch_id: int) -> None:
        def get_level_key(part: str, segment: str) -> tuple[str, str]:
            return part, segment.partition("-")[0]

        def needs_compaction(*partition: str) -> bool:
            return segment_counts[get_level_key(*partition)] >= SEGMENTS_PER_FOLD

        segment_counts = Counter(
            get_level_key(*partition) for partition in self._table.partitions()
        )
        if self._table.folders(needs_compaction):
            next_level = substring_index("segment", "-", 1).cast("int") + 1
            segment = format_string(f"%d-{batch_id}", next_level)
            compacted_df = self._combine(
                self._table.read(needs_compaction).withColumn("segment", segment)
            )
            self._table.replace_partitions(
                compacted_df.orderBy(self._order), clear=needs_compaction
            )


class EventJournal(SegmentStore):
    """A log of the distinct events a job has seen, used to deduplicate across batches.

    Duplicates of an event share its `ts` and `key`, so lookups are pruned on those columns.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Column):
        super().__init__(spark, path, f"{schema}, day date, key bigint", ["day", "key"])
        self._key = key

    def admit(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Record and return a batch's previously unseen events, with `day` and `key` added."""
        if not self.has_applied(batch_id):
            layout_cols = {
                "day": to_date("ts"),
                "key": self._key,
                "part": trunc_to_week("ts"),
            }
            incoming_df = events.withColumns(layout_cols)
            # Deduplication and the anti join are both keyed on event_id, so they share one shuffle.
            new_events = incoming_df.dropDuplicates(["event_id"])
            if self._has_rows():
                new_events = new_events.join(
                    self._like(incoming_df).select("event_id"), "event_id", "left_anti"
                )
            self._append(new_events, batch_id)
        return self._table.read(lambda _, segment: segment == f"0-{batch_id}")

    def first_week_of(self, batch_id: int) -> date | None:
        """Return the Monday of the earliest week the batch added events to, or None."""
        weeks = [
            week
            for week, segment in self._table.partitions()
            if segment == f"0-{batch_id}"
        ]
        return date.fromisoformat(min(weeks)) if weeks else None

    def before(self, batch_id: int, first_week: date, keys: BatchKeys) -> DataFrame:
        """Return earlier batches' events for `keys`, from `first_week` onward."""

        def partition_filter(week: str, segment: str) -> bool:
            return week >= first_week.isoformat() and segment != f"0-{batch_id}"

        prior_events = self._table.read(partition_filter)
        return (
            keys.select(prior_events)
            if self._table.folders(partition_filter)
            else prior_events
        )

    def _like(self, incoming_df: DataFrame) -> DataFrame:
        """Return candidate duplicates: stored events whose day and key each occur in the input."""
        days = [day for (day,) in incoming_df.select("day").distinct().collect()]
        weeks = {get_week_start(day).isoformat() for day in days}
        stored_df = self._table.read(lambda week, _: week in weeks).filter(
            col("day").isin(days)
        )
        return BatchKeys(incoming_df).select(stored_df)


class DailyTotals(SegmentStore):
    """Incrementally maintained sums grouped by `keys`, which must include `date`."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema, keys)

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add `increments`, which must match the table's schema, to the totals."""
        increments_df = increments.withColumns(
            {"part": trunc_to_week("date"), "segment": lit("")}
        )
        self._append(self._combine(increments_df), batch_id)

    def read(self) -> DataFrame:
        return self._current().drop("part")

    def _combine(self, rows: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in rows.columns if name not in self._order
        )
        return rows.groupBy(self._order).agg(*sums)


class UserRecords(SegmentStore):
    """Per-user records, where a superseded record is deleted by a `withdrawn` tombstone row.

    The `version` columns must uniquely identify a record across the table's entire history, and
    `part` must be derived from the record alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        version: Sequence[str],
        part: Column,
    ):
        super().__init__(
            spark, path, f"{schema}, key bigint, withdrawn boolean", ["key"]
        )
        self._columns = StructType.fromDDL(schema).names
        self._version = [*version, "segment"]
        self._part = part

    def read(self) -> DataFrame:
        return self._valid(every_partition)

    def revise(
        self,
        users: BatchKeys,
        update_fn: Callable[[DataFrame], DataFrame],
        batch_id: int,
        part_filter: PartFilter = every_partition,
    ) -> None:
        """Replace the users' records in the matching partitions with the result of `update_fn`.

        Unchanged records are not rewritten.
        """

        def add_metadata(records: DataFrame, is_tombstone: bool) -> DataFrame:
            metadata_cols = {"withdrawn": lit(is_tombstone), "segment": lit("")}
            return records.withColumns(
                {"key": user_key(), "part": self._part, **metadata_cols}
            )

        if self._has_rows(part_filter):
            existing_df = checkpoint(self._valid(part_filter, users))
            changes_df = add_metadata(existing_df, True).unionByName(
                add_metadata(checkpoint(update_fn(existing_df)), False)
            )
            self._append(self._combine(changes_df), batch_id)
        else:
            self._append(
                add_metadata(update_fn(self._valid(part_filter)), False), batch_id
            )

    def _valid(
        self, part_filter: PartFilter, users: BatchKeys | None = None
    ) -> DataFrame:
        return (
            self._current(part_filter, users)
            .filter("NOT withdrawn")
            .select(self._columns)
        )

    def _combine(self, rows: DataFrame) -> DataFrame:
        """Drop matching pairs of records and tombstones."""
        records = rows.filter("NOT withdrawn")
        tombstones = rows.filter("withdrawn")
        return records.join(tombstones, self._version, "left_anti").unionByName(
            tombstones.join(records, self._version, "left_anti")
        )
