"""Atomic partition overwrite on plain files.

Spark's built-in overwrite deletes before it moves new files in, so a crash loses data and readers
see a partial table, and its dynamic mode cannot clear a partition. Here each write goes to a new
folder, and a small pointer file, created last, maps each partition to its folder:

    <table>/version=<id>/<partition>/part-*
    <table>/_releases/<number>.json

Nothing is ever deleted; `superseded_folders` lists what a retention policy may expire.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brandtally.storage.files import Folder

PartitionFilter = Callable[..., bool]
"""A partition predicate, called with one string value per partition column."""

_PUBLISH_LOCK = threading.Lock()


def every_partition(*_: str) -> bool:
    return True


def no_partition(*_: str) -> bool:
    return False


def _pointer_name(number: int) -> str:
    return f"{number:012d}.json"


def _values(partition: str) -> list[str]:
    return [
        unquote(segment.partition("=")[2])
        for segment in partition.split("/")
        if segment
    ]


class ConflictingWrite(RuntimeError):
    """Two jobs rewrote the same partition. The later one did not commit and can be retried."""


@dataclass(frozen=True)
class Snapshot:
    """One state of a table: the version of each partition and the last micro-batch applied."""

    number: int = 0
    versions: Mapping[str, str] = field(default_factory=dict)
    batch_id: int = -1


class PublishedTable:
    """A table whose writes are committed atomically."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = list(partition_by)
        self._format = file_format
        self._options = dict(options or {})
        self._data = Folder(spark, self.path)
        self._releases = Folder(spark, f"{self.path}/_releases")
        # Snapshots are immutable, so cache the one last read or written.
        self._last_seen = Snapshot()

    def release(self, number: int | None = None) -> Snapshot:
        """Return the snapshot of the given release, or the latest; 0 is the empty table."""
        if number is None:
            latest_pointer = self._releases.last_name("*.json") or "0.json"
            number = int(latest_pointer.removesuffix(".json"))
        if number == 0:
            return Snapshot()
        release = self._last_seen
        if release.number != number:
            release = Snapshot(**json.loads(self._releases.read(_pointer_name(number))))
            self._last_seen = release
        return release

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a micro-batch has already been committed to the table.

        A stream only ever replays its last batch. An older id raises an error: the checkpoint was
        lost, and both skipping and applying the batch would give incorrect results.
        """
        last_batch_id = self.release().batch_id
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"{self.path} is at batch {last_batch_id}, but its stream at {batch_id}"
            )
        return batch_id == last_batch_id

    def partitions(self, release: int | None = None) -> list[list[str]]:
        """Return the values of every non-empty partition."""
        return [_values(partition) for partition in self.release(release).versions]

    def folders(
        self,
        partition_filter: PartitionFilter = every_partition,
        release: int | None = None,
    ) -> list[str]:
        """Return the data folders of the matching partitions."""
        return [
            f"{self.path}/{version}{partition}"
            for partition, version in self.release(release).versions.items()
            if partition_filter(*_values(partition))
        ]

    def read(
        self,
        partition_filter: PartitionFilter = every_partition,
        release: int | None = None,
    ) -> DataFrame:
        """Read the matching partitions. Later writes do not change the result."""
        reader = (
            self.spark.read.format(self._format)
            .schema(self.schema)
            .options(**self._options)
        )
        folders = self.folders(partition_filter, release)
        if not folders:
            # The limit lets the optimizer drop joins and unions with a table known to be empty.
            return reader.load([]).limit(0)
        return (
            reader.option("basePath", self.path)
            .load(folders)
            .select(*self.schema.names)
        )

    def overwrite(self, rows: DataFrame) -> Snapshot:
        """Overwrite the whole table with `rows`."""
        return self.replace_partitions(rows, clear=every_partition)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> Snapshot:
        """Rewrite the table by applying `transform`. Fails on a conflicting concurrent write."""
        base_release = self.release().number
        transformed_df = transform(self.read(release=base_release))
        return self.replace_partitions(
            transformed_df, clear=every_partition, read_from=base_release
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        clear: PartitionFilter = no_partition,
        batch_id: int | None = None,
        read_from: int | None = None,
        watched: PartitionFilter = no_partition,
    ) -> Snapshot:
        """Overwrite the partitions present in `rows`, and drop any others that match `clear`.

        A streaming job passes its `batch_id`, which is committed atomically with the rows. If
        `rows` carry over data from the cleared partitions, pass that release as `read_from`. The
        write then fails if another job has since changed those partitions or any `watched` ones.
        """
        version = f"version=v{uuid.uuid4().hex}"
        writer = rows.write.format(self._format).options(**self._options)
        writer.partitionBy(self._partition_by).save(f"{self.path}/{version}")
        new_versions = dict.fromkeys(self._partitions_in(version), version)

        with _PUBLISH_LOCK:
            latest = self.release()
            if read_from not in (None, latest.number):
                base_folders, latest_folders = (
                    {*self.folders(clear, number), *self.folders(watched, number)}
                    for number in (read_from, latest.number)
                )
                if base_folders != latest_folders:
                    raise ConflictingWrite(
                        f"another job changed the same part of {self.path}"
                    )
            retained_versions = {
                p: v for p, v in latest.versions.items() if not clear(*_values(p))
            }
            last_batch_id = latest.batch_id if batch_id is None else batch_id
            release = Snapshot(
                latest.number + 1, retained_versions | new_versions, last_batch_id
            )
            self._releases.create(
                _pointer_name(release.number), json.dumps(asdict(release))
            )
            self._last_seen = release
        return release

    def superseded_folders(self) -> list[str]:
        """List folders unused by the latest release. Call only when no write is in progress."""
        current_versions = self.release().versions
        return [
            f"{self.path}/{version}{partition}"
            for version in self._data.names()
            for partition in self._partitions_in(version)
            if current_versions.get(partition) != version
        ]

    def _partitions_in(self, version: str) -> list[str]:
        partitions = [""]
        for _ in self._partition_by:
            partitions = [
                f"{p}/{n}" for p in partitions for n in self._data.names(version + p)
            ]
        return partitions


def publish(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at `path` with `rows`, and return the table as written."""
    table = PublishedTable(rows.sparkSession, path, rows.schema, partition_by)
    return table.read(release=table.overwrite(rows).number)
