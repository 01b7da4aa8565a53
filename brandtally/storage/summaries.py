"""Precomputed summaries of each table write, so that overview queries avoid a table scan.

Each write's version folder is immutable, and so is its summary. A release's summary combines those
of the versions whose partitions it references. It is therefore correct for any release, even after
partitions are replaced or cleared. A summary missing after a crash is computed on demand.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from brandtally.storage.files import Folder
from brandtally.storage.published import PartitionFilter, PublishedTable

_COMMIT_LOCK = threading.Lock()


class Summaries:
    """The per-version summaries of `table`, stored in its subfolder `name`.

    `summarize` aggregates stored rows into rows of `schema`. It must group by and retain the
    columns passed as its second argument, which identify the partition.
    """

    def __init__(
        self,
        table: PublishedTable,
        partition_by: Sequence[str],
        name: str,
        schema: str,
        summarize: Callable[[DataFrame, Sequence[str]], DataFrame],
    ):
        self._table = table
        self._partition_by = partition_by
        self._folder = Folder(table.spark, f"{table.path}/{name}")
        self._schema, self._summarize = schema, summarize

    def catch_up(self, partition_filter: PartitionFilter, release: int) -> None:
        """Write any missing summaries for the versions of the matching partitions."""
        for version in set(self._versions(partition_filter, release).values()):
            if not self._folder.exists(version):
                self._write(version)

    def read(self, partition_filter: PartitionFilter, release: int) -> DataFrame:
        """Return the summary of the matching partitions."""
        self.catch_up(partition_filter, release)
        versions = self._versions(partition_filter, release)
        folders = [
            f"{self._folder.path}/{version}" for version in set(versions.values())
        ]
        summary_df = self._table.spark.read.schema(
            f"{self._schema}, part string"
        ).parquet(*folders)
        is_current = (
            f"part IN ({', '.join(map(repr, versions))})" if versions else "false"
        )
        return summary_df.filter(is_current).drop("part")

    def _versions(
        self, partition_filter: PartitionFilter, release: int
    ) -> dict[str, str]:
        """Map each matching partition's `part` key (version and values) to its version."""
        table = self._table
        partition_versions = zip(
            table.partitions(release),
            table.release(release).versions.values(),
            strict=True,
        )
        return {
            "/".join((version, *values)): version
            for values, version in partition_versions
            if partition_filter(*values)
        }

    def _write(self, version: str) -> None:
        table = self._table
        staging_path = f"_drafts/{uuid.uuid4().hex}"
        stored_df = table.spark.read.schema(table.schema).parquet(
            f"{table.path}/{version}"
        )
        partition_columns = {f"_in_{name}": col(name) for name in self._partition_by}
        summary_df = self._summarize(
            stored_df.withColumns(partition_columns), list(partition_columns)
        )
        keyed_df = summary_df.withColumn(
            "part", concat_ws("/", lit(version), *partition_columns)
        )
        keyed_df.drop(*partition_columns).write.parquet(
            f"{self._folder.path}/{staging_path}"
        )
        with _COMMIT_LOCK:
            if not self._folder.exists(version):
                self._folder.rename(staging_path, version)
