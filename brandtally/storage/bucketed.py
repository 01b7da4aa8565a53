"""Bucketed, sorted Parquet folders that avoid a shuffle for operations on the bucket keys.

Spark only gets bucketing metadata from its catalog. The folder is therefore registered under a
temporary table name while a write runs or a read is planned, and the table is dropped afterwards.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Lets a scan with one file per bucket report its sort order to the optimizer.
ORDERED_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


@dataclass(frozen=True)
class BucketSpec:
    """Rows of `schema`, hashed into `buckets` by `keys` and sorted by `keys` and `then_by`."""

    schema: str
    buckets: int
    keys: Sequence[str]
    then_by: Sequence[str] = ()

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by the bucket keys into one partition per bucket."""
        return df.repartition(self.buckets, *self.keys)

    def append(self, df: DataFrame, path: str) -> None:
        """Append one sorted file per task and bucket; call `deal` first to get one per bucket."""
        with self._as_table(df.sparkSession, path) as table_name:
            df.select(StructType.fromDDL(self.schema).names).write.insertInto(
                table_name
            )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the files currently in the folder, with one partition per bucket."""
        with self._as_table(spark, path) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _as_table(self, spark: SparkSession, path: str) -> Iterator[str]:
        table_name = f"bucketed_{uuid.uuid4().hex}"
        bucket_cols = ", ".join(self.keys)
        sort_cols = ", ".join((*self.keys, *self.then_by))
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {table_name} ({self.schema}) USING parquet CLUSTERED BY ({bucket_cols})"
            f" SORTED BY ({sort_cols}) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            # An explicit LOCATION makes the table external, so dropping it keeps the data files.
            spark.sql(f"DROP TABLE {table_name}")
