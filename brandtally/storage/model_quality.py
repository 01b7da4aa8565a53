"""Model evaluation metrics on held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandtally.runtime import local_table
from brandtally.storage.published import PublishedTable

_SCHEMA = "measure string, value double"


class ModelQuality:
    """A small table of holdout metrics from a model's latest run."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PublishedTable(spark, path, _SCHEMA)

    def record(self, **metrics: float | None) -> None:
        self._table.overwrite(
            local_table(self._table.spark, metrics.items(), _SCHEMA).coalesce(1)
        )

    def read(self) -> DataFrame:
        return self._table.read()
