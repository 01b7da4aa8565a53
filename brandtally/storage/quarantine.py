"""Records that could not be loaded, stored in raw form with their rejection reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brandtally.storage.published import PublishedTable

QUARANTINE_COLUMNS = ("source", "report", "origin", "reject_reason", "raw")


class Quarantine:
    """Rejected records, partitioned by delivery (a run or a micro-batch)."""

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(
            f"{name} string" for name in (*QUARANTINE_COLUMNS, "delivery")
        )
        self._table = PublishedTable(spark, path, schema, ["delivery"])

    def keep(self, delivery_id: str, validated_df: DataFrame) -> None:
        """Store the rows that failed validation. The write is idempotent per delivery."""
        rejected_df = validated_df.filter(col("reject_reason").isNotNull())
        self._table.replace_partitions(
            rejected_df.select(*QUARANTINE_COLUMNS, lit(delivery_id).alias("delivery"))
        )

    def read(self) -> DataFrame:
        return self._table.read()
