"""Log of each run's platform API requests per account, including failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from brandtally.storage.published import PublishedTable

_SCHEMA = (
    "source string, report string, account_id string, date_from date, date_to date,"
    " last_page int, failure string, rows_written bigint, run_id bigint"
)


class ExtractLog:
    """One row per run and extract: `last_page`, any `failure` on that page, and `rows_written`."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PublishedTable(spark, path, _SCHEMA, ["run_id"])

    def keep(self, run_id: int, extracts_df: DataFrame) -> None:
        log_df = extracts_df.withColumn("run_id", lit(run_id)).select(
            self._table.schema.names
        )
        self._table.replace_partitions(log_df)

    def read(self, run_id: int | None = None) -> DataFrame:
        """Return the extracts for `run_id`, or for all runs if it is None."""
        return self._table.read(
            lambda partition: run_id is None or partition == str(run_id)
        )

    def failed_calls(self, run_id: int | None = None) -> DataFrame:
        """Return failed requests with their run, report, account, dates, `page_no` and `failure`."""
        failed_df = self.read(run_id).filter(isnotnull("failure"))
        return failed_df.withColumnRenamed("last_page", "page_no").drop("rows_written")
