"""Validate connector lines as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from brandtally.facts import FACT_COLUMNS, FACT_SCHEMA
from brandtally.sources.connector_lines import validate_lines
from brandtally.storage.quarantine import QUARANTINE_COLUMNS

ACCEPTED, QUARANTINE = "accepted", "quarantine"

_OUTPUT_SCHEMA = (
    f"line_id bigint, received_at timestamp_ntz, {FACT_SCHEMA},"
    " reject_reason string, origin string, raw string, output string"
)


class ConnectorLineStream:
    """Routes each line exactly once to the accepted fact rows or, in raw form, to quarantine.

    Lines are validated independently, so there is no state or shuffle. The two outputs are
    partitions of one file sink: each line is parsed once, and a batch commits to both atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(self, lines: DataFrame, **trigger) -> StreamingQuery:
        """Start the job, passing any keyword arguments to `DataStreamWriter.trigger`."""
        output = when(isnull("reject_reason"), ACCEPTED).otherwise(QUARANTINE)
        writer = (
            validate_lines(lines)
            .withColumn("output", output)
            .writeStream.partitionBy("output")
        )
        return (writer.trigger(**trigger) if trigger else writer).start(
            f"{self.path}/lines",
            format="parquet",
            checkpointLocation=f"{self.path}/checkpoint",
        )

    def catch_up(self, lines: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(lines, availableNow=True).awaitTermination()

    def accepted(self) -> DataFrame:
        """Return the valid lines as fact rows, with their `line_id` and `received_at`."""
        return self._read(ACCEPTED).select("line_id", "received_at", *FACT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines as `raw`, each with its `reject_reason`."""
        return self._read(QUARANTINE).select(
            "line_id", "received_at", *QUARANTINE_COLUMNS
        )

    def _read(self, output: str) -> DataFrame:
        sink_df = self.spark.read.schema(_OUTPUT_SCHEMA).parquet(f"{self.path}/lines")
        return sink_df.filter(col("output") == output)
