"""Base class and shared configuration for the streaming jobs.

Marketing data can arrive weeks late and must still update its event date, but a watermark would
drop it. These jobs keep their results in persisted tables instead; see `state`. Each table is
committed atomically with the id of its last batch, so replaying a batch after a crash is
idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brandtally.runtime import default_settings

# Keyed state is never evicted here, so it belongs on disk and not on the executors' heaps.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}


class StreamJob(ABC):
    """A job that applies micro-batches to tables under `path`, which also holds its checkpoint.

    A job recreated with the same path resumes from that checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan and may use keyed state."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch. Implementations must be idempotent."""

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the job, passing any keyword arguments to `DataStreamWriter.trigger`."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply)
        )
        writer = writer.option("checkpointLocation", f"{self.path}/checkpoint")
        with default_settings(self.spark, ROCKSDB_STATE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()
