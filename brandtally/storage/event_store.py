"""Raw web events, bucketed so that each user's events are co-located.

Events are shuffled once, at ingestion, into buckets by account and user. Sessionization and
user-level reports then need no further shuffle of events. A crawler would make its bucket too large
for one task, so events from hot users are stored separately, unbucketed, and go through the hot-key
path of `transform_by_key`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from brandtally.operators.sessions import USER_KEY
from brandtally.operators.skew import HOT_KEY_COLUMN, HotKeys
from brandtally.sources.tables import SCHEMAS
from brandtally.storage.bucketed import BucketSpec
from brandtally.storage.files import Folder

_SCHEMA = SCHEMAS["web_events"]
_HOT = "hot"


class EventStore:
    """Events stored at `path`. A new store uses `buckets`, or the session's shuffle partitions."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._buckets = buckets

    @property
    def exists(self) -> bool:
        return bool(self._folder.names())

    def append(self, events_df: DataFrame) -> None:
        """Append events. Do not call concurrently. Duplicates count once, so retries are safe."""
        bucket_spec, path = self._bucketed()
        hot_keys = self._hot_users(events_df)
        bucket_spec.append(bucket_spec.deal(events_df.filter(~hot_keys.holds())), path)
        if hot_keys.sizes:
            hot_df = events_df.filter(hot_keys.holds()).withColumn(
                "user", xxhash64(*USER_KEY)
            )
            hot_df.write.mode("append").partitionBy("user").parquet(
                f"{self._folder.path}/{_HOT}"
            )

    def read(self) -> DataFrame:
        """Read all events with `HOT_KEY_COLUMN`, which tells per-user operators they are bucketed.

        Standard hot-key detection also finds users who only became hot over many appends.
        """
        bucket_spec, path = self._bucketed()
        bucketed_df = bucket_spec.read(self._spark, path)
        hot_keys = self._hot_users(bucketed_df)
        flagged_df = bucketed_df.withColumn(HOT_KEY_COLUMN, hot_keys.holds())
        if not hot_keys.sizes:
            return flagged_df
        hot_paths = [
            f"{self._folder.path}/{_HOT}/{name}" for name in self._folder.names(_HOT)
        ]
        hot_df = self._spark.read.schema(_SCHEMA).parquet(*hot_paths)
        return flagged_df.unionByName(hot_df.withColumn(HOT_KEY_COLUMN, lit(True)))

    def _bucketed(self) -> tuple[BucketSpec, str]:
        buckets = self._buckets or self._spark.conf.get("spark.sql.shuffle.partitions")
        name = self._folder.last_name("buckets-*") or f"buckets-{buckets}"
        bucket_spec = BucketSpec(
            _SCHEMA, int(name.removeprefix("buckets-")), USER_KEY, ["ts", "event_id"]
        )
        return bucket_spec, f"{self._folder.path}/{name}"

    def _hot_users(self, events_df: DataFrame) -> HotKeys:
        """Return the hot users in `events_df`, plus all users previously stored as hot."""
        stored_hashes = (
            int(name.removeprefix("user=")) for name in self._folder.names(_HOT)
        )
        return HotKeys(
            USER_KEY,
            dict.fromkeys(stored_hashes, 0.0) | HotKeys.of(events_df, USER_KEY).sizes,
        )
