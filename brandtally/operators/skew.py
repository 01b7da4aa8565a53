"""Skew-tolerant joins, rankings and per-key transformations."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from brandtally.runtime import checkpoint, local_table

TYPICAL_ROW_BYTES = 256
# Smaller keys cannot be distinguished from sampling noise.
MIN_HOT_KEY_ROWS = 10_000
# Anything smaller fits in a single task, regardless of the advisory partition size.
FEWEST_SPREAD_ROWS = 30_000
MOST_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 100_000
PROBED_SHARE = 0.01
RANKING_SHARDS = 64
# Boolean flag for hot-key rows. A table with this column has all other rows co-located by key.
HOT_KEY_COLUMN = "_hot_key"

Transform = Callable[[DataFrame], DataFrame]


def task_rows(spark: SparkSession) -> int:
    """Estimate the number of rows that fit in the session's advisory partition size."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    return max(MIN_HOT_KEY_ROWS, parse_bytes(advisory_size) // TYPICAL_ROW_BYTES)


def repartition_by_key(rows: DataFrame, keys: Sequence[str], count: float) -> DataFrame:
    """Repartition about `count` rows by `keys`, targeting at most `task_rows` per partition.

    The partition count is rounded up to a multiple of the default parallelism. Spark would size
    partitions by compressed bytes and never exceed the session's shuffle partition count, but
    downstream sorts and aggregations need many times the compressed size in memory.
    """
    spark = rows.sparkSession
    num_tasks = count / task_rows(spark)
    num_cores = spark.sparkContext.defaultParallelism
    if num_tasks <= 1 or count < FEWEST_SPREAD_ROWS:
        return rows.repartition(*keys)
    return rows.repartition(math.ceil(num_tasks / num_cores) * num_cores, *keys)


@dataclass(frozen=True)
class HotKeys:
    """Estimated row counts, by key hash, for keys with too many rows for one task.

    Hot keys only affect the execution path, never the result, so they can be detected from a cheap
    sample. If the list is full, any omitted key accounts for at most 1 / `MOST_HOT_KEYS` of the
    rows. An instance can be reused across jobs on the same table.

    `table_rows` is the estimated total row count, or 0 if the table fits in one task.
    """

    keys: Sequence[str]
    sizes: Mapping[int, float]
    table_rows: float = 0

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys with a small sampling job that reads only the key columns."""
        sample_df = rows.select(xxhash64(*keys).alias("hash")).sample(
            PROBED_SHARE, seed=0
        )
        return cls._among(sample_df.withColumn("count", lit(1)), keys)

    @classmethod
    def with_groups(
        cls, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[HotKeys, DataFrame]:
        """Return the hot keys and all values of `keys[0]` (not deduplicated) from a single scan."""
        sampled_hash = when(rand(0) < PROBED_SHARE, xxhash64(*keys)).alias("hash")
        counts = checkpoint(
            rows.select(keys[0], sampled_hash).groupBy(keys[0], "hash").count()
        )
        return cls._among(counts.filter(isnotnull("hash")), keys), counts.select(
            keys[0]
        )

    @classmethod
    def _among(cls, counts: DataFrame, keys: Sequence[str]) -> HotKeys:
        sizes = counts.rollup("hash").agg((F.sum("count") / PROBED_SHARE).alias("size"))
        hot = sizes.filter(col("size") > task_rows(counts.sparkSession))
        # The rollup's grand total has a null hash and sorts first.
        sizes_by_hash = dict(hot.orderBy(desc("size"), "hash").take(MOST_HOT_KEYS + 1))
        table_rows = sizes_by_hash.pop(None, 0)
        return cls(keys, sizes_by_hash, table_rows)

    def holds(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        hashes = ", ".join(map(str, self.sizes))
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({hashes})" if hashes else "false"
        )

    def route(self, rows: DataFrame, regular: Transform, hot: Transform) -> DataFrame:
        """Apply `hot` to hot-key rows and `regular` to the rest, then union the results."""
        if not self.sizes:
            return regular(rows)
        return regular(rows.filter(~self.holds())).unionByName(
            hot(rows.filter(self.holds()))
        )


def select_with_hot_flag(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns for `transform_by_key`, retaining `HOT_KEY_COLUMN` if present."""
    return rows.select(*columns, *{HOT_KEY_COLUMN}.intersection(rows.columns))


def transform_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_transform: Transform | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply a per-key `transform` with as few shuffles as data skew allows.

    Every step of `transform` must group by `keys` or a finer grain. Regular keys are shuffled once
    by `repartition_by_key`, and all steps reuse that partitioning. Hot keys skip that shuffle, so
    each step distributes them by its own finer key. Pass `hot_transform` to use for hot keys if a
    step of `transform` would move a whole key into one task. `rows` is sampled to detect hot keys
    unless `hot` is given.

    Inputs with `HOT_KEY_COLUMN`, such as those from an `EventStore`, need no sampling or shuffle.
    """
    if HOT_KEY_COLUMN in rows.columns:
        regular_df, hot_df = (
            rows.filter(col(HOT_KEY_COLUMN) == is_hot) for is_hot in (False, True)
        )
        return transform(regular_df.drop(HOT_KEY_COLUMN)).unionByName(
            (hot_transform or transform)(hot_df.drop(HOT_KEY_COLUMN))
        )
    hot = hot or HotKeys.of(rows, keys)
    return hot.route(
        rows,
        lambda df: transform(repartition_by_key(df, keys, hot.table_rows)),
        hot_transform or transform,
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the optimizer's size for `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str | Column],
    how: str = "left",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table with few rows per join key.

    A lookup within the broadcast threshold is broadcast to avoid shuffling `rows`. Otherwise hot
    keys are salted, and only their lookup rows are replicated. The salt is a hash of `salt_by`, so
    partitioning is deterministic across task retries. `how` must be `inner` or a left join type,
    and the join keys must have the same types on both sides.

    Hot keys are detected in `rows`. If `rows` is an expensive aggregate, pass its source table as
    `count_in` to sample that instead.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    hot = HotKeys.of(rows if count_in is None else count_in, keys)
    if not hot.sizes:
        return rows.join(lookup, keys, how)

    spark = rows.sparkSession
    rows_per_task = task_rows(rows.sparkSession)
    salt_counts = {
        key: min(MAX_SALT_BUCKETS, math.ceil(size / rows_per_task))
        for key, size in hot.sizes.items()
    }
    values_sql = ", ".join(f"({key}L, {count})" for key, count in salt_counts.items())
    salt_counts_df = broadcast(
        spark.sql(f"VALUES {values_sql} AS salts (_hash, _salts)")
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(salt_counts_df, xxhash64(*keys) == col("_hash"), "left")
        return joined_df.select(*df.columns, salt.alias("_salt"))

    salted_df = add_salt(rows, pmod(F.hash(*salt_by), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def top_n_rows(
    rows: DataFrame,
    order: Sequence[Column],
    limit: int,
    per: Sequence[str] = (),
    rank: str = "rank_no",
) -> DataFrame:
    """Return the top `limit` rows by `order`, overall or `per` group, numbered from 1 in `rank`.

    Each group's final ranking reads only partial top-N results. Up to the window group limit
    threshold, Spark computes those in each task before the shuffle; above it, the group is first
    ranked in shards.
    """
    if limit < 1:
        raise ValueError("the limit must be at least 1")

    def rank_and_limit(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn(rank, row_number).filter(col(rank) <= limit)

    if not per:
        return rank_and_limit(rows.orderBy(*order).limit(limit))
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return rank_and_limit(rows, *per)
    sharded_df = rows.withColumn("_shard", spark_partition_id() % RANKING_SHARDS)
    return rank_and_limit(
        rank_and_limit(sharded_df, *per, "_shard").drop("_shard", rank), *per
    )


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str = "row_no"
) -> DataFrame:
    """Add a global 1-based row number by `order` without moving all rows to one partition.

    Rows are numbered within each partition after a distributed sort. Only each partition's row
    count and first ID are collected, to compute the offsets that make the numbers consecutive.
    """
    sorted_df = checkpoint(
        rows.orderBy(*order).withColumns(
            {"_partition": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_id"), F.count("*")).collect()
    )
    offsets, next_number = [], 1
    for partition, first_id, row_count in sorted(partition_stats):
        offsets.append((partition, next_number - first_id))
        next_number += row_count
    offsets_df = local_table(
        rows.sparkSession, offsets, "_partition int, _shift bigint"
    )
    joined_df = sorted_df.join(broadcast(offsets_df), "_partition")
    return joined_df.select(*rows.columns, (col("_id") + col("_shift")).alias(name))


def exact_median(
    rows: DataFrame, keys: Sequence[str], value: str, row_id: str
) -> DataFrame:
    """Return the `count` and exact `median` of each group's non-null values.

    Spark's `median` buffers a whole group in one task's memory. This instead sorts and numbers all
    rows globally, then looks up each group's middle rows by row number. `row_id` is a tiebreaker
    that lets the sort split a long run of equal values across partitions.
    """
    non_null_df = rows.filter(col(value).isNotNull()).select(*keys, value, row_id)
    numbered_df = add_global_row_number(non_null_df, [*keys, value, row_id])
    bounds_sum = F.min("row_no") + F.max("row_no")
    median_positions = numbered_df.groupBy(*keys).agg(
        F.count("*").alias("count"),
        array(shiftright(bounds_sum, 1), shiftright(bounds_sum + 1, 1)).alias("middle"),
    )
    return (
        median_positions.select(*keys, "count", explode("middle").alias("row_no"))
        .join(numbered_df.select("row_no", value), "row_no")
        .groupBy(*keys, "count")
        .agg(avg(value).cast("double").alias("median"))
    )
