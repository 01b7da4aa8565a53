"""Shard a corpus by proportional stratified interleaving, preserving its source distribution.

Rows are shuffled by a seeded hash and ranked within their source. Sorting all rows by rank divided
by source size then spreads each source evenly, so any contiguous range, such as a shard or a prefix
of one, has the same source distribution as the full corpus.

Neither ranking moves an entire source into one task. Rows are bucketed into narrow ranges of the
sort key, and a row's rank is its position within its range plus the row count of preceding ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    isnotnull,
    row_number,
    sequence,
    struct,
)

from brandtally.llm.frames import content_hash, quoted, get_shuffle_partitions, uniform
from brandtally.runtime import checkpoint

ROWS_PER_RANGE = 50_000
MAX_RANGES = 1_000_000


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, stratum_col: str = "source"
) -> DataFrame:
    """Add or replace the zero-based `shard` and `slot` (position within the shard) columns.

    Shard sizes differ by at most one row. The result depends on the data and the seed, not on input
    partitioning. Null sources form their own stratum. Rows with a null `doc_id` are shuffled by
    content hash. Rows with duplicate ids each get their own slot, with ties broken by content hash.
    Ties in relative rank are broken by source. Text of any length and other columns of any type
    pass through unchanged. With fewer rows than shards, including empty input, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    total_rows = max(1, docs.count())
    num_ranges = min(
        MAX_RANGES, max(4 * get_shuffle_partitions(docs), total_rows // ROWS_PER_RANGE)
    )
    keyed_df = _with_shuffle_key(docs.drop("shard", "slot"), stratum_col, seed)
    keyed_df = keyed_df.withColumn("draw_range", floor(col("draw") * num_ranges))

    stratum_window = Window.partitionBy("stratum")
    range_stats_df = checkpoint(
        keyed_df.groupBy("stratum", "draw_range")
        .count()
        .withColumn(
            "first_rank", _preceding_count(stratum_window.orderBy("draw_range"))
        )
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
    )
    range_window = Window.partitionBy("stratum", "draw_range")
    shuffle_window = range_window.orderBy("draw", content_hash(col("row")))
    ranked_df = keyed_df.join(range_stats_df, ["stratum", "draw_range"]).withColumn(
        "rank", col("first_rank") + row_number().over(shuffle_window) - 1
    )

    # Give each source a random offset, or all single-row sources would land in the middle shard.
    relative_rank = (col("rank") + uniform("stratum", seed=seed)) / col("stratum_size")
    band = floor(relative_rank * num_ranges).alias("band")
    # Derive band sizes from the ranks alone to avoid another scan of the input.
    # Each source's ranges share a partition at this point, so repartition before exploding them.
    ranks = sequence("first_rank", col("first_rank") + col("count") - 1)
    band_offsets_df = (
        range_stats_df.repartition(
            get_shuffle_partitions(docs), "stratum", "draw_range"
        )
        .withColumn("rank", explode(ranks))
        .groupBy(band)
        .count()
        .select("band", _preceding_count(Window.orderBy("band")).alias("first_place"))
    )
    interleave_window = Window.partitionBy("band").orderBy("fraction", "stratum")
    return (
        ranked_df.select("row", "stratum", relative_rank.alias("fraction"), band)
        .join(band_offsets_df, "band")
        .withColumn(
            "place", col("first_place") + row_number().over(interleave_window) - 1
        )
        .withColumn("shard", expr(f"place * {num_shards} DIV {total_rows}"))
        .withColumn(
            "slot",
            expr(f"place - (shard * {total_rows} + {num_shards - 1}) DIV {num_shards}"),
        )
        .select("row.*", col("shard").cast("int"), "slot")
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned by shard.

    Multiple tasks write each shard. Reading its files in filename order yields rows in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _with_shuffle_key(docs: DataFrame, stratum_col: str, seed: int) -> DataFrame:
    """Return each record as a `row` struct with its `stratum` and shuffle key, `draw`.

    Rows with null ids are scanned separately, so counting by shuffle key reads only their text.
    """
    row, has_id = struct("*"), isnotnull("doc_id")
    columns = row.alias("row"), struct(quoted(stratum_col)).alias("stratum")
    with_id_df, null_id_df = (
        docs.filter(condition).select(*columns, uniform(key, seed=seed).alias("draw"))
        for condition, key in ((has_id, col("doc_id")), (~has_id, content_hash(row)))
    )
    return with_id_df.union(null_id_df)


def _preceding_count(window: Window) -> Column:
    return F.sum("count").over(window) - col("count")
