"""Near-duplicate detection using SimHash and exact, tiled fingerprint comparison.

The Hamming distance between two fingerprints is at least the difference of their popcounts.
Fingerprints are therefore bucketed into tiles by popcount. Tile pairs whose popcounts differ by
more than the radius are pruned, and the rest are compared exhaustively with XOR and popcount. The
bound also holds when summed over a fingerprint's halves, quarters or bytes, so larger corpora use
more segments. At radius 2, using 1, 2, 4 or 8 segments leaves about 34%, 12%, 1% or 0.02% of all
pairs as candidates. The number of segments does not affect the resulting edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from brandtally.llm.components import min_per_component, reduce_to_spanning_forest
from brandtally.llm.frames import get_shuffle_partitions
from brandtally.operators.skew import join_lookup
from brandtally.runtime import checkpoint, stage_as_parquet

SEED = 42
HASHED_AT_ONCE = 60_000
COMPARISON_BATCH_SIZE = 1 << 16
TILE_FINGERPRINTS = 16_384
MIN_TILE_SIZE = 256
MAX_NEIGHBOUR_CELLS = 128


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the unsigned SimHash of UTF-8 text: the bits set in over half its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Every occurrence of a shingle
    counts. Text with fewer than `shingle_words` words is one shingle; text with no words returns 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, HASHED_AT_ONCE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1), "little"
    )


def group_by_simhash(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (as a signed integer) and `component_id`.

    Fingerprints within Hamming distance `radius` are connected, and `component_id` is the smallest
    `doc_id` in the connected component. Null text is treated as empty, so all texts with no words
    share a component. Each row is grouped by its own text, even if its id is duplicated or null. A
    component with only null ids has a null `component_id`. Long texts are not truncated. Other
    columns are ignored regardless of their names, and empty input returns no rows.
    """
    return _with_group_representatives(docs, shingle_words, radius).select(
        "row.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each `group_by_simhash` group, with all its columns.

    Exact duplicates are reduced to one row. Ties between different texts with the same id are
    broken by text hash.

    Only exact duplicates are aggregated. All other rows go through a single plain join, whose
    partitions Spark can split if a heavily duplicated row causes skew.
    """
    representatives_df = _with_group_representatives(
        docs, shingle_words, radius
    ).filter("row = leader")
    representatives_df = checkpoint(
        representatives_df.groupBy("row").agg(count("*").alias("repeats"))
    )
    keyed_df = docs.select(_row_key().alias("row"), struct("*").alias("columns"))
    deduplicated_df = keyed_df.join(
        representatives_df.filter("repeats = 1"), "row", "left_semi"
    )
    duplicate_keys_df = representatives_df.filter("repeats > 1")
    if not duplicate_keys_df.isEmpty():
        duplicates_df = keyed_df.join(
            stage_as_parquet(duplicate_keys_df, "repeated-leaders"), "row", "left_semi"
        )
        deduplicated_df = deduplicated_df.union(duplicates_df.dropDuplicates(["row"]))
    return deduplicated_df.select("columns.*")


def find_fingerprint_links(
    nodes_df: DataFrame, radius: int, spanning: bool = False
) -> DataFrame:
    """Return one edge (`a`, `b`) per pair of distinct `node` fingerprints within `radius` bits.

    If `spanning` is true, each task instead connects its fingerprints to one root per component.
    This preserves connectivity without materializing every pair in a dense near-duplicate cluster.
    """
    num_nodes = nodes_df.count()
    num_segments = _counted_parts(num_nodes, radius)
    nodes_per_task = max(MIN_TILE_SIZE, num_nodes // get_shuffle_partitions(nodes_df))
    bucketed_df = nodes_df.select(
        "node", _cell(col("node"), num_segments, radius).alias("cell")
    )
    tile_count = ceil(count("*") / min(TILE_FINGERPRINTS, nodes_per_task)).alias(
        "tiles"
    )
    cells_df = stage_as_parquet(
        bucketed_df.groupBy("cell").agg(tile_count).hint("rebalance"), "simhash-cells"
    )
    tiles_df = checkpoint(
        join_lookup(bucketed_df, cells_df, ["cell"], ["node"])
        .groupBy("cell", pmod(xxhash64("node"), "tiles").alias("tile"))
        .agg(collect_list("node").alias("members"))
    )

    tile_keys_df = cells_df.select(
        "cell", explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
    )
    offsets = [
        offset
        for offset in _neighbour_cell_offsets(num_segments, radius)
        if offset >= 0
    ]
    neighbour_cell = explode(
        transform(lit(offsets), lambda offset: col("cell") + offset)
    )
    tile_pairs_df = (
        tile_keys_df.withColumn("near_cell", neighbour_cell)
        .join(tile_keys_df.toDF("near_cell", "near_tile"), "near_cell")
        .filter("cell < near_cell OR tile <= near_tile")
        .join(tiles_df, ["cell", "tile"])
        .join(
            tiles_df.toDF("near_cell", "near_tile", "near_members"),
            ["near_cell", "near_tile"],
        )
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            matches
            for batch in batches
            for left, right in zip(batch["members"], batch["near_members"], strict=True)
            for matches in _iter_pairs_within_radius(
                left.values.to_numpy(), right.values.to_numpy(), radius
            )
        )
        return reduce_to_spanning_forest(edges) if spanning else edges

    return tile_pairs_df.select("members", "near_members").mapInArrow(
        compare_tiles, "a long, b long"
    )


def _iter_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    is_same_tile = left[0] == right[0]
    chunk_size = max(1, COMPARISON_BATCH_SIZE // len(right))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        distances = np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
        if distances.min() <= radius:
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            unique_pairs = start + rows < columns if is_same_tile else slice(None)
            yield pa.record_batch(
                {"a": chunk[rows[unique_pairs]], "b": right[columns[unique_pairs]]}
            )


def _row_key() -> Column:
    """Build a compact row key from the id and text hash that sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    text_hash = xxhash64(col("text").cast("string"))
    return struct(
        doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"), text_hash.alias("text")
    )


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each document's `row` key, `fingerprint` and its group's smallest key as `leader`."""
    if shingle_words < 1 or radius < 0:
        raise ValueError("shingle_words must be at least 1, and radius at least 0")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    text_bytes = col("text").cast("string").cast("binary")
    fingerprints_df = checkpoint(
        docs.select(_row_key().alias("row"), simhash(text_bytes).alias("node"))
    )
    # Deduplicate by fingerprint so that any number of copies of a text become a single node.
    nodes_df = checkpoint(
        fingerprints_df.groupBy("node").agg(F.min("row").alias("leader"))
    )
    components_df = min_per_component(
        nodes_df, find_fingerprint_links(nodes_df, radius, spanning=True), "leader"
    )
    representatives_df = (
        nodes_df.unionByName(components_df)
        .groupBy("node")
        .agg(F.min("leader").alias("leader"))
    )
    joined_df = join_lookup(
        fingerprints_df, checkpoint(representatives_df), ["node"], ["row"]
    )
    return joined_df.withColumnRenamed("node", "fingerprint")


def _counted_parts(num_fingerprints: int, radius: int) -> int:
    """Return the largest segment count that meets the tile size and neighbour cell limits."""
    num_segments = 1
    while num_segments < 8:
        width = 64 // (2 * num_segments)
        collision_probability = (math.comb(2 * width, width) / 4**width) ** (
            2 * num_segments
        )
        tiles_too_small = num_fingerprints * collision_probability < MIN_TILE_SIZE
        if (
            tiles_too_small
            or len(_neighbour_cell_offsets(2 * num_segments, radius))
            > 2 * MAX_NEIGHBOUR_CELLS
        ):
            break
        num_segments *= 2
    return num_segments


def _cell_base(num_segments: int, radius: int) -> int:
    """Return a radix large enough that changing digits by up to `radius` cannot alias another cell."""
    return 64 // num_segments + 2 * radius + 1


def _cell(value: Column, num_segments: int, radius: int) -> Column:
    """Encode the popcounts of a fingerprint's segments as the digits of a single cell id."""
    width = 64 // num_segments
    base = _cell_base(num_segments, radius)
    segments = (
        shiftrightunsigned(shiftleft(value, width * i), 64 - width)
        for i in range(num_segments)
    )
    return sum(
        bit_count(segment).cast("long") * base**i for i, segment in enumerate(segments)
    )


def _neighbour_cell_offsets(num_segments: int, radius: int) -> list[int]:
    """Return the id offsets to all cells whose popcounts are within L1 distance `radius`."""
    states = [(0, radius)]
    for _ in range(num_segments):
        states = [
            (offset * _cell_base(num_segments, radius) + delta, remaining - abs(delta))
            for offset, remaining in states
            for delta in range(-remaining, remaining + 1)
        ]
    return [offset for offset, _ in states]
