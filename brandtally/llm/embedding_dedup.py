"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest reference points (pivots), and the vector is
added to the inverted lists of the first few. Vectors that share a list and enough pivots are
candidates, verified by exact cosine similarity. Long lists are split into tiles. Tasks emit only
per-vector link counts and a spanning forest, so large clusters are never materialized as pairs.

Each vector dimension has its own pivots. They are ranked after subtracting the sample's mean
direction, because some models are anisotropic: even unrelated vectors point in similar directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from brandtally.llm.batches import to_padded_matrix, runs
from brandtally.llm.components import union_find, min_per_component
from brandtally.llm.frames import (
    nested_literal,
    quoted,
    get_shuffle_partitions,
    uniform,
    with_struct_fields,
)
from brandtally.llm.vectors import is_finite
from brandtally.operators.skew import join_lookup
from brandtally.runtime import checkpoint, stage_as_parquet

MAX_SAMPLED_VALUES = 1 << 24
BATCH_ROWS = 256
# If a dimension has at most this many vectors, they share one list and are compared exhaustively.
MIN_INDEXED_VECTORS = 64
CALIBRATION_PAIRS = 512
TILE_PAIR_KEY = ["space", "pivot", "low_tile", "high_tile"]


@dataclass(frozen=True)
class PivotIndex:
    """Configuration of the pivot index.

    A dimension with n vectors gets about 4 * sqrt(n) pivots, capped at `max_pivots`. They are
    chosen from a sample of twice that size, and every vector is indexed. A vector has a signature
    of `described_by` pivots and is added to `listed_under` inverted lists. A candidate pair must
    share `min_shared` signature pivots. `described_by` and `listed_under` are doubled until the
    index reaches the target `recall` on synthetic pairs generated from the sample at the similarity
    threshold. Lists are split into tiles of `tile_rows` rows.
    """

    max_pivots: int = 16_384
    described_by: int = 16
    listed_under: int = 8
    min_shared: int = 3
    tile_rows: int = 2_048
    recall: float = 0.95

    def __post_init__(self):
        if not 1 <= min(
            self.listed_under, self.min_shared, self.max_pivots, self.tile_rows
        ):
            raise ValueError("the sizes of an index must be at least 1")
        if max(self.listed_under, self.min_shared) > self.described_by:
            raise ValueError("listed_under and min_shared cannot exceed described_by")


@dataclass(frozen=True)
class Pivots:
    """The pivots for one vector dimension, stored as `directions` from the centroid `centre`."""

    centre: np.ndarray
    directions: np.ndarray

    def __len__(self) -> int:
        return len(self.directions)

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of each vector's `k` nearest pivots, nearest first."""
        distances = (self.centre - _normalize_vectors(vectors)).astype(
            np.float32
        ) @ self.directions.T
        nearest = np.argpartition(distances, min(k, len(self)) - 1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, nearest, 1), kind="stable")
        return np.take_along_axis(nearest, order, 1).astype(np.int32)


def group_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.93,
    index: PivotIndex = PivotIndex(),
    within: str | None = "label",
) -> DataFrame:
    """Group rows whose `embedding` values have a cosine similarity of at least `threshold`.

    Only rows with the same label in the `within` column are compared; pass None to compare all.
    Each output row has `vec_id`, `n_links` (the number of other rows linked to it), `component_id`
    (the minimum id in its connected component) and `kept` (whether that id is its own). Every link
    is verified in double precision, and exact duplicates are always found.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions never link. Repeated rows are treated as
    ordinary duplicates, and a row with a null id is never kept. Other columns are ignored
    regardless of name, and empty input returns no rows.
    """
    embedding = col("embedding")
    label = quoted(within) if within else lit(0)
    is_valid = (
        label.isNotNull() & is_finite(embedding) & exists(embedding, lambda x: x != 0)
    )
    hashes = (
        xxhash64(lit(part), label, embedding).alias(part) for part in ("high", "low")
    )
    hashed_df = vectors_df.select(
        col("vec_id").cast("long"),
        when(is_valid, struct(*hashes)).alias("digest"),
        xxhash64(label, size(embedding)).alias("space"),
        embedding,
    )
    # Collapse exact duplicates into one node. The checkpoint keeps the generated node ids stable.
    nodes_df = checkpoint(
        hashed_df.filter(col("digest").isNotNull())
        .groupBy("digest", "space", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("component_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    matches_df = checkpoint(
        _link_similar_nodes(
            _assign_pivots(nodes_df, threshold, index), threshold, index
        )
    )
    forest_df = matches_df.select(col("node").alias("a"), col("root").alias("b"))
    node_stats_df = (
        nodes_df.select(
            "node", "digest", "copies", col("component_id").alias("first_copy")
        )
        .join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(min_per_component(nodes_df, forest_df, "component_id"), "node", "left")
        .select(
            "digest",
            (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("component_id", "first_copy").alias("component_id"),
        )
    )
    linked_df = stage_as_parquet(node_stats_df.filter("n_links > 0"), "linked-vectors")
    component_id = coalesce("component_id", "vec_id")
    return join_lookup(
        hashed_df.select("vec_id", "digest"), linked_df, ["digest"], ["vec_id"]
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def choose_pivots(sample: np.ndarray, max_pivots: int, threshold: float) -> Pivots:
    """Choose up to `max_pivots` sample vectors that are well separated after centering.

    Pivots within one dense cluster would be ranked by noise and split up its members. So no two
    pivots are near duplicates or less than twice the threshold angle apart, and each cluster
    contributes once to the centroid. Pivots exactly orthogonal to sparse vectors would also be
    ranked by noise, so all pivots are randomly perturbed.
    """
    directions = _normalize_vectors(sample)
    subset = directions[:CALIBRATION_PAIRS]
    centroid = subset[_select_dissimilar_rows([(subset, threshold)], len(subset))].mean(
        axis=0
    )
    centered = _normalize_vectors(directions - centroid)
    selected = centered[
        _select_dissimilar_rows(
            [(directions, threshold), (centered, 2 * threshold**2 - 1)], max_pivots
        )
    ]
    jitter = _normalize_vectors(np.random.default_rng(0).normal(size=selected.shape))
    return Pivots(centroid, _normalize_vectors(selected + jitter).astype(np.float32))


def calibrate(
    index: PivotIndex, pivots: Pivots, sample: np.ndarray, threshold: float
) -> PivotIndex:
    """Grow the index until it reaches its target `recall` or every vector is in every list.

    Each synthetic neighbor is a sample vector rotated toward another, so it follows the data
    distribution. Probes come from the end of the sample, and pivots from its start.
    """
    probes = _normalize_vectors(sample[len(sample) // 2 :][-CALIBRATION_PAIRS:])
    targets = np.roll(probes, 1, axis=0)
    orthogonal = _normalize_vectors(
        targets - (targets * probes).sum(axis=1, keepdims=True) * probes
    )
    neighbors = threshold * probes + math.sqrt(max(0, 1 - threshold**2)) * orthogonal

    def is_candidate(left: list[int], right: list[int]) -> bool:
        shares_list = not set(left[: index.listed_under]).isdisjoint(
            right[: index.listed_under]
        )
        return shares_list and len(set(left) & set(right)) >= min(
            index.min_shared, len(left)
        )

    while index.listed_under < len(pivots):
        signatures = (
            pivots.nearest(vectors, index.described_by).tolist()
            for vectors in (probes, neighbors)
        )
        if sum(map(is_candidate, *signatures)) >= index.recall * len(probes):
            break
        doubled = {
            "described_by": 2 * index.described_by,
            "listed_under": 2 * index.listed_under,
        }
        index = replace(index, **doubled)
    return index


def _select_dissimilar_rows(
    views: Sequence[tuple[np.ndarray, float]], max_rows: int
) -> list[int]:
    """Greedily pick up to `max_rows` row indices with pairwise cosines below each view's limit."""
    limits = [limit for _, limit in views]
    selected = []
    selected_vectors = np.zeros(
        (len(views), max_rows, views[0][0].shape[1]), np.float32
    )
    for i, row in enumerate(np.stack([view for view, _ in views], 1, dtype=np.float32)):
        cosines = (selected_vectors[:, : len(selected)] @ row[:, :, None]).max(
            axis=(1, 2), initial=-np.inf
        )
        if (cosines < limits).all():
            selected_vectors[:, len(selected)] = row
            selected.append(i)
        if len(selected) == max_rows:
            break
    return selected


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is lossless and avoids overflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))
    return np.ldexp(vectors, -exponents)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.5)


def _fit_indexes(
    nodes_df: DataFrame, threshold: float, index: PivotIndex
) -> dict[int, tuple[Pivots, PivotIndex]]:
    """Fit pivots and calibrate an index per dimension. The samples share `MAX_SAMPLED_VALUES`."""
    dim_col = size("embedding")
    counts = dict(
        nodes_df.groupBy(dim_col)
        .count()
        .filter(col("count") > MIN_INDEXED_VECTORS)
        .collect()
    )
    sample_sizes = {
        dim: 2 * min(index.max_pivots, 4 * math.isqrt(count))
        for dim, count in counts.items()
    }
    budget_scale = min(
        1,
        MAX_SAMPLED_VALUES
        / max(1, sum(dim * sample_sizes[dim] for dim in sample_sizes)),
    )
    rates = {dim: budget_scale * sample_sizes[dim] / counts[dim] for dim in counts}
    rate = nested_literal(rates, "map<string, double>")[dim_col.cast("string")]
    draw = uniform("digest")
    sample_table = (
        nodes_df.filter(draw < rate).select(draw.alias("draw"), "embedding").toArrow()
    )

    fitted = {}
    for _, sample in _group_by_width(
        sample_table.sort_by("draw")["embedding"].combine_chunks()
    ):
        pivots = choose_pivots(
            sample, min(index.max_pivots, (len(sample) + 1) // 2), threshold
        )
        fitted[sample.shape[1]] = pivots, calibrate(index, pivots, sample, threshold)
    return fitted


def _group_by_width(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and matrix."""
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield rows, to_padded_matrix(embeddings.take(rows), np.float64)


def _assign_pivots(
    nodes_df: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Add each node's ordered `pivots` and `listed`, the number of them it is indexed under."""
    broadcast_indexes = nodes_df.sparkSession.sparkContext.broadcast(
        _fit_indexes(nodes_df, threshold, index)
    )

    @arrow_udf("struct<pivots: array<int>, listed: int>")
    def compute_signatures(embeddings: pa.Array) -> pa.Array:
        signatures = [([0], 1)] * len(embeddings)
        for start in range(0, len(embeddings), BATCH_ROWS):
            for rows, vectors in _group_by_width(
                embeddings[start : start + BATCH_ROWS]
            ):
                if vectors.shape[1] in broadcast_indexes.value:
                    pivots, config = broadcast_indexes.value[vectors.shape[1]]
                    for row, nearest in zip(
                        rows, pivots.nearest(vectors, config.described_by)
                    ):
                        signatures[start + row] = nearest, config.listed_under
        arrow_type = pa.struct({"pivots": pa.list_(pa.int32()), "listed": pa.int32()})
        return pa.array(signatures, arrow_type)

    projected_df = nodes_df.select("node", "copies", "space", "embedding")
    return checkpoint(with_struct_fields(projected_df, compute_signatures("embedding")))


def _link_similar_nodes(
    signatures_df: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return, per tile pair, each linked `node`, its linked row count `links` and local `root`."""
    postings_df = signatures_df.withColumn(
        "pivot", explode(F.slice("pivots", 1, col("listed")))
    )
    tile_count = ceil(F.count("*") / index.tile_rows).alias("tiles")
    long_lists_df = (
        postings_df.groupBy("space", "pivot").agg(tile_count).filter("tiles > 1")
    )
    tiles = coalesce("tiles", lit(1))
    tiled_df = (
        join_lookup(
            postings_df,
            stage_as_parquet(long_lists_df, "long-lists"),
            ["space", "pivot"],
            ["node"],
        )
        .withColumn("tile", pmod(xxhash64("node"), tiles))
        .withColumn("partner", explode(sequence(lit(0), tiles - 1)))
        .withColumn("low_tile", least("tile", "partner"))
        .withColumn("high_tile", greatest("tile", "partner"))
        .drop("tiles", "partner")
    )

    def compare_tile_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile_pair in runs(batches, TILE_PAIR_KEY):
            if len(tile_pair) > 1 and len(
                matches := _verify_candidates(tile_pair, threshold, index)
            ):
                yield matches

    return (
        tiled_df.repartition(get_shuffle_partitions(tiled_df), *TILE_PAIR_KEY)
        .sortWithinPartitions(*TILE_PAIR_KEY, "tile")
        .mapInArrow(compare_tile_pairs, "node long, links long, root long")
    )


def _verify_candidates(
    tile_pair: pa.RecordBatch, threshold: float, index: PivotIndex
) -> pa.RecordBatch:
    """Verify the candidates of one tile pair by exact cosine similarity."""
    nodes = tile_pair["node"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    flat = tile_pair["embedding"].flatten().to_numpy().astype(np.float64)
    vectors = _rescale_vectors(flat.reshape(len(nodes), -1))
    norms = np.linalg.norm(vectors, axis=1)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right, is_candidate in _iter_candidate_blocks(tile_pair, index):
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        rows, columns = np.nonzero(is_candidate & (cosines >= threshold))
        a, b = left[rows], right[columns]
        np.add.at(link_counts, a, copies[b])
        np.add.at(link_counts, b, copies[a])
        roots = union_find(roots, a, b)
    linked = np.flatnonzero(link_counts)
    columns = [nodes[linked], link_counts[linked], nodes[roots[linked]]]
    return pa.record_batch(columns, ["node", "links", "root"])


def _iter_candidate_blocks(
    tile_pair: pa.RecordBatch, index: PivotIndex
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of low-tile row indices, high-tile row indices and their candidate pair mask.

    A pair that shares several inverted lists is verified only in the one with the lowest pivot id.
    """
    pivot, low_tile, high_tile = (
        tile_pair[key][0].as_py() for key in TILE_PAIR_KEY[1:]
    )
    tiles = tile_pair["tile"].to_numpy()
    low = np.flatnonzero(tiles == low_tile)
    high = np.flatnonzero(tiles == high_tile)
    pivots = tile_pair["pivots"].flatten().to_numpy().reshape(len(tiles), -1)
    unique_pivots, indices = np.unique(pivots, return_inverse=True)
    indices = indices.reshape(pivots.shape)
    indexed_prefix = slice(tile_pair["listed"][0].as_py())

    # Per pivot and high-tile row: 1 if it is in the row's signature, 2 if it also indexes the row.
    membership = np.zeros((len(unique_pivots), len(high)), np.uint8)
    membership[indices[high], np.arange(len(high))[:, None]] = 1
    membership[indices[high, indexed_prefix], np.arange(len(high))[:, None]] = 2

    block_size = math.ceil(BATCH_ROWS * min(1, index.described_by / pivots.shape[1]))
    for start in range(0, len(low), block_size):
        block = low[start : start + block_size]
        overlap = membership[indices[block]]
        num_shared = (overlap > 0).sum(axis=1, dtype=np.uint16)
        in_earlier_list = (
            (overlap[:, indexed_prefix] == 2)
            & (pivots[block, indexed_prefix, None] < pivot)
        ).any(axis=1)
        has_min_shared = num_shared >= min(index.min_shared, pivots.shape[1])
        is_candidate = has_min_shared & ~in_earlier_list & (block[:, None] < high)
        row_mask = is_candidate.any(axis=1)
        col_mask = is_candidate.any(axis=0)
        if row_mask.any():
            yield block[row_mask], high[col_mask], is_candidate[row_mask][:, col_mask]
