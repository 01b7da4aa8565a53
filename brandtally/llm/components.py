"""Connected components of the near-duplicate graph."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, min_by, xxhash64

from brandtally.operators.skew import join_lookup
from brandtally.runtime import checkpoint

FINAL_LINKS = 500_000


def min_per_component(nodes_df: DataFrame, links: DataFrame, value: str) -> DataFrame:
    """Return each `node` that has an edge, with the minimum `value` in its component.

    `nodes_df` has one row per node. `links` holds undirected edges as integer columns `a` and `b`.
    """
    members_df = checkpoint(
        _find_connected_components(links).join(nodes_df.select("node", value), "node")
    )
    min_df = members_df.groupBy("root").agg(F.min(value).alias(value))
    return join_lookup(
        members_df.drop(value), checkpoint(min_df), ["root"], ["node"]
    ).drop("root")


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of `a[i]` and `b[i]` with vectorized union-find; return each item's root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def reduce_to_spanning_forest(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a task's (`a`, `b`) edges to a smaller set with the same connectivity.

    About `FINAL_LINKS` edges are buffered at a time, and each flush emits one edge per node.
    """
    buffer, num_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        num_edges += len(batch)
        if num_edges >= FINAL_LINKS:
            yield from _map_nodes_to_roots(buffer)
            buffer, num_edges = [], 0
    yield from _map_nodes_to_roots(buffer)


def _find_connected_components(links: DataFrame, depth: int = 0) -> DataFrame:
    """Map each linked `node` to its component's `root` using randomized contraction.

    Each node merges into the lowest-hashed of itself and its neighbors, with a new seed each round.
    This shrinks any graph, even a long chain, by a constant factor. Once at most `FINAL_LINKS`
    edges remain, a single task finishes the job to avoid many small rounds.
    """
    links = checkpoint(links.select("a", "b").filter("a != b"))
    if links.count() <= FINAL_LINKS:
        return (
            links.coalesce(1)
            .mapInArrow(_map_nodes_to_roots, "a long, b long")
            .toDF("node", "root")
        )

    endpoints = array("a", "b")
    incident_df = links.select(
        explode(endpoints).alias("node"), endpoints.alias("ends")
    )
    parents_df = checkpoint(
        incident_df.select("node", explode("ends").alias("near"))
        .groupBy("node")
        .agg(min_by("near", xxhash64(lit(depth), "near")).alias("parent"))
    )
    for join_key, other_col in ("ab", "ba"):
        joined_df = join_lookup(
            links,
            parents_df.withColumnRenamed("node", join_key),
            [join_key],
            [other_col],
        )
        links = checkpoint(
            joined_df.select(col("parent").alias(join_key), other_col).distinct()
        )

    parent_roots_df = checkpoint(
        _find_connected_components(links, depth + 1)
    ).withColumnRenamed("node", "parent")
    node_roots_df = join_lookup(parents_df, parent_roots_df, ["parent"], ["node"])
    return node_roots_df.select("node", coalesce("root", "parent").alias("root"))


def _map_nodes_to_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each node as `a` and its component root as `b`, using only the given edges."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in filter(len, batches)
    ]
    if edges:
        nodes, indices = np.unique(np.hstack(edges), return_inverse=True)
        roots = union_find(np.arange(len(nodes)), *indices.reshape(2, -1))
        yield pa.record_batch({"a": nodes, "b": nodes[roots]})
