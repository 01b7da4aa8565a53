"""Exact top-k inner product search using vector-approximation files (VA-files).

Each file stores a block of integer vectors in two forms: the exact values, and each component's
cell in a coarse quantization grid. Scanning the cells bounds every vector's distance to a query,
defined as the negated inner product. Exact vectors are then read in ascending order of lower bound,
until the next bound exceeds the current k-th distance.

The files are written once and never reshuffled. Each large block of queries is broadcast to a few
tasks, which scan their partition of the files and carry each query's k-th distance from file to
file. As a result, a query can prune most files without reading any exact vectors.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc,
    col,
    count,
    desc,
    floor,
    format_string,
    greatest,
    least,
    lit,
    log2,
    pmod,
    raise_error,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from brandtally.llm.batches import to_padded_matrix
from brandtally.llm.vectors import is_finite
from brandtally.operators.skew import top_n_rows
from brandtally.runtime import (
    MAX_CONCURRENT_JOBS,
    checkpoint,
    run_concurrently,
    scratch_folder,
    stage_as_parquet,
)

FILE_SCHEMA = (
    "ids array<long>, lows array<double>, steps array<double>, cells binary,"
    " exact binary, exact_type string"
)
SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score long, overflow long"
QUERY_BATCH_SIZE = 128
# Vectors whose largest components differ by this many bits go to different files and grids.
MAGNITUDE_BITS = 12


def quantize_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and `vector`, the components of `embedding` multiplied by `scale` and floored.

    Components are stored as doubles to support finite vectors of any magnitude; products that
    overflow are clamped to the double range. A row is dropped only if its vector is null or has a
    null or non-finite component. Other columns are ignored.
    """

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        max_double = lit(sys.float_info.max)
        clamped = least(greatest(scaled, -max_double), max_double)
        return when(F.abs(scaled) < 2.0**52, floor(scaled)).otherwise(clamped)

    valid_df = embeddings.where(is_finite(col("embedding")))
    return valid_df.select("vec_id", transform("embedding", quantize).alias("vector"))


def build_approximation_files(
    vectors: DataFrame, bits: int = 5, block_values: int = 1 << 19
) -> DataFrame:
    """Build VA-files for search or storage, one per row, of about `block_values` components each.

    Each file splits its own range in every dimension into `2 ** bits` equal-width cells. Rows with
    a null id are dropped, and duplicate ids are deduplicated by keeping the smallest vector.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8")

    def build_file(rows: pa.Table) -> pa.Table:
        exact = _to_exact_matrix(rows["vector"].combine_chunks())
        values = exact.astype(float)
        lows = values.min(axis=0)
        steps = np.floor(values.max(axis=0) / 2**bits - lows / 2**bits) + 1
        with np.errstate(over="ignore"):
            cells = np.minimum((values - lows) / steps, 2**bits - 1).astype(np.uint8)
        return pa.table(
            {
                "ids": [rows["vec_id"].to_numpy()],
                "lows": [lows],
                "steps": [steps],
                "cells": [cells.tobytes()],
                "exact": [exact.tobytes()],
                "exact_type": [exact.dtype.str],
            }
        )

    abs_extrema = (
        F.abs(extremum("vector").cast("double")) for extremum in (array_min, array_max)
    )
    magnitude = floor(log2(greatest(*abs_extrema) + 1) / MAGNITUDE_BITS)
    blocks, _ = _partition_into_blocks(vectors, block_values)
    grouped = blocks.withColumn("magnitude", magnitude).groupBy("block", "magnitude")
    return grouped.applyInArrow(build_file, FILE_SCHEMA)


def top_k(
    queries: DataFrame, files: DataFrame, k: int = 5, block_values: int = 1 << 20
) -> DataFrame:
    """Find the `k` highest inner products in `files` for each of the `queries` (`vec_id`, `vector`).

    Returns `query_id`, 1-based `rank`, `vec_id` and `score`, with fewer rows if there are fewer
    candidates. Self-matches are excluded by id, and ties are broken by the smaller id. The shorter
    of two vectors is zero-padded. Products are exact at any magnitude; an error is raised only if a
    returned score overflows 64 bits. Null and duplicate query ids are handled as in
    `build_approximation_files`. Other columns are ignored. If either input is empty, so is the result.

    Queries are broadcast in blocks of about `block_values` components, a few blocks at a time.
    """
    spark = queries.sparkSession
    blocks, num_blocks = _partition_into_blocks(queries, block_values)
    staged_queries = stage_as_parquet(
        blocks.repartition("block").sortWithinPartitions("block"), "queries"
    )
    num_tasks = math.ceil(
        spark.sparkContext.defaultParallelism / min(num_blocks, MAX_CONCURRENT_JOBS)
    )
    coalesced_files = checkpoint(files).coalesce(num_tasks)
    output_dir = scratch_folder(spark, "nearest")

    def search_block(block: int) -> str:
        broadcast_queries = spark.sparkContext.broadcast(
            staged_queries.where(col("block") == block).toArrow()
        )

        def search_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            collector = TopKCollector(broadcast_queries.value, k)
            for batch in batches:
                for row in batch.to_struct_array():
                    collector.scan(ApproximationFile(row))
            yield collector.rows()

        order = [desc("overflow"), desc("score"), asc("vec_id")]
        top_matches = top_n_rows(
            coalesced_files.mapInArrow(search_partition, SEARCH_RESULT_SCHEMA),
            order,
            k,
            ["query_id"],
            "rank",
        )
        top_matches.write.parquet(f"{output_dir}/{block}")
        broadcast_queries.destroy()
        return f"{output_dir}/{block}"

    result_paths = run_concurrently(spark, search_block, range(num_blocks))
    error_message = format_string(
        "a score of query %d does not fit 64 bits", "query_id"
    )
    score = when(col("overflow") == 0, col("score")).otherwise(
        raise_error(error_message)
    )
    results = spark.read.schema(f"{SEARCH_RESULT_SCHEMA}, rank int").parquet(
        *result_paths
    )
    return results.select("query_id", "rank", "vec_id", score.alias("score"))


class ApproximationFile:
    """One output row of `build_approximation_files`, deserialized for searching."""

    def __init__(self, row: pa.StructScalar):
        self.ids, lows, self.steps = (
            row[field].values.to_numpy() for field in ("ids", "lows", "steps")
        )
        shape = len(self.ids), len(lows)
        cells = np.frombuffer(row["cells"].as_buffer(), np.uint8).reshape(shape)
        with np.errstate(over="ignore"):
            self.corners = lows + cells * self.steps
            self.reach = np.abs(self.corners).max(axis=0) + self.steps
        exact = np.frombuffer(row["exact"].as_buffer(), row["exact_type"].as_py())
        self.exact = exact.reshape(shape)
        self.exact_reads = 0

    def distance_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return lower bounds per (query, vector) pair, and each query's gap to its upper bounds."""
        num_dims = min(queries.shape[1], len(self.steps))
        queries = queries[:, :num_dims].astype(float)
        cell_spans = self.steps[:num_dims] - 1
        tolerance = 1e-9 * (np.abs(queries) @ self.reach[:num_dims])
        max_gain = np.maximum(queries, 0) @ cell_spans + tolerance
        lower = -queries @ self.corners[:, :num_dims].T - max_gain[:, None]
        slack = np.abs(queries) @ cell_spans + 2 * tolerance
        # Disable pruning for queries whose bounds could overflow a double.
        lower[~(tolerance < 1e290)], slack[~(tolerance < 1e290)] = -np.inf, 0
        return lower, slack

    def distances(self, rows: np.ndarray, query: np.ndarray) -> list[int]:
        """Compute exact distances for `rows`, using Python integers if int64 could overflow."""
        self.exact_reads += len(rows)
        num_dims = min(len(query), len(self.steps))
        vectors = self.exact[rows, :num_dims]
        query = query[:num_dims]
        if _magnitude_bound(vectors) * _magnitude_bound(query) * (num_dims + 1) < 2**62:
            return (-(vectors.astype(np.int64) @ query.astype(np.int64))).tolist()
        query_ints = list(map(int, query))
        return [
            -sum(a * int(b) for a, b in zip(query_ints, row, strict=True))
            for row in vectors
        ]


class TopKCollector:
    """Tracks the running `k` nearest neighbors of each query (`vec_id`, `vector`)."""

    def __init__(self, queries: pa.Table, k: int):
        self.ids = queries["vec_id"].to_pylist()
        self.k = k
        self.vectors = _to_exact_matrix(queries["vector"].combine_chunks())
        self.best: list[list[tuple[int, int]]] = [[] for _ in self.ids]
        self.kth_distances = np.full(len(self.ids), np.inf)

    def scan(self, file: ApproximationFile) -> None:
        for start in range(0, len(self.ids), QUERY_BATCH_SIZE):
            batch_slice = slice(start, start + QUERY_BATCH_SIZE)
            with np.errstate(over="ignore", invalid="ignore"):
                lower_bounds, slack = file.distance_bounds(self.vectors[batch_slice])
            for i in np.flatnonzero(
                lower_bounds.min(axis=1) <= self.kth_distances[batch_slice]
            ):
                self._refine(start + i, file, lower_bounds[i], slack[i])

    def rows(self) -> pa.RecordBatch:
        """Return `SEARCH_RESULT_SCHEMA` rows. Scores outside int64 keep only a sign, in `overflow`."""
        results = [
            (query_id, vec_id, 0 if overflow else -distance, overflow)
            for query_id, neighbors in zip(self.ids, self.best, strict=True)
            for distance, vec_id in neighbors
            for overflow in [(-distance >= 2**63) - (-distance < -(2**63))]
        ]
        columns = np.array(results, np.int64).reshape(-1, 4).T
        return pa.record_batch(
            list(columns), ["query_id", "vec_id", "score", "overflow"]
        )

    def _refine(
        self, query_idx: int, file: ApproximationFile, lower: np.ndarray, slack: float
    ) -> None:
        # Use the (k + 1)-th bound, since the query's own row may be among the first k.
        cutoff_idx = min(self.k, len(lower) - 1)
        cutoff = min(
            self.kth_distances[query_idx],
            np.partition(lower, cutoff_idx)[cutoff_idx] + slack,
        )
        candidates = np.flatnonzero(
            (lower <= cutoff) & (file.ids != self.ids[query_idx])
        )
        candidates = candidates[np.argsort(lower[candidates])]
        batch_size = self.k
        while len(
            candidates := candidates[lower[candidates] <= self.kth_distances[query_idx]]
        ):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            scored = zip(
                file.distances(batch, self.vectors[query_idx]),
                file.ids[batch].tolist(),
                strict=True,
            )
            neighbors = self.best[query_idx] = sorted([*self.best[query_idx], *scored])[
                : self.k
            ]
            if len(neighbors) == self.k and abs(neighbors[-1][0]) < 1e300:
                self.kth_distances[query_idx] = neighbors[-1][0]


def _magnitude_bound(values: np.ndarray) -> int:
    """Return the largest absolute component value, with a minimum of 1."""
    return max(1, -int(values.min(initial=0)), int(values.max(initial=0)))


def _to_exact_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert integer-valued vectors to a matrix with the narrowest lossless dtype."""
    exact = to_padded_matrix(vectors, vectors.type.value_type.to_pandas_dtype())
    max_magnitude = _magnitude_bound(exact)
    return (
        exact.astype(np.min_scalar_type(-1 - max_magnitude))
        if max_magnitude < 2**63
        else exact
    )


def _partition_into_blocks(
    vectors: DataFrame, block_values: int
) -> tuple[DataFrame, int]:
    """Deduplicate by id and hash rows into 0-based blocks. Return the rows and the block count."""
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    vector = col("vector").cast("array<long>" if is_integral else "array<double>")
    valid_df = vectors.select(col("vec_id").cast("long"), vector).dropna()
    num_rows, num_dims = valid_df.agg(count("*"), F.max(size("vector"))).first()
    num_blocks = max(
        1, min(num_rows, math.ceil(num_rows * max(num_dims or 0, 16) / block_values))
    )
    deduped_df = valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return (
        deduped_df.withColumn("block", pmod(xxhash64("vec_id"), lit(num_blocks))),
        num_blocks,
    )
