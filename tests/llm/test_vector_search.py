"""Tests that searching approximation files matches a full scan while reading few exact vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from brandtally.llm.vector_search import (
    ApproximationFile,
    TopKCollector,
    build_approximation_files,
    quantize_vectors,
    top_k,
)
from tests.llm.corpus import table
from tests.support import get_physical_plan

SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(vectors, query_ids, k):
    results = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = ((n, vector) for n, vector in vectors.items() if n != query_id)
        neighbors = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        )[:k]
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(neighbors, start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize("spread, bits", [(200, 5), (2, 1), (2**28, 3)])
def test_top_k_matches_brute_force_with_multiple_blocks_and_ties(spark, spread, bits):
    values = np.random.default_rng(bits).integers(-spread, spread, (600, 6))
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist(), start=-100))
    vectors_df = table(spark, vectors.items(), SCHEMA)
    files_df = build_approximation_files(vectors_df, bits, block_values=2_000)
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"), files_df, k=5, block_values=400
    )
    assert sorted(result_df.collect()) == brute_force_search(
        vectors, range(-100, 500, 10), 5
    )
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Cartesian", "NestedLoop", "Broadcast")
    )


@pytest.mark.parametrize("file_count", [1, 20])
def test_pruning_skips_most_exact_reads_regardless_of_file_count(spark, file_count):
    values = (
        (np.random.default_rng(0).normal(size=(4_000, 64)) * 32).astype(int).tolist()
    )
    files_df = build_approximation_files(
        table(spark, enumerate(values), SCHEMA), 5, 256_000 // file_count
    )
    files = list(map(ApproximationFile, files_df.toArrow().to_struct_array()))
    collector = TopKCollector(pa.table({"vec_id": range(20), "vector": values[:20]}), 5)
    for file in files:
        collector.scan(file)
    assert len(files) == file_count
    assert 5 * 20 <= sum(file.exact_reads for file in files) < 0.02 * 20 * len(values)


def test_large_vectors_raise_only_when_a_returned_score_overflows(spark):
    def search(embeddings, query_ids, k):
        embeddings_df = table(
            spark, enumerate(embeddings), "vec_id long, embedding array<double>"
        )
        vectors_df = quantize_vectors(embeddings_df)
        queries_df = vectors_df.filter(vectors_df.vec_id.isin(query_ids))
        return sorted(
            top_k(queries_df, build_approximation_files(vectors_df), k).collect()
        )

    embeddings = [
        [1, 0],
        [2e7, 0],
        [3, 1],
        [0, -1e30],
        [-1e200, 0],
        [1, 1],
        [-1e300, 1e300],
    ]
    embeddings = [[float(x) for x in vector] for vector in embeddings]
    exact_vectors = {
        n: [math.floor(256 * x) for x in vector] for n, vector in enumerate(embeddings)
    }
    actual = search([*embeddings, [-1e308, -1e308]], [0, 5], 4)
    assert actual == brute_force_search(exact_vectors, [0, 5], 4) and actual[0][:3] == (
        0,
        1,
        1,
    )
    with pytest.raises(PySparkException, match="query 4 does not fit"):
        search(embeddings, [4], 1)


def test_drops_invalid_embeddings_and_pads_short_ones(spark):
    invalid = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    valid = [
        (0, [0.5, -0.001]),
        (0, [0.5, -0.001]),
        (1, []),
        (2, [1.0]),
        (3, [0.0, 1.0, 9.0]),
    ]
    embeddings = [*valid, (None, [9.0, 9.0]), *enumerate(invalid, start=10)]
    vectors_df = quantize_vectors(
        table(spark, embeddings, "vec_id long, embedding array<float>", True)
    )
    expected = {0: [128, -1], 1: [], 2: [256], 3: [0, 256, 2304]}
    result_df = top_k(
        vectors_df, build_approximation_files(vectors_df, block_values=16)
    )
    assert sorted(result_df.collect()) == brute_force_search(expected, expected, 5)


def test_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = table(spark, [], SCHEMA)
    single_row_df = table(spark, [(0, [1, 2])], SCHEMA)
    for queries_df, vectors_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(queries_df, build_approximation_files(vectors_df)).collect() == []
