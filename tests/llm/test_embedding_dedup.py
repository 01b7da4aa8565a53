"""The pivot index has high recall and no false positives against an all-pairs comparison."""

import math

import numpy as np
import pytest

from brandtally.llm.embedding_dedup import (
    PivotIndex,
    calibrate,
    choose_pivots,
    group_near_duplicate_vectors,
)
from tests.llm.corpus import reference_components, table
from tests.support import rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def rotate_vectors(vectors, cosine, rng):
    """Randomly rotate each unit vector to exactly the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def vector_table(spark, vectors, labels):
    return table(
        spark, zip(range(len(vectors)), vectors.tolist(), labels, strict=True), SCHEMA
    )


def test_high_recall_at_threshold_and_no_links_below(spark):
    rng = np.random.default_rng(0)
    originals = unit(rng.normal(size=(2_000, 64)))
    rotated = [
        rotate_vectors(originals[:1_000], 0.9301, rng),
        rotate_vectors(originals[1_000:], 0.9299, rng),
    ]
    vectors = np.vstack([originals, *rotated])
    actual = sorted(
        group_near_duplicate_vectors(
            vector_table(spark, vectors, [0] * 4_000)
        ).collect()
    )
    above, below = actual[2_000:3_000], actual[3_000:]
    assert sum(row.component_id == row.vec_id - 2_000 for row in above) >= 950
    assert all(row.n_links <= 1 and row.kept == (row.n_links == 0) for row in above)
    assert all(row.n_links == 0 and row.kept for row in below)


def test_detects_near_duplicates_of_sparse_vectors(spark):
    basis = np.eye(300)
    vectors = np.vstack([basis, rotate_vectors(basis, 0.95, np.random.default_rng(3))])
    actual = group_near_duplicate_vectors(
        vector_table(spark, vectors, [None] * 600), within=None
    )
    assert actual.filter("component_id = vec_id - 300").count() >= 285


def test_mixed_dimension_vectors_are_indexed_without_truncation(spark):
    rng = np.random.default_rng(4)
    tails = unit(rng.normal(size=(300, 48)))
    high_dim = [
        np.hstack([0.1 * unit(rng.normal(size=(300, 16))), tails]) for _ in range(2)
    ]
    vectors = [*np.vstack(high_dim).tolist(), *rng.normal(size=(3_000, 16)).tolist()]
    embeddings = table(
        spark, ((n, vector, len(vector)) for n, vector in enumerate(vectors)), SCHEMA
    )
    actual = group_near_duplicate_vectors(embeddings).filter(
        "vec_id < 600 AND component_id = vec_id - 300"
    )
    assert actual.count() >= 297


def correlated_vectors(rng, count, dim, cosine):
    """Generate unit vectors with approximately the given pairwise cosine similarity."""
    noise = unit(rng.normal(size=(count, dim - 1)))
    return np.hstack(
        [np.full((count, 1), math.sqrt(cosine)), math.sqrt(1 - cosine) * noise]
    )


def test_high_recall_with_correlated_vectors(spark):
    rng = np.random.default_rng(5)
    originals = correlated_vectors(rng, 3_000, 96, 0.8)
    rotated = originals[:1_000].copy()
    rotated[:, 1:] = math.sqrt(0.2) * rotate_vectors(
        unit(rotated[:, 1:]), (0.9301 - 0.8) / 0.2, rng
    )
    embeddings = vector_table(spark, np.vstack([originals, rotated]), [0] * 4_000)
    assert (
        group_near_duplicate_vectors(embeddings)
        .filter("component_id = vec_id - 3000")
        .count()
        >= 900
    )


def test_correlated_vectors_retain_pivots_and_yield_few_candidate_pairs():
    sample = correlated_vectors(np.random.default_rng(6), 8_000, 96, 0.8)
    pivots = choose_pivots(sample, 4_000, 0.93)
    index = calibrate(PivotIndex(), pivots, sample, 0.93)
    pivot_sets = list(
        map(set, pivots.nearest(sample[-2_000:], index.listed_under).tolist())
    )
    n_candidates = sum(
        bool(a & b) for a, b in zip(pivot_sets[::2], pivot_sets[1::2], strict=True)
    )
    assert len(pivots) == 4_000 and n_candidates < 250


def test_chains_duplicates_and_dense_cluster_match_brute_force_across_tiles(
    spark, no_broadcast
):
    rng = np.random.default_rng(1)
    base = unit(rng.normal(size=(200, 32)))
    chain = [base[:1]]
    for _ in range(8):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    cluster = rotate_vectors(np.repeat(base[1:2], 150, axis=0), 0.99, rng)
    duplicates = cluster[:1].repeat(30, axis=0)
    vectors = rng.permutation(
        np.vstack([base, *chain, cluster, duplicates, 3 * base[:9]])
    )
    labels = (rng.random(len(vectors)) < 0.15).astype(int)

    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    components = reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    index = PivotIndex(tile_rows=50)
    actual = group_near_duplicate_vectors(
        vector_table(spark, vectors, labels.tolist()), 0.93, index
    )
    assert sorted(actual.collect()) == [
        (n, adjacency[n].sum() - 1, components[n], components[n] == n)
        for n in range(len(vectors))
    ]


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    isolated = [(n, vector, 1) for n, vector in enumerate(invalid * 2, start=100)]
    isolated += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None)]
    isolated += [(22, [1.0, 1.0], 2), (23, [1.0, 1.0, 0.0], 1)]
    linked = [
        (n, [x, x], 1) for n, x in [(3, 1.0), (3, 1.0), (2, 1e300), (None, 1e-300)]
    ]
    actual = rows(
        group_near_duplicate_vectors(
            table(spark, isolated + linked, SCHEMA, clashing=True)
        )
    )
    assert [row for row in actual if row[1]] == [
        (2, 3, 2, True),
        (3, 3, 2, False),
        (3, 3, 2, False),
        (None, 3, 2, False),
    ]
    assert sorted(row for row in actual if not row[1]) == sorted(
        (n, 0, n, True) for n, *_ in isolated
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicate_vectors(table(spark, [], SCHEMA)).collect() == []


def test_dense_cluster_yields_one_pivot():
    rng = np.random.default_rng(2)
    base = unit(rng.normal(size=(20, 64)))
    sample = np.vstack([rotate_vectors(base[:1].repeat(50, axis=0), 0.98, rng), base])
    assert len(choose_pivots(sample, 100, 0.93)) == 20


def test_rejects_invalid_index_config():
    with pytest.raises(ValueError, match="cannot exceed"):
        PivotIndex(described_by=4)
