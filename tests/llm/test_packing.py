"""Tests that best-fit vector packing respects capacities, keeps all tokens and packs densely."""

from collections import defaultdict

import numpy as np
import pytest

from brandtally.llm.packing import (
    PackingRules,
    pack_best_fit,
    split_into_pieces,
    pack_documents,
    pack_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extras_intact,
    reference_token_ids,
    table,
    unpack_ids,
    with_unhashable_columns,
)
from tests.support import rows

LENGTHS = np.minimum(
    np.random.default_rng(0).lognormal(6.3, 1.1, 3_000).astype(int) + 1, 4096
)
PIECE_SCHEMA = "doc_id long, piece int, length long"


def assert_valid(placements, rules):
    """Validate (sequence, offset, length) placements and return the number of sequences."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence])
        sequences[sequence].append(length)
    for lengths in sequences.values():
        loads = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(
            load <= capacity
            for load, capacity in zip(loads, rules.capacities, strict=True)
        )
    return len(sequences)


def reference_best_fit(lengths, rules):
    residuals, assignments = [], {}
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        demand = np.array([lengths[piece], 1, lengths[piece] ** 2])
        costs = {}
        for sequence, residual in enumerate(residuals):
            if all(residual >= demand):
                slack = (residual - demand) / rules.capacities
                factor = (
                    demand / rules.capacities
                    if rules.choice == "dot_product"
                    else slack
                )
                costs[sequence] = sum(rules.weights * slack * factor)
        if not costs:
            residuals.append(np.array(rules.capacities))
        assignments[piece] = min(costs, key=costs.get, default=len(residuals) - 1)
        residuals[assignments[piece]] -= demand
    return [assignments[piece] for piece in range(len(lengths))]


@pytest.mark.parametrize("choice", ["dot_product", "residual_norm"])
def test_best_fit_matches_reference(choice):
    rules = PackingRules(64, 4, 2_048, choice, weights=(1.0, 0.5, 0.25))
    lengths = np.random.default_rng(1).integers(1, 46, 200)
    sequences, offsets = pack_best_fit(lengths, rules)
    assert sequences.tolist() == reference_best_fit(lengths, rules)
    assert_valid(zip(sequences, offsets, lengths, strict=True), rules)


@pytest.mark.parametrize(
    "rules, expected",
    [
        (PackingRules(100), 1),
        (PackingRules(100, documents=4), 3),
        (PackingRules(100, 9, 200), 5),
    ],
)
def test_enforces_token_document_and_attention_capacities(rules, expected):
    assert pack_best_fit(np.full(10, 10), rules)[0].max() + 1 == expected


def test_rejects_oversized_pieces_and_invalid_rules():
    with pytest.raises(ValueError, match="0 to 10 tokens"):
        pack_best_fit(np.array([11]), PackingRules(100, attention=100))
    with pytest.raises(ValueError, match="at least 1"):
        PackingRules(documents=0)


def test_wastes_less_than_one_sequence_per_pool_regardless_of_partitioning(spark):
    pieces = table(
        spark, [(n, 0, int(size)) for n, size in enumerate(LENGTHS)], PIECE_SCHEMA
    )
    columns = "sequence_id", "offset", "length", "doc_id"
    placements = rows(pack_pieces(pieces, pool_size=1_000), *columns)
    assert (
        assert_valid([row[:3] for row in placements], PackingRules())
        < LENGTHS.sum() / 4096 + 3
    )
    assert sorted(row[3] for row in placements) == list(range(len(LENGTHS)))
    assert (
        rows(pack_pieces(pieces.repartition(3), pool_size=1_000), *columns)
        == placements
    )


def test_packs_duplicate_and_null_pieces_and_preserves_extra_columns(spark):
    pieces = table(
        spark, [(1, 0, 30)] * 12_000 + [(None, None, None)], PIECE_SCHEMA, clashing=True
    )
    packed_df = pack_pieces(pieces, PackingRules(100), pool_size=500)
    placements = rows(packed_df.filter("length > 0"), "sequence_id", "offset", "length")
    assert (
        len(placements) == 12_000
        and assert_valid(placements, PackingRules(100)) <= 4_002
    )
    assert_extras_intact(packed_df.filter("length IS NULL"), replaced=["offset"])


def test_null_id_pieces_with_unhashable_columns_are_distributed_across_pools(spark):
    pieces = table(spark, [(None, 0, size) for size in range(1, 401)], PIECE_SCHEMA)
    packed_df = pack_pieces(with_unhashable_columns(pieces), pool_size=100)
    placements = rows(
        packed_df, "sequence_id", "offset", "length", "meta.crawl", "to_json(notes)"
    )
    assert_valid([row[:3] for row in placements], PackingRules())
    assert [row[3:] for row in placements] == [("first", "[1]")] * 400
    assert {sequence_id % 4 for sequence_id, *_ in placements} == {0, 1, 2, 3}


def test_splits_only_long_documents(odd_docs, word_vocabulary):
    expected = [
        (
            str(row[0]),
            start // 4096,
            start,
            min(4096, len(ids) - start),
            ids[start : start + 4096],
        )
        for row, ids in zip(
            EDGE_CASE_ROWS,
            reference_token_ids(word_vocabulary, [r[1] for r in EDGE_CASE_ROWS]),
        )
        for start in range(0, len(ids), 4096)
    ]
    pieces = split_into_pieces(odd_docs, word_vocabulary).collect()
    assert sorted((str(p[0]), *p[1:4], unpack_ids(p.ids)) for p in pieces) == sorted(
        expected
    )


def test_sequences_contain_every_token_exactly_once(odd_docs, word_vocabulary):
    rules = PackingRules(tokens=512, attention=400**2)
    actual = []
    for sequence in pack_documents(odd_docs, word_vocabulary, rules).collect():
        ids = unpack_ids(sequence.ids)
        assert len(ids) == sum(sequence.lengths) <= 512
        actual += [
            piece.tolist() for piece in np.split(ids, np.cumsum(sequence.lengths)[:-1])
        ]
    documents = reference_token_ids(word_vocabulary, [row[1] for row in EDGE_CASE_ROWS])
    assert sorted(actual) == sorted(
        d[n : n + 400] for d in documents for n in range(0, len(d), 400)
    )


def test_empty_input_returns_no_sequences(no_docs, word_vocabulary):
    assert pack_documents(no_docs, word_vocabulary).collect() == []
