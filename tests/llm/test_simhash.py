"""Tests that SimHash grouping matches a brute-force pairwise comparison."""

import itertools
import random

import pyarrow as pa
import pytest

from brandtally.llm import components, simhash
from tests.llm.corpus import (
    LONG_TEXT,
    assert_extras_intact,
    reference_simhash,
    generate_text,
    reference_components,
    table,
    texts_table,
    with_unhashable_columns,
)
from tests.support import get_physical_plan, rows

SHORT_TEXTS = [
    "",
    " \n",
    "One",
    "one TWO",
    "a b c d",
    "ÄÖ\xa0É\x1cX \x0b y\x0cz\x85",
    "a a a a b",
]


def signed(value):
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("text", [*SHORT_TEXTS, generate_text(0, 500)], ids=range(8))
def test_fingerprints_match_reference(text, monkeypatch):
    monkeypatch.setattr(simhash, "HASHED_AT_ONCE", 100)
    for size in (1, 3, 5):
        assert simhash.fingerprint(text.encode(), size) == reference_simhash(text, size)


@pytest.mark.parametrize("parts, radius", [(1, 2), (2, 3), (4, 1), (8, 2)])
def test_tile_pruning_preserves_all_links(spark, monkeypatch, parts, radius):
    monkeypatch.setattr(simhash, "_counted_parts", lambda *_: parts)
    monkeypatch.setattr(simhash, "TILE_FINGERPRINTS", 7)
    rng = random.Random(parts)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    fingerprints = {
        centre
        ^ sum(1 << bit for bit in rng.sample([0, 7, 8, 15, 31, 32, 56, 63], flips % 4))
        for centre in centres
        for flips in range(12)
    }
    links = simhash.find_fingerprint_links(
        table(spark, zip(map(signed, fingerprints)), "node long"), radius
    )
    expected = (
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    )
    assert sorted(map(sorted, links.collect())) == sorted(
        sorted(map(signed, p)) for p in expected
    )
    assert "Cartesian" not in get_physical_plan(
        links
    ) and "NestedLoop" not in get_physical_plan(links)


def test_fingerprint_part_count_grows_with_corpus_size():
    assert [simhash._counted_parts(10**power, 2) for power in (3, 5, 7, 10)] == [
        1,
        2,
        4,
        8,
    ]
    assert simhash._counted_parts(10**10, 6) == 2


def test_groups_match_brute_force(spark):
    texts = []
    for seed in range(12):
        words = generate_text(seed, 900).split()
        for edit_index in range(6):
            words[edit_index * 100] = "changed"
            texts.append(" ".join(words))
    texts += [texts[5].upper()] * 40
    random.Random(0).shuffle(texts)
    fingerprints = [reference_simhash(text) for text in texts]
    pairs = itertools.combinations(range(len(texts)), 2)
    expected = reference_components(
        range(len(texts)),
        [
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ],
    )
    assert len(set(expected.values())) < len(set(fingerprints))
    actual = sorted(simhash.group_by_simhash(texts_table(spark, texts)).collect())
    assert actual == [
        (n, signed(fingerprints[n]), expected[n]) for n in range(len(texts))
    ]


def test_groups_edge_case_rows_by_text(odd_docs):
    actual = rows(simhash.group_by_simhash(odd_docs))
    assert [(doc_id, component) for doc_id, _, component in actual if doc_id] == [
        (-8, -8),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
        (6, 6),
        (6, 6),
        (7, 6),
    ]
    assert {component for doc_id, _, component in actual if doc_id is None} == {1, None}
    assert (5, signed(reference_simhash(LONG_TEXT)), 5) in actual


def test_deduplication_keeps_one_unmodified_row_per_group(odd_docs):
    deduped_df = simhash.drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert rows(deduped_df, "doc_id", "lang") == [
        (-8, "fr"),
        (1, "en"),
        (4, "en"),
        (5, "en"),
        (6, "en"),
        (None, "de"),
    ]
    assert_extras_intact(deduped_df)


def test_deduplication_skips_aggregation_when_rows_are_unique(spark):
    deduped_df = simhash.drop_near_duplicates(
        texts_table(spark, [generate_text(n % 3, 50) for n in range(9)])
    )
    assert "Aggregate" not in get_physical_plan(deduped_df)
    assert rows(deduped_df, "doc_id") == [(0,), (1,), (2,)]


def test_removes_duplicate_rows_with_broadcast_disabled(spark, no_broadcast):
    records = [(1, "a b c")] * 300 + [
        (2, "A B C"),
        (3, "d e f"),
        (None, "g h i"),
        (None, "g h i"),
    ]
    docs = with_unhashable_columns(table(spark, records, "doc_id long, text string"))
    actual = rows(simhash.drop_near_duplicates(docs), "doc_id", "meta.crawl")
    assert actual == [(1, "first"), (3, "first"), (None, "first")]


@pytest.mark.parametrize("held", [300, 10_000])
def test_spanning_forest_reduces_links_and_preserves_components(monkeypatch, held):
    monkeypatch.setattr(components, "FINAL_LINKS", held)
    links = [
        *itertools.combinations(range(40), 2),
        *((n, n + 1) for n in range(50, 60)),
    ]
    full_batch = pa.record_batch(list(map(list, zip(*links, strict=True))), ["a", "b"])
    batches = [full_batch[start : start + 100] for start in range(0, 1_000, 100)]
    reduced_links = [
        (r["a"], r["b"])
        for b in components.reduce_to_spanning_forest(batches)
        for r in b.to_pylist()
    ]
    assert len(reduced_links) < len(links) / 5
    assert reference_components(range(70), reduced_links) == reference_components(
        range(70), links
    )


def test_empty_input_returns_no_groups(no_docs):
    assert simhash.group_by_simhash(no_docs).collect() == []


def test_contraction_finds_components_of_chain_and_star_graphs(spark, monkeypatch):
    monkeypatch.setattr(components, "FINAL_LINKS", 40)
    links = [(n, n + 1) for n in range(120)] + [(500, n) for n in range(200, 300)]
    links += [(-7, 900), (900, -7), (901, 901), (902, 903)]
    nodes = table(spark, [(n, n) for n in range(-10, 1_000)], "node long, value long")
    result_df = components.min_per_component(
        nodes, table(spark, links, "a long, b long"), "value"
    )
    linked_nodes = {node for link in links if link[0] != link[1] for node in link}
    assert dict(result_df.collect()) == reference_components(
        linked_nodes, [p for p in links if p[0] != p[1]]
    )
