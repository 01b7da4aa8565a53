"""The manifest matches a reference Merkle tree, and its versions share all unchanged nodes."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper, when

from brandtally.llm import queries
from brandtally.llm.merkle import (
    Node,
    TreeShape,
    build_manifest,
    compute_leaf_hashes,
    build_leaf_versions,
)
from tests.llm import plain_merkle
from tests.llm.corpus import EDGE_CASE_ROWS, table, with_unhashable_columns
from tests.llm.plain_merkle import leaf_hash
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
SIZES = {None: 1, "": 2, "Z": 3, "a": 9, "b": 10, "hot": 100, "￿": 27, "😀": 28}
SIZES |= {f"small {n}": 4 for n in range(12)}
ROWS = [
    (7 * n - 90, source, "en", n, f"Text {n} of {source}")
    for source, size in SIZES.items()
    for n in range(size)
]


def uppercase_even_docs():
    return {"text": when(col("doc_id") % 2 == 0, upper("text")).otherwise(col("text"))}


def shouted(row):
    doc_id, *rest, text = row
    return (
        (doc_id, *rest, text.upper())
        if text and doc_id is not None and doc_id % 2 == 0
        else row
    )


@pytest.mark.parametrize("shape", [TreeShape(3, 2), TreeShape(4, 1)], ids=str)
def test_proofs_match_reference_for_any_block_height(spark, no_broadcast, shape):
    manifest = build_manifest(
        compute_leaf_hashes(table(spark, ROWS[::-1], SCHEMA)), shape
    )
    actual = [
        (*row[:4], [(siblings[:pos], siblings[pos:]) for pos, siblings in row.proof])
        for row in build_leaf_versions(manifest).collect()
    ]
    expected = plain_merkle.manifest(ROWS, shape.fanout)
    assert_rows_equal(
        actual, [(row[0], leaf_hash(row), *rest) for row, *rest in expected]
    )
    assert (
        manifest.agg(F.max(F.size("digests"))).first()[0]
        == shape.fanout**shape.block_levels
    )


def test_stored_manifest_version_matches_rebuild_with_single_edit(spark, tmp_path):
    leaves = compute_leaf_hashes(
        table(spark, ROWS, SCHEMA), edits=uppercase_even_docs()
    )
    build_manifest(leaves, TreeShape(3, 2)).write.parquet(str(tmp_path / "manifest"))
    stored_manifest = spark.read.parquet(str(tmp_path / "manifest"))
    versions = {
        row.leaf: row for row in build_leaf_versions(stored_manifest, leaves).collect()
    }

    for row in ROWS:
        version = versions[leaf_hash(row)]
        if shouted(row) == row:
            assert version.version_root is None and version.copied is None
            continue
        edited = [shouted(other) if other == row else other for other in ROWS]
        assert (
            version.version_root
            == next(plain_merkle.manifest(edited, 3))[2]
            != version.root
        )
        child_digest = leaf_hash(shouted(row))
        for (digest, children), step in zip(version.copied, version.proof, strict=True):
            assert (
                children.pop(step.place) == child_digest and children == step.siblings
            )
            child_digest = digest
        assert child_digest == version.version_root


def test_path_copying_shares_unchanged_nodes():
    tree = Node.of_block(list("abcdefghi"), fanout=3, levels=2)
    version = tree.with_leaf([1, 2], "x")
    assert version == Node.of_block(list("abcdexghi"), 3, 2)
    assert tree == Node.of_block(list("abcdefghi"), 3, 2)
    assert [new is old for new, old in zip(version.children, tree.children)] == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize("count", [0, 1, len(EDGE_CASE_ROWS)])
def test_handles_edge_case_rows_single_leaf_and_empty_input(spark, count):
    edge_cases = [
        (n, source, lang, len(text or "") or None, text)
        for n, text, lang, source in EDGE_CASE_ROWS
    ]
    input_rows = (edge_cases[5:] + edge_cases[:5])[:count]
    docs = with_unhashable_columns(table(spark, input_rows, SCHEMA, clashing=True))
    actual = queries.manifest_proofs(
        docs.withColumn("leaf", lit(1)), uppercase_even_docs()
    ).collect()
    assert_rows_equal(
        actual, plain_merkle.proofs(input_rows, shouted) if input_rows else []
    )
