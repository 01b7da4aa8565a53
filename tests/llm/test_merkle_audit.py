"""Tests that an audit detects all changes to the published corpus, trusting only the root hash."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, lit

from brandtally.llm.merkle import TreeShape, build_manifest, compute_leaf_hashes
from brandtally.llm.merkle_audit import (
    CorruptManifestError,
    audit_corpus,
    validate_manifest,
)
from tests.llm import plain_merkle
from tests.llm.corpus import EDGE_CASE_ROWS, table
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
EDGE_CASE_DOCS = [
    (n, source, lang, len(text or ""), text) for n, text, lang, source in EDGE_CASE_ROWS
]
REGULAR_DOCS = [
    (n, "hot" if n % 4 else f"small {n % 7}", "en", n, f"Text {n}")
    for n in range(100, 180)
]
ROOT = next(plain_merkle.manifest(EDGE_CASE_DOCS + REGULAR_DOCS, 3))[2]


def build_leaves(spark, docs):
    return compute_leaf_hashes(table(spark, docs, SCHEMA, clashing=True))


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory):
    manifest_dir = str(tmp_path_factory.mktemp("audit") / "manifest")
    build_manifest(
        build_leaves(spark, EDGE_CASE_DOCS + REGULAR_DOCS), TreeShape(3, 2)
    ).write.parquet(manifest_dir)
    return spark.read.parquet(manifest_dir)


def test_reordered_corpus_with_edge_cases_has_no_findings(spark, manifest):
    assert (
        audit_corpus(
            build_leaves(spark, REGULAR_DOCS[::-1] + EDGE_CASE_DOCS), manifest, ROOT
        ).collect()
        == []
    )


def test_detects_missing_altered_and_unlisted_documents(spark, manifest):
    _, edited, moved, duplicated, *unchanged = REGULAR_DOCS
    changed = [
        (*edited[:4], None),
        (moved[0], "elsewhere", *moved[2:]),
        duplicated,
        duplicated,
    ]
    added = [(doc_id, "hot", "en", 3, "new") for doc_id in (999, 999, None)]
    findings_df = audit_corpus(
        build_leaves(spark, EDGE_CASE_DOCS + unchanged + changed + added),
        manifest,
        ROOT,
    )
    expected = [(100, "missing", 1, 0), (101, "altered", 1, 1), (102, "altered", 1, 1)]
    expected += [
        (103, "unlisted", 0, 1),
        (999, "unlisted", 0, 2),
        (None, "unlisted", 0, 1),
    ]
    assert_rows_equal(findings_df.collect(), expected)

    empty_corpus_findings = audit_corpus(
        build_leaves(spark, []), manifest, ROOT
    ).collect()
    assert sum(row.lacking for row in empty_corpus_findings) == len(
        EDGE_CASE_DOCS + REGULAR_DOCS
    )


def test_rejects_tampered_manifest(manifest):
    is_target = coalesce(array_contains("keys", 101), lit(False))
    target_df = manifest.filter(is_target)
    remaining_df = manifest.filter(~is_target)
    # Synthetic corruption, each case paired with its expected error message.
    tampered_cases = [
        (
            remaining_df.union(
                target_df.withColumn("digests", F.slice("digests", 2, 9))
            ),
            "^1 of",
        ),
        (remaining_df.union(target_df.withColumn("levels", lit(1))), "^1 of"),
        (manifest.union(target_df), "repeated"),
        (remaining_df, "absent"),
        (manifest.limit(0), "absent"),
    ]
    for tampered_df, error_pattern in tampered_cases:
        with pytest.raises(CorruptManifestError, match=error_pattern):
            validate_manifest(tampered_df, ROOT)
    with pytest.raises(CorruptManifestError, match="do not lead"):
        validate_manifest(manifest, plain_merkle.digest("another corpus"))


@pytest.mark.parametrize("docs", [[], REGULAR_DOCS[:1]], ids=len)
def test_empty_or_single_leaf_corpus_has_no_findings(spark, docs):
    leaves = build_leaves(spark, docs)
    root = plain_merkle.leaf_hash(docs[0]) if docs else None
    assert audit_corpus(leaves, build_manifest(leaves), root).collect() == []
