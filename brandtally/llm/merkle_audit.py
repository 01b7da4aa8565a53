"""Audit a received corpus against a Merkle manifest, trusting only the root hash.

An inclusion proof shows that a document belongs to a root, but cannot detect deletions. The
manifest is therefore validated first: every block must hash to the root, and every sibling in its
proof must be covered by other blocks. This guarantees that its leaves are exactly the published
ones before the corpus is compared with them. Block hashes are verified within their partitions,
and no per-document proofs are generated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    transform,
    when,
)

from brandtally.llm.merkle import compute_root_from_proof

ALTERED = "altered"
MISSING = "missing"
UNLISTED = "unlisted"


class CorruptManifestError(ValueError):
    """The manifest does not match the trusted root, so it cannot be used to audit a corpus."""


def audit_corpus(leaves: DataFrame, manifest: DataFrame, root: str | None) -> DataFrame:
    """Return a `finding` for each `doc_id` whose leaf hashes differ from the manifest's.

    `leaves` is the output of `compute_leaf_hashes`. `lacking` counts manifest rows absent from the
    corpus, and `surplus` counts corpus rows absent from the manifest. The finding is `MISSING` if
    only `lacking` is nonzero, `UNLISTED` if only `surplus` is, and `ALTERED` if both are. Duplicate
    rows are counted individually, and rows with a null ID are grouped together. An intact corpus
    returns no rows; an empty one reports every document as missing. Raises `CorruptManifestError`
    if `validate_manifest` fails.
    """
    validate_manifest(manifest, root)
    expected = manifest.select(inline(arrays_zip("keys", "digests")), lit(-1))
    actual = leaves.select("doc_id", "leaf", lit(1).alias("balance"))
    count_diff = col("balance")
    missing_count = col("lacking")
    extra_count = col("surplus")
    finding = (
        when(extra_count == 0, MISSING)
        .when(missing_count == 0, UNLISTED)
        .otherwise(ALTERED)
    )
    return (
        actual.union(expected)
        .groupBy("doc_id", "leaf")
        .agg(F.sum(count_diff).alias("balance"))
        .filter(count_diff != 0)
        .groupBy("doc_id")
        .agg(
            F.sum(greatest(-count_diff, lit(0))).alias("lacking"),
            F.sum(greatest(count_diff, lit(0))).alias("surplus"),
        )
        .select("doc_id", finding.alias("finding"), missing_count, extra_count)
    )


def validate_manifest(manifest: DataFrame, root: str | None) -> None:
    """Raise `CorruptManifestError` unless every block under `root` appears once, unmodified.

    `root` is None for an empty corpus. Root hashes stored in the manifest itself are ignored.
    """
    path = col("proof.place")
    is_valid = compute_root_from_proof(_recompute_block_digest(), col("proof")) == lit(
        root
    )
    count_aggs = count("*"), count_if(is_valid), count_distinct(path)
    block_count, valid_count, path_count = manifest.agg(*count_aggs).first()
    if valid_count < block_count:
        raise CorruptManifestError(
            f"{block_count - valid_count} of {block_count} block(s) do not lead to the root"
        )
    if path_count < block_count:
        raise CorruptManifestError(f"{block_count - path_count} block(s) are repeated")

    steps = manifest.select(
        path.alias("route"), posexplode("proof").alias("level", "step")
    )
    parent_path = F.slice("route", col("level") + 2, size("route"))
    is_complete = count_distinct("step.place") > F.max(size("step.siblings"))
    nodes = steps.groupBy(parent_path).agg(is_complete.alias("is_complete"))
    if (root is not None and not block_count) or not nodes.filter(
        "NOT is_complete"
    ).isEmpty():
        raise CorruptManifestError("some blocks under the root are absent")


def _recompute_block_digest() -> Column:
    """Recompute a block's digest from its leaves; null if they do not reduce to a single node."""
    fanout = col("fanout")

    def hash_level(nodes: Column, _: Column) -> Column:
        starts = sequence(lit(1), greatest(size(nodes), lit(1)), fanout)
        sibling_groups = transform(starts, lambda start: F.slice(nodes, start, fanout))
        return transform(
            sibling_groups, lambda group: sha2(array_join(group, "", "-"), 256)
        )

    def extract_root(nodes: Column) -> Column:
        return when(size(nodes) == 1, nodes[0])

    levels = array_repeat(lit(0), col("levels"))
    return aggregate(
        levels, col("digests").cast("array<string>"), hash_level, extract_root
    )
