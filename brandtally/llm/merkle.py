"""Merkle manifest of a corpus, built as a persistent tree with structural sharing across versions.

Each document is a leaf. A source's leaves are hashed in sibling groups, level by level, into its
subroot, and the subroots are hashed the same way into the root. Consecutive levels are split into
aligned blocks so that a source of any size can be built in parallel. The manifest has one row per
leaf block, including the inclusion proof from that block to the root.

Updating a leaf creates a new version by path copying: its ancestors within the block are copied,
then those above the block, and all other nodes are shared. The upper levels of each version are
computed in the task that holds its block, so versions with a common upper node never have to be
shuffled to a single task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_insert,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brandtally.llm.frames import quoted
from brandtally.operators.skew import join_lookup, add_global_row_number
from brandtally.runtime import checkpoint, stage_as_parquet

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
MEMBER_SCHEMA = (
    "key long, digest string, subroot string, root string,"
    " proof array<struct<place: int, siblings: array<string>>>,"
    " version_root string, copied array<struct<digest: string, children: array<string>>>"
)
MEMBER_BATCH_SIZE = 256


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to `fanout` children per node and `block_levels` levels per aligned block."""

    fanout: int = 16
    block_levels: int = 3

    def __post_init__(self):
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                "a tree needs a fanout of at least 2, and a level in each block"
            )


@dataclass(frozen=True)
class Node:
    """Immutable tree node. A node without `children` is a leaf or belongs to another block."""

    digest: str
    children: tuple[Node, ...] = ()

    @classmethod
    def over(cls, children: Sequence[Node]) -> Node:
        joined_digests = "".join([child.digest for child in children])
        return cls(hashlib.sha256(joined_digests.encode()).hexdigest(), tuple(children))

    @classmethod
    def of_block(cls, digests: Sequence[str], fanout: int, levels: int) -> Node:
        nodes = [cls(digest) for digest in digests]
        for _ in range(levels):
            nodes = [
                cls.over(nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)
            ]
        return nodes[0]

    def with_leaf(self, path: Sequence[int], digest: str) -> Node:
        """Return a new tree with the leaf at `path` replaced, copying only nodes on that path."""
        if not path:
            return Node(digest)
        children = list(self.children)
        children[path[0]] = children[path[0]].with_leaf(path[1:], digest)
        return Node.over(children)

    def ancestors(self, path: Sequence[int]) -> list[Node]:
        """Return the ancestors of the leaf at `path`, from its parent up to this node."""
        return [*self.children[path[0]].ancestors(path[1:]), self] if path else []


def compute_leaf_hashes(
    docs: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    edits: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, `source` and `leaf`, checkpointed to shared storage in one scan.

    The leaf is the SHA-256 of `columns`, each encoded as `<UTF-8 length>:<value>`, or as `-` if
    null. Nulls therefore hash differently from empty strings, and values are never truncated.
    Other columns are ignored regardless of name. `edits` maps column names to new values; for rows
    it changes, `new_leaf` is the leaf hash after the edits.
    """

    def hash_leaf(values: Iterable[Column]) -> Column:
        texts = (value.cast("string") for value in values)
        prefixed = (
            concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
        )
        return sha2(concat(*(coalesce(text, lit("-")) for text in prefixed)), 256)

    before = [quoted(name) for name in columns]
    after = [(edits or {}).get(name, quoted(name)) for name in columns]
    return checkpoint(
        docs.select(
            col("doc_id").cast("long"),
            col("source").cast("string"),
            hash_leaf(before).alias("leaf"),
            when(~struct(*before).eqNullSafe(struct(*after)), hash_leaf(after)).alias(
                "new_leaf"
            ),
        )
    )


def build_manifest(leaves: DataFrame, shape: TreeShape = TreeShape()) -> DataFrame:
    """Build the tree from `compute_leaf_hashes` output, as one Parquet-compatible row per block.

    Leaves are sorted by ascending `doc_id` within each source, and sources by their UTF-8 bytes,
    both with nulls first. Ties on `doc_id` are broken by leaf hash, and each duplicate row gets its
    own leaf. A trailing sibling group is hashed regardless of size, but a source's only leaf is its
    subroot, and a single subroot is the root. Empty input produces no blocks.
    """
    keyed = leaves.select(
        struct("source").alias("source"),
        col("doc_id").alias("key"),
        col("leaf").alias("digest"),
        # Tiebreaker that lets the sort split many identical rows across partitions.
        monotonically_increasing_id().alias("copy"),
    )
    numbered = add_global_row_number(keyed, ["source.source", "key", "digest", "copy"])
    source_aggs = F.min("row_no").alias("tree"), count("*").alias("width")
    sources = stage_as_parquet(numbered.groupBy("source").agg(*source_aggs), "sources")
    source_count, max_width = sources.agg(count("*"), F.max("width")).first()

    leaf_nodes = join_lookup(numbered, sources, ["source"], ["row_no"], "inner")
    lower_tiers = _build_tiers(
        leaf_nodes.withColumn("position", expr("row_no - tree")), max_width or 0, shape
    )
    subroots = add_global_row_number(
        lower_tiers[-1].select("tree", "key", "digest"), ["tree"]
    ).withColumns(
        {"tree": lit(0), "width": lit(source_count), "position": col("row_no") - 1}
    )
    upper_tiers = _build_tiers(subroots, source_count, shape)

    empty_proof = array().cast(StructType.fromDDL(MEMBER_SCHEMA)["proof"].dataType)
    proof_columns = {
        "subroot": col("digest"),
        "root": col("digest"),
        "proof": empty_proof,
    }
    blocks = upper_tiers[-1].withColumns(proof_columns)
    for tier in reversed([*lower_tiers, *upper_tiers[:-1]]):
        blocks = tier.join(
            _explode_members(blocks).select("key", *proof_columns), "key"
        )
        if tier is lower_tiers[-1]:
            blocks = blocks.withColumn("subroot", col("digest"))
    return checkpoint(
        blocks.select("key", "keys", "digests", "fanout", "levels", *proof_columns)
    )


def build_leaf_versions(
    manifest: DataFrame, changes: DataFrame | None = None
) -> DataFrame:
    """Return every leaf with its inclusion proof, plus a new tree version for each changed leaf.

    The output has `doc_id`, `leaf`, `subroot`, `root` and `proof`. From the leaf upwards, the proof
    lists each node's child index (`place`) and its `siblings`. `changes` maps a `leaf` to its
    `new_leaf`; if there are several, the smallest is used. Each version differs from the manifest
    in that leaf only. It consists of `version_root` and the `copied` nodes with their child
    digests; all but one child of each copied node are shared with the manifest. Both columns are
    null for unchanged leaves.
    """
    if changes is not None:
        min_new_leaf = F.min("new_leaf").alias("new_leaf")
        deduped_changes = (
            changes.where("new_leaf != leaf").groupBy("leaf").agg(min_new_leaf)
        )
        changes_by_block = (
            manifest.select("key", explode(array_distinct("digests")).alias("leaf"))
            .join(deduped_changes, "leaf")
            .groupBy("key")
            .agg(collect_list(array("leaf", "new_leaf")).alias("changes"))
        )
        manifest = manifest.join(changes_by_block, "key", "left")
    return _explode_members(manifest).withColumnsRenamed(
        {"key": "doc_id", "digest": "leaf"}
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root from a leaf and proof. It matches the manifest only if both are intact."""

    def hash_parent(digest: Column, step: Column) -> Column:
        children = array_insert(step["siblings"], step["place"] + 1, digest)
        return sha2(concat_ws("", children), 256)

    return aggregate(proof, leaf, hash_parent)


def _build_tiers(nodes: DataFrame, max_width: int, shape: TreeShape) -> list[DataFrame]:
    """Recursively group `nodes` into tiers of blocks until each `tree` has a single block.

    Each block has its own `key` and `digest`, plus the `keys` and `digests` of its members.
    """
    fanout = shape.fanout
    block_size = shape.fanout**shape.block_levels

    @arrow_udf("string")
    def compute_block_digest(digests: pa.Array, levels: pa.Array) -> pa.Array:
        blocks = zip(digests, levels.to_pylist(), strict=True)
        roots = (
            Node.of_block(block_digests.as_py(), fanout, height).digest
            for block_digests, height in blocks
        )
        return pa.array(roots, pa.string())

    members = sort_array(collect_list(struct("position", "key", "digest"))).alias(
        "members"
    )
    levels = sum(
        (col("width") > fanout**n).cast("int") for n in range(shape.block_levels)
    )
    blocks = checkpoint(
        nodes.groupBy(
            "tree", "width", expr(f"position DIV {block_size}").alias("block")
        )
        .agg(members)
        .select(
            "tree",
            expr(f"(width + {block_size - 1}) DIV {block_size}").alias("width"),
            col("block").alias("position"),
            col("members.key").alias("keys"),
            col("members.digest").alias("digests"),
            lit(fanout).alias("fanout"),
            levels.alias("levels"),
        )
        .withColumn("digest", compute_block_digest("digests", "levels"))
        .withColumn("key", monotonically_increasing_id())
    )
    return (
        [blocks]
        if max_width <= block_size
        else [blocks, *_build_tiers(blocks, -(-max_width // block_size), shape)]
    )


def _explode_members(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per member. Each member's `proof` ends with its block's proof."""
    schema = to_arrow_schema(StructType.fromDDL(MEMBER_SCHEMA))

    def explode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_rows = (
            block.as_py() for batch in batches for block in batch.to_struct_array()
        )
        members = (
            member for block in block_rows for member in _iter_block_members(block)
        )
        while member_batch := list(islice(members, MEMBER_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(member_batch, schema)

    return blocks.mapInArrow(explode_batches, MEMBER_SCHEMA)


def _iter_block_members(block: dict) -> Iterator[dict]:
    fanout, levels = block["fanout"], block["levels"]
    root, block_path = Node.of_block(block["digests"], fanout, levels), []
    for step in block["proof"]:
        children = [Node(digest) for digest in step["siblings"]]
        children.insert(step["place"], root)
        root, block_path = Node.over(children), [step["place"], *block_path]

    changes = dict(block.get("changes") or ())
    for member_index, (key, digest) in enumerate(
        zip(block["keys"], block["digests"], strict=True)
    ):
        path = [
            *block_path,
            *(member_index // fanout**n % fanout for n in reversed(range(levels))),
        ]
        member = {
            "key": key,
            "digest": digest,
            "subroot": block["subroot"],
            "root": block["root"],
        }
        member["proof"] = [
            (
                child_index,
                [
                    child.digest
                    for i, child in enumerate(node.children)
                    if i != child_index
                ],
            )
            for node, child_index in zip(
                root.ancestors(path), reversed(path), strict=True
            )
        ]
        if digest in changes:
            version = root.with_leaf(path, changes[digest])
            member["version_root"] = version.digest
            member["copied"] = [
                (node.digest, [child.digest for child in node.children])
                for node in version.ancestors(path)
            ]
        yield member
