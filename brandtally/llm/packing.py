"""Pack documents into training sequences using best-fit decreasing vector bin packing.

Each sequence has three capacities: tokens, documents, and attention cost (the sum of squared
document lengths). Pieces are processed longest first. Each is assigned to the sequence with the
best-fitting residual capacity among those that satisfy all three constraints.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from brandtally.llm.batches import ragged_arange, sizes_to_offsets, runs, split_bytes
from brandtally.llm.frames import (
    content_hash,
    document_identity,
    get_shuffle_partitions,
)
from brandtally.llm.tokens import Vocabulary, map_token_ids
from brandtally.runtime import checkpoint

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
OUTPUT_BATCH_SIZE = 512


@dataclass(frozen=True)
class PackingRules:
    """Sequence capacity limits and the heuristic for choosing among feasible sequences.

    `attention` defaults to the cost of one full-length document. Capacities are normalized to 1
    and weighted by `weights`. `dot_product` minimizes the dot product of the sequence's residual
    capacity and the piece's demand; `residual_norm` minimizes the residual's norm after placement.
    """

    tokens: int = 4096
    documents: int = 512
    attention: int | None = None
    choice: Literal["dot_product", "residual_norm"] = "dot_product"
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)

    def __post_init__(self):
        if min(self.capacities) < 1:
            raise ValueError("every capacity must be at least 1")
        if self.choice not in ("dot_product", "residual_norm"):
            raise ValueError("choice must be dot_product or residual_norm")

    @property
    def capacities(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention

    @property
    def longest_piece(self) -> int:
        """Maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.capacities[2]))


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns each sequence's `sequence_id` and `ids`, and the `doc_ids` and `lengths` of its pieces.
    `ids` holds 32-bit little-endian token IDs. See `split_into_pieces` and `pack_pieces` for edge
    cases.
    """
    packed = pack_pieces(split_into_pieces(docs, vocabulary, rules), rules)
    pieces = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Tokenize each `text` in full, splitting only documents that are too long for one sequence.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids`. Null or empty text produces one piece containing only the end token. All rows are kept,
    including duplicates and those with a null `doc_id`. Other columns are ignored.
    """
    max_length = rules.longest_piece

    def split_batch(
        doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // max_length)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
        piece_indices = ragged_arange(piece_counts)
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * max_length, max_length
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_length,
                "length": lengths,
                "ids": split_bytes(
                    token_ids.astype("<u4", copy=False), sizes_to_offsets(lengths)
                ),
            }
        )

    return map_token_ids(docs, vocabulary, split_batch, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, rules: PackingRules = PackingRules(), pool_size: int = 8192
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and its `offset` within that sequence.

    Requires `doc_id`, `piece` and `length`; other columns pass through. Pieces are hash-partitioned
    into pools of about `pool_size`, which are packed independently. Each pool therefore reflects
    the corpus's length distribution, and the result does not depend on the input partitioning.

    Duplicate rows are all packed, and rows with a null `doc_id` are hashed by content. A null
    length counts as 0, and ties go to the earliest-created sequence. Empty input returns no rows.
    """
    checkpointed = checkpoint(
        pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    )
    pool_count = max(1, math.ceil(checkpointed.count() / pool_size))

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_counts = Counter()
        # Pools that are oversized because of duplicate IDs are packed in multiple chunks.
        for chunk in runs(batches, ["pool"], most_rows=2 * pool_size):
            pool_id = chunk["pool"][0].as_py()
            rows = chunk["row"]
            sequence_indices, offsets = pack_best_fit(
                rows.field("length").fill_null(0).to_numpy(), rules
            )
            sequence_ids = (
                sequence_counts[pool_id] + sequence_indices
            ) * pool_count + pool_id
            sequence_counts[pool_id] += int(sequence_indices.max()) + 1
            packed = pa.table(
                {"row": rows, "sequence_id": sequence_ids, "offset": offsets}
            )
            yield from packed.to_batches(OUTPUT_BATCH_SIZE)

    schema = StructType(
        [*checkpointed.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    row = col("row")
    pool_id = pmod(
        xxhash64(*document_identity(row), "row.piece"), lit(pool_count)
    ).cast("int")
    return (
        checkpointed.withColumn("pool", pool_id)
        .repartitionById(min(pool_count, get_shuffle_partitions(checkpointed)), "pool")
        .sortWithinPartitions("pool", "row.doc_id", "row.piece", content_hash(row))
        .mapInArrow(pack_partition, schema)
        .select("row.*", "sequence_id", "offset")
    )


def pack_best_fit(
    lengths: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool and return each piece's zero-based sequence index and token offset."""
    if lengths.min(initial=0) < 0 or lengths.max(initial=0) > rules.longest_piece:
        raise ValueError(f"pieces must have 0 to {rules.longest_piece} tokens")
    capacities = np.array(rules.capacities, float)
    weights = np.array(rules.weights) / capacities**2
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2]
    )
    residuals = np.repeat(capacities[:, None], len(lengths), axis=1)
    sequence_indices, offsets = np.empty((2, len(lengths)), np.int64)

    sequence_count = 0
    for piece_index in np.argsort(-lengths, kind="stable"):
        demand = demands[piece_index]
        best_index = sequence_count
        candidates = np.flatnonzero(residuals[0, :sequence_count] >= demand[0])
        remaining = residuals.take(candidates, axis=1) - demand[:, None]
        fits = (remaining[1] >= 0) & (remaining[2] >= 0)
        if fits.any():
            cost = (
                (weights * demand) @ remaining
                if rules.choice == "dot_product"
                else weights @ remaining**2
            )
            best_index = candidates[np.where(fits, cost, np.inf).argmin()]
        else:
            sequence_count += 1
        sequence_indices[piece_index], offsets[piece_index] = (
            best_index,
            rules.tokens - residuals[0, best_index],
        )
        residuals[:, best_index] -= demand
    return sequence_indices, offsets
