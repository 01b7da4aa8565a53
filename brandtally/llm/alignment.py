"""Align two tokenizations of each text by divide and conquer on their shared token boundaries.

A shared boundary is a byte offset at which both tokenizers end a token. An interval between two
shared boundaries is split recursively at the one nearest its midpoint, found by binary search for
A's token end offsets among B's. An interval with no interior shared boundary is a leaf: a group of
A tokens and B tokens covering the same bytes. All intervals at the same depth are split together.

The last A and B tokens of a group end at the same offset, and their ids form a link. Corpus-wide
link counts give the best A token for each B token, as needed for cross-vocabulary distillation.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, shiftleft, shiftright

from brandtally.llm.batches import (
    batch_slices_by_bytes,
    flatten_bytes,
    sizes_to_offsets,
    batch_slices,
    split_bytes,
)
from brandtally.llm.frames import sanitize_utf8_text, with_struct_fields
from brandtally.llm.token_pairs import (
    PairEncoder,
    TokenizerPair,
    TokenBatch,
    with_leading_space,
)
from brandtally.llm.tokens import SLICE_BYTES

ALIGNMENT_SCHEMA = (
    "doc_id long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>,"
    " byte_cuts array<int>, links array<long>, groups string"
)
ALIGN_BATCH_BYTES = 1 << 19
SCORE_BATCH_LINKS = 1 << 20
ID_BITS = 32
# Separator following an id in `groups`: within a side, after side A, after side B, and at the end.
SEPARATORS = (",", "|", ";", "")


def align_tokens(docs_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Encode each full `text`, prefixed with a space, with both tokenizers and align the tokens.

    Each output row has `doc_id`, `a_ids`, `b_ids` and four arrays with one element per group.
    `a_cuts`, `b_cuts` and `byte_cuts` are the group's end offsets in tokens and in UTF-8 bytes of
    the text, and `links` is its last A id times 2^32 plus its last B id. `groups` serializes the
    groups as `a1,a2|b1;a3|b2,b3`.

    A text has no tokens or groups if it is null or empty, or if either tokenization does not
    reproduce it exactly. Long texts are aligned in full. The alignment is unique, so there are no
    ties. Rows are aligned independently, including duplicates and rows with null ids. Other columns
    are ignored regardless of name, and empty input returns no rows.
    """
    files = (
        Path(tokenizers.byte_level).read_text("utf-8"),
        Path(tokenizers.sentence_piece).read_bytes(),
    )
    broadcast_state = docs_df.sparkSession.sparkContext.broadcast({"files": files})

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        cache = broadcast_state.value
        if "aligner" not in cache:
            # A task has one core, but the library defaults to one thread per machine core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            cache["aligner"] = _Aligner(PairEncoder(*cache["files"]))
        for batch in batches:
            for row_slice in batch_slices_by_bytes(batch["text"], SLICE_BYTES):
                yield from cache["aligner"].rows(
                    batch["doc_id"][row_slice], batch["text"][row_slice]
                )

    typed_df = docs_df.select(col("doc_id").cast("long"), sanitize_utf8_text())
    return typed_df.mapInArrow(align, ALIGNMENT_SCHEMA)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Return the `count` of each (`a_id`, `b_id`) link, flagging the top one per B id as `best`.

    All pairs tied for the highest count are flagged. Linked tokens end in the same bytes, so one
    is a suffix of the other. The number of pairs is therefore roughly bounded by the total size of
    the two vocabularies in bytes, regardless of corpus size.
    """
    link = col("link")
    ids = {"a_id": shiftright(link, ID_BITS), "b_id": link % 2**ID_BITS}
    return (
        aligned_df.select(explode("links").alias("link"))
        .groupBy(link)
        .count()
        .select(
            *(value.cast("int").alias(name) for name, value in ids.items()), "count"
        )
        .withColumn(
            "best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )


def score_links(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Add `n_best`, the number of a row's `links` flagged best, and `count_sum`, their total count.

    `count_sum` covers all of the row's links. `counts_df` comes from `count_links`, whose bounded
    output is safe to broadcast. It may come from another corpus; missing links count as 0.
    """
    link = shiftleft(col("a_id").cast("long"), ID_BITS) + col("b_id")
    lookup = counts_df.select(
        link.alias("link"), col("best").cast("long"), "count"
    ).toArrow()
    broadcast_lookup = aligned_df.sparkSession.sparkContext.broadcast(
        lookup.combine_chunks()
    )

    @arrow_udf("struct<n_best: long, count_sum: long>")
    def score(links: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(links).fill_null(0).to_numpy()
        sums = np.zeros((2, len(links)), np.int64)
        for row_slice in batch_slices(sizes, SCORE_BATCH_LINKS):
            indices = pc.index_in(
                links[row_slice].flatten(), broadcast_lookup.value["link"]
            )
            for total, name in zip(sums, ("best", "count"), strict=True):
                values = (
                    broadcast_lookup.value[name].take(indices).fill_null(0).to_numpy()
                )
                total[row_slice] = np.diff(
                    sizes_to_offsets(values)[sizes_to_offsets(sizes[row_slice])]
                )
        return pa.StructArray.from_arrays(list(sums), ["n_best", "count_sum"])

    return with_struct_fields(aligned_df, score("links"))


def find_shared_boundaries(
    a: TokenBatch, b: TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative A and B token counts at the end of each group, in order."""
    intervals = np.stack([a.bounds[:-1], b.bounds[:-1], a.bounds[1:], b.bounds[1:]])
    leaves = np.hstack(
        list(_iter_leaf_intervals(a.ends, b.ends, intervals[:, np.diff(a.bounds) > 0]))
    )
    return np.sort(leaves[2]), np.sort(leaves[3])


def _iter_leaf_intervals(
    a_ends: np.ndarray, b_ends: np.ndarray, intervals: np.ndarray
) -> Iterator[np.ndarray]:
    """Split intervals recursively, yielding leaves as (A start, B start, A end, B end) columns."""
    boundaries = _find_middle_boundaries(a_ends, b_ends, intervals)
    is_split = boundaries[0] > 0
    yield intervals.compress(~is_split, axis=1)
    if is_split.any():
        halves = intervals.compress(is_split, axis=1).repeat(2, axis=1)
        halves[2:, 0::2] = halves[:2, 1::2] = boundaries.compress(is_split, axis=1)
        yield from _iter_leaf_intervals(a_ends, b_ends, halves)


def _find_middle_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray, intervals: np.ndarray
) -> np.ndarray:
    """Find each interval's interior shared boundary nearest its middle A token; zeros if none."""
    a_start, b_start, a_end, b_end = intervals
    boundaries = np.zeros((2, len(a_start)), np.int64)
    pending = np.flatnonzero((a_end - a_start > 1) & (b_end - b_start > 1))
    num_probed = 0
    while len(pending):
        # Probe A's ends outward from the midpoint (0, +1, -1, +2, ...), twice as many each pass.
        probes = np.arange(num_probed, 2 * num_probed + 1)[:, None]
        first = a_start[pending] + 1
        last = a_end[pending] - 1
        candidates = (first + last) // 2 + np.where(
            probes % 2, probes + 1, -probes
        ) // 2
        a_indices = np.clip(candidates, first, last)
        b_indices = np.searchsorted(b_ends, offsets := a_ends[a_indices])
        is_shared = b_ends[b_indices] == offsets

        is_found = is_shared.any(axis=0)
        found = np.flatnonzero(is_found)
        nearest = is_shared[:, found].argmax(axis=0)
        boundaries[:, pending[found]] = (
            a_indices[nearest, found],
            b_indices[nearest, found],
        )
        num_probed += len(probes)
        pending = pending[~is_found & (last - first >= num_probed)]
    return boundaries


class _Aligner:
    """Aligns texts and emits record batches matching `ALIGNMENT_SCHEMA`."""

    def __init__(self, encoder: PairEncoder):
        self.encoder = encoder
        ids = range(max(map(len, encoder.spellings)))
        self.written = pa.array(
            [f"{token_id}{sep}" for token_id in ids for sep in SEPARATORS]
        )

    def rows(self, doc_ids: pa.Array, texts: pa.Array) -> Iterator[pa.RecordBatch]:
        prefixed = with_leading_space(texts)
        ids, offsets = self.encoder.encode(prefixed)
        for row_slice in batch_slices_by_bytes(prefixed, ALIGN_BATCH_BYTES):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            a, b = self.encoder.split(
                prefixed[row_slice], ids[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            yield pa.record_batch({"doc_id": doc_ids[row_slice], **self._columns(a, b)})

    def _columns(self, a: TokenBatch, b: TokenBatch) -> dict[str, pa.Array]:
        a_cuts, b_cuts = find_shared_boundaries(a, b)
        bounds = np.searchsorted(a_cuts, a.bounds, "right")

        def to_list_array(
            values: np.ndarray, offsets: np.ndarray, dtype: type = np.int32
        ) -> pa.Array:
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), values.astype(dtype)
            )

        def to_relative_offsets(boundaries: np.ndarray, starts: np.ndarray) -> pa.Array:
            return to_list_array(
                boundaries - np.repeat(starts[:-1], np.diff(bounds)), bounds
            )

        links = a.ids[a_cuts - 1].astype(np.int64) << ID_BITS | b.ids[b_cuts - 1]
        return {
            "a_ids": to_list_array(a.ids, a.bounds),
            "b_ids": to_list_array(b.ids, b.bounds),
            "a_cuts": to_relative_offsets(a_cuts, a.bounds),
            "b_cuts": to_relative_offsets(b_cuts, b.bounds),
            "byte_cuts": to_relative_offsets(
                a.ends[a_cuts], a.ends[a.bounds] + len(" ")
            ),
            "links": to_list_array(links, bounds, np.int64),
            "groups": self._notation(a, b, a_cuts, b_cuts),
        }

    def _notation(
        self, a: TokenBatch, b: TokenBatch, a_cuts: np.ndarray, b_cuts: np.ndarray
    ) -> pa.Array:
        sizes = np.diff(np.stack([a_cuts, b_cuts]), prepend=0).T.ravel()
        is_b = np.repeat(np.tile([False, True], len(a_cuts)), sizes)
        indices = np.empty(len(is_b), np.uint32)
        indices[~is_b], indices[is_b] = a.ids * len(SEPARATORS), b.ids * len(SEPARATORS)

        side_ends = np.cumsum(sizes) - 1
        bounds = a.bounds + b.bounds
        indices[side_ends[0::2]] += 1
        indices[side_ends[1::2]] += 2
        indices[bounds[1:][np.diff(bounds) > 0] - 1] += 1
        text, offsets = flatten_bytes(self.written.take(indices))
        return split_bytes(text, offsets[bounds]).cast(pa.string())
