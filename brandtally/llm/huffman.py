"""Length-limited canonical Huffman coding for token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from brandtally.llm.batches import ragged_arange, sizes_to_offsets

# A code shifted by up to seven bits must fit in a single 32-bit read or write.
MAX_CODE_BITS = 24
IDS_PER_BLOCK = 128


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using the package-merge algorithm.

    An id that never occurs gets length 0, meaning it has no code.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be at most {MAX_CODE_BITS} and cover {len(used_ids)} ids"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids].astype(np.int64)

    packages, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        leaf_masks.append(order < len(leaves))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, 1)
    for leaf_mask in reversed(leaf_masks):
        num_selected_leaves = int(leaf_mask[:num_selected].sum())
        lengths[used_ids[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for the given lengths, with codes assigned by length and then by id.

    Bits are written most significant first, and each document is byte-aligned. Its ids are split
    into blocks of `IDS_PER_BLOCK`; a block's checkpoint is its bit offset within the document.
    """

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.width = max(1, int(lengths.max(initial=0)))
        used_ids = np.flatnonzero(lengths)
        self.ordered_ids = used_ids[np.argsort(lengths[used_ids], kind="stable")]
        self.table_slots = 1 << (
            self.width - lengths[self.ordered_ids].astype(np.int64)
        )
        slot_offsets = sizes_to_offsets(self.table_slots)[:-1].astype(np.uint64)
        self.left_aligned = np.zeros(len(lengths), np.uint64)
        self.left_aligned[self.ordered_ids] = slot_offsets << (64 - self.width)

    @cached_property
    def table(self) -> np.ndarray:
        """Decoding lookup table that maps the next `width` bits to `id << 5 | code_length`."""
        entries = self.ordered_ids << 5 | self.lengths[self.ordered_ids]
        return np.resize(np.repeat(entries, self.table_slots), 1 << self.width).astype(
            np.uint32
        )

    def encode(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty documents and return their bytes, byte offsets and checkpoints."""
        bit_lengths = self.lengths.take(ids).astype(np.int64)
        bit_lengths[offsets[1:] - 1] += -np.add.reduceat(bit_lengths, offsets[:-1]) % 8
        bit_offsets = sizes_to_offsets(bit_lengths)

        # Merge the codes that start in the same 32-bit word; the last may spill into the next word.
        shifts = bit_offsets[:-1] & 31
        word_starts = np.concatenate(
            [[0], np.flatnonzero(shifts[1:] < shifts[:-1]) + 1]
        )
        shifted = self.left_aligned.take(ids) >> shifts.view(np.uint64)
        merged = np.bitwise_or.reduceat(shifted, word_starts)
        words = np.zeros(len(merged) + 1, np.uint32)
        words[:-1] = merged >> 32
        words[1:] |= merged.astype(np.uint32)

        num_blocks = block_counts(np.diff(offsets))
        doc_starts = np.repeat(offsets[:-1], num_blocks)
        checkpoints = (
            bit_offsets[doc_starts + ragged_arange(num_blocks) * IDS_PER_BLOCK]
            - bit_offsets[doc_starts]
        )
        return (
            words.astype(">u4").view(np.uint8),
            bit_offsets[offsets] // 8,
            checkpoints,
        )

    def decode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        checkpoints: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Decode `sizes` ids per document, from its first given checkpoint, into one flat array.

        Blocks are independent, so decoding is vectorised across all of them, one id per step.
        """
        num_blocks = block_counts(sizes)
        bit_offsets = checkpoints + 8 * np.repeat(offsets[:-1], num_blocks)
        padded = np.concatenate(
            [data, np.zeros(IDS_PER_BLOCK * MAX_CODE_BITS // 8 + 4, np.uint8)]
        )
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        entries = np.empty((IDS_PER_BLOCK, len(bit_offsets)), np.uint32)
        for step in range(IDS_PER_BLOCK):
            lookahead = windows.take(bit_offsets >> 3) << (bit_offsets & 7).astype(
                np.uint32
            )
            entries[step] = self.table.take(lookahead >> (32 - self.width))
            bit_offsets += entries[step] & 31
        num_remaining = (
            np.repeat(sizes, num_blocks) - ragged_arange(num_blocks) * IDS_PER_BLOCK
        )
        return entries.T[np.arange(IDS_PER_BLOCK) < num_remaining[:, None]] >> 5


def block_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of blocks needed for each id count in `sizes`."""
    return -(-sizes // IDS_PER_BLOCK)
