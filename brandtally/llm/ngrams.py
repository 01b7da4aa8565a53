"""Extract hashed character n-grams from full texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from brandtally.llm.batches import batch_slices_by_bytes

HASH_BITS = 22
SLICE_CHARACTERS = 1 << 17
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Zero for word separators. The last entry applies to all higher code points.
IS_WORD_CHAR = np.array([chr(code).isalnum() for code in range(0x3042)], np.uint8)


@dataclass(frozen=True)
class Ngrams:
    """Extracts hashed character n-grams from lowercased words padded with a space on each side.

    If `chosen` (a sorted array of hashes) is set, only those n-grams are kept, and each is
    identified by its index in that array.
    """

    shortest: int = 4
    longest: int = 9
    chosen: np.ndarray | None = None

    def __post_init__(self):
        if not 3 <= self.shortest <= self.longest:
            raise ValueError("n-grams must have at least three characters")

    def present(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each slice of `texts` with its distinct (row within slice, n-gram ID) pairs."""
        for batch_slice in batch_slices_by_bytes(texts, SLICE_CHARACTERS):
            padded = [
                f" {(text or '').lower()} " for text in texts[batch_slice].to_pylist()
            ]
            end_offsets, joined = np.cumsum([len(text) for text in padded]), "".join(
                padded
            )
            pairs = np.empty(0, np.int64)
            for start in range(0, len(joined), SLICE_CHARACTERS):
                window = joined[start : start + SLICE_CHARACTERS + self.longest]
                window_pairs = [
                    np.searchsorted(end_offsets, start + positions, "right")
                    << HASH_BITS
                    | hashes
                    for positions, hashes in self._occurrences(window)
                ]
                pairs = np.sort(np.concatenate([pairs, *window_pairs]))
                pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            hashes = pairs & ((1 << HASH_BITS) - 1)
            ngram_ids = (
                hashes if self.chosen is None else np.searchsorted(self.chosen, hashes)
            )
            yield batch_slice, pairs >> HASH_BITS, ngram_ids

    def _occurrences(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        is_word_char = IS_WORD_CHAR.take(code_points, mode="clip").view(bool)
        code_points = code_points * is_word_char + np.uint32(1)
        rolling_hashes = (
            code_points[:-1] * HASH_MULTIPLIER ^ code_points[1:]
        ) * HASH_MULTIPLIER
        is_within_word = np.ones(len(rolling_hashes), bool)
        for size in range(3, self.longest + 1):
            rolling_hashes = (
                rolling_hashes[:-1] ^ code_points[size - 1 :]
            ) * HASH_MULTIPLIER
            is_within_word = is_within_word[:-1] & is_word_char[size - 2 : -1]
            if size >= self.shortest:
                hashes = rolling_hashes >> (32 - HASH_BITS)
                positions = np.flatnonzero(is_within_word)
                if self.chosen is not None:
                    positions = positions[self._is_chosen.take(hashes.take(positions))]
                yield positions, hashes[positions]

    @cached_property
    def _is_chosen(self) -> np.ndarray:
        mask = np.zeros(1 << HASH_BITS, bool)
        mask[self.chosen] = True
        return mask
