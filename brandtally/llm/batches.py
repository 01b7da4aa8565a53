"""Helpers for processing Arrow batches within a task with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices totaling at most `max_size`; an oversized row gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def batch_slices_by_bytes(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return `batch_slices` for string or binary values, sized by byte length."""
    return batch_slices(pc.binary_length(values).fill_null(0).to_numpy() + 1, max_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ragged_arange(sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(size)` for each size into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of string or binary values. Nulls are empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` into binary values at `offsets`, measured in elements rather than bytes."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_padded_matrix(vectors: pa.Array, dtype: type) -> np.ndarray:
    """Convert numeric lists to matrix rows, padding shorter ones with zeros."""
    sizes = pc.list_value_length(vectors).to_numpy()
    max_size = sizes.max(initial=0)
    matrix = np.zeros((len(sizes), max_size), dtype)
    matrix[np.arange(max_size) < sizes[:, None]] = pc.list_flatten(vectors).to_numpy()
    return matrix


def runs(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], most_rows: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into one batch per value of the integer `keys`.

    The buffer is flushed whenever it reaches `most_rows`, so a group may span several batches.
    """

    def split_by_key() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield key_values[start].tolist(), batch[start:stop]

    for _, group in groupby(split_by_key(), itemgetter(0)):
        buffer = []
        for _, chunk in group:
            buffer.append(chunk)
            if sum(map(len, buffer)) >= most_rows:
                yield pa.concat_batches(buffer)
                buffer = []
        if buffer:
            yield buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)
