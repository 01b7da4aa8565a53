"""Tokenize full documents using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from brandtally.llm.batches import (
    batch_slices_by_bytes,
    flatten_bytes,
    sizes_to_offsets,
    split_bytes,
)
from brandtally.llm.frames import sanitize_utf8_text

SLICE_BYTES = 6 << 20
TOKENIZE_BATCH_BYTES = 64 << 10
REMEMBERED_BYTES = 32 << 20

# Tokenizer settings under which no token or rule crosses a word boundary.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
WORDWISE_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)

# A word ends between two bytes that share a flag bit: a visible character followed by whitespace
# (flag 1), or a letter followed by punctuation (flag 2).
BLANKS, MARKS = " \t\n\r", '!"#$%&()*,-./:;?'
WORD_END_FLAGS = bytes(
    (byte > 32) | 2 * (chr(byte) in string.ascii_letters) for byte in range(256)
)
WORD_DELIMITER_FLAGS = bytes(
    (chr(byte) in BLANKS) | 2 * (chr(byte) in MARKS) for byte in range(256)
)
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
MULTIBYTE_WHITESPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file path and end-of-document token id. The file is only needed on the driver.

    Special token strings are encoded as ordinary text, so documents cannot inject special tokens.
    """

    path: str
    end_id: int

    @property
    def size(self) -> int:
        """The largest possible token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values()) + 1
        )


def map_token_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    build_batch: Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Tokenize each `text`, treating null as empty, and append the end-of-document id.

    `build_batch(doc_ids, ids, offsets)` builds the output rows for each batch of documents. `ids`
    holds their concatenated uint32 token ids, and `offsets` marks where each document starts.
    """
    definition = Path(vocabulary.path).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )
    end_id = vocabulary.end_id

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            # Each task has one core, but `tokenizers` defaults to one thread per core on the host.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = Encoder(worker_state["definition"])
        for batch in batches:
            for span in batch_slices_by_bytes(batch["text"], SLICE_BYTES):
                ids, offsets = worker_state["encoder"].encode(batch["text"][span])
                terminated_ids = np.insert(ids, offsets[1:], end_id)
                yield build_batch(
                    batch["doc_id"][span],
                    terminated_ids,
                    offsets + np.arange(len(offsets)),
                )

    input_df = docs.select(col("doc_id").cast("long"), sanitize_utf8_text())
    return input_df.mapInArrow(tokenize_partition, schema)


class Encoder:
    """A `tokenizers` wrapper that produces identical ids but caches them per word where safe.

    Most words in a corpus are repeats, and a cache lookup is much faster than rerunning byte merges.
    Falls back to encoding full texts if the tokenizer is not known to encode words independently.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = True
        self.wordwise = _supports_wordwise_encoding(json.loads(definition))
        self.words = self.ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offsets where each text starts."""
        data, bounds = flatten_bytes(texts)
        is_split_point = self._safe_cuts(data)
        is_split_point[bounds] = True
        split_points = np.flatnonzero(is_split_point)
        words = split_bytes(data, split_points).dictionary_encode()
        ids, offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids.view(np.uint32), offsets[np.searchsorted(split_points, bounds)] // 4

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of byte boundaries where the text can be split and encoded independently."""
        return _word_end_mask(data) if self.wordwise else np.zeros(len(data) + 1, bool)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct `words` as bytes, encoding and caching any misses."""
        cached_words, cached_ids = self.words, self.ids
        while cached_words.nbytes + cached_ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            cached_words = cached_words[: len(cached_words) // 2]
            cached_ids = cached_ids[: len(cached_ids) // 2]
        # Probe with the cached words so the hash table only has to hold the requested words.
        match_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )

        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        new_ids = [
            self._ask(new_words[span])
            for span in batch_slices_by_bytes(new_words, TOKENIZE_BATCH_BYTES)
        ]
        self.words, self.ids = pa.concat_arrays(
            [cached_words, new_words]
        ), pa.concat_arrays([cached_ids, *new_ids])
        return self.ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        id_lists = [encoding.ids for encoding in encodings]
        offsets = sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        return split_bytes(np.fromiter(chain(*id_lists), np.uint32), offsets)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte boundaries in UTF-8 text that are guaranteed to end a word."""
    raw = data.tobytes()
    end_flags, delimiter_flags = (
        np.frombuffer(raw.translate(table), np.uint8)
        for table in (WORD_END_FLAGS, WORD_DELIMITER_FLAGS)
    )
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:-1] = end_flags[:-1] & delimiter_flags[1:]
    multibyte_ends = np.flatnonzero(is_end[1:] & (data >= 0x80))
    is_end[
        multibyte_ends[np.isin(data[multibyte_ends - 1], MULTIBYTE_WHITESPACE_BYTES)]
        + 1
    ] = False
    return is_end


def _supports_wordwise_encoding(definition: dict) -> bool:
    def get_steps(component_key: str, sequence_key: str) -> list[dict]:
        step = definition.get(component_key)
        return step.get(sequence_key, [step]) if step else []

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    return (
        any(
            pre_tokenizer.items() <= first_step.items()
            for pre_tokenizer in WORDWISE_PRE_TOKENIZERS
        )
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(token["special"] for token in definition["added_tokens"])
        and not definition["model"].get("dropout")
    )
