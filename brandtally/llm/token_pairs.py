"""Encode the same text with two tokenizers and track each token's byte span."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from brandtally.llm.batches import flatten_bytes, sizes_to_offsets, split_bytes
from brandtally.llm.tokens import Encoder

PIECE_SPACE = "▁"
# Tags the second tokenizer's ids so that both tokenizers' ids can share one array.
SECOND_TOKENIZER_FLAG = np.uint32(1 << 31)
# Append to a serialized SentencePiece model to set `normalizer_spec.add_dummy_prefix` to false.
NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
# Every normalisation that SentencePiece supports changes this text.
NORMALISATION_PROBE = "  A  ﬁ\t\n​ "


@dataclass(frozen=True)
class TokenizerPair:
    """Paths to a byte-level `tokenizers` file (A) and a SentencePiece model that prepends a space (B).

    The files are only needed on the driver. Special token strings are encoded as ordinary text.
    """

    byte_level: str
    sentence_piece: str


@dataclass(frozen=True)
class TokenBatch:
    """Concatenated token `ids` for a batch of texts, delimited by the token offsets in `bounds`.

    `ends[n]` is the byte offset after `n` tokens.
    """

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray


class PairEncoder(Encoder):
    """Encoder that returns both tokenizers' ids with a single cache lookup per word."""

    def __init__(self, definition: str, model_proto: bytes):
        super().__init__(definition)
        self.pieces = SentencePieceProcessor(model_proto=model_proto)
        self.spellings = _byte_level_token_bytes(
            self.tokenizer
        ), _sentencepiece_token_bytes(self.pieces)
        expected_probe = f" {NORMALISATION_PROBE}".replace(" ", PIECE_SPACE)
        self.wordwise &= self.pieces.normalize(NORMALISATION_PROBE) == expected_probe
        if self.wordwise:
            self.pieces = SentencePieceProcessor(
                model_proto=model_proto + NO_DUMMY_PREFIX_PROTO
            )

        piece_bytes, offsets = flatten_bytes(self.spellings[1])
        interior_indices = np.setdiff1d(np.arange(len(piece_bytes)), offsets)
        self.within_a_piece = np.zeros((256, 256), bool)
        self.within_a_piece[
            piece_bytes[interior_indices - 1], piece_bytes[interior_indices]
        ] = True

    def split(
        self, texts: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[TokenBatch, TokenBatch]:
        """Split the combined `ids` of space-prefixed `texts` into batches for tokenizers A and B.

        A text gets no tokens unless it round-trips byte for byte through both tokenizers.
        """
        is_second = ids >= SECOND_TOKENIZER_FLAG
        second_offsets = sizes_to_offsets(is_second)[offsets]
        encodings = (ids[~is_second], offsets - second_offsets), (
            ids[is_second] - SECOND_TOKENIZER_FLAG,
            second_offsets,
        )
        batches = []
        is_lossless = np.ones(len(texts), bool)
        for (token_ids, bounds), token_bytes in zip(
            encodings, self.spellings, strict=True
        ):
            decoded, byte_offsets = flatten_bytes(token_bytes.take(token_ids))
            is_equal = pc.equal(
                split_bytes(decoded, byte_offsets[bounds]), texts.cast(pa.binary())
            )
            is_lossless &= is_equal.to_numpy(zero_copy_only=False)
            batches.append(TokenBatch(token_ids, bounds, byte_offsets))
        if is_lossless.all():
            return batches[0], batches[1]
        sizes = np.diff(offsets)
        valid_ids = ids[np.repeat(is_lossless, sizes)]
        return self.split(
            pc.if_else(is_lossless, texts, ""),
            valid_ids,
            sizes_to_offsets(sizes * is_lossless),
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Keep only split points between bytes that are never adjacent in a SentencePiece token."""
        is_split_point = super()._safe_cuts(data)
        split_points = np.flatnonzero(is_split_point)
        is_split_point[split_points] = ~self.within_a_piece[
            data[split_points - 1], data[split_points]
        ]
        return is_split_point

    def _ask(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        inputs = texts if self.wordwise else [text.removeprefix(" ") for text in texts]
        id_lists = self.pieces.encode(inputs, num_threads=1)
        offsets = sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        flagged_ids = split_bytes(
            np.fromiter(chain(*id_lists), np.uint32) | SECOND_TOKENIZER_FLAG, offsets
        )
        return pc.binary_join_element_wise(super()._ask(words), flagged_ids, b"")


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend the space that `PairEncoder` expects. Null and empty texts become empty strings."""
    prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    return pc.if_else(pc.greater(pc.binary_length(texts), 0), prefixed, "").fill_null(
        ""
    )


def _byte_level_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Return each token's bytes, indexed by token id.

    In the vocabulary, visible Latin-1 bytes map to themselves and all other bytes map to
    consecutive code points starting at U+0100.
    """
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    to_latin_1 = {256 + index: byte for index, byte in enumerate(non_printable)}
    id_to_token = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
    texts = (
        id_to_token.get(token_id, "").translate(to_latin_1)
        for token_id in range(max(id_to_token) + 1)
    )
    return pa.array([text.encode("latin-1", "replace") for text in texts], pa.binary())


def _sentencepiece_token_bytes(pieces: SentencePieceProcessor) -> pa.Array:
    """Return each token's bytes, indexed by token id."""

    def decode_token(token_id: int) -> bytes:
        piece = pieces.id_to_piece(token_id)
        if pieces.is_byte(token_id):
            return bytes([int(piece.strip("<>"), 16)])
        return piece.replace(PIECE_SPACE, " ").encode()

    return pa.array(map(decode_token, range(pieces.get_piece_size())), pa.binary())
