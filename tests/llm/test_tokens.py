"""Tests that per-word encoding matches the tokenizer and Huffman-coded token files round-trip."""

import heapq
import itertools
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brandtally.llm import tokens
from brandtally.llm.batches import sizes_to_offsets
from brandtally.llm.huffman import IDS_PER_BLOCK, HuffmanCode, compute_code_lengths
from brandtally.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    reference_token_ids,
    generate_text,
    table,
    unpack_ids,
)

TRICKY_FRAGMENTS = [
    *"abZé1²'.,!?<|>_ \t\n\r\x0b\x1c\x00Σİß😀中",
    *"\x85\xa0\u1680\u180e\u2003\u2028\u202f\u205f\u3000\u0301\u0338\u200d",
    "'s",
    "'ll",
    "  ",
    "word",
    "<|endoftext|>",
]
tricky_texts = (
    st.lists(st.sampled_from(TRICKY_FRAGMENTS), max_size=25).map("".join)
    | st.text()
    | st.none()
)


@pytest.fixture(scope="module", params=["byte_bpe_50k", "word_bpe_49k"])
def encoder(request, tokenizer_dir):
    return tokens.Encoder(Path(tokenizer_dir, f"{request.param}.json").read_text())


def assert_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]
    expected = (
        encoder.tokenizer.encode(text or "", add_special_tokens=False) for text in texts
    )
    assert actual == [encoding.ids for encoding in expected]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(tricky_texts, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    assert encoder.wordwise
    assert_matches_tokenizer(encoder, texts)


def test_encoding_matches_tokenizer_for_all_fragment_triples(encoder):
    assert_matches_tokenizer(
        encoder,
        [
            "".join(triple) + "a"
            for triple in itertools.product(TRICKY_FRAGMENTS, repeat=3)
        ],
    )


def test_word_cache_eviction_preserves_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 2_000)
    for seed in range(5):
        assert_matches_tokenizer(encoder, [generate_text(seed, 300)])
    assert len(encoder.words) < 400


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding(byte_vocabulary):
    config = json.loads(Path(byte_vocabulary.path).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = tokens.Encoder(json.dumps(config))
    assert not encoder.wordwise
    assert_matches_tokenizer(encoder, ["one\ntwo, three.", "", "one\ntwo, three."])


def huffman_bits(counts):
    heap, bits = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        bits += merged
    return bits


def test_encoded_size_matches_huffman_when_length_limit_is_not_reached():
    counts = np.random.default_rng(0).integers(1, 1_000, 500)
    assert counts @ compute_code_lengths(counts, 24) == huffman_bits(counts)


@pytest.mark.parametrize("max_bits", [3, 4, 5])
def test_length_limited_code_is_optimal(max_bits):
    counts = np.array([1, 1, 2, 3, 8, 21, 55])
    candidates = np.array(
        list(itertools.product(range(1, max_bits + 1), repeat=len(counts)))
    )
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]
    lengths = compute_code_lengths(counts, max_bits)
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert counts @ lengths == (decodable @ counts).min()


def test_rejects_length_limit_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="cover 9 ids"):
        compute_code_lengths(np.ones(9, int), 3)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8))
    data, ends, _ = code.encode(np.array([1, 4, 0, 3]), np.array([0, 4]))
    assert (
        "".join(f"{byte:08b}" for byte in data[: ends[-1]]) == "0"
        "10"
        "110"
        "111"
        "0000000"
    )


@pytest.mark.parametrize("distinct, max_bits", [(1, 18), (2, 1), (40, 24), (3_000, 12)])
def test_block_encoding_round_trips(distinct, max_bits):
    sizes = np.array([1, IDS_PER_BLOCK - 1, IDS_PER_BLOCK, IDS_PER_BLOCK + 1, 1, 5_000])
    ids = np.random.default_rng(1).integers(0, distinct, sizes.sum())
    code = HuffmanCode(
        compute_code_lengths(2 ** np.minimum(np.arange(distinct), 40), max_bits)
    )
    assert (
        code.decode(*code.encode(ids, sizes_to_offsets(sizes)), sizes).tolist()
        == ids.tolist()
    )


@pytest.fixture(scope="module")
def written(spark, byte_vocabulary, tmp_path_factory):
    rows = EDGE_CASE_ROWS + [
        (7 * n % 61 + 10, generate_text(n, 5 * n), "en", "web") for n in range(61)
    ]
    output_dir = str(tmp_path_factory.mktemp("tokens") / "files")
    docs = table(spark, rows, clashing=True)
    write_token_files(docs, output_dir, byte_vocabulary, ids_per_file=40_000)
    return (
        output_dir,
        rows,
        sorted(read_token_files(spark, output_dir).collect(), key=lambda d: d.start),
    )


def test_token_files_round_trip_all_documents_in_order(written, byte_vocabulary):
    _, rows, decoded = written
    expected = reference_token_ids(byte_vocabulary, [text for _, text, *_ in rows])
    assert sorted((str(d.doc_id), unpack_ids(d.ids)) for d in decoded) == sorted(
        (str(row[0]), ids) for row, ids in zip(rows, expected, strict=True)
    )
    assert [d.doc_id for d in decoded] == [
        None,
        None,
        *sorted(r[0] for r in rows if r[0]),
    ]
    assert [d.start for d in decoded] == sizes_to_offsets(
        [d.n_tokens for d in decoded]
    )[:-1].tolist()


def test_token_files_are_sorted_and_compressed(written):
    output_dir, _, decoded = written
    files = [
        pq.read_table(path)
        for path in sorted(Path(output_dir, "documents").glob("*.parquet"))
    ]
    stored = pa.concat_tables(files).to_pydict()
    assert len(files) > 2 and stored["start"] == [d.start for d in decoded]
    assert sum(map(len, stored["bits"])) < 1.2 * sum(stored["n_tokens"])


@pytest.mark.parametrize("first, end", [(0, 3), (1_000, 1_001), (150, 160_000), (7, 7)])
def test_range_read_matches_slice_of_full_read(spark, written, first, end):
    output_dir, _, decoded = written
    pieces = sorted(
        read_token_range(spark, output_dir, first, end).collect(), key=lambda d: d.start
    )
    assert (
        b"".join(d.ids for d in pieces)
        == b"".join(d.ids for d in decoded)[4 * first : 4 * end]
    )
    assert [d.start for d in pieces[:1]] == [first] * (first < end)
    assert all(len(d.ids) == 4 * d.n_tokens for d in pieces)


def test_empty_input_round_trips_and_existing_output_is_rejected(
    spark, no_docs, byte_vocabulary, tmp_path
):
    write_token_files(no_docs, str(tmp_path), byte_vocabulary)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(Exception, match="already exists"):
        write_token_files(no_docs, str(tmp_path), byte_vocabulary)
