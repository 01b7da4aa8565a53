"""Binary splitting at shared token boundaries matches a linear scan of both tokenizers' output."""

import hashlib
import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from brandtally.llm import queries, token_pairs
from brandtally.llm.alignment import (
    align_tokens,
    count_links,
    score_links,
    find_shared_boundaries,
)
from brandtally.llm.token_pairs import TokenizerPair, TokenBatch
from tests.llm.corpus import EDGE_CASE_ROWS, table, texts_table
from tests.support import assert_rows_equal, rows

FRAGMENTS = [
    *" \t\n\r\v\xa0 　\x00�",
    "  ",
    " " * 20,
    ";\r",
    ");\r\n",
    *".,:'\"()-/",
    "'s",
    "the",
    "Tion",
    "é",
    "ß",
    "ﬁ",
    "語",
    "😀",
    "2025",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def pair(tokenizer_dir):
    names = "byte_bpe_50k.json", "piece_bpe_32k.model"
    return TokenizerPair(*(f"{tokenizer_dir}/{name}" for name in names))


@pytest.fixture(scope="module")
def by_walking(pair):
    """Return a reference `align_tokens` that encodes a full text with both tokenizer libraries."""
    byte_tokenizer = Tokenizer.from_file(pair.byte_level)
    byte_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(model_file=pair.sentence_piece)

    def piece_to_bytes(piece):
        is_byte = re.fullmatch("<0x..>", piece)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    def align(text):
        b_ids = sp_tokenizer.encode(text or "")
        b_bytes = [piece_to_bytes(sp_tokenizer.id_to_piece(n)) for n in b_ids]
        if not text or b"".join(b_bytes) != f" {text}".encode():
            return [], [], [], [], [], [], ""
        encoded = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ids = encoded.ids
        # A byte-level token has one character per byte.
        a_by_end, b_by_end = (
            {end: n for n, end in enumerate(accumulate(map(len, tokens)), start=1)}
            for tokens in (encoded.tokens, b_bytes)
        )
        ends = sorted(a_by_end.keys() & b_by_end.keys())
        a_bounds = [a_by_end[end] for end in ends]
        b_bounds = [b_by_end[end] for end in ends]
        spans = list(zip([0, *a_bounds], a_bounds, [0, *b_bounds], b_bounds))
        id_groups = ((a_ids[i:j], b_ids[k:m]) for i, j, k, m in spans)
        groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in id_groups
        )
        links = [a_ids[j - 1] * 2**32 + b_ids[m - 1] for _, j, _, m in spans]
        return (
            a_ids,
            b_ids,
            a_bounds,
            b_bounds,
            [end - 1 for end in ends],
            links,
            groups,
        )

    return align


@given(
    st.lists(st.tuples(*[st.sets(st.integers(1, 59))] * 2, st.booleans()), max_size=5)
)
def test_shared_boundaries_equal_intersection_of_end_offsets(texts):
    def build_batch(side):
        ends, bounds = [0], [0]
        for *inner_ends, has_tokens in texts:
            ends += [
                ends[-1] + end for end in sorted({*inner_ends[side], 60}) if has_tokens
            ]
            bounds.append(len(ends) - 1)
        return TokenBatch(None, np.array(bounds), np.array(ends))

    a, b = build_batch(0), build_batch(1)
    a_bounds, b_bounds = find_shared_boundaries(a, b)
    assert (
        list(a.ends[a_bounds])
        == list(b.ends[b_bounds])
        == list(np.intersect1d(a.ends, b.ends)[1:])
    )


def test_long_span_without_shared_boundary_forms_one_group():
    even = np.arange(0, 200_001, 2)
    odd = np.array([0, *range(1, 200_000, 2), 200_000])
    boundaries = find_shared_boundaries(
        *(TokenBatch(None, np.array([0, len(ends) - 1]), ends) for ends in (even, odd))
    )
    assert [list(side) for side in boundaries] == [[100_000], [100_001]]


@pytest.mark.parametrize("word_by_word", [True, False])
def test_edge_case_texts_match_reference(
    spark, pair, by_walking, monkeypatch, word_by_word
):
    if not word_by_word:
        # No model leaves this probe unchanged, which forces whole-text tokenization.
        monkeypatch.setattr(token_pairs, "NORMALISATION_PROBE", "")
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(2_000)
    ]
    texts += ["a ▁ b", "▁", " ", "a" * 5_000]
    actual = sorted(align_tokens(texts_table(spark, texts), pair).collect())
    assert [tuple(row[1:]) for row in actual] == list(map(by_walking, texts))
    assert [bool(row.groups) for row in actual[-4:]] == [False, False, True, True]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, pair, by_walking):
    expected = [(doc_id, *by_walking(text)) for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert_rows_equal(align_tokens(odd_docs, pair).collect(), expected)
    for docs, scores in (
        (no_docs, []),
        (odd_docs.filter("doc_id IN (1, 2)"), [(0, 0)] * 2),
    ):
        aligned = align_tokens(docs, pair)
        assert (
            rows(score_links(aligned, count_links(aligned)), "n_best", "count_sum")
            == scores
        )


def test_tied_pairs_are_all_best_and_unknown_links_score_zero(spark):
    def build_links_df(*docs):
        links = [[a * 2**32 + b for a, b in doc] for doc in docs]
        return table(spark, enumerate(links), "doc_id long, links array<long>")

    counts = count_links(
        build_links_df([(1, 9), (2, 9), (3, 9)], [(1, 9), (2, 9), (1, 8)])
    )
    assert rows(counts) == [
        (1, 8, 1, True),
        (1, 9, 2, True),
        (2, 9, 2, True),
        (3, 9, 1, False),
    ]
    scored = score_links(build_links_df([(1, 9), (1, 9), (3, 9), (7, 7)], []), counts)
    assert rows(scored, "doc_id", "n_best", "count_sum") == [(0, 2, 5), (1, 0, 0)]


def test_alignment_job_matches_corpus_wide_reference_counts(
    spark, data_dir, by_walking
):
    folder = str(data_dir / "sf0.01")
    doc_rows = queries.table(spark, folder, "documents").collect()
    alignments = {row.doc_id: by_walking(row.text) for row in doc_rows}
    counts = Counter(link for doc in alignments.values() for link in doc[5])
    max_counts = Counter()
    for link, count in counts.items():
        max_counts[link % 2**32] = max(max_counts[link % 2**32], count)
    expected = [
        (
            doc_id,
            len(a_ids),
            len(b_ids),
            len(boundaries),
            len(links),
            sum(counts[link] == max_counts[link % 2**32] for link in links),
            sum(counts[link] for link in links),
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for doc_id, (
            a_ids,
            b_ids,
            boundaries,
            _,
            _,
            links,
            groups,
        ) in alignments.items()
    ]
    assert_rows_equal(queries.tokenizer_alignment(spark, folder).collect(), expected)
