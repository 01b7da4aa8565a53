"""Tests for compression-based language identification and low-confidence rejection."""

import re
import string

import pytest
import zstandard

from brandtally.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    assert_extras_intact,
    generate_text,
    table,
    texts_table,
)
from tests.support import rows

LANGUAGES = ["en", "en", "fr", "de"]
LETTERS = string.ascii_lowercase


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (100 + n, generate_text(n, 150, lang), lang, None)
        for n, lang in enumerate(LANGUAGES * 40)
    ]
    return train_language_model(
        table(spark, docs + EDGE_CASE_ROWS, clashing=True), 30, 8_000
    )


def test_dictionary_size_is_bounded_and_most_frequent_language_is_first(model):
    assert list(model.dictionaries)[0] == "en" and set(model.dictionaries) == set(
        SYLLABLES
    )
    assert all(7_900 < len(content) <= 8_000 for content in model.dictionaries.values())


def test_identifies_unseen_texts_ignoring_case_digits_and_punctuation(spark, model):
    expected = LANGUAGES * 15
    texts = [
        generate_text(-n, 12 + 10 * n, lang) for n, lang in enumerate(expected, start=1)
    ]
    texts = [
        t.upper().replace(" ", "!! 7 | ") if n % 3 else t for n, t in enumerate(texts)
    ]
    actual = sorted(identify_languages(texts_table(spark, texts), model).collect())
    assert [row.lang_pred for row in actual] == expected
    assert all(0.02 <= row.score <= 1 and not row.rejected for row in actual)


def test_prediction_uses_full_text(spark, model):
    text = generate_text(1, 1_000, "fr") + " " + generate_text(2, 9_000, "de")
    assert (
        identify_languages(texts_table(spark, [text]), model).first().lang_pred == "de"
    )


def test_repeated_paragraph_is_weighted_by_frequency(spark, model):
    text = f"{generate_text(1, 60)}.\n" * 200 + generate_text(2, 240, "de")
    predictions = identify_languages(texts_table(spark, [text]), model)
    assert rows(predictions, "lang_pred", "rejected") == [("en", False)]


def test_predictions_match_reference_compressed_sizes(spark, model):
    def get_compressed_size(text, content):
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_GREEDY,
            min_match=4,
            search_log=3,
            hash_log=13,
            chain_log=13,
            window_log=18,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        words = re.sub(
            f"[0-9{re.escape(string.punctuation)}]", "", text.lower()
        ).split()
        data = f" {' '.join(words)} ".encode()
        padding = bytes(32)
        frames = [
            compressor.compress(data[n : n + 1024] + padding)
            for n in range(0, len(data), 1024)
        ]
        return sum(
            max(1, len(frame) - len(compressor.compress(padding))) for frame in frames
        )

    texts = [
        f"{generate_text(n, 9 * n, 'fr')}, 42 {generate_text(n, 99).title()}! " * n
        for n in range(1, 25)
    ]
    for row in identify_languages(texts_table(spark, texts), model).collect():
        sizes = {
            lang: get_compressed_size(row.text, content)
            for lang, content in model.dictionaries.items()
        }
        best, runner_up, _ = sorted(sizes.values())
        assert (row.lang_pred, row.score) == (
            min(sizes, key=sizes.get),
            1 - best / runner_up,
        )


def test_low_margin_prediction_is_returned_but_marked_rejected(spark, model):
    docs = texts_table(spark, ["это предложение написано на другом языке"])
    assert rows(identify_languages(docs, model), "lang_pred", "rejected") == [
        ("en", True)
    ]


def test_handles_edge_case_rows(odd_docs, model):
    predictions = identify_languages(odd_docs, model)
    assert rows(predictions, "doc_id", "lang_pred", "score = 0", "rejected") == [
        (-8, "fr", False, False),
        *((n, "und", True, True) for n in (1, 2, 3, 4)),
        *((n, "en", False, False) for n in (5, 6, 6, 7)),
        (None, "de", False, False),
        (None, "und", True, True),
    ]
    assert_extras_intact(predictions, replaced=["lang_pred", "score", "rejected"])


def test_single_language_model_uses_no_dictionary_baseline(spark, model):
    en_model = LanguageModel({"en": model.dictionaries["en"]})
    predictions = identify_languages(
        texts_table(spark, [generate_text(1, 99), "совсем другой язык"]), en_model
    )
    assert rows(predictions, "doc_id", "lang_pred", "rejected") == [
        (0, "en", False),
        (1, "en", True),
    ]


def test_handles_empty_training_data_and_empty_input(spark, no_docs, model):
    predictions = identify_languages(
        texts_table(spark, ["word"]), train_language_model(no_docs)
    )
    assert rows(predictions, "lang_pred", "rejected") == [("und", True)]
    assert identify_languages(no_docs, model).collect() == []


def test_many_languages_fit_within_model_size_limit(spark):
    def make_text(lang, seed):
        char_map = {
            ord(letter): 0x4E00 + 26 * lang + n for n, letter in enumerate(LETTERS)
        }
        return generate_text(seed, 80).translate(char_map)

    docs = table(spark, [(n, make_text(n, 0), f"lang {n}", None) for n in range(600)])
    lang_model = train_language_model(docs, model_bytes=300_000)
    assert (
        len(lang_model.dictionaries) == 600
        and sum(map(len, lang_model.dictionaries.values())) <= 300_000
    )
    predictions = identify_languages(
        texts_table(spark, [make_text(n, 1) for n in (0, 513, 599)]), lang_model
    )
    assert rows(predictions, "lang_pred") == [("lang 0",), ("lang 513",), ("lang 599",)]


def test_tolerates_invalid_utf8(spark, model):
    # Synthetic text, deliberately corrupted with invalid UTF-8 bytes.
    corrupted = table(
        spark, [[generate_text(1, 50, "de").encode() + b"\xff\xc3"]], "text binary"
    )
    assert rows(identify_languages(corrupted, model), "lang_pred") == [("de",)]
