"""Tests that the toxicity classifier learns predictive words and detects them at any position."""

import math
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from brandtally.llm import ngrams, toxicity
from brandtally.llm.logistic import fit_logistic, sigmoid
from brandtally.llm.ngrams import Ngrams
from brandtally.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extras_intact,
    generate_text,
    table,
    texts_table,
)
from tests.support import rows

# Made-up words used as placeholders for insults in these tests.
INSULTS = ("zorblax", "quuxwit", "gruzzök")
LABEL_SCHEMA = "doc_id long, toxic int"


def example(n):
    is_toxic = n % 5 == 0
    return (
        f"{generate_text(n, 5 + n % 90)} {INSULTS[n % 3] * is_toxic} {generate_text(-n, 20)}",
        int(is_toxic),
    )


@pytest.fixture(scope="module")
def training(spark):
    docs = [(n, example(n)[0], None, None) for n in range(100, 500)] + EDGE_CASE_ROWS
    labels = [(n, example(n)[1]) for n in range(100, 500)]
    labels += [(1, 0), (6, 0), (7, None), (None, 1), (100, 0), (9_999, 1)]
    return table(spark, docs, clashing=True), table(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def assert_separates_unseen_texts(model):
    texts, labels = zip(*map(example, range(1_000, 1_200)), strict=True)
    assert (model.scores(pa.array(texts)) >= 0.7).tolist() == list(labels)


def hashes(texts, extractor=Ngrams()):
    hash_sets = [set() for _ in texts]
    for span, text_rows, ngram_hashes in extractor.present(
        pa.array(texts, pa.string())
    ):
        for row, ngram_hash in zip(text_rows, ngram_hashes, strict=True):
            hash_sets[span.start + row].add(ngram_hash)
    return hash_sets


def test_classifies_held_out_texts(model):
    assert_separates_unseen_texts(model)


def test_scores_match_unhashed_ngram_reference(spark):
    def extract_ngrams(text):
        padded = (f" {word} " for word in re.findall(r"[^\W_]+", text.lower()))
        substrings = {
            w[start:end]
            for w in padded
            for end in range(len(w) + 1)
            for start in range(end)
        }
        return {substring for substring in substrings if 4 <= len(substring) <= 9}

    def compute_g_statistic(*observed):
        cells = [
            (n, sum(row) * prior) for row in observed for n, prior in zip(row, priors)
        ]
        return 2 * sum(n * math.log(n / expected) for n, expected in cells if n)

    def vectorize(texts):
        return np.array(
            [
                [gram in grams for gram in features]
                for grams in map(extract_ngrams, texts)
            ]
        )

    # Use a small vocabulary to avoid n-gram hash collisions.
    rng = random.Random(0)
    words = generate_text(0, 30).split()
    samples = [(rng.sample(words, 6), n % 4 == 0) for n in range(300)]
    texts = [
        " ".join([*doc_words, rng.choice(INSULTS) * is_toxic])
        for doc_words, is_toxic in samples
    ]
    labels = np.array(
        [is_toxic != (n % 17 == 0) for n, (_, is_toxic) in enumerate(samples[:240])],
        int,
    )
    class_sizes = np.bincount(labels)
    doc_freqs = defaultdict(lambda: np.zeros(2))
    priors = class_sizes / class_sizes.sum()
    for text, label in zip(texts, labels):
        for gram in extract_ngrams(text):
            doc_freqs[gram][label] += 1
    features = [
        gram
        for gram, freq in doc_freqs.items()
        if compute_g_statistic(freq, class_sizes - freq) >= 10.83
    ]
    rates = np.array(
        [(doc_freqs[gram] + 2 * priors) / class_sizes for gram in features]
    )
    log_ratios = np.log(rates[:, 1] / rates[:, 0])
    weights, bias = fit_logistic(
        *np.nonzero(vectorize(texts[:240])), log_ratios, labels.astype(float), 1
    )
    margins = vectorize(texts[240:]) @ (weights * log_ratios) + bias
    expected = sigmoid(margins - math.log((class_sizes[1] + 1) / (class_sizes[0] + 1)))

    docs = texts_table(spark, texts)
    trained_model = train_toxicity_model(
        docs, table(spark, enumerate(labels.tolist()), LABEL_SCHEMA)
    )
    actual = sorted(
        score_toxicity(docs.filter("doc_id >= 240"), trained_model).collect()
    )
    assert [row.score for row in actual] == pytest.approx(expected, abs=1e-3)


def test_detects_uppercase_insult_at_end_of_long_text(model):
    clean_score, toxic_score = model.scores(
        pa.array([LONG_TEXT, f"{LONG_TEXT} ***GRUZZÖK!!"])
    )
    assert clean_score < 0.5 and toxic_score >= 0.7


def test_training_respects_size_limits(training):
    small_model = train_toxicity_model(
        *training, max_examples=200, max_features=50, max_entries=400
    )
    assert len(small_model.weights) == 50
    assert_separates_unseen_texts(small_model)


def test_edge_case_rows_have_valid_scores(odd_docs, model):
    scored_df = score_toxicity(odd_docs, model)
    actual = rows(scored_df, "doc_id", "score", "predicted")
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        0 <= s < 0.7 and not p for _, s, p in actual
    )
    assert {score for doc_id, score, _ in actual if doc_id in (1, 2, 3)} == {
        sigmoid(model.bias)
    }
    assert_extras_intact(scored_df, replaced=["score", "predicted"])


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 2), ([(6, 0)], 1 / 3), ([(6, 1)], 2 / 3)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, odd_docs, labels, score):
    constant_model = train_toxicity_model(odd_docs, table(spark, labels, LABEL_SCHEMA))
    assert constant_model.scores(pa.array(["zorblax", None])).tolist() == pytest.approx(
        [score] * 2
    )


def test_empty_input_returns_no_scores(no_docs, model):
    assert score_toxicity(no_docs, model).collect() == []


def test_log_count_ratios_aggregate_across_partitions(spark):
    texts = [(f"{'zz ' * (n < 12)}same", n < 10) for n in range(50)]
    examples = table(spark, texts, "text string, toxic boolean")
    (feature,) = toxicity._log_count_ratios(
        examples, Ngrams(), clean=40, toxic=10
    ).collect()
    assert {feature.hash} == hashes(["zz"])[0]
    assert feature.ratio == pytest.approx(math.log((10 + 0.4) / 10 / ((2 + 1.6) / 40)))


def reference_ngrams(text, sizes):
    words = [f" {word} " for word in text.split()]
    return {
        w[n : n + size]
        for w in words
        for size in sizes
        for n in range(len(w) + 1 - size)
    }


def test_ngrams_respect_word_boundaries_regardless_of_slice_size(monkeypatch):
    texts = ["Ab, cde!", None, "", "cde ab ab", generate_text(1, 60), "x"]
    unsliced = hashes(texts, Ngrams(3, 5))
    expected = [
        reference_ngrams(text, (3, 4, 5))
        for text in ["ab cde", "", "", "ab cde", texts[4], "x"]
    ]
    assert (
        list(map(len, unsliced)) == list(map(len, expected))
        and unsliced[0] == unsliced[3]
    )
    monkeypatch.setattr(ngrams, "SLICE_CHARACTERS", 7)
    assert hashes(texts, Ngrams(3, 5)) == unsliced


def test_logistic_fit_minimizes_regularized_loss():
    rng = np.random.default_rng(0)
    features = rng.random((300, 12)) < 0.3
    scales = rng.normal(size=12)
    labels = (rng.random(300) < sigmoid(features @ (3 * scales))).astype(float)
    weights, bias = fit_logistic(*np.nonzero(features), scales, labels, penalty=2.0)
    errors = sigmoid(features * scales @ weights + bias) - labels
    assert np.abs(errors @ (features * scales) + 2.0 * weights).max() < 0.1
