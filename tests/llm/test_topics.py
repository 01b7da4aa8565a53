"""Tests that learned topics reflect document content rather than just language."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from brandtally.llm.topics import NO_TOPIC, assign_topics, fit_topics, term_vector
from tests.llm.corpus import assert_extras_intact, generate_text, table, texts_table
from tests.support import get_physical_plan, rows


def terms():
    return term_vector(col("text"))


def test_term_vector_is_sqrt_of_normalized_bucket_counts(spark):
    text = generate_text(1, 3_000, "fr")
    words = texts_table(spark, (word for word in text.split() if len(word) >= 4))
    counts = np.bincount(
        [n for (n,) in rows(words, "pmod(hash(text), 64)")], minlength=64
    )
    docs = texts_table(spark, [text.upper(), None, "", "a b 12345"])
    actual = sorted(docs.select("doc_id", terms()).collect())
    assert actual[0][1] == pytest.approx(np.sqrt(counts / counts.sum()))
    assert [vector for _, vector in actual[1:]] == [None] * 3


def test_recovers_synthetic_topics_across_languages(spark):
    rng = random.Random(0)
    keywords = [
        ["".join(rng.choices("qxzjkvw", k=7)) for _ in range(12)] for _ in range(3)
    ]
    records = [
        (
            n,
            " ".join(
                [generate_text(n, 150, lang), *rng.choices(keywords[n % 3], k=60)]
            ),
            lang,
            str(n % 3),
        )
        for n, lang in enumerate(["en", "fr", "de", "en"] * 75)
    ]
    docs = table(spark, records)
    assigned_df = assign_topics(docs, terms(), fit_topics(docs, terms()))
    counts = Counter(rows(assigned_df, "topic", "source"))
    topics = {topic for topic, _ in counts}
    assert sum(max(counts[topic, label] for label in "012") for topic in topics) >= 290
    assert "Python" not in get_physical_plan(
        assigned_df
    ) and "Arrow" not in get_physical_plan(assigned_df)


def test_handles_edge_case_rows_and_empty_training_data(odd_docs, no_docs):
    assigned_df = assign_topics(
        odd_docs, terms(), fit_topics(odd_docs, terms(), rounds=1)
    )
    no_topic_df = assigned_df.filter(col("topic") == NO_TOPIC)
    assert rows(no_topic_df, "doc_id") == [(1,), (2,), (3,), (4,), (None,)]
    assert len(set(rows(assigned_df.filter("doc_id IN (6, 7)"), "topic"))) == 1
    assert_extras_intact(assigned_df, replaced=["topic"])
    untrained_result_df = assign_topics(odd_docs, terms(), fit_topics(no_docs, terms()))
    assert set(rows(untrained_result_df, "topic")) == {(NO_TOPIC,)}
