"""Tests that raking meets all marginal targets and that sampling follows the fitted rates."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from brandtally.llm import mixing
from brandtally.llm.mixing import (
    Mixture,
    TargetMissed,
    TemperatureTarget,
    assign_sample_counts,
    fit_rates,
    mix_documents,
    mixture_report,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extras_intact,
    table,
    texts_table,
    with_unhashable_columns,
)
from tests.support import get_physical_plan, rows

SCHEMA = "doc_id long, source string, lang string, topic string, size long"
TARGETS = {
    "topic": {"news": 1, "code": 1},
    "lang": {"en": 0.7, "de": 0.3},
    "source": {"web": 0.5, "books": 0.3, "wiki": 0.2},
}
IGNORE_TARGET_MISSED = pytest.mark.filterwarnings(
    "ignore::brandtally.llm.mixing.TargetMissed"
)


@pytest.fixture(scope="module")
def docs(spark):
    rng, records = random.Random(0), []
    for doc_id in range(12_000):
        source = rng.choices(["web", "books", "wiki"], [6, 2, 1])[0]
        lang = "de" if rng.random() < (0.5 if source == "wiki" else 0.15) else "en"
        topic = "code" if rng.random() < (0.5 if lang == "en" else 0.25) else "news"
        size = rng.randint(50, 300 if source == "books" else 150)
        records.append((doc_id, source, lang, topic, size))
    return table(spark, records, SCHEMA)


def expected_tokens(rates, dimension):
    totals = Counter()
    for cell, tokens, rate in rates.collect():
        totals[cell[dimension]] += tokens * rate
    return totals


def shares(amounts):
    return {value: amount / sum(amounts.values()) for value, amount in amounts.items()}


def test_rates_and_sample_meet_every_target(docs):
    rates = fit_rates(docs, Mixture(TARGETS, budget=0.3), col("size"), strict=True)
    mixed_df = mix_documents(docs, rates)
    sample = mixed_df.collect()
    total = docs.agg(F.sum("size")).first()[0]
    for dimension, target in TARGETS.items():
        expected = {
            value: 0.3 * total * share for value, share in shares(target).items()
        }
        assert expected_tokens(rates, dimension) == pytest.approx(expected, rel=2e-3)
        actual = {
            value: sum(r.size for r in sample if r[dimension] == value)
            for value in target
        }
        assert actual == pytest.approx(expected, rel=0.08)
    assert len({row.doc_id for row in sample}) == len(sample)
    assert sorted(mix_documents(docs.repartition(3), rates).collect()) == sorted(sample)
    assert sorted(mix_documents(docs, rates, seed=1).collect()) != sorted(sample)
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)


def test_rates_match_numpy_raking_reference(docs):
    axes = [list(target) for target in TARGETS.values()]

    def get_cell_index(row):
        return tuple(
            axis.index(row[name]) for axis, name in zip(axes, TARGETS, strict=True)
        )

    tokens = np.zeros([len(axis) for axis in axes])
    for row in docs.collect():
        tokens[get_cell_index(row)] += row.size
    raked = tokens.copy()
    for _ in range(100):
        for axis, target in enumerate(TARGETS.values()):
            marginals = raked.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
            target_marginals = (
                0.3 * tokens.sum() * np.array(list(shares(target).values()))
            )
            raked *= target_marginals.reshape(marginals.shape) / marginals

    uncapped = Mixture(TARGETS, budget=0.3, max_rate=9)
    rates = fit_rates(docs, uncapped, col("size"), tolerance=1e-9).collect()
    expected = [
        raked[get_cell_index(row.cell)] / tokens[get_cell_index(row.cell)]
        for row in rates
    ]
    assert len(rates) == tokens.size and [row.rate for row in rates] == pytest.approx(
        expected
    )


def test_reports_infeasible_target(spark):
    df = table(
        spark, [(1, "a", 990), (2, "b", 10)], "doc_id long, source string, size long"
    )
    mixture = Mixture({"source": {"a": 1, "b": 1, "absent": 1, "unwanted": 0}})
    with pytest.warns(
        TargetMissed, match="2 value.* source 'b' gives 10 tokens instead of 250"
    ):
        rates = fit_rates(df, mixture, col("size"))
    columns = (
        "value",
        "available",
        "target",
        "achieved",
        "met",
        "target_share",
        "achieved_share",
    )
    assert rows(mixture_report(rates, mixture), *columns) == [
        ("a", 990, 250, pytest.approx(250), True, 0.5, pytest.approx(250 / 260)),
        ("absent", 0, None, 0, False, None, 0),
        ("b", 10, 250, 10, False, 0.5, pytest.approx(10 / 260)),
    ]


def test_strict_fit_raises_when_not_converged(docs):
    with pytest.raises(TargetMissed):
        fit_rates(
            docs, Mixture(TARGETS, budget=0.3), col("size"), max_sweeps=1, strict=True
        )


@IGNORE_TARGET_MISSED
def test_distributed_raking_matches_single_task(docs, monkeypatch):
    def compute_rates():
        mixture = Mixture({"lang": TARGETS["lang"], "source": TemperatureTarget(0.5)})
        rates = fit_rates(docs, mixture, col("size"), max_sweeps=2)
        return {row.cell: row.rate for row in rates.collect()}

    single_task_rates = compute_rates()
    monkeypatch.setattr(mixing, "CELLS_IN_ONE_TASK", 0)
    assert compute_rates() == pytest.approx(single_task_rates)


@pytest.mark.parametrize(
    "target, max_rate, expected",
    [
        (TemperatureTarget(0.5), 1, {"a": 350, "b": 700 / 3, None: 100}),
        (TemperatureTarget(0), 3, {"a": 700 / 3, "b": 700 / 3, None: 700 / 3}),
        ({"a": 1, "b": 1, "absent": 5}, 1, {"a": 325, "b": 325, None: 50}),
        ({"a": 1, "b": 0}, 1, {"a": 650, "b": 0, None: 50}),
    ],
)
@IGNORE_TARGET_MISSED
def test_token_totals_match_hand_computed_values(spark, target, max_rate, expected):
    records = [
        (1, "a", 900),
        (2, "b", 400),
        (3, None, 100),
        (4, "a", None),
        (5, "b", -7),
    ]
    df = table(spark, records, "doc_id long, source string, size long")
    rates = fit_rates(df, Mixture({"source": target}, 0.5, max_rate), col("size"))
    assert expected_tokens(rates, "source") == pytest.approx(expected)


def test_rate_above_one_upsamples_documents(docs):
    mixture = Mixture({"source": TemperatureTarget(1)}, budget=2.25, max_rate=4)
    rates = fit_rates(docs, mixture, col("size"))
    copy_histogram = Counter(Counter(mix_documents(docs, rates).collect()).values())
    assert shares(copy_histogram) == pytest.approx({2: 0.75, 3: 0.25}, abs=0.02)


def test_samples_edge_case_rows(odd_docs):
    mixture = Mixture(
        {
            "lang": TemperatureTarget(1),
            "source": TemperatureTarget(1),
            "a.b": TemperatureTarget(1),
        },
        budget=1,
    )
    rates = fit_rates(odd_docs, mixture, mixing.word_count(col("text")))
    assigned_df = assign_sample_counts(odd_docs, rates)
    assert rows(assigned_df, "round(rate, 6)", "copies") == [(1.0, 1)] * len(
        EDGE_CASE_ROWS
    )
    assert_extras_intact(assigned_df, replaced=["rate", "copies"])
    assert rows(mix_documents(odd_docs, rates)) == rows(odd_docs)


def test_null_id_rows_with_unhashable_columns_are_sampled_independently(spark):
    null_id_df = table(spark, [(None, f"text {n}", "en", "web") for n in range(1_000)])
    rates = table(
        spark, [({"source": "web"}, 0.5)], "cell struct<source: string>, rate double"
    )
    assert 430 < mix_documents(with_unhashable_columns(null_id_df), rates).count() < 570


def test_empty_input_returns_empty_sample(no_docs):
    rates = fit_rates(
        no_docs, Mixture({"source": TemperatureTarget(0), "lang": {"en": 1}}), lit(1)
    )
    assert mix_documents(no_docs, rates).collect() == []


def test_token_counts_use_full_text(spark):
    texts_df = texts_table(
        spark, [None, "", "a\n b\tSTATUTÉ", "x " * 5_000 + "import os, statute"]
    )
    count_cols = (
        fn(col("text")) for fn in (mixing.word_count, mixing.estimated_tokens)
    )
    counts_df = texts_df.select("doc_id", *count_cols)
    assert rows(counts_df) == [(0, 0, 0), (1, 0, 0), (2, 3, 5), (3, 5_003, 3_340)]


@pytest.mark.parametrize(
    "targets, budget", [({}, 1), ({"a": {"x": -1}}, 1), (TARGETS, 0)]
)
def test_rejects_invalid_mixtures(targets, budget):
    with pytest.raises(ValueError):
        Mixture(targets, budget)
