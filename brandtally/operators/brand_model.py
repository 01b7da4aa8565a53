"""Train a branded query classifier on the sites that have brand terms.

Features are computed relative to a query's site, so they generalise to sites without terms. Each is
discretised into a few bins, which lets Spark aggregate any number of queries into a fixed-size table
of counts; a logistic regression weighted by those counts is equivalent to one on all the rows.

Sites are split into folds by their id, and each fold is scored by a model fitted on the others. A
site's own terms therefore never leak into its scores, and the reported AUC is out-of-fold.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    asc,
    broadcast,
    col,
    count,
    exp,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    try_divide,
)

from brandtally.operators.search_reports import (
    branded_by_site,
    search_totals,
    with_site_settings,
)
from brandtally.operators.skew import top_n_rows
from brandtally.runtime import checkpoint, local_table

NUM_FOLDS = 10

# The edges between the bins of each feature.
_FEATURE_BIN_EDGES = {
    "name_overlap": (0.0, 0.25, 0.5, 0.9),
    "position": (2, 4, 8, 16),
    "ctr": (0.0, 0.2),
    "impressions": (1, 10),
    "words": (1, 2, 3),
}
_FEATURE_OFFSETS = list(
    itertools.accumulate((len(b) + 1 for b in _FEATURE_BIN_EDGES.values()), initial=0)
)
_L2_PENALTY = 1.0
_NEWTON_STEPS = 25
_NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
_HOST_WITHOUT_SUFFIX_PATTERN = r"^(?:[a-z-]+:/*)?([^/:]*?)(?:\.[^./:]*)?(?:[/:]|$)"


@dataclass(frozen=True)
class BrandScores:
    """Every site's queries with their `score`, and the model's AUC on labelled sites.

    `held_out_auc` is the probability that a branded query outscores a non-branded one, or None if
    the labels do not include both classes.
    """

    queries: DataFrame
    held_out_auc: float | None


def score_queries(impressions: DataFrame, settings: DataFrame) -> BrandScores:
    """Score each site's non-null queries with the probability that they are branded."""
    totals = search_totals(
        impressions.filter(isnotnull("query")), ["account_id", "query"]
    )
    with_terms = with_site_settings(totals, settings, ["query"], count_in=impressions)
    features = checkpoint(
        _with_text_features(with_terms).select(
            "account_id",
            "query",
            "impressions",
            "clicks",
            branded_by_site("query").alias("branded"),
            pmod(F.hash("account_id"), lit(NUM_FOLDS)).alias("fold"),
            _feature_bin_indices().alias("levels"),
        )
    )
    # One row per fold, label and combination of bins: at most 18,000, regardless of input size.
    bin_counts = (
        features.filter(isnotnull("branded"))
        .groupBy("fold", "branded", "levels")
        .count()
    )
    weights, auc = _cross_fit(sorted(bin_counts.collect()))

    spark = features.sparkSession
    models = local_table(spark, enumerate(weights), "fold int, weights array<double>")
    logit = aggregate(
        "levels", lit(0.0), lambda acc, index: acc + col("weights")[index]
    )
    scored = features.join(broadcast(models), "fold").select(
        "account_id",
        "query",
        "impressions",
        "clicks",
        "branded",
        (1 / (1 + exp(-logit))).alias("score"),
    )
    return BrandScores(scored, auc)


def suggest_terms(
    scored: DataFrame, per_site: int = 3, min_score: float = 0.5
) -> DataFrame:
    """Suggest brand terms for sites that have none, based on their scored queries.

    A term's `score` is the impression-weighted mean score of the queries that contain it. Terms are
    ranked by the expected number of branded impressions they match, minus the non-branded ones.
    """
    weighted_score_sum = F.sum(col("score") * col("impressions"))
    candidates = (
        scored.filter(isnull("branded"))
        .withColumn("term", explode(array_distinct(_split_words(col("query")))))
        .groupBy("account_id", "term")
        .agg(
            count("*").alias("queries"),
            F.sum("impressions").alias("impressions"),
            F.round(weighted_score_sum / F.sum("impressions"), 6).alias("score"),
        )
        .filter(col("score") >= min_score)
    )
    gain = (col("score") * 2 - 1) * col("impressions")
    ranked = top_n_rows(
        candidates, [gain.desc(), asc("term")], per_site, per=["account_id"]
    )
    return ranked.select(
        "account_id", "rank_no", "term", "queries", "impressions", "score"
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(lower(text), _NON_WORD_PATTERN), "")


def _with_text_features(totals: DataFrame) -> DataFrame:
    """Add the query's word count (`words`) and its `name_overlap` with the site name.

    The site name is the longest label of its host. The overlap is the fraction of the name's
    character trigrams found in the query, so split or truncated names also match.
    """
    host = regexp_extract(lower("account_id"), _HOST_WITHOUT_SUFFIX_PATTERN, 1)
    labels = split(replace(host, lit("-"), lit("")), r"\.")
    by_length = transform(
        labels, lambda label: struct(length(label), label.alias("text"))
    )
    trigrams = regexp_extract_all(array_max(by_length)["text"], lit("(?=(...))"), 1)
    matched = F.filter(
        "pieces", lambda trigram: array_join("word_list", "").contains(trigram)
    )
    return totals.withColumns(
        {"pieces": trigrams, "word_list": _split_words(col("query"))}
    ).withColumns(
        {
            "name_overlap": try_divide(size(matched), size("pieces")),
            "words": size("word_list"),
        }
    )


def _feature_bin_indices() -> Column:
    """Return the weight index of each feature's bin. Nulls fall into the lowest bin."""

    def bin_index(name: str, offset: int) -> Column:
        # Round so that a mean on a bin edge gets the same bin regardless of summation order.
        edges_below = F.filter(
            lit(list(_FEATURE_BIN_EDGES[name])), lambda edge: F.round(name, 9) > edge
        )
        return size(edges_below) + offset

    return array(*map(bin_index, _FEATURE_BIN_EDGES, _FEATURE_OFFSETS))


def _cross_fit(bin_counts: Sequence) -> tuple[list[list[float]], float | None]:
    """Return each fold's weights, fitted on the other folds, and the out-of-fold AUC."""
    design = np.zeros((len(bin_counts), _FEATURE_OFFSETS[-1]))
    for one_hot, row in zip(design, bin_counts, strict=True):
        one_hot[row["levels"]] = 1
    folds, labels, counts = (
        np.array([row[name] for row in bin_counts], dtype=int)
        for name in ("fold", "branded", "count")
    )
    train_masks = [folds != fold for fold in range(NUM_FOLDS)]
    weights = np.array(
        [
            _fit_logistic_regression(design[mask], labels[mask], counts[mask])
            for mask in train_masks
        ]
    )
    return weights.tolist(), _auc((design * weights[folds]).sum(axis=1), labels, counts)


def _fit_logistic_regression(
    design: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression by Newton's method. Empty input gives zero weights."""
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (counts * (probs - labels)) + _L2_PENALTY * weights
        hessian = (design.T * (counts * probs * (1 - probs))) @ design
        weights -= np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(weights)), gradient
        )
    return weights


def _auc(scores: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> float | None:
    if len(set(labels)) < 2:
        return None
    _, rank = np.unique(scores, return_inverse=True)
    positives, negatives = (
        np.bincount(rank, counts * (labels == label)) for label in (1, 0)
    )
    return float(
        positives
        @ (np.cumsum(negatives) - negatives / 2)
        / (positives.sum() * negatives.sum())
    )
