"""Toxicity scores from a linear classifier on character n-grams with naive Bayes scaling.

Each feature is a binary n-gram indicator, scaled by the n-gram's log-count ratio between toxic and
clean texts (Wang and Manning, 2012). Using presence rather than frequency keeps a single insult
from being diluted in a long text. The score comes from logistic regression on these features.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count_if, desc, size

from brandtally.llm.frames import (
    bounded_sample,
    uniform,
    sanitize_utf8_text,
    with_struct_fields,
)
from brandtally.llm.logistic import fit_logistic, sigmoid
from brandtally.llm.ngrams import HASH_BITS, Ngrams
from brandtally.runtime import checkpoint, stage_as_parquet

# Critical value at p = 0.001 for the G-test of independence between an n-gram and the label.
G_TEST_CRITICAL_VALUE = 10.83
COUNT_SLOTS = 2 << HASH_BITS
COUNT_PARTS = 64

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose log odds are `bias` plus the `weights` of selected `ngrams` in a text."""

    ngrams: Ngrams
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = np.full(len(texts), self.bias)
        for span, rows, features in self.ngrams.present(texts):
            margins[span] += np.bincount(
                rows, self.weights[features], span.stop - span.start
            )
        return sigmoid(margins)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, and `predicted`: 1 if `score >= threshold`, else 0.

    Each row is scored on `text` alone, so duplicate rows get equal scores. Null or empty text
    scores the same as text with no known n-grams. Very long texts are processed in full, in chunks.
    Existing `score` and `predicted` columns are overwritten. Empty input yields empty output.
    """

    @arrow_udf("struct<score: double, predicted: int>")
    def predict(texts: pa.Array) -> pa.Array:
        scores = model.scores(texts)
        predicted = (scores >= threshold).astype(np.int32)
        return pa.StructArray.from_arrays([scores, predicted], ["score", "predicted"])

    return with_struct_fields(docs, predict(sanitize_utf8_text()))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    ngrams: Ngrams = Ngrams(),
    penalty: float = 1.0,
    max_examples: int = 100_000,
    max_features: int = 200_000,
    max_entries: int = 3_000_000,
) -> ToxicityModel:
    """Train a model on document `text`, joined to the `toxic` labels on `doc_id`.

    At most `max_examples` labels are sampled. Executors count n-grams over the full texts and
    select the `max_features` most significantly associated with the label. The weights are fitted
    on the driver, on a subset of examples with at most `max_entries` feature entries in total.

    Scores assume equal class priors, so a threshold is independent of the class balance. Null
    labels and ids are dropped, conflicting labels resolve to toxic, and duplicate examples count
    once. If a class is missing, the model returns a constant score: below 0.5 with only clean
    examples, 0.5 with no examples, and above 0.5 with only toxic examples.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    sampled_labels = bounded_sample(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), max_examples
    )
    texts = docs.select("doc_id", sanitize_utf8_text())
    examples = checkpoint(
        texts.join(broadcast(sampled_labels), "doc_id").drop("doc_id").distinct()
    )

    num_clean, num_toxic = examples.agg(
        count_if(~col("toxic")), count_if("toxic")
    ).first()
    prior_log_odds = math.log((num_toxic + 1) / (num_clean + 1))
    if not num_clean or not num_toxic:
        return ToxicityModel(
            replace(ngrams, chosen=np.empty(0, np.int64)), np.empty(0), prior_log_odds
        )

    significant_ngrams = _log_count_ratios(examples, ngrams, num_clean, num_toxic)
    top_ngrams = (
        significant_ngrams.orderBy(desc("evidence"), "hash")
        .limit(max_features)
        .toArrow()
        .sort_by("hash")
    )
    ngrams = replace(ngrams, chosen=top_ngrams["hash"].to_numpy())
    ratios = top_ngrams["ratio"].to_numpy()
    training_data = _collect_features(examples, ngrams, max_entries)
    weights, bias = fit_logistic(
        rows=pc.list_parent_indices(training_data["features"]).to_numpy(),
        features=pc.list_flatten(training_data["features"]).to_numpy().astype(np.intp),
        scales=ratios,
        labels=training_data["toxic"].to_numpy().astype(float),
        penalty=penalty,
    )
    return ToxicityModel(ngrams, weights * ratios, bias - prior_log_odds)


def _log_count_ratios(
    examples: DataFrame, ngrams: Ngrams, clean: int, toxic: int
) -> DataFrame:
    """Return the log-count `ratio` of each n-gram `hash` with a significant G statistic (`evidence`).

    Counts are indexed by slot, `2 * hash + label`. Tasks shuffle them as a few compressed slot
    ranges instead of one row per slot.
    """
    class_sizes = np.array([clean, toxic])
    class_priors = class_sizes / class_sizes.sum()

    def count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(COUNT_SLOTS, np.int32)
            labels = batch["toxic"].to_numpy(zero_copy_only=False)
            for span, rows, hashes in ngrams.present(batch["text"]):
                np.add.at(counts, 2 * hashes + labels[span][rows], np.int32(1))
            compressed = [
                zstandard.compress(part, 1) for part in np.split(counts, COUNT_PARTS)
            ]
            yield pa.record_batch(
                {"part": np.arange(COUNT_PARTS), "counts": compressed}
            )

    def compute_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNT_SLOTS // COUNT_PARTS, np.int64)
        for batch in batches:
            first_slot = batch["part"][0].as_py() * len(totals)
            for compressed in batch["counts"]:
                totals += np.frombuffer(
                    zstandard.decompress(compressed.as_py()), np.int32
                )
        doc_freqs = totals.reshape(-1, 2)
        g_stats = sum(
            _g_statistic(observed, class_priors)
            for observed in (doc_freqs, class_sizes - doc_freqs)
        )
        significant = np.flatnonzero(g_stats >= G_TEST_CRITICAL_VALUE)
        rates = (doc_freqs[significant] + 2 * class_priors) / class_sizes
        yield pa.record_batch(
            {
                "hash": first_slot // 2 + significant,
                "evidence": g_stats[significant],
                "ratio": np.log(rates[:, 1] / rates[:, 0]),
            }
        )

    partial_counts = examples.mapInArrow(count_ngrams, "part long, counts binary")
    return partial_counts.groupBy("part").applyInArrow(
        compute_ratios, "hash long, evidence double, ratio double"
    )


def _g_statistic(observed: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    """Compute the G statistic of each row of observed counts against the class priors."""
    expected = np.maximum(observed.sum(axis=1, keepdims=True), 1) * class_priors
    return 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(axis=1)


def _collect_features(
    examples: DataFrame, ngrams: Ngrams, max_entries: int
) -> pa.Table:
    """Collect `toxic` and `features` for a sample with at most `max_entries` feature entries.

    Examples with the most features tend to be dropped first; they are usually near-duplicates of
    one long text. Sampling on features alone does not bias the regression.
    """

    def extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span, rows, features in ngrams.present(batch["text"]):
                offsets = np.searchsorted(rows, np.arange(span.stop - span.start + 1))
                feature_lists = pa.ListArray.from_arrays(
                    offsets, features.astype(np.int32)
                )
                yield batch[span].select(["draw", "toxic"]).append_column(
                    "features", feature_lists
                )

    with_sample_key = examples.withColumn("draw", uniform("text", "toxic"))
    features_df = with_sample_key.mapInArrow(
        extract_features, "draw double, toxic boolean, features array<int>"
    )
    features_df = stage_as_parquet(
        features_df.withColumn("draw", col("draw") * (size("features") + 1)), "features"
    )
    sizes = (
        features_df.select("draw", size("features").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    excluded_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_entries
    ]
    sampled_df = features_df.filter(
        col("draw") < float(excluded_keys.min(initial=math.inf))
    )
    return sampled_df.toArrow().sort_by("draw").combine_chunks()
