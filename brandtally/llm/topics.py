"""Topic modelling using spherical k-means on hashed term vectors.

Raw vectors would simply cluster by language, so each language's mean vector is subtracted first.
A topic is then a direction in which documents deviate from their language's mean.
Every iteration uses all documents, and only the centroids are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    isnotnull,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from brandtally.llm.frames import nested_literal, quoted
from brandtally.operators.skew import join_lookup
from brandtally.runtime import stage_as_parquet, bind_once

NO_TOPIC = "none"
# Shorter words are mostly stop words. Scripts written without spaces yield runs of letters.
TERM_PATTERN = r"\p{L}{4,24}"


@dataclass(frozen=True)
class TopicModel:
    """Unit-length topic `centroids` and the vector `means` for each value of the `within` column."""

    centroids: Sequence[Sequence[float]]
    within: str
    means: DataFrame


def term_vector(text: Column, dimensions: int = 64) -> Column:
    """Hash all of a text's terms into buckets and return the square roots of their relative frequencies.

    The result is a unit vector regardless of text length, or null if the text has no terms.
    """

    def build_vector(buckets: Column) -> Column:
        # Every bucket appears at least once in the sorted array, so run boundaries give its count.
        positions = sequence(lit(1), size(buckets))
        run_ends = F.filter(
            positions, lambda i: ~buckets[i - 1].eqNullSafe(get(buckets, i))
        )
        num_terms = size(buckets) - dimensions

        def compute_sqrt_frequencies(ends: Column) -> Column:
            starts = concat(array(lit(0)), F.slice(ends, 1, dimensions - 1))
            return zip_with(
                ends, starts, lambda end, start: sqrt((end - start - 1) / num_terms)
            )

        return when(
            num_terms > 0,
            bind_once(run_ends, compute_sqrt_frequencies).cast("array<float>"),
        )

    words = regexp_extract_all(lower(text.cast("string")), lit(TERM_PATTERN), 0)
    term_buckets = transform(words, lambda word: pmod(F.hash(word), lit(dimensions)))
    all_buckets = sequence(lit(0), lit(dimensions - 1))
    return bind_once(sort_array(concat(term_buckets, all_buckets)), build_vector)


def fit_topics(
    docs: DataFrame,
    features: Column,
    num_topics: int = 6,
    rounds: int = 4,
    group_col: str = "lang",
) -> TopicModel:
    """Fit up to `num_topics` topics to `features`, a column produced by `term_vector`.

    The input is scanned twice, so materialize the vectors first. Initial clusters are assigned by
    vector hash. Duplicate rows all count, rows without terms are ignored, and nulls in `group_col`
    form their own group. Empty clusters are dropped, so empty input yields no topics.
    """
    vectors_df = docs.select(_group_key(group_col), features.alias("terms")).filter(
        isnotnull("terms")
    )
    mean_vector = sort_array(collect_list(struct("place", "mean")))["mean"].alias(
        "mean"
    )
    means_df = stage_as_parquet(
        _compute_mean_vectors(vectors_df, "group").groupBy("group").agg(mean_vector),
        "term-means",
    )
    centred_df = _centre_vectors(vectors_df, means_df).select(
        col("terms").cast("array<float>")
    )
    centred_df = stage_as_parquet(centred_df, "centred-terms")

    topic = pmod(xxhash64("terms"), lit(num_topics))
    for _ in range(rounds + 1):
        topic_means = sorted(
            _compute_mean_vectors(
                centred_df.withColumn("topic", topic), "topic"
            ).collect()
        )
        centroids = [
            _normalize_vector([row.mean for row in rows])
            for _, rows in groupby(topic_means, itemgetter(0))
        ]
        topic = _nearest_centroid(centroids)
    return TopicModel(centroids, group_col, means_df)


def assign_topics(docs: DataFrame, features: Column, model: TopicModel) -> DataFrame:
    """Add or replace the `topic` column with each row's topic label, such as `topic 1`.

    Ties resolve to the first topic. Rows with no terms, or whose group was not seen during fitting,
    get `NO_TOPIC`. All other columns are preserved regardless of their names.
    """
    row = struct(*map(quoted, docs.drop("topic").columns)).alias("row")
    packed_df = docs.select(row, _group_key(model.within), features.alias("terms"))
    topic_id = _nearest_centroid(model.centroids).cast("string")
    topic = coalesce(concat(lit("topic "), topic_id), lit(NO_TOPIC))
    return _centre_vectors(packed_df, model.means).select("row.*", topic.alias("topic"))


def _group_key(group_col: str) -> Column:
    return struct(quoted(group_col).cast("string").alias("value")).alias("group")


def _compute_mean_vectors(vectors_df: DataFrame, key: str) -> DataFrame:
    exploded_df = vectors_df.select(key, posexplode("terms").alias("place", "value"))
    return exploded_df.groupBy(key, "place").agg(F.round(avg("value"), 9).alias("mean"))


def _centre_vectors(vectors_df: DataFrame, means_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(vectors_df, means_df, ["group"], ["terms"])
    return joined_df.withColumn(
        "terms", zip_with("terms", "mean", lambda x, mean: x - mean)
    )


def _normalize_vector(vector: Sequence[float]) -> list[float]:
    norm = math.hypot(*vector) or 1.0
    return [value / norm for value in vector]


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the one-based index of the centroid with the largest dot product with `terms`."""

    def compute_scores(vector: Column) -> Column:
        def dot_product(centroid: Column) -> Column:
            products = zip_with(vector, centroid, lambda x, y: x * y)
            return aggregate(products, lit(0.0), lambda acc, x: acc + x)

        return transform(
            nested_literal(list(centroids), "array<array<double>>"), dot_product
        )

    scores = bind_once(col("terms"), compute_scores)
    return bind_once(scores, lambda values: array_position(values, array_max(values)))
