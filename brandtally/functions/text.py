"""Column functions for brand term matching, account names and page URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_repeat,
    coalesce,
    concat,
    contains,
    exists,
    least,
    length,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from brandtally.catalog import Source
from brandtally.runtime import bind_once

SMALL_TERM_COUNT = 32
MAX_TERM_BUCKETS = 1_024


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def contains_ignore_case(text: Column, substring: Column) -> Column:
    """Return whether `text` contains the literal `substring`, ignoring case."""
    return contains(lower(text), lower(substring))


def term_index(terms: Column) -> Column:
    """Build a reusable index of a site's brand terms for `is_branded`, or null if it has none.

    With more than `SMALL_TERM_COUNT` terms, each is bucketed by the hash of one of its trigrams. A
    query can contain a term only if it contains that trigram, so only a few buckets are probed.
    Terms too short for a trigram, and all terms of a short list, stay unbucketed in `unfiled`.
    """

    def build_index(lower_terms: Column) -> Column:
        num_terms = size(lower_terms)
        num_buckets = when(
            num_terms > SMALL_TERM_COUNT, least(num_terms, lit(MAX_TERM_BUCKETS))
        ).otherwise(0)

        def is_bucketed(term: Column) -> Column:
            return (num_buckets > 0) & (length(term) >= 3)

        def with_bucket(term: Column) -> Column:
            # Pick the trigram by hash, since all terms of a brand may share the first one.
            trigram = F.substring(term, pmod(F.hash(term), length(term) - 2) + 1, 3)
            return struct(
                pmod(F.hash(trigram), num_buckets).alias("bucket"), term.alias("term")
            )

        def group_by_bucket(entries: Column) -> Column:
            return transform(
                array_repeat(lit(0), num_buckets),
                lambda _, i: F.filter(entries, lambda entry: entry["bucket"] == i)[
                    "term"
                ],
            )

        buckets = bind_once(
            transform(F.filter(lower_terms, is_bucketed), with_bucket), group_by_bucket
        )
        unbucketed = F.filter(lower_terms, lambda term: ~is_bucketed(term))
        return when(
            num_terms > 0, struct(unbucketed.alias("unfiled"), buckets.alias("buckets"))
        )

    return bind_once(
        array_distinct(transform(array_compact(terms), lower)), build_index
    )


def is_branded(query: Column, index: Column) -> Column:
    """Return whether a search query contains any term in a site's `term_index`, ignoring case.

    An anonymized (null) query is not branded. The result is null (unknown) if the site has no terms.
    """
    buckets = index["buckets"]

    def has_term(text: Column) -> Column:
        def contains_any(terms: Column) -> Column:
            return exists(terms, lambda term: contains(text, term))

        trigrams = regexp_extract_all(text, lit("(?s)(?=(...))"))
        bucket_ids = transform(
            trigrams, lambda trigram: pmod(F.hash(trigram), size(buckets))
        )
        has_bucket_match = exists(
            array_distinct(bucket_ids), lambda i: contains_any(buckets[i])
        )
        return when(contains_any(index["unfiled"]), True).when(
            size(buckets) > 0, has_bucket_match
        )

    return when(
        index.isNotNull(), coalesce(bind_once(lower(query), has_term), lit(False))
    )


def display_name(
    source: Source, account_id: Column, label: Column, fallback_name: Column
) -> Column:
    """Return the account's label, else the source's default name, else `fallback_name`."""
    prefix = source.name_prefix
    default = fallback_name if prefix is None else concat(lit(prefix), account_id)
    return coalesce(null_if_empty(label), default) if source.uses_labels else default


def page_path(url: Column) -> Column:
    """Strip a URL's scheme, host, query and fragment without decoding it; return "/" if empty."""
    path = regexp_extract(url, r"\A(?:https?://[^/?#]*)?([^?#]*)", 1)
    return when(path == "", "/").otherwise(path)
