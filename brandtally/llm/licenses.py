"""Detect licences by sentence matching.

A text is split into sentences, each is normalised and looked up among the known licence sentences,
and the resulting sequence of ids is matched against ordered rules. A licence that is merely
mentioned, as in "we do not use the MIT License", is therefore not reported.
"""

from __future__ import annotations

import operator
from functools import reduce
from itertools import chain

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from brandtally.llm.frames import nested_literal, with_struct_fields
from brandtally.llm.license_rules import (
    CATEGORIES,
    COMMON_LICENSES,
    OTHER_GRANT,
    Rule,
    RuleBook,
)
from brandtally.runtime import bind_once

UNKNOWN_SENTENCE_ID = "?"
# Split on end punctuation (except in "v. 2.0"), on lines without words, and before licence fields.
SENTENCE_END_PATTERN = (
    r"""[.!?:](?<!\bv.)["')]?(?=\s|$)"""
    r"|\n[^\p{L}\p{N}\n]*\n"
    r"|\n(?=[^\p{L}\n]*(?:licen[cs]e|spdx-license-identifier):)"
)
NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
# Strip exception clauses from an SPDX expression, then expand it to one tag per licence.
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_PREFIX_PATTERN = rf"((?:{_SPDX_TAG}|\G(?!\A))[^\n]{{0,200}}?)"
SPDX_EXPRESSION_REWRITES = (
    (rf"{_SPDX_PREFIX_PATTERN} with [\w.-]*\w", "$1"),
    (rf"{_SPDX_PREFIX_PATTERN} (?:or|and) (?!later)", f"$1\n{_SPDX_TAG} "),
)
# Words that mark a statement as a negation, a condition or a description of other works.
_HEDGE_PATTERN = "not|no|nothing|none|neither|never|if|whether|unless|when|because|that|any|most|many"
_GRANT_PREFIX = "licensed under "
# Maximum words that a leading subject and a trailing reference ("see ...") add to a known sentence.
REWRITTEN_WORDS = 30
# Meaning-preserving substitutions, applied to lowercase words separated by single spaces.
REWRITES = (
    (r"licence", "license"),
    (r"^(?:copyright|c|\d{4}) .*(?=all rights reserved$)", ""),
    (r"^.* is free software (?=you can redistribute)", ""),
    (r"^.* (?=be used to endorse or promote products)", ""),
    (
        rf"^(?:(?:(?!(?:{_HEDGE_PATTERN}) )\S+ ){{1,8}}(?:is|are) (?:free software |open source )?)?"
        r"(?:licensed|released|distributed|published|provided|(?:made )?available) under "
        r"(?:the terms (?:and conditions )?of )?(?:the |an? )?",
        _GRANT_PREFIX,
    ),
    (
        rf"(?<=^{_GRANT_PREFIX}.{{1,80}}) (?:(?:please |for (?:more )?details )?(?:see|refer to)"
        r"|(?:(?:which|that) (?:is|can be) )?(?:available|found) (?:at|in)|https?)\b.*",
        "",
    ),
    (r" as published by the free software foundation(?: either)?", ""),
    (r"(?<=\d)(?: of the license)?(?: or (?:at your option )?any later version)?$", ""),
    (r"(?<=gpl)v(?=\d)", " "),
    (r"\b(?:version |v ?)(?=\d)|(?<=\d) 0\b", ""),
    (r" (?:license|international|unported|only|or later)\b", ""),
)
# Match a grant of a licence with a short name, after and before the rewrites respectively.
_SHORT_GRANT_PATTERN = rf"^{_GRANT_PREFIX}(?!(?:this|these|that|such|same|any|other|its)\b)\S+(?: \S+){{0,5}}$"
_NAMED_LICENSE_PATTERN = (
    r"^(?!.* under (?:the terms of )?(?:the |an? )?licen)(?=.*licen)"
)


def scan_licenses(docs: DataFrame, rule_book: RuleBook = COMMON_LICENSES) -> DataFrame:
    """Detect the licences in each `text` and add result columns, replacing any with the same names.

    `licenses` lists all matches, most restrictive first, with ties broken by name. `license` and
    `category` describe the first, or are null. `sentence_ids` lists the known sentences in order.
    A rule consumes the sentences it matches, so a later, more general rule cannot match them again.
    Every licence in an SPDX expression is listed, whether joined by AND or OR. With the default
    rules, a grant of an unrecognised licence yields `Unknown`.

    Null or empty texts have no licence, and long texts are never truncated. Rows are scanned
    independently without a shuffle, so duplicate rows get identical results and empty input yields
    empty output. Only `text` is read.
    """
    sentence_lookup = nested_literal(
        _build_sentence_lookup(rule_book), "map<string, string>"
    )
    variants = chain.from_iterable(rule_book.sentences.values())
    max_words = max(
        (len(regex.split(NON_WORD_PATTERN, variant)) for variant in variants), default=0
    )
    max_words += REWRITTEN_WORDS
    ranked_rules = [
        (CATEGORIES.index(rule_book.categories[rule.license]), rule)
        for rule in rule_book.rules
    ]
    rules = nested_literal(
        [
            {"rank": rank, "license": rule.license, **_build_rule_matcher(rule)}
            for rank, rule in ranked_rules
        ],
        "array<struct<rank: int, license: string, needs: string, pattern: string, rest: string>>",
    )

    def extract_sentence_ids(text: Column) -> Column:
        has_cue = reduce(operator.or_, map(text.contains, rule_book.cues))
        expanded = reduce(
            lambda acc, rewrite: regexp_replace(acc, *rewrite),
            SPDX_EXPRESSION_REWRITES,
            text,
        )
        prepared = when(text.contains(_SPDX_TAG), expanded).otherwise(text)
        return when(
            has_cue, _sentence_ids(prepared, sentence_lookup, max_words)
        ).otherwise(array())

    def detect_licenses(ids: Column) -> Column:
        def build_result(matches: Column) -> Column:
            return struct(
                get(matches, 0)["license"].alias("license"),
                get(lit(list(CATEGORIES)), get(matches, 0)["rank"]).alias("category"),
                matches["license"].alias("licenses"),
                array_remove(ids, UNKNOWN_SENTENCE_ID).alias("sentence_ids"),
            )

        applicable_rules = when(
            exists(ids, lambda x: x != UNKNOWN_SENTENCE_ID), rules
        ).otherwise(array())
        return bind_once(_match_rules(ids, applicable_rules), build_result)

    lower_text = lower(col("text").cast("string"))
    return with_struct_fields(
        docs, bind_once(bind_once(lower_text, extract_sentence_ids), detect_licenses)
    )


def normalise(sentence: str) -> str:
    """Normalise a known sentence to its lookup key."""
    words = regex.sub(NON_WORD_PATTERN, " ", sentence.lower()).strip()
    return reduce(lambda acc, rewrite: regex.sub(*rewrite, acc), REWRITES, words)


def _build_sentence_lookup(rule_book: RuleBook) -> dict[str, str]:
    """Validate the rules and map each normalised sentence variant to its sentence id."""
    keys = {
        name: set(map(normalise, variants))
        for name, variants in rule_book.sentences.items()
    }
    ids_with_cue = {
        name
        for name in keys
        if all(any(cue in key for cue in rule_book.cues) for key in keys[name])
    }
    for rule in rule_book.rules:
        if not set(rule.sentences) <= set(keys) or ids_with_cue.isdisjoint(
            rule.sentences
        ):
            raise ValueError(
                f"{rule} needs known sentences, and one of them with a cue"
            )
    return {key: name for name in keys for key in sorted(keys[name])}


def _sentence_ids(
    lower_text: Column, sentence_lookup: Column, max_words: int
) -> Column:
    """Return a text's sentence ids in order, with `UNKNOWN_SENTENCE_ID` for unknown sentences.

    A line break may wrap a sentence or end a heading, so the longest recognised suffix of a
    sentence's lines counts as one sentence, and each earlier line is looked up separately. No known
    sentence exceeds `max_words`, so none can start on a line followed by that many words.
    """

    def identify_sentence(words: Column) -> Column:
        def look_up(key: Column) -> Column:
            is_grant = key.rlike(_SHORT_GRANT_PATTERN) & words.rlike(
                _NAMED_LICENSE_PATTERN
            )
            return coalesce(sentence_lookup[key], when(is_grant, OTHER_GRANT))

        return bind_once(
            reduce(lambda acc, rewrite: regexp_replace(acc, *rewrite), REWRITES, words),
            look_up,
        )

    def split_and_clean_lines(sentence: Column) -> Column:
        lines = split(sentence, "\n")
        cleaned = transform(
            lines, lambda line: trim(regexp_replace(line, NON_WORD_PATTERN, " "))
        )
        return array_remove(cleaned, "")

    def resolve_ids(lines: Column) -> Column:
        num_lines = size(lines)

        def match_suffix(line_no: Column) -> Column:
            suffix = array_join(F.slice(lines, line_no, num_lines), " ")
            return struct(line_no.alias("line"), identify_sentence(suffix).alias("id"))

        def prepend_heading_ids(match: Column) -> Column:
            headings = F.slice(lines, 1, coalesce(match["line"], num_lines) - 1)
            heading_ids = array_compact(transform(headings, identify_sentence))
            return array_append(
                heading_ids, coalesce(match["id"], lit(UNKNOWN_SENTENCE_ID))
            )

        def is_candidate_start(line_no: Column) -> Column:
            following = array_join(F.slice(lines, line_no + 1, num_lines), " ")
            return size(split(following, " ", max_words)) < max_words

        tail_line_nos = sequence(greatest(num_lines - max_words + 1, lit(1)), num_lines)
        starts = F.filter(tail_line_nos, is_candidate_start)
        matches = F.filter(
            transform(starts, match_suffix), lambda match: match["id"].isNotNull()
        )
        return bind_once(get(matches, 0), prepend_heading_ids)

    sentences = transform(
        split(lower_text, SENTENCE_END_PATTERN), split_and_clean_lines
    )
    return flatten(
        transform(F.filter(sentences, lambda lines: size(lines) > 0), resolve_ids)
    )


def _build_rule_matcher(rule: Rule) -> dict[str, str]:
    """Build a rule's prefilter token, regex and replacement for a string of `<id>` tokens."""
    tokens = [f"<{name}>" for name in rule.sentences]
    gap_pattern = f"((?:<[^>]*>){{0,{rule.gap}}}?)"
    backreferences = [f"${group}" for group in range(1, len(tokens))]
    return {
        "needs": tokens[-1],
        "pattern": gap_pattern.join(rf"\Q{token}\E" for token in tokens),
        "rest": f"<{UNKNOWN_SENTENCE_ID}>".join(["", *backreferences, ""]),
    }


def _match_rules(ids: Column, rules: Column) -> Column:
    """Return the sorted, distinct (`rank`, `license`) pairs of the matching rules."""

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining, matches = acc["left"], acc["found"]
        match = struct(rule["rank"].alias("rank"), rule["license"].alias("license"))
        updated = struct(
            regexp_replace(remaining, rule["pattern"], rule["rest"]).alias("left"),
            array_append(matches, match).alias("found"),
        )
        is_match = remaining.contains(rule["needs"]) & regexp_like(
            remaining, rule["pattern"]
        )
        return when(is_match, updated).otherwise(acc)

    initial = struct(
        concat(lit("<"), array_join(ids, "><"), lit(">")).alias("left"),
        array().cast("array<struct<rank: int, license: string>>").alias("found"),
    )
    return sort_array(array_distinct(aggregate(rules, initial, apply_rule)["found"]))
