"""Licence detection matches full sentences in order. All copyright holders here are fictional."""

import random
import textwrap
from dataclasses import replace

import pytest
import regex

from brandtally.llm.license_rules import COMMON_LICENSES, Rule, RuleBook
from brandtally.llm.licenses import SENTENCE_END_PATTERN, normalise, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_extras_intact,
    generate_text,
    texts_table,
)
from tests.support import get_physical_plan, rows


def license_sentences(*names):
    return [f"{COMMON_LICENSES.sentences[name][0]}." for name in names]


def as_comment(*paragraphs):
    """Format paragraphs as a line-wrapped source file header comment."""
    return "\n *\n".join(
        textwrap.indent(textwrap.fill(para, 50), " * ") for para in paragraphs
    )


GRANT, SOURCE, BINARY = license_sentences("bsd-grant", "bsd-source", "bsd-binary")
COPYRIGHT_HEADER = "Copyright (c) 2020, Example Inc. All rights reserved."
ENDORSEMENT = license_sentences("bsd-endorsement")[0].replace(
    "the copyright holder", "Example Inc."
)
CASES = {
    "Some words.\nReleased under the MIT License.": ["MIT"],
    "a | b |\nLicensed under the Apache License, Version 2.0.\nmore": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "licensed under cc-by 4.0": ["CC-BY-4.0"],
    "This text is available under a Creative Commons Attribution-ShareAlike 4.0 International"
    " Licence!": ["CC-BY-SA-4.0"],
    "Distributed under the terms of the GPLv2.": ["GPL-2.0"],
    "# SPDX-License-Identifier: LGPL-2.1-or-later\r\nimport os": ["LGPL-2.1"],
    "© 2021 Example, ALL RIGHTS RESERVED": ["All-Rights-Reserved"],
    "Released under the MIT License. Words. All rights reserved.": [
        "All-Rights-Reserved",
        "MIT",
    ],
    "License: MIT\nLicense: ISC\nLicense: MIT": ["ISC", "MIT"],
    f"{LONG_TEXT}\nReleased under the MIT License.": ["MIT"],
    as_comment(
        "MIT License",
        COPYRIGHT_HEADER,
        *license_sentences("mit-grant", "mit-condition"),
    ): ["MIT"],
    as_comment(COPYRIGHT_HEADER, GRANT, f"1. {SOURCE}", f"2. {BINARY}"): [
        "BSD-2-Clause"
    ],
    as_comment(COPYRIGHT_HEADER, GRANT, SOURCE, BINARY, f"3. {ENDORSEMENT}"): [
        "BSD-3-Clause"
    ],
    as_comment(*license_sentences("apache-grant")): ["Apache-2.0"],
    as_comment(*license_sentences("mpl-grant")): ["MPL-2.0"],
    as_comment(
        "This tool is free software; " + license_sentences("grant:AGPL-3.0")[0]
    ): ["AGPL-3.0"],
    as_comment(GRANT, BINARY, SOURCE): [],
    as_comment(GRANT, SOURCE, "One. Two. Three.", BINARY): [],
    as_comment(*license_sentences("mit-grant")): [],
    "We do not use the MIT License.": [],
    "This code is not released under the MIT License.": [],
    "Not all rights reserved by the author were sold.": [],
    "Under uns.\nMit.": [],
    "\n".join(" ".join(license_sentences("mit-grant", "mit-condition")).split()): [
        "MIT"
    ],
}
# Notices worded as in real projects; none are copied from the rule definitions.
REAL_WORLD_CASES = {
    "// SPDX-License-Identifier: MIT OR Apache-2.0\nfn main() {}": [
        "Apache-2.0",
        "MIT",
    ],
    "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */\n#include": [
        "GPL-2.0"
    ],
    "SPDX-License-Identifier: ((GPL-2.0+ WITH GCC-exception-2.0) OR BSD-3-Clause) AND Zlib": [
        "GPL-2.0",
        "BSD-3-Clause",
        "Zlib",
    ],
    "SPDX-License-Identifier: ISC AND LicenseRef-Example": ["Unknown", "ISC"],
    "SPDX-License-Identifier: WTFPL": ["Unknown"],
    "License: GPLv2 or later": ["GPL-2.0"],
    "Foo is licensed under the MIT License.": ["MIT"],
    "Licensed under the MIT License (see LICENSE).": ["MIT"],
    "## License\n\nThis project is licensed under the [MIT License](LICENSE) - see the LICENSE.md"
    " file for details.": ["MIT"],
    "This program and the accompanying materials are made available under the terms of the\nEclipse"
    " Public License 2.0 which is available at http://example.org/epl": ["EPL-2.0"],
    as_comment(
        "This program is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License version 2 as published by the Free Software Foundation."
    ): ["GPL-2.0"],
    as_comment(
        "Foo is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " Lesser General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version."
    ): ["LGPL-3.0"],
    " GNU LESSER GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\n Copyright (C) 2007 Free"
    " Software Foundation, Inc. <https://fsf.org/>\n Everyone is permitted to copy and distribute"
    " verbatim copies\n of this license document, but changing it is not allowed.\n": [
        "LGPL-3.0"
    ],
    "CC0 1.0 Universal\n\nStatement of Purpose\n\nThe laws of most jurisdictions throughout the"
    " world automatically confer\nexclusive Copyright and Related Rights (defined below) upon the"
    ' creator\nand subsequent owner(s) (each and all, an "owner") of an original work of\n'
    'authorship and/or a database (each, a "Work").\n': ["CC0-1.0"],
    as_comment(
        "``The contents of this file are subject to the Mozilla Public License Version 1.1 (the"
        ' "License"); you may not use this file except in compliance with the License.',
        'Software\ndistributed under the License is distributed on an "AS IS" basis.',
        "The Original Code is Foo. Portions created by Example are Copyright (C) 2001 Example.",
        "All Rights Reserved.",
    ): ["MPL-1.1"],
    "Bar is licensed under the Example Research License 1.0.": ["Unknown"],
    "Nothing here is licensed under the MIT License.": [],
    "Ask whether Foo is licensed under the MIT License.": [],
    "Is Foo licensed under the MIT License?": [],
    "Tickets are available under the counter.": [],
    "Compare MIT or Apache-2.0 with the GNU General Public License version 2.": [],
}


def plain_scan(text, book=COMMON_LICENSES):
    """Return matched sentence IDs and licences. Assumes no licence fields or unknown grants."""
    lookup = {
        normalise(variant): name
        for name in book.sentences
        for variant in book.sentences[name]
    }
    ids = []
    for sentence in regex.split(SENTENCE_END_PATTERN, text.lower()):
        lines = [line for line in sentence.split("\n") if normalise(line)]
        suffix_ids = [
            lookup.get(normalise(" ".join(lines[start:])))
            for start in range(len(lines))
        ]
        start = next((n for n, name in enumerate(suffix_ids) if name), len(lines) - 1)
        ids += [name for line in lines[:start] if (name := lookup.get(normalise(line)))]
        ids += suffix_ids[start:][:1]
    sentence_ids = list(filter(None, ids))
    licenses = set()

    def find_match(names, gap, candidates):
        for pos in (n for n in candidates if n < len(ids) and ids[n] == names[0]):
            rest = (
                find_match(names[1:], gap, range(pos + 1, pos + gap + 2))
                if names[1:]
                else []
            )
            if rest is not None:
                return [pos, *rest]

    for rule in book.rules:
        while matched := find_match(rule.sentences, rule.gap, range(len(ids))):
            licenses.add(rule.license)
            ids = [None if pos in matched else name for pos, name in enumerate(ids)]
    return sentence_ids, licenses


def test_detects_notices_and_headers_but_ignores_mentions(spark):
    scanned = scan_licenses(texts_table(spark, CASES))
    actual = sorted(scanned.collect())
    assert {
        row.text[-70:]: row.licenses
        for row in actual
        if row.licenses != CASES[row.text]
    } == {}
    assert [row.license for row in actual] == [
        next(iter(c), None) for c in CASES.values()
    ]
    assert [r.category for r in actual[:4]] == ["permissive"] * 2 + [
        "copyleft",
        "non_commercial",
    ]
    assert actual[13].sentence_ids == [
        "reserved",
        "bsd-grant",
        "bsd-source",
        "bsd-binary",
    ]
    assert not any(
        node in get_physical_plan(scanned) for node in ("Python", "Arrow", "Exchange")
    )


def test_detects_real_world_notices(spark):
    actual = scan_licenses(texts_table(spark, REAL_WORLD_CASES)).collect()
    assert {
        row.text: row.licenses
        for row in actual
        if row.licenses != REAL_WORLD_CASES[row.text]
    } == {}


def test_corrupted_and_rewrapped_notices_match_reference(spark):
    def generate_notice():
        rules = rng.choices(COMMON_LICENSES.rules[:80], k=3)
        names = [name for rule in rules for name in rule.sentences]
        sentences = [
            sentence for sentence in license_sentences(*names) if rng.random() < 0.85
        ]
        for _ in range(rng.randint(0, 8)):
            sentences.insert(
                rng.randint(0, len(sentences)), f"{generate_text(rng.random(), 9)}."
            )
        return textwrap.fill(
            " ".join(sentences), rng.randint(5, 90), break_long_words=False
        )

    rng = random.Random(0)
    texts = [generate_notice() for _ in range(150)]
    actual = sorted(scan_licenses(texts_table(spark, texts)).collect())
    assert [(row.sentence_ids, set(row.licenses)) for row in actual] == list(
        map(plain_scan, texts)
    )
    assert len({row.license for row in actual}) > 15


def test_every_rule_matches_its_own_sentences(spark):
    texts = [
        " ".join(license_sentences(*rule.sentences)) for rule in COMMON_LICENSES.rules
    ]
    actual = sorted(scan_licenses(texts_table(spark, texts)).collect())
    assert [row.licenses for row in actual] == [
        [rule.license] for rule in COMMON_LICENSES.rules
    ]


def test_edge_case_rows_and_empty_input_have_no_license(odd_docs, no_docs):
    scanned = scan_licenses(odd_docs)
    actual = rows(scanned, "license", "category", "licenses", "sentence_ids")
    assert actual == [(None, None, [], [])] * len(EDGE_CASE_ROWS)
    assert_extras_intact(scanned, replaced=["license"])
    assert scan_licenses(no_docs).collect() == []


def test_custom_rules_match_and_require_a_cue(spark):
    book = RuleBook(
        sentences={
            "staff": ["For staff eyes"],
            "keep": ["Do not forward", "Don't forward"],
        },
        rules=[Rule("Staff", ("staff", "keep"), gap=0)],
        categories={"Staff": "proprietary"},
        cues=["forward"],
    )
    texts = ["For staff eyes! Don't forward.", "For staff eyes. Hi. Do not forward."]
    docs = texts_table(spark, texts)
    assert rows(scan_licenses(docs, book), "doc_id", "license") == [
        (0, "Staff"),
        (1, None),
    ]
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(docs, replace(book, cues=["not"]))
