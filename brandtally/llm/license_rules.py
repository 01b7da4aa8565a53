"""Sentences from common licence notices, and rules that identify a licence by their sequence."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "unknown",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)
# Sentence id for a grant that names a licence missing from the rule book.
OTHER_GRANT = "other-grant"


@dataclass(frozen=True)
class Rule:
    """Matches a licence when `sentences` occur in order, with up to `gap` others between each pair."""

    license: str
    sentences: tuple[str, ...]
    gap: int = 2


@dataclass(frozen=True)
class RuleBook:
    """Known sentences by id, rules in order of precedence, and each licence's category.

    Every rule must require a sentence whose variants all contain a keyword from `cues`. This lets
    the scanner skip sentence splitting for texts without a cue.
    """

    sentences: Mapping[str, Sequence[str]]
    rules: Sequence[Rule]
    categories: Mapping[str, str]
    cues: Sequence[str]


# Maps each SPDX identifier to its category, followed by the aliases used in notices.
_LICENSES = {
    "MIT": ("permissive", "MIT", "Expat"),
    "ISC": ("permissive", "ISC"),
    "Zlib": ("permissive", "zlib"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD", "Modified BSD"),
    "BSL-1.0": ("permissive", "Boost Software License 1.0"),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache Software License 2.0"),
    "MPL-1.1": ("weak_copyleft", "Mozilla Public License 1.1"),
    "MPL-2.0": ("weak_copyleft", "Mozilla Public License 2.0"),
    "EPL-2.0": ("weak_copyleft", "Eclipse Public License 2.0"),
    "LGPL-2.0": ("weak_copyleft", "GNU Library General Public License 2", "GNU LGPL 2"),
    "LGPL-2.1": (
        "weak_copyleft",
        "GNU Lesser General Public License 2.1",
        "GNU LGPL 2.1",
    ),
    "LGPL-3.0": ("weak_copyleft", "GNU Lesser General Public License 3", "GNU LGPL 3"),
    "GPL-1.0": ("copyleft", "GNU General Public License 1", "GNU GPL 1"),
    "GPL-2.0": ("copyleft", "GNU General Public License 2", "GNU GPL 2"),
    "GPL-3.0": ("copyleft", "GNU General Public License 3", "GNU GPL 3"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License 3", "GNU AGPL 3"),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License 1.3"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-3.0": ("copyleft", "Creative Commons Attribution-ShareAlike 3.0"),
    "CC-BY-SA-4.0": ("copyleft", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC-BY-ND-4.0": (
        "no_derivatives",
        "Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain", "Unlicense"),
}
# The dates in the titles of the GNU licences.
_GNU_DATES = {
    "GPL-1.0": "February 1989",
    "GPL-2.0": "June 1991",
    "GPL-3.0": "29 June 2007",
    "LGPL-2.0": "June 1991",
    "LGPL-2.1": "February 1999",
    "LGPL-3.0": "29 June 2007",
    "AGPL-3.0": "19 November 2007",
    "GFDL-1.2": "November 2002",
    "GFDL-1.3": "3 November 2008",
}
_CC_4_LICENSES = [
    spdx for spdx in _LICENSES if spdx.startswith("CC-") and spdx.endswith("4.0")
]

# Sentences from the full licence texts and their standard file headers.
_SENTENCES = {
    "tag": ("License",),
    "spdx-tag": ("SPDX-License-Identifier",),
    OTHER_GRANT: ("Licensed under a proprietary license",),
    "reserved": ("All rights reserved",),
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    "mit-condition": (
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software",
    ),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ),
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer",
    ),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer in the documentation and/or other materials"
        " provided with the distribution",
    ),
    "bsd-endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written"
        " permission",
    ),
    "apache-grant": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License",
    ),
    "apache-definition": (
        '"License" shall mean the terms and conditions for use, reproduction, and distribution as'
        " defined by Sections 1 through 9 of this document",
    ),
    "zlib-grant": (
        "Permission is granted to anyone to use this software for any purpose, including commercial"
        " applications, and to alter it and redistribute it freely, subject to the following"
        " restrictions",
    ),
    "boost-title": ("Boost Software License - Version 1.0 - August 17th, 2003",),
    "epl-grant": (
        "The accompanying program is provided under the terms of this Eclipse Public License"
        ' ("Agreement")',
    ),
    "mpl-1.1-grant": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the"
        ' "License"); you may not use this file except in compliance with the License',
    ),
    "mpl-grant": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "unlicense-grant": (
        "This is free and unencumbered software released into the public domain",
    ),
    "dedication": (
        "This work is in the public domain",
        "This work is dedicated to the public domain",
        "Released into the public domain",
    ),
    "cc0-purpose": (
        "The laws of most jurisdictions throughout the world automatically confer exclusive"
        " Copyright and Related Rights (defined below) upon the creator and subsequent owner(s)"
        ' (each and all, an "owner") of an original work of authorship and/or a database (each, a'
        ' "Work")',
    ),
    "gnu-verbatim": (
        "Everyone is permitted to copy and distribute verbatim copies of this license document, but"
        " changing it is not allowed",
    ),
    **{
        f"title:{spdx}": (f"{_LICENSES[spdx][1]}, {date}",)
        for spdx, date in _GNU_DATES.items()
    },
    **{
        f"grant:{spdx}": (
            f"You can redistribute it and/or modify it under the terms of the {_LICENSES[spdx][1]}",
        )
        for spdx in _GNU_DATES
    },
    **{
        f"grant:{spdx}": (
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by"
            f" the terms and conditions of this {_LICENSES[spdx][1]} International Public License"
            ' ("Public License")',
        )
        for spdx in _CC_4_LICENSES
    },
    **{f"name:{spdx}": (spdx, *names) for spdx, (_, *names) in _LICENSES.items()},
    **{
        f"notice:{spdx}": tuple(f"Licensed under {name}" for name in (spdx, *names))
        for spdx, (_, *names) in _LICENSES.items()
    },
}

_BSD_SENTENCE_IDS = ("bsd-grant", "bsd-source", "bsd-binary")
_FULL_TEXT_RULES = (
    Rule("BSD-3-Clause", (*_BSD_SENTENCE_IDS, "bsd-endorsement")),
    Rule("BSD-2-Clause", _BSD_SENTENCE_IDS),
    Rule("MIT", ("mit-grant", "mit-condition")),
    Rule("ISC", ("isc-grant",)),
    Rule("Apache-2.0", ("apache-grant",)),
    Rule("Apache-2.0", ("apache-definition",)),
    Rule("Zlib", ("zlib-grant",)),
    Rule("BSL-1.0", ("boost-title",)),
    Rule("EPL-2.0", ("name:EPL-2.0", "epl-grant")),
    # The MPL-1.1 header lists the authors further down, followed by "all rights reserved".
    Rule("MPL-1.1", ("mpl-1.1-grant", "reserved"), gap=12),
    Rule("MPL-1.1", ("mpl-1.1-grant",)),
    Rule("MPL-2.0", ("mpl-grant",)),
    Rule("CC0-1.0", ("cc0-purpose",)),
    Rule("Unlicense", ("unlicense-grant",)),
    *(Rule(spdx, (f"title:{spdx}", "gnu-verbatim"), gap=4) for spdx in _GNU_DATES),
    *(Rule(spdx, (f"grant:{spdx}",)) for spdx in (*_GNU_DATES, *_CC_4_LICENSES)),
)

COMMON_LICENSES = RuleBook(
    sentences=_SENTENCES,
    rules=(
        # "All rights reserved" in the heading of a licence text is not a separate proprietary claim.
        *(
            Rule(rule.license, ("reserved", *rule.sentences), rule.gap)
            for rule in _FULL_TEXT_RULES
        ),
        *_FULL_TEXT_RULES,
        *(Rule(spdx, (f"notice:{spdx}",)) for spdx in _LICENSES),
        *(Rule(spdx, ("tag", f"name:{spdx}"), gap=0) for spdx in _LICENSES),
        *(Rule(spdx, ("spdx-tag", f"name:{spdx}"), gap=0) for spdx in _LICENSES),
        Rule("Unknown", ("spdx-tag",)),
        Rule("Unknown", (OTHER_GRANT,)),
        Rule("Public-Domain", ("dedication",)),
        Rule("All-Rights-Reserved", ("reserved",)),
    ),
    categories={
        **{spdx: category for spdx, (category, *_) in _LICENSES.items()},
        "Unknown": "unknown",
        "Public-Domain": "public_domain",
        "All-Rights-Reserved": "proprietary",
    },
    cues=(
        "licen",
        "under",
        "reserved",
        "permi",
        "redistribut",
        "domain",
        "copyright",
        "spdx",
        "mozilla",
        "boost",
    ),
)
