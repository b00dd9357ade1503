"""Sentence patterns for license detection, and rules that identify a license from a sequence of matches.

Patterns match normalized sentences: lowercase words and numbers delimited by single spaces, in American spelling.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, NO_DERIVATIVES, NON_COMMERCIAL, PROPRIETARY = (
    CATEGORIES
)

# A sentence containing one of these is legal text even if no pattern matches it. A space matches any word separator.
LEGAL_TERMS = (
    *(
        "licens",
        "licenc",
        "copyright",
        "©",
        "rights",
        "permission",
        "redistribut",
        "warrant",
        "public domain",
    ),
    *(
        "endorse",
        "advertising materials",
        "misrepresented",
        "creative commons",
        "cc by",
        "cc0",
        "gpl",
    ),
    *("proprietary", "gfdl", "wtfpl"),
)
# After normalization, every known sentence without a legal term contains one of these keywords. They also occur in
# ordinary prose, so they count only if a pattern matches as well.
LICENSE_KEYWORDS = (
    *(
        "apache",
        "artistic",
        "bsd",
        "bsl",
        "cddl",
        "epl",
        "eupl",
        "mpl",
        "odbl",
        "ofl",
        "psf",
    ),
    *(
        "released under",
        "identifier",
        "permanent authorization",
        "releasing these examples",
    ),
    *(
        "as is without",
        "as is basis",
        "any express",
        "author disclaims",
        "received a copy",
    ),
)
# These qualify a license version but do not mark a sentence as legal text on their own, e.g. "needs Python 3 or later".
VERSION_QUALIFIERS = ("or-later", "only")


class LicenseRule(NamedTuple):
    """A rule that detects a license when the named sentence patterns match consecutively.

    A name ending in `?` is optional, and `...` is a wildcard for any sentences in the license body.
    """

    license: str
    category: str
    sentences: str


_LICENSED_UNDER_PATTERN = "(under|subject to|governed by|covered by|license|identifier|or|and)( the terms of)?( the| an?)?"
_VERSION_PREFIX_PATTERN = "(version |v ?)?"
_FSF_ATTRIBUTION_PATTERN = (
    "( [al]?gpl| gfdl)?( as published by the free software foundation)?( either)?"
)

# GNU license families, each with a pattern for its long and short names, and its versions.
_GNU_FAMILIES = {
    "AGPL": ("(affero (general public license|gpl)|agpl)", ("3.0",)),
    "LGPL": (
        "((lesser|library) (general public license|gpl)|lgpl)",
        ("2.1", "2.0", "3.0"),
    ),
    "GPL": (
        "(?<!affero |lesser |library )(general public license|gpl)",
        ("1.0", "2.0", "3.0"),
    ),
    "GFDL": ("(free documentation license|gfdl)", ("1.1", "1.2", "1.3")),
}
_GNU_LICENSE_IDS = [
    f"{family}-{version}"
    for family, (_, versions) in _GNU_FAMILIES.items()
    for version in versions
]
# Other licenses that are referenced by name and version.
_VERSIONED_LICENSES = {
    "Apache": (
        PERMISSIVE,
        f"apache( software)? license|{_LICENSED_UNDER_PATTERN} apache",
        ("1.1", "2.0"),
    ),
    "Artistic": (
        PERMISSIVE,
        f"artistic license|{_LICENSED_UNDER_PATTERN} artistic",
        ("1.0", "2.0"),
    ),
    "CDDL": (
        COPYLEFT,
        "common development and distribution license|cddl",
        ("1.0", "1.1"),
    ),
    "EPL": (COPYLEFT, "eclipse public license|epl", ("1.0", "2.0")),
    "EUPL": (COPYLEFT, "european union public license|eupl", ("1.1", "1.2")),
    "MPL": (COPYLEFT, "mozilla public license|mpl", ("1.1", "2.0")),
    "ODbL": (COPYLEFT, "open database license|odbl", ("1.0",)),
    "OFL": (COPYLEFT, "open font license|ofl", ("1.1",)),
}
# The conditions that a Creative Commons license can add to attribution, and their combinations.
_CC_CONDITION_PATTERNS = {
    "NC": "(nc|non ?commercial)",
    "SA": "(sa|share ?alike)",
    "ND": "(nd|no ?deriv(s|atives))",
}
_CC_LICENSE_CATEGORIES = {
    "CC-BY-NC-SA": NON_COMMERCIAL,
    "CC-BY-NC-ND": NON_COMMERCIAL,
    "CC-BY-NC": NON_COMMERCIAL,
    "CC-BY-ND": NO_DERIVATIVES,
    "CC-BY-SA": COPYLEFT,
    "CC-BY": PERMISSIVE,
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return (
        f"{_VERSION_PREFIX_PATTERN}{major}( 0)?(?! [1-9] )"
        if minor == "0"
        else f"{_VERSION_PREFIX_PATTERN}{major} {minor}"
    )


def _gnu_name_pattern(name: str, version: str) -> str:
    return f"{name}{_FSF_ATTRIBUTION_PATTERN} ?{_version_pattern(version)}|version {_version_pattern(version)} of the( gnu)? {name}"


def _cc_name_pattern(name: str) -> str:
    conditions = "".join(
        f" {_CC_CONDITION_PATTERNS[condition]}" for condition in name.split("-")[2:]
    )
    prefix = "(cc by|creative commons (attribution|by)|creativecommons org licenses by)"
    return f"{prefix}{conditions}(?! ({'|'.join(_CC_CONDITION_PATTERNS.values())}) )"


# Patterns for sentences that name a license explicitly, keyed by SPDX identifier. Unversioned names map to the family.
_LICENSE_NAME_PATTERNS = {
    "MIT": (
        PERMISSIVE,
        "(mit|expat)( style)? license|(licensed under|released under|license|identifier)( the)? mit",
    ),
    "BSD-2-Clause": (PERMISSIVE, "bsd 2 clause|(2 clause|simplified) bsd"),
    "BSD-3-Clause": (
        PERMISSIVE,
        "bsd 3 clause|(3 clause|new|revised|modified) bsd license",
    ),
    "ISC": (PERMISSIVE, "isc license|(licensed under|license|identifier) isc"),
    "Zlib": (PERMISSIVE, "zlib license|(licensed under|license|identifier) zlib"),
    "BSL-1.0": (PERMISSIVE, "boost software license|bsl 1 0"),
    "PSF-2.0": (
        PERMISSIVE,
        f"python software foundation license|psf( license)? {_version_pattern('2.0')}",
    ),
    "Artistic": (PERMISSIVE, f"artistic license(?! {_VERSION_PREFIX_PATTERN}[12] )"),
    "WTFPL": (PERMISSIVE, "wtfpl"),
    "CC0-1.0": (PUBLIC_DOMAIN, "cc0|creative commons zero"),
    "Unlicense": (
        PUBLIC_DOMAIN,
        f"{_LICENSED_UNDER_PATTERN} unlicense|unencumbered software released into the public domain",
    ),
    "LicenseRef-Public-Domain": (
        PUBLIC_DOMAIN,
        "(is|are|placed|released|dedicated) (in|into|to) the public domain",
    ),
    **{
        f"{family}-{version}": (category, f"({name}) {_version_pattern(version)}")
        for family, (category, name, versions) in _VERSIONED_LICENSES.items()
        for version in versions
    },
    **{
        f"{family}-{version}": (COPYLEFT, _gnu_name_pattern(name, version))
        for family, (name, versions) in _GNU_FAMILIES.items()
        for version in versions
    },
    **{
        family: (
            COPYLEFT,
            f"{_LICENSED_UNDER_PATTERN}( gnu)? {name}(?!{_FSF_ATTRIBUTION_PATTERN} {_VERSION_PREFIX_PATTERN}[0-9])",
        )
        for family, (name, _) in _GNU_FAMILIES.items()
    },
    **{
        f"{name}-{version}": (
            category,
            f"{_cc_name_pattern(name)}( license)? {_version_pattern(version)}",
        )
        for name, category in _CC_LICENSE_CATEGORIES.items()
        for version in _CC_VERSIONS
    },
    **{
        name: (
            category,
            f"{_cc_name_pattern(name)}(?!( license)? {_VERSION_PREFIX_PATTERN}[234] )",
        )
        for name, category in _CC_LICENSE_CATEGORIES.items()
    },
}

# Patterns for clauses of licenses quoted in full without being named, and for sentences that claim or withhold rights.
_CLAUSE_PATTERNS = {
    "copyright": "copyright( c)? [0-9]{4}",
    "rights-reserved": "all rights reserved",
    "confidential": "proprietary and confidential|confidential and proprietary",
    "no-copying": "(may|must|shall)( not)? be (reproduced|copied) .{0,200}without .{0,40}permission",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc-grant": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee",
    "isc-notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "gnu-opening": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "gnu-closing": "hereby disclaims all copyright interest|how to apply and follow the gnu a?gpl"
    "|is permanent authorization for you to choose that version|releasing these examples in parallel",
    "mpl-secondary": "secondary license means either",
    "or-later": "(?<=[0-9] )(of the license )?or( at your option)?( any)? (later|newer)",
    "only": "(?<=[0-9] )(of the license )?only",
    "as-is": "as is (basis )?(without|and any express|and the author disclaims)|without any warranty",
    "see-license": "see the .{0,40}license for|received a copy of the|(copy of|compliance with) the license",
}

SENTENCE_PATTERNS = {
    **_CLAUSE_PATTERNS,
    **{name: pattern for name, (_, pattern) in _LICENSE_NAME_PATTERNS.items()},
}

# Reserves only the rights that no license grants, so it does not determine the category if another rule matched.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Earlier rules consume the sentences they match, so longer sequences come before the ones they contain.
LICENSE_RULES = (
    # A full license text mentions other licenses and includes sample notices without granting any of them.
    *(
        LicenseRule(name, COPYLEFT, f"{name} copyright? gnu-opening ... gnu-closing")
        for name in _GNU_LICENSE_IDS
    ),
    LicenseRule("MPL-2.0", COPYLEFT, "mpl-secondary GPL-2.0 LGPL-2.1 AGPL-3.0"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "Unlicense LicenseRef-Public-Domain"),
    *(
        LicenseRule(f"{name}-or-later", COPYLEFT, f"{name} or-later")
        for name in _GNU_LICENSE_IDS
    ),
    *(
        LicenseRule(f"{name}-only", COPYLEFT, f"{name} only")
        for name in _GNU_LICENSE_IDS
    ),
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "rights-reserved? bsd-grant bsd-source bsd-binary bsd-advertising",
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        "rights-reserved? bsd-grant bsd-source bsd-binary bsd-endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", PERMISSIVE, "rights-reserved? bsd-grant bsd-source bsd-binary"
    ),
    LicenseRule("MIT", PERMISSIVE, "rights-reserved? mit-grant mit-notice"),
    LicenseRule("MIT-0", PERMISSIVE, "mit-grant as-is"),
    LicenseRule("MIT", PERMISSIVE, "mit-grant"),
    LicenseRule("ISC", PERMISSIVE, "isc-grant isc-notice"),
    LicenseRule("0BSD", PERMISSIVE, "isc-grant as-is"),
    LicenseRule("Zlib", PERMISSIVE, "zlib-grant zlib-origin"),
    *(
        LicenseRule(name, category, name)
        for name, (category, _) in _LICENSE_NAME_PATTERNS.items()
    ),
    LicenseRule("LicenseRef-Proprietary", PROPRIETARY, "confidential"),
    LicenseRule("LicenseRef-Proprietary", PROPRIETARY, "rights-reserved? no-copying"),
    LicenseRule(RIGHTS_RESERVED, PROPRIETARY, "rights-reserved"),
)
