"""Sentence patterns and rules for licence detection.

Patterns are matched against normalised sentences: lowercased, with "licence" replaced by "license", copyright signs
replaced by "copyright", and a space inserted between a letter and a following digit. Each run of other characters
becomes one space, and both ends are padded with a space. For example, "GPLv3.0" becomes " gplv 3 0 ".
"""

from collections.abc import Iterator
from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Keyword prefilter. Every known sentence matches it after lowercasing and before normalisation.
CUE_PATTERN = r"licen[cs]|under|copyright|©|\(c\)|reserved|permi|distribut|warrant|advertis|endorse|misrepresent|domain"


class LicenseRule(NamedTuple):
    """Maps an ordered sequence of sentence IDs to a licence, named by its SPDX identifier if it has one."""

    license: str
    category: str
    sentences: tuple[str, ...]


def _version_pattern(version: str) -> str:
    """Build a regex for ``version`` following a licence name, with no other number or name in between."""
    filler_words = "license|licenses|the|as|published|by|free|software|foundation|either|only|gnu|[al]?gpl|mpl|epl"
    return rf"v?(?: (?:{filler_words})){{0,12}}(?: version| ver| v)? {version}"


_GPL = "(?<!lesser |library |affero )(?:general public license|gpl)"
_LGPL = "(?:(?:lesser|library) (?:general public license|gpl)|lgpl)"
_AGPL = "(?:affero (?:general public license|gpl)|agpl)"
_CC_BY = "(?:cc by|creative commons (?:by|attribution)|creativecommons org licenses by)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:s|atives))"
_SA = "(?:sa|share ?alike)"

# Licences that a single sentence can grant by name, mapped to (category, name pattern).
_NAMED_LICENSES = {
    "AGPL-3.0": ("copyleft", _AGPL + _version_pattern("3")),
    "LGPL-3.0": ("copyleft", _LGPL + _version_pattern("3")),
    "LGPL-2.1": ("copyleft", _LGPL + _version_pattern("2 1")),
    "GPL-3.0": ("copyleft", _GPL + _version_pattern("3")),
    "GPL-2.0": ("copyleft", _GPL + _version_pattern("2")),
    "GPL-1.0-or-later": ("copyleft", f"{_GPL}(?!{_version_pattern('[23]')} )"),
    "MPL-2.0": ("copyleft", "(?:mozilla public license|mpl)" + _version_pattern("2")),
    "EPL-2.0": ("copyleft", "(?:eclipse public license|epl)" + _version_pattern("2")),
    "GFDL-1.3": (
        "copyleft",
        "(?:free documentation license|gfdl)" + _version_pattern("1 3"),
    ),
    "Apache-2.0": ("permissive", "apache" + _version_pattern("2")),
    "MIT": ("permissive", "mit(?! 0 )"),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "ISC": ("permissive", "isc"),
    "BSL-1.0": ("permissive", "(?:boost software license|bsl 1 0)"),
    "CC-BY-NC-ND": ("non_commercial", f"{_CC_BY} {_NC} {_ND}"),
    "CC-BY-NC-SA": ("non_commercial", f"{_CC_BY} {_NC} {_SA}"),
    "CC-BY-NC": ("non_commercial", f"{_CC_BY} {_NC}(?! (?:{_ND}|{_SA}) )"),
    "CC-BY-ND": ("no_derivatives", f"{_CC_BY} {_ND}"),
    "CC-BY-SA": ("copyleft", f"{_CC_BY} {_SA}"),
    "CC-BY": ("permissive", f"{_CC_BY}(?! (?:{_NC}|{_ND}|{_SA}) )"),
    "CC0-1.0": ("public_domain", "(?:cc 0|creative commons zero)"),
    "Unlicense": ("public_domain", "unlicense"),
}

# Patterns for qualifiers that may follow a licence name, keyed by the suffix they add to the SPDX identifier.
_CREATIVE_COMMONS_VERSIONS = {
    version: _version_pattern(version.replace(".", " "))
    for version in ("4.0", "3.0", "2.0")
}
_GNU_OPTIONS = {
    "or-later": "(?: 0)?(?: of the license)? or(?: at your option)?(?: any)? (?:later|newer)",
    "only": "(?: 0)?(?: of the license)? only",
}
_VARIANTS = {
    **{
        name: _CREATIVE_COMMONS_VERSIONS
        for name in _NAMED_LICENSES
        if name.startswith("CC-BY")
    },
    **dict.fromkeys(
        ("AGPL-3.0", "LGPL-3.0", "LGPL-2.1", "GPL-3.0", "GPL-2.0", "GFDL-1.3"),
        _GNU_OPTIONS,
    ),
}

# Matches the text before the licence name in a grant: a non-negated verb or a label.
_GRANT = (
    r"(?:(?<!not |never |no longer |n t )(?:licensed|relicensed|released|distributed|published|available|provided"
    r"|redistribute it and or modify it|modify this document) under|subject to the terms of|governed by"
    r"|spdx license identifier|(?<=^ )license(?! [a-z]+ (?:is|are|was) ))(?: [a-z0-9]+){0,12}?"
)


def _iter_grant_patterns() -> Iterator[tuple[str, str]]:
    """Yield (ID, pattern) pairs. Variants directly follow their grant, since one sentence can name several licences."""
    for name, (_, name_pattern) in _NAMED_LICENSES.items():
        yield f"grant:{name}", f"{_GRANT} {name_pattern}"
        for suffix, variant_pattern in _VARIANTS.get(name, {}).items():
            yield f"variant:{name}-{suffix}", name_pattern + variant_pattern


# Key phrases that identify the sentences of well-known licence texts, in the order they appear in those texts.
SENTENCE_PATTERNS = {
    "copyright": r"copyright(?: copyright)? \d{4}",
    "reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "isc_notice": "provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "as_is": "software is provided .{0,80}as is .{0,60}warrant(?:y|ies)",
    **dict(_iter_grant_patterns()),
}

# Order matters: a rule consumes the sentences it matches, so longer rules must precede the shorter ones they contain.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", ("bsd_grant", "bsd_source", "bsd_binary")
    ),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "as_is")),
    LicenseRule("ISC", "permissive", ("isc_grant", "isc_notice")),
    LicenseRule("0BSD", "permissive", ("isc_grant", "as_is")),
    LicenseRule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    LicenseRule("Unlicense", "public_domain", ("unencumbered", "dedication")),
    *(
        LicenseRule(
            f"{name}-{suffix}", category, (f"grant:{name}", f"variant:{name}-{suffix}")
        )
        for name, (category, _) in _NAMED_LICENSES.items()
        for suffix in _VARIANTS.get(name, {})
    ),
    *(
        LicenseRule(name, category, (f"grant:{name}",))
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("Public-Domain", "public_domain", ("dedication",)),
    LicenseRule("All-Rights-Reserved", "proprietary", ("reserved",)),
)
