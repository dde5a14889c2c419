"""Patterns for known licence sentences, and the sentence sequences that identify each licence.

Patterns are matched against normalised sentences: lower case, American spelling, and single spaces in place of all
punctuation, so that "Version 2.0," becomes "version 2 0". The wording comes from the licences' public notices.
"""

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """A rule that identifies a licence by a sequence of consecutive sentence identifiers."""

    licence: str
    category: str
    sentences: tuple[str, ...]


# Ordered from most to least restrictive.
CATEGORIES = (
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)
ALL_RIGHTS_RESERVED = "all_rights_reserved"

_LICENSED_UNDER_PATTERN = (
    r"(?<!not |never |longer |n t )(?:licensed|released|distributed|published|available|provided|modify it)"
    r"(?: to you)? under (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_SPDX_PREFIX = "spdx license identifier "
_FSF_SUFFIX_PATTERN = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
)
_CREATIVE_COMMONS_PATTERN = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_SA = "(?:sa|share ?alike)"


def _version_pattern(version: str) -> str:
    major, _, minor = version.partition(".")
    return f" ?(?:version |v ?)?{major}" + (
        "(?: 0|(?! [1-9]\\b))" if minor == "0" else f" {minor}"
    )


def _gnu_pattern(variant: str, abbreviation: str) -> str:
    return f"(?:gnu {variant}general public license|(?:gnu )?{abbreviation}){_FSF_SUFFIX_PATTERN}"


_CREATIVE_COMMONS_TERMS = {
    "CC-BY-NC-SA": ("noncommercial", f"{_CREATIVE_COMMONS_PATTERN} {_NC} {_SA}"),
    "CC-BY-NC-ND": ("noncommercial", f"{_CREATIVE_COMMONS_PATTERN} {_NC} {_ND}"),
    "CC-BY-NC": ("noncommercial", f"{_CREATIVE_COMMONS_PATTERN} {_NC}"),
    "CC-BY-ND": ("no_derivatives", f"{_CREATIVE_COMMONS_PATTERN} {_ND}"),
    "CC-BY-SA": ("copyleft", f"{_CREATIVE_COMMONS_PATTERN} {_SA}"),
    "CC-BY": ("permissive", _CREATIVE_COMMONS_PATTERN),
}

# Licences that a single sentence can grant by name, as identifier -> (category, name pattern). Longer names come first.
_NAMED_LICENCES = {
    "AGPL-3.0": ("copyleft", _gnu_pattern("affero ", "agpl") + _version_pattern("3.0")),
    "LGPL-3.0": (
        "weak_copyleft",
        _gnu_pattern("lesser ", "lgpl") + _version_pattern("3.0"),
    ),
    "LGPL-2.1": (
        "weak_copyleft",
        _gnu_pattern("lesser ", "lgpl") + _version_pattern("2.1"),
    ),
    "GPL-3.0": ("copyleft", _gnu_pattern("", "gpl") + _version_pattern("3.0")),
    "GPL-2.0": ("copyleft", _gnu_pattern("", "gpl") + _version_pattern("2.0")),
    "GPL": ("copyleft", _gnu_pattern("", "gpl")),
    "MPL-2.0": (
        "weak_copyleft",
        "(?:mozilla public license|mpl)" + _version_pattern("2.0"),
    ),
    "EPL-2.0": (
        "weak_copyleft",
        "(?:eclipse public license|epl)" + _version_pattern("2.0"),
    ),
    "Apache-2.0": (
        "permissive",
        "apache(?: software)?(?: license)?" + _version_pattern("2.0"),
    ),
    "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "CC0-1.0": ("public_domain", "(?:cc0|creative commons zero)"),
    "Unlicense": ("public_domain", "unlicense"),
    **{
        f"{licence}{suffix}": (category, pattern + version)
        for licence, (category, pattern) in _CREATIVE_COMMONS_TERMS.items()
        for suffix, version in (
            ("-4.0", _version_pattern("4.0")),
            ("-3.0", _version_pattern("3.0")),
            ("", ""),
        )
    },
}

# A sentence gets the identifier of the first pattern it matches.
SENTENCE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "as_is": "(?:the|this) software is provided(?: by [a-z0-9 ]{1,80}?)? as is",
    "mpl_notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "public_domain": "(?<!not |never )(?:dedicated to|released into|placed in|work is in) the public domain",
    **{
        f"names_{licence}": f"(?:{_LICENSED_UNDER_PATTERN}|{_SPDX_PREFIX}){pattern}"
        for licence, (_, pattern) in _NAMED_LICENCES.items()
    },
    ALL_RIGHTS_RESERVED: "(?<!not )all rights reserved",
}

# Pre-filter: only sentences containing one of these stems are normalised and matched.
LEGAL_STEMS = (
    "licen",
    "right",
    "software",
    "distribut",
    "release",
    "publi",
    "available",
    "provided",
    "modify",
)

# Words that begin a new sentence at the start of a line, even if the previous line has no full stop.
SENTENCE_START_KEYWORDS = (
    "All rights",
    "Copyright",
    "Licensed",
    "Permission",
    "Redistribution",
    "Released",
    "SPDX",
    "This",
)

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising"),
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement", "as_is"),
    ),
    LicenceRule(
        "BSD-2-Clause", "permissive", ("bsd_grant", "bsd_source", "bsd_binary", "as_is")
    ),
    LicenceRule("MIT", "permissive", ("mit_grant", "mit_notice", "as_is")),
    LicenceRule("MIT-0", "permissive", ("mit_grant", "as_is")),
    LicenceRule("ISC", "permissive", ("isc_grant", "as_is")),
    LicenceRule("MPL-2.0", "weak_copyleft", ("mpl_notice",)),
    LicenceRule("Unlicense", "public_domain", ("unlicense_grant",)),
    LicenceRule("Public-Domain", "public_domain", ("public_domain",)),
    *(
        LicenceRule(licence, category, (f"names_{licence}",))
        for licence, (category, _) in _NAMED_LICENCES.items()
    ),
)
