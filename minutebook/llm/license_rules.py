"""Licence sentence patterns and the ordered rules that map them to licences.

Patterns match normalised sentences: lowercased, with "licence" spelled "license" and all punctuation except dots in
version numbers collapsed to single spaces. The wording comes from each licence's text or standard notice.
"""

from __future__ import annotations

from typing import NamedTuple

_GRANT = (
    r"(?:(?:licensed|released|distributed|available|published|provided|offered|shared|modify it)(?: \w+){0,4} under"
    r"|under the terms|governed by|covered by|subject to|spdx license identifier|^license)(?: [\w.]+){0,16}? "
)


def _grant_pattern(name_pattern: str) -> str:
    return rf"{_GRANT}(?:{name_pattern})\b"


def _version_pattern(version: str) -> str:
    major, _, minor = version.partition(".")
    return (
        rf" ?(?:version |v ?)?{major}"
        + (r"(?:\.0)?" if minor == "0" else rf"\.{minor}")
        + r"(?![.\d])"
    )


def _family_patterns(
    name: str, name_pattern: str, versions: tuple[str, ...]
) -> dict[str, str]:
    """Return a grant pattern for each version of a licence, followed by one that matches any version."""
    template = r"(?:{0})(?:(?: [a-z]+){{0,12}}(?= version))?{1}|version{1} of(?: [a-z]+){{0,2}} (?:{0})"
    versioned = {
        f"{name}-{version}": _grant_pattern(
            template.format(name_pattern, _version_pattern(version))
        )
        for version in versions
    }
    return versioned | {name: _grant_pattern(rf"(?:{name_pattern})(?:v?\d)?")}


_GNU_NAMES = {
    "AGPL": (r"affero general public license|agpl", ("3.0",)),
    "LGPL": (r"(?:lesser|library) general public license|lgpl", ("2.0", "2.1", "3.0")),
    "GPL": (r"(?<!affero |lesser |library )general public license|gpl", ("2.0", "3.0")),
    "GFDL": (r"free documentation license|gfdl", ("1.2", "1.3")),
}
_CREATIVE_COMMONS_TERMS = {
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv\\w*(?: works)?",
    "SA": "sa|share ?alike",
}
_CREATIVE_COMMONS_KINDS = {
    "CC-BY": "permissive",
    "CC-BY-SA": "copyleft",
    "CC-BY-ND": "restricted",
    "CC-BY-NC": "restricted",
    "CC-BY-NC-SA": "restricted",
    "CC-BY-NC-ND": "restricted",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _creative_commons_pattern(name: str) -> str:
    terms = "".join(
        f" (?:{_CREATIVE_COMMONS_TERMS[term]})" for term in name.split("-")[2:]
    )
    any_term = "|".join(_CREATIVE_COMMONS_TERMS.values())
    return rf"(?:cc by|creative commons (?:by|attribution)){terms}(?! (?:{any_term})\b)"


# Versioned licence families: name -> (kind, name pattern, versions).
_FAMILIES = {name: ("copyleft", *spec) for name, spec in _GNU_NAMES.items()} | {
    name: (kind, _creative_commons_pattern(name), _CREATIVE_COMMONS_VERSIONS)
    for name, kind in _CREATIVE_COMMONS_KINDS.items()
}

# Patterns by sentence identifier. A sentence is tagged with every matching identifier, in this order.
SENTENCE_PATTERNS = {
    "Denial": r"\b(?:not|never|no longer|isn t)(?: be| been)? "
    r"(?:licensed|released|distributed|available|covered) (?:under|by)\b",
    "Copyright": r"\bcopyright (?:c |copyright )?\d{4}\b",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"the above copyright notice and this permission notice(?: \w+){0,5} shall be included",
    "IscGrant": r"permission to use copy modify and(?: or)? distribute this software "
    r"for any purpose with or without fee",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": r"redistributions of source code must retain",
    "BsdBinary": r"redistributions in binary form must reproduce",
    "BsdAdvertising": r"all advertising materials mentioning features",
    "BsdEndorsement": r"be used to endorse or promote products",
    "UnlicenseGrant": r"free and unencumbered software released into the public domain",
    "MIT": _grant_pattern("mit(?= license| style| or | and |$)|expat license"),
    "ISC": _grant_pattern("isc"),
    "Unlicense": _grant_pattern("unlicense"),
    "BSD-2-Clause": _grant_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": _grant_pattern(
        "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd"
    ),
    "Apache-2.0": _grant_pattern(
        "apache(?: software)?(?: license)?" + _version_pattern("2.0")
    ),
    "MPL-2.0": _grant_pattern(
        "(?:mozilla public license|mpl)" + _version_pattern("2.0")
    ),
    "EPL-2.0": _grant_pattern(
        "(?:eclipse public license|epl)" + _version_pattern("2.0")
    ),
    "CC0-1.0": _grant_pattern("cc0|creative commons zero"),
    **dict(
        entry
        for name, (_, *spec) in _FAMILIES.items()
        for entry in _family_patterns(name, *spec).items()
    ),
    "OrLater": r"\d or later\b|\bany later version\b",
    "PublicDomain": r"\b(?:released|placed|dedicated) (?:in|into|to) the public domain\b",
    "OtherGrant": r"\blicensed(?: to you)? under\b|\bspdx license identifier\b",
    "RightsReserved": r"\ball rights reserved\b",
}


class LicenseRule(NamedTuple):
    """A licence detection rule. `sequence` is a regex over sentence identifiers, each followed by one space."""

    license: str
    kind: str
    sequence: str


def _build_named_rules(kind: str, *names: str) -> list[LicenseRule]:
    return [LicenseRule(name, kind, f"{name} ") for name in names]


def _build_versioned_rules(
    name: str, kind: str, versions: tuple[str, ...]
) -> list[LicenseRule]:
    """Build "or later" (GNU only), exact and unversioned rules. A sentence resolves to the oldest version it grants."""
    patterns = {
        f"{name}-{version}": rf"{name}-{version} (?:{name}-[\d.]+ )*{name} "
        for version in versions
    }
    or_later_rules = [
        LicenseRule(
            f"{license_id}-or-later", kind, rf"{pattern}(?=(?:[^ .]\S* )*OrLater )"
        )
        for license_id, pattern in patterns.items()
    ]
    exact_rules = [
        LicenseRule(license_id, kind, pattern)
        for license_id, pattern in patterns.items()
    ]
    return [
        *(or_later_rules if name in _GNU_NAMES else []),
        *exact_rules,
        *_build_named_rules(kind, name),
    ]


# The sentences of a licence text must be consecutive; "." marks a sentence boundary.
_OPTIONAL_SEPARATOR = r"(?:\. )?"
_BSD_CLAUSES = (
    f"BsdGrant {_OPTIONAL_SEPARATOR}BsdSource {_OPTIONAL_SEPARATOR}BsdBinary "
)

# Rules are applied in order. Each consumes the identifiers it matches, so later rules cannot reuse them.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_CLAUSES}{_OPTIONAL_SEPARATOR}BsdAdvertising {_OPTIONAL_SEPARATOR}BsdEndorsement ",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_CLAUSES}{_OPTIONAL_SEPARATOR}BsdEndorsement ",
    ),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", f"MitGrant {_OPTIONAL_SEPARATOR}MitNotice "),
    LicenseRule("MIT-0", "permissive", "MitGrant "),
    LicenseRule("ISC", "permissive", "IscGrant "),
    LicenseRule("Unlicense", "permissive", "UnlicenseGrant (?:PublicDomain )?"),
    *_build_named_rules(
        "permissive",
        "MIT",
        "ISC",
        "Unlicense",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Apache-2.0",
        "CC0-1.0",
    ),
    *_build_named_rules("copyleft", "MPL-2.0", "EPL-2.0"),
    *(
        rule
        for name, (kind, _, versions) in _FAMILIES.items()
        for rule in _build_versioned_rules(name, kind, versions)
    ),
    LicenseRule("public-domain", "permissive", "PublicDomain "),
)

# Used only if no rule above matches, because many licence texts say "all rights reserved" before granting rights.
FALLBACK_RULES = (
    LicenseRule("all-rights-reserved", "proprietary", "RightsReserved "),
    LicenseRule("unknown", "unknown", "(?:OtherGrant|BsdGrant) "),
)

# Ordered from least to most restrictive.
KINDS = ("none", "permissive", "copyleft", "restricted", "unknown", "proprietary")

# Prefilter keywords: every known licence sentence contains at least one.
KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "permission",
    "redistribution",
    "advertising",
    "endorse",
    "domain",
    "released",
    "distributed",
    "available",
    "published",
    "provided",
    "offered",
    "shared",
    "terms",
    "governed",
    "covered",
    "subject",
)
