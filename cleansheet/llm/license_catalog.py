"""Licence sentence patterns, and the rules that identify licences from sequences of matched sentences.

Sentence patterns match normalised text: lower-case words, digits and version numbers, separated by single spaces.
"""

from __future__ import annotations

from dataclasses import dataclass

CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)
"""Licence categories, ordered from least to most restrictive."""

LEGAL_STEMS = (
    "licen, copyright, ©, rights reserved, public domain, creative commons, gpl, permission, redistribut, warrant, "
    "advertising, misrepresented, released under, distributed under, published under, provided under, available under"
).split(", ")
"""Keyword prefilter: only texts and sentences containing one of these stems are scanned."""


@dataclass(frozen=True)
class LicenseRule:
    """A licence and the consecutive sentence ids that identify it. A ``?`` suffix makes an id optional."""

    license: str
    category: str
    sentences: str


_GRANT = (
    r"(?:(?:licensed|released|distributed|published|provided|available|modify it)(?: to you)? under"
    r"|licenses this file to you under|subject to|governed by|spdx license identifier|^license)"
    r" (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version | v ?|v| )"
_CC_BY = "(?:cc by|creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"

# Licences that a single sentence can grant, as (SPDX id, category, name pattern). Longer names come first.
_NAMED_LICENSES = (
    ("AGPL-3.0", "copyleft", f"(?:gnu )?(?:affero general public|agpl){_VERSION}3"),
    (
        "LGPL-3.0",
        "weak-copyleft",
        f"(?:gnu )?(?:lesser general public|lgpl){_VERSION}3",
    ),
    (
        "LGPL-2.1",
        "weak-copyleft",
        rf"(?:gnu )?(?:lesser general public|lgpl){_VERSION}2\.1",
    ),
    ("GPL-3.0", "copyleft", f"(?:gnu )?(?:general public|gpl){_VERSION}3"),
    ("GPL-2.0", "copyleft", f"(?:gnu )?(?:general public|gpl){_VERSION}2"),
    ("GPL", "copyleft", "(?:gnu )?(?:general public license|gpl)"),
    ("MPL-2.0", "weak-copyleft", f"(?:mozilla public|mpl){_VERSION}2"),
    ("EPL-2.0", "weak-copyleft", f"(?:eclipse public|epl){_VERSION}2"),
    ("Apache-2.0", "permissive", f"apache{_VERSION}2"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    *(
        (f"CC-BY{terms}-{version}.0", category, f"{_CC_BY}{pattern}{_VERSION}{version}")
        for terms, category, pattern in (
            ("-NC-SA", "restricted", _NC + _SA),
            ("-NC-ND", "restricted", _NC + _ND),
            ("-NC", "restricted", _NC),
            ("-ND", "restricted", _ND),
            ("-SA", "copyleft", _SA),
            ("", "permissive", ""),
        )
        for version in (4, 3)
    ),
    ("CC0-1.0", "public-domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public-domain", "unlicense"),
)

_ANY_LICENSE_NAME = f"(?:{'|'.join(pattern for _, _, pattern in _NAMED_LICENSES)})"

# Multi-licensing: a conjunction between a granted licence and another licence name, which also counts as granted.
_ALSO = (
    rf"(?:and or|and|or)(?: under)?(?: the)?(?= {_ANY_LICENSE_NAME}\b(?! compatible))"
    rf"(?<={_GRANT}{_ANY_LICENSE_NAME}[a-z0-9. ]{{1,200}})"
)

SENTENCES = {
    "DENIAL": rf"(?:not|never|no longer) (?:be |been )?{_GRANT}[a-z]+",
    "ALSO": _ALSO,
    **{
        f"GRANTS_{name.upper()}": f"(?:{_GRANT}|(?<=<ALSO> )){pattern}"
        for name, _, pattern in _NAMED_LICENSES
    },
    "OR_LATER": "or (?:at your option )?(?:any )?later",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "the above copyright notice and this permission notice (?:[a-z]+ ){0,5}shall be included",
    "ISC_GRANT": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "UNLICENSE_GRANT": "free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": "(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "NO_WARRANTY": "provided (?:[a-z]+ ){0,8}as is|as is basis|without (?:any )?warrant(?:y|ies)",
    "LICENSE_COPY": "(?:obtain|received) a copy of the (?:[a-z]+ ){0,5}license",
    "SEE_LICENSE": "see the (?:[a-z]+ ){0,5}license (?:file )?for",
    "COPYRIGHT": "copyright (?:c |copyright )?[0-9]{4}",
    "RIGHTS_RESERVED": "all rights reserved",
}
"""Regex patterns keyed by sentence id. Earlier patterns take precedence where matches overlap."""

RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT?",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    LicenseRule("MIT", "permissive", "MIT_GRANT MIT_NOTICE"),
    LicenseRule("MIT-0", "permissive", "MIT_GRANT NO_WARRANTY"),
    LicenseRule("ISC", "permissive", "ISC_GRANT NO_WARRANTY?"),
    LicenseRule("Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN"),
    LicenseRule("Unlicense", "public-domain", "UNLICENSE_GRANT"),
    *(
        LicenseRule(f"{name}-or-later", category, f"GRANTS_{name.upper()} OR_LATER")
        for name, category, _ in _NAMED_LICENSES
        if "GPL-" in name
    ),
    *(
        LicenseRule(name, category, f"GRANTS_{name.upper()}")
        for name, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("Public-Domain", "public-domain", "PUBLIC_DOMAIN"),
    LicenseRule("All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED"),
)
"""Applied in order. A rule consumes the sentences it matches, so longer rules must precede their prefixes."""

PREAMBLE = "RIGHTS_RESERVED?"
"""Optional prefix consumed by every rule: "all rights reserved" directly before a licence is just boilerplate."""
