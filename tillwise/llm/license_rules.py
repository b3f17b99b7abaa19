"""Licence sentence patterns, and the rules that map sequences of them to licences.

Patterns are matched against normalised sentences: lowercased, with "license" spelt with an s and each run of
non-alphanumeric characters replaced by a single space, so "Version 2.0" becomes "version 2 0".
"""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)

# Substrings used to prefilter sentences. Every known licence sentence contains at least one.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "redistribut",
    "endorse",
    "domain",
    "commons",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
)

_GRANT_PATTERN = (
    r"(?:(?:licensed|released|distributed|published|available|provided|covered|governed|modify it) (?:under|by)"
    r"|under the terms of|subject to the terms of|^license|spdx license identifier)(?: \w+){0,12}? "
)
_VERSION_PATTERN = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_CC_BY_PATTERN = r"(?:cc by|creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_ND = r" (?:nd|no ?deriv\w*)"
_SA = " (?:sa|share ?alike)"
_GPL_PATTERN = r"(?<!lesser )(?<!library )(?<!affero )(?:general public license|gpl)"

# Maps each sentence id to its regex pattern.
SENTENCE_PATTERNS = {
    "denial": r"\b(?:not|never|no longer) (?=(?:licensed|released|distributed|available|covered) (?:under|by))",
    "copyright": r"\bcopyright (?:c )?\d{4}\b",
    "rights_reserved": r"\ball rights reserved\b",
    "public_domain": r"\b(?:released|dedicated|placed|work is) (?:in|into|to) the public domain\b",
    "unlicense": rf"\bfree and unencumbered software released into the public domain|{_GRANT_PATTERN}unlicense\b",
    "mit_named": rf"{_GRANT_PATTERN}mit\b",
    "mit_permission": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "mit_condition": r"\bthe above copyright notice and this permission notice shall be included\b",
    "isc_named": rf"{_GRANT_PATTERN}isc\b",
    "isc_permission": r"\bpermission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "as_is": r"\bsoftware is provided (?:by (?:\w+ ){1,8})?as is (?:\w+ ){1,8}warrant",
    "bsd2_named": rf"{_GRANT_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "bsd3_named": rf"{_GRANT_PATTERN}(?:bsd 3 clause|3 clause bsd|new bsd)\b",
    "bsd_preamble": r"\bredistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"\bredistributions of source code must retain\b",
    "bsd_binary": r"\bredistributions in binary form must reproduce\b",
    "bsd_endorsement": r"\bbe used to endorse or promote products derived from this software\b",
    "apache2_named": rf"{_GRANT_PATTERN}apache(?: software)?(?: license)?{_VERSION_PATTERN}2\b",
    "mpl2_named": rf"{_GRANT_PATTERN}(?:mozilla public license|mpl){_VERSION_PATTERN}2\b",
    "epl_named": rf"{_GRANT_PATTERN}(?:eclipse public license|epl)\b",
    "agpl3_named": rf"{_GRANT_PATTERN}(?:affero general public license|agpl){_VERSION_PATTERN}3\b",
    "lgpl21_named": rf"{_GRANT_PATTERN}(?:lesser general public license|lgpl){_VERSION_PATTERN}2 1\b",
    "lgpl3_named": rf"{_GRANT_PATTERN}(?:lesser general public license|lgpl){_VERSION_PATTERN}3\b",
    "gpl2_named": rf"{_GRANT_PATTERN}{_GPL_PATTERN}{_VERSION_PATTERN}2\b",
    "gpl3_named": rf"{_GRANT_PATTERN}{_GPL_PATTERN}{_VERSION_PATTERN}3\b",
    "gpl_named": rf"{_GRANT_PATTERN}{_GPL_PATTERN}\b(?!{_VERSION_PATTERN}[23]\b)",
    "or_later": r"(?:license|gpl).{0,100}? or (?:at your option )?(?:any )?later\b",
    "cc0_named": rf"{_GRANT_PATTERN}(?:cc0|creative commons zero)\b",
    "cc_by_nc_nd_named": rf"{_GRANT_PATTERN}{_CC_BY_PATTERN}{_NC}{_ND}\b",
    "cc_by_nc_sa_named": rf"{_GRANT_PATTERN}{_CC_BY_PATTERN}{_NC}{_SA}\b",
    "cc_by_nc_named": rf"{_GRANT_PATTERN}{_CC_BY_PATTERN}{_NC}\b(?!{_ND}\b|{_SA}\b)",
    "cc_by_nd_named": rf"{_GRANT_PATTERN}{_CC_BY_PATTERN}{_ND}\b",
    "cc_by_sa_named": rf"{_GRANT_PATTERN}{_CC_BY_PATTERN}{_SA}\b",
    "cc_by_named": rf"{_GRANT_PATTERN}{_CC_BY_PATTERN}\b(?!{_NC}\b|{_ND}\b|{_SA}\b)",
}


class LicenseRule(NamedTuple):
    """An ordered sequence of sentence ids that identifies a licence. Ids ending in ``?`` are optional."""

    license: str
    category: str
    sentences: str


# The first matching rule consumes its sentences, so a longer rule must precede any rule it contains.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd_preamble bsd_source bsd_binary bsd_endorsement as_is?",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "bsd_preamble bsd_source bsd_binary as_is?"
    ),
    LicenseRule("BSD-3-Clause", "permissive", "bsd3_named"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd2_named"),
    LicenseRule("MIT", "permissive", "mit_permission mit_condition as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_permission as_is"),
    LicenseRule("MIT", "permissive", "mit_named"),
    LicenseRule("ISC", "permissive", "isc_permission as_is?"),
    LicenseRule("ISC", "permissive", "isc_named"),
    LicenseRule("Apache-2.0", "permissive", "apache2_named"),
    LicenseRule("MPL-2.0", "weak_copyleft", "mpl2_named"),
    LicenseRule("EPL", "weak_copyleft", "epl_named"),
    LicenseRule("LGPL-2.1-or-later", "weak_copyleft", "lgpl21_named or_later"),
    LicenseRule("LGPL-2.1", "weak_copyleft", "lgpl21_named"),
    LicenseRule("LGPL-3.0-or-later", "weak_copyleft", "lgpl3_named or_later"),
    LicenseRule("LGPL-3.0", "weak_copyleft", "lgpl3_named"),
    LicenseRule("AGPL-3.0-or-later", "copyleft", "agpl3_named or_later"),
    LicenseRule("AGPL-3.0", "copyleft", "agpl3_named"),
    LicenseRule("GPL-2.0-or-later", "copyleft", "gpl2_named or_later"),
    LicenseRule("GPL-2.0", "copyleft", "gpl2_named"),
    LicenseRule("GPL-3.0-or-later", "copyleft", "gpl3_named or_later"),
    LicenseRule("GPL-3.0", "copyleft", "gpl3_named"),
    LicenseRule("GPL", "copyleft", "gpl_named"),
    LicenseRule("CC-BY-NC-ND", "restricted", "cc_by_nc_nd_named"),
    LicenseRule("CC-BY-NC-SA", "restricted", "cc_by_nc_sa_named"),
    LicenseRule("CC-BY-NC", "restricted", "cc_by_nc_named"),
    LicenseRule("CC-BY-ND", "restricted", "cc_by_nd_named"),
    LicenseRule("CC-BY-SA", "copyleft", "cc_by_sa_named"),
    LicenseRule("CC-BY", "permissive", "cc_by_named"),
    LicenseRule("CC0-1.0", "public_domain", "cc0_named"),
    LicenseRule("Unlicense", "public_domain", "unlicense public_domain?"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)
