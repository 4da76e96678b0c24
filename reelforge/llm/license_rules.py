"""Licence sentence patterns, and the rules that map sequences of them to licences.

The patterns quote or paraphrase the licences' public notices. They are matched against normalised
sentences: lower case, American spelling, single spaces, no punctuation, and version numbers
without the word "version" or a trailing zero.
"""

_GPL_PATTERN = r"(?:gnu )?general public license(?: gpl)?|(?:gnu )?gpl"
_LGPL_PATTERN = r"(?:gnu )?(?:lesser|library) general public license(?: lgpl)?|lgpl"
_AGPL_PATTERN = r"(?:gnu )?affero general public license(?: agpl)?|agpl"
_PUBLISHED_BY_PATTERN = (
    r"(?: as published by the free software foundation)?(?: either)?"
)
_CC_BY_PATTERN = r"(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_LICENSED_UNDER_PATTERN = (
    r"(?:under|identifier|license) (?:the terms of )?(?:the |an? )?"
)


def _build_version_pattern(name_pattern: str, version: str) -> str:
    return rf"(?:{name_pattern}){_PUBLISHED_BY_PATTERN} {version}|{version} of the (?:{name_pattern})"


# Sentence id -> regex. Order matters: text consumed by one pattern cannot match a later one.
SENTENCE_PATTERNS = {
    "Denial": r"(?:not|never|no longer) (?:licensed|released|distributed|available) under"
    r"(?: (?!but\b)[a-z0-9]+){1,8}|not in the public domain",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"the above copyright notice and this permission notice shall be included",
    "IscGrant": r"permission to use copy modify and(?: or)? distribute this software for any "
    r"purpose with or without fee is hereby granted",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification "
    r"are permitted",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "Unlicense": r"free and unencumbered software released into the public domain|unlicense",
    "Apache2": r"apache(?: software)?(?: license)? 2",
    "ApacheCompliance": r"you may not use this file except in compliance with the license",
    "ApacheCopy": r"you may obtain a copy of the license at",
    "Mozilla2": r"(?:mozilla public license|mpl) 2",
    "Eclipse2": r"(?:eclipse public license|epl) 2",
    "GnuPointer": r"(?:see|you should have received a copy of) the gnu (?:\w+ )?general public "
    r"license",
    "Affero3": _build_version_pattern(_AGPL_PATTERN, "3"),
    "Lesser3": _build_version_pattern(_LGPL_PATTERN, "3"),
    "Lesser21": _build_version_pattern(_LGPL_PATTERN, "2 1"),
    "Gnu3": _build_version_pattern(_GPL_PATTERN, "3"),
    "Gnu2": _build_version_pattern(_GPL_PATTERN, "2"),
    "Lesser": rf"{_LICENSED_UNDER_PATTERN}(?:{_LGPL_PATTERN})",
    "Gnu": rf"{_LICENSED_UNDER_PATTERN}(?:{_GPL_PATTERN})",
    "OrLater": r"(?<=[0-9]> .{0,80})or(?: at your option)?(?: any)? later",
    "CcZero": r"cc0|creative commons zero",
    "CcByNcNd": rf"{_CC_BY_PATTERN} {_NC} {_ND}",
    "CcByNcSa": rf"{_CC_BY_PATTERN} {_NC} {_SA}",
    "CcByNc": rf"{_CC_BY_PATTERN} {_NC}",
    "CcByNd": rf"{_CC_BY_PATTERN} {_ND}",
    "CcBySa": rf"{_CC_BY_PATTERN} {_SA}",
    "CcBy": _CC_BY_PATTERN,
    "Version4": r"(?<=<CcBy\w{0,4}> )4",
    "Version3": r"(?<=<CcBy\w{0,4}> )3",
    "Mit": rf"{_LICENSED_UNDER_PATTERN}mit|mit licensed?",
    "Isc": rf"{_LICENSED_UNDER_PATTERN}isc|isc licensed?",
    "Bsd3": r"bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd license",
    "Bsd2": r"bsd 2 clause|2 clause bsd|simplified bsd license",
    "PublicDomain": r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    "NoWarranty": r"without (?:any )?warrant(?:y|ies)|warranties .{0,200}are disclaimed"
    r"|disclaims all warranties",
    "NoLiability": r"in no event shall .{0,100}be liable",
    "Copyright": r"copyright(?: c)? (?:19|20)[0-9]{2}",
    "Reserved": r"all rights reserved",
}

# Every known sentence contains one of these keywords, so other sentences can skip normalisation.
# A space matches any run of non-alphanumeric characters.
PREFILTER_KEYWORDS = (
    "advertising",
    "apache",
    "bsd",
    "cc0",
    "cc by",
    "commons",
    "copyright",
    "©",
    "domain",
    "endorse",
    "epl ",
    "gpl",
    "identifier",
    "liable",
    "licen",
    "mpl ",
    "permission",
    "redistribut",
    "reserved",
    "under",
    "warrant",
)

# An unrecognised sentence that contains one of these terms needs manual review.
LEGAL_TERMS_PATTERN = r"\b(?:licens|copyright|warrant(?:y|ies)|redistribut)"

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

_GNU_LICENSES = {
    "Affero3": "AGPL-3.0",
    "Lesser3": "LGPL-3.0",
    "Lesser21": "LGPL-2.1",
    "Gnu3": "GPL-3.0",
    "Gnu2": "GPL-2.0",
}

_CC_LICENSES = {
    "CcByNcNd": ("CC-BY-NC-ND", "restricted"),
    "CcByNcSa": ("CC-BY-NC-SA", "restricted"),
    "CcByNc": ("CC-BY-NC", "restricted"),
    "CcByNd": ("CC-BY-ND", "restricted"),
    "CcBySa": ("CC-BY-SA", "copyleft"),
    "CcBy": ("CC-BY", "permissive"),
}

# Each rule is (licence, category, consecutive sentence ids); "?" marks an optional sentence.
# Order matters: sentences consumed by one rule cannot match a later one.
RULES = (
    (
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    ("BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement"),
    ("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary"),
    ("BSD-3-Clause", "permissive", "Bsd3"),
    ("BSD-2-Clause", "permissive", "Bsd2"),
    ("MIT", "permissive", "MitGrant MitNotice"),
    ("MIT-0", "permissive", "MitGrant NoWarranty"),
    ("MIT", "permissive", "Mit"),
    ("ISC", "permissive", "IscGrant NoWarranty?"),
    ("ISC", "permissive", "Isc"),
    ("Apache-2.0", "permissive", "Apache2 ApacheCompliance? ApacheCopy?"),
    ("MPL-2.0", "copyleft", "Mozilla2"),
    ("EPL-2.0", "copyleft", "Eclipse2"),
    *(
        (name + suffix, "copyleft", sentence_id + qualifier)
        for sentence_id, name in _GNU_LICENSES.items()
        for qualifier, suffix in ((" OrLater", "-or-later"), ("", "-only"))
    ),
    ("LGPL", "copyleft", "Lesser"),
    ("GPL", "copyleft", "Gnu"),
    *(
        (name + suffix, category, sentence_id + version)
        for sentence_id, (name, category) in _CC_LICENSES.items()
        for version, suffix in ((" Version4", "-4.0"), (" Version3", "-3.0"), ("", ""))
    ),
    ("CC0-1.0", "public-domain", "PublicDomain? CcZero"),
    ("Unlicense", "public-domain", "Unlicense"),
    ("Public-Domain", "public-domain", "PublicDomain"),
    ("All-Rights-Reserved", "proprietary", "Reserved"),
)
