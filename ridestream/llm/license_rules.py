"""Signature rules of software and content licences.

Rules match text in which all words are lower case and separated by single
spaces, so ``Apache License, Version 2.0`` reads ``apache license version 2 0``.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A smaller ``priority`` wins where matches overlap. The pattern can match only where ``keyword`` occurs."""

    label: str
    keyword: str
    pattern: str
    priority: int


#: label, keyword, the name as a pattern, the identifier's words.
LICENSES = (
    ("apache-2.0", "apache", r"apache (?:software )?license (?:version |v ?)?2(?: 0)?", "apache 2 0"),
    ("apache-1.1", "apache", r"apache software license (?:version |v ?)?1 1", "apache 1 1"),
    ("mit", "mit license", r"(?:the )?mit license", "mit"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd) license", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) license", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd) license", "bsd 4 clause"),
    ("0bsd", "bsd", r"(?:zero clause bsd|bsd zero clause) license", "0bsd"),
    ("gfdl", "documentation", r"gnu free documentation license", "gfdl 1 3"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:version |v ?)?1 1", "mpl 1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license (?:version |v ?)?2 0", "mpl 2 0"),
    ("epl-1.0", "eclipse", r"eclipse public license (?:version |v ?)?1 0", "epl 1 0"),
    ("epl-2.0", "eclipse", r"eclipse public license (?:version |v ?)?2 0", "epl 2 0"),
    ("cddl-1.0", "distribution", r"common development and distribution license", "cddl 1 0"),
    ("eupl-1.2", "european", r"european union public licen[cs]e", "eupl 1 2"),
    ("isc", "isc license", r"(?:the )?isc license", "isc"),
    ("zlib", "zlib", r"(?:the )?zlib(?: libpng)? license", "zlib"),
    ("bsl-1.0", "boost", r"boost software license", "bsl 1 0"),
    ("artistic-2.0", "artistic", r"artistic license (?:version |v ?)?2(?: 0)?", "artistic 2 0"),
    ("python-2.0", "python", r"(?:psf|python software foundation) license", "python 2 0"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", "postgresql"),
    ("unlicense", "unlicense", r"the unlicense", "unlicense"),
    ("wtfpl", "public license", r"do what the fuck you want to public license", "wtfpl"),
    ("ms-pl", "microsoft", r"microsoft public license", "ms pl"),
    ("ofl-1.1", "open font", r"sil open font license", "ofl 1 1"),
    ("odbl-1.0", "database", r"open database license", "odbl 1 0"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("public-domain", "public domain", r"(?:dedicated to|placed in(?:to)?|released into) the public domain", "public domain"),
)

#: Licences of the GNU project: label, full name, short name, the version as a pattern, identifier and address.
GNU_LICENSES = (
    ("gpl-1.0", "gnu general public license", "gpl", "1(?: 0)?", "gpl 1 0"),
    ("gpl-2.0", "gnu general public license", "gpl", "2(?: 0)?", "gpl 2 0"),
    ("gpl-3.0", "gnu general public license", "gpl", "3(?: 0)?", "gpl 3 0"),
    ("lgpl-2.0", "gnu (?:library|lesser) general public license", "lgpl", "2(?: 0)?(?! 1 )", "lgpl 2 0"),
    ("lgpl-2.1", "gnu lesser general public license", "lgpl", "2 1", "lgpl 2 1"),
    ("lgpl-3.0", "gnu lesser general public license", "lgpl", "3(?: 0)?", "lgpl 3 0"),
    ("agpl-3.0", "gnu affero general public license", "agpl", "3(?: 0)?", "agpl 3 0"),
)

#: Addresses of licence texts outside opensource.org, as label, keyword and words.
ADDRESSES = (
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("apache-1.1", "apache org", "apache org licenses license 1 1"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("mpl-2.0", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("mpl-1.1", "mozilla org", "mozilla org (?:en us )?mpl 1 1"),
    ("epl-2.0", "eclipse org", "eclipse org (?:org )?(?:legal|documents) epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse org", "eclipse org (?:org )?(?:legal|documents) epl (?:1 0|v10)"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("ofl-1.1", "scripts sil org", "scripts sil org ofl"),
    ("wtfpl", "wtfpl net", "wtfpl net"),
)

#: Elements of Creative Commons licences, and how their names spell them.
CC_ELEMENTS = (
    ("by", "attribution"),
    ("by-sa", "attribution share ?alike"),
    ("by-nd", "attribution no ?deriv(?:ative)?s"),
    ("by-nc", "attribution non ?commercial"),
    ("by-nc-sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s"),
)
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Wording found in the texts and notices of licences.
NOTICES = (
    ("mit", "free of charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("isc", "with or without fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("gpl", "general public", r"gnu general public license"),
    ("lgpl", "general public", r"gnu (?:lesser|library) general public license"),
    ("agpl", "general public", r"gnu affero general public license"),
    ("gpl", "free software", r"this program is free software you can redistribute it and or modify it"),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d"),
    ("reserved", "rights reserved", r"(?:all|some|no) rights reserved"),
    ("proprietary", "proprietary", r"(?:confidential and proprietary|proprietary and confidential)"),
    ("unnamed-license", "licensed under", r"licensed under the"),
)


def license_rules() -> list[Rule]:
    """All rules: identifiers first, then names with and without "licensed under", addresses, and notices."""
    rules = []
    for label, keyword, name, identifier in LICENSES:
        rules += [
            Rule(label, "spdx", rf"spdx license identifier {identifier}(?: only| or later)?", 0),
            Rule(label, keyword, rf"(?:licensed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?{name}", 1),
            Rule(label, keyword, name, 2),
            Rule(label, "opensource org", rf"opensource org licenses? {identifier}", 2),
        ]
    for label, name, short, version, identifier in GNU_LICENSES:
        published = "(?: as published by the free software foundation)?"
        rules += [
            Rule(label, "spdx", rf"spdx license identifier {identifier}(?: only| or later)?", 0),
            Rule(label, "general public", rf"{name}{published}(?: either)?(?: version| v)? ?{version}", 2),
            Rule(label, "general public", rf"version {version} of the {name}", 2),
            Rule(label, "gpl", rf"(?:gnu )?{short}(?: version| license version| v|v)? ?{version}", 2),
            Rule(label, "gnu org", rf"gnu org (?:licenses|licences)(?: old licenses)? {identifier}", 2),
        ]
    rules += [Rule(label, keyword, words, 2) for label, keyword, words in ADDRESSES]
    for element, name in CC_ELEMENTS:
        words = element.replace("-", " ")
        for version in CC_VERSIONS:
            number, label = version.replace(".", " "), f"cc-{element}-{version}"
            rules += [
                Rule(label, "cc by", rf"cc {words} {number}", 1),
                Rule(label, "creativecommons", rf"creativecommons org licenses {words} {number}", 1),
                Rule(label, "creative commons", rf"creative commons {name}(?: license)? {number}", 1),
            ]
        rules += [Rule(f"cc-{element}", "cc by", f"cc {words}", 3), Rule(f"cc-{element}", "creative commons", f"creative commons {name}", 3)]
    return rules + [Rule(label, keyword, pattern, 4) for label, keyword, pattern in NOTICES]
