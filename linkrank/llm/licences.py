"""Licence scan: sentences are recognised one by one, and their order names the licence.

A text is cut into sentences, and each is normalised: lower case, letters,
digits and dots only. Known licence sentences have an identifier. A licence is
a rule, an ordered sequence of identifiers; between two of them, a text may
hold sentences that are not known. Where several rules match at one place, the
longest one wins, and every sentence belongs to one finding only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common import save, texts

# Identifier of each known sentence, and the pattern of its normalised form.
SENTENCES = {
    "spdx-tag": r"spdx license identifier (?P<name>[a-z0-9. ]+)",
    "apache-2-short": r"(?:(?:this \w+ is )?(?:licensed|released|distributed|available)"
                      r"|.*licenses this \w+ to you) under (?:the )?apache licen[sc]e,? version 2(?:\.0)?"
                      r"(?: the license)?(?: you may not use this \w+ except in compliance with the "
                      r"license)?",
    "apache-2-compliance": r"you may not use this file except in compliance with the license",
    "apache-2-copy": r"you may obtain a copy of the license at.*",
    "apache-2-warranty": r"unless required by applicable law or agreed to in writing software "
                         r"distributed under the license is distributed on an as is basis.*",
    "mit-short": r"(?:this \w+ is )?(?:licensed|released|distributed|available) under (?:the )?"
                 r"(?:terms of the )?mit licen[sc]e",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of "
                 r"this software and associated documentation files.*",
    "mit-notice": r"the above copyright notice and this permission notice.*shall be included in "
                  r"all copies or substantial portions of the software",
    "as-is": r"the software is provided as is (?:without warranty of any kind|and the author "
             r"disclaims all warranties).*",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose "
                 r"with or without fee is hereby granted.*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification "
                 r"are permitted provided that the following conditions are met.*",
    "bsd-source": r"(?:\d\.? )?redistributions of source code must retain the above copyright.*",
    "bsd-binary": r"(?:\d\.? )?redistributions in binary form must reproduce the above copyright.*",
    "bsd-endorse": r"(?:\d\.? )?neither the name of .* may be used to endorse or promote products.*",
    "gpl-3-short": r"(?:this \w+ is )?(?:licensed|released|distributed|available) under (?:the )?"
                   r"(?:terms of the )?gnu general public licen[sc]e,? version 3(?:\.0)?",
    "gpl-2-short": r"(?:this \w+ is )?(?:licensed|released|distributed|available) under (?:the )?"
                   r"(?:terms of the )?gnu general public licen[sc]e,? version 2(?:\.0)?",
    "gpl-free": r"(?:this program|\w+) is free software you can redistribute it and or modify it "
                r"under the terms of the gnu general public license as published by the free "
                r"software foundation either version (?P<version>[23]) of the license or.*",
    "lgpl-free": r"(?:this library|\w+) is free software you can redistribute it and or modify it "
                 r"under the terms of the gnu lesser general public license.*",
    "mpl-2": r"this source code form is subject to the terms of the mozilla public license v(?:ersion)?\.? ?2.*",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "cc": r"(?:this \w+ is )?(?:licensed|released|distributed|available) under (?:an? |the )?"
          r"(?:cc ?|creative commons )(?P<name>(?:by|attribution|zero|0)(?: nc| nd| sa| non ?commercial"
          r"| no ?deriv(?:ative)?s| share ?alike)* ?(?:[1-4]\.[05])?)"
          r"(?: international| unported| universal)?(?: licen[sc]e)?",
}
# Licences as ordered sentence identifiers; {0} stands for the version or name in the sentence.
RULES = [
    ("Apache-2.0", ["apache-2-short", "apache-2-compliance", "apache-2-copy", "apache-2-warranty"]),
    ("Apache-2.0", ["apache-2-short", "apache-2-copy", "apache-2-warranty"]),
    ("Apache-2.0", ["apache-2-short", "apache-2-copy"]),
    ("Apache-2.0", ["apache-2-short"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-short"]),
    ("ISC", ["isc-grant", "as-is"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0", ["gpl-3-short"]),
    ("GPL-2.0", ["gpl-2-short"]),
    ("GPL-{0}.0-or-later", ["gpl-free"]),
    ("LGPL", ["lgpl-free"]),
    ("MPL-2.0", ["mpl-2"]),
    ("Unlicense", ["unlicense"]),
    ("CC-{0}", ["cc"]),
    ("{0}", ["spdx-tag"]),
    ("{0}", ["named"]),
    ("{0}", ["heading"]),
]

# Names of licences in normalised sentences that grant one; {0} stands for the number or terms.
_VERSION = r"(?: licen[sc]e)?(?: version| v)? ?v?([1-4])(?:\.0)?(?: only| or later)?"
NAMES = [(licence, re.compile(rf"\b(?:{pattern})(?![a-z0-9])")) for licence, pattern in (
    ("MIT", r"mit"),
    ("Apache-{0}.0", r"apache(?: software)?" + _VERSION),
    ("AGPL-{0}.0", r"(?:affero general public|agpl)" + _VERSION),
    ("LGPL-{0}.0", r"(?:lesser general public|lgpl)" + _VERSION),
    ("GPL-{0}.0", r"(?:(?<!affero )(?<!lesser )general public|gpl)" + _VERSION),
    ("MPL-{0}.0", r"(?:mozilla public|mpl)" + _VERSION),
    ("EPL-{0}.0", r"(?:eclipse public|epl)" + _VERSION),
    ("BSD-{0}-Clause", r"([0-4]) clause bsd|bsd ([0-4]) clause"),
    ("BSD", r"(?<!clause )bsd(?! [0-4] clause)"),
    ("ISC", r"isc"),
    ("CC-{0}", r"(?:cc|creative commons) ((?:by|attribution|zero|0)(?: nc| nd| sa| non ?commercial"
               r"| no ?deriv(?:ative)?s| share ?alike)*(?: [1-4]\.[05])?)"))]
_GRANT = re.compile(r"\b(?:licen[sc]ed|released|distributed|available|published|offered)\b.*?\bunder\b")
# Titles of licence texts: a name above a copyright line, or above its version.
_HEADING = re.compile(r"^[^\w\n]*(?:the )?(?P<name>mit|isc|bsd(?: [0-4]-clause)?) licen[sc]e\W*\n\s*copyright\b"
                      r"|^[^\w\n]*(?P<gnu>gnu (?:affero |lesser )?general public|eclipse public|mozilla public)"
                      r" licen[sc]e\W*\s(?:- )?v(?:ersion|\.)? ?(?P<version>[1-4])\b", re.I | re.M)

# Every known sentence has one of these; texts without them are not cut into sentences.
_HINT = re.compile(r"licen[sc]e|permission|redistribut|provided|endorse|free\W+and\W+unencumbered"
                   r"|creative\W+commons|under\W+(?:(?:an?|the)\W+)?(?:cc|mit|[al]?gpl|bsd|apache|mpl|epl)", re.I)
# A full stop within a number or after "v" ends no sentence; a line without words does.
_SENTENCE = re.compile(r"(?:[^.!?\n]|\.(?=\w)|(?<=\b[vV])\.(?=\s*\d)|\n(?=[^\w\n]*\w))+")
_LINE = re.compile(r"[^\n]+")
_OTHER = re.compile(r"[^a-z0-9.]+")
# Names of Creative Commons terms, and their short forms.
_TERMS = [(re.compile(long), short) for long, short in (
    ("attribution", "by"), ("non ?commercial", "nc"), ("no ?deriv(?:ative)?s", "nd"),
    ("share ?alike", "sa"))]
_KNOWN = [(name, re.compile(pattern)) for name, pattern in SENTENCES.items()]


def sentence_id(sentence: str) -> tuple[str, str] | None:
    """Identifier of a licence sentence, and the version or name that it holds."""
    plain = _OTHER.sub(" ", sentence.lower()).strip(" .")
    for name, pattern in _KNOWN:
        found = pattern.fullmatch(plain)
        if found:
            detail = next((g for g in found.groups() if g), "").strip()
            return name, _short_terms(detail) if name == "cc" else detail.upper().replace(" ", "-")
    return None


def _short_terms(detail: str) -> str:
    for long, short in _TERMS:
        detail = long.sub(short, detail)
    return detail.strip().upper().replace(" ", "-")


def named_licences(sentence: str) -> list[str]:
    """Licences that a sentence of free wording puts something under, in order."""
    plain = _OTHER.sub(" ", sentence.lower()).strip(" .")
    grant = _GRANT.search(plain)
    if not grant or re.search(r"\bnot\b", plain):
        return []
    found = [(m.start(), licence.format(_short_terms(next((g for g in m.groups() if g), ""))))
             for licence, pattern in NAMES for m in pattern.finditer(plain, grant.end())]
    return list(dict.fromkeys(licence for _, licence in sorted(found)))


def _heading(found: re.Match) -> str:
    """Licence that a title names."""
    if found["name"]:
        name = found["name"].upper()
        return name.replace(" ", "-").replace("CLAUSE", "Clause")
    words = found["gnu"].lower().replace("gnu ", "").split()
    initials = "".join(w[0] for w in words).upper() + "L"
    return f"{initials}-{found['version']}.0"


def known_sentences(text: str) -> list[tuple[int, int, str, str]]:
    """Begin, end, identifier and detail of each licence sentence of a text."""
    if not _HINT.search(text):
        return []
    found = {}
    for cut in (_SENTENCE, _LINE):  # a notice may run over lines, or stand on a line of its own
        for m in cut.finditer(text):
            if _HINT.search(m[0]) and (known := sentence_id(m[0])):
                begin = m.start() + len(m[0]) - len(m[0].lstrip())
                if not any(begin < f[1] and f[0] < m.end() and f[2] == known[0]
                           for f in found.values()):  # a numbered line holds its sentence
                    found.setdefault(begin, (begin, m.end(), *known))
    out = list(found.values())
    for m in _SENTENCE.finditer(text):  # wording that no pattern knows, but that names licences
        if _HINT.search(m[0]) and not any(m.start() < f[1] and f[0] < m.end() for f in found.values()):
            begin = m.start() + len(m[0]) - len(m[0].lstrip())
            out += [(begin, m.end(), "named", licence) for licence in named_licences(m[0])]
    out += [(m.start(), m.end(), "heading", _heading(m)) for m in _HEADING.finditer(text)]
    return sorted(out, key=lambda f: f[:2])


def match_rules(found: list[tuple[int, int, str, str]]) -> list[tuple[str, int, int]]:
    """Licences that a sequence of known sentences names, with begin and end."""
    out, at = [], 0
    while at < len(found):
        best: tuple[int, str] | None = None
        for licence, rule in RULES:
            ids = [f[2] for f in found[at: at + len(rule)]]
            if ids == rule and (best is None or len(rule) > best[0]):
                best = len(rule), licence.format(found[at][3])
        if best:
            begin = found[at][0]
            if out and out[-1][0] == best[1] and found[at - 1][2] == "heading":
                begin = out.pop()[1]  # the title belongs to the licence's text
            out.append((best[1], begin, found[at + best[0] - 1][1]))
        at += best[0] if best else 1
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(document, *found) for document, text in
                zip(*(c.to_pylist() for c in batch.columns), strict=True)
                for found in match_rules(known_sentences(text))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.string()),
             *(pa.array([r[k] for r in rows], pa.int32()) for k in (2, 3))],
            ["id", "licence", "begin", "end"])


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in the texts: ``id_col``, ``licence``, ``begin`` and ``end`` (characters).

    One row per notice; documents without one, null and empty texts give none.
    Repeated rows are scanned each on their own.
    """
    return (save(texts(docs, id_col, text_col).mapInArrow(
        _scan, "id long, licence string, begin int, end int"), "notices")
            .withColumnRenamed("id", id_col))
