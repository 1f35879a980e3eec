"""Licence recognition by sentences and rules.

Texts are normalised to lower-case words. Known licence sentences are recognised word by word and become identifiers;
the sequence of identifiers is then matched against rules, the first rule that fits at a place winning.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame

from plateflow.llm.rows import add_arrow_columns, utf8

# Normalised licence sentences by identifier. They may be wrapped over lines and behind comment marks; ``*`` stands for
# a free name, such as the copyright holder's or the project's.
SENTENCES = {
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions"
    ],
    "mit-notice": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software"
    ],
    "apache-compliance": ["you may not use this file except in compliance with the license"],
    "apache-basis": [
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
        "on an as is basis without warranties or conditions of any kind either express or implied"
    ],
    "gpl-warranty": [
        "this program is distributed in the hope that it will be useful but without any warranty without even the implied "
        "warranty of merchantability or fitness for a particular purpose"
    ],
    "isc-grant": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "bsd-use": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met"
    ],
    "bsd-source": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the following "
        "disclaimer"
    ],
    "bsd-binary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution"
    ],
    "bsd-endorse": [
        f"{names} to endorse or promote products derived from this software without specific prior written permission"
        for names in (
            "neither the name of * nor the names of * contributors may be used", "neither the name of * nor the names of contributors may be used",
            "neither the name * nor the names of * contributors may be used", "neither the names of * nor the names of * contributors may be used",
            "the name of * may not be used", "the names of * may not be used",
        )
    ],
    "mpl-2": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
}


def _gnu_notices(kind: str, short: str, number: str) -> dict[str, list[str]]:
    """The notice of a GNU licence in one version, alone and with later ones."""
    identifier = f"{short}-{number.replace(' ', '-')}"
    start = f"* is free software you can redistribute it and or modify it under the terms of the gnu {kind}general public license"
    by = "as published by the free software foundation"
    return {
        f"{identifier}-or-later": [
            f"{start} {by} {either}version {number} of the license or at your option any later version" for either in ("either ", "")
        ],
        f"{identifier}-name": [f"{start} {by} version {number} of the license", f"{start} {by} version {number}", f"{start} version {number} {by}"],
    }


GNU = [("", "gpl", "2"), ("", "gpl", "3"), ("lesser ", "lgpl", "2 1"), ("lesser ", "lgpl", "3"), ("affero ", "agpl", "3")]
for _licence in GNU:
    SENTENCES |= _gnu_notices(*_licence)


def _versions(names: list[str], number: str) -> list[str]:
    """Each name with the usual ways to write a version."""
    numbers = [number] if " " in number else [number, f"{number} 0"]
    return [f"{name} {mark}{n}" for name in names for n in numbers for mark in ("", "v", "v ", "version ")]


def _gnu(kind: str, short: str, number: str) -> dict[str, list[str]]:
    """Names of a GNU licence in one version, alone and with later ones."""
    long = f"{kind}general public license"
    only = _versions([f"gnu {long}", long, f"gnu {long} {short}", f"gnu {short}", short], number)
    only += [f"{start}{short}v{n}" for start in ("", "gnu ") for n in (number, f"{number} 0")]
    identifier = f"{short}-{number.replace(' ', '-')}"
    later = [f"{name} {end}" for name in only for end in ("or later", "or any later version", "or at your option any later version", "plus")]
    return {f"{identifier}-name": only + [f"{name} only" for name in only], f"{identifier}-or-later": later}


# Names and SPDX identifiers of licences, as notices give them ("licensed under the ..."), by the sentence's identifier.
NAMES = {
    "mit-name": ["mit", "mit x11", "expat"],
    "apache-2-name": _versions(["apache", "apache license", "apache software license", "asl"], "2"),
    **{name: texts for licence in GNU for name, texts in _gnu(*licence).items()},
    "bsd-3-name": ["bsd 3 clause", "bsd 3 clause new or revised", "3 clause bsd", "three clause bsd", "new bsd", "modified bsd", "revised bsd"],
    "bsd-2-name": ["bsd 2 clause", "bsd 2 clause simplified", "2 clause bsd", "two clause bsd", "simplified bsd", "freebsd"],
    "isc-name": ["isc"],
    "mpl-2": _versions(["mozilla public license", "mpl"], "2 0"),
    "epl-2": _versions(["eclipse public license", "epl"], "2 0"),
    "bsl-1": _versions(["boost software license", "bsl"], "1 0"),
    "unlicense": ["unlicense"],
    "zlib": ["zlib"],
    "cc0-1": ["cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero v1 0 universal"],
    **{
        f"cc-{short.replace(' ', '-')}-4": [f"cc {short} 4 0", f"creative commons {long} 4 0 international", f"creative commons {long} 4 0"]
        for short, long in (
            ("by", "attribution"), ("by sa", "attribution sharealike"), ("by nc", "attribution noncommercial"),
            ("by nd", "attribution noderivatives"), ("by nc sa", "attribution noncommercial sharealike"),
            ("by nc nd", "attribution noncommercial noderivatives"),
        )
    },
}

# The titles of whole licence texts, with the licence that each one is.
TITLES = {
    "apache license version 2 0 january 2004": "Apache-2.0",
    "gnu general public license version 1 february 1989": "GPL-1.0-only",
    "gnu general public license version 2 june 1991": "GPL-2.0-only",
    "gnu general public license version 3 29 june 2007": "GPL-3.0-only",
    "gnu library general public license version 2 june 1991": "LGPL-2.0-only",
    "gnu lesser general public license version 2 1 february 1999": "LGPL-2.1-only",
    "gnu lesser general public license version 3 29 june 2007": "LGPL-3.0-only",
    "gnu affero general public license version 3 19 november 2007": "AGPL-3.0-only",
    "gnu free documentation license version 1 1 march 2000": "GFDL-1.1-only",
    "gnu free documentation license version 1 2 november 2002": "GFDL-1.2-only",
    "gnu free documentation license version 1 3 3 november 2008": "GFDL-1.3-only",
    "mozilla public license version 1 1": "MPL-1.1",
    "mozilla public license version 2 0": "MPL-2.0",
    "eclipse public license v 2 0": "EPL-2.0",
    "boost software license version 1 0 august 17th 2003": "BSL-1.0",
    "cc0 1 0 universal": "CC0-1.0",
    "the artistic license preamble": "Artistic-1.0",
    "the artistic license 2 0": "Artistic-2.0",
    "python software foundation license version 2": "PSF-2.0",
}
for _title, _licence in TITLES.items():
    SENTENCES.setdefault(f"{_licence.lower()}-text", []).append(_title)

# Notices that the end of a licence's text gives as an example of how to apply it.
EXAMPLES = {
    "Apache-2.0": ["apache-2-name", "apache-compliance", "apache-basis"],
    "GPL-2.0-only": ["gpl-2-or-later", "gpl-warranty"],
    "GPL-3.0-only": ["gpl-3-or-later", "gpl-warranty"],
    "LGPL-2.1-only": ["lgpl-2-1-or-later"],
    "AGPL-3.0-only": ["agpl-3-or-later", "gpl-warranty"],
    "MPL-2.0": ["mpl-2"],
}

# Licences by the sentences that must follow each other, most specific first.
RULES = [
    *((licence, [f"{licence.lower()}-text", *example]) for licence, example in EXAMPLES.items()),
    *((licence, [f"{licence.lower()}-text"]) for licence in TITLES.values()),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-use", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-2-name", "apache-compliance", "apache-basis"]),
    ("Apache-2.0", ["apache-2-name", "apache-compliance"]),
    ("GPL-3.0-or-later", ["gpl-3-or-later", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl-2-or-later", "gpl-warranty"]),
    ("GPL-3.0-or-later", ["gpl-3-or-later"]),
    ("GPL-2.0-or-later", ["gpl-2-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2-1-or-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-or-later"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-grant"]),
    ("Apache-2.0", ["apache-2-name"]),
    ("GPL-3.0-only", ["gpl-3-name"]),
    ("GPL-2.0-only", ["gpl-2-name"]),
    ("LGPL-3.0-only", ["lgpl-3-name"]),
    ("LGPL-2.1-only", ["lgpl-2-1-name"]),
    ("AGPL-3.0-only", ["agpl-3-name"]),
    ("BSD-3-Clause", ["bsd-3-name"]),
    ("BSD-2-Clause", ["bsd-2-name"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-name"]),
    ("EPL-2.0", ["epl-2"]),
    ("BSL-1.0", ["bsl-1"]),
    ("Unlicense", ["unlicense"]),
    ("Zlib", ["zlib"]),
    ("CC0-1.0", ["cc0-1"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("MPL-2.0", ["mpl-2"]),
]

# Lower case; line ends and sentence marks part fragments, all other ASCII punctuation parts words.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 10 if chr(b) in "\n\r.;:!?" else 32
    for b in range(256)
)


# Up to 12 words; a denial is no name.
_NAME = r"(?:(?!(?:no|not|none|nothing|neither|never|if)\s)\S+\s){1,12}?"
# What comes before and after the licences' names in a notice.
_LEAD = (
    rf"(?:spdx license identifier |licen[sc]e (?:osi approved )?|(?:{_NAME}(?:is|are) )?(?:(?:dual|free software|open source) )?"
    r"(?:licen[sc]ed|released|distributed|(?:made )?available|published|provided|covered) under (?:either of )?(?:the terms (?:and conditions )?of )?)"
)
_TAIL = r"(?: the license| licen[sc]e)?(?: https?| at your option)?(?: with(?: \S+){1,8}?| (?:please )?see(?: \S+){1,12}?)?"
# Texts without any of these have no notice.
_NOTICE_MARK = re.compile(rb"licen[sc]|(?:released|distributed|available|published|provided|covered)\s+under\s")


def _spaced(pattern: str) -> re.Pattern[bytes]:
    """``pattern`` for words that a blank or a fragment's end parts; it must end where a fragment does."""
    return re.compile(pattern.replace(" ", r"\s").encode() + rb"(?=\n|\Z)")


class SentenceReader:
    """Finds known sentences and notices that start and end at fragment boundaries."""

    def __init__(self, sentences: dict[str, list[str]], names: dict[str, list[str]]):
        self.by_start: dict[bytes, list[tuple[re.Pattern[bytes], str, bytes]]] = defaultdict(list)
        known = sorted(((text, name) for name, texts in sentences.items() for text in texts), key=lambda k: -len(k[0]))
        for text, name in known:
            pattern = _spaced(re.escape(text).replace(r"\ ", " ").replace(r"\* ", _NAME))
            fixed = max(text.split("*"), key=len).strip().encode()
            self.by_start[text.split()[0].encode()].append((pattern, name, fixed))
        # Every known sentence has one of these words, so texts without them are passed over.
        words = [set(text.encode().split()) for text, _ in known]
        self.marks = []
        while words:
            best = max({w for ws in words for w in ws if len(w) > 5}, key=lambda w: (sum(w in ws for ws in words), w))
            self.marks.append(best)
            words = [ws for ws in words if best not in ws]
        self.names = {text.encode(): name for name, texts in names.items() for text in texts}
        self.notice = self.name = None
        if names:
            one = f"(?:{'|'.join(sorted((n.decode() for n in self.names), key=lambda n: (-len(n), n)))})"
            article = "(?:(?:the|an?) )?"
            self.name = re.compile(rf"\b{one}(?!\S)".encode())
            more = f"(?: licen[sc]e)?(?: (?:or|and) {article}{one})*"
            self.notice = _spaced(f"{_LEAD}{article}(?P<names>{one}{more}){_TAIL}")

    def identifiers(self, text: bytes | None) -> list[str]:
        folded = (text or b"").translate(_FOLD)
        noticed = self.notice is not None and _NOTICE_MARK.search(folded) is not None
        if not noticed and not any(mark in folded for mark in self.marks):
            return []
        # A plus after a version means later ones too.
        fragments = (b" ".join(f.split()) for f in (text or b"").replace(b"+", b" plus ").translate(_FOLD).split(b"\n"))
        fragments = [f for f in fragments if f]
        words, found, start, at = b"\n".join(fragments), [], 0, 0
        flat = words.replace(b"\n", b" ")
        named = [known for known in self.by_start.get(b"*", ()) if known[2] in flat]
        for fragment in fragments:
            if start >= at:
                for pattern, name, _ in (*self.by_start.get(fragment.split(b" ", 1)[0], ()), *named):
                    if match := pattern.match(words, start):
                        found.append(name)
                        at = match.end()
                        break
                else:
                    if noticed and (match := self.notice.match(words, start)):
                        found += [self.names[n] for n in self.name.findall(match["names"].replace(b"\n", b" "))]
                        at = match.end()
            start += len(fragment) + 1
        return found


def match_rules(identifiers: list[str], rules: list[tuple[str, list[str]]]) -> list[str]:
    """Licences in order of appearance; sentences that no rule takes up are passed over."""
    found, at = [], 0
    while at < len(identifiers):
        for licence, sequence in rules:
            if identifiers[at : at + len(sequence)] == sequence:
                found.append(licence)
                at += len(sequence)
                break
        else:
            at += 1
    return found


def scan_licences(
    docs: DataFrame, text: str = "text", sentences: dict[str, list[str]] | None = None, rules: list | None = None,
    names: dict[str, list[str]] | None = None,
) -> DataFrame:
    """``docs`` with ``licence_sentences`` (identifiers in text order) and ``licences`` (matched rules in text order).

    ``names`` are the licences' names that notices give. Null and empty texts have neither. Existing columns of the two names are replaced.
    """
    names = names or ({} if sentences else NAMES)
    sentences, rules = sentences or SENTENCES, rules or RULES

    def prepare():
        reader = SentenceReader(sentences, names)

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [reader.identifiers(raw) for raw in utf8(batch, text)]
            kind = pa.list_(pa.string())
            return [pa.array(found, kind), pa.array([match_rules(names, rules) for names in found], kind)]

        return compute

    return add_arrow_columns(docs, "licence_sentences array<string>, licences array<string>", prepare)
