"""Recognises licences from the sentences they consist of.

Every sentence of a text is reduced to its words and looked up among known licence sentences. A text
thus becomes a short sequence of sentence identifiers with their places, and a licence is
found where the identifiers of one of its rules follow each other in order.
"""

from __future__ import annotations

import re
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.tables import keeps_column_names
from tidemark.llm.words import text_slices


def _notices(*names: str) -> list[str]:
    """The usual short statements that something is under the licence with these names."""
    begins = ["", "This project is ", "This work is ", "This software is ", "This program is ", "This file is "]
    verbs = [f"{verb} under {terms}" for verb in ("licensed", "released", "distributed") for terms in ("", "the terms of ")]
    return [f"{begin}{verb}{name}." for name in names for begin in begins for verb in verbs]


def _gnu(what: str, name: str, version: str) -> str:
    return (
        f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )


def _gnu_only(what: str, name: str, version: str) -> list[str]:
    begin = f"This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name}"
    return [
        f"{begin} version {version} as published by the Free Software Foundation.",
        f"{begin}, version {version}, as published by the Free Software Foundation.",
        f"{begin} as published by the Free Software Foundation, version {version} of the License.",
        f"{begin} as published by the Free Software Foundation; version {version}.",
    ]


GPL, LGPL, AGPL = "General Public License", "Lesser General Public License", "Affero General Public License"

CC_VERSIONS = {"4.0": "International ", "3.0": "Unported ", "2.5": "Generic ", "2.0": "Generic "}

# Sentences of licence texts and notices, by identifier. A * stands for any name.
SENTENCES = {
    "rights": ["All rights reserved."],
    "mit-notice": _notices("the MIT License", "the MIT licence", "MIT"),
    "mit-title": ["The MIT License (MIT)", "The MIT License", "MIT License"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "mit-condition": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "apache-notice": [
        *_notices("the Apache License, Version 2.0", "the Apache License 2.0", "Apache 2.0"),
        "Licensed under the Apache License, Version 2.0 (the \"License\");",
    ],
    "apache-title": ["Apache License Version 2.0, January 2004"],
    "apache-use": ["you may not use this file except in compliance with the License."],
    "gpl2-notice": [*_notices(f"the GNU {GPL}, version 2", "the GPL-2.0 license"), *_gnu_only("program", GPL, "2")],
    "gpl2-title": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "gpl2-redistribute": [_gnu("program", GPL, "2")],
    "gpl3-notice": [*_notices(f"the GNU {GPL}, version 3", "the GPL-3.0 license"), *_gnu_only("program", GPL, "3")],
    "gpl3-title": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "gpl3-redistribute": [_gnu("program", GPL, "3")],
    "lgpl21-notice": [
        *_notices(f"the GNU {LGPL}, version 2.1"), *_gnu_only("library", LGPL, "2.1"), *_gnu_only("program", LGPL, "2.1"),
    ],
    "lgpl21-title": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "lgpl21-redistribute": [_gnu("library", LGPL, "2.1"), _gnu("program", LGPL, "2.1")],
    "lgpl3-notice": [*_notices(f"the GNU {LGPL}, version 3"), *_gnu_only("library", LGPL, "3"), *_gnu_only("program", LGPL, "3")],
    "lgpl3-title": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "lgpl3-redistribute": [_gnu("library", LGPL, "3"), _gnu("program", LGPL, "3")],
    "agpl3-notice": [*_notices(f"the GNU {AGPL}, version 3"), *_gnu_only("program", AGPL, "3")],
    "agpl3-title": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "agpl3-redistribute": [_gnu("program", AGPL, "3")],
    "gnu-no-warranty": [
        f"This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;" for what in ("program", "library")
    ],
    "mpl2-notice": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        *_notices("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"),
    ],
    "mpl2-title": ["Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
    "isc-grant": [
        f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies." for both in ("and/or", "and")
    ],
    "isc-notice": _notices("the ISC License"),
    "0bsd-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "boost-notice": _notices("the Boost Software License, Version 1.0"),
    "bsd2-notice": _notices("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "bsd3-notice": _notices("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
    ],
    "bsd-endorse": [
        f"{owner} be used to endorse or promote products derived from this software without specific prior written permission."
        for owner in (
            "Neither the name of * nor the names of its contributors may", "Neither the name of * nor the names of * contributors may",
            "The name of * may not", "The names of * may not",
        )
    ],
    "cc0-notice": _notices("CC0 1.0", "CC0 1.0 Universal"),
} | {
    f"cc-{kind}-{version}-notice": _notices(
        f"CC {kind.upper()} {version}", *(f"{a} Creative Commons {name} {version} {place}License" for a in ("a", "the") for place in (scope, ""))
    )
    for version, scope in CC_VERSIONS.items() for kind, name in {
        "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial", "by-nd": "Attribution-NoDerivatives",
        "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}

# Licence and the sentence identifiers that state it, in order; the first rule that fits a
# place wins, so longer rules stand before the shorter ones they contain.
RULES = [
    ("MIT", ["mit-title", "mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-title"]),
    ("MIT", ["mit-notice"]),
    ("Apache-2.0", ["apache-notice", "apache-use"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-title"]),
    *(
        (licence + suffix, rule)
        for licence, name in [
            ("GPL-2.0", "gpl2"), ("GPL-3.0", "gpl3"), ("LGPL-2.1", "lgpl21"), ("LGPL-3.0", "lgpl3"), ("AGPL-3.0", "agpl3"),
        ]
        for suffix, rule in [
            ("-or-later", [f"{name}-redistribute", "gnu-no-warranty"]), ("-or-later", [f"{name}-redistribute"]),
            ("", [f"{name}-notice", "gnu-no-warranty"]), ("", [f"{name}-notice"]), ("", [f"{name}-title"]),
        ]
    ),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-notice"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["boost-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd3-notice"]),
    ("BSD-2-Clause", ["bsd2-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    *(
        (f"CC-{kind}-{version}", [f"cc-{kind.lower()}-{version}-notice"])
        for version in CC_VERSIONS for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
    ),
    ("All-Rights-Reserved", ["rights"]),
]

# Licence tags of source files may name several licences: "(MIT OR Apache-2.0)".
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TAGGED = re.compile(r"[A-Za-z0-9][\w.+-]*")
NAMES = {licence.lower(): licence for licence, _ in RULES if licence != "All-Rights-Reserved"}
NAMES |= {f"{name}-only": licence for name, licence in NAMES.items() if "gpl" in name and not name.endswith("-or-later")}
NAMES |= {name.replace("-or-later", "+"): licence for name, licence in NAMES.items() if name.endswith("-or-later")}

WORD = re.compile(r"[^\W_]+")
# What stands between two words where a sentence, a line or a list item begins or ends.
BREAK = re.compile(r"[.;:!?)](?:\s|$)|\n|\s[-–—(]|,\s+see\b", re.IGNORECASE)
NAME_WORDS = 12  # that a * may stand for
# A text without any of these words holds no known sentence.
HINT = r"(?i)licen[cs]|rights\s+reserved|permission|redistribut|warrant|copyright|public\s+domain|under\s+(?:the\s+terms\s+of\s+)?(?:mit|apache|cc)|free\s+software"


def sentence_words(sentence: str) -> tuple[str, ...]:
    """Lower-cased words and numbers; comment marks, punctuation and line ends do not count."""
    return tuple(WORD.findall(sentence.lower()))


class Sentences(NamedTuple):
    """Known sentences with the same first word."""

    whole: dict[tuple[str, ...], str]
    lengths: list[int]  # of the whole ones, longest first
    named: list[tuple[tuple[tuple[str, ...], ...], str]]  # the parts around each *

    def match(self, words: tuple[str, ...]) -> tuple[str, int] | None:
        """The longest sentence that the words begin with, and how many of them it takes."""
        for parts, identifier in self.named:
            if end := _matched(parts, words):
                return identifier, end
        for n in self.lengths:
            if n <= len(words) and (identifier := self.whole.get(words[:n])):
                return identifier, n
        return None


def _matched(parts: tuple[tuple[str, ...], ...], words: tuple[str, ...]) -> int:
    """Number of words that the parts with names between them take, 0 if they don't fit."""
    at = len(parts[0])
    if words[:at] != parts[0]:
        return 0
    for part in parts[1:]:
        starts = (i for i in range(at + 1, at + NAME_WORDS + 1) if words[i : i + len(part)] == part)
        start = next(starts, None)
        if start is None:
            return 0
        at = start + len(part)
    return at


def _by_first_word() -> dict[str, Sentences]:
    known: dict[str, Sentences] = {}
    for identifier, texts in SENTENCES.items():
        for parts in (tuple(map(sentence_words, text.split("*"))) for text in texts):
            same = known.setdefault(parts[0][0], Sentences({}, [], []))
            if len(parts) > 1:
                same.named.append((parts, identifier))
            else:
                same.whole[parts[0]] = identifier
    for same in known.values():
        same.lengths.extend(sorted({len(words) for words in same.whole}, reverse=True))
    return known


KNOWN = _by_first_word()
LONGEST = max(len(sentence_words(text)) + text.count("*") * NAME_WORDS for texts in SENTENCES.values() for text in texts)
FIRST = re.compile(rf"(?<![^\W_])(?:{'|'.join(KNOWN)})(?![^\W_])", re.IGNORECASE | re.ASCII)


def sentence_identifiers(text: str) -> list[tuple[str, int, int]]:
    """(identifier, start, end) of each known sentence, in text order.

    A sentence begins and ends at a line end or punctuation, and may run over line ends and
    the comment marks of source files.
    """
    found, done = [], 0
    for first in FIRST.finditer(text):
        start = first.start()
        if start < done:
            continue
        before = start
        while before > done and not text[before - 1].isalnum():
            before -= 1
        if before > done and not BREAK.search(text, before, start):
            continue
        words = list(islice(WORD.finditer(text, start), LONGEST + 1))
        if not (match := KNOWN[first[0].lower()].match(tuple(w[0].lower() for w in words))):
            continue
        identifier, n = match
        end = words[n - 1].end()
        following = words[n].start() if len(words) > n else len(text)
        if following == len(text) or BREAK.search(text, end, following) or BREAK.match(text, end):
            done = end + text.startswith((".", ";", ":", "!", "?"), end)
            found.append((identifier, start, done))
    return found


def licences_of(text: str) -> list[tuple[str, int, int]]:
    """(licence, start, end) for each rule whose sentences follow each other in the text, and
    for each licence that a tag names."""
    sentences, found, at = sentence_identifiers(text), [], 0
    while at < len(sentences):
        for licence, rule in RULES:
            if [s[0] for s in sentences[at : at + len(rule)]] == rule:
                found.append((licence, sentences[at][1], sentences[at + len(rule) - 1][2]))
                at += len(rule)
                break
        else:
            at += 1
    for tag in TAG.finditer(text):
        for name in TAGGED.finditer(text, *tag.span(1)):
            if licence := NAMES.get(name[0].lower()):
                found.append((licence, tag.start(), name.end()))
    return sorted(found, key=lambda x: x[1:])


def _scan(batches, columns):
    kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in text_slices(batches, "text"):
        texts = pc.fill_null(batch.column("text"), "")
        hinted = pc.match_substring_regex(texts, HINT).to_pylist()
        found = [licences_of(t) if h else [] for t, h in zip(texts.to_pylist(), hinted)]
        spans = pa.array([[{"licence": x, "start": s, "end": e} for x, s, e in row] for row in found], kind)
        names = pa.array([list(dict.fromkeys(x for x, _, _ in row)) for row in found], pa.list_(pa.string()))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in columns), names, spans], names=[*columns, "licences", "licence_spans"]
        )


@keeps_column_names
def find_licences(documents: DataFrame) -> DataFrame:
    """documents with `licences` (each once, in text order) and `licence_spans` (every place,
    in characters). Whole texts are scanned; null and empty texts have none. Input columns
    with the names of added ones are replaced."""
    columns = [c for c in documents.columns if c.lower() not in ("licences", "licence_spans")]
    documents = documents.select(*columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    added = "licences array<string>, licence_spans array<struct<licence:string,start:bigint,end:bigint>>"
    return documents.mapInArrow(lambda batches: _scan(batches, columns), f"{schema}, {added}")
