"""Licence notices and texts, recognised sentence by sentence.

Every sentence of a document is normalised and looked up among the sentences of
known licences. What remains of the document is a sequence of identifiers, in
which ordered rules are found; other sentences may stand between those of a
rule, since notices are often interrupted by names and dates.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from adweave.llm.exact_ids import map_documents

MAX_BETWEEN = 3
PASSAGE_WORDS = 14

# Identifier and wording of each known sentence.
SENTENCES = {
    "apache-terms": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-use": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "rights-reserved": "All rights reserved",
    "apache-title": "Apache License Version 2.0, January 2004",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-old-grant": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "mpl1-terms": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the License",
    "epl2-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "epl1-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software",
}

# Rule name, licence and the sentences that must follow each other.
RULES = [
    ("apache-file-header", "Apache-2.0", ["apache-terms", "apache-copy"]),
    ("apache-terms", "Apache-2.0", ["apache-terms"]),
    ("apache-text", "Apache-2.0", ["apache-title"]),
    ("apache-header", "Apache-2.0", ["apache-notice", "apache-use", "apache-copy"]),
    ("apache-notice", "Apache-2.0", ["apache-notice"]),
    ("mit-text", "MIT", ["mit-grant", "as-is"]),
    ("mit-notice", "MIT", ["mit-notice"]),
    ("mit-licensed", "MIT", ["mit-licensed"]),
    ("gpl3-header", "GPL-3.0-or-later", ["gpl-free", "gpl-warranty"]),
    ("gpl3-free", "GPL-3.0-or-later", ["gpl-free"]),
    ("gpl3-notice", "GPL-3.0-only", ["gpl3-work"]),
    ("cc-by-nc-notice", "CC-BY-NC-4.0", ["cc-by-nc"]),
    ("cc-by-notice", "CC-BY-4.0", ["cc-by"]),
    ("cc-by-sa-notice", "CC-BY-SA-4.0", ["cc-by-sa"]),
    ("all-rights-reserved", "LicenseRef-all-rights-reserved", ["rights-reserved"]),
    ("bsd-4-clause", "BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("bsd-3-clause", "BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("bsd-2-clause", "BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("isc-text", "ISC", ["isc-grant"]),
    ("isc-old-text", "ISC", ["isc-old-grant"]),
    ("mpl2-header", "MPL-2.0", ["mpl2-terms"]),
    ("mpl2-text", "MPL-2.0", ["mpl2-title"]),
    ("mpl1-header", "MPL-1.1", ["mpl1-terms"]),
    ("epl2-header", "EPL-2.0", ["epl2-terms"]),
    ("epl1-header", "EPL-1.0", ["epl1-terms"]),
    ("boost-text", "BSL-1.0", ["boost-grant"]),
]

# The GNU licences share their wording: identifier, name, version, and the date in the title.
_GNU = [
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]
_FOUNDATION = "as published by the Free Software Foundation"
for _licence, _name, _version, _date in _GNU:
    _terms, _id = f"under the terms of the {_name}", _licence.lower()
    for _form, _range, _text in (
        ("either-later", "or-later", f"{_terms} {_FOUNDATION}, either version {_version} of the License, or (at your option) any later version"),
        ("later", "or-later", f"{_terms} {_FOUNDATION}, version {_version} of the License, or (at your option) any later version"),
        ("only", "only", f"{_terms} {_FOUNDATION}, version {_version} of the License"),
        ("version-only", "only", f"{_terms} version {_version} {_FOUNDATION}"),
        ("text", "only", f"{_name} Version {_version}, {_date}"),
    ):
        SENTENCES[f"{_id}-{_form}"] = _text
        RULES.append((f"{_id}-{_form}", f"{_licence}-{_range}", [f"{_id}-{_form}"]))

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _terms, _name in _CREATIVE_COMMONS.items():
    for _article in ("a", "the"):
        _id = f"cc-{_terms.lower()}-4.0-{_article}"
        SENTENCES[_id] = f"This work is licensed under {_article} Creative Commons {_name} 4.0 International License"
        RULES.append((_id, f"CC-{_terms}-4.0", [_id]))

# Texts that are known by their first sentence.
for _id, _licence, _text in (
    ("unlicense-text", "Unlicense", "This is free and unencumbered software released into the public domain"),
    ("zlib-grant", "Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"),
):
    SENTENCES[_id] = _text
    RULES.append((_id, _licence, [_id]))

# The names that short notices and headings use.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
    **{
        f"{licence}-only": [f"{name} v{float(version)}", f"{name} v{version}", f"{name}, version {version}"]
        for licence, name, version, _ in _GNU
    },
}
_SUBJECTS = ("", "This project is ", "This software is ", "This code is ", "This work is ")
_VERBS = ("licensed under the", "released under the", "distributed under the")
# A short notice may go on like this.
_POINTER = re.compile(r" see the licen[cs]e")


def _add_short_forms() -> None:
    """Headings, one-line notices and SPDX tags; wordings that are known already keep their rules."""
    known = {normalised(text) for text in SENTENCES.values()}
    texts = [rule for rule in RULES if rule[0] in ("mit-text", "bsd-2-clause", "bsd-3-clause", "isc-text", "isc-old-text", "unlicense-text")]

    def add(sentence: str, licence: str, text: str) -> None:
        if normalised(text) not in known:
            known.add(normalised(text))
            SENTENCES[sentence] = text
            RULES.append((sentence, licence, [sentence]))

    for licence in sorted({licence for _, licence, _ in RULES if not licence.startswith("LicenseRef")}):
        add(f"{licence.lower()}-tag", licence, f"SPDX-License-Identifier: {licence}")
    for licence, names in NAMES.items():
        for n, name in enumerate(names):
            heading = f"{licence.lower()}-heading-{n}"
            add(heading, licence, name)
            # A heading above the text belongs to the text.
            RULES.extend((f"{rule}-headed-{n}", licence, [heading, *wanted]) for rule, of, wanted in texts if of == licence)
            for k, notice in enumerate(s + v + " " + name for s in _SUBJECTS for v in _VERBS):
                add(f"{licence.lower()}-short-{n}-{k}", licence, notice)


# Every known sentence holds one of these, so texts with none are passed over.
ANCHORS = ("licen", "permission", "warrant", "redistribut", "rights", "acknowledg", "unencumbered")

# The stop of "v. 2.0" ends no sentence.
_STOP = re.compile(r"(?<![^A-Za-z]v)[.!?](?=\s|$)")
_SIGNS = re.compile(r"[^a-z0-9]+")
_LATER = re.compile(r" or (at your option )?(any )?(later|newer)\b")


def normalised(sentence: str) -> str:
    """Lower-case letters and digits, everything else one blank."""
    return _SIGNS.sub(" ", sentence.lower().replace("https:", "http:")).strip()


_add_short_forms()
_KNOWN = {normalised(text): name for name, text in SENTENCES.items()}
_PASSAGES = {text: name for text, name in _KNOWN.items() if text.count(" ") + 1 >= PASSAGE_WORDS}
_SHORT = {text: name for text, name in _KNOWN.items() if text not in _PASSAGES}
_LONGEST = max(map(len, _SHORT))


def _wordings(joined: str, begins: dict[int, int], ends: set[int]) -> list[tuple[int, str]]:
    """Place and identifier of the known wordings in a normalised sentence, less those inside a longer one."""
    spans = []
    for words, name in _PASSAGES.items():
        at = joined.find(words)
        while at >= 0:
            end = at + len(words)
            if (at == 0 or joined[at - 1] == " ") and joined[end : end + 1] in ("", " "):
                spans.append((at, end, name))
            at = joined.find(words, at + 1)
    stops = sorted(ends)
    for at in begins:
        for end in stops[bisect_right(stops, at) : bisect_right(stops, at + _LONGEST)]:
            if joined[at:end] in _SHORT:
                spans.append((at, end, _SHORT[joined[at:end]]))
    spans = [span for span in spans if not _LATER.match(joined, span[1])]
    return sorted(
        (at, name)
        for at, end, name in spans
        if not any(a <= at and end <= b and b - a > end - at for a, b, _ in spans)
    )


def sentence_ids(text: str) -> list[tuple[int, int, str]]:
    """``number, offset, identifier`` of each known sentence, in order.

    A sentence ends at a stop before white space. Line breaks inside it are
    blanks, yet a known sentence may also begin at any line of it, as below a
    heading without a stop, and end with a line. Wordings of 14 words and more
    are unmistakable and may stand anywhere in a sentence, as in a text whose
    line breaks are lost; their offset is that of the line.
    """
    found, start = [], 0
    for number, stop in enumerate([*(m.start() for m in _STOP.finditer(text)), len(text)]):
        raw = text[start:stop]
        if any(anchor in raw.lower() for anchor in ANCHORS):
            joined, begins, offset = "", {}, start
            for line in raw.split("\n"):
                words = normalised(line)
                if words:
                    joined += " " * bool(joined)
                    begins[len(joined)] = offset
                    joined += words
                offset += len(line) + 1
            ends = {at - 1 for at in begins} | {len(joined)} | {m.start() for m in _POINTER.finditer(joined)}
            for at, name in _wordings(joined, begins, ends):
                found.append((number, begins[max(b for b in begins if b <= at)], name))
        start = stop + 1
    return found


def licence_matches(text: str) -> list[tuple[str, str, int, list[str]]]:
    """``rule, licence, offset, sentences`` of every rule met; longer rules take their sentences first."""
    known, used, out = sentence_ids(text), set(), []
    for rule, licence, wanted in sorted(RULES, key=lambda r: -len(r[2])):
        for first, (number, offset, name) in enumerate(known):
            if name != wanted[0] or first in used:
                continue
            taken, last = [first], number
            for after in range(first + 1, len(known)):
                if len(taken) == len(wanted) or known[after][0] - last > MAX_BETWEEN + 1:
                    break
                if after not in used and known[after][2] == wanted[len(taken)]:
                    taken.append(after)
                    last = known[after][0]
            if len(taken) == len(wanted):
                used.update(taken)
                out.append((rule, licence, offset, wanted))
    return sorted(out, key=lambda m: m[2])


def licence_scan(docs: DataFrame) -> DataFrame:
    """One row ``doc_id, licence, rule, position, sentences`` per licence rule met in a document.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    ``position`` is the offset in characters of the first sentence. The full text
    of a licence may hold a sample notice, which gives a row of its own. A document
    that names a licence twice gives two rows; NULL and empty texts and those
    without a known licence give none; repeated rows give repeated matches.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, rows = [], []
            for at, text in enumerate(batch["text"]):
                if isinstance(text, str) and any(anchor in text.lower() for anchor in ANCHORS):
                    for rule, licence, offset, sentences in licence_matches(text):
                        ids.append(at)
                        rows.append((licence, rule, offset, sentences))
            if rows:
                out = pd.DataFrame(rows, columns=["licence", "rule", "position", "sentences"])
                yield out.assign(doc_id=batch["doc_id"].iloc[ids].to_numpy())

    schema = "doc_id long, licence string, rule string, position long, sentences array<string>"
    return map_documents(docs.select("doc_id", "text"), scan, schema)
