"""Licence notices in documents, found by likeness to licence templates.

Texts and templates are reduced to lower-case words.  A passage, any stretch
of a text whatever its line ends, carries a licence when the Dice coefficient
of their word pairs, twice the common pairs over all pairs, is high enough.

* Two texts can only be that alike if their sizes are, so a template is passed
  over where too few of its pairs lie close enough together.
* Neighbouring licences differ by a word or a number ("Lesser", "version 2").
  Those words must agree, however alike the rest is.
* Of passages that overlap, the one with most common pairs counts, so the
  three conditions of a licence are not taken for one with the first two.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from functools import lru_cache
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from validtime.llm.frames import map_chunks, utf8

LEAST_LIKENESS = 0.8

_REDISTRIBUTION = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following acknowledgement: This "
    "product includes software developed by the organization.")
_ENDORSEMENT = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.")
_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
    "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
    "Software is furnished to do so")
_ANY_PURPOSE = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                "granted")

#: The GNU licences: SPDX identifier, name and version.
_GNU = (
    ("GPL-1.0", "General Public License", "1"), ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"), ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
#: The Creative Commons licences: short and long name.
_COMMONS = (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", f"{_PERMISSION}, subject to the following conditions:"),
    ("MIT", "Use of this source code is governed by an MIT-style license that can be found in the LICENSE file."),
    ("MIT-0", f"{_PERMISSION}."),
    ("ISC", f"{_ANY_PURPOSE}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Licensed under the ISC License."),
    ("0BSD", f"{_ANY_PURPOSE}."),
    ("BSD-2-Clause", _REDISTRIBUTION),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", _REDISTRIBUTION + _ENDORSEMENT),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-4-Clause", _REDISTRIBUTION + _ADVERTISING + _ENDORSEMENT),
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("Apache-2.0 OR MIT", "Licensed under either of the Apache License, Version 2.0 or the MIT license at your option."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
                "use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
             "for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work under the CC0 1.0 Universal"),
)


def _families():
    for spdx, name, version in _GNU:
        yield spdx, f"This work is licensed under the GNU {name}, version {version}."
        yield spdx, f"Licensed under the GNU {name} v{version}."
        yield spdx, (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as "
                     f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
                     "later version.")
        for kind in ("", "-only", "-or-later"):
            yield spdx, f"SPDX-License-Identifier: {spdx}{kind}"
    for short, name in _COMMONS:
        for version in ("2.0", "2.5", "3.0", "4.0"):
            spdx = f"CC-{short}-{version}"
            yield spdx, f"Licensed under CC {short} {version}."
            kind = "International" if version == "4.0" else "Unported" if version == "3.0" else "Generic"
            yield spdx, f"This work is licensed under a Creative Commons {name} {version} {kind} License."
            yield spdx, f"SPDX-License-Identifier: {spdx}"
    for spdx in dict.fromkeys(spdx for spdx, _ in _NOTICES if " " not in spdx):
        yield spdx, f"SPDX-License-Identifier: {spdx}"


#: Licence notices and conditions by SPDX identifier, as projects and pages print them.
TEMPLATES = (*_NOTICES, *_families())

#: Words that tell neighbouring licences apart.  A passage must hold the same of them as its template.
TELLING = frozenset(
    b"mit mit-style isc bsd bsd-style 2-clause 3-clause apache software gnu lesser library affero mozilla eclipse boost cc0 "
    b"unencumbered granted conditions provided redistributions advertising endorse either by by-sa by-nd by-nc by-nc-sa by-nc-nd "
    b"attribution attribution-sharealike attribution-noderivatives attribution-noncommercial attribution-noncommercial-sharealike "
    b"attribution-noncommercial-noderivatives spdx-license-identifier".split())

# Marks end words, except dots and dashes inside numbers and names; letters are lower-cased.
_SPACED = bytes.maketrans(b"\"'(),;:!?<>[]{}*#/\\|=`", b" " * 22)
_VERSION = re.compile(rb"v?\.?(\d+(?:\.\d+)*?)(?:\.0)*")


def _plain(word: bytes) -> bytes:
    """A word without outer marks; versions are written alike (``v2.0`` is ``2``)."""
    word = word.strip(b".-_")
    version = word[-1:].isdigit() and _VERSION.fullmatch(word)
    return version[1] if version else word


def words_of(passage: bytes) -> list[bytes]:
    """The words of a passage as they are compared."""
    return [w for word in passage.lower().translate(_SPACED).split() if (w := _plain(word))]


def _quoted(text: bytes, first: int, last: int) -> str:
    """The part of ``text`` from its word number ``first`` to ``last``, as written."""
    spans = [found.span() for found in re.finditer(rb"[^ \t\n\r\x0b\f]+", text.lower().translate(_SPACED)) if _plain(found[0])]
    return text[spans[first][0]:spans[last][1]].decode("utf-8", "replace")


class Finding(NamedTuple):
    """A passage from word ``first`` to ``last`` that carries a licence."""

    common: int
    likeness: float
    name: str
    first: int
    last: int


class Templates:
    """The templates, found by the word pairs they hold."""

    def __init__(self, templates, least: float):
        self.least = least
        self.names, self.pairs, self.sizes, self.telling, self.needed = [], [], [], [], []
        self.holding: dict[tuple[bytes, bytes], list[int]] = {}
        for number, (name, text) in enumerate(templates):
            words = words_of(text.encode())
            pairs = Counter(zip(words, words[1:]))
            self.names.append(name)
            self.pairs.append(pairs)
            self.sizes.append(pairs.total())
            self.telling.append(TELLING.intersection(words))
            self.needed.append(self.telling[-1] | {word for word in words if word[:1].isdigit()})
            for pair in pairs:
                self.holding.setdefault(pair, []).append(number)

    def alike(self, words: list[bytes]) -> list[Finding]:
        """For each template and each place a passage may begin, the passage most like the template, if alike enough."""
        vocabulary = set(words)
        possible = {number for number, needed in enumerate(self.needed) if needed <= vocabulary}
        if not possible:
            return []
        pairs = list(zip(words, words[1:]))
        places: dict[int, list[int]] = {number: [] for number in possible}
        for at, pair in enumerate(pairs):
            for number in self.holding.get(pair, ()):
                if number in possible:
                    places[number].append(at)
        found = []
        for number, shared in places.items():
            size = self.sizes[number]
            # Bounds of a passage's size, and so of the pairs that it must share.
            fewest = max(1, ceil(size * self.least / (2 - self.least) - 1e-9))
            most = size * (2 - self.least) / self.least + 1e-9
            for begin in range(len(shared) - fewest + 1):
                if shared[begin + fewest - 1] - shared[begin] < most:
                    best = self._longest_from(number, pairs, shared, begin, most)
                    if best and self._agrees(number, words[best.first:best.last + 1]):
                        found.append(best)
        return found

    def _longest_from(self, number: int, pairs, shared: list[int], begin: int, most: float) -> Finding | None:
        """The passage most like a template that begins with the given shared pair and ends with another."""
        left, size, first = dict(self.pairs[number]), self.sizes[number], shared[begin]
        common, best = 0, None
        for place in range(begin, len(shared)):
            at = shared[place]
            if at - first >= most:
                break
            if left[pairs[at]]:
                left[pairs[at]] -= 1
                common += 1
                likeness = 2 * common / (at - first + 1 + size)
                if likeness >= self.least and (best is None or likeness >= best.likeness):
                    best = Finding(common, likeness, self.names[number], first, at + 1)
        return best

    def _agrees(self, number: int, words: list[bytes]) -> bool:
        """Whether a passage holds the telling words and the versions of a template, and no other telling words."""
        held = set(words)
        return self.needed[number] <= held and held & TELLING <= self.telling[number]

    def findings(self, words: list[bytes]) -> list[Finding]:
        """The passages that carry a licence, in text order; of those that overlap, the one with most common pairs."""
        kept: list[tuple[int, Finding]] = []
        for one in sorted(self.alike(words), key=lambda f: (-f.common, -f.likeness, f.name, f.first)):
            place = bisect_left(kept, (one.last,))
            if not place or kept[place - 1][1].last < one.first:
                if place == len(kept) or kept[place][0] > one.last:
                    insort(kept, (one.first, one))
        return [finding for _, finding in kept]


@lru_cache(maxsize=4)
def _prepared(templates, least: float) -> Templates:
    return Templates(templates, least)


def scan_licenses(docs: DataFrame, templates=TEMPLATES, least: float = LEAST_LIKENESS) -> DataFrame:
    """``(doc_id, license, likeness, passage, licenses)`` for every row of ``docs``.

    ``licenses`` names every licence that the text carries, each once, in text
    order.  ``license`` is the one whose passage is most like its template, and
    ``passage`` that passage; of equal likeness the greater name, then the
    first passage counts.  Texts without a licence, null and empty ones too,
    have nulls and an empty list.  Repeated rows are judged each for itself,
    and other columns of ``docs`` are ignored.
    """

    def chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = _prepared(templates, least)
        rows = []
        for text in utf8(batch.column(1)):
            found = known.findings(words_of(text))
            best = max(found, key=lambda f: (f.likeness, f.name, -f.first), default=None)
            rows.append((best.name, best.likeness, _quoted(text, best.first, best.last), list(dict.fromkeys(f.name for f in found)))
                        if best else (None, None, None, []))
        kinds = pa.string(), pa.float64(), pa.string(), pa.list_(pa.string())
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
        return pa.record_batch([batch.column(0), *columns], names=["doc_id", "license", "likeness", "passage", "licenses"])

    return map_chunks(docs.select(F.col("doc_id").cast("bigint"), "text"), chunk,
                      "doc_id bigint, license string, likeness double, passage string, licenses array<string>")
