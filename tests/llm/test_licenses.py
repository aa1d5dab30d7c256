"""Licence notices in made-up texts: neighbouring licences, wrapped and repeated notices, odd rows, and brute force."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from validtime.llm import licenses
from validtime.llm.licenses import LEAST_LIKENESS, TEMPLATES, Templates, words_of

KNOWN = Templates(TEMPLATES, LEAST_LIKENESS)


def names(text: str) -> list[str]:
    return [found.name for found in KNOWN.findings(words_of(text.encode()))]


def test_every_template_finds_itself_only():
    assert [names(text) for _, text in TEMPLATES] == [[name] for name, _ in TEMPLATES]


@pytest.mark.parametrize("text, expected", [
    ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
    ("This work is licensed under the GNU Affero General Public License, version 3.", ["AGPL-3.0"]),
    ("This work is licensed under the GNU General Public License, version 7.", []),
    ("Licensed under the Apache License, Version 1.1.", ["Apache-1.1"]),
    ("Licensed under CC BY-ND 4.0.", ["CC-BY-ND-4.0"]),
    ("Use of this source code is governed by a MIT-style license that can be found in the LICENSE file.", ["MIT"]),
    ("Use of this source code is governed by a house-style license that can be found in the LICENSE file.", []),
    ("Here it says: licensed under the\n# Apache License,\n# Version 2.0. And so on", ["Apache-2.0"]),
    ("Released under the MIT License. Some more words. Licensed under CC BY 4.0.", ["MIT", "CC-BY-4.0"]),
    ("The licence of the driver was under review by the Apache project in version 2.0.", []),
])
def test_neighbouring_licences_are_told_apart(text, expected):
    assert names(text) == expected


def test_numbered_conditions_are_recognised():
    two, three, four = (next(t for n, t in TEMPLATES if n == f"BSD-{i}-Clause") for i in (2, 3, 4))
    for expected, text in (("BSD-2-Clause", two), ("BSD-3-Clause", three), ("BSD-4-Clause", four)):
        listed = text.replace("Redistributions of", "\n\n1. Redistributions of").replace("Redistributions in", "\n\n2. Redistributions in")
        assert names(f"Copyright (c) 2001 Somebody.\n\n{listed}\n\nTHIS SOFTWARE IS PROVIDED AS IS") == [expected]


def test_passages_equal_brute_force():
    draw = random.Random(3)
    templates = [(f"L{i}", " ".join(draw.choices("abcdefgh", k=draw.randrange(3, 12)))) for i in range(12)]
    known = Templates(templates, LEAST_LIKENESS)
    for _ in range(60):
        words = [c.encode() for c in draw.choices("abcdefgh", k=40)] + words_of(draw.choice(templates)[1].encode())
        pairs = list(zip(words, words[1:]))
        expected = {}
        for name, text in templates:
            own = words_of(text.encode())
            own = Counter(zip(own, own[1:]))
            best = max(2 * (Counter(pairs[i:j]) & own).total() / (j - i + own.total())
                       for i in range(len(pairs)) for j in range(i + 1, len(pairs) + 1))
            if best >= LEAST_LIKENESS:
                expected[name] = best
        found: dict[str, float] = {}
        for one in known.alike(words):
            found[one.name] = max(one.likeness, found.get(one.name, 0))
        assert found == pytest.approx(expected)


def test_odd_rows_are_scanned(spark):
    long_text = "word " * 300_000 + "Released under the MIT License." + " word" * 300_000
    rows = [(1, "Some text.\nReleased under the MIT License.\nMore.", 0), (1, "Some text.\nReleased under the MIT License.\nMore.", 0),
            (2, None, 0), (3, "", 0), (None, long_text, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, license int")
    found = sorted((r["doc_id"] or 0, r["license"], r["likeness"], r["passage"], r["licenses"]) for r in licenses.scan_licenses(docs).collect())
    notice = ("MIT", 1.0, "Released under the MIT License.", ["MIT"])
    assert found == [(0, *notice), (1, *notice), (1, *notice), (2, None, None, None, []), (3, None, None, None, [])]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0
