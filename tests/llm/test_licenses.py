"""Licence passages against every window of a text compared one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

from tillsight.llm.license_templates import TEMPLATES
from tillsight.llm.licenses import Templates, license_passages
from tillsight.llm.words import PLAIN, text_words


def pairs(words):
    return Counter(zip(words, words[1:], strict=False))


def plain_words(text):
    return re.sub(r"[\x00-\x2f\x3a-\x60\x7b-\x7f]", " ", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text)).split(" ")


def test_finds_what_all_windows_find():
    rnd = random.Random(4)
    known = Templates(TEMPLATES, 0.8)
    short = [(n, [w for w in plain_words(t) if w]) for n, t in TEMPLATES if len(t) < 120]
    vocabulary = sorted({w for _, t in short for w in t}) + ["river", "boat", "ferry"]
    for _ in range(150):
        words = rnd.choices(vocabulary, k=rnd.randint(0, 12))
        name, notice = rnd.choice(short)
        notice = [w for w in notice if rnd.random() > 0.08]
        words = words + notice + rnd.choices(["river", "boat"], k=5)
        best = max((2 * sum((pairs(words[a:b]) & pairs(t)).values()) / (b - a - 1 + len(t) - 1)
                    for a in range(len(words)) for b in range(a + 2, len(words) + 1) for _, t in short), default=0)
        got = known.passages(next(text_words([" ".join(words)], PLAIN)))
        assert bool(got) == (best >= 0.8)
        assert not got or abs(max(x["dice"] for x in got) - best) < 1e-9


GNU = """{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public License
as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version.
{0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details. You should have
received a copy of the GNU {1}General Public License along with {0}; if not, see <https://www.gnu.org/licenses/>."""


def test_each_licence_yields_its_own_identifier():
    known = Templates(TEMPLATES, 0.8)
    found = lambda text: [p["license"] for p in known.passages(next(text_words([f"river boat {text} ferry"], PLAIN)))]
    for name, text in TEMPLATES:
        assert found(text) == [name]
    for work in ("This program", "This library", "Ferry"):
        for name, title, version in (("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"),
                                     ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3")):
            assert found(GNU.format(work, title, version)) == [f"{name}-or-later"]


def test_changed_whole_licence_covers_its_notice():
    """The notice at the end of a licence is part of it, also if the licence has changed words."""
    known = Templates(TEMPLATES, 0.8)
    for name in ("GPL-3.0", "AGPL-3.0", "Apache-2.0"):
        text = max((t for n, t in TEMPLATES if n == name), key=len).replace("distribut", "deliver", 5)
        assert [p["license"] for p in known.passages(next(text_words([text], PLAIN)))] == [name]


def test_column(spark):
    mit = TEMPLATES[0][1]
    rows = [(None, []), ("", []), ("word", []), ("the use of the software in the world " * 5000, []),
            ("x " * 100_000 + mit.upper().replace("COPY,", "") + " y", ["MIT"]),
            ("A.\nReleased under the MIT License.\nB\nLicensed under CC BY-NC 4.0.", ["MIT", "CC-BY-NC-4.0"])]
    docs = spark.createDataFrame([(t,) for t, _ in rows], "text string")
    got = [[p.license for p in r.p] for r in docs.select(license_passages("text").alias("p")).collect()]
    assert got == [want for _, want in rows]
