"""Quality statistics against plain Python, and rejection of planted outliers."""

from __future__ import annotations

import random
import re

from tillsight.llm.quality import document_quality, good_documents

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(again)


def made_up_rows():
    """Invented prose of two languages, and documents full of symbols."""
    rnd = random.Random(5)
    rows = []
    for i in range(700):
        lang = ("en", "xx", None)[i % 3 if i % 50 == 0 else i % 2]
        words = ["".join(rnd.choices("abcdeé", k=rnd.randint(2, 7 + 4 * (lang == "xx"))))
                 for _ in range(rnd.randint(60, 150))]
        if i % 60 == 7:
            words = [w + "$$$" for w in words]
        text = " ".join(words)
        rows.append((i, text.replace(" ", "\n", i % 5), lang, "s" + str(i % 2), "x"))
    rows += [(None, None, None, None, None), (901, "", "en", "s0", "x"), (902, "a b\n\na b\n", "en", "s1", "x"),
             (903, "a a a a a\x0b a\x1ca b", "en", "s1", "x"), (904, "same line\n" * 60, "en", "s1", "x")]
    return rows + rows[:3]


def test_statistics_and_outliers(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    got = document_quality(docs).collect()
    assert len(got) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    for r in got:
        n, *rest = plain(texts[r.doc_id])
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == [n, *rest]
        assert r.base_failed == (n < 50 or 100 * rest[3] > 50 * n)
        full_of_symbols = r.doc_id is not None and r.doc_id < 700 and r.doc_id % 60 == 7
        assert r.kept == (not r.base_failed and not full_of_symbols), r
    good = good_documents(docs)
    assert good.columns == docs.columns
    assert sorted(r.doc_id for r in good.collect()) == sorted(r.doc_id for r in got if r.kept)


def test_empty_table(spark):
    assert document_quality(spark.createDataFrame([], SCHEMA)).count() == 0
