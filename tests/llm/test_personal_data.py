"""Personal data: base spans against plain Python, candidates on sentences not in training."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tillsight.llm.personal_data import (
    KINDS, candidate_model, redacted, with_personal_spans, without_personal_data)


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10))
               for i, c in enumerate(reversed(digits))) % 10 == 0


def plain(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    found = [(m.start(), order, m.end(), kind) for order, kind in enumerate(KINDS)
             for m in re.finditer(rules[kind][0], text or "") if rules[kind][1](m[0])]
    return sorted(found)


def made_up_texts():
    """Random strings over the characters that matter, and invented addresses and numbers."""
    rnd = random.Random(3)
    parts = ["a@b.co", "a@b.c_x@d.e", "@", ".", "1.2.3.4", "300.1.1.1", "01.002.3.255", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+44 20 7946 0958", "+1(555)010.4477", "+12", " ", "\n", "é", "\U0001f600", "-",
             "x", "7", "22", "555", "0" * 13, "a.b@c-d.e.f.", "+", ","]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(1, 25))) for _ in range(1500)]
    return [None, "", "é" * 50_000 + " a@b.co", "1" * 60_000, "a." * 60_000, "a@b" + ".c" * 30_000] + texts


def test_base_spans_and_redaction(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = with_personal_spans(docs, candidate_model(spark)).withColumn("out", redacted("text", "base_spans"))
    for r in found.collect():
        want = plain(texts[r.i])
        assert [tuple(s) for s in r.base_spans] == want, texts[r.i]
        assert set(r.base_spans) <= set(r.spans)
        out, at = "", 0
        for start, _, end, kind in want:
            if start >= at:
                out += texts[r.i][at:start] + f"<{kind.upper()}>"
            at = max(at, end)
        assert r.out == (None if texts[r.i] is None else out + texts[r.i][at:])


def test_candidates_on_new_sentences(spark):
    # Invented sentences with openings and numbers that the training rows do not have.
    personal = ["Give us a call, 0161 496 0123, any time", "dial (212) 555-0198 now", "cell 415-555-0132",
                "mail me: pat.roe (at) sample (dot) org", "contact max[at]sample[dot]com today"]
    clean = ["From 2003-2007 it rose", "Invoice 5551 2398", "It took 12 34 tries", "ISBN 978 0 306 40615 7",
             "We sat at home. Then it rained", "on 03.04.2020 we met", "", "version 10.20.30", "pages 100-120"]
    docs = spark.createDataFrame([(t,) for t in personal + clean], "text string")
    found = [len(r.spans) > 0 for r in with_personal_spans(docs, candidate_model(spark)).collect()]
    assert sum(found[:5]) >= 4 and not any(found[5:]), found


def test_phone_lists(spark):
    """A word announces all numbers after it, and clear phone formats need none.  All numbers are made up."""
    rows = [("Tel. 020 7946 0958 or 020 7946 0959", 2), ("Phone: 5550104477, 5550104478", 2), ("Jane Roe (555) 010-4477", 1),
            ("Jane Roe (555) 010-4477\nJohn Poe 555-010-2299\nAnn Loe 07700 900123\nKim Moe 0171/5550199", 4),
            ("Order no. 5550104477 or 5550104478", 0), ("on 01.02.2020 12:30 we met", 0), ("the 5550104477 stars", 0)]
    docs = spark.createDataFrame(rows, "text string, want int")
    got = [(r.text, len(r.spans)) for r in with_personal_spans(docs, candidate_model(spark)).collect()]
    assert got == rows


def test_keeps_columns(spark):
    schema = "doc_id long, text string, spans int, row string"
    docs = spark.createDataFrame([(1, "to a@b.co", 3, "x"), (None, None, None, None)], schema)
    got = without_personal_data(docs)
    assert got.columns == docs.columns
    assert [tuple(r) for r in got.collect()] == [(1, "to <EMAIL>", 3, "x"), (None, None, None, None)]
    assert without_personal_data(spark.createDataFrame([], schema)).select(F.count("*")).first()[0] == 0
