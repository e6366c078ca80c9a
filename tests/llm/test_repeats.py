"""Repeated passages against a comparison of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tillsight.llm import repeats
from tillsight.llm.repeats import pieces, sorted_suffixes, without_repeats


def plain_spans(texts: list[str | None], length: int) -> list[list[tuple[int, int]]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d) + 1)
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        edges = [k for k in range(len(d) + 1) if gone[k] != (gone[k - 1] if k else 0)]
        out.append(list(zip(edges[::2], edges[1::2], strict=True)))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Invented texts with shared passages, near copies, short periods and short texts."""
    picks = random.Random(seed)
    def words(n):
        return "".join(picks.choice("abcdé ") for _ in range(n))
    passage = words(130)
    texts: list[str | None] = [words(picks.randrange(0, 60)) + passage[picks.randrange(60):picks.randrange(70, 130)]
                               + words(picks.randrange(60)) for _ in range(40)]
    long = words(400)
    for _ in range(12):
        k = picks.randrange(400)
        texts.append(long[:k] + "#" + long[k + 1:])
    return [*texts, long, long, None, "", "ab" * 90, "x" * 200, "x" * 39, "abab" * 20, "single period " * 4, long[200:] + long[:200]]


def test_sorted_suffixes():
    texts = [(t or "").encode() for t in made_up_texts(1)[-20:]]
    groups = list(sorted_suffixes(texts, 40))
    strings = [{texts[t][at:at + 40] for t, at in g} for g in groups]
    assert all(len(s) == 1 for s in strings)
    order = [s.pop() for s in strings]
    assert order == sorted(set(order))
    assert sum(map(len, groups)) == sum(max(0, len(t) - 39) for t in texts)


def test_windows_of_a_long_text_give_the_same_keys():
    data = np.frombuffer("".join(t or "" for t in made_up_texts(2)).encode(), np.uint8)
    whole, cut = (pieces(data, 40, window) for window in (1 << 18, 150))
    suffixes = len(data) - 39
    assert whole.shape[1] < cut.shape[1] and whole[1].sum() == cut[1].sum() == suffixes
    assert (np.repeat(whole[2], whole[1]) == np.repeat(cut[2], cut[1])).all()


@pytest.mark.parametrize("group", [1000, 3])
def test_against_all_strings(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)   # 3: most strings are counted instead of sorted
    texts = made_up_texts(group)
    rows = [(k if k % 9 else None, t, "kept out") for k, t in enumerate(texts)]
    rows += [rows[1], rows[9]]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string, mark string"), 40).collect()
    expected = Counter()
    for (doc_id, text, _), spans in zip(rows, plain_spans([r[1] for r in rows], 40), strict=True):
        data = (text or "").encode()
        kept = b"".join(data[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(data)],
                                                  strict=True))
        expected[doc_id, len(data), tuple(spans), kept] += 1
    assert Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in got) == expected


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
