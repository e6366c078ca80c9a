"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import pytest

from tillsight.llm.near_duplicates import _met, near_duplicate_groups


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        fold = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", fold)
        k = min(size, len(w))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set())
    label = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and label[i] > label[j]:
                    label[i], changed = label[j], True
    return {i: (len(s), c) for (i, _), s, c in zip(rows, sets, label, strict=True)}


def made_up_rows(seed):
    """Invented texts of many sizes with edited copies and a common passage."""
    rnd = random.Random(seed)
    word = lambda: rnd.choice("abcdefghijklmnop") + str(rnd.randrange(90))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \t\n", "one", "One", "one two", "one\x0btwo", "a a a a a a a a"]
    for n in (3, 6, 8, 9, 10, 11, 13, 15, 17, 20, 23, 26, 28, 30, 35, 60, 120, 400):
        for _ in range(3):
            base = [word() for _ in range(n)] + (passage if n > 50 else [])
            texts.append(" ".join(base))
            for edits in (0, 1, 1, 2, 3, n // 60):
                copy = list(base)
                for _ in range(edits):
                    at = rnd.randrange(len(copy))
                    copy[at:at + rnd.randrange(2)] = [word()] * rnd.randrange(2)
                if rnd.random() < .5:
                    copy = copy[:len(copy) - rnd.randrange(1 + len(copy) // 12)]
                texts.append(" ".join(copy).upper())
    rnd.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size,percent", [(4, 85), (2, 80)])
def test_same_groups_as_all_pairs(spark, size, percent):
    rows = made_up_rows(size)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in near_duplicate_groups(docs, size, percent).collect()}
    assert got == brute_force(rows, size, percent)


def test_group_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr("tillsight.llm.near_duplicates.BLOCK_SETS", 7)
    rows = [(i, " ".join(f"w{k}" for k in range(60)) + f" e{i}") for i in range(40)]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80)
    assert {r.component_id for r in got.collect()} == {0}


def test_odd_rows_and_empty_table(spark):
    schema = "doc_id long, text string, entry int, node string, n int"
    rows = [(None, "x y z", 1, "a", 1), (5, "x y z", 1, "a", 1), (5, "x y z", 1, "a", 1),
            (7, None, None, None, None), (None, None, None, None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 1, 5), (5, 1, 5), (5, 1, 5), (7, 0, 7), (None, 0, None)], key=str)
    assert near_duplicate_groups(spark.createDataFrame([], schema)).count() == 0


def test_copies_send_no_list_entries(spark, monkeypatch):
    """Copies in other partitions than the first one do not meet it bucket by bucket."""
    seen = spark.sparkContext.accumulator(0)

    def counted(table):
        out = _met(table)
        seen.add(out.num_rows)
        return out

    monkeypatch.setattr("tillsight.llm.near_duplicates._met", counted)
    monkeypatch.setattr("tillsight.llm.near_duplicates.BUCKET", 100)
    rows = [(i, " ".join(f"w{k}" for k in range(n))) for i, n in enumerate([90, 12] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(docs, 4, 85).collect()}
    assert got == {i: i % 2 for i, _ in rows}
    assert seen.value == 0
