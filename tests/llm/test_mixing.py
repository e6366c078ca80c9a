"""Source mixing against a plain computation of targets and copies."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tillsight.llm.mixing import mixed_documents, mixing_plan


def made_up_rows():
    """Invented documents: one large source, small ones, an empty one and a null source."""
    rows, at = [], 0
    for source, count in (("b", 900), ("a", 40), ("é", 300), ("Z", 5), (None, 60), ("void", 3)):
        for k in range(count):
            text = None if source == "void" else "\x0bw x " * (1 + k % 9)
            rows.append((at, text, source, "kept as it is"))
            at += 1
    return rows


def plain_targets(sizes, weights, most):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-32-be"))
    order += [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free for s in order}
        over = {s for s in order if s not in full and target[s] >= most * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_and_copies(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    sizes, size_of = {}, {}
    for i, text, source, _ in rows:
        size_of[i] = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] = sizes.get(source, 0) + size_of[i]
    target = plain_targets(sizes, (1, 2, 3), 3)
    plan = mixing_plan(docs).collect()
    source_of = {i: s for i, _, s, _ in rows}
    taken = dict.fromkeys(sizes, 0)
    for r in plan:
        s = source_of[r.doc_id]
        assert r.size == size_of[r.doc_id] and r.source_size == sizes[s]
        assert abs(r.target - target[s]) < 1e-6
        rate = target[s] / sizes[s] if sizes[s] else 0
        assert r.copies in (int(rate), int(rate) + (rate > int(rate)))
        taken[s] += r.copies * r.size
    for s in ("b", "é", None):
        assert abs(taken[s] - target[s]) < 0.15 * target[s]
    mix = mixed_documents(docs)
    assert mix.columns == docs.columns
    got = {r.doc_id: r.n for r in mix.groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert got == {r.doc_id: r.copies for r in plan if r.copies}


def test_without_words_and_empty(spark):
    schema = "doc_id long, text string, source string"
    plan = mixing_plan(spark.createDataFrame([(None, None, None), (1, " ", "a")], schema)).collect()
    assert [(r.size, r.target, r.copies) for r in plan] == [(0, 0.0, 0)] * 2
    assert mixing_plan(spark.createDataFrame([], schema)).count() == 0
    assert mixed_documents(spark.createDataFrame([], schema)).count() == 0
