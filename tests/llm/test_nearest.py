"""Nearest neighbours against brute force over all vectors."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tillsight.llm.nearest import nearest_neighbours


def brute_force(rows, top):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], float)
    out = {}
    for i, v in rows:
        if i % 20 == 0:
            scores = vectors @ np.array(v, float)
            order = [k for k in np.lexsort((ids, -scores)) if ids[k] != i][:top]
            out[i] = [(int(ids[k]), float(scores[k])) for k in order]
    return out


def compare(spark, rows, **options):
    docs = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<float>")
    rows = [(r.vec_id, r.embedding) for r in docs.collect()]
    want, got = brute_force(rows, 20), {}
    for r in nearest_neighbours(docs, F.col("vec_id") % 20 == 0, **options).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    assert got.keys() == want.keys()
    vectors = {i: np.array(v, float) for i, v in rows}
    for q, near in got.items():
        assert len(near) == len(want[q]) or options
        assert all(abs(s - vectors[q] @ vectors[i]) < 1e-9 for i, s in near)
        assert near == sorted(near, key=lambda x: (-x[1], x[0]))
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    return hits / sum(map(len, want.values()))


def test_recall_on_table(spark):
    table = spark.read.parquet(os.path.join(tables_dir("sf0.1"), "embeddings.parquet"))
    assert compare(spark, [(r.vec_id, r.embedding) for r in table.collect()]) >= 0.9


def test_lengths_and_copies(spark):
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(40, 24))
    rows = [(i, (centres[i % 40] + 0.2 * rnd.normal(size=24)) * 2.0 ** (i % 5)) for i in range(2000)]
    rows += [(i, np.ones(24)) for i in range(2000, 2600)]
    assert compare(spark, rows) >= 0.9


def test_two_hashes_on_close_groups(spark):
    """More hashes serve large collections, whose nearest vectors are close."""
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(40, 24))
    rows = [(i, centres[i % 40] + 0.05 * rnd.normal(size=24)) for i in range(2000)]
    assert compare(spark, rows, hashes=2, tables=10, probes=4) >= 0.9


def test_few_vectors_are_all_found(spark):
    rnd = np.random.default_rng(5)
    assert compare(spark, [(i, rnd.normal(size=64)) for i in range(15)]) == 1
    assert compare(spark, [(i, rnd.normal(size=3)) for i in range(30)]) == 1


def test_odd_rows(spark):
    schema = "vec_id long, embedding array<float>, query int, id string"
    rows = [(0, [1.0, 0.0], 1, "x"), (0, [1.0, 0.0], 1, "x"), (1, [0.5, 0.0], 1, "x"), (2, None, 1, "x"), (3, [0.0, 0.0], 1, "x"),
            (4, [None, 1.0], 1, "x"), (5, [float("nan"), 1.0], 1, "x"), (None, [1.0, 1.0], 1, "x"), (20, [1.0], 1, "x"),
            (40, [float("inf"), 0.0], 1, "x"), (60, [], 1, "x")]
    got = nearest_neighbours(spark.createDataFrame(rows, schema), F.col("vec_id") % 20 == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 0.5)]
    assert nearest_neighbours(spark.createDataFrame([], schema), F.col("vec_id") % 20 == 0).count() == 0
