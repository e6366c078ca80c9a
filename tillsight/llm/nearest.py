"""Approximate nearest neighbours by inner product with cross-polytope hashing.

Vectors are turned by fast pseudo-rotations (three rounds of random signs and a
Hadamard transform) and assigned to the nearest signed axis.  A query probes the
several axes nearest to it in each of a few tables, and all vectors found there
are ranked by their exact inner products.  A query that finds too few vectors is
compared with all.

Inner products also grow with a vector's length.  So the vectors are divided
into bands of similar length, and within a band each is completed to a common
length by one more coordinate that is 0 for queries: the largest inner product
then belongs to the smallest angle.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillsight.llm.tables import stored

#: Vectors and queries that one comparison task holds.
BLOCK = 4096


@cache
def _signs(size: int, table: int) -> np.ndarray:
    return np.random.default_rng([size, table]).choice([-1.0, 1.0], (3, size))


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-rotation of the rows of ``vectors``; their width is a power of two."""
    out = vectors
    for signs in _signs(vectors.shape[1], table):
        out = out * signs
        half = 1
        while half < out.shape[1]:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(out.shape)
            half *= 2
        out = out / np.sqrt(out.shape[1])
    return out


def nearest_axes(vectors: np.ndarray, table: int, count: int, hashes: int) -> np.ndarray:
    """The ``count`` ** ``hashes`` best buckets of each row; a bucket names one axis for each hash.

    Rows with fewer than ``count`` signed axes get all of them.
    """
    buckets = np.zeros((len(vectors), 1), np.int64)
    for k in range(hashes):
        turned = rotated(vectors, table * hashes + k)
        turned = np.concatenate((turned, -turned), 1)
        most = min(count, turned.shape[1])
        axes = np.argpartition(-turned, most - 1, 1)[:, :most] if count > 1 else turned.argmax(1)[:, None]
        buckets = (buckets[:, :, None] * turned.shape[1] + axes[:, None, :]).reshape(len(vectors), -1)
    return buckets


def _completed(vectors: np.ndarray, reach: np.ndarray | None) -> np.ndarray:
    """Rows scaled to length 1, padded to a power of two; ``reach`` is the length to complete to."""
    length = np.linalg.norm(vectors, axis=1)
    width = 1 << int(vectors.shape[1]).bit_length()
    out = np.zeros((len(vectors), width))
    scale = length if reach is None else reach
    out[:, :vectors.shape[1]] = vectors / scale[:, None]
    out[:, vectors.shape[1]] = np.sqrt(np.maximum(0, 1 - (length / scale) ** 2))
    return out


def _usable(vector: str) -> Column:
    """Not null, without null or non-finite components, and not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _placed(rows: DataFrame, tables: int, count: int, hashes: int) -> DataFrame:
    """Rows (id, vector, band, reach) with one row for each table and bucket."""
    def run(frames):
        for frame in frames:
            for _, part in frame.groupby(frame.vector.str.len()):
                for at in range(0, len(part), 1000):
                    some = part.iloc[at:at + 1000]
                    vectors = np.stack(some.vector.to_numpy()).astype(float)
                    reach = None if count > 1 else some.reach.to_numpy()
                    unit = _completed(vectors, reach)
                    for table in range(tables):
                        buckets = nearest_axes(unit, table, count, hashes)
                        yield some.loc[some.index.repeat(buckets.shape[1]), ["id", "vector", "band"]].assign(
                            place=buckets.ravel() * tables + table)

    kind = rows.schema["vector"].dataType.simpleString()
    return rows.mapInPandas(run, f"id long, vector {kind}, band string, place long")


def _split(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with parts, the number of blocks of their place, and their own block."""
    sizes = rows.groupBy("band", "place").agg(F.ceil(F.count("*") / BLOCK).alias(f"{name}_parts"))
    return rows.join(sizes, ["band", "place"]).withColumn(name, F.pmod(F.xxhash64("id"), f"{name}_parts"))


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, top: int) -> pd.DataFrame:
    """The ``top`` vectors with the largest inner product for each query of one block."""
    if queries.empty or vectors.empty:
        return pd.DataFrame({"query": [], "found": [], "scores": []})
    ids = vectors.id.to_numpy()
    scores = (np.stack(queries.vector.to_numpy()).astype(float)
              @ np.stack(vectors.vector.to_numpy()).astype(float).T)
    order = np.lexsort((np.broadcast_to(ids, scores.shape), -scores), axis=1)[:, :top]
    return pd.DataFrame({"query": queries.id, "found": list(ids[order]),
                         "scores": list(np.take_along_axis(scores, order, 1))})


def _compared(queries: DataFrame, vectors: DataFrame, key: list[str], top: int) -> DataFrame:
    """(query, found, score) of the ``top`` best vectors of every group of rows (id, vector, *key)."""
    left = queries.select(*(F.col(c).alias(f"query_{c}") for c in key), F.col("id").alias("id"), F.col("vector").alias("vector"))
    found = left.groupBy(*(f"query_{k}" for k in key)).cogroup(vectors.groupBy(*key)).applyInPandas(
        lambda q, v: _best(q, v, top), "query long, found array<long>, scores array<double>")
    return found.select("query", F.explode(F.arrays_zip("found", "scores")).alias("x")).groupBy(
        "query", F.col("x.found").alias("found")).agg(F.max("x.scores").alias("score"))


def _compared_with_all(queries: DataFrame, vectors: DataFrame, top: int) -> DataFrame:
    """``_compared`` for queries (id, vector) and all vectors with as many components, in blocks."""
    width = F.size("vector").alias("width")
    blocks = lambda rows, name: rows.groupBy(width).agg(F.ceil(F.count("*") / BLOCK).alias(name))
    sizes = F.broadcast(blocks(queries, "query_parts").join(F.broadcast(blocks(vectors, "parts")), "width"))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.select("id", "vector", width).join(sizes, "width").select(
            "id", "vector", "width", F.pmod(F.xxhash64("id"), f"{own}s").alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other))

    return _compared(dealt(queries, "query_part", "part"), dealt(vectors, "part", "query_part"),
                     ["width", "part", "query_part"], top)


def nearest_neighbours(vectors: DataFrame, queries: Column, top: int = 20, tables: int = 10, probes: int = 24,
                       hashes: int = 1) -> DataFrame:
    """The ``top`` nearest rows found for each row of ``vectors`` (vec_id, embedding, ...) that ``queries`` selects.

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id, and a row is no neighbour
    of itself.  Rows without vec_id and vectors that are null, zero or hold null
    or non-finite components take no part.  Vectors are compared with those of
    their own number of components.  Equal vectors are searched once; as ties go
    to small ids, only the ``top`` + 1 smallest ids of a vector can be results.
    Each further hash divides the buckets by twice the number of components, for
    collections of many millions of vectors; more tables and probes raise recall.
    """
    rows = vectors.filter(F.col("vec_id").isNotNull() & _usable("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.when(x == 0, 0).otherwise(x)).alias("vector"), queries.alias("asks")).distinct()
    ranked = rows.withColumn("nth", F.row_number().over(W.partitionBy("vector").orderBy("vec_id")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    kinds = stored(ranked.filter(F.col("nth") <= top + 1).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn(
            "length", length).withColumn("band", F.concat_ws(
                "/", F.size("vector"), F.round(F.log2("length")).cast("int"))), "vectors")
    reach = kinds.groupBy("band").agg(F.max("length").alias("reach"))
    asking = stored(rows.filter("asks").join(kinds.select("id", "vector"), "vector").select("vec_id", "id", "vector"),
                    "queries")

    index = _split(_placed(kinds.join(reach, "band").select("id", "vector", "band", "reach"), tables, 1, hashes), "part")
    asked = asking.groupBy("id").agg(F.first("vector").alias("vector"), F.size(F.first("vector")).alias("width"))
    bands = reach.withColumn("width", F.split("band", "/")[0].cast("int"))
    probing = _split(_placed(asked.join(bands, "width").select("id", "vector", "band", "reach"), tables, probes, hashes),
                     "query_part")
    parts = index.select("band", "place", "part", "part_parts").distinct()
    query_parts = probing.select("band", "place", "query_part").distinct()
    key = ["band", "place", "part", "query_part"]
    left = probing.join(parts, ["band", "place"]).select("id", "vector", *key)
    right = index.join(query_parts, ["band", "place"]).select("id", "vector", *key)

    def listed(pairs: DataFrame) -> DataFrame:
        order = [F.desc("score"), F.asc("vec_id")]
        near = pairs.join(kinds.select(F.col("id").alias("found"), "ids"), "found").select(
            "query", "score", F.explode("ids").alias("vec_id"))
        near = near.withColumn("n", F.row_number().over(W.partitionBy("query").orderBy(*order))).filter(
            F.col("n") <= top + 1)
        return near.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near"))

    full = stored(listed(_compared(left, right, key, top + 1)).filter(F.size("near") > top), "near")
    short = stored(asked.select("id", "vector").join(full.select(F.col("query").alias("id")), "id", "left_anti"), "short")
    lists = full.union(listed(_compared_with_all(short, kinds.select("id", "vector"), top + 1)))
    own = asking.select(F.col("vec_id").alias("query_id"), F.col("id").alias("query")).join(lists, "query")
    others = F.slice(F.filter("near", lambda s: s["vec_id"] != F.col("query_id")), 1, top)
    return own.select("query_id", F.posexplode(others).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", "x.score")


def neighbours_of_embeddings(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vec_id among all embeddings."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
