"""Mixing the sources of a corpus to target weights by repeating documents.

Every source gets a target number of words.  Its documents are repeated
floor(rate) times, where rate is target over size, and once more with a
probability equal to the remaining fraction, drawn from a hash of the document.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillsight.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _ranked(sources: DataFrame) -> DataFrame:
    """``sources`` with position: 0, 1, ... by code point of the source, null last.

    The table is cut into ranges first, so no task sorts it whole.
    """
    order = F.asc_nulls_last("source")
    ranges = stored(sources.repartitionByRange(order)
                    .withColumn("range", F.spark_partition_id()), "sources")
    before = W.orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = ranges.groupBy("range").count().select(   # one row for each range
        "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(W.partitionBy("range").orderBy(order))
    return ranges.withColumn("inside", inside).join(starts, "range").select(
        "source", "source_size", (F.col("start") + F.col("inside") - 1).alias("position"))


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """(source, source_size, target) from a table with source and size.

    The sources take ``weights`` in turn and share the sum of all sizes by them.
    No target exceeds ``most`` times its source's size; what is cut off goes to
    the other sources by weight, until no target is above.
    """
    sources = _ranked(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.col("position") % len(weights) + 1).cast("int"))
    sources = stored(sources.withColumn("weight", weight), "sources")
    limit = F.col("source_size") * float(most)
    share, full = 0.0, -1
    while True:   # one word per unit of weight more in each step, until no further source is full
        at_limit = limit <= F.col("weight") * share
        row = sources.agg(
            F.count_if(at_limit).alias("full"), F.sum("source_size").alias("total"),
            F.sum(F.when(at_limit, limit).otherwise(0.0)).alias("taken"),
            F.sum(F.when(at_limit, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if row["full"] == full or not row["weight"]:
            break
        full, share = row["full"], (row["total"] - row["taken"]) / row["weight"]
    return sources.select("source", "source_size",
                          F.least(limit, F.col("weight") * share).alias("target"))


def _copies(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """``docs`` (source, draw, ...) with source_size, target and copies."""
    right = targets.withColumnRenamed("source", "target_source")
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    chance = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    return (docs.join(right, F.col("source").eqNullSafe(F.col("target_source")), "left")
            .withColumn("copies", F.floor(rate) + (chance < rate - F.floor(rate)).cast("long"))
            .drop("target_source", "draw"))


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3,
                seed: int = 0) -> DataFrame:
    """doc_id, size, source_size, target and copies of every row of ``docs``.

    Sizes are in words; a text that is null or has no word has size 0.  A null
    source is a source of its own.  Rows that repeat a doc_id and text are
    repeated alike.  Further columns are ignored.
    """
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size"), _draw(seed)),
                   "sizes")
    return _copies(sizes, source_targets(sizes, weights, most)).drop("source")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3,
                    seed: int = 0) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as its plan says, with its columns."""
    sizes = stored(docs.groupBy("source").agg(F.sum(word_count("text")).alias("size")), "sizes")
    rows = docs.select("source", _draw(seed), F.struct("*").alias("row"))
    return (_copies(rows, source_targets(sizes, weights, most))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("row.*"))


def source_mix(spark, sf_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources by 1, 2, 3 takes."""
    plan = mixing_plan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"), "copies")
