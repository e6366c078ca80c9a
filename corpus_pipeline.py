"""A tokenized training corpus from raw documents, in stages that each write a table.

Quality rules drop bad documents, near-duplicate groups keep one document,
personal data is replaced by tags, the sources are mixed to their weights, and
the texts are encoded.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.mixing import mixed_documents
from tillsight.llm.near_duplicates import near_duplicate_groups
from tillsight.llm.personal_data import without_personal_data
from tillsight.llm.pieces import encoded_documents
from tillsight.llm.quality import good_documents
from tillsight.llm.tables import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return good_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates.

    Of rows that repeat a doc_id one stays.  Rows without doc_id all stay.
    """
    groups = near_duplicate_groups(docs).filter("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("doc_id") != F.col("component_id")).alias("copy"), F.count("*").alias("rows"))
    marked = stored(groups.filter("copy or rows > 1"), "copies")
    single = docs.join(marked, "doc_id", "left_anti")
    repeated = docs.join(marked.filter("not copy"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(repeated)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by tags."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document, by the model in TOKENIZER_DIR."""
    return encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each reads what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
