"""The corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import os

import corpus_pipeline
from tests.conftest import tables_dir


def test_stages(spark):
    folder = tables_dir("odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    rows = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, folder), name.replace(" ", "_"))
        rows.append(docs.count())
        if name != "encoding":
            assert docs.columns == before.columns or set(docs.columns) == set(before.columns)
        if name == "near duplicates":
            with_id = docs.filter("doc_id is not null")
            assert with_id.count() == with_id.select("doc_id").distinct().count()
    assert rows[0] > rows[1] > rows[2] == rows[3] and rows[4] == rows[5] > 0
    assert docs.filter("n_tokens = 0").count() == 0
