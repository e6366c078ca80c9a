"""Piece ids against the sentencepiece library, and exact round trips."""

from __future__ import annotations

import os
import random

import sentencepiece

from tests.conftest import tables_dir
from tillsight.llm.pieces import PieceModel, encoded_documents, text_of_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts():
    rnd = random.Random(1)
    parts = [" ", "  ", "\n", "\t", "the", "er", "ing", "é", "中文", "\U0001f600", "a", "A", "1", "...", "</s>", "x" * 40, "\x00"]
    return ["", " ", "   ", "\n\n a", "word " * 50_000, "z" * 3000] + ["".join(rnd.choices(parts, k=rnd.randint(1, 20))) for _ in range(2000)]


def test_same_ids_as_library():
    model, library = PieceModel(PATH), sentencepiece.SentencePieceProcessor(model_file=PATH)
    texts = made_up_texts()
    for text, ids in zip(texts, model.encode(texts), strict=True):
        assert ids == library.encode(text), text[:100]
        assert model.decode(ids) == text


def test_documents(spark):
    docs = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "documents.parquet"))
    library = sentencepiece.SentencePieceProcessor(model_file=PATH)
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = encoded_documents(docs, PATH).withColumn("text", text_of_pieces("ids", PieceModel(PATH))).collect()
    assert len(got) == len(texts)
    for r in got:
        assert r.text == texts[r.doc_id] and r.ids == library.encode(r.text) and r.n_tokens == len(r.ids)


def test_null_and_empty(spark):
    schema = "doc_id long, text string, ids int"
    got = encoded_documents(spark.createDataFrame([(1, None, 3), (None, "", 3)], schema), PATH).collect()
    assert [(r.ids, r.n_tokens) for r in got] == [([], 0)] * 2
    assert encoded_documents(spark.createDataFrame([], schema), PATH).count() == 0
