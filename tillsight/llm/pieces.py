"""SentencePiece encoding and decoding as shortest paths through a transducer.

The transducer composes three steps: the normaliser marks blanks and the start
of the text, each piece is an arc over its characters, and a character without
piece becomes the arcs of its UTF-8 bytes.  For a vocabulary built by merging
pairs, the weight of an arc depends on the one before: it is 0 if merging would
leave the two pieces apart, and infinite otherwise.  Exactly one path then has a
finite weight, and it is the encoding.  These weights are compiled when a pair
first occurs.  Paths are followed for many words at once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.words import mix

MARK = "▁"
#: Words whose encoding a task remembers, and words that it encodes at once.
REMEMBERED, TOGETHER = 100_000, 20_000
_PRIME = np.uint64(0x100000001B3)


class PieceModel:
    """Pieces and merge scores of a SentencePiece model; travels to the tasks with the function."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        probe = " Aéﬁ  \n"
        if model.decode(model.encode(probe)) != probe:
            raise ValueError("only models that keep texts as they are can be compiled")
        size = len(model)
        self.texts = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        self.ids = {t: i for i, t in enumerate(self.texts) if not special[i]}
        self.scores = {t: model.get_score(i) for t, i in self.ids.items()}
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.silent = {i for i in range(size) if model.is_control(i)}
        self.unknown = model.unk_id()
        self.key = hashlib.sha256(model.serialized_model_proto()).hexdigest()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def merged(self, text: str) -> list[str]:
        """The pieces left after merging the best pair, the first of equals, until none is left."""
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                        if a + b in self.scores), default=None)
            if best is None:
                return parts
            at = -best[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _compiled(self) -> None:
        """Arc table by hash of the characters, and the pair weights known so far."""
        self._longest = max(map(len, self.ids))
        keys = np.array([int(_hashes(np.array([[*map(ord, t)]], np.uint64), len(t))[0, 0]) for t in self.ids], np.uint64)
        order = np.argsort(keys)
        self._keys, self._arcs = keys[order], np.array(list(self.ids.values()))[order]
        self._joined = np.zeros((256, 256), bool)     # characters that stand side by side in a piece
        self._joined[255, :] = self._joined[:, 255] = True   # 255: any other character
        for text in self.ids:
            codes = np.minimum([ord(c) for c in text.replace(MARK, " ")], 255)
            self._joined[codes[:-1], codes[1:]] = True
        self._apart: dict[int, bool] = {}
        self._known: dict[str, list[int]] = {}

    def _allowed(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece may follow the one before (-1: none): an arc weight of 0."""
        size = len(self.texts)
        pairs, at = np.unique((before + 1) * size + piece, return_inverse=True)
        out = np.empty(len(pairs), bool)
        for i, pair in enumerate(pairs.tolist()):
            known = self._apart.get(pair)
            if known is None:
                first, second = divmod(pair, size)
                parts = [self.texts[first - 1]] * (first > 0) + [self.texts[second]]
                known = self._apart[pair] = self.merged("".join(parts)) == parts
            out[i] = known
        return out[at]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        """The shortest path of each of some words of the same length."""
        length = len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)
        arcs = {}
        for size in range(1, min(length, self._longest) + 1):
            keys = _hashes(codes.astype(np.uint64), size)
            place = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
            arcs[size] = np.where(self._keys[place] == keys, self._arcs[place], -1)
        last = np.full((len(words), length + 1), -1)     # the piece that the only path to a place ends with
        step = np.zeros((len(words), length + 1), np.int64)
        step[:, 0] = 1
        for end in range(1, length + 1):
            for size in range(min(end, self._longest), 0, -1):
                piece, before = arcs[size][:, end - size], last[:, end - size]
                rows = np.flatnonzero((piece >= 0) & (step[:, end] == 0) & (step[:, end - size] > 0))
                if len(rows):
                    rows = rows[self._allowed(before[rows], piece[rows])]
                    last[rows, end], step[rows, end] = piece[rows], size
            rows = np.flatnonzero((arcs[1][:, end - 1] < 0) & (step[:, end] == 0))
            step[rows, end] = 1                          # a character without piece; nothing merges with it
        out = []
        for word, pieces, sizes in zip(words, last.tolist(), step.tolist(), strict=True):
            path, end = [], length
            while end:
                if pieces[end] >= 0:
                    path.append(pieces[end])
                else:
                    data = word[end - 1].encode("utf-8", "replace")
                    path += [self.bytes[b] for b in reversed(data)] if self.bytes else [self.unknown]
                end -= sizes[end]
            out.append(path[::-1])
        return out

    def _words(self, text: str) -> list[str]:
        """The text cut wherever no piece holds both neighbours, so that its parts are independent."""
        codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 255)
        cuts = (np.flatnonzero(~self._joined[codes[:-1], codes[1:]]) + 1).tolist()
        text = text.replace(" ", MARK)
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]

    def encode(self, texts: Iterable[str]) -> list[list[int]]:
        """The piece ids of each text."""
        if not hasattr(self, "_known"):
            self._compiled()
        split = [self._words(" " + t) if t else [] for t in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new: dict[int, list[str]] = {}
        for word in {w for words in split for w in words}.difference(self._known):
            new.setdefault(len(word), []).append(word)
        for length, words in new.items():
            at_once = max(1, TOGETHER * 8 // length)
            for at in range(0, len(words), at_once):
                part = words[at:at + at_once]
                self._known.update(zip(part, self._encode_words(part), strict=True))
        known = self._known
        return [list(chain.from_iterable(map(known.__getitem__, words))) for words in split]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that piece ids stand for; control pieces stand for nothing."""
        value = {i: b for b, i in self.bytes.items()}
        data = b"".join(bytes([value[i]]) if i in value else self.texts[i].encode() for i in ids if i not in self.silent)
        text = data.decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if text.startswith(" ") else text


#: Models of this process, so that later tasks use what earlier ones compiled.
_MODELS: dict[str, PieceModel] = {}


def _reused(model: PieceModel) -> PieceModel:
    return _MODELS.setdefault(model.key, model)


def _hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` characters in each row."""
    out = np.full((len(codes), codes.shape[1] - size + 1), size, np.uint64)
    for k in range(size):
        out = (out ^ codes[:, k:codes.shape[1] - size + 1 + k]) * _PRIME
        out ^= out >> np.uint64(29)
    return mix(out)


def _id_lists(texts: pa.Array, model: PieceModel) -> pa.Array:
    """The piece ids of each text; only some hundred texts have theirs as Python numbers at a time."""
    kind = pa.list_(pa.int32())
    return pa.concat_arrays([pa.array([], kind), *(
        pa.array(_reused(model).encode(t or "" for t in texts.slice(at, 500).to_pylist()), kind)
        for at in range(0, len(texts), 500))])


def piece_ids(text: str | Column, model: PieceModel) -> Column:
    """The piece ids of a whole text; none if it is null or empty."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        return _id_lists(texts, model)

    return encode(text)


def text_of_pieces(ids: str | Column, model: PieceModel) -> Column:
    """The text of an array of piece ids (null: empty)."""
    @F.arrow_udf(T.StringType())
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([model.decode(r.as_py() or ()) for r in rows], pa.string())

    return decode(ids)


def encoded_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ids and n_tokens of every row of ``docs``; the driver alone reads the model file."""
    return docs.select("doc_id", piece_ids("text", PieceModel(model_path)).alias("ids")).withColumn(
        "n_tokens", F.size("ids").cast("long"))


def pieces_of_documents(spark, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """The piece ids of every document, by the 32k model in TOKENIZER_DIR unless another is named."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
