"""Licence texts and notices inside documents.

Text is normalised to lower-case words without punctuation.  A passage matches a
template if the Dice coefficient of their word bigrams reaches a threshold.  That
bounds the size of the passage from both sides and the bigrams it must share, so
most templates drop out of a document before any passage is compared.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.license_templates import TEMPLATES
from tillsight.llm.words import PLAIN, mix, text_words

Passage = tuple[float, int, int, int]


def bigrams(words: np.ndarray) -> np.ndarray:
    """Hashes of the pairs of neighbouring words, in order."""
    return mix(words[:-1]) * np.uint64(3) + words[1:]


class Templates:
    """Bigrams of all templates, and the passages of a text that match one of them."""

    def __init__(self, templates: Sequence[tuple[str, str]], least: float):
        self.names = [name for name, _ in templates]
        self.least = least
        pairs = [bigrams(w) for w in text_words([t for _, t in templates], PLAIN)]
        self.known = np.unique(np.concatenate(pairs))
        self.counts = np.stack([np.bincount(np.searchsorted(self.known, p), minlength=len(self.known))
                                for p in pairs]).astype(np.int32)
        self.holds = self.counts > 0
        self.sizes = self.counts.sum(1).tolist()
        self.needs = np.array([ceil(n * least / (2 - least) - 1e-9) for n in self.sizes])  # bigrams to share

    def _best(self, column: np.ndarray, at: np.ndarray, template: int) -> list[Passage]:
        """Matching passages that start and end with a bigram of one template.

        ``column`` numbers the bigrams of the text that the template holds, ``at`` has their places.
        """
        size, need = self.sizes[template], int(self.needs[template])
        most = int(size * (2 - self.least) / self.least + 1e-9)  # bigrams of a passage
        firsts = np.flatnonzero(at[need - 1:] - at[:len(at) - need + 1] < most)
        if not len(firsts):
            return []
        # A bigram that the template holds n times is shared if its n-th last occurrence lies before the passage.
        order = np.argsort(column, kind="stable")
        same = column[order]
        back = np.arange(len(order)) - self.counts[template, same]
        earlier = np.empty(len(order), np.int64)
        earlier[order] = np.where(back >= np.searchsorted(same, same), order[np.maximum(back, 0)], -1)
        stops = np.searchsorted(at, at[firsts] + most)
        found, step = [], 1 + size // 16
        for k in range(0, len(firsts), step):
            if np.count_nonzero(earlier[firsts[k]:stops[k:k + step][-1]] < firsts[k]) < need:
                continue   # all these passages together share too little
            for first, stop in zip(firsts[k:k + step].tolist(), stops[k:k + step].tolist(), strict=True):
                length = at[first:stop] - at[first] + 1
                dice = 2 * np.cumsum(earlier[first:stop] < first) / (length + size)
                best = int(dice.argmax())
                if dice[best] >= self.least:
                    found.append((float(dice[best]), size, -int(at[first]), int(length[best])))
        return found

    def passages(self, words: np.ndarray) -> list[dict]:
        """The best matches that do not overlap, in text order.

        Whole licences go before notices and these before single lines, as they
        may contain them; among templates of one such class, closer and longer
        matches win.
        """
        if len(words) < 2:
            return []
        pairs = bigrams(words)
        column = np.minimum(np.searchsorted(self.known, pairs), len(self.known) - 1)
        hits = np.flatnonzero(self.known[column] == pairs)
        column = column[hits]
        held = self.holds[:, column]
        found = [((self.sizes[t] > 30) + (self.sizes[t] > 600), *p, t)
                 for t in np.flatnonzero(held.sum(1) >= self.needs).tolist()
                 for p in self._best(column[held[t]], hits[held[t]], t)]
        taken: list[tuple[int, int, dict]] = []   # in text order, none overlaps another
        for _, dice, _, start, length, template in sorted(found, reverse=True):
            start, end = -start, length - start + 1
            at = bisect(taken, start, key=lambda x: x[0])
            if (not at or taken[at - 1][1] <= start) and (at == len(taken) or end <= taken[at][0]):
                taken.insert(at, (start, end, {"license": self.names[template], "first_word": start,
                                               "n_words": end - start, "dice": dice}))
        return [x for _, _, x in taken]


_FIELDS = [("license", T.StringType(), pa.string()), ("first_word", T.LongType(), pa.int64()),
           ("n_words", T.LongType(), pa.int64()), ("dice", T.DoubleType(), pa.float64())]


def license_passages(text: str | Column, templates: Sequence[tuple[str, str]] = TEMPLATES,
                     least: float = 0.8) -> Column:
    """Array of (license, first_word, n_words, dice) of the licence passages of a whole text.

    Words are counted from 0 after punctuation has become blanks.  A null text
    and one of fewer than two words have no passage.
    """
    known = Templates(templates, least)

    @F.arrow_udf(T.ArrayType(T.StructType([T.StructField(n, t) for n, t, _ in _FIELDS])))
    def scan(texts: pa.Array) -> pa.Array:
        rows = [known.passages(words) for at in range(0, len(texts), 500)
                for words in text_words(texts.slice(at, 500).to_pylist(), PLAIN)]
        return pa.array(rows, pa.list_(pa.struct([(n, t) for n, _, t in _FIELDS])))

    return scan(text)


def licenses_of_documents(spark, sf_dir: str) -> DataFrame:
    """The licences that every document holds or names, with the passages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = docs.select("doc_id", license_passages("text").alias("passages"))
    return found.select("doc_id", F.array_sort(F.array_distinct("passages.license")).alias("licenses"), "passages")
