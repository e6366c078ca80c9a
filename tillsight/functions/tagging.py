"""Keyword tagging as array expressions.

A keyword dictionary (tag, keyword, pos) becomes a literal array of
(tag, keyword) structs in dictionary order; tagging a text is then a
``filter`` of that array by substring match and a ``transform`` to the
upper-cased tag.  Everything runs inside Spark's generated code, row by row,
with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_keywords(rows: list[tuple[str, str, int]]) -> list[tuple[str, str]]:
    """(tag, keyword) pairs: tags in order of first position, keywords by position."""
    first_pos: dict[str, int] = {}
    for tag, _, pos in rows:
        first_pos[tag] = min(pos, first_pos.get(tag, pos))
    ordered = sorted(rows, key=lambda r: (first_pos[r[0]], r[0], r[2], r[1]))
    return [(tag, kw) for tag, kw, _ in ordered]


def _keyword_array(pairs: list[tuple[str, str]]) -> Column:
    if not pairs:
        return F.array().cast("array<struct<tag:string,keyword:string>>")
    return F.array(*[F.struct(F.lit(t).alias("tag"), F.lit(k).alias("keyword")) for t, k in pairs])


def keyword_tags(text: Column, pairs: list[tuple[str, str]]) -> Column:
    """Upper-cased tag once per keyword found in lower-cased ``text``.

    Repeats are kept (two keywords of one tag give the tag twice); null text
    gives an empty list.
    """
    lowered = F.coalesce(F.lower(text), F.lit(""))
    hits = F.filter(_keyword_array(pairs), lambda k: F.contains(lowered, k["keyword"]))
    return F.transform(hits, lambda k: F.upper(k["tag"]))


def add_missing_tags(current: Column, text: Column, pairs: list[tuple[str, str]]) -> Column:
    """Append tags found in ``text`` that ``current`` does not hold yet (in order)."""
    return F.concat(current, F.array_except(keyword_tags(text, pairs), current))
