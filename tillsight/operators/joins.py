"""Joins of sales lines to lookup tables when one key may hold a large share of all lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, lookup: DataFrame, on: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to ``lookup`` on the column ``on``, so that the rows of one key can be split.

    A shared counter card can hold a third of all lines.  Adaptive execution
    splits such a key unless a later step relies on its rows lying together.
    Here they are dealt by the key and its hash, on which no later step relies.
    The result is that of the plain join, and Spark broadcasts a lookup table by
    its own size statistics, with each row once.
    """
    # as text, since the hash of a number depends on its type
    rows, lookup = (side.withColumn("_dealt", F.xxhash64(F.col(on).cast("string"))) for side in (rows, lookup))
    return rows.join(lookup, [on, "_dealt"], how).drop("_dealt")
