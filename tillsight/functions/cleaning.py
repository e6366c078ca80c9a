"""Trimming and typing of raw text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(name: str) -> Column:
    """Text with leading and trailing blanks removed (case kept, '' stays '')."""
    return F.trim(F.col(name))


def text_to_int(name: str) -> Column:
    """Trimmed text as int; text that does not parse gives null."""
    return F.trim(F.col(name)).try_cast("int")


def text_to_money(name: str, scale: int = 0, precision: int = 10) -> Column:
    """Trimmed decimal text as ``decimal(precision, scale)``.

    With the default scale 0 the amount is rounded half away from zero to
    whole units (12.5 -> 13, -0.5 -> -1).  Unparseable text gives null.
    """
    return F.trim(F.col(name)).try_cast(f"decimal({precision},{scale})")


def text_to_date(name: str) -> Column:
    """Trimmed ``YYYY-MM-DD`` text as a date; unparseable text gives null."""
    return F.trim(F.col(name)).try_cast("date")


def composite_key(*names: str, sep: str = "-") -> Column:
    """Key made of several trimmed parts; null when any part is null."""
    parts: list[Column] = []
    for i, n in enumerate(names):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.trim(F.col(n)))
    return F.concat(*parts)
