"""Category clean-up used by every segment profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
GIFT = "GIFT"

# main-category texts that are placeholders, reported as 'Unknown'
MAINCAT_PLACEHOLDERS = ("ZZ", "Dummy")
# sub-category texts that are placeholders, reported as 'Unknown'
SUBCAT_PLACEHOLDERS = ("ZZZ", "dummy", "Dummy")
# main categories left out of segment profiles
PROFILE_EXCLUDED_MAINCATS = (UNKNOWN, GIFT)


def maincat_clean(col: Column) -> Column:
    """'gift' -> 'GIFT', placeholders -> 'Unknown', else the text (exact)."""
    return (F.when(col == "gift", F.lit(GIFT))
            .when(col.isin(*MAINCAT_PLACEHOLDERS), F.lit(UNKNOWN))
            .otherwise(col))


def subcat_clean(col: Column) -> Column:
    """Placeholders -> 'Unknown', 'gift' -> 'GIFT', else the text (exact)."""
    return (F.when(col.isin(*SUBCAT_PLACEHOLDERS), F.lit(UNKNOWN))
            .when(col == "gift", F.lit(GIFT))
            .otherwise(col))


def main_sub(main: Column, sub: Column) -> Column:
    """'main - sub' label; null when either part is null."""
    return F.concat(main, F.lit(" - "), sub)


def unknown_bucket(col: Column) -> Column:
    """Null or 'N/A' reported as 'Unknown'."""
    return F.when(col.isNull() | (col == "N/A"), F.lit(UNKNOWN)).otherwise(col)


def dots_to_underscores(col: Column) -> Column:
    """Category text safe to use inside a column name ('.' -> '_')."""
    return F.replace(col, F.lit("."), F.lit("_"))
