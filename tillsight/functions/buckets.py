"""Demographic buckets: sex, nationality, age label and membership tenure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# nationality groups reported by name; everything else (and null) is 'Others'
NAMED_NATIONALITIES = ("Hong Kong", "Mainland China", "Macau")

# customer age-group code -> reported age range; other codes have no label
AGE_LABELS = {
    "01": "< 25",
    "02": "26 - 30",
    "03": "31 - 35",
    "04": "36 - 40",
    "05": "41 - 50",
    "06": "> 51",
}

# membership tenure buckets in reporting order, by upper bound in years
TENURE_BUCKETS = (("0-1", 1), ("1-3", 3), ("3-7", 7))
TENURE_OPEN_BUCKET = "8+"
TENURE_ORDER = ("0-1", "1-3", "3-7", "8+")


def sex_bucket(col: Column) -> Column:
    """Sex code with unknowns (null, '' and 'C') collapsed to 'C'."""
    return F.when(col.isNull() | col.isin("", "C"), F.lit("C")).otherwise(col)


def nationality_bucket(col: Column) -> Column:
    """Named nationality group, else 'Others' (null included)."""
    return F.when(col.isin(*NAMED_NATIONALITIES), col).otherwise(F.lit("Others"))


def age_label(col: Column) -> Column:
    """Age range label of an age-group code; other codes and null give null."""
    expr = None
    for code, label in AGE_LABELS.items():
        expr = (F.when(col == code, F.lit(label)) if expr is None
                else expr.when(col == code, F.lit(label)))
    return expr


def tenure_years(first_purchase: Column, as_of: dt.date | str) -> Column:
    """Whole years of membership: days to ``as_of`` / 365, rounded half up."""
    return F.round(F.datediff(F.lit(as_of).cast("date"), first_purchase) / F.lit(365.0), 0)


def tenure_bucket(years: Column) -> Column:
    """'0-1', '1-3', '3-7' or '8+'; unknown tenure counts as '8+'."""
    expr = None
    for label, bound in TENURE_BUCKETS:
        expr = (F.when(years <= bound, F.lit(label)) if expr is None
                else expr.when(years <= bound, F.lit(label)))
    return expr.otherwise(F.lit(TENURE_OPEN_BUCKET))


def tenure_rank(bucket: Column) -> Column:
    """Position of a tenure bucket in reporting order (for 'largest bucket')."""
    expr = None
    for i, label in enumerate(TENURE_ORDER):
        expr = (F.when(bucket == label, F.lit(i)) if expr is None
                else expr.when(bucket == label, F.lit(i)))
    return expr


def tenure_from_rank(rank: Column) -> Column:
    """Inverse of :func:`tenure_rank`."""
    return F.element_at(F.array(*[F.lit(x) for x in TENURE_ORDER]), rank + 1)
