"""Segment codes and their business labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# merged segment code -> business label (codes 0, 1 and 2 share one label)
SEGMENT_LABELS = {
    0: "Average Fashion Connoisseur",
    1: "Average Fashion Connoisseur",
    2: "Average Fashion Connoisseur",
    3: "Prime Connoisseur",
    4: "Menswear Specialist",
    5: "Outerwear Fashionista",
    6: "Bottoms and Dresses Diva",
}

# the five labels in report order, with the short column names of wide reports
LABEL_ORDER = (
    ("Average Fashion Connoisseur", "average"),
    ("Prime Connoisseur", "prime"),
    ("Menswear Specialist", "menswear"),
    ("Outerwear Fashionista", "outerwear"),
    ("Bottoms and Dresses Diva", "bottoms_dresses"),
)
LABELS = tuple(label for label, _ in LABEL_ORDER)
# the labels in the order of the quarterly counts and the stored profiles
REPORT_LABELS = (*LABELS[1:], LABELS[0])

# main code that is split into sub segments, and sub code -> merged code
DEFAULT_SPLIT_CODE = 2
SUB_CODE_MAP = {0: 2, 1: 5, 2: 6}


def merged_code(main: Column, sub: Column, split_code: int = DEFAULT_SPLIT_CODE,
                sub_map: dict[int, int] | None = None) -> Column:
    """Main code, replaced by the mapped sub code inside the split segment."""
    sub_map = SUB_CODE_MAP if sub_map is None else sub_map
    expr = None
    for s, code in sub_map.items():
        cond = (main == split_code) & (sub == s)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(main).cast("bigint")


def segment_label(code: Column, labels: dict[int, str] | None = None) -> Column:
    """Business label of a merged code; unknown codes give null."""
    labels = SEGMENT_LABELS if labels is None else labels
    expr = None
    for c, label in labels.items():
        expr = F.when(code == c, F.lit(label)) if expr is None else expr.when(code == c, F.lit(label))
    return expr
