"""Product tags from keyword dictionaries.

The dictionary table is configuration of fixed size; it is read once and
compiled into array expressions, so tagging any number of
items is a narrow projection with no join and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.tagging import add_missing_tags, keyword_tags, ordered_keywords

ITEM_KEYS = ("item_desc", "maincat_desc", "item_subcat_desc")
# tag sets of the dictionary: item text tags and category text tags
STYLE_SET = "style"
CATEGORY_SET = "category"


def load_dictionary(tag_keywords: DataFrame, tag_set: str) -> list[tuple[str, str]]:
    """Ordered (tag, keyword) pairs of one tag set (deduplicated)."""
    rows = (tag_keywords.where(F.col("tag_set") == tag_set)
            .select("tag", "keyword", "pos").distinct().collect())
    return ordered_keywords([(r["tag"], r["keyword"], r["pos"]) for r in rows])


def distinct_items(mart: DataFrame) -> DataFrame:
    """Distinct (item, main category, sub category) texts of the mart."""
    return mart.select(*ITEM_KEYS).distinct()


def item_tags(items: DataFrame, style: list[tuple[str, str]],
              category: list[tuple[str, str]]) -> DataFrame:
    """Style tags of the item text (repeats kept), then new category tags."""
    tags = add_missing_tags(keyword_tags(F.col("item_desc"), style), F.col("maincat_desc"), category)
    return items.select(*ITEM_KEYS, tags.alias("tags"))


def category_tags(items: DataFrame, category: list[tuple[str, str]]) -> DataFrame:
    """Category tags of the main-category text only (repeats kept)."""
    return items.select(*ITEM_KEYS, keyword_tags(F.col("maincat_desc"), category).alias("tags"))
