"""New-joiner profile: customers whose first purchase is on or after a cut-off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.categories import unknown_bucket
from tillsight.operators.joins import spread_join
from tillsight.operators.profiles import _levels, customer_visits, in_window, visit_distribution

NEW_JOINER_COLUMNS = ("vip_main_no", "sales_main_key", "shop_code", "order_date", "item_desc",
                      "sold_qty", "net_amt_hkd", "maincat_clean", "main_sub", "customer_tag")


def new_joiner_flag(first_purchases: DataFrame, cutoff) -> DataFrame:
    """1 when the first purchase is on or after ``cutoff``, else 0 (null -> 0)."""
    flag = F.when(F.col("first_pur_cm") >= F.lit(cutoff).cast("date"), 1).otherwise(0)
    return first_purchases.select("vip_main_no", "first_pur_cm", flag.cast("int").alias("new_joiner_flag"))


def new_joiner_sales(labelled_no_staff: DataFrame, flags: DataFrame) -> DataFrame:
    """Labelled (staff-excluded) lines of customers flagged as new joiners."""
    joiners = flags.where(F.col("new_joiner_flag") == 1).select("vip_main_no")
    return spread_join(labelled_no_staff, joiners, "vip_main_no", how="left_semi")


def new_joiner_share(labelled_no_staff: DataFrame, flags: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct customers per (new-joiner flag, label) in the window."""
    pairs = in_window(labelled_no_staff, start, end).select("vip_main_no", "customer_tag").distinct()
    joined = pairs.join(flags.select("vip_main_no", "new_joiner_flag"), "vip_main_no")
    return (joined.groupBy("new_joiner_flag", "customer_tag")
            .agg(F.countDistinct("vip_main_no").alias("customers")))


def new_joiner_repeat_distribution(nj_sales: DataFrame, start=None, end=None) -> DataFrame:
    """New joiners per (visit count, label) in the window."""
    lines = in_window(nj_sales, start, end, labelled_only=False)
    return visit_distribution(customer_visits(lines))


def new_joiner_repeat_sales(nj_sales: DataFrame, start=None, end=None) -> DataFrame:
    """Amount, quantity and customers per main category of returning new joiners."""
    lines = in_window(nj_sales, start, end, labelled_only=False)
    repeaters = (customer_visits(lines).where(F.col("visits") > 1)
                 .select(F.col("vip_main_no").alias("_c"), F.col("customer_tag").alias("_t")))
    # lines are summed per customer first, so a busy customer is a few rows of the join
    spend = (lines.groupBy("vip_main_no", "customer_tag", unknown_bucket(F.col("maincat_clean")).alias("category"))
             .agg(F.sum("net_amt_hkd").alias("amount"), F.sum("sold_qty").alias("qty")))
    # a null label is a group of its own, so the label is matched null-safely
    cond = (spend["vip_main_no"] == repeaters["_c"]) & spend["customer_tag"].eqNullSafe(repeaters["_t"])
    kept = spend.join(repeaters, cond, "left_semi")
    return (kept.groupBy("category", "customer_tag")
            .agg(F.sum("amount").cast("decimal(20,0)").alias("amount"),
                 F.sum("qty").cast("bigint").alias("qty"),
                 F.countDistinct("vip_main_no").alias("customers")))


def new_joiner_first_day_items(nj_sales: DataFrame, first_purchases: DataFrame) -> DataFrame:
    """Customers and quantity per (item, label) on the first purchase day."""
    joined = nj_sales.join(first_purchases.select("vip_main_no", F.col("first_pur_cm").alias("order_date")),
                           ["vip_main_no", "order_date"], "left_semi")
    item = F.coalesce(F.col("item_desc"), F.lit("Unknown"))
    return (joined.groupBy(item.alias("item_desc"), "customer_tag")
            .agg(F.countDistinct("vip_main_no").alias("customers"),
                 F.sum("sold_qty").cast("bigint").alias("qty")))


def new_joiner_category_penetration(nj_sales: DataFrame) -> DataFrame:
    """Distinct new joiners per (level, category, label), all dates."""
    stacked = _levels(nj_sales, {
        "main": unknown_bucket(F.col("maincat_clean")),
        "main_sub": unknown_bucket(F.col("main_sub")),
        "item": unknown_bucket(F.col("item_desc"))})
    return (stacked.groupBy("level", "category", "customer_tag")
            .agg(F.countDistinct("vip_main_no").alias("customers")))
