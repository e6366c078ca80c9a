"""Segment profile reports over labelled sales lines.

Every report is a grouped aggregate keyed by (dimension, segment label) in
long form; wide, one-column-per-label tables come from :func:`label_pivot`
with the label list declared, so no value-discovery job runs.

Scale notes: the groups are few and large (a category x label group can hold
a large share of all lines).  Sums are combined map-side; distinct customer
counts are planned by Spark as an aggregate on (group, customer) first, so
the hot groups are spread over tasks by customer before the final count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.buckets import (
    age_label, nationality_bucket, sex_bucket, tenure_bucket, tenure_from_rank, tenure_rank,
    tenure_years)
from tillsight.functions.categories import unknown_bucket
from tillsight.functions.segments import LABEL_ORDER, LABELS
from tillsight.operators.joins import spread_join

CATEGORY_LEVELS = {
    "main": "maincat_clean",
    "sub": "subcat_clean",
    "main_sub": "main_sub",
}


def in_window(labelled: DataFrame, start=None, end=None, labelled_only: bool = True) -> DataFrame:
    """Lines dated in [start, end] (either bound optional) with a known label."""
    out = labelled
    if labelled_only:
        out = out.where(F.col("customer_tag").isNotNull())
    if start is not None:
        out = out.where(F.col("order_date") >= F.lit(start).cast("date"))
    if end is not None:
        out = out.where(F.col("order_date") <= F.lit(end).cast("date"))
    return out


def _levels(df: DataFrame, levels: dict[str, Column]) -> DataFrame:
    """One row per line and level: (level, category) stacked with explode.

    Stacking lets a single aggregation (one shuffle) serve all levels
    instead of one scan and aggregation per level.
    """
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("level"), expr.alias("category"))
        for name, expr in levels.items()]))
    return df.withColumn("_lv", stacked).select("*", "_lv.level", "_lv.category").drop("_lv")


def _measures() -> list[Column]:
    return [F.sum("net_amt_hkd").alias("amount"),
            F.sum("sold_qty").cast("bigint").alias("qty"),
            F.countDistinct("vip_main_no").alias("customers")]


def category_profile(labelled: DataFrame, start=None, end=None,
                     levels: tuple[str, ...] = ("main", "sub", "main_sub")) -> DataFrame:
    """Amount, quantity and distinct customers per (level, category, label).

    Null or 'N/A' categories are reported as 'Unknown' (mapped before
    grouping, so both land in one group).
    """
    lines = in_window(labelled, start, end)
    stacked = _levels(lines, {lv: unknown_bucket(F.col(CATEGORY_LEVELS[lv])) for lv in levels})
    return (stacked.groupBy("level", "category", "customer_tag").agg(*_measures())
            .select("level", "category", "customer_tag",
                    F.col("amount").cast("decimal(20,0)").alias("amount"), "qty", "customers"))


def rounded_percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """``round(100 * part / whole, digits)`` half away from zero, exactly.

    Computed as an integral division of exact decimals, so no intermediate
    quotient is rounded before the final rounding; null when the whole is
    0 or null.
    """
    scale = 10 ** digits
    num = F.abs(part) * F.lit(100 * scale)
    den = F.abs(whole)
    steps = F.call_function("div", num * 2 + den, den * 2)
    signed = F.when((part < 0) != (whole < 0), -steps).otherwise(steps)
    return (F.when((whole == 0) | whole.isNull(), F.lit(None).cast("double"))
            .otherwise(signed.cast("double") / F.lit(float(scale))))


def share_of_wallet(profile: DataFrame, levels: tuple[str, ...] = ("main", "sub")) -> DataFrame:
    """Share (percent, 1 decimal) of each category in its label's spend."""
    w = Window.partitionBy("level", "customer_tag")
    return (profile.where(F.col("level").isin(*levels))
            .withColumn("_total", F.sum("amount").over(w))
            .select("level", "category", "customer_tag",
                    rounded_percent(F.col("amount"), F.col("_total")).alias("share_pct")))


def segment_overview(labelled: DataFrame, start=None, end=None,
                     labels: tuple[str, ...] = LABELS) -> DataFrame:
    """Customers, invoices, quantity and amount per label; every label listed.

    The label list is a tiny lookup side (one row per label) and drives a
    right join, so a label without lines still appears with zero counts.
    """
    lines = in_window(labelled, start, end)
    agg = lines.groupBy("customer_tag").agg(
        F.countDistinct("vip_main_no").alias("customers"),
        F.countDistinct("invoice_no").alias("invoices"),
        F.sum("sold_qty").cast("bigint").alias("qty"),
        F.sum("net_amt_hkd").cast("decimal(20,0)").alias("amount"))
    spark = labelled.sparkSession
    all_labels = spark.createDataFrame([(x,) for x in labels], "customer_tag string")
    out = agg.join(F.broadcast(all_labels), "customer_tag", "right")
    return out.select(
        "customer_tag",
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
        "qty", "amount")


def segment_count_rollup(labelled: DataFrame) -> DataFrame:
    """Lines and distinct customers per merged code, plus a grand-total row.

    ``is_total`` comes from ``grouping()``, so a null code stays a group of
    its own and is not confused with the total.
    """
    return (labelled.rollup("persona_code")
            .agg(F.grouping("persona_code").alias("_g"),
                 F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("vip_main_no").alias("customers"))
            .select("persona_code", (F.col("_g") == 1).alias("is_total"), "lines", "customers"))


def _per_customer(lines: DataFrame, value: Column, how: str) -> DataFrame:
    """One value per (customer, label): the smallest or largest of ``value``."""
    agg = F.min(value) if how == "min" else F.max(value)
    return lines.groupBy("vip_main_no", "customer_tag").agg(agg.alias("_v"))


def _count_customers(per_customer: DataFrame, name: str) -> DataFrame:
    return (per_customer.groupBy(F.col("_v").alias(name), "customer_tag")
            .agg(F.count(F.lit(1)).alias("customers")))


def profile_by_sex(labelled: DataFrame, start=None, end=None) -> DataFrame:
    """Customers per (sex bucket, label); unknown sex codes collapse to 'C'."""
    lines = in_window(labelled, start, end)
    return _count_customers(_per_customer(lines, sex_bucket(F.col("customer_sex")), "min"), "sex")


def profile_by_nationality(labelled: DataFrame, start=None, end=None) -> DataFrame:
    """Customers per (nationality bucket, label)."""
    lines = in_window(labelled, start, end)
    return _count_customers(
        _per_customer(lines, nationality_bucket(F.col("cust_nat_cat")), "min"), "nationality")


def profile_by_age(labelled: DataFrame, start=None, end=None) -> DataFrame:
    """Customers per (age range, label); the largest range label per customer."""
    lines = in_window(labelled, start, end)
    return _count_customers(
        _per_customer(lines, age_label(F.col("customer_age_group")), "max"), "age_range")


def profile_by_tenure(labelled: DataFrame, first_purchases: DataFrame, as_of,
                      start=None, end=None) -> DataFrame:
    """Customers per (tenure bucket, label); no first purchase counts as '8+'."""
    pairs = in_window(labelled, start, end).select("vip_main_no", "customer_tag").distinct()
    with_fp = pairs.join(first_purchases.select("vip_main_no", "first_pur_cm"), "vip_main_no", "left")
    bucket = tenure_bucket(tenure_years(F.col("first_pur_cm"), as_of))
    per = _per_customer(with_fp, tenure_rank(bucket), "max")
    return (per.groupBy(tenure_from_rank(F.col("_v")).alias("tenure_bucket"), "customer_tag")
            .agg(F.count(F.lit(1)).alias("customers")))


def invoice_count_profile(labelled: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct invoices per (main category, label), plus an all-category row.

    Both levels come from one grouping-sets aggregation.
    """
    lines = in_window(labelled, start, end)
    return (lines.groupingSets([["maincat_clean", "customer_tag"], ["customer_tag"]],
                               "maincat_clean", "customer_tag")
            .agg(F.countDistinct("sales_main_key").alias("invoices"))
            .select(F.col("maincat_clean").alias("category"), "customer_tag", "invoices"))


def item_list_profile(labelled: DataFrame, items) -> DataFrame:
    """Amount, quantity and customers per (item, label) for listed items.

    ``items`` is a list of exact item descriptions, or a DataFrame with an
    ``item_desc`` column (for long lists: a semi join instead of a literal
    list).  No date filter is applied.
    """
    lines = in_window(labelled)
    if isinstance(items, DataFrame):
        lines = spread_join(lines, items.select("item_desc").distinct(), "item_desc",
                            how="left_semi")
    else:
        lines = lines.where(F.col("item_desc").isin(*items))
    return (lines.groupBy("item_desc", "customer_tag").agg(*_measures())
            .select("item_desc", "customer_tag",
                    F.col("amount").cast("decimal(20,0)").alias("amount"), "qty", "customers"))


def _visit_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("vip_main_no").isNotNull() & F.col("order_date").isNotNull()
                       & F.col("shop_code").isNotNull())


def visits_by_day_store(labelled: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct visiting customers per (day, store, label)."""
    lines = _visit_lines(in_window(labelled, start, end))
    return (lines.groupBy("order_date", "shop_code", "customer_tag")
            .agg(F.countDistinct("vip_main_no").alias("visits")))


def customer_visits(lines: DataFrame) -> DataFrame:
    """Visits (distinct day and store) per (customer, label)."""
    return (_visit_lines(lines).groupBy("vip_main_no", "customer_tag")
            .agg(F.countDistinct("order_date", "shop_code").alias("visits")))


def visit_distribution(visits: DataFrame) -> DataFrame:
    """Customers per (visit count, label)."""
    return visits.groupBy("visits", "customer_tag").agg(F.count(F.lit(1)).alias("customers"))


def visit_profile(labelled: DataFrame, start=None, end=None) -> DataFrame:
    """Distribution of store visits per customer, by label."""
    return visit_distribution(customer_visits(in_window(labelled, start, end)))


def store_profile(labelled: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct customers and amount per (store name, label)."""
    lines = in_window(labelled, start, end)
    return (lines.groupBy(unknown_bucket(F.col("shop_desc")).alias("store"), "customer_tag")
            .agg(F.countDistinct("vip_main_no").alias("customers"),
                 F.sum("net_amt_hkd").cast("decimal(20,0)").alias("amount")))


def monthly_profile(labelled: DataFrame) -> DataFrame:
    """Distinct customers and amount per (calendar month, label), all dates."""
    lines = in_window(labelled)
    return (lines.groupBy(F.date_format("order_date", "yyyyMM").alias("year_month"), "customer_tag")
            .agg(F.countDistinct("vip_main_no").alias("customers"),
                 F.sum("net_amt_hkd").cast("decimal(20,0)").alias("amount")))


def basket_metrics(profile: DataFrame, overview: DataFrame) -> DataFrame:
    """Share of wallet, average item value, penetration and spend per member.

    Inputs are the (small) main-level category profile and the per-label
    overview, so the window and the join touch report-sized data only.
    """
    main = profile.where(F.col("level") == "main")
    w = Window.partitionBy("customer_tag")
    label_customers = overview.select("customer_tag", F.col("customers").alias("_members"))
    amount = F.col("amount").cast("double")
    total = F.sum("amount").over(w).cast("double")
    out = main.join(F.broadcast(label_customers), "customer_tag", "left")
    return out.select(
        "category", "customer_tag",
        F.when(total != 0, 100.0 * amount / total).alias("share_pct"),
        F.when(F.col("qty") != 0, amount / F.col("qty")).alias("avg_item_value"),
        F.when(F.col("_members") != 0,
               100.0 * F.col("customers") / F.col("_members")).alias("penetration_pct"),
        F.when(F.col("customers") != 0, amount / F.col("customers")).alias("spend_per_member"))


def label_pivot(long: DataFrame, row: str, value: str,
                label_order: tuple[tuple[str, str], ...] = LABEL_ORDER) -> DataFrame:
    """Wide table: one column per label in a fixed order, declared up front.

    Declaring the pivot values skips the value-discovery job and makes every
    label column exist even when the label has no rows.
    """
    labels = [label for label, _ in label_order]
    wide = long.groupBy(row).pivot("customer_tag", labels).agg(F.first(value))
    return wide.select(row, *[F.col(f"`{label}`").alias(short) for label, short in label_order])


def segment_amount_pivot(profile: DataFrame) -> DataFrame:
    """Amount per main category, one column per label."""
    main = profile.where(F.col("level") == "main").select("category", "customer_tag", "amount")
    return label_pivot(main, "category", "amount")


def customer_spend_summary(labelled: DataFrame, start=None, end=None) -> DataFrame:
    """Invoices, visits, quantity, amount and first/last day per customer."""
    lines = in_window(labelled, start, end, labelled_only=False)
    visit = F.when(F.col("order_date").isNotNull() & F.col("shop_code").isNotNull(),
                   F.struct("order_date", "shop_code"))
    return (lines.groupBy("vip_main_no", "customer_tag")
            .agg(F.countDistinct("sales_main_key").alias("invoices"),
                 F.countDistinct(visit).alias("visits"),
                 F.sum("sold_qty").cast("bigint").alias("qty"),
                 F.sum("net_amt_hkd").cast("decimal(20,0)").alias("amount"),
                 F.min("order_date").alias("first_day"),
                 F.max("order_date").alias("last_day")))


def category_penetration_approx(labelled: DataFrame, start=None, end=None,
                                rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per (main category, label).

    HyperLogLog++ sketches are merged map-side, so each group costs a fixed
    few kilobytes regardless of its size; no per-customer shuffle is needed.
    """
    lines = in_window(labelled, start, end)
    return (lines.groupBy(unknown_bucket(F.col("maincat_clean")).alias("category"), "customer_tag")
            .agg(F.approx_count_distinct("vip_main_no", rsd).alias("customers_approx")))


def tag_profile(labelled: DataFrame, tag_tables: dict[str, DataFrame], start=None, end=None) -> DataFrame:
    """Amount, quantity and customers per (tag set, tag, label).

    Each tag table (one row per item text) is joined on item_desc; every
    entry of the tag list is one row, and lines without a tag count under
    'Unknown'.  All tag sets are unioned into one aggregation.
    """
    lines = in_window(labelled, start, end)
    parts = []
    for tag_set, tags in tag_tables.items():
        joined = spread_join(lines, tags.select("item_desc", "tags"), "item_desc")
        parts.append(joined.select(
            F.lit(tag_set).alias("tag_set"),
            F.explode_outer("tags").alias("tag"),
            "customer_tag", "vip_main_no", "net_amt_hkd", "sold_qty"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.groupBy("tag_set", F.coalesce(F.col("tag"), F.lit("Unknown")).alias("tag"), "customer_tag")
            .agg(*_measures())
            .select("tag_set", "tag", "customer_tag",
                    F.col("amount").cast("decimal(20,0)").alias("amount"), "qty", "customers"))
