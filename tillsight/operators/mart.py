"""Data mart: clean and type sales lines, resolve customers, keep the latest
dimension versions, and build the enriched transaction mart.

Shuffle plan of :func:`sales_mart` (the largest job):

* for the net-zero rule a narrow projection of *all* lines is repartitioned once
  by invoice key; the distinct step and the choice of invoices in scope reuse that
  partitioning (no second exchange);
* the scoped lines (one brand, region and window) are semi-joined to the kept
  invoices; only they carry all columns through a shuffle;
* dimensions are broadcast where Spark's size statistics allow it;
* the final distinct is satisfied by the invoice-key partitioning.

Invoice keys are bounded in size, so no task receives a hot group; lines
without an invoice key are dropped before any shuffle on that key.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.categories import dots_to_underscores
from tillsight.functions.cleaning import (
    clean_text, composite_key, text_to_date, text_to_int, text_to_money)
from tillsight.operators.joins import spread_join

# text columns of a sales line, trimmed and kept as text
LINE_TEXT_COLUMNS = (
    "region_key", "vip_no", "shop_code", "invoice_no", "item_code", "shop_brand", "prod_brand",
    "sale_lady_id", "cashier_id", "customer_nat", "cust_nat_cat", "customer_sex",
    "customer_age_group", "void_flag", "valid_tx_flag", "sales_staff_flag", "sales_type",
)

CLEAN_LINE_COLUMNS = (
    "region_key", "vip_no", "shop_code", "invoice_no", "item_code", "order_date", "sold_qty",
    "net_amt_hkd", "net_amt", "item_list_price", "shop_brand", "prod_brand", "sale_lady_id",
    "cashier_id", "customer_nat", "cust_nat_cat", "customer_sex", "customer_age_group",
    "void_flag", "valid_tx_flag", "sales_staff_flag", "sales_type", "sales_main_key",
)

RESOLVED_COLUMNS = (
    "vip_no", "vip_main_no", "sales_main_key", "item_code", "order_date", "sold_qty",
    "net_amt_hkd", "shop_brand", "prod_brand", "region_key",
)

RESOLVED_LINE_COLUMNS = tuple(c for c in RESOLVED_COLUMNS if c != "vip_main_no")

SALES_MART_COLUMNS = (
    "vip_main_no", "vip_no", "sales_main_key", "shop_code", "invoice_no", "item_code",
    "order_date", "sold_qty", "net_amt_hkd", "prod_brand", "sales_staff_flag", "item_desc",
    "item_cat", "item_sub_cat", "maincat_desc", "item_subcat_desc", "shop_desc",
    "customer_sex", "cust_nat_cat", "customer_age_group",
)

DEMOGRAPHIC_GROUP = (
    "vip_no", "vip_type", "vip_issue_date", "vip_sex", "vip_nation", "vip_agegrp",
    "region_key", "vip_staff_flag",
)


def typed_sales_lines(pos_lines: DataFrame, money_scale: int = 0) -> DataFrame:
    """Trimmed and typed sales lines, one per raw line (repeats not removed).

    Text columns lose surrounding blanks; the date, quantity and amounts are
    parsed with ``try_cast`` so a bad value becomes null and the line stays.
    ``money_scale`` keeps that many decimals (0 rounds half away from zero).
    """
    cols = {c: clean_text(c) for c in LINE_TEXT_COLUMNS}
    cols["order_date"] = text_to_date("sales_date")
    cols["sold_qty"] = text_to_int("sold_qty")
    for m in ("net_amt_hkd", "net_amt", "item_list_price"):
        cols[m] = text_to_money(m, scale=money_scale)
    cols["sales_main_key"] = composite_key("shop_code", "invoice_no")
    return pos_lines.select(*[cols[c].alias(c) for c in CLEAN_LINE_COLUMNS])


def clean_sales_lines(pos_lines: DataFrame, money_scale: int = 0,
                      columns: tuple[str, ...] = CLEAN_LINE_COLUMNS) -> DataFrame:
    """Distinct cleaned sales lines: the line set every later job reads.

    A job that needs only some ``columns`` gets their different values, so the
    others are not shuffled.
    """
    return typed_sales_lines(pos_lines, money_scale).select(*columns).distinct()


def card_alias_pairs(card_alias: DataFrame) -> DataFrame:
    """Distinct trimmed (card, customer id) pairs; cards without an id drop.

    A card listed with two customer ids keeps both pairs.
    """
    return (card_alias
            .where(F.col("vip_main_no").isNotNull())
            .select(clean_text("vip_no").alias("vip_no"),
                    clean_text("vip_main_no").alias("vip_main_no"))
            .distinct())


def attach_customer_id(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``vip_main_no``: every customer id of the line's card, else the card.

    A card with two ids yields the line twice.  Lines without a card keep a
    null id.
    """
    joined = spread_join(lines, pairs.withColumnRenamed("vip_main_no", "_main"), "vip_no")
    return joined.withColumn("vip_main_no", F.coalesce(F.col("_main"), F.col("vip_no"))).drop("_main")


def resolve_customer_id(clean_lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct cleaned lines with their customer id, narrowed to the resolved columns.

    Lines and pairs are made distinct before the join, which then repeats
    nothing; lines that already are so in :data:`RESOLVED_LINE_COLUMNS` are not
    shuffled again for it.
    """
    lines = clean_lines.select(*RESOLVED_LINE_COLUMNS).distinct()
    return attach_customer_id(lines, pairs.distinct()).select(*RESOLVED_COLUMNS)


def net_zero_invoice_filter(resolved: DataFrame) -> DataFrame:
    """Resolved lines of invoices whose total quantity (nulls ignored) is not 0 or null.

    Equal lines count once in the total, but all of them stay.  Lines without
    an invoice key drop.  The rule is applied over every brand, region and
    date, so a later scope never changes which invoices survive.  The lines are
    shuffled once, by invoice.
    """
    # both windows share one sort
    copies = Window.partitionBy("sales_main_key", *(c for c in RESOLVED_COLUMNS if c != "sales_main_key"))
    total = F.sum(F.when(F.col("_copy") == 1, F.col("sold_qty"))).over(Window.partitionBy("sales_main_key"))
    return (resolved.select(*RESOLVED_COLUMNS).where(F.col("sales_main_key").isNotNull())
            .repartition("sales_main_key")
            .withColumn("_copy", F.row_number().over(copies.orderBy("sold_qty")))
            .withColumn("_total", total).where("_total <> 0").select(*RESOLVED_COLUMNS))


def latest_with_ties(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Rows whose ``order_col`` equals the largest value of their key.

    Ties on that value are all kept; rows with a null key or null order value
    never qualify.  A window ``max`` replaces the self-join to the maximum and
    needs a single shuffle by key.
    """
    not_null = F.col(order_col).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    w = Window.partitionBy(*keys)
    return (df.where(not_null)
            .withColumn("_latest", F.max(order_col).over(w))
            .where(F.col(order_col) == F.col("_latest"))
            .drop("_latest"))


def latest_sku_version(sku_versions: DataFrame, main_categories: DataFrame) -> DataFrame:
    """Latest version(s) of each product with its main-category code and text."""
    versions = sku_versions.withColumn(
        "last_modified_date", F.col("last_modified_date").cast("date")).distinct()
    latest = latest_with_ties(versions, ["item_code"], "last_modified_date")
    cats = main_categories.select("maincat_key", "maincat_code", "maincat_desc").distinct()
    return latest.join(cats, "maincat_key", "left").select(
        "item_code", "item_desc", "item_desc_c", "item_cat", "maincat_key", "item_sub_cat",
        "item_product_line", "brand_code", "retail_price_main", "retail_price_alt",
        "last_modified_date", "maincat_code", "maincat_desc")


def latest_subcat_version(subcat_versions: DataFrame) -> DataFrame:
    """Latest description(s) of each (brand, sub category)."""
    latest = latest_with_ties(subcat_versions, ["item_brand_key", "item_sub_cat"], "load_date")
    return latest.select("item_sub_cat", "item_cat", "item_brand_key", "item_subcat_desc").distinct()


def latest_shop_version(shop_versions: DataFrame, brand: str = "CM") -> DataFrame:
    """Latest name and district of each store of ``brand``."""
    dated = (shop_versions.where(F.col("shop_brand") == brand)
             .withColumn("modified_date", F.col("modified_date").cast("date")))
    latest = latest_with_ties(dated, ["shop_code"], "modified_date")
    return latest.select("shop_code", "shop_desc", "city_district").distinct()


def enrich_lines(lines: DataFrame, sku: DataFrame, subcat: DataFrame, shops: DataFrame) -> DataFrame:
    """Star join of sales lines to product, sub-category and store versions."""
    sku_cols = sku.select(
        F.col("item_code"), F.col("brand_code").alias("prod_brand"), "item_desc", "item_cat",
        "item_sub_cat", "maincat_desc")
    sub_cols = subcat.select(
        F.col("item_brand_key").alias("prod_brand"), "item_sub_cat", "item_cat", "item_subcat_desc")
    shop_cols = shops.select("shop_code", "shop_desc")
    out = lines.join(sku_cols, ["item_code", "prod_brand"], "left")
    out = out.join(sub_cols, ["prod_brand", "item_sub_cat", "item_cat"], "left")
    out = out.join(shop_cols, "shop_code", "left")
    return (out
            .withColumn("maincat_desc", dots_to_underscores(F.col("maincat_desc")))
            .withColumn("item_subcat_desc", dots_to_underscores(F.col("item_subcat_desc"))))


def line_mark() -> Column:
    """A hash of all columns of a cleaned line, in which null differs from every value."""
    parts = [part for c in CLEAN_LINE_COLUMNS for part in (F.col(c), F.col(c).isNull())]
    return F.xxhash64(*parts)


def clean_lines_by_month(pos_lines: DataFrame) -> DataFrame:
    """The rows of :func:`clean_sales_lines` with their ``order_month``, so dealt that a task has few months.

    Lines are shuffled once, by month and hash, which also brings equal lines
    together.
    """
    months = {"order_month": F.date_format("order_date", "yyyyMM"), "_line": line_mark()}
    return (typed_sales_lines(pos_lines).withColumns(months)
            .repartitionByRange("order_month", "_line").distinct().drop("_line"))


def invoice_totals(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """(sales_main_key, total) of the sold quantity over ``lines``, each of which counts.

    ``lines`` has sales_main_key, vip_no and sold_qty.  A line counts once for
    each customer id of its card.  Cards are summed up first, so only one row for
    each invoice and card is joined.
    """
    cards = lines.groupBy("sales_main_key", "vip_no").agg(F.sum("sold_qty").alias("_qty"))
    ids = pairs.groupBy("vip_no").agg(F.count("*").alias("_ids"))
    return (spread_join(cards, ids, "vip_no").groupBy("sales_main_key")
            .agg(F.sum(F.col("_qty") * F.coalesce("_ids", F.lit(1))).alias("total")))


def scope_rules(start: dt.date | str, end: dt.date | str, brand: str, region: str) -> dict[str, Column]:
    """What a cleaned line must fulfil to be reported, by the name of the rule it breaks otherwise."""
    return {
        "out_of_window": F.col("order_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")),
        "other_brand": F.col("shop_brand") == brand,
        "other_region": F.col("region_key") == region,
        "not_valid": F.col("valid_tx_flag") == "1",
        "void": F.col("void_flag").isNull(),
    }


def scoped_invoices(lines: DataFrame, pairs: DataFrame, in_scope: Column) -> DataFrame:
    """Keys of invoices with a line in scope whose total quantity over all their lines is not 0 or null.

    Lines that are equal in all cleaned columns count once.  All lines are
    shuffled once by invoice, as a key, a card, a quantity and a hash; the other
    steps see only the invoices in scope.
    """
    narrow = (lines.where(F.col("sales_main_key").isNotNull())
              .select("sales_main_key", "vip_no", "sold_qty", line_mark().alias("_line"),
                      F.coalesce(in_scope, F.lit(False)).alias("_scoped"))
              .repartition("sales_main_key").withColumn("_invoice", F.xxhash64("sales_main_key")))
    # both windows share one sort, which starts with a number since long keys begin alike
    invoice = ["_invoice", "sales_main_key"]
    copies = Window.partitionBy(*invoice, "_line", "vip_no", "sold_qty").orderBy("_scoped")
    wanted = (narrow.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
              .withColumn("_wanted", F.max("_scoped").over(Window.partitionBy(*invoice))).where("_wanted"))
    return invoice_totals(wanted, pairs).where("total <> 0").select("sales_main_key")


def mart_of_lines(lines: DataFrame, card_alias: DataFrame, sku_versions: DataFrame, main_categories: DataFrame,
                  subcat_versions: DataFrame, shop_versions: DataFrame, start: dt.date | str, end: dt.date | str,
                  brand: str = "CM", region: str = "HK") -> DataFrame:
    """The transaction mart of cleaned lines; see :func:`sales_mart`.

    Lines with an ``order_month`` come from the line store: only the months of
    the window are read with all their columns.
    """
    in_scope = reduce(and_, scope_rules(start, end, brand, region).values())
    pairs = card_alias_pairs(card_alias)
    keep = scoped_invoices(lines, pairs, in_scope)
    if "order_month" in lines.columns:
        months = [F.date_format(F.lit(day).cast("date"), "yyyyMM") for day in (start, end)]
        lines = lines.where(F.col("order_month").between(*months)).drop("order_month")
    scoped = attach_customer_id(lines.where(in_scope & F.col("sales_main_key").isNotNull()), pairs)
    enriched = enrich_lines(scoped.join(keep, "sales_main_key", "left_semi"),
                            latest_sku_version(sku_versions, main_categories),
                            latest_subcat_version(subcat_versions), latest_shop_version(shop_versions, brand))
    return enriched.select(*SALES_MART_COLUMNS).distinct()


def sales_mart(pos_lines: DataFrame, card_alias: DataFrame, sku_versions: DataFrame,
               main_categories: DataFrame, subcat_versions: DataFrame, shop_versions: DataFrame,
               start: dt.date | str, end: dt.date | str, brand: str = "CM",
               region: str = "HK", money_scale: int = 0) -> DataFrame:
    """Scoped, valid, enriched sales lines of one brand, region and window.

    Invoices netting to zero quantity over *all* their lines are removed first,
    whatever brand, region or date these have; lines that differ in any column
    count separately.  Then lines are kept when dated in [start, end], of the
    store brand and region, valid (flag '1') and not void.  Dimension ties
    multiply lines; rows equal in all columns appear once.
    """
    return mart_of_lines(typed_sales_lines(pos_lines, money_scale), card_alias, sku_versions, main_categories,
                         subcat_versions, shop_versions, start, end, brand, region)


OUTCOMES = ("repeat", "no_invoice", "net_zero", "out_of_window", "other_brand", "other_region", "not_valid",
            "void", "in_mart")


def line_outcomes(pos_lines: DataFrame, card_alias: DataFrame, start: dt.date | str, end: dt.date | str,
                  brand: str = "CM", region: str = "HK") -> DataFrame:
    """Every different cleaned line with its ``copies`` among the raw lines and its ``outcome``.

    The outcome is the first rule of :data:`OUTCOMES` that keeps the line out of
    the transaction mart, or ``in_mart``.  It holds for one copy; the others are
    repeats.  Whole lines are shuffled once, by invoice; those without an invoice
    are dealt by their hash, led by a blank, with which no key begins.
    """
    alone = F.concat(F.lit(" "), line_mark().cast("string"))
    lines = (typed_sales_lines(pos_lines).withColumn("_invoice", F.coalesce("sales_main_key", alone))
             .repartition("_invoice").groupBy("_invoice", *CLEAN_LINE_COLUMNS).agg(F.count("*").alias("copies")))
    # no filter here, so that Spark uses the same shuffle for the totals
    totals = invoice_totals(lines.select(F.col("_invoice").alias("sales_main_key"), "vip_no", "sold_qty"),
                            card_alias_pairs(card_alias)).withColumnRenamed("sales_main_key", "_invoice")
    broken = F.when(F.col("sales_main_key").isNull(), "no_invoice").when(
        F.coalesce("total", F.lit(0)) == 0, "net_zero")
    for name, rule in scope_rules(start, end, brand, region).items():
        broken = broken.when(~F.coalesce(rule, F.lit(False)), name)
    return (lines.join(totals, "_invoice", "left").withColumn("outcome", broken.otherwise("in_mart"))
            .select(*CLEAN_LINE_COLUMNS, "copies", "outcome"))


def demographic_mart(card_alias: DataFrame) -> DataFrame:
    """One customer id (the smallest) per card and attribute combination."""
    return (card_alias.where(F.col("vip_main_no").isNotNull())
            .groupBy(*DEMOGRAPHIC_GROUP)
            .agg(F.min("vip_main_no").alias("vip_main_no"))
            .select("vip_no", "vip_main_no", *DEMOGRAPHIC_GROUP[1:]))


def first_purchase(pos_lines: DataFrame, card_alias: DataFrame, brand: str = "CM") -> DataFrame:
    """Earliest order date of every customer of ``brand`` over all history.

    Any date, region, validity or return state counts.  Lines are reduced to
    one date per card before cards are joined to customers, so a card with a
    large share of all lines (a shared counter card) is one row of the join.
    """
    lines = (pos_lines.where(F.trim("shop_brand") == brand)
             .select(clean_text("vip_no").alias("vip_no"),
                     text_to_date("sales_date").alias("order_date")))
    cards = lines.groupBy("vip_no").agg(F.min("order_date").alias("order_date"))
    resolved = attach_customer_id(cards, card_alias_pairs(card_alias))
    return resolved.groupBy("vip_main_no").agg(F.min("order_date").alias("first_pur_cm"))
