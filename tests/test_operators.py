"""Edge cases of the operators on small frames built here.

All card numbers, invoices, items and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from tillsight.functions.tagging import ordered_keywords
from tillsight.operators import cross_category as CC
from tillsight.operators import mart as M
from tillsight.operators import profiles as P
from tillsight.operators import segments as SG
from tillsight.operators import tagging as TG
from tillsight.sources.tables import RAW_SCHEMAS

D = dt.date
TS = dt.datetime


def pos_rows(spark, rows):
    """Raw lines from dicts (missing fields are null)."""
    names = RAW_SCHEMAS["pos_lines"].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS["pos_lines"])


BASE = dict(sales_date="2024-03-01", region_key="HK", shop_code="S1", invoice_no="I1", vip_no="C1",
            item_code="K1", sold_qty="1", net_amt="10", net_amt_hkd="10", item_list_price="10",
            shop_brand="CM", prod_brand="CM", valid_tx_flag="1", sales_staff_flag="N", sales_type="SAL",
            load_ts=TS(2024, 3, 2))


def line(**kw):
    r = dict(BASE)
    r.update(kw)
    return r


def test_clean_lines_trim_type_and_dedupe(spark):
    raw = pos_rows(spark, [
        line(sales_date=" 2024-03-01", shop_code=" S1 ", net_amt_hkd="12.5"),
        line(sales_date="2024-03-01  ", shop_code="S1", net_amt_hkd="12.5"),   # same line once trimmed
        line(invoice_no="I2", net_amt_hkd="-0.5", sold_qty=""),                  # bad qty -> null, kept
        line(invoice_no=None, sales_date="not a date"),
    ])
    out = {(r.invoice_no, r.net_amt_hkd, r.sold_qty, r.order_date, r.sales_main_key)
           for r in M.clean_sales_lines(raw).collect()}
    assert out == {
        ("I1", Decimal("13"), 1, D(2024, 3, 1), "S1-I1"),
        ("I2", Decimal("-1"), None, D(2024, 3, 1), "S1-I2"),
        (None, Decimal("10"), 1, None, None),
    }
    assert M.clean_sales_lines(raw).count() == 3


def test_alias_pairs_and_resolution(spark):
    alias = spark.createDataFrame(
        [(" C1", "M1"), ("C1", "M1"), ("C2", None), ("C3", "M3"), ("C3", "M4")], "vip_no string, vip_main_no string")
    pairs = M.card_alias_pairs(alias)
    assert sorted(map(tuple, pairs.collect())) == [("C1", "M1"), ("C3", "M3"), ("C3", "M4")]
    raw = pos_rows(spark, [line(vip_no="C1"), line(vip_no="C2", item_code="K2"),
                           line(vip_no="C3", item_code="K3"), line(vip_no=None, item_code="K4")])
    res = M.resolve_customer_id(M.clean_sales_lines(raw), pairs)
    got = sorted((r.item_code, r.vip_main_no) for r in res.collect())
    assert got == [("K1", "M1"), ("K2", "C2"), ("K3", "M3"), ("K3", "M4"), ("K4", None)]


def test_net_zero_uses_all_scopes_and_drops_null_keys(spark):
    raw = pos_rows(spark, [
        line(invoice_no="I1", sold_qty="2"),
        line(invoice_no="I1", sold_qty="-2", item_code="K9", shop_brand="BA", sales_date="2020-01-01"),
        line(invoice_no="I2", sold_qty="1"),
        line(invoice_no=None, sold_qty="1"),
    ])
    alias = spark.createDataFrame([], "vip_no string, vip_main_no string")
    kept = M.net_zero_invoice_filter(M.resolve_customer_id(M.clean_sales_lines(raw), M.card_alias_pairs(alias)))
    assert sorted(r.sales_main_key for r in kept.collect()) == ["S1-I2"]


def test_latest_versions_keep_ties_and_skip_nulls(spark):
    sku = spark.createDataFrame([
        ("K1", "old", "C", "MC1", "SC", "CM", TS(2023, 1, 1)),
        ("K1", "new a", "C", "MC1", "SC", "CM", TS(2024, 1, 1, 8)),
        ("K1", "new b", "C", "MC1", "SC", "CM", TS(2024, 1, 1, 20)),   # same day: a tie
        ("K2", "undated", "C", "MC1", "SC", "CM", None),
        (None, "no key", "C", "MC1", "SC", "CM", TS(2024, 1, 1)),
    ], "item_code string, item_desc string, item_cat string, maincat_key string, item_sub_cat string, "
       "brand_code string, last_modified_date timestamp_ntz")
    for c in ("item_desc_c", "item_product_line"):
        sku = sku.withColumn(c, F.lit(None).cast("string"))
    for c in ("retail_price_main", "retail_price_alt"):
        sku = sku.withColumn(c, F.lit(None).cast("double"))
    cats = spark.createDataFrame([("MC1", "A", "ACC.BAGS"), ("MC1", "A", "ACC.BAGS")],
                                 "maincat_key string, maincat_code string, maincat_desc string")
    out = M.latest_sku_version(sku, cats)
    assert sorted(r.item_desc for r in out.collect()) == ["new a", "new b"]
    sub = spark.createDataFrame([
        ("CM", "W", "SC", "Old Desc", TS(2023, 1, 1)), ("CM", "W", "SC", "Desc", TS(2024, 1, 1)),
        ("CM", "X", "SC", "Desc X", TS(2024, 1, 1)), ("CM", "W", "SC", "Desc", TS(2024, 1, 1))],
        "item_brand_key string, item_cat string, item_sub_cat string, item_subcat_desc string, load_date timestamp_ntz")
    assert sorted(r.item_cat for r in M.latest_subcat_version(sub).collect()) == ["W", "X"]
    shops = spark.createDataFrame([
        ("S1", "Old", "D", TS(2022, 1, 1), "CM", "HK"), ("S1", "New", "D", TS(2023, 1, 1), "CM", "HK"),
        ("S2", "Other brand", "D", TS(2023, 1, 1), "BA", "HK"), ("S3", "Undated", "D", None, "CM", "HK")],
        "shop_code string, shop_desc string, city_district string, modified_date timestamp_ntz, "
        "shop_brand string, region_key string")
    assert [r.shop_desc for r in M.latest_shop_version(shops, "CM").collect()] == ["New"]


def test_segment_labels_merge_sub_codes(spark):
    assign = spark.createDataFrame([
        ("A", "main", 2), ("A", "sub", 1), ("B", "main", 2), ("C", "main", 2), ("C", "sub", 0),
        ("D", "main", 9), ("E", "main", 3), ("E", "main", 3), ("F", "main", 2), ("F", "sub", 2)],
        "vip_main_no string, model_level string, persona long")
    got = {(r.vip_main_no, r.persona_code, r.persona) for r in SG.segment_labels(assign).collect()}
    assert got == {("A", 5, "Outerwear Fashionista"), ("B", 2, "Average Fashion Connoisseur"),
                   ("C", 2, "Average Fashion Connoisseur"), ("D", 9, None), ("E", 3, "Prime Connoisseur"),
                   ("F", 6, "Bottoms and Dresses Diva")}


def test_tagging_keeps_repeats_and_adds_missing_category_tags(spark):
    style = ordered_keywords([("cropped_style", "crop", 1), ("cropped_style", "cropped", 2),
                              ("fabric", "silk", 3), ("fabric", "satin", 4)])
    category = ordered_keywords([("top", "tops", 1), ("fabric", "bags", 2), ("ww", "w_", 3)])
    items = spark.createDataFrame(
        [("Cropped SILK Satin top", "W_TOPS", "x"), (None, "ACC_BAGS", "y"), ("plain", None, "z")],
        "item_desc string, maincat_desc string, item_subcat_desc string")
    got = {r.item_subcat_desc: list(r.tags) for r in TG.item_tags(items, style, category).collect()}
    assert got == {"x": ["CROPPED_STYLE", "CROPPED_STYLE", "FABRIC", "FABRIC", "TOP", "WW"],
                   "y": ["FABRIC"], "z": []}
    cat = {r.item_subcat_desc: list(r.tags) for r in TG.category_tags(items, category).collect()}
    assert cat == {"x": ["TOP", "WW"], "y": ["FABRIC"], "z": []}


def test_rounded_percent_is_exact_half_away_from_zero(spark):
    pairs = [(23, 2000), (1, 400), (-1, 400), (1, 3), (0, 5), (5, 0)]
    df = spark.createDataFrame([(Decimal(a), Decimal(t)) for a, t in pairs], "a decimal(20,0), t decimal(30,0)")
    got = [r.p for r in df.select(P.rounded_percent(F.col("a"), F.col("t")).alias("p")).collect()]
    assert got == [1.2, 0.3, -0.3, 33.3, 0.0, None]


def test_rollup_total_is_not_confused_with_null_code(spark):
    df = spark.createDataFrame([("A", 1), ("B", None), ("B", None)], "vip_main_no string, persona_code long")
    got = {(r.persona_code, r.is_total): (r.lines, r.customers) for r in P.segment_count_rollup(df).collect()}
    assert got == {(1, False): (1, 1), (None, False): (2, 1), (None, True): (3, 2)}


@pytest.mark.parametrize("batch_rows", [10_000, 1])
def test_cross_matrix_equals_brute_force_pairs(spark, batch_rows):
    lines = [("T", "A", "x", 10), ("T", "A", "x", 5), ("T", "A", "y", 1), ("T", "B", "y", 7),
             ("T", "B", "z", None), ("U", "C", "x", 3), ("T", "A", None, 4),
             ("T", "D", "x", 2), ("T", "D", "z", 6), (None, "E", "y", 8), (None, "F", "y", 1)]
    df = spark.createDataFrame([r[:3] + (None if r[3] is None else Decimal(r[3]),) for r in lines],
                               "customer_tag string, vip_main_no string, cat string, amt decimal(10,0)")
    df = df.repartition(2)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    try:
        cust = {(r.customer_tag, r.cat_x, r.cat_y): r.customers for r in CC.cross_matrix(df, "cat").collect()}
        amt = {(r.customer_tag, r.cat_x, r.cat_y): r.amount for r in CC.cross_matrix(df, "cat", "amt").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    kept = [r for r in lines if r[2] is not None]
    want_c, want_a = {}, {}
    for tag in {r[0] for r in kept}:
        rows = [r for r in kept if r[0] == tag]
        cats = {r[2] for r in rows}
        for x in cats | {"All"}:
            for y in cats | {"All"}:
                buyers = {r[1] for r in rows if x in ("All", r[2])} & {r[1] for r in rows if y in ("All", r[2])}
                if buyers:
                    want_c[(tag, x, y)] = len(buyers)
                sums = [a[3] + b[3] for a in rows for b in rows if a[1] == b[1]
                        and x in ("All", a[2]) and y in ("All", b[2]) and a[3] is not None and b[3] is not None]
                if buyers:
                    want_a[(tag, x, y)] = Decimal(sum(sums)) if sums else None
    assert cust == want_c
    assert amt == want_a


def test_cross_matrix_amounts_beyond_64_bits(spark):
    big = Decimal(9 * 10**17)
    df = spark.createDataFrame([("T", "A", c, big) for c in "xy" for _ in range(20)],
                               "customer_tag string, vip_main_no string, cat string, amt decimal(18,0)")
    got = {(r.cat_x, r.cat_y): r.amount for r in CC.cross_matrix(df, "cat", "amt").collect()}
    assert got["x", "y"] == 2 * 20 * 20 * big and got["All", "All"] == 2 * 40 * 40 * big
