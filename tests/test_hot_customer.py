"""Joins of a customer who holds a third of all lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillsight.operators import profiles as P
from tillsight.operators.cross_category import cross_matrix
from tillsight.operators.segments import labelled_sales, segment_labels

SPLITTING = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "40",
}


@pytest.fixture
def splitting(spark):
    before = {k: spark.conf.get(k, None) for k in SPLITTING}
    for k, v in SPLITTING.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.fixture
def labelled(spark, splitting):
    """60,000 made-up lines, every third of one customer."""
    i = F.col("id")
    mart = spark.range(0, 60_000, 1, 12).select(
        F.when(i % 3 == 0, "hot").otherwise(F.concat(F.lit("c"), i % 500)).alias("vip_main_no"),
        *[F.sha2(F.concat(F.lit(c), i.cast("string")), 256).alias(c)
          for c in ("sales_main_key", "invoice_no", "item_desc", "item_subcat_desc", "shop_desc")],
        F.concat(F.lit("S"), i % 7).alias("shop_code"), F.concat(F.lit("Cat "), i % 4).alias("maincat_desc"),
        F.date_add(F.lit("2024-01-01").cast("date"), (i % 300).cast("int")).alias("order_date"),
        F.lit(1).alias("sold_qty"), F.lit(2).cast("decimal(10,0)").alias("net_amt_hkd"),
        F.lit("CM").alias("prod_brand"), F.lit("N").alias("sales_staff_flag"), F.lit("F").alias("customer_sex"),
        F.lit("Western").alias("cust_nat_cat"), F.lit("03").alias("customer_age_group"))
    codes = mart.select("vip_main_no", F.lit("main").alias("model_level"), F.lit(1).cast("long").alias("persona"))
    return labelled_sales(mart, segment_labels(codes))


@pytest.mark.parametrize("report, total", [
    (P.profile_by_sex, 501), (P.visit_profile, 501), (P.category_profile, None),
    (lambda rows: cross_matrix(rows, "maincat_clean"), None)],
    ids=["sex", "visits", "category", "cross"])
def test_join_of_a_hot_customer_is_split(labelled, report, total):
    out = report(labelled)
    rows = out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in plan, plan[:6000]
    if total:
        assert sum(r["customers"] for r in rows) == total
