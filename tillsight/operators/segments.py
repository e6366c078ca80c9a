"""Segment assignment tables -> merged codes, labels and labelled sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.categories import (
    PROFILE_EXCLUDED_MAINCATS, maincat_clean, main_sub, subcat_clean)
from tillsight.functions.segments import DEFAULT_SPLIT_CODE, merged_code, segment_label
from tillsight.operators.joins import spread_join

LABELLED_COLUMNS = (
    "vip_main_no", "sales_main_key", "invoice_no", "shop_code", "shop_desc", "order_date",
    "item_desc", "sold_qty", "net_amt_hkd", "maincat_clean", "subcat_clean", "main_sub",
    "customer_tag",
)
LABELLED_EXTRA = ("persona_code", "customer_sex", "cust_nat_cat", "customer_age_group")


def segment_labels(assignments: DataFrame, split_code: int = DEFAULT_SPLIT_CODE,
                   main_level: str = "main", sub_level: str = "sub") -> DataFrame:
    """Merged segment code and business label per customer.

    ``assignments`` has (vip_main_no, model_level, persona).  Inside the
    split segment the sub code picks the merged code; a customer with several
    main or sub codes gets one row per combination.
    """
    main = (assignments.where(F.col("model_level") == main_level)
            .select("vip_main_no", F.col("persona").alias("_m")).distinct())
    sub = (assignments.where(F.col("model_level") == sub_level)
           .select("vip_main_no", F.col("persona").alias("_s")).distinct())
    code = merged_code(F.col("_m"), F.col("_s"), split_code)
    return (main.join(sub, "vip_main_no", "left")
            .select("vip_main_no", code.alias("persona_code"))
            .distinct()
            .withColumn("persona", segment_label(F.col("persona_code"))))


def labelled_sales(mart: DataFrame, labels: DataFrame, brand: str = "CM",
                   exclude_staff: bool = False) -> DataFrame:
    """Normalised mart lines of ``brand`` with the customer's segment label.

    Category texts are cleaned; lines of unknown or gift main categories drop;
    ``exclude_staff`` drops staff sales.  Each label row of the customer gives
    the line once (inner join), so ``customer_tag`` may be null for unknown
    codes.  Besides :data:`LABELLED_COLUMNS` the result keeps the merged
    ``persona_code`` and the line's demographic texts for the profiles;
    unused columns are pruned by the optimizer.
    """
    lines = (mart
             .withColumn("maincat_clean", maincat_clean(F.col("maincat_desc")))
             .withColumn("subcat_clean", subcat_clean(F.col("item_subcat_desc")))
             .withColumn("main_sub", main_sub(F.col("maincat_clean"), F.col("subcat_clean")))
             .where((F.col("prod_brand") == brand)
                    & F.col("maincat_clean").isNotNull()
                    & ~F.col("maincat_clean").isin(*PROFILE_EXCLUDED_MAINCATS)))
    if exclude_staff:
        lines = lines.where(F.col("sales_staff_flag").isNull() | (F.col("sales_staff_flag") != "Y"))
    out = spread_join(lines, labels.withColumnRenamed("persona", "customer_tag"), "vip_main_no", how="inner")
    return out.select(*LABELLED_COLUMNS, *LABELLED_EXTRA)
