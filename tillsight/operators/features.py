"""Customer features: quantity per category family, demographics, the wide
feature matrix, the sparse-feature filter and standardisation.

Features are kept in long form (customer, feature, qty) while they are
sparse; the dense matrix is built per customer from a stored feature list
(no cross join of customers and features).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.buckets import (
    age_label, nationality_bucket, sex_bucket, tenure_bucket, tenure_years)
from tillsight.operators.joins import spread_join

# placeholder values that make a line ineligible for features (exact text)
EXCLUDED_PROD_BRANDS = ("JBZZZ", "ZZ")
EXCLUDED_SUBCATS = ("ZZZ", "Dummy", "dummy", "GIFT", "gift")
EXCLUDED_MAINCATS = ("ZZZ", "Dummy", "dummy", "GIFT")

# feature family -> source column
CATEGORY_FAMILIES = {"subcat": "item_subcat_desc", "maincat": "maincat_desc", "brand": "prod_brand"}
FEATURE_SALES_COLUMNS = ("vip_main_no", "prod_brand", "item_desc", "maincat_desc",
                         "item_subcat_desc", "sold_qty", "net_amt_hkd", "order_date")
DEFAULT_ZERO_SHARE_LIMIT = 0.85


def feature_sales(mart: DataFrame, keep_demographics: bool = False) -> DataFrame:
    """Mart lines eligible for features (placeholder products/categories out)."""
    c = F.col
    out = mart.where(
        c("vip_main_no").isNotNull() & (c("vip_main_no") != "")
        & c("prod_brand").isNotNull() & ~c("prod_brand").isin(*EXCLUDED_PROD_BRANDS)
        & c("item_subcat_desc").isNotNull() & ~c("item_subcat_desc").isin(*EXCLUDED_SUBCATS)
        & c("maincat_desc").isNotNull() & ~c("maincat_desc").isin(*EXCLUDED_MAINCATS))
    extra = ["customer_sex", "cust_nat_cat", "customer_age_group"] if keep_demographics else []
    return out.select(*FEATURE_SALES_COLUMNS, *extra)


def category_qty_features(sales: DataFrame, families: dict[str, str] | None = None) -> DataFrame:
    """Long count-encoded features: (customer, 'family_value_qty', qty).

    All families are stacked into one aggregation; blank or null values drop.
    """
    families = CATEGORY_FAMILIES if families is None else families
    stacked = F.explode(F.array(*[
        F.struct(F.lit(fam).alias("family"), F.col(col).alias("value"))
        for fam, col in families.items()]))
    rows = (sales.select("vip_main_no", "sold_qty", stacked.alias("_f"))
            .where(F.col("_f.value").isNotNull() & (F.trim(F.col("_f.value")) != "")))
    return (rows.groupBy("vip_main_no", "_f.family",
                         F.concat(F.col("_f.family"), F.lit("_"), F.col("_f.value"), F.lit("_qty")).alias("feature"))
            .agg(F.sum("sold_qty").cast("bigint").alias("qty"))
            .select("vip_main_no", "family", "feature", "qty"))


def tag_qty_features(sales: DataFrame, tags: DataFrame) -> DataFrame:
    """Long tag features: each tag in an item's list counts the line once.

    The tag table (one row per distinct item text) is joined on item_desc
    only.
    """
    joined = spread_join(sales.select("vip_main_no", "item_desc", "sold_qty"),
                         tags.select("item_desc", "tags"), "item_desc", how="inner")
    rows = joined.select("vip_main_no", "sold_qty", F.explode("tags").alias("tag"))
    return (rows.groupBy("vip_main_no", F.concat(F.lit("tag_"), F.col("tag"), F.lit("_qty")).alias("feature"))
            .agg(F.sum("sold_qty").cast("bigint").alias("qty"))
            .select("vip_main_no", F.lit("tag").alias("family"), "feature", "qty"))


def feature_customers(category_features: DataFrame,
                      required: tuple[str, ...] = ("subcat", "maincat", "brand")) -> DataFrame:
    """Customers with at least one feature row in every required family."""
    return (category_features.where(F.col("family").isin(*required))
            .groupBy("vip_main_no").agg(F.countDistinct("family").alias("_n"))
            .where(F.col("_n") == len(required)).select("vip_main_no"))


def feature_list(long_features: DataFrame) -> list[str]:
    """Sorted names of all features present (stored with a model)."""
    rows = long_features.select("feature").distinct().collect()
    return sorted(r["feature"] for r in rows)


def dense_features(long_features: DataFrame, customers: DataFrame, features: list[str],
                   value: str = "qty") -> DataFrame:
    """One row per customer with an array of values in ``features`` order.

    Missing (customer, feature) pairs are 0.  Built per customer from a map
    of its own features, so the work is linear in the sparse rows.
    """
    names = F.array(*[F.lit(f) for f in features]) if features else F.array().cast("array<string>")
    per_customer = (long_features.join(customers, "vip_main_no", "left_semi")
                    .groupBy("vip_main_no")
                    .agg(F.map_from_entries(F.collect_list(F.struct("feature", value))).alias("_m")))
    everyone = customers.join(per_customer, "vip_main_no", "left")
    zero = F.lit(0).cast(long_features.schema[value].dataType)
    return everyone.select(
        "vip_main_no",
        F.transform(names, lambda f: F.coalesce(F.col("_m")[f], zero)).alias("values"))


def dense_to_long(dense: DataFrame, features: list[str], value: str = "qty") -> DataFrame:
    """Long form (customer, feature, value) of a dense array column."""
    names = F.array(*[F.lit(f) for f in features]) if features else F.array().cast("array<string>")
    z = F.arrays_zip(names.alias("feature"), F.col("values").alias(value))
    return dense.select("vip_main_no", F.explode(z).alias("_z")).select(
        "vip_main_no", F.col("_z.feature").alias("feature"), F.col(f"_z.{value}").alias(value))


def sparse_feature_filter(long_features: DataFrame, customers: DataFrame, features: list[str],
                          limit: float = DEFAULT_ZERO_SHARE_LIMIT) -> DataFrame:
    """Share of customers with qty 0 per feature; kept if below ``limit``.

    Computed from the sparse rows: zero share = 1 - nonzero customers / all
    customers, one aggregation for all features (no job per feature).
    """
    spark = long_features.sparkSession
    n = customers.count()
    nonzero = (long_features.join(customers, "vip_main_no", "left_semi")
               .where(F.col("qty") != 0)
               .groupBy("feature").agg(F.countDistinct("vip_main_no").alias("_nz")))
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    share = (F.lit(1.0) - F.coalesce(F.col("_nz"), F.lit(0)) / F.lit(float(n))) if n else F.lit(None).cast("double")
    return (names.join(nonzero, "feature", "left")
            .select("feature", share.alias("zero_share"))
            .withColumn("kept", F.col("zero_share") < limit))


def feature_statistics(long_features: DataFrame, customers: DataFrame) -> DataFrame:
    """Population mean and standard deviation of each feature over all ``customers``.

    Summed from the sparse rows, since a missing row is a quantity of 0.  The
    sums are exact decimals, so nothing is lost in their difference.
    """
    n = customers.count()
    qty = F.col("qty").cast("decimal(18,0)")
    sums = (long_features.join(customers, "vip_main_no", "left_semi").groupBy("feature")
            .agg(F.sum(qty).alias("_s"), F.sum(qty * qty).alias("_q")))
    spread = (F.col("_q") * n - F.col("_s") * F.col("_s")).cast("double")
    return sums.select("feature", (F.col("_s").cast("double") / n).alias("mean"), (F.sqrt(spread) / n).alias("std"))


def standardise(long_dense: DataFrame, stats: DataFrame) -> DataFrame:
    """(qty - mean) / std per row; a feature with std 0 gives 0."""
    joined = spread_join(long_dense, stats, "feature", how="inner")
    value = F.when(F.col("std") > 0, (F.col("qty").cast("double") - F.col("mean")) / F.col("std")).otherwise(F.lit(0.0))
    return joined.select("vip_main_no", "feature", value.alias("value"))


def category_list_per_customer(sales: DataFrame) -> DataFrame:
    """Sorted list (repeats kept) of the main categories of each customer.

    Lines are first counted per (customer, category), so even a customer
    holding a large share of all lines reaches the final step as one small
    row per category; the list is expanded from the counts at the end.
    """
    counts = sales.groupBy("vip_main_no", "maincat_desc").agg(F.count(F.lit(1)).alias("n"))
    per_customer = counts.groupBy("vip_main_no").agg(
        F.array_sort(F.collect_list(F.struct("maincat_desc", "n"))).alias("_c"))
    return per_customer.select(
        "vip_main_no",
        F.flatten(F.transform("_c", lambda s: F.array_repeat(s["maincat_desc"], s["n"].cast("int"))))
        .alias("categories"))


def customer_demographics(sales: DataFrame, first_purchases: DataFrame, as_of) -> DataFrame:
    """Sex, nationality, age label per (customer, tenure bucket).

    ``sales`` must carry the line demographics (see ``feature_sales``).
    """
    joined = spread_join(sales, first_purchases.select("vip_main_no", "first_pur_cm"),
                         "vip_main_no")
    bucket = tenure_bucket(tenure_years(F.col("first_pur_cm"), as_of))
    return (joined.groupBy("vip_main_no", bucket.alias("tenure_bucket"))
            .agg(F.min(sex_bucket(F.col("customer_sex"))).alias("sex"),
                 F.min(nationality_bucket(F.col("cust_nat_cat"))).alias("nationality"),
                 F.max(age_label(F.col("customer_age_group"))).alias("age")))
