"""Tagging and feature jobs: item tags, count-encoded features, the feature
matrix with its stored feature list, demographics and standardisation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import features as FE
from tillsight.operators import tagging as TG
from tillsight.plans.config import DEFAULT_RUN, RunConfig
from tillsight.plans.mart_jobs import build_first_purchase, build_sales_mart, written_sales_mart
from tillsight.sources import read_table, work_dir, write_table


def _dictionaries(spark, tables_dir):
    kw = read_table(spark, tables_dir, "tag_keywords")
    return TG.load_dictionary(kw, TG.STYLE_SET), TG.load_dictionary(kw, TG.CATEGORY_SET)


def build_item_tags(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN,
                    mart: DataFrame | None = None) -> DataFrame:
    """Item tag table of the mart's distinct items (not written)."""
    style, category = _dictionaries(spark, tables_dir)
    mart = build_sales_mart(spark, tables_dir, cfg) if mart is None else mart
    return TG.item_tags(TG.distinct_items(mart), style, category)


def build_category_tags(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN,
                        mart: DataFrame | None = None) -> DataFrame:
    """Second (category-only) tag table (not written)."""
    _, category = _dictionaries(spark, tables_dir)
    mart = build_sales_mart(spark, tables_dir, cfg) if mart is None else mart
    return TG.category_tags(TG.distinct_items(mart), category)


def item_tags(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Whole tagging job: writes the item tag table and returns it."""
    path = write_table(build_item_tags(spark, tables_dir, cfg), work_dir(spark, "item_tags"))
    return spark.read.parquet(path)


def category_tags(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Writes the category tag table and returns it."""
    path = write_table(build_category_tags(spark, tables_dir, cfg), work_dir(spark, "category_tags"))
    return spark.read.parquet(path)


def feature_sales(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Mart lines eligible for customer features."""
    return FE.feature_sales(build_sales_mart(spark, tables_dir, cfg))


def category_qty_features(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Quantity per customer and sub category / main category / brand.

    Writes one feature table per family and returns the long rows.
    """
    long = FE.category_qty_features(feature_sales(spark, tables_dir, cfg))
    out = work_dir(spark, "category_features")
    write_table(long, out, partition_by=["family"])
    return spark.read.parquet(out).select("vip_main_no", "feature", "qty")


def tag_qty_features(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Quantity per customer and product tag (written).

    The mart feeds the feature lines and the tag table; it is written once.
    """
    mart = written_sales_mart(spark, tables_dir, cfg)
    long = FE.tag_qty_features(FE.feature_sales(mart), build_item_tags(spark, tables_dir, cfg, mart))
    path = write_table(long.select("vip_main_no", "feature", "qty"), work_dir(spark, "tag_features"))
    return spark.read.parquet(path)


@dataclass
class FeatureMatrix:
    """Sparse features, the customers of the matrix and the fixed feature list."""

    long: DataFrame
    customers: DataFrame
    features: list[str]

    def dense(self) -> DataFrame:
        """(vip_main_no, values array) in ``features`` order, zeros filled."""
        return FE.dense_features(self.long, self.customers, self.features)

    def dense_long(self) -> DataFrame:
        """Long form of the dense matrix: every customer x every feature."""
        return FE.dense_to_long(self.dense(), self.features)


def build_feature_matrix(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN,
                         out_dir: str | None = None) -> FeatureMatrix:
    """Sparse feature rows of all four families, written once and re-read.

    The mart feeds both the feature lines and the item tagging, so it is
    written once and both read it back; writing the sparse rows cuts the
    lineage again, so the sweep, training and scoring steps read them from
    storage instead of re-running the mart.
    """
    out_dir = out_dir or work_dir(spark, "feature_matrix")
    mart = written_sales_mart(spark, tables_dir, cfg)
    sales = FE.feature_sales(mart)
    cat = FE.category_qty_features(sales)
    tags = FE.tag_qty_features(sales, build_item_tags(spark, tables_dir, cfg, mart))
    write_table(cat.unionByName(tags), f"{out_dir}/sparse", partition_by=["family"])
    long = spark.read.parquet(f"{out_dir}/sparse")
    customers = FE.feature_customers(long)
    write_table(customers, f"{out_dir}/customers")
    customers = spark.read.parquet(f"{out_dir}/customers")
    features = FE.feature_list(long)
    write_table(spark.createDataFrame([(i, f) for i, f in enumerate(features)],
                                      "position int, feature string"), f"{out_dir}/feature_list")
    return FeatureMatrix(long.select("vip_main_no", "feature", "qty"), customers, features)


def feature_matrix(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Whole feature job: every matrix customer x every stored feature (long)."""
    return build_feature_matrix(spark, tables_dir, cfg).dense_long()


def customer_demographics(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN,
                          as_of=None) -> DataFrame:
    """Demographic feature table per customer and tenure bucket (written)."""
    sales = FE.feature_sales(build_sales_mart(spark, tables_dir, cfg), keep_demographics=True)
    demo = FE.customer_demographics(sales, build_first_purchase(spark, tables_dir, cfg),
                                    as_of or cfg.end)
    path = write_table(demo, work_dir(spark, "demographic_features"))
    return spark.read.parquet(path)


def category_list_per_customer(spark: SparkSession, tables_dir: str,
                               cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Sorted main-category list per customer."""
    return FE.category_list_per_customer(feature_sales(spark, tables_dir, cfg))


def sparse_feature_filter(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Zero share per feature and whether it is kept for training."""
    fm = build_feature_matrix(spark, tables_dir, cfg)
    return FE.sparse_feature_filter(fm.long, fm.customers, fm.features)


@dataclass
class Standardised:
    """Standardised kept features and their statistics."""

    values: DataFrame      # vip_main_no, feature, value
    stats: DataFrame       # feature, mean, std
    features: list[str]    # kept features, in matrix order
    matrix: FeatureMatrix


def build_standardised(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN,
                       out_dir: str | None = None) -> Standardised:
    """Sparse filter, statistics and standardised values (stats written)."""
    out_dir = out_dir or work_dir(spark, "standardised")
    fm = build_feature_matrix(spark, tables_dir, cfg, f"{out_dir}/matrix")
    flt = FE.sparse_feature_filter(fm.long, fm.customers, fm.features)
    kept = {r["feature"] for r in flt.where("kept").select("feature").collect()}
    features = [f for f in fm.features if f in kept]
    kept_fm = FeatureMatrix(fm.long.where(F.col("feature").isin(*features)) if features
                            else fm.long.limit(0), fm.customers, features)
    dense_long = kept_fm.dense_long()
    write_table(FE.feature_statistics(kept_fm.long, fm.customers), f"{out_dir}/stats")
    stats = spark.read.parquet(f"{out_dir}/stats")
    return Standardised(FE.standardise(dense_long, stats), stats, features, fm)


def feature_standardise(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Standardised kept features per customer (statistics stored)."""
    return build_standardised(spark, tables_dir, cfg).values
