"""Segment profile reports of one run window."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import activity as A
from tillsight.operators import cross_category as CC
from tillsight.operators import new_joiners as NJ
from tillsight.operators import profiles as P
from tillsight.operators.joins import spread_join
from tillsight.plans.config import DEFAULT_RUN, RunConfig
from tillsight.plans.feature_jobs import build_category_tags, build_item_tags
from tillsight.plans.mart_jobs import (
    build_first_purchase, build_labelled_sales, latest_sku_version, written_sales_mart)
from tillsight.sources import work_dir


def _ls(spark, tables_dir, cfg, exclude_staff=None, mart=None):
    return build_labelled_sales(spark, tables_dir, cfg, exclude_staff, mart)


def category_profile(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Amount, quantity and customers per category level, category and label."""
    return P.category_profile(_ls(spark, tables_dir, cfg), cfg.start, cfg.end)


def share_of_wallet(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Share of each main and sub category in its label's spend (percent)."""
    profile = P.category_profile(_ls(spark, tables_dir, cfg), cfg.start, cfg.end,
                                 levels=("main", "sub"))
    return P.share_of_wallet(profile)


def segment_overview(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Customers, invoices, quantity and amount per label."""
    return P.segment_overview(_ls(spark, tables_dir, cfg), cfg.start, cfg.end)


def segment_count_rollup(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Lines and customers per merged segment code with a total row."""
    return P.segment_count_rollup(_ls(spark, tables_dir, cfg))


def profile_by_sex(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Customers per sex bucket and label."""
    return P.profile_by_sex(_ls(spark, tables_dir, cfg), cfg.start, cfg.end)


def profile_by_nationality(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Customers per nationality bucket and label."""
    return P.profile_by_nationality(_ls(spark, tables_dir, cfg), cfg.start, cfg.end)


def profile_by_age(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Customers per age range and label."""
    return P.profile_by_age(_ls(spark, tables_dir, cfg), cfg.start, cfg.end)


def profile_by_tenure(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN,
                      as_of=None) -> DataFrame:
    """Customers per membership-tenure bucket and label (as of the window end)."""
    return P.profile_by_tenure(_ls(spark, tables_dir, cfg), build_first_purchase(spark, tables_dir, cfg),
                               as_of or cfg.end, cfg.start, cfg.end)


def invoice_count_profile(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Distinct invoices per main category and label, with an all-category row."""
    return P.invoice_count_profile(_ls(spark, tables_dir, cfg), cfg.start, cfg.end)


def item_list_profile(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN,
                      items=None) -> DataFrame:
    """Amount, quantity and customers per listed item and label, all dates.

    ``items`` lists exact item descriptions; by default every item of the
    brand's current catalogue (latest product versions) is reported.
    """
    if items is None:
        items = latest_sku_version(spark, tables_dir).where(F.col("brand_code") == cfg.brand)
    return P.item_list_profile(_ls(spark, tables_dir, cfg), items)


def visits_by_day_store(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Visiting customers per day, store and label."""
    return P.visits_by_day_store(_ls(spark, tables_dir, cfg), cfg.start, cfg.end)


def visit_profile(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Distribution of visits per customer, by label."""
    return P.visit_profile(_ls(spark, tables_dir, cfg), cfg.start, cfg.end)


def store_profile(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Customers and amount per store and label."""
    return P.store_profile(_ls(spark, tables_dir, cfg), cfg.start, cfg.end)


def monthly_profile(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Customers and amount per month and label over all mart dates."""
    return P.monthly_profile(_ls(spark, tables_dir, cfg))


def basket_metrics(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Share of wallet, item value, penetration and spend per member."""
    ls = _ls(spark, tables_dir, cfg)
    profile = P.category_profile(ls, cfg.start, cfg.end, levels=("main",))
    return P.basket_metrics(profile, P.segment_overview(ls, cfg.start, cfg.end))


def segment_amount_pivot(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Amount per main category with one column per label."""
    profile = P.category_profile(_ls(spark, tables_dir, cfg), cfg.start, cfg.end, levels=("main",))
    return P.segment_amount_pivot(profile)


def customer_spend_summary(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Per-customer invoices, visits, quantity, amount and first/last day."""
    return P.customer_spend_summary(_ls(spark, tables_dir, cfg), cfg.start, cfg.end)


def category_penetration_approx(spark: SparkSession, tables_dir: str,
                                cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Approximate distinct customers per main category and label."""
    return P.category_penetration_approx(_ls(spark, tables_dir, cfg), cfg.start, cfg.end)


# new-joiner profile ---------------------------------------------------------

def _flags(spark, tables_dir, cfg):
    return NJ.new_joiner_flag(build_first_purchase(spark, tables_dir, cfg), cfg.new_joiner_cutoff)


def _nj_sales(spark, tables_dir, cfg):
    return NJ.new_joiner_sales(_ls(spark, tables_dir, cfg, exclude_staff=True),
                               _flags(spark, tables_dir, cfg))


def new_joiner_flag(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """New-joiner flag per customer with a first purchase."""
    return _flags(spark, tables_dir, cfg)


def new_joiner_sales(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Labelled, non-staff lines of new joiners."""
    return _nj_sales(spark, tables_dir, cfg).select(*NJ.NEW_JOINER_COLUMNS)


def new_joiner_share(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Customers per new-joiner flag and label in the window."""
    return NJ.new_joiner_share(_ls(spark, tables_dir, cfg, exclude_staff=True),
                               _flags(spark, tables_dir, cfg), cfg.start, cfg.end)


def new_joiner_repeat_distribution(spark: SparkSession, tables_dir: str,
                                   cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """New joiners per visit count and label."""
    return NJ.new_joiner_repeat_distribution(_nj_sales(spark, tables_dir, cfg), cfg.start, cfg.end)


def new_joiner_repeat_sales(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Spend per main category of new joiners with more than one visit."""
    return NJ.new_joiner_repeat_sales(_nj_sales(spark, tables_dir, cfg), cfg.start, cfg.end)


def new_joiner_first_day_items(spark: SparkSession, tables_dir: str,
                               cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Items bought by new joiners on their first purchase day."""
    return NJ.new_joiner_first_day_items(_nj_sales(spark, tables_dir, cfg),
                                         build_first_purchase(spark, tables_dir, cfg))


def new_joiner_category_penetration(spark: SparkSession, tables_dir: str,
                                    cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Distinct new joiners per category level, category and label."""
    return NJ.new_joiner_category_penetration(_nj_sales(spark, tables_dir, cfg))


# cross-category matrices ------------------------------------------------------

def cross_category_customers(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Main category x main category customers per label, with margins."""
    return CC.cross_matrix(P.in_window(_ls(spark, tables_dir, cfg), cfg.start, cfg.end), "maincat_clean")


def cross_category_amount(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Main category x main category spend over line pairs per label."""
    return CC.cross_matrix(P.in_window(_ls(spark, tables_dir, cfg), cfg.start, cfg.end),
                           "maincat_clean", amount="net_amt_hkd")


def cross_subcat_customers(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Main-sub x main-sub category customers per label, with margins."""
    return CC.cross_matrix(P.in_window(_ls(spark, tables_dir, cfg), cfg.start, cfg.end), "main_sub")


def _tagged_lines(labelled, tag_table, cfg):
    ls = P.in_window(labelled, cfg.start, cfg.end)
    joined = spread_join(ls, tag_table.select("item_desc", "tags"), "item_desc", how="inner")
    return joined.select("*", F.explode("tags").alias("tag"))


def cross_tag_customers(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Tag x tag customers per label (category tag set), with margins.

    The mart feeds both the labelled lines and the tag table, so it is
    written once and read back for both.
    """
    mart = written_sales_mart(spark, tables_dir, cfg)
    tags = build_category_tags(spark, tables_dir, cfg, mart)
    labelled = _ls(spark, tables_dir, cfg, mart=mart)
    return CC.cross_matrix(_tagged_lines(labelled, tags, cfg), "tag")


def tag_profile(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Amount, quantity and customers per tag and label, for both tag sets.

    The mart is written once and read back for the labelled lines and both
    tag tables.
    """
    mart = written_sales_mart(spark, tables_dir, cfg)
    ls = _ls(spark, tables_dir, cfg, mart=mart)
    return P.tag_profile(ls, {"item": build_item_tags(spark, tables_dir, cfg, mart),
                              "category": build_category_tags(spark, tables_dir, cfg, mart)},
                         cfg.start, cfg.end)


def write_active_days(spark: SparkSession, tables_dir: str, folder: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Store who was active where on each day of the run's window, with one partition for each month."""
    days = A.active_days(_ls(spark, tables_dir, cfg))
    days.hint("rebalance", "order_month").write.mode("overwrite").partitionBy("order_month").parquet(folder)
    return spark.read.schema(days.schema).parquet(folder)


def active_customer_trend(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN,
                          since: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """Customers active in the twelve months up to each month, with those gained and lost since the month before.

    Sales count from ``since`` on; the first month reported is the one a year later.
    """
    days = write_active_days(spark, tables_dir, work_dir(spark, "active_days"), replace(cfg, window=(since, cfg.end)))
    return A.customer_trend(days, since.replace(year=since.year + 1), cfg.end)
