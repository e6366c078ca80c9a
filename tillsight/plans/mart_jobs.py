"""Data-mart jobs: cleaned lines, customer resolution, dimension versions,
the transaction mart and its companion demographic and first-purchase marts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.cleaning import text_to_date
from tillsight.operators import customers as C
from tillsight.operators import mart as M
from tillsight.operators.segments import LABELLED_COLUMNS, labelled_sales as label_lines
from tillsight.operators.segments import segment_labels as merge_segments
from tillsight.plans.config import DEFAULT_RUN, RunConfig
from tillsight.sources import RAW_SCHEMAS, read_table, work_dir, write_table
from tillsight.sources.sinks import stored


def run_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of day, window and report folder of the run that follows the latest sale.

    The window is the twelve full months before the as-of day's month.  One
    row, with nulls if no line has a date.
    """
    latest = read_table(spark, tables_dir, "pos_lines").agg(F.max(text_to_date("sales_date")).alias("day"))
    month = F.trunc("as_of", "month")
    return (latest.select(F.date_add("day", 1).alias("as_of"))
            .select("as_of", F.add_months(month, -12).alias("window_start"), F.date_sub(month, 1).alias("window_end"))
            .withColumn("folder", F.concat(F.year("window_end"), F.lit("/Q"), F.quarter("window_end"))))


def clean_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed, typed, de-duplicated sales lines."""
    return M.clean_sales_lines(read_table(spark, tables_dir, "pos_lines"))


def write_clean_lines(spark: SparkSession, tables_dir: str, folder: str) -> str:
    """Store the cleaned lines with one partition for each order month.

    Only the months that occur are replaced, so storing the same lines again
    changes nothing.  Large months are written by several tasks.
    """
    (M.clean_lines_by_month(read_table(spark, tables_dir, "pos_lines")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_month").parquet(folder))
    return folder


def read_clean_lines(spark: SparkSession, folder: str, start: dt.date | None = None,
                     end: dt.date | None = None) -> DataFrame:
    """Stored cleaned lines, or those dated in [start, end], for which only their months are read."""
    raw = spark.createDataFrame([], RAW_SCHEMAS["pos_lines"])
    schema = M.typed_sales_lines(raw).schema.add("order_month", "string")
    lines = spark.read.schema(schema).parquet(folder)
    if start:
        lines = lines.where((F.col("order_month") >= f"{start:%Y%m}") & (F.col("order_date") >= F.lit(start)))
    if end:
        lines = lines.where((F.col("order_month") <= f"{end:%Y%m}") & (F.col("order_date") <= F.lit(end)))
    return lines


def clean_lines_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines, stored by order month and read back."""
    return read_clean_lines(spark, write_clean_lines(spark, tables_dir, work_dir(spark, "clean_lines")))


def write_reconciliation(spark: SparkSession, tables_dir: str, folder: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Lines, quantity and amount for each outcome of the raw lines.

    ``folder/left_out`` gets every line that is not in the mart, with its
    outcome and the number of its ``copies``.  The sums are taken while these are
    written, so no line is read or stored twice.
    """
    lines = M.line_outcomes(read_table(spark, tables_dir, "pos_lines"), read_table(spark, tables_dir, "card_alias"),
                            cfg.start, cfg.end, cfg.brand, cfg.region)
    first = F.struct(F.lit(1).cast("long").alias("copies"), "outcome")
    others = F.struct((F.col("copies") - 1).alias("copies"), F.lit("repeat").alias("outcome"))
    parts = F.explode(F.when(F.col("copies") > 1, F.array(first, others)).otherwise(F.array(first)))
    lines = lines.withColumn("_part", parts).select(*M.CLEAN_LINE_COLUMNS, "_part.*")
    measures = {"lines": F.col("copies"), "qty": F.col("sold_qty") * F.col("copies"),
                "amount": F.col("net_amt_hkd").cast("decimal(20,0)") * F.col("copies")}
    sums = Observation()
    observed = lines.observe(sums, *(F.sum(F.when(F.col("outcome") == name, value)).alias(f"{name} {measure}")
                                     for name in M.OUTCOMES for measure, value in measures.items()))
    write_table(observed.where("outcome <> 'in_mart'"), f"{folder}/left_out", partition_by=["outcome"])
    rows = [(name, *(int(sums.get[f"{name} {measure}"] or 0) for measure in measures)) for name in M.OUTCOMES]
    return spark.createDataFrame([(name, n, qty, Decimal(amount)) for name, n, qty, amount in rows],
                                 "outcome string, lines bigint, qty bigint, amount decimal(20,0)")


def mart_reconciliation(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """What became of every raw line: in the mart, or kept out by the first rule that applies."""
    return write_reconciliation(spark, tables_dir, work_dir(spark, "reconciliation"), cfg)


def card_alias_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card -> customer id pairs used to resolve sales cards."""
    return M.card_alias_pairs(read_table(spark, tables_dir, "card_alias"))


def resolve_customer_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with the resolved customer id."""
    lines = M.clean_sales_lines(read_table(spark, tables_dir, "pos_lines"), columns=M.RESOLVED_LINE_COLUMNS)
    return M.resolve_customer_id(lines, card_alias_pairs(spark, tables_dir))


def net_zero_invoice_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved lines without the invoices that net to zero quantity."""
    return M.net_zero_invoice_filter(resolve_customer_id(spark, tables_dir))


def latest_sku_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest product versions with main-category text."""
    return M.latest_sku_version(read_table(spark, tables_dir, "sku_versions"),
                                read_table(spark, tables_dir, "main_categories"))


def latest_subcat_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest sub-category descriptions."""
    return M.latest_subcat_version(read_table(spark, tables_dir, "subcat_versions"))


def latest_shop_version(spark: SparkSession, tables_dir: str,
                        cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Latest store names of the run's brand."""
    return M.latest_shop_version(read_table(spark, tables_dir, "shop_versions"), cfg.brand)


def build_sales_mart(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Transaction mart of the run's brand, region and window, as stored or else built here."""
    if cfg.marts_dir:
        return spark.read.parquet(f"{cfg.marts_dir}/transaction")
    dimensions = [read_table(spark, tables_dir, n) for n in (
        "card_alias", "sku_versions", "main_categories", "subcat_versions", "shop_versions")]
    scope = (cfg.start, cfg.end, cfg.brand, cfg.region)
    if cfg.lines_dir:
        return M.mart_of_lines(read_clean_lines(spark, cfg.lines_dir), *dimensions, *scope)
    return M.sales_mart(read_table(spark, tables_dir, "pos_lines"), *dimensions, *scope)


def build_first_purchase(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """First purchase per customer of the run's brand, as stored or else built here."""
    if cfg.marts_dir:
        return spark.read.parquet(f"{cfg.marts_dir}/first_purchase")
    return M.first_purchase(read_table(spark, tables_dir, "pos_lines"),
                            read_table(spark, tables_dir, "card_alias"), cfg.brand)


def write_marts(spark: SparkSession, tables_dir: str, out_dir: str,
                cfg: RunConfig = DEFAULT_RUN) -> dict[str, str]:
    """Build and write the transaction, demographic and first-purchase marts (overwrite)."""
    cfg = replace(cfg, marts_dir=None)
    paths = {
        "transaction": f"{out_dir}/transaction",
        "demographic": f"{out_dir}/demographic",
        "first_purchase": f"{out_dir}/first_purchase",
    }
    write_table(build_sales_mart(spark, tables_dir, cfg), paths["transaction"])
    write_table(M.demographic_mart(read_table(spark, tables_dir, "card_alias")), paths["demographic"])
    write_table(build_first_purchase(spark, tables_dir, cfg), paths["first_purchase"])
    return paths


def sales_mart(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Whole data-mart job: writes the three marts and returns the transaction mart.

    The returned frame is read back from the written table, so later steps
    start from storage instead of re-running the mart plan.
    """
    paths = write_marts(spark, tables_dir, work_dir(spark, "marts"), cfg)
    return spark.read.parquet(paths["transaction"])


def demographic_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card demographics with one customer id per card and attributes (written)."""
    path = write_table(M.demographic_mart(read_table(spark, tables_dir, "card_alias")),
                       work_dir(spark, "demographic_mart"))
    return spark.read.parquet(path)


def first_purchase(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """First purchase date per customer over full history (written)."""
    path = write_table(build_first_purchase(spark, tables_dir, cfg), work_dir(spark, "first_purchase"))
    return spark.read.parquet(path)


def write_customer_numbers(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Store the customer number of every card and customer id in ``folder/numbers``, and sum up the customers."""
    cards = stored(C.card_totals(clean_sales_lines(spark, tables_dir)), "card_totals")
    numbers = C.customer_numbers(read_table(spark, tables_dir, "card_alias"), cards)
    return C.merged_customers(spark.read.parquet(write_table(numbers, f"{folder}/numbers")), cards)


def merged_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of each customer, where cards and customer ids that belong together are one customer."""
    return write_customer_numbers(spark, tables_dir, work_dir(spark, "customers"))


def segment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged segment code and label per customer from stored assignments."""
    return merge_segments(read_table(spark, tables_dir, "persona_assign"))


def written_sales_mart(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Transaction mart as stored, or else written once to a fresh work folder and read back.

    For jobs that use the mart twice (labelled lines and item tags), so the
    scan, invoice shuffle and dimension joins run once.
    """
    if cfg.marts_dir:
        return build_sales_mart(spark, tables_dir, cfg)
    path = write_table(build_sales_mart(spark, tables_dir, cfg), work_dir(spark, "mart"))
    return spark.read.parquet(path)


def build_labelled_sales(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN,
                         exclude_staff: bool | None = None, mart: DataFrame | None = None) -> DataFrame:
    """Labelled mart lines (all columns used by the profiles).

    ``mart`` reuses a transaction mart already built for these tables.
    """
    staff = cfg.exclude_staff if exclude_staff is None else exclude_staff
    mart = build_sales_mart(spark, tables_dir, cfg) if mart is None else mart
    return label_lines(mart, segment_labels(spark, tables_dir), cfg.brand, staff)


def labelled_sales(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Normalised, labelled mart lines: the base of every profile report."""
    return build_labelled_sales(spark, tables_dir, cfg).select(*LABELLED_COLUMNS)
