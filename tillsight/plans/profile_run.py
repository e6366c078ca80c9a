"""The whole profiling job: every segment report from marts and labelled lines that are stored once."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.segments import LABEL_ORDER, REPORT_LABELS
from tillsight.operators import new_joiners as NJ
from tillsight.operators import profiles as P
from tillsight.plans import mart_jobs
from tillsight.plans.config import DEFAULT_RUN, RunConfig
from tillsight.plans.feature_jobs import build_category_tags, build_item_tags
from tillsight.sources import work_dir, write_table
from tillsight.sources.sinks import stored

TAG = "customer_tag"
SHORT = dict(LABEL_ORDER)
LEVELS = ("level", "tag_set")
MEASURES = ("customers", "invoices", "amount", "qty", "share_pct")


def profile_reports(spark: SparkSession, tables_dir: str, cfg: RunConfig) -> dict[str, DataFrame]:
    """Every report by name, from the marts in ``cfg.marts_dir``.

    The labelled lines are stored once; all reports read them from there.
    """
    mart = mart_jobs.build_sales_mart(spark, tables_dir, cfg)
    first = mart_jobs.build_first_purchase(spark, tables_dir, cfg)
    lines = stored(mart_jobs.build_labelled_sales(spark, tables_dir, cfg), "labelled_lines")
    customers = stored(mart_jobs.build_labelled_sales(spark, tables_dir, cfg, exclude_staff=True), "customer_lines")
    flags = stored(NJ.new_joiner_flag(first, cfg.new_joiner_cutoff), "new_joiners")
    joined = stored(NJ.new_joiner_sales(customers, flags), "new_joiner_lines")
    window = (cfg.start, cfg.end)
    categories = stored(P.category_profile(lines, *window), "category_profile")
    tags = {"item": build_item_tags(spark, tables_dir, cfg, mart),
            "category": build_category_tags(spark, tables_dir, cfg, mart)}
    return {
        "profile_by_sex": P.profile_by_sex(lines, *window),
        "profile_by_nationality": P.profile_by_nationality(lines, *window),
        "profile_by_age": P.profile_by_age(lines, *window),
        "profile_by_tenure": P.profile_by_tenure(lines, first, cfg.end, *window),
        "invoice_count_profile": P.invoice_count_profile(lines, *window),
        "visit_profile": P.visit_profile(lines, *window),
        "store_profile": P.store_profile(lines, *window),
        "monthly_profile": P.monthly_profile(lines),
        "category_profile": categories,
        "tag_profile": P.tag_profile(lines, tags, *window),
        "share_of_wallet": P.share_of_wallet(categories.where(F.col("level").isin("main", "sub"))),
        "new_joiner_share": NJ.new_joiner_share(customers, flags, *window),
        "new_joiner_repeat_distribution": NJ.new_joiner_repeat_distribution(joined, *window),
        "new_joiner_repeat_sales": NJ.new_joiner_repeat_sales(joined, *window),
        "new_joiner_first_day_items": NJ.new_joiner_first_day_items(joined, first),
        "new_joiner_category_penetration": NJ.new_joiner_category_penetration(joined),
    }


def wide_report(report: DataFrame) -> DataFrame:
    """One row for each (level, category, measure) of a report, with a column for each segment label.

    A report has a label, measures, perhaps a level or tag set, and one more
    column, which becomes the category as text.  Rows without a label have no
    column, but their category stays.
    """
    measures = [c for c in report.columns if c in MEASURES]
    level = next((c for c in report.columns if c in LEVELS), None)
    [category] = set(report.columns) - {*measures, level, TAG}
    cells = report.select(
        (F.col(level) if level else F.lit(None)).cast("string").alias("level"),
        F.col(category).cast("string").alias("category"), TAG,
        F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(21,1)").alias("value"))
                            for m in measures))).alias("cell")).select("*", "cell.*")
    return cells.groupBy("level", "category", "measure").agg(*(
        F.max(F.when(F.col(TAG) == label, F.col("value"))).alias(SHORT[label]) for label in REPORT_LABELS))


def write_profiles(spark: SparkSession, tables_dir: str, out_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Write each report below ``out_dir/report=<name>``, sorted by category (nulls last), and read all back.

    Marts that ``cfg.marts_dir`` names are used; else they are written first.
    """
    if not cfg.marts_dir:
        mart_jobs.write_marts(spark, tables_dir, f"{out_dir}/marts", cfg)
        cfg = replace(cfg, marts_dir=f"{out_dir}/marts")
    schema = None
    for name, report in profile_reports(spark, tables_dir, cfg).items():
        table = wide_report(report)
        schema = schema or table.schema.add("report", "string")
        write_table(table.orderBy(F.col("category").asc_nulls_last(), "level", "measure"),
                    f"{out_dir}/profiles/report={name}")
    return spark.read.schema(schema).parquet(f"{out_dir}/profiles").select(
        "report", *(c for c in schema.fieldNames() if c != "report"))


def profile_run(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """All segment and new-joiner profiles of a window as stored, sorted tables with a column per segment."""
    return write_profiles(spark, tables_dir, work_dir(spark, "profile_run"), cfg)
