"""Periodic scoring run, its restart, contact list and quarterly report.

The periodic run is a chain of steps whose outputs live under one run
folder named after the as-of date.  Every step reads its inputs from the
tables written by earlier steps (so each step starts from storage, not from
a long lineage), and a step whose outputs are all committed (Spark's
``_SUCCESS`` marker) is skipped when the run is started again.  A run that
stopped part-way therefore resumes where it stopped and ends with the same
tables as one clean run; a step that was interrupted while writing is
simply written again (overwrite).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import contacts as CT
from tillsight.operators import features as FE
from tillsight.operators import profiles as P
from tillsight.operators import tagging as TG
from tillsight.operators.segments import labelled_sales, segment_labels
from tillsight.plans import mart_jobs, model_jobs
from tillsight.plans.config import DEFAULT_RUN, RunConfig, report_folder
from tillsight.plans.feature_jobs import FeatureMatrix
from tillsight.sources import read_table, work_dir, write_csv, write_table
from tillsight.sources.sinks import exists, stored

RUN_STEPS = ("marts", "tags", "features", "scoring", "reports")


def latest_contact_preference(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Latest contact flags per customer of the run's brand and region."""
    return CT.latest_contact_preference(read_table(spark, tables_dir, "card_profile"), cfg.brand, cfg.region)


def export_contacts(spark: SparkSession, labels: DataFrame, card_profile: DataFrame, out_dir: str,
                    cfg: RunConfig = DEFAULT_RUN, run_date=None) -> DataFrame:
    """Write the contact list and the segment counts as CSV files with header."""
    prefs = CT.latest_contact_preference(card_profile, cfg.brand, cfg.region)
    listing = CT.contact_list(labels, prefs, run_date or cfg.as_of)
    write_table(listing, f"{out_dir}/contact_list_table")
    listing = spark.read.parquet(f"{out_dir}/contact_list_table")
    write_csv(listing, f"{out_dir}/contact_list_csv")
    write_csv(CT.segment_counts(labels), f"{out_dir}/segment_counts_csv")
    return listing


def contact_list_export(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN,
                        run_date=None) -> DataFrame:
    """Marketing contact list of all labelled customers (CSV written)."""
    labels = mart_jobs.segment_labels(spark, tables_dir)
    return export_contacts(spark, labels, read_table(spark, tables_dir, "card_profile"),
                           work_dir(spark, "contact_list"), cfg, run_date)


def segment_count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers for each segment label as one row, written as one CSV file."""
    counts = CT.segment_counts(mart_jobs.segment_labels(spark, tables_dir))
    write_csv(counts, work_dir(spark, "segment_counts"))
    return counts


def report_bundle(labelled: DataFrame, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Segment counts and main/sub share of wallet as one long report table."""
    counts = P.segment_count_rollup(labelled).select(
        F.lit("counts").alias("report"), F.lit(None).cast("string").alias("category"),
        F.when(F.col("is_total"), F.lit("Total")).otherwise(F.col("persona_code").cast("string")).alias("customer_tag"),
        "lines", "customers", F.lit(None).cast("double").alias("share_pct"))
    sow = P.share_of_wallet(P.category_profile(labelled, cfg.start, cfg.end, levels=("main", "sub"))).select(
        F.when(F.col("level") == "main", "sow_main").otherwise("sow_sub").alias("report"), "category",
        "customer_tag", F.lit(None).cast("bigint").alias("lines"),
        F.lit(None).cast("bigint").alias("customers"), "share_pct")
    return counts.unionByName(sow)


def write_report_files(bundle: DataFrame, folder: str) -> None:
    """One sorted CSV file for each report; shares have one line per category and one column per label."""
    counts = bundle.where(F.col("report") == "counts")
    write_csv(counts.select("customer_tag", "lines", "customers"), f"{folder}/counts", sort_by=("customer_tag",))
    for name in ("sow_main", "sow_sub"):
        shares = P.label_pivot(bundle.where(F.col("report") == name), "category", "share_pct")
        write_csv(shares, f"{folder}/{name}", sort_by=("category",))


def write_report_bundle(spark: SparkSession, labelled: DataFrame, report_dir: str,
                        cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Write the report tables of the quarter under ``report_dir/{year}/Q{q}``."""
    folder = f"{report_dir}/{report_folder(cfg.end)}"
    write_table(report_bundle(labelled, cfg), f"{folder}/bundle", partition_by=["report"])
    bundle = spark.read.parquet(f"{folder}/bundle")
    write_report_files(bundle, folder)
    return bundle.select("report", "category", "customer_tag", "lines", "customers", "share_pct")


def quarterly_report_bundle(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN) -> DataFrame:
    """Quarterly report data of the run window (three tables written)."""
    labelled = mart_jobs.build_labelled_sales(spark, tables_dir, cfg)
    return write_report_bundle(spark, labelled, work_dir(spark, "reports"), cfg)


# -- the periodic run ------------------------------------------------------------

def _done(spark: SparkSession, paths: list[str]) -> bool:
    return all(exists(spark, f"{p}/_SUCCESS") for p in paths)


def _step_outputs(run_dir: str) -> dict[str, list[str]]:
    return {
        "marts": [f"{run_dir}/marts/{t}" for t in ("transaction", "demographic", "first_purchase")],
        "tags": [f"{run_dir}/tags/item", f"{run_dir}/tags/category"],
        "features": [f"{run_dir}/features/sparse", f"{run_dir}/features/customers",
                     f"{run_dir}/features/feature_list"],
        "scoring": [f"{run_dir}/scoring/assignment"],
        "reports": [f"{run_dir}/reports/overview", f"{run_dir}/contacts/contact_list_table"],
    }


def periodic_run(spark: SparkSession, tables_dir: str, model_dir: str, run_dir: str,
                 cfg: RunConfig = DEFAULT_RUN, stop_after: str | None = None) -> dict[str, list[str]]:
    """Run (or resume) the periodic scoring run into ``run_dir``.

    Steps: marts -> tags -> features -> scoring with the stored model ->
    reports and contact list.  Completed steps are skipped.  ``stop_after``
    ends the run after the named step (as an interrupted run would).
    """
    outputs = _step_outputs(run_dir)
    for step in RUN_STEPS:
        if not _done(spark, outputs[step]):
            _RUNNERS[step](spark, tables_dir, model_dir, run_dir, cfg)
        if step == stop_after:
            break
    return outputs


def _run_marts(spark, tables_dir, model_dir, run_dir, cfg):
    mart_jobs.write_marts(spark, tables_dir, f"{run_dir}/marts", cfg)


def _run_tags(spark, tables_dir, model_dir, run_dir, cfg):
    mart = spark.read.parquet(f"{run_dir}/marts/transaction")
    kw = read_table(spark, tables_dir, "tag_keywords")
    style, category = TG.load_dictionary(kw, TG.STYLE_SET), TG.load_dictionary(kw, TG.CATEGORY_SET)
    items = TG.distinct_items(mart)
    write_table(TG.item_tags(items, style, category), f"{run_dir}/tags/item")
    write_table(TG.category_tags(items, category), f"{run_dir}/tags/category")


def _run_features(spark, tables_dir, model_dir, run_dir, cfg):
    mart = spark.read.parquet(f"{run_dir}/marts/transaction")
    sales = FE.feature_sales(mart)
    tags = spark.read.parquet(f"{run_dir}/tags/item")
    long = FE.category_qty_features(sales).unionByName(FE.tag_qty_features(sales, tags))
    write_table(long, f"{run_dir}/features/sparse", partition_by=["family"])
    long = spark.read.parquet(f"{run_dir}/features/sparse")
    write_table(FE.feature_customers(long), f"{run_dir}/features/customers")
    feats = FE.feature_list(long)
    write_table(spark.createDataFrame(list(enumerate(feats)), "position int, feature string"),
                f"{run_dir}/features/feature_list")


def _run_scoring(spark, tables_dir, model_dir, run_dir, cfg):
    model = model_jobs.load_model(spark, model_dir)
    long = spark.read.parquet(f"{run_dir}/features/sparse").select("vip_main_no", "feature", "qty")
    customers = spark.read.parquet(f"{run_dir}/features/customers")
    feats = [r["feature"] for r in sorted(spark.read.parquet(f"{run_dir}/features/feature_list").collect(),
                                          key=lambda r: r["position"])]
    scored = model_jobs.score(spark, tables_dir, model, cfg, matrix=FeatureMatrix(long, customers, feats))
    write_table(scored, f"{run_dir}/scoring/assignment")


def _assignments(scored: DataFrame) -> DataFrame:
    main = scored.select("vip_main_no", F.lit("main").alias("model_level"), "persona")
    sub = scored.where(F.col("sub_persona").isNotNull()).select(
        "vip_main_no", F.lit("sub").alias("model_level"), F.col("sub_persona").alias("persona"))
    return main.unionByName(sub)


def _run_reports(spark, tables_dir, model_dir, run_dir, cfg):
    labels = segment_labels(_assignments(spark.read.parquet(f"{run_dir}/scoring/assignment")))
    mart = spark.read.parquet(f"{run_dir}/marts/transaction")
    labelled = labelled_sales(mart, labels, cfg.brand, cfg.exclude_staff).persist()
    write_report_bundle(spark, labelled, f"{run_dir}/reports", cfg)
    export_contacts(spark, labels, read_table(spark, tables_dir, "card_profile"), f"{run_dir}/contacts", cfg)
    write_table(P.segment_overview(labelled, cfg.start, cfg.end), f"{run_dir}/reports/overview")
    labelled.unpersist()


_RUNNERS = {"marts": _run_marts, "tags": _run_tags, "features": _run_features,
            "scoring": _run_scoring, "reports": _run_reports}


def run_manifest(spark: SparkSession, outputs: dict[str, list[str]]) -> DataFrame:
    """(step, table, rows, checksum) of every output table of a run.

    The checksum is an order-independent sum of row hashes, so two runs that
    wrote the same rows (in any file layout) give the same value.
    """
    rows = []
    for step, paths in outputs.items():
        for path in paths:
            df = spark.read.parquet(path)
            agg = df.agg(F.count(F.lit(1)).alias("n"),
                         F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")).alias("h")).collect()[0]
            rows.append((step, path.rsplit("/", 2)[-1] if "/" in path else path, int(agg["n"]),
                         str(agg["h"] or 0)))
    return spark.createDataFrame(rows, "step string, table string, rows long, checksum string")


def scoring_run(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN,
                model_dir: str | None = None) -> DataFrame:
    """Periodic end-to-end run with a stored model; returns the segment overview.

    Without ``model_dir`` a model is first trained on the same tables.
    """
    if model_dir is None:
        model_dir = model_jobs.train(spark, tables_dir, cfg).model_dir
    run_dir = work_dir(spark, "scoring_run", f"asof={cfg.as_of.isoformat()}-{dt.datetime.now():%Y%m%d%H%M%S%f}")
    periodic_run(spark, tables_dir, model_dir, run_dir, cfg)
    return spark.read.parquet(f"{run_dir}/reports/overview")


def resume_run(spark: SparkSession, tables_dir: str, model_dir: str, cfg: RunConfig = DEFAULT_RUN,
               run_root: str | None = None) -> dict[str, list[str]]:
    """Start or resume the periodic run of ``cfg.as_of`` in its fixed folder."""
    run_root = run_root or work_dir(spark, "periodic", "runs")
    return periodic_run(spark, tables_dir, model_dir, f"{run_root}/asof={cfg.as_of.isoformat()}", cfg)


def run_restart(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN,
                interrupted_after: str = "features", model_dir: str | None = None) -> DataFrame:
    """Restart drill: stop a run after a step, resume it, compare with a clean run.

    Returns one row per output table with the resumed and the clean run's
    row count and checksum; ``same`` is true when they agree.
    """
    if model_dir is None:
        model_dir = model_jobs.train(spark, tables_dir, cfg).model_dir
    root = work_dir(spark, "restart_drill")
    periodic_run(spark, tables_dir, model_dir, f"{root}/resumed", cfg, stop_after=interrupted_after)
    resumed = periodic_run(spark, tables_dir, model_dir, f"{root}/resumed", cfg)
    clean = periodic_run(spark, tables_dir, model_dir, f"{root}/clean", cfg)
    a = run_manifest(spark, resumed)
    b = run_manifest(spark, clean).select("step", "table", F.col("rows").alias("clean_rows"),
                                          F.col("checksum").alias("clean_checksum"))
    return (a.join(b, ["step", "table"], "full")
            .withColumn("same", (F.col("rows") == F.col("clean_rows")) & (F.col("checksum") == F.col("clean_checksum"))))


# -- comparison of two runs ----------------------------------------------------------

def scored_customers(spark: SparkSession, tables_dir: str, model: model_jobs.TrainedModel, cfg: RunConfig) -> DataFrame:
    """(vip_main_no, tag, amount) of every customer scored in the window of ``cfg``, written once."""
    folder = work_dir(spark, "scored_customers")
    mart_jobs.write_marts(spark, tables_dir, folder, cfg)
    cfg = replace(cfg, marts_dir=folder)
    scored = write_table(model_jobs.score(spark, tables_dir, model, cfg), f"{folder}/assignment")
    labels = segment_labels(_assignments(spark.read.parquet(scored)), model.split_code)
    spent = FE.feature_sales(spark.read.parquet(f"{folder}/transaction")).groupBy("vip_main_no").agg(
        F.sum("net_amt_hkd").alias("amount"))
    return stored(labels.select("vip_main_no", F.col("persona").alias("tag")).join(spent, "vip_main_no", "left"), "scored")


def compare_runs(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Customers and their spend by (previous_tag, current_tag) of two runs of :func:`scored_customers`."""
    def side(run: DataFrame, name: str) -> DataFrame:
        return run.select("vip_main_no", F.col("tag").alias(f"{name}_tag"), F.col("amount").alias(f"{name}_amount"),
                          F.lit(True).alias(name))

    both = side(previous, "previous").join(side(current, "current"), "vip_main_no", "full")
    tags = [F.when(F.col(n).isNull(), "Not scored").otherwise(F.col(f"{n}_tag")).alias(f"{n}_tag")
            for n in ("previous", "current")]
    return both.groupBy(*tags).agg(F.count("*").alias("customers"), *(
        F.sum(f"{n}_amount").cast("decimal(20,0)").alias(f"{n}_amount") for n in ("previous", "current")))


def segment_migration(spark: SparkSession, tables_dir: str, cfg: RunConfig = DEFAULT_RUN,
                      previous_as_of: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """How customers moved between segments from an earlier run to that of ``cfg``, with the model of the tables."""
    model = model_jobs.model_of_tables(spark, tables_dir)
    runs = [scored_customers(spark, tables_dir, model, replace(cfg, as_of=day, window=None))
            for day in (previous_as_of, cfg.as_of)]
    return compare_runs(*runs)
