"""Stored profiles and the comparison of two runs."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from tests.conftest import tables_dir
from tillsight.plans import mart_jobs, profile_jobs, run_jobs
from tillsight.plans.config import DEFAULT_RUN
from tillsight.plans.profile_run import wide_report, write_profiles
from tillsight.sources import work_dir


def test_wide_report(spark):
    rows = [("main", "TOPS", "Prime Connoisseur", 12, 3), ("main", "TOPS", "Menswear Specialist", None, 1),
            ("sub", None, None, 5, 2)]
    report = spark.createDataFrame(rows, "level string, category string, customer_tag string, amount long, customers long")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in wide_report(report).collect()}
    assert got == {("main", "TOPS", "amount"): (Decimal(12), None, None, None, None),
                   ("main", "TOPS", "customers"): (Decimal(3), Decimal(1), None, None, None),
                   ("sub", None, "amount"): (None,) * 5, ("sub", None, "customers"): (None,) * 5}


def test_profiles_come_from_stored_marts_and_are_sorted(spark):
    folder, out = tables_dir("sf0.001"), work_dir(spark, "profiles_test")
    mart_jobs.write_marts(spark, folder, f"{out}/given")
    cfg = replace(DEFAULT_RUN, marts_dir=f"{out}/given")
    # the raw lines are not there to be read
    for name in ("persona_assign", "tag_keywords"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{out}/tables/{name}.parquet")
    got = write_profiles(spark, f"{out}/tables", out, cfg)
    assert got.select("report").distinct().count() == 16
    stores = {(r.store, r.customer_tag): r.amount for r in profile_jobs.store_profile(spark, folder).collect()}
    wide = got.where("report = 'store_profile' and measure = 'amount'").collect()
    assert {r.category: r.prime for r in wide} == {
        s: stores.get((s, "Prime Connoisseur")) for s in {s for s, _ in stores}}
    lines = [r.category for r in spark.read.parquet(f"{out}/profiles/report=monthly_profile").collect()]
    assert lines == sorted(lines) and len(set(lines)) > 1


def test_compare_runs(spark):
    schema = "vip_main_no string, tag string, amount long"
    before = spark.createDataFrame([("1", "A", 5), ("2", "A", None), ("3", None, 7)], schema)
    after = spark.createDataFrame([("1", "B", 1), ("2", "A", 2), ("4", "A", 3)], schema)
    got = {tuple(r) for r in run_jobs.compare_runs(before, after).collect()}
    assert got == {("A", "B", 1, 5, 1), ("A", "A", 1, None, 2), (None, "Not scored", 1, 7, None),
                   ("Not scored", "A", 1, None, 3)}


def test_migration_swaps_with_its_dates(spark):
    folder, early, late = tables_dir("sf0.001"), dt.date(2024, 10, 1), dt.date(2025, 1, 1)
    there = run_jobs.segment_migration(spark, folder, replace(DEFAULT_RUN, as_of=late), early).collect()
    back = run_jobs.segment_migration(spark, folder, replace(DEFAULT_RUN, as_of=early), late).collect()
    assert {tuple(r) for r in there} == {(b, a, n, y, x) for a, b, n, x, y in map(tuple, back)}
    assert sum(r.customers for r in there) > 0
