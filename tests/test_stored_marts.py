"""The run window of the tables, and profiles over marts written before."""

from __future__ import annotations

import datetime as dt

from tests.conftest import tables_dir
from tillsight.plans import mart_jobs, profile_jobs
from tillsight.plans.config import RunConfig, report_folder, run_window
from tillsight.sources.tables import RAW_SCHEMAS


def test_run_window_follows_the_latest_sale(spark, tmp_path):
    names = RAW_SCHEMAS["pos_lines"].fieldNames()
    days = [" 2024-02-28 ", "2023-12-31", "no date", None]   # made-up lines
    rows = [tuple(d if n == "sales_date" else None for n in names) for d in days]
    spark.createDataFrame(rows, RAW_SCHEMAS["pos_lines"]).write.parquet(f"{tmp_path}/pos_lines.parquet")
    as_of = dt.date(2024, 2, 29)
    start, end = run_window(as_of)
    assert tuple(mart_jobs.run_window(spark, str(tmp_path)).first()) == (as_of, start, end, report_folder(end))
    assert (start, end) == (dt.date(2023, 2, 1), dt.date(2024, 1, 31))


def test_profiles_read_stored_marts(spark):
    tables = tables_dir("sf0.001")
    folder = mart_jobs.work_dir(spark, "stored_marts")
    mart_jobs.write_marts(spark, tables, folder)
    stored = RunConfig(marts_dir=folder)
    for job in (profile_jobs.category_profile, profile_jobs.profile_by_tenure, profile_jobs.new_joiner_share):
        out = job(spark, tables, stored)
        assert not any("pos_lines" in f for f in out.inputFiles())
        assert sorted(map(str, out.collect())) == sorted(map(str, job(spark, tables).collect()))
