"""Report files and approximate counts on small frames with results worked out by hand."""

from __future__ import annotations

from tests.conftest import tables_dir
from tillsight.plans import profile_jobs
from tillsight.plans.run_jobs import write_report_files
from tillsight.sources import work_dir


def test_report_files_are_sorted_and_wide(spark):
    rows = [("counts", None, "Total", 9, 3, None), ("counts", None, "0", 9, 3, None),
            ("sow_main", "TOPS", "Prime Connoisseur", None, None, 40.0),
            ("sow_main", "BAGS", "Prime Connoisseur", None, None, 60.0),
            ("sow_main", "BAGS", "Menswear Specialist", None, None, 100.0)]
    bundle = spark.createDataFrame(rows, "report string, category string, customer_tag string, lines long, "
                                         "customers long, share_pct double").repartition(4)
    folder = work_dir(spark, "report_test")
    write_report_files(bundle, folder)
    lines = [r.value for r in spark.read.text(f"{folder}/sow_main").collect()]
    assert lines == ["category,average,prime,menswear,outerwear,bottoms_dresses", "BAGS,,60.0,100.0,,", "TOPS,,40.0,,,"]
    assert [r.value for r in spark.read.text(f"{folder}/counts").collect()] == [
        "customer_tag,lines,customers", "0,9,3", "Total,9,3"]


def test_approximate_penetration_is_near_the_exact_count(spark):
    folder = tables_dir("sf0.01")
    approx = {(r.category, r.customer_tag): r.customers_approx
              for r in profile_jobs.category_penetration_approx(spark, folder).collect()}
    exact = {(r.category, r.customer_tag): r.customers
             for r in profile_jobs.category_profile(spark, folder).where("level = 'main'").collect()}
    assert approx and approx.keys() == exact.keys()
    assert all(abs(approx[k] - n) <= 1 + 0.05 * n for k, n in exact.items())
