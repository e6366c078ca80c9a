"""Rules of the transaction mart on made-up lines, and what the mart jobs store."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from tests.conftest import tables_dir
from tillsight.operators import mart as M
from tillsight.operators.joins import spread_join
from tillsight.plans import mart_jobs
from tillsight.plans.config import DEFAULT_RUN
from tillsight.sources import work_dir
from tillsight.sources.tables import RAW_SCHEMAS

LINE = {"sales_date": "2024-05-01", "region_key": "HK", "shop_code": "S1", "vip_no": "7", "item_code": "i",
        "net_amt_hkd": "10", "shop_brand": "CM", "prod_brand": "CM", "valid_tx_flag": "1"}


@pytest.fixture
def lines(spark):
    """Made-up sales lines: invoice, quantity and what differs from :data:`LINE`."""
    def frame(*rows):
        names = RAW_SCHEMAS["pos_lines"].fieldNames()
        whole = [LINE | {"invoice_no": i, "sold_qty": q} | more for i, q, more in rows]
        return spark.createDataFrame([tuple(r.get(n) for n in names) for r in whole], RAW_SCHEMAS["pos_lines"])
    return frame


def pairs(spark, *rows):
    schema = RAW_SCHEMAS["card_alias"]
    return spark.createDataFrame([(*r, *[None] * (len(schema) - 2)) for r in rows], schema)


def outcomes(spark, rows, aliases=()):
    found = M.line_outcomes(rows, pairs(spark, *aliases), "2024-01-01", "2024-12-31").collect()
    return {(r.invoice_no, r.sold_qty, r.cashier_id): (r.outcome, r.copies) for r in found}


def test_lines_that_differ_in_one_column_count_separately(spark, lines):
    rows = lines(("a", "1", {"cashier_id": "x"}), ("a", "1", {"cashier_id": "y"}), ("a", "-1", {}),
                 ("b", "1", {}), ("b", " 1", {}), ("b", "-1", {}))
    assert outcomes(spark, rows) == {
        ("a", 1, "x"): ("in_mart", 1), ("a", 1, "y"): ("in_mart", 1), ("a", -1, None): ("in_mart", 1),
        ("b", 1, None): ("net_zero", 2), ("b", -1, None): ("net_zero", 1)}
    keep = M.scoped_invoices(M.typed_sales_lines(rows), M.card_alias_pairs(pairs(spark)), M.F.lit(True))
    assert [r.sales_main_key for r in keep.collect()] == ["S1-a"]


def test_invoice_rules_keep_no_table_of_all_lines_in_memory(spark, lines, capsys):
    M.scoped_invoices(M.typed_sales_lines(lines(("I", "1", {}))), M.card_alias_pairs(pairs(spark)), M.F.lit(True)).explain()
    steps = capsys.readouterr().out.splitlines()
    assert [s for s in steps if "Window" in s and "_line" in s]
    assert not [s for s in steps if "Aggregate" in s and "_line" in s]


def test_net_zero_filter_shuffles_lines_once(spark, capsys):
    # made-up resolved lines: invoice, item and quantity
    rows = spark.createDataFrame([("A", "i", 1), ("A", "i", 1), ("A", "j", -1), ("B", "i", 1), ("B", "i", 1), (None, "i", 1)],
                                 "sales_main_key string, item_code string, sold_qty int")
    rows = rows.withColumns({c: M.F.lit("x") for c in M.RESOLVED_COLUMNS if c not in rows.columns})
    kept = M.net_zero_invoice_filter(rows)
    kept.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert [(r.sales_main_key, r.sold_qty) for r in kept.collect()] == [("B", 1), ("B", 1)]


def test_line_of_a_card_with_two_customers_counts_twice(spark, lines):
    rows = lines(("a", "2", {}), ("a", "-1", {"vip_no": "8"}))
    assert outcomes(spark, rows)["a", 2, None][0] == "in_mart"
    assert outcomes(spark, rows, [("8", "c"), ("8", "d")])["a", 2, None][0] == "net_zero"


def test_first_broken_rule_names_the_outcome(spark, lines):
    broken = {"out_of_window": {"sales_date": "2023-12-31", "shop_brand": "PL"}, "other_brand": {"shop_brand": "PL"},
              "other_region": {"region_key": None}, "not_valid": {"valid_tx_flag": None, "void_flag": "Y"},
              "void": {"void_flag": ""}, "in_mart": {}}
    rows = [(k, "1", more) for k, more in broken.items()] + [(None, "1", {}), ("empty", None, {})]
    got = {k[0]: v[0] for k, v in outcomes(spark, lines(*rows)).items()}
    assert got == {k: k for k in broken} | {None: "no_invoice", "empty": "net_zero"}


def test_outcomes_shuffle_whole_lines_once_and_store_none(spark, lines):
    rows = lines(("a", "1", {}), ("a", "1", {}), (None, "1", {}), (None, "1", {}), (None, "2", {}))
    found = M.line_outcomes(rows, pairs(spark), "2024-01-01", "2024-12-31")
    assert found.inputFiles() == []
    assert sorted((r.outcome, r.sold_qty, r.copies) for r in found.collect()) == [
        ("in_mart", 1, 2), ("no_invoice", 1, 2), ("no_invoice", 2, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [s for s in plan.splitlines() if "REPARTITION_BY_COL" in s]
    assert len([s for s in shuffles if "ReusedExchange" not in s]) == 1 and len(shuffles) == 2


def test_lines_by_month_are_shuffled_once(spark, lines, capsys):
    rows = lines(("a", "1", {}), ("a", " 1", {}), (None, "1", {"sales_date": None}), ("b", "1", {"sales_date": "2023-01-31"}))
    found = M.clean_lines_by_month(rows)
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert sorted((str(r.order_month), r.invoice_no) for r in found.collect()) == [
        ("202301", "b"), ("202405", "a"), ("None", None)]


def test_reconciliation_adds_up_and_stores_left_out_lines(spark):
    folder, out = tables_dir("sf0.001"), work_dir(spark, "reconciliation_test")
    table = {r.outcome: r for r in mart_jobs.write_reconciliation(spark, folder, out).collect()}
    assert set(table) == set(M.OUTCOMES)
    assert sum(r.lines for r in table.values()) == spark.read.parquet(f"{folder}/pos_lines.parquet").count()
    left = {r.outcome: r.n for r in spark.read.parquet(f"{out}/left_out").groupBy("outcome").agg(
        M.F.sum("copies").alias("n")).collect()}
    assert left == {k: r.lines for k, r in table.items() if r.lines and k != "in_mart"}


def test_line_store_is_read_by_month(spark):
    folder, store = tables_dir("sf0.001"), work_dir(spark, "line_store_test")
    for _ in range(2):   # storing again leaves the same lines
        mart_jobs.write_clean_lines(spark, folder, store)
    lines = mart_jobs.clean_sales_lines(spark, folder)
    assert mart_jobs.read_clean_lines(spark, store).count() == lines.count()
    may = mart_jobs.read_clean_lines(spark, store, dt.date(2024, 5, 1), dt.date(2024, 5, 31))
    assert may.count() == lines.where("order_date between '2024-05-01' and '2024-05-31'").count() > 0
    scan = may._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_month" in scan
    mart = [sorted(map(str, mart_jobs.build_sales_mart(spark, folder, cfg).collect()))
            for cfg in (DEFAULT_RUN, replace(DEFAULT_RUN, lines_dir=store))]
    assert mart[0] == mart[1] != []


def test_lookup_is_broadcast_once(spark):
    rows, lookup = spark.range(100).withColumn("k", (M.F.col("id") % 7).cast("int")), spark.range(5_000).toDF("k").withColumn("v", M.F.rand())
    out = spread_join(rows, lookup, "k")
    assert set(out.columns) == {"k", "id", "v"} and out.where("v is not null").count() == 100
    plan = out._jdf.queryExecution()
    assert "BroadcastHashJoin" in plan.executedPlan().toString()
    assert "Generate" not in plan.optimizedPlan().toString()   # no copies of the lookup's rows
