"""Merged customers and active customers, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from tillsight.operators import activity as A
from tillsight.operators import customers as C

LINES = "vip_no string, net_amt_hkd decimal(10,0), order_date date"


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_chains_of_cards_are_one_customer(spark):
    alias = spark.createDataFrame(
        [("c1 ", "m1"), ("c1", "m2"), ("c2", " m2"), ("c2", "m2"), ("m2", "a0"), ("c9", None), (" ", "m7"), ("C1", "m8")],
        "vip_no string, vip_main_no string")
    lines = spark.createDataFrame(
        [("c1", Decimal(5), day("2024-03-01")), ("c2", None, day("2024-02-01")), ("c2", Decimal(-2), None),
         ("x", None, None), (None, Decimal(9), None), ("", Decimal(9), None)], LINES)
    cards = C.card_totals(lines)
    found = {tuple(r) for r in C.merged_customers(C.customer_numbers(alias, cards), cards).collect()}
    assert found == {("a0", 5, 3, Decimal(3), day("2024-02-01")), ("c9", 1, 0, None, None), ("m7", 1, 0, None, None),
                     ("C1", 2, 0, None, None), ("x", 1, 1, None, None)}


def test_no_links_and_no_lines(spark):
    cards = C.card_totals(spark.createDataFrame([], LINES))
    alias = spark.createDataFrame([], "vip_no string, vip_main_no string")
    assert C.merged_customers(C.customer_numbers(alias, cards), cards).collect() == []


def labelled(spark, rows):
    return spark.createDataFrame(rows, "vip_main_no string, order_date date, maincat_clean string, shop_desc string, customer_tag string")


def test_trend_of_one_customer(spark):
    lines = labelled(spark, [("k", day(d), "N/A", None, "t") for d in ("2021-02-03", "2022-02-28", "2022-02-28", "2023-04-01")]
                     + [("k", day("2022-05-01"), None, None, None)])
    trend = A.customer_trend(A.active_days(lines), day("2022-01-01"), day("2024-12-31")).where("level = 'all'")
    found = {r.year_month: (r.customers, r.gained, r.lost) for r in trend.collect()}
    # active up to 12 months after February 2021 and 2022 without a break, away in February and March 2023
    assert [m for m, (n, _, _) in sorted(found.items()) if not n] == ["202302", "202404"]
    assert {m: v for m, v in found.items() if v[1:] != (0, 0)} == {"202302": (0, 0, 1), "202304": (1, 1, 0), "202404": (0, 0, 1)}
    assert min(found) == "202201" and "202303" not in found


def test_trend_equals_counts_of_each_window(spark):
    rng = random.Random(5)
    lines = labelled(spark, [(str(rng.randrange(30)), day("2021-01-01") + dt.timedelta(rng.randrange(1461)),
                              rng.choice(["Tops", None]), rng.choice("AB"), rng.choice("xy")) for _ in range(150)])
    days = A.active_days(lines).cache()
    trend = A.customer_trend(days, day("2022-01-01"), day("2024-12-31")).collect()
    for start, end in (("2021-02-01", "2022-01-31"), ("2022-07-01", "2023-06-30"), ("2024-01-01", "2024-12-31")):
        counted = {tuple(r) for r in A.active_customers(days, day(start), day(end)).collect()}
        month = end[:7].replace("-", "")
        assert counted == {(r.level, r.category, r.customer_tag, r.customers) for r in trend
                           if r.year_month == month and r.customers}
    days.unpersist()
