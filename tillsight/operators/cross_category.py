"""Cross-category co-purchase matrices per segment label.

For one label, cell (x, y) counts the customers who bought both x and y
(and, for spend, sums a1 + a2 over every ordered pair of lines of one
customer in x and y).  Both are sums over customers of products of
per-customer category vectors:

    customers(x, y) = sum_c  b[c,x] * b[c,y]
    amount(x, y)    = sum_c  s[c,x] * m[c,y] + m[c,x] * s[c,y]

with b = bought indicator, m = lines with an amount, s = summed amount.
So the lines are first reduced to one row per (label, customer) holding its
categories (bounded by the category count, however many lines the customer
has).  Pairs of these categories are then summed by cell, first within each
task.  Amounts are decimals, so busy customers cannot overflow a sum.  No line
pairs are materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALL = "All"


def cross_matrix(lines: DataFrame, category: str, amount: str | None = None) -> DataFrame:
    """Label x category x category matrix with 'All' margins.

    ``lines`` has customer_tag, vip_main_no, the ``category`` column and,
    for spend, a whole-unit ``amount`` column.  Lines with a null category
    are dropped.  Result columns: customer_tag, cat_x, cat_y, customers and,
    when ``amount`` is given, amount (null when no line pair has amounts).
    """
    with_amount = amount is not None
    rows = lines.where(F.col(category).isNotNull())
    amt = F.col(amount) if with_amount else F.lit(None).cast("decimal(10,0)")
    per_cat = (rows.groupBy("customer_tag", "vip_main_no", F.col(category).alias("cat"))
               .agg(F.count(amt).cast("decimal(18,0)").alias("m"),
                    F.coalesce(F.sum(amt), F.lit(0)).cast("decimal(20,0)").alias("s")))
    whole = F.struct(F.lit(ALL).alias("cat"), F.sum("m").cast("decimal(18,0)").alias("m"),
                     F.sum("s").cast("decimal(20,0)").alias("s"))
    cats = (per_cat.groupBy("customer_tag", "vip_main_no")
            .agg(F.concat(F.collect_list(F.struct("cat", "m", "s")), F.array(whole)).alias("cats")))
    pairs = (cats.select("customer_tag", "cats", F.explode("cats").alias("x"))
             .select("customer_tag", "x", F.explode("cats").alias("y")))
    cells = pairs.groupBy("customer_tag", F.col("x.cat").alias("cat_x"), F.col("y.cat").alias("cat_y"))
    if not with_amount:
        return cells.agg(F.count("*").alias("customers"))
    both = F.sum(F.col("x.s") * F.col("y.m") + F.col("x.m") * F.col("y.s"))
    return cells.agg(F.when(F.max((F.col("x.m") > 0) & (F.col("y.m") > 0)), both)
                     .cast("decimal(30,0)").alias("amount"))
