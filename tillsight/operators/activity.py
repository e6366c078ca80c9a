"""Who was active where on which day, and how many customers that makes in any window.

The day table holds each customer once for a day, category or store and segment
label.  Counts of distinct customers cannot be added up over days, but they can
be taken from this table for any window, without the sales lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.categories import unknown_bucket
from tillsight.operators.profiles import in_window

PLACE = ("level", "category", "customer_tag")


def active_days(labelled: DataFrame) -> DataFrame:
    """(order_month, order_date, level, category, customer_tag, vip_main_no), each once, of labelled sales lines.

    Levels are ``all``, ``main`` (main category) and ``store``.  Lines without a
    label or date drop; returns count as activity.
    """
    places = F.array(*(F.struct(F.lit(level).alias("level"), category.alias("category")) for level, category in (
        ("all", F.lit("All")), ("main", unknown_bucket(F.col("maincat_clean"))),
        ("store", unknown_bucket(F.col("shop_desc"))))))
    return (in_window(labelled).where("order_date is not null")
            .select("order_date", "vip_main_no", "customer_tag", F.explode(places).alias("place"))
            .select(F.date_format("order_date", "yyyyMM").alias("order_month"), "order_date", "place.*", "customer_tag",
                    "vip_main_no").distinct())


def active_customers(days: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct customers by level, category and label with activity in [start, end]; only its months are read."""
    return (days.where(F.col("order_month").between(f"{start:%Y%m}", f"{end:%Y%m}"))
            .where(F.col("order_date").between(F.lit(start), F.lit(end)))
            .groupBy(*PLACE).agg(F.countDistinct("vip_main_no").alias("customers")))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def customer_trend(days: DataFrame, first: dt.date, last: dt.date, months: int = 12) -> DataFrame:
    """Customers active in the ``months`` months up to each month from ``first`` to ``last``.

    ``gained`` were not active in the window one month earlier, ``lost`` were
    only active there.  A customer is gained in a month of activity that follows
    a pause of ``months`` or more, and lost ``months`` after the last month before
    such a pause, so each active month is looked at once, not once for each
    window that holds it.
    """
    active = days.select(*PLACE, "vip_main_no", _month_number(F.col("order_date")).alias("month")).distinct()
    own = Window.partitionBy(*PLACE, "vip_main_no").orderBy("month")
    none = F.lit(0).cast("long")
    pause = lambda gap: F.coalesce(gap > months, F.lit(True)).cast("long")
    changes = (active.withColumns({"before": pause(F.col("month") - F.lag("month").over(own)),
                                   "after": pause(F.lead("month").over(own) - F.col("month"))})
               .select(*PLACE, F.explode(F.array(
                   F.struct("month", F.col("before").alias("gained"), none.alias("lost")),
                   F.struct((F.col("month") + months).alias("month"), none.alias("gained"), F.col("after").alias("lost"))))
                   .alias("change"))
               .select(*PLACE, "change.*").where("gained + lost > 0"))
    by_month = changes.groupBy(*PLACE, "month").agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))

    reported = F.sequence(_month_number(F.lit(first)), _month_number(F.lit(last)))
    quiet = by_month.select(*PLACE).distinct().select(
        *PLACE, F.explode(reported).alias("month"), none.alias("gained"), none.alias("lost"))
    so_far = Window.partitionBy(*PLACE).orderBy("month")
    return (by_month.unionByName(quiet).groupBy(*PLACE, "month")
            .agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))
            .withColumn("customers", F.sum(F.col("gained") - F.col("lost")).over(so_far))
            .where(F.col("month").between(_month_number(F.lit(first)), _month_number(F.lit(last))))
            .where("customers > 0 or lost > 0")
            .select(F.date_format(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)),
                                  "yyyyMM").alias("year_month"), *PLACE, "customers", "gained", "lost"))
