"""One customer for all cards and customer ids that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.cleaning import clean_text
from tillsight.operators.components import connected_components


def _identifier(name: str) -> Column:
    """A trimmed card number or customer id; null if blank."""
    return F.nullif(clean_text(name), F.lit(""))


def card_totals(clean_lines: DataFrame) -> DataFrame:
    """(identifier, lines, amount, first_day) of each card with sales; lines without a card drop."""
    return (clean_lines.groupBy(_identifier("vip_no").alias("identifier"))
            .agg(F.count("*").alias("lines"), F.sum("net_amt_hkd").cast("decimal(20,0)").alias("amount"),
                 F.min("order_date").alias("first_day"))
            .where("identifier is not null"))


def customer_numbers(card_alias: DataFrame, cards: DataFrame) -> DataFrame:
    """(identifier, customer_no) of every card number and customer id.

    Each row of ``card_alias`` links its card and its customer id; equal text is
    one identifier.  Identifiers linked over any number of steps are one
    customer, named by the smallest of them.  ``cards`` (identifier, ...) adds
    cards that have sales but may have no alias.
    """
    links = card_alias.select(_identifier("vip_no").alias("card"), _identifier("vip_main_no").alias("customer"))
    names = (links.select(F.explode(F.array("card", "customer")).alias("identifier"))
             .union(cards.select("identifier")).where("identifier is not null").distinct())
    linked = connected_components(links, "card", "customer").withColumnRenamed("node", "identifier")
    return names.join(linked, "identifier", "left").select(
        "identifier", F.coalesce("component", "identifier").alias("customer_no"))


def merged_customers(numbers: DataFrame, cards: DataFrame) -> DataFrame:
    """Identifiers, sales lines, amount and first purchase day of each customer of ``numbers``.

    Every line counts once, however many customer ids its card has.  Customers
    without sales have 0 lines and no amount or day.
    """
    return (numbers.join(cards, "identifier", "left").groupBy("customer_no")
            .agg(F.count("*").alias("identifiers"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
                 F.sum("amount").cast("decimal(20,0)").alias("amount"), F.min("first_day").alias("first_day")))
