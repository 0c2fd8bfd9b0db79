"""Order-level facts shared by the customer and revenue reports.

``order_facts`` joins each current order to the totals of its current lines
and to the person behind its account. Lines are summed per order before the
join (map-side combined), so the join sees one row per order on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.parsing import decimal_or_zero
from martlake.functions.totals import money_total

PERSON = "customer_unique_id"


def line_totals(lines: DataFrame) -> DataFrame:
    """Per order: ``nb_items``, ``spending`` (non-NULL prices, 0 if none), ``freight``."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("nb_items"),
        money_total(F.col("price")).alias("spending"),
        money_total(decimal_or_zero(F.col("freight_value"))).alias("freight"),
    )


def order_persons(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current orders with the person of their account; orders without one drop out.

    ``accounts`` must hold one row per ``customer_id`` (the current accounts).
    """
    owners = accounts.filter(F.col(PERSON).isNotNull()).select("customer_id", PERSON)
    return orders.join(owners, "customer_id", "inner")


def order_facts(orders: DataFrame, lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per current order that has a person.

    Columns: ``order_id``, ``customer_id``, ``customer_unique_id``,
    ``order_status``, ``date_ref``, ``nb_items``, ``spending``, ``freight``;
    orders without lines have zero items, spending and freight.
    """
    # The totals first: a report without order ids then shuffles the orders by account without them.
    with_totals = orders.select("order_id", "customer_id", "order_status", "date_ref").join(
        line_totals(lines), "order_id", "left"
    )
    return order_persons(with_totals, accounts).select(
        "order_id",
        "customer_id",
        PERSON,
        "order_status",
        "date_ref",
        F.coalesce("nb_items", F.lit(0)).cast("bigint").alias("nb_items"),
        F.coalesce("spending", F.lit(0.0)).alias("spending"),
        F.coalesce("freight", F.lit(0.0)).alias("freight"),
    )
