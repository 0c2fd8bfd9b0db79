"""Seller reports: revenue ranking, reach and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.text import clean_state
from martlake.functions.totals import money_total
from martlake.operators.revenue import delivered_orders
from martlake.operators.ranking import POSITION, global_position


def competition_rank(df: DataFrame, value: str, key: str, name: str = "rank") -> DataFrame:
    """``1 +`` the number of rows with a strictly greater ``value``.

    Rows are positioned over the whole table by (value descending, key); the
    rank of tied rows is the position of the first of them.
    """
    positioned = global_position(df, [F.col(value).desc_nulls_last(), F.col(key).asc_nulls_first()])
    first = positioned.groupBy(value).agg(F.min(POSITION).alias("_first"))
    first = first.select(F.col(value).alias("_tied_value"), "_first")
    ranked = positioned.join(first, F.col(value).eqNullSafe(F.col("_tied_value")))
    return ranked.select(*df.columns, (F.col("_first") + 1).cast("int").alias(name))


def seller_revenue_ranking(lines: DataFrame) -> DataFrame:
    """All sellers by revenue with their share of the market and rank."""
    per_seller = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("nb_lines"),
        F.count_distinct("order_id").alias("nb_orders"),
        money_total(F.col("price")).alias("revenue"),
    )
    total = per_seller.select(F.sum("revenue")).scalar()
    shared = per_seller.withColumn("share", F.when(total != 0, F.col("revenue") / total))
    return competition_rank(shared, "revenue", "seller_id").select(
        "seller_id", "nb_lines", "nb_orders", "revenue", "share", "rank"
    )


def seller_customer_reach(lines: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct persons, states and orders each seller reaches."""
    joined = (
        lines.select("seller_id", "order_id")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .join(accounts.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    )
    return joined.groupBy("seller_id").agg(
        F.count_distinct("customer_unique_id").alias("nb_persons"),
        F.count_distinct(clean_state(F.col("customer_state"))).alias("nb_states"),
        F.count_distinct("order_id").alias("nb_orders"),
    )


def heavy_hitter_sellers(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all lines, with their share.

    Line counts per seller are combined map-side, so the single pass over
    the lines ships one partial count per seller and task; the total is the
    sum of those counts, which reuses the same exchange.
    """
    counts = lines.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.select(F.sum("_n")).scalar()
    # Lines without a seller count in the total only. A filter on seller_id would
    # reach just one of the two uses of the counts, and the lines be read twice.
    share = F.when(F.col("seller_id").isNotNull(), F.col("_n") / total)
    return counts.select("seller_id", share.alias("est_share")).filter(F.col("est_share") >= min_share)


def seller_delivery_performance(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered orders, mean delivery days and late share of each seller's orders.

    An order counts once for each seller with a line in it; orders qualify as
    in the per-state delivery report (delivered, with well-written times).
    """
    delivered = delivered_orders(orders).select("order_id", "delivery_days", "is_late")
    sold = lines.select("seller_id", "order_id").distinct()
    return sold.join(delivered, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("nb_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg(F.col("is_late").cast("double")).alias("late_share"),
    )
