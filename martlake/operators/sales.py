"""Sales reports that need orders, lines, buyers and catalog together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.parsing import clean_status, decimal_or_null, month_start, trim_space
from martlake.operators.catalog import lines_with_category
from martlake.operators.prepare import TECH_UPDATE
from martlake.operators.revenue import clean_state, monthly_revenue

PERSON = "customer_unique_id"
REPEAT_DAYS = 180
FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "date_ref",
    "order_status",
    PERSON,
    "customer_state",
    "seller_id",
    "product_id",
    "category",
    "price",
    "freight",
)


def sales_facts(lines: DataFrame, orders: DataFrame, accounts: DataFrame, goods: DataFrame) -> DataFrame:
    """Every current order line with its order, buyer and category; what nothing matches is NULL.

    ``orders`` and ``accounts`` are current versions, one row per key, so no
    line is lost or multiplied.
    """
    order_side = orders.select(
        "order_id", "customer_id", "date_ref", clean_status(F.col("order_status")).alias("order_status")
    )
    buyers = accounts.select("customer_id", PERSON, clean_state(F.col("customer_state")).alias("customer_state"))
    return (
        lines_with_category(lines, goods)
        .withColumn("freight", decimal_or_null(F.col("freight_value")))
        .join(order_side.join(buyers, "customer_id", "left"), "order_id", "left")
        .select(*FACT_COLUMNS)
    )


def sales_cube(facts: DataFrame) -> DataFrame:
    """Orders, lines and revenue by month, state and category, with every subtotal.

    An order has one month and one state but may hold several categories.
    So distinct orders are counted once per category and once in all; the
    subtotals then add up these small tables instead of the lines.
    """
    per_order = facts.groupBy(
        "order_id", month_start(F.col("date_ref")).alias("month"), "customer_state", "category"
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("value"))
    by_category = per_order.groupBy("month", "customer_state", "category").agg(
        F.count("order_id").alias("orders"), F.sum("lines").alias("lines"), F.sum("value").alias("value")
    )
    in_all = (
        per_order.select("order_id", "month", "customer_state")
        .distinct()
        .groupBy("month", "customer_state")
        .agg(F.count("order_id").alias("orders"))
    )
    detailed = by_category.cube("month", "customer_state", "category").agg(
        (F.grouping("month") == 1).alias("all_months"),
        (F.grouping("customer_state") == 1).alias("all_states"),
        (F.grouping("category") == 1).alias("all_categories"),
        F.sum("orders").alias("_orders"),
        F.sum("lines").alias("nb_lines"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue"),
    )
    whole = in_all.cube("month", "customer_state").agg(
        (F.grouping("month") == 1).alias("all_months"),
        (F.grouping("customer_state") == 1).alias("all_states"),
        F.sum("orders").alias("_whole"),
    )
    d, w = detailed.alias("d"), whole.alias("w")
    same_group = (
        (F.col("d.all_months") == F.col("w.all_months"))
        & (F.col("d.all_states") == F.col("w.all_states"))
        & F.col("d.month").eqNullSafe(F.col("w.month"))
        & F.col("d.customer_state").eqNullSafe(F.col("w.customer_state"))
    )
    return d.join(w, same_group).select(
        "d.month",
        "d.customer_state",
        "category",
        "d.all_months",
        "d.all_states",
        "all_categories",
        F.when(F.col("all_categories"), F.col("_whole")).otherwise(F.col("_orders")).alias("nb_orders"),
        "nb_lines",
        "revenue",
    )


def _closing(month: Column, day: int) -> Column:
    """00:00 UTC on ``day`` of the month after ``month``."""
    return F.timestamp_seconds(F.unix_date(F.date_add(F.add_months(month, 1), day - 1)).cast("long") * 86_400)


def closed_months(purchases: DataFrame, lines: DataFrame, day: int = 5) -> DataFrame:
    """Orders and revenue of each month as known when it closed, on ``day`` of the next month.

    Takes every prepared version of orders and lines. An order counts in a
    month when the latest version known at that month's closing lies in it.
    """
    versions = purchases.select("order_id", TECH_UPDATE, "date_ref").distinct()
    months = (
        versions.filter("date_ref is not null")
        .select(F.col("order_id").alias("_order"), month_start(F.col("date_ref")).alias("month"))
        .distinct()
    )
    known = (
        versions.join(months, F.col("order_id").eqNullSafe(F.col("_order")))
        .filter(F.col(TECH_UPDATE) < _closing(F.col("month"), day))
        .groupBy("order_id", "month")
        .agg(F.max(F.struct(TECH_UPDATE, "date_ref")).alias("latest"))
        .filter(month_start(F.col("latest.date_ref")) == F.col("month"))
        .select("order_id", "month")
    )
    values = (
        lines.filter("order_item_id is not null")
        .select("order_id", "order_item_id", TECH_UPDATE, "price")
        .join(known, "order_id")
        .filter(F.col(TECH_UPDATE) < _closing(F.col("month"), day))
        .groupBy("order_id", "month", "order_item_id")
        .agg(F.max(F.struct(TECH_UPDATE, "price")).alias("latest"))
        .groupBy("month")
        .agg(F.sum("latest.price").alias("value"))
    )
    counted = known.groupBy("month").agg(F.count(F.lit(1)).alias("closed_orders"))
    return counted.join(values, "month", "left").select(
        "month", "closed_orders", F.coalesce("value", F.lit(0.0)).alias("closed_revenue")
    )


def revenue_restatements(
    purchases: DataFrame, lines: DataFrame, current_orders: DataFrame, current_lines: DataFrame, day: int = 5
) -> DataFrame:
    """Each month's orders and revenue when it closed, beside today's; a missing side is 0."""
    today = monthly_revenue(current_orders, current_lines).select(
        "month", F.col("nb_orders").alias("current_orders"), F.col("revenue").alias("current_revenue")
    )
    both = closed_months(purchases, lines, day).join(today, "month", "full")
    return both.na.fill(0).select("month", "closed_orders", "closed_revenue", "current_orders", "current_revenue")


def category_repeat_rate(facts: DataFrame, lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Per category, the share of first orders whose buyer orders again 1 to 180 days later."""
    dated = facts.filter("date_ref is not null")
    first = dated.groupBy(PERSON).agg(F.min(F.struct("date_ref", "order_id")).alias("first"))
    gap = F.datediff("date_ref", "first.date_ref")
    buyers = (
        dated.select(PERSON, "date_ref")
        .distinct()
        .join(first, PERSON)
        .groupBy(PERSON, F.col("first.order_id").alias("order_id"))
        .agg(F.max(gap.between(1, REPEAT_DAYS)).alias("repeated"))
    )
    categories = lines_with_category(lines, goods).select("order_id", "category").distinct()
    counted = categories.join(buyers, "order_id").groupBy("category").agg(
        F.count(F.lit(1)).alias("first_orders"), F.count_if("repeated").alias("repeated_orders")
    )
    return counted.select("*", (F.col("repeated_orders") / F.col("first_orders")).alias("repeat_rate"))


def zip_region(prefix: Column, digits: int) -> Column:
    """The leading digits of a five-digit zip prefix that may have lost its leading zeros; NULL if it is none."""
    trimmed = trim_space(prefix)
    return F.when(trimmed.rlike(r"^[0-9]{1,5}\z"), F.substring(F.lpad(trimmed, 5, "0"), 1, digits))


def repeat_buyers_by_zip_region(facts: DataFrame, accounts: DataFrame, digits: int = 2) -> DataFrame:
    """Buyers, and those with at least two orders, by the zip region of their first order's account."""
    persons = (
        facts.filter("date_ref is not null")
        .groupBy(PERSON)
        .agg(F.min(F.struct("date_ref", "order_id", "customer_id")).alias("first"), F.count(F.lit(1)).alias("orders"))
        .select(F.col("first.customer_id").alias("customer_id"), "orders")
    )
    regions = accounts.select("customer_id", zip_region(F.col("customer_zip_code_prefix"), digits).alias("zip_region"))
    counted = persons.join(regions, "customer_id", "left").groupBy("zip_region").agg(
        F.count(F.lit(1)).alias("nb_buyers"), F.count_if(F.col("orders") >= 2).alias("repeaters")
    )
    return counted.select("*", (F.col("repeaters") / F.col("nb_buyers")).alias("repeat_rate"))
