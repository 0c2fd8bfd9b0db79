"""Order, revenue and fulfilment reports over current orders and lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.parsing import (
    clean_status,
    date_prefix,
    decimal_or_zero,
    month_start,
    trim_space,
    utc_timestamp,
)

PERSON = "customer_unique_id"
# Purchase and delivery times must be written exactly in this form to be used for delivery times.
FULL_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# A written date followed by a space or 'T' and an hour of one or two digits.
HOUR_AFTER_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[ T]([0-9]{1,2})([^0-9]|$)"


# Purchase columns the delivery reports read.
DELIVERY_COLUMNS = (
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "date_ref",
)


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole)


def order_values(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per current order: ``date_ref``, lines and the sum of its non-NULL prices."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("nb_lines"),
        F.sum("price").alias("value"),
    )
    return orders.select("order_id", "date_ref").join(per_order, "order_id", "left")


def monthly_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders and revenue per month, with the change over the previous calendar month."""
    valued = order_values(orders.filter(F.col("date_ref").isNotNull()), lines)
    months = valued.groupBy(month_start(F.col("date_ref")).alias("month")).agg(
        F.count(F.lit(1)).alias("nb_orders"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue"),
    )
    # One row per month: the window runs over the aggregate, not the orders.
    earlier = Window.orderBy("month")
    with_previous = months.select(
        "*",
        F.lag("month").over(earlier).alias("_previous_month"),
        F.lag("revenue").over(earlier).alias("_previous_revenue"),
    )
    consecutive = F.col("_previous_month") == F.add_months("month", -1)
    return with_previous.select(
        "month",
        "nb_orders",
        "revenue",
        F.when(consecutive & (F.col("_previous_revenue") != 0), F.col("revenue") / F.col("_previous_revenue") - 1).alias(
            "revenue_change"
        ),
    )


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Current orders per month and cleaned status, with the share of the month."""
    counted = orders.groupBy(
        month_start(F.col("date_ref")).alias("month"), clean_status(F.col("order_status")).alias("status")
    ).agg(F.count(F.lit(1)).alias("nb_orders"))
    # One row per (month, status) pair: the window runs over the aggregate, not the orders.
    month_total = F.sum("nb_orders").over(Window.partitionBy("month"))
    return counted.select("month", "status", "nb_orders", (F.col("nb_orders") / month_total).alias("share"))


def clean_state(state: Column) -> Column:
    return F.upper(trim_space(state))


def order_states(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Current orders with the cleaned state of their current account (NULL if none)."""
    states = accounts.select("customer_id", clean_state(F.col("customer_state")).alias("customer_state"))
    return orders.join(states, "customer_id", "left")


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Delivered orders whose purchase, delivery and estimated times are all well written."""
    written = [
        F.col(c).rlike(FULL_TIME_TEXT)
        for c in ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    ]
    purchased = utc_timestamp(F.col("order_purchase_timestamp"))
    delivered = utc_timestamp(F.col("order_delivered_customer_date"))
    estimated = utc_timestamp(F.col("order_estimated_delivery_date"))
    return (
        orders.filter(clean_status(F.col("order_status")) == "delivered")
        .filter(written[0] & written[1] & written[2])
        .withColumn("_purchased", purchased)
        .withColumn("_delivered", delivered)
        .withColumn("_estimated", estimated)
        .filter(F.col("_purchased").isNotNull() & F.col("_delivered").isNotNull() & F.col("_estimated").isNotNull())
        .withColumn(
            "delivery_days",
            (F.unix_micros("_delivered") - F.unix_micros("_purchased")) / F.lit(86_400_000_000.0),
        )
        .withColumn(
            "is_late",
            date_prefix(F.col("order_delivered_customer_date")) > date_prefix(F.col("order_estimated_delivery_date")),
        )
        .drop("_purchased", "_delivered", "_estimated")
    )


def delivery_performance_by_state(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Mean delivery days and late-delivery share per customer state."""
    delivered = order_states(delivered_orders(orders), accounts)
    return delivered.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("nb_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg(F.col("is_late").cast("double")).alias("late_share"),
    )


def freight_share_by_state(lines: DataFrame, orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Share of freight in what customers pay, per customer state."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.coalesce(F.col("price"), F.lit(0.0))).alias("_price"),
        F.sum(decimal_or_zero(F.col("freight_value"))).alias("_freight"),
    )
    with_state = order_states(orders.select("order_id", "customer_id"), accounts)
    joined = per_order.join(with_state, "order_id", "inner")
    totals = joined.groupBy("customer_state").agg(
        F.sum("_lines").alias("nb_lines"),
        F.sum("_price").alias("price_total"),
        F.sum("_freight").alias("freight_total"),
    )
    return totals.select(
        "customer_state",
        "nb_lines",
        "price_total",
        "freight_total",
        _share(F.col("freight_total"), F.col("price_total") + F.col("freight_total")).alias("freight_share"),
    )


def hourly_purchase_profile(orders: DataFrame) -> DataFrame:
    """Current orders by ISO weekday and written hour of purchase."""
    hour = F.regexp_extract(F.col("order_purchase_timestamp"), HOUR_AFTER_DATE, 1)
    usable = orders.select(
        (F.weekday("date_ref") + 1).alias("weekday"),
        F.when(F.col("order_purchase_timestamp").rlike(HOUR_AFTER_DATE), hour.cast("int")).alias("hour"),
        "date_ref",
    ).filter(F.col("date_ref").isNotNull() & F.col("hour").between(0, 23))
    return usable.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("nb_orders"))


def basket_size_distribution(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """How many current orders have each number of lines, empty orders included."""
    sizes = orders.select("order_id").join(
        lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")), "order_id", "left"
    )
    counted = sizes.groupBy(F.coalesce("_n", F.lit(0)).cast("int").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("nb_orders")
    )
    total = counted.select(F.sum("nb_orders")).scalar()
    return counted.select("basket_size", "nb_orders", (F.col("nb_orders") / total).alias("share"))


def approx_order_value_quantiles(orders: DataFrame, lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month.

    Each month keeps a mergeable quantile summary whose rank error is at
    most ``1 / accuracy`` of its orders; the returned values are order values
    that occur in the month.
    """
    valued = order_values(orders.filter(F.col("date_ref").isNotNull()), lines).filter(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    per_month = valued.groupBy(month_start(F.col("date_ref")).alias("month")).agg(
        F.count(F.lit(1)).alias("nb_orders"), q.alias("_q")
    )
    return per_month.select(
        "month",
        "nb_orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def person_sketches_per_month(facts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """A distinct-count sketch of the persons ordering in each month.

    Sketches merge across months or parts with ``hll_union_agg`` without
    recounting. ``lg_config_k`` 14 keeps the relative standard error near
    0.8%.
    """
    dated = facts.filter(F.col("date_ref").isNotNull())
    return dated.groupBy(month_start(F.col("date_ref")).alias("month")).agg(
        F.hll_sketch_agg(PERSON, lg_config_k).alias("persons_sketch")
    )


def approx_distinct_persons_per_month(facts: DataFrame) -> DataFrame:
    """Estimated distinct buyers per month."""
    sketches = person_sketches_per_month(facts)
    return sketches.select("month", F.hll_sketch_estimate("persons_sketch").cast("double").alias("est_persons"))
