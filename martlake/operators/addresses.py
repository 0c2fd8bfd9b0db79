"""Where and whose an account was on the day of each of its orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.parsing import utc_date
from martlake.operators.quality import ADDRESS_FIELDS


def orders_with_address_at_purchase(orders: DataFrame, address_history: DataFrame) -> DataFrame:
    """Every current order with the owner and address that its account had on the purchase day.

    That is the version that was the latest on that day. An account lands
    after its first order, so before any version its earliest one counts. An
    order without a day or an account has no address.

    ``address_history`` (``quality.accounts_address_history``) gives each
    version an interval. As days, the intervals of an account neither overlap
    nor leave gaps, so an order meets one version at most and the join can
    neither lose nor multiply orders.
    """
    first = address_history.groupBy("customer_id").agg(F.min("valid_from").alias("valid_from"), F.lit(True).alias("_first"))
    versions = address_history.join(first, ["customer_id", "valid_from"], "left").select(
        F.col("customer_id").alias("_account"),
        *ADDRESS_FIELDS,
        "valid_from",
        F.when(F.col("_first").isNull(), utc_date(F.col("valid_from"))).alias("_from"),
        utc_date(F.col("valid_to")).alias("_until"),
    )
    started = F.col("_from").isNull() | (F.col("_from") <= F.col("date_ref"))
    lasting = F.col("_until").isNull() | (F.col("_until") > F.col("date_ref"))
    same_account = F.col("customer_id") == F.col("_account")
    return orders.join(versions, same_account & F.col("date_ref").isNotNull() & started & lasting, "left").select(
        "order_id", "customer_id", "date_ref", *ADDRESS_FIELDS, "valid_from"
    )
