"""Revenue per purchase day, live from the streams of orders and order lines.

The two streams meet in state that is kept for each order: when it was
bought, and the current version of each of its lines. Whichever lands first
waits for the other, however long. When an order or a line lands again, what
the order has added to its day so far is taken back and its new amounts are
added. The stream therefore emits changes, which ``daily_revenue`` sums up.
Amounts are decimals, so what is taken back cancels exactly.

The orders are followed in groups (``keyed_state``), and a batch emits one
change for each group and day.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martlake.operators.prepare import DATE_REF, TECH_UPDATE
from martlake.streaming.ingest import _trigger
from martlake.streaming.keyed_state import follow_keys, rocksdb_state

CHANGES_SCHEMA = f"{DATE_REF} date, nb_orders bigint, nb_lines bigint, revenue decimal(38,10)"
_AMOUNT = "decimal(38,10)"
_FOLLOWED = ["order_id", "landed", DATE_REF, "is_line", "order_item_id", "price", "amount"]


def _follow_orders(orders: dict[str, tuple], rows: pd.DataFrame) -> pd.DataFrame:
    """Update the records of some orders and return what changes on their days.

    A record has the order's update time, day and revenue, and its lines: by
    item number the update time, price and amount of the current version.
    """
    before: dict[str, tuple] = {}
    for order, landed, day, is_line, item, price, amount in rows[_FOLLOWED].itertuples(index=False, name=None):
        known = orders.get(order) or (None, None, Decimal(0), {})
        if order not in before:
            before[order] = known[1], len(known[3]), known[2]
        seen, current_day, revenue, lines = known
        if not is_line:
            if seen is None or landed >= seen:
                seen, current_day = landed, day
        elif item not in lines or (landed, price) > lines[item][:2]:
            amount = amount or Decimal(0)
            revenue += amount - (lines[item][2] if item in lines else 0)
            lines[item] = landed, price, amount
        orders[order] = seen, current_day, revenue, lines
    days: dict[dt.date, list] = {}
    for order, old in before.items():
        _, day, revenue, lines = orders[order]
        new = day, len(lines), revenue
        if new == old:
            continue
        for sign, (on, nb_lines, total) in ((-1, old), (1, new)):
            if on is not None:
                sums = days.setdefault(on, [0, 0, Decimal(0)])
                sums[0] += sign
                sums[1] += sign * nb_lines
                sums[2] += sign * total
    return pd.DataFrame([(day, *sums) for day, sums in days.items()], columns=[DATE_REF, "nb_orders", "nb_lines", "revenue"])


def revenue_changes(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Changes of orders, lines and revenue by day, from streams of prepared purchases and order lines.

    Prices too large for the amounts, of 10^28 or more, count as none.
    """
    # Times are microseconds, which compare alike in every time zone.
    landed = F.unix_micros(TECH_UPDATE).alias("landed")
    # Of versions that landed together the dearest is current, as in the current lines; NULL comes lowest, NaN highest.
    price = F.when(F.isnan("price"), float("inf")).otherwise(F.coalesce("price", F.lit(float("-inf"))))
    numbered = lines.filter(F.col("order_item_id").isNotNull()).select(
        "order_id",
        landed,
        F.lit(None).cast("date").alias(DATE_REF),
        F.lit(True).alias("is_line"),
        "order_item_id",
        price.alias("price"),
        F.col("price").try_cast(_AMOUNT).alias("amount"),
    )
    bought = orders.select(
        "order_id",
        landed,
        DATE_REF,
        F.lit(False).alias("is_line"),
        F.lit(0).alias("order_item_id"),
        F.lit(0.0).alias("price"),
        F.lit(None).cast(_AMOUNT).alias("amount"),
    )
    return follow_keys(bought.unionByName(numbered), "order_id", _follow_orders, CHANGES_SCHEMA)


def start_daily_revenue(
    orders: DataFrame, lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the changes of each batch to ``output``."""
    changes = revenue_changes(orders, lines)
    writer = changes.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    with rocksdb_state(orders.sparkSession):
        return _trigger(writer, trigger).start(output)


def daily_revenue(changes: DataFrame) -> DataFrame:
    """Orders, lines and revenue of each purchase day, from all changes so far."""
    days = changes.groupBy(DATE_REF).agg(
        F.sum("nb_orders").alias("nb_orders"), F.sum("nb_lines").alias("nb_lines"), F.sum("revenue").cast("double").alias("revenue")
    )
    return days.filter("nb_orders > 0")
