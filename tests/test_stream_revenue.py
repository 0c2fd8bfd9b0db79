"""Daily revenue from two streams, in any landing order and across stops. The landed rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from martlake.contracts import Contract, Field
from martlake.sources.landing import FILE_TIME, SOURCE_FILE
from martlake.streaming import revenue
from martlake.streaming.keyed_state import KEY_GROUPS

ORDERS = Contract("purchases", (Field("order_id", "string", True), Field("order_purchase_timestamp", "string", False, True)))
LINES = Contract(
    "order_lines",
    (
        Field("order_id", "string", True),
        Field("order_item_id", "int"),
        Field("product_id", "string"),
        Field("seller_id", "string"),
        Field("shipping_limit_date", "timestamp"),
        Field("price", "double"),
        Field("freight_value", "string"),
    ),
)


def landed_schema(contract):
    return T.StructType(
        [*contract.text_schema().fields, T.StructField(SOURCE_FILE, T.StringType()), T.StructField(FILE_TIME, T.TimestampType())]
    )


def line(order, item, price):
    return order, item, "p", "s", None, price, "1.0"


#: By day of landing. Order o4 never lands; item "one" is no number.
PURCHASES = {
    5: [("o1", "2021-04-01 10:00:00"), ("o2", "2021-04-01 11:00:00")],
    8: [("o2", "2021-04-02 11:00:00"), ("o3", "2021-04-02 12:00:00"), ("o5", "n/a")],
}
ORDER_LINES = {
    6: [line("o1", "1", "0.1"), line("o1", "2", "0.2"), line("o1", "one", "5.0"), line("o2", "1", None)],
    7: [line("o3", "1", "7.5"), line("o4", "1", "9.0"), line("o1", "1", "0.3"), line("o1", "1", "0.4"), line("o5", "1", "1.0")],
}
APRIL_1 = (dt.date(2021, 4, 1), 1, 2, 0.6)
APRIL_2 = (dt.date(2021, 4, 2), 2, 2, 7.5)


def test_state_entries_do_not_grow_with_the_orders(spark, tmp_path):
    times = "timestamp '2021-05-05' AS tech_update_date"
    spark.range(1500).selectExpr("string(id) AS order_id", times, "date '2021-04-01' AS date_ref").write.parquet(str(tmp_path / "o"))
    spark.range(1500).selectExpr("string(id) AS order_id", "1 AS order_item_id", times, "0.5D AS price").write.parquet(str(tmp_path / "l"))
    streams = [spark.readStream.schema(spark.read.parquet(str(tmp_path / t)).schema).parquet(str(tmp_path / t)) for t in "ol"]
    query = revenue.start_daily_revenue(*streams, str(tmp_path / "changes"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert 0 < max(s.numRowsTotal for p in query.recentProgress for s in p.stateOperators) <= KEY_GROUPS
    changes = spark.read.schema(revenue.CHANGES_SCHEMA).parquet(str(tmp_path / "changes"))
    assert [tuple(r) for r in revenue.daily_revenue(changes).collect()] == [(dt.date(2021, 4, 1), 1500, 1500, 750.0)]
