"""Sums of money give the same double in any order, so equal revenues tie."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlake.functions.totals import money_total
from martlake.operators.sellers import seller_revenue_ranking


def test_equal_prices_in_another_order_share_a_rank(spark):
    prices = {"a": [0.1, 0.2, 0.3], "b": [0.3, 0.2, 0.1], "c": [0.2, 0.3, 0.1], "d": [0.5]}
    rows = [(seller, f"{seller}{i}", price) for seller, all_prices in prices.items() for i, price in enumerate(all_prices)]
    lines = spark.createDataFrame(rows, "seller_id string, order_id string, price double").coalesce(1)
    ranks = {r.seller_id: r["rank"] for r in seller_revenue_ranking(lines).collect()}
    assert ranks == {"a": 1, "b": 1, "c": 1, "d": 4}


def test_totals_of_odd_amounts(spark):
    rows = [("none", None), ("large", 1e30), ("large", 1.0), ("some", -0.1), ("some", None), ("some", 0.3)]
    found = spark.createDataFrame(rows, "name string, amount double").groupBy("name").agg(money_total(F.col("amount")).alias("t"))
    assert {r.name: r.t for r in found.collect()} == {"none": 0.0, "large": 1e30, "some": 0.2}
