"""Addresses at purchase, with moves on, before and after the day. All rows are made up."""

from __future__ import annotations

import datetime as dt

from martlake.operators.addresses import orders_with_address_at_purchase
from martlake.operators.quality import accounts_address_history


def test_later_moves_do_not_change_orders(spark):
    moves = [(5, "old"), (5.5, "same day"), (9, "new"), (10, "new"), (12, "old")]
    landed = [
        ("a", "anna", None, city, None, dt.datetime(2021, 3, 1, tzinfo=dt.UTC) + dt.timedelta(days=day - 1, hours=1))
        for day, city in moves
    ]
    landed.append((None, "nobody", None, "nowhere", None, landed[0][-1]))
    accounts = spark.createDataFrame(
        landed,
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string, tech_update_date timestamp",
    )
    days = {1: "old", 4: "old", 5: "same day", 8: "same day", 9: "new", 11: "new", 12: "old", 30: "old"}
    orders = [(f"o{day}", "a", dt.date(2021, 3, day)) for day in days]
    orders += [("undated", "a", None), ("unknown", "b", dt.date(2021, 3, 9)), ("no account", None, dt.date(2021, 3, 9))]
    found = orders_with_address_at_purchase(
        spark.createDataFrame(orders, "order_id string, customer_id string, date_ref date"), accounts_address_history(accounts)
    ).collect()
    assert len(found) == len(orders)
    assert {r.order_id: r.customer_city for r in found} == {
        **{f"o{day}": city for day, city in days.items()}, "undated": None, "unknown": None, "no account": None
    }
