"""Buyers shared by periods against exact counts."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import functions as F

from martlake.operators.shared_buyers import PERIODS, buyers_by_day, buyers_shared_by_periods
from martlake.plans import customer_reports
from martlake.plans.tables import Landing
from tests.conftest import data_dir


def test_small_periods_are_exact(spark):
    root = data_dir("sf0.001")
    months: dict[dt.date, set[str]] = {}
    for r in Landing(spark, root).order_facts().filter("date_ref is not null").collect():
        months.setdefault(r.date_ref.replace(day=1), set()).add(r.customer_unique_id)
    expected = {(a, b): (len(months[a] & months[b]), len(months[a] - months[b])) for a, b in combinations(sorted(months), 2)}
    found = customer_reports.buyers_shared_by_periods(spark, root).collect()
    assert len(found) == len(expected)
    assert {(r.first_from, r.second_from): (r.est_shared, r.est_lost) for r in found} == expected


def test_large_overlapping_and_empty_periods(spark):
    """400,000 made-up buyers, 20,000 of whom start on each day and buy again a week later."""
    buyers = spark.range(400_000).select(
        F.col("id").cast("string").alias("customer_unique_id"),
        F.explode(F.expr("transform(sequence(0, 1), i -> date_add(date'2021-01-01', cast(id / 20000 as int) + 7 * i))")).alias("date_ref"),
    )
    days = buyers_by_day(buyers.unionByName(spark.createDataFrame([("x", None)], buyers.schema)))
    start = dt.date(2021, 1, 1)
    ranges = [(0, 9, 5, 14), (0, 26, 0, 26), (0, 0, 7, 7), (3, 3, 50, 60), (50, 60, 3, 3)]
    pairs = spark.createDataFrame([tuple(start + dt.timedelta(d) for d in r) for r in ranges], ", ".join(f"{p} date" for p in PERIODS))
    found = {tuple((r[p] - start).days for p in PERIODS): r for r in buyers_shared_by_periods(days, pairs).collect()}
    assert found.keys() == set(ranges)
    for a, b, c, d in ranges:
        # Buyers of a group buy on two days; a group is 20,000 buyers.
        first = {g for g in range(20) for day in (g, g + 7) if a <= day <= b}
        second = {g for g in range(20) for day in (g, g + 7) if c <= day <= d}
        allowed = 0.03 * 20_000 * len(first | second)
        row = found[a, b, c, d]
        assert abs(row.est_shared - 20_000 * len(first & second)) <= allowed
        assert abs(row.est_lost - 20_000 * len(first - second)) <= allowed
