"""Product recommendations: what they may hold, how often they are right, and odd purchases."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from martlake.operators import recommendations
from martlake.operators.recommendations import recommend_products

SCHEMA = "customer_unique_id string, product_id string, date_ref date"
DAY = dt.date(2021, 1, 1)


def best_sellers(rows, top=10):
    """The plain list: for each person the products with most lines that they have not bought."""
    lines = Counter(r.product_id for r in rows)
    order = sorted(lines, key=lambda p: (-lines[p], p))
    owned = defaultdict(set)
    for r in rows:
        owned[r.customer_unique_id].add(r.product_id)
    return {person: [p for p in order[: top + len(has)] if p not in has][:top] for person, has in owned.items()}, owned, lines


def test_products_bought_together_come_before_best_sellers(spark):
    """Made-up purchases: 300 persons buy a and b, 900 buy one of the products p0 to p29."""
    rows = [(f"u{i}", p, DAY) for i in range(300) for p in "ab"]
    rows += [(f"v{i}", f"p{i % 30}", DAY) for i in range(900)] + [("only-a", "a", DAY), ("only-b", "b", DAY)]
    rows += [(f"w{i}", "hit", DAY) for i in range(1000)]
    got = recommend_products(spark.createDataFrame(rows, SCHEMA), top=2)
    first = {r.customer_unique_id: r.product_id for r in got.filter("rank = 1").collect()}
    assert (first["only-a"], first["only-b"], first["v0"]) == ("b", "a", "hit")


@pytest.mark.parametrize("broadcast", [1000, 3])
def test_persons_with_nearly_all_products(spark, monkeypatch, broadcast):
    """Best sellers past the broadcast ones are found as well."""
    monkeypatch.setattr(recommendations, "BROADCAST_SELLERS", broadcast)
    products = [f"p{i:02}" for i in range(20)]
    rows = [("all", p, DAY) for p in products] + [("most", p, DAY) for p in products[:17]] * 2 + [("one", "p19", DAY)]
    got = defaultdict(list)
    for r in recommend_products(spark.createDataFrame(rows, SCHEMA), top=5).orderBy("rank").collect():
        got[r.customer_unique_id].append(r.product_id)
    assert got == {"most": ["p19", "p17", "p18"], "one": products[:5]}


def test_no_purchases(spark):
    assert recommend_products(spark.createDataFrame([], SCHEMA)).count() == 0


def test_candidates_are_shuffled_by_person_alone(spark, capsys):
    rows = [(f"p{i % 7}", f"x{i % 5}", dt.date(2021, 1, 1 + i % 28)) for i in range(60)]
    purchases = spark.createDataFrame(rows, "customer_unique_id string, product_id string, date_ref date")
    capsys.readouterr()
    recommendations.recommend_products(purchases).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(customer_unique_id" in plan
    assert not re.search(r"hashpartitioning\(customer_unique_id#\d+, product_id", plan)
