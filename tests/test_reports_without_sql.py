"""Reports without an exact SQL statement, checked by brute force, error bounds or held-out accuracy."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from martlake.functions.text import normalize_name
from martlake.plans import reports
from martlake.plans import reference_sql as ref
from tests.conftest import data_dir, duck_for


def _facts_sql(body: str) -> str:
    return ref._with(*ref._ALL, ref._FACTS) + body


@pytest.fixture(params=["sf0.001", "odd_rows"])
def root(request, odd_rows_dir):
    return odd_rows_dir if request.param == "odd_rows" else data_dir(request.param)


def test_city_name_variants_by_brute_force(spark, root):
    cities = [r[0] for r in duck_for(root).execute("SELECT customer_city FROM accounts WHERE customer_city IS NOT NULL").fetchall()]
    groups: dict[str, list[str]] = defaultdict(list)
    for city in cities:
        groups[normalize_name(city)].append(city)
    expected = {
        key: (sorted(set(v), key=lambda s: s.encode("utf-8")), len(set(v)), len(v)) for key, v in groups.items()
    }
    got = {r.city_key: (list(r.variants), r.nb_variants, r.nb_rows) for r in reports.city_name_variants(spark, root).collect()}
    assert got == expected


def test_persons_with_multiple_addresses_by_brute_force(spark, root):
    rows = duck_for(root).execute(
        ref._with(*ref._ALL)
        + "SELECT customer_unique_id, customer_id, customer_zip_code_prefix, customer_city, customer_state "
        "FROM current_accounts WHERE customer_unique_id IS NOT NULL"
    ).fetchall()
    addresses, accounts = defaultdict(set), defaultdict(set)
    for person, account, zip_prefix, city, state in rows:
        padded = zip_prefix if zip_prefix is None or len(zip_prefix) >= 5 else zip_prefix.rjust(5, "0")
        clean_state = state.strip().upper() if state is not None else None
        addresses[person].add((padded, normalize_name(city), clean_state))
        accounts[person].add(account)
    expected = {p: (len(a), len(accounts[p])) for p, a in addresses.items() if len(a) > 1}
    got = {r.customer_unique_id: (r.nb_addresses, r.nb_accounts) for r in reports.persons_with_multiple_addresses(spark, root).collect()}
    assert got == expected


def test_distinct_persons_estimate_is_within_five_percent(spark, root):
    exact = dict(duck_for(root).execute(_facts_sql(
        "SELECT date_trunc('month', date_ref)::DATE, count(DISTINCT customer_unique_id) FROM order_facts "
        "WHERE date_ref IS NOT NULL GROUP BY 1"
    )).fetchall())
    got = {r.month: r.est_persons for r in reports.approx_distinct_persons_per_month(spark, root).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_order_value_quantiles_are_present_values_within_rank_error(spark, root):
    values = defaultdict(list)
    for month, value in duck_for(root).execute(ref._with(*ref._ALL) + """
        SELECT date_trunc('month', o.date_ref)::DATE, sum(l.price)
        FROM current_purchases o JOIN current_order_lines l USING (order_id)
        WHERE o.date_ref IS NOT NULL GROUP BY o.order_id, 1 HAVING count(l.price) > 0""").fetchall():
        values[month].append(value)
    got = reports.approx_order_value_quantiles(spark, root).collect()
    assert {r.month for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.month])
        n = len(ordered)
        assert r.nb_orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(ordered) if math.isclose(x, v, rel_tol=1e-9)]
            assert ranks, f"{v} is not an order value of {r.month}"
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_copurchase_components_by_union_find(spark, root):
    rows = duck_for(root).execute(ref._with(*ref._ALL) + "SELECT order_id, product_id FROM current_order_lines WHERE product_id IS NOT NULL").fetchall()
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = defaultdict(set)
    for order_id, product in rows:
        parent.setdefault(product, product)
        by_order[order_id].add(product)
    for products in by_order.values():
        first, *rest = sorted(products)
        for p in rest:
            a, b = find(first), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r.product_id: (r.component_id, r.component_size) for r in reports.product_copurchase_components(spark, root).collect()}
    assert got == expected


def _auc(scores, labels):
    ranked = sorted(zip(scores, labels))
    positives = sum(labels)
    negatives = len(labels) - positives
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        rank_sum += sum(label for _, label in ranked[i:j]) * (i + j + 1) / 2
        i = j
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
