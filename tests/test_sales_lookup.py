"""Lookups in the stored sales facts: complete, exact, and from a small share of the files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martlake.plans import sales_lookup
from martlake.plans.sales_reports import current_facts
from tests.compare import normalized
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def facts(spark):
    return current_facts(spark, data_dir("sf0.001")).cache()


@pytest.fixture(scope="module")
def stored(facts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lookup") / "facts")
    assert sales_lookup.store_for_lookups(facts, path) == facts.count()
    return path


def files_read(df) -> int:
    """Files that Spark opened for a query that only filters."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numFiles").value()


@pytest.mark.parametrize("column", sales_lookup.LOOKUP_COLUMNS)
def test_all_lookups_give_every_sale_once(spark, facts, stored, column):
    values = [r[0] for r in facts.select(column).distinct().collect()]
    found = sales_lookup.find_sales(spark, stored, [(column, v) for v in values])
    expected = facts.filter(F.col(column).isNotNull())
    assert normalized(found.drop("looked_up").collect()) == normalized(expected.select(*found.columns[1:]).collect())
    assert {r[0] for r in found.select("looked_up").distinct().collect()} == {column}


@pytest.mark.parametrize("column", sales_lookup.LOOKUP_COLUMNS)
def test_a_lookup_reads_a_small_share_of_the_files(spark, facts, stored, column):
    everything = files_read(sales_lookup.read_lookup_table(spark, stored))
    for row in facts.filter(F.col(column).isNotNull()).select(column).distinct().orderBy(column).limit(3).collect():
        found = sales_lookup.find_sales(spark, stored, [(column, row[0])])
        assert 0 < files_read(found) < everything / 5


def test_requests_on_several_columns_and_without_an_answer(spark, facts, stored):
    row = facts.filter("seller_id is not null and product_id is not null").first()
    requests = [("seller_id", row.seller_id), ("product_id", row.product_id), ("seller_id", row.seller_id)]
    found = sales_lookup.find_sales(spark, stored, requests)
    same = found.filter((F.col("order_id") == row.order_id) & (F.col("order_item_id") == row.order_item_id))
    assert sorted(r.looked_up for r in same.collect()) == ["product_id", "seller_id"]
    assert sales_lookup.find_sales(spark, stored, [("seller_id", "no such seller"), ("product_id", None)]).count() == 0
    assert sales_lookup.find_sales(spark, stored, []).count() == 0
    with pytest.raises(ValueError, match="category"):
        sales_lookup.find_sales(spark, stored, [("category", "toys")])
